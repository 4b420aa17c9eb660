"""Tests for column functions against known values."""

import math
from datetime import timedelta

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from feedscope.functions.clock import (
    bucket_start,
    format_time_of_day,
    first_report_date,
    utc_date,
    week_start,
)
from feedscope.functions.distributions import (
    log_gamma,
    normal_sf,
    t_cdf,
    t_two_sided_p_value,
)
from feedscope.functions.hashing import hash_bucket
from feedscope.functions.numeric import format_metric, safe_divide
from feedscope.periods import Period, merge_day_ranges
from tests.support import at, parse_date, sorted_rows


def evaluate(spark, *columns):
    return list(
        sorted_rows(
            spark.range(1).select(
                *[column.alias(f"c{i}") for i, column in enumerate(columns)]
            )
        )[0]
    )


@pytest.mark.parametrize(("kind", "width"), [("long", 8), ("int", 4)])
def test_hash_buckets_match_standard_xxh64(spark, kind, width):
    half_range = 2 ** (8 * width - 1)
    ids_df = spark.range(-half_range, half_range - 1, half_range // 500).union(
        spark.range(100)
    )
    for user_id, bucket in ids_df.select(
        "id", hash_bucket(col("id").cast(kind), 50)
    ).collect():
        assert (
            bucket
            == xxhash.xxh64_intdigest(user_id.to_bytes(width, "little", signed=True))
            % 50
        )


def test_t_tail_probabilities_at_critical_values(spark):
    critical_values = [
        (12.706204736, 1),
        (-2.228138852, 10),
        (1.983971519, 100),
        (1.959963987, 1e9),
    ]
    p_values = evaluate(
        spark, *[t_two_sided_p_value(lit(t), lit(dof)) for t, dof in critical_values]
    )
    assert p_values == pytest.approx([0.05] * 4, abs=1e-8)
    assert evaluate(
        spark, *[t_cdf(lit(t), lit(1)) for t in (-1.0, 0.0, 1.0)]
    ) == pytest.approx([0.25, 0.5, 0.75])


def test_normal_sf_preserves_precision_in_extreme_tail(spark):
    points = [0.0, 1.0, 14.0, 30.0]
    expected = [math.erfc(z / math.sqrt(2)) / 2 for z in points]
    assert evaluate(spark, *[normal_sf(lit(z)) for z in points]) == pytest.approx(
        expected, rel=1e-10, abs=0
    )


def test_tail_probabilities_propagate_nulls(spark):
    null_col = lit(None).cast("double")
    p_values = (
        normal_sf(null_col),
        t_two_sided_p_value(null_col, lit(3)),
        t_two_sided_p_value(lit(1.0), null_col),
    )
    assert evaluate(spark, *p_values) == [None] * 3


def test_log_gamma(spark):
    points = [1e-9, 0.1, 1.0, 2.0, 7.5, 1e4, 1e12]
    expected = [math.lgamma(x) for x in points]
    assert evaluate(spark, *[log_gamma(lit(x)) for x in points]) == pytest.approx(
        expected, rel=1e-12, abs=1e-10
    )


def test_format_metric_scales_then_rounds_half_to_even(spark):
    values = [0.125, 0.375, 1.015, -0.001]
    assert evaluate(spark, *[format_metric(lit(value)) for value in values]) == [
        "0.12",
        "0.38",
        "1.01",
        "0.00",
    ]
    assert evaluate(spark, format_metric(safe_divide(lit(1), lit(0)))) == ["n/a"]


@pytest.mark.parametrize(
    ("moment", "bucket", "monday", "report_date"),
    [
        ("2023-09-24 23:59:59.999999", "2023-09-24 23:45", "2023-09-18", "2023-09-24"),
        ("2023-11-05 08:59:59", "2023-11-05 08:45", "2023-10-30", "2023-11-04"),
        ("2023-09-25 09:00", "2023-09-25 09:00", "2023-09-25", "2023-09-25"),
        ("1969-12-31 23:59:59.5", "1969-12-31 23:45", "1969-12-29", "1969-12-31"),
    ],
)
def test_dates_and_time_buckets_use_utc(spark, moment, bucket, monday, report_date):
    time = lit(at(moment))
    assert evaluate(
        spark,
        utc_date(time),
        format_time_of_day(time),
        bucket_start(time),
        week_start(utc_date(time)),
        first_report_date(time, timedelta(hours=9)),
    ) == [
        parse_date(moment[:10]),
        moment[11:16],
        at(bucket),
        parse_date(monday),
        parse_date(report_date),
    ]


def test_overlapping_and_adjacent_ranges_are_merged():
    ranges = [
        ("07-10", "07-12"),
        ("07-01", "07-05"),
        ("07-02", "07-03"),
        ("07-06", "07-08"),
    ]
    assert merge_day_ranges(
        (parse_date(f"2023-{first}"), parse_date(f"2023-{last}"))
        for first, last in ranges
    ) == [
        Period(at("2023-07-01"), at("2023-07-09")),
        Period(at("2023-07-10"), at("2023-07-13")),
    ]
