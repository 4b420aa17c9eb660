"""Continuously updated significance tests for all experiments, computed from the feed stream."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedscope.functions.actions import action_flags
from feedscope.functions.numeric import safe_divide, total, sum_columns
from feedscope.operators.ttest import SIDES, value_for_side, residual_variance, welch
from feedscope.operators.units import build_exposures
from feedscope.sources.logs import stream_log
from feedscope.sources.schemas import FEED
from feedscope.sources.settings import Experiment, read_experiments
from feedscope.sources.storage import resolve_output_folder
from feedscope.sources.tables import SnapshotTable
from feedscope.streaming.runner import make_snapshot_sink, run_stream

_UNIT_KEYS = ("experiment", "is_test", "user_id")
_COUNT_COLUMNS = ("rows", "likes", "views")
_RESULT_SCHEMA = (
    "experiment string, n_control bigint, n_test bigint, ctr_control double, ctr_test double, "
    "t double, df double, p_value double"
)
# Sums of squares overflow a long, and doubles would accumulate rounding error over incremental updates.
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


def stream_experiment_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    experiments: Sequence[Experiment] | None = None,
    target: str | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain per-arm user counts and CTR, and a t-test on linearized CTR, in the `monitor` table.

    The control CTR changes with every batch, and so does every unit's linearized value. However, the test only
    needs each arm's sufficient statistics (sums of likes, views, their squares and their product), which can be
    updated from just the units in the batch. The state holds per-unit totals. The p-values are not adjusted for
    repeated testing (peeking).
    """
    target = resolve_output_folder(spark, target, "experiment-stream")
    table = SnapshotTable(spark, f"{target}/monitor")
    settings = read_experiments(spark, data_dir, experiments)
    feed_df = stream_log(
        spark,
        data_dir,
        FEED,
        files_per_batch,
        settings.periods("start_date", "end_date"),
    )
    exposures_df = build_exposures(feed_df, settings).select(
        *_UNIT_KEYS, lit(1).alias("rows"), *action_flags()
    )
    # In update mode, each batch emits its input rows plus the updated totals of the affected units.
    unit_totals_df = exposures_df.groupBy(*_UNIT_KEYS).agg(
        *[F.sum(name).alias(f"total_{name}") for name in _COUNT_COLUMNS]
    )
    updates_df = exposures_df.unionByName(unit_totals_df, allowMissingColumns=True)

    def merge_sums_and_test(sums_df: DataFrame) -> DataFrame:
        all_experiments_df = sums_df.unionByName(
            settings.table.select("experiment"), allowMissingColumns=True
        )
        return _run_welch_test(
            all_experiments_df.groupBy("experiment").agg(
                *sum_columns(*sums_df.drop("experiment").columns)
            )
        )

    sink = make_snapshot_sink(
        table,
        lambda batch_df, batch_id: table.merge(
            batch_id, _compute_sum_deltas(batch_df), merge_sums_and_test
        ),
    )
    run_stream(updates_df, sink, target, every, state_partitions)
    return table.read(_RESULT_SCHEMA)


def _unit_sum_terms(rows: Column, likes: Column, views: Column) -> dict[str, Column]:
    """Return one unit's contribution to its arm's sufficient statistics."""
    likes = likes.cast(_EXACT_DECIMAL_TYPE)
    views = views.cast(_EXACT_DECIMAL_TYPE)
    products = {
        "likes_likes": likes * likes,
        "likes_views": likes * views,
        "views_views": views * views,
    }
    return {
        "units": (rows > 0).cast(_EXACT_DECIMAL_TYPE),
        "likes": likes,
        "views": views,
        **products,
    }


def _compute_sum_deltas(updates_df: DataFrame) -> DataFrame:
    """Compute deltas to each experiment's sums by comparing its units' terms before and after the batch."""
    new_terms = _unit_sum_terms(*[col(f"total_{name}") for name in _COUNT_COLUMNS])
    old_terms = _unit_sum_terms(
        *[col(f"total_{name}") - col(name) for name in _COUNT_COLUMNS]
    )
    units_df = updates_df.groupBy(*_UNIT_KEYS).agg(
        *sum_columns(*_COUNT_COLUMNS, *[f"total_{name}" for name in _COUNT_COLUMNS])
    )
    return units_df.groupBy("experiment").agg(
        *[
            total(value_for_side(side, new_terms[term] - old_terms[term])).alias(
                f"{term}_{side}"
            )
            for side in SIDES
            for term in new_terms
        ]
    )


def _run_welch_test(sums_df: DataFrame) -> DataFrame:
    control_ctr = safe_divide(col("likes_control").cast("double"), "views_control")
    return welch(
        sums_df.withColumns(
            {
                **_moments_from_sums("control", control_ctr),
                **_moments_from_sums("test", control_ctr),
            }
        )
    )


def _moments_from_sums(side: str, control_ctr: Column) -> dict[str, Column]:
    def get_sum(term: str) -> Column:
        return col(f"{term}_{side}")

    def covariance(x: str, y: str) -> Column:
        return safe_divide(
            (n * get_sum(f"{x}_{y}") - get_sum(x) * get_sum(y)).cast("double"),
            n * (n - 1),
        )

    n = get_sum("units")
    covariances = (
        covariance("likes", "likes"),
        covariance("likes", "views"),
        covariance("views", "views"),
    )
    return {
        f"n_{side}": n.cast("long"),
        f"ctr_{side}": safe_divide(get_sum("likes").cast("double"), get_sum("views")),
        f"mean_{side}": safe_divide(
            get_sum("likes") - control_ctr * get_sum("views"), n
        ),
        f"var_{side}": residual_variance(*covariances, control_ctr),
    }
