"""Test word-level substring deduplication against a brute-force lookup of every window."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from feedscope.llm import dataflow, substring_dedup
from feedscope.llm.substring_dedup import remove_repeated_words, rolling_hashes
from tests.llm.samples import (
    covered_positions,
    collect_checked_records,
    make_duplicate_position_finder,
    table,
    utf8,
)


def words_of(text):
    return tuple(utf8(text).split())


@pytest.mark.parametrize(
    ("width", "many_buckets"), [(13, False), (2, False), (13, True)]
)
def test_edge_cases_match_brute_force(docs, monkeypatch, width, many_buckets):
    if many_buckets:
        monkeypatch.setattr(substring_dedup, "RECORDS_PER_BUCKET", 1000)
        monkeypatch.setattr(dataflow, "MAX_PARCELS", 7)
        monkeypatch.setattr(dataflow, "MAX_TASKS", 3)
    find_duplicate_positions = make_duplicate_position_finder(words_of, width)
    for row in collect_checked_records(
        remove_repeated_words(docs.withColumn("original", col("text")), width=width)
    ):
        words, removed = words_of(row["original"]), find_duplicate_positions(
            row["doc_id"], row["original"]
        )
        assert covered_positions(row["removed_spans"]) == sorted(removed)
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert words_of(row["text"]) == tuple(
            word for pos, word in enumerate(words) if pos not in removed
        )
        assert removed or row["text"] == row["original"]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_text(spark, rows):
    assert not any(
        row["n_words"]
        for row in collect_checked_records(
            remove_repeated_words(table(spark, rows)), rows
        )
    )


def test_rolling_hashes_match_polynomial_definition():
    values = np.random.default_rng(0).integers(0, 2**64, 40, np.uint64)
    expected = [
        sum(int(values[pos + j]) * 12345**j for j in range(13)) % 2**64
        for pos in range(28)
    ]
    assert rolling_hashes(values, np.arange(28), 13, 12345).tolist() == expected
