"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, xxhash64

from feedscope.llm import line_dedup, set_filters
from feedscope.llm.line_dedup import remove_similar_lines
from tests.llm.samples import (
    ROWS,
    apply_random_edits,
    id_sort_key,
    random_words,
    collect_checked_records,
    table,
    utf8,
)


def assert_matches_brute_force(docs, rows, threshold):
    input_df = docs.withColumns({"original": col("text"), "hash": xxhash64("text")})
    actual = collect_checked_records(
        remove_similar_lines(input_df, threshold=threshold), rows
    )
    seen_lines = []
    removed_by_doc = {}
    min_jaccard = Fraction(str(threshold))
    for row in sorted(
        actual, key=lambda row: (id_sort_key(row["doc_id"]), row["hash"])
    ):
        lines, key = [] if row["original"] is None else row["original"].split("\n"), (
            row["doc_id"],
            row["hash"],
        )
        if key not in removed_by_doc:
            removed_by_doc[key] = []
            for line_no, words in enumerate(
                set(utf8(line).lower().split()) for line in lines
            ):
                overlaps = (
                    (len(words & other), len(words) + len(other))
                    for other in seen_lines
                )
                if words and any(
                    n * min_jaccard.denominator >= (total - n) * min_jaccard.numerator
                    for n, total in overlaps
                ):
                    removed_by_doc[key].append(line_no)
                seen_lines.append(words)
        expected_text = "\n".join(
            line
            for line_no, line in enumerate(lines)
            if line_no not in removed_by_doc[key]
        )
        assert (row["removed_lines"], row["n_lines"]) == (
            removed_by_doc[key],
            len(lines),
        )
        assert row["text"] == (expected_text if lines else None)


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_edge_cases_match_brute_force(docs, threshold):
    assert_matches_brute_force(docs, ROWS, threshold)


def test_frequent_words_long_ranges_and_split_groups(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWDED_LINES", 60)
    monkeypatch.setattr(line_dedup, "PART_BYTES", 2000)
    monkeypatch.setattr(set_filters, "MAX_TESTED_PARTNERS", 5)
    rng = random.Random(5)
    originals = [random_words(rng, rng.randrange(4, 30)) for _ in range(12)]
    lines = (
        " ".join(apply_random_edits(rng, words, rng.randrange(5)))
        for words in rng.choices(originals, range(1, 13), k=900)
    )
    rows = [
        (doc_id, "\n".join(next(lines) for _ in range(3)))
        for doc_id in rng.sample(range(300), 300)
    ]
    assert_matches_brute_force(table(spark, rows), rows, 0.8)


def test_verification_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    verified_counts = []
    original_matches = line_dedup._matches

    def matches_spy(lines, similarity):
        verified_counts.append(lines.count())
        return original_matches(lines, similarity)

    monkeypatch.setattr(line_dedup, "PART_BYTES", 1600)
    monkeypatch.setattr(line_dedup, "_matches", matches_spy)
    rows = [(doc_id, f"a b c d e f g h i j k l m n {doc_id}") for doc_id in range(3000)]
    assert_matches_brute_force(table(spark, rows), rows, 0.8)
    # Replicating the first line of each of the 188 partitions to all the others would need 12x the input rows.
    assert sum(verified_counts) < 4 * len(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_tables_without_words(spark, rows):
    assert_matches_brute_force(table(spark, rows), rows, 0.8)
