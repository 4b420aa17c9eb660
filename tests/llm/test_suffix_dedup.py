"""Test suffix arrays against a naive sort, and byte-level deduplication against a brute-force window lookup."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedscope.llm import suffix_dedup
from feedscope.llm.suffix_array import suffix_array
from feedscope.llm.suffix_dedup import remove_repeated_bytes
from feedscope.llm.texts import Texts
from tests.llm.samples import (
    ROWS,
    covered_positions,
    collect_checked_records,
    make_duplicate_position_finder,
    table,
    utf8,
)


def assert_suffixes_sorted(texts):
    suffixes = [text[pos:] for text in texts for pos in range(len(text))]
    expected = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    assert suffix_array(Texts.of(pa.array(texts, pa.binary()))).tolist() == expected


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("ab\0", max_size=40).map(str.encode) | st.binary(max_size=20),
        min_size=1,
        max_size=5,
    )
)
def test_sorts_suffixes_of_repetitive_texts(texts):
    assert_suffixes_sorted(texts)


def test_sorts_suffixes_of_near_duplicates():
    assert_suffixes_sorted([utf8(text)[:500] for _, text in ROWS])


def test_sorts_suffixes_of_text_too_long_for_packed_keys():
    n_pairs = 1 << 20
    expected = [*range(2 * n_pairs - 2, -1, -2), *range(2 * n_pairs - 1, 0, -2)]
    assert suffix_array(Texts.of(pa.array([b"ab" * n_pairs]))).tolist() == expected


@pytest.mark.parametrize(
    ("width", "max_shard_bytes"), [(50, suffix_dedup.MAX_SHARD_BYTES), (13, 2000)]
)
def test_edge_cases_match_brute_force(docs, monkeypatch, width, max_shard_bytes):
    monkeypatch.setattr(suffix_dedup, "MAX_SHARD_BYTES", max_shard_bytes)
    find_duplicate_positions = make_duplicate_position_finder(utf8, width)
    for row in collect_checked_records(remove_repeated_bytes(docs, width=width)):
        removed = find_duplicate_positions(row["doc_id"], row["text"])
        assert (covered_positions(row["removed_spans"]), row["n_removed"]) == (
            sorted(removed),
            len(removed),
        )
        assert row["kept"] == bytes(
            byte for pos, byte in enumerate(utf8(row["text"])) if pos not in removed
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_text(spark, rows):
    assert all(
        row["kept"] == b""
        for row in collect_checked_records(
            remove_repeated_bytes(table(spark, rows)), rows
        )
    )
