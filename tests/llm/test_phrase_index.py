"""Test phrase index matches against a brute-force scan of every position."""

import re

import pytest

from feedscope.llm import phrase_index
from feedscope.llm.corpus import Corpus
from feedscope.llm.phrase_index import build_index, find_phrases, with_contamination
from tests.llm.samples import (
    ROWS,
    id_sort_key,
    covered_positions,
    collect_checked_records,
    table,
    utf8,
)

ITEMS = [
    (9, ROWS[45][1][150:400]),
    (10, ROWS[70][1][:300].replace(" ", ", ").replace("b", "B")),
    (10, "c d"),
    (11, ROWS[115][1][:200]),
    (2, "ab " * 15),
    (2, "ab " * 15),
    (3, "One!"),
    (4, "ba to mi"),
    (None, "nul byte"),
    (5, "?!"),
    (6, None),
    (7, "never seen"),
]


def split_words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", utf8(text).lower())


def find_matches(text, slop):
    """Yield (item_id, item_start, start, end) for every match in the text."""
    words, positions = split_words(text), {}
    for pos, word in enumerate(words):
        positions.setdefault(word, []).append(pos)
    for item_id, item_words in (
        (item_id, split_words(text)) for item_id, text in set(ITEMS)
    ):
        for item_start in range(max(len(item_words) - 12, min(len(item_words), 1))):
            window = item_words[item_start : item_start + 13]
            for start in positions.get(window[0], []):
                lookahead = enumerate(
                    words[start : start + len(window) + slop], start + 1
                )
                ends = [
                    next((end for end, word in lookahead if word == term), None)
                    for term in window
                ]
                if ends[-1]:
                    yield item_id, item_start, start, ends[-1]


@pytest.fixture
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def test_contamination_edge_cases_match_brute_force(docs, items):
    rows = collect_checked_records(with_contamination(docs, items))
    for row in rows:
        matches, n_words = list(find_matches(row["text"], 0)), len(
            split_words(row["text"])
        )
        hits = sorted({pos for *_, start, end in matches for pos in range(start, end)})
        assert (row["n_words"], row["n_hit"], covered_positions(row["hit_spans"])) == (
            n_words,
            len(hits),
            hits,
        )
        assert row["item_ids"] == sorted(
            {str(match[0]) for match in matches if match[0] is not None}
        )
        assert row["contaminated"] == (len(hits) > 0 and 20 * len(hits) >= n_words)
    assert {row["contaminated"] for row in rows if row["n_hit"]} == {True, False}


def test_proximity_matches_with_many_segments_and_shuffled_items(
    docs, items, monkeypatch
):
    for name, value in {
        "SEGMENT_BYTES": 5000,
        "ITEM_BLOCK_BYTES": 300,
        "MAX_BROADCAST_BYTES": 0,
    }.items():
        monkeypatch.setattr(phrase_index, name, value)
    rows = find_phrases(build_index(Corpus(docs)), items, slop=2).collect()
    expected = [
        (id_sort_key(doc_id), str(item_id), *rest)
        for doc_id, text in set(ROWS)
        for item_id, *rest in find_matches(text, 2)
    ]
    actual = [
        (row.doc_id, str(row.item_id), row.item_start, row.start, row.end)
        for row in rows
    ]
    assert sorted(actual) == sorted(expected)
    assert {row.gaps for row in rows} == {0, 1, 2}


def test_phrases_do_not_match_across_document_boundaries(spark, items):
    rows = [(1, "ba to"), (2, "mi"), (3, "one" + " x" * 19), (4, "one" + " x" * 20)]
    actual = collect_checked_records(
        with_contamination(table(spark, rows).coalesce(1), items), rows
    )
    assert [(row["doc_id"], row["n_hit"]) for row in actual if row["contaminated"]] == [
        (3, 1)
    ]


def test_empty_tables(spark, docs, items):
    assert with_contamination(table(spark, []), items).collect() == []
    assert not any(
        row["n_hit"]
        for row in collect_checked_records(with_contamination(docs, items.limit(0)))
    )
