"""Test token counts and IDs against the reference tokenizer, encoding each prefix independently."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedscope.llm import bpe
from feedscope.llm.bpe import ChunkCache, map_text_chunks, token_ids
from feedscope.llm.token_counts import (
    PrefixTokenCounter,
    tokens_in_prefix,
    truncate_to_token_budget,
    with_prefix_counts,
)
from tests.llm.samples import ROWS, collect_checked_records, table

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\r",
    "\x85",
    "\xa0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\x1c",
]
FRAGMENTS += [
    "'",
    "'re",
    "'ll",
    "s",
    "r",
    "the",
    "ing",
    "Un",
    "é",
    "à",
    "語",
    "🙂",
    "12",
    ".",
    ",",
    "...",
    "!",
]
FRAGMENTS += ["<|endoftext|>", "<|end", "|>", "&&", "(", '"', "*"]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
).map("".join)


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def prefix_token_counts(tokenizer, text):
    return [len(ids_of(tokenizer, text[: end + 1])) for end in range(len(text or ""))]


@pytest.fixture(scope="module")
def counter(tokenizer):
    return PrefixTokenCounter(tokenizer)


@settings(database=None, deadline=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_prefix_counts_and_ids_match_tokenizer(tokenizer, counter, texts):
    offsets, deltas = map_text_chunks(pa.array(texts), counter, ChunkCache())
    actual = [
        np.cumsum(text_deltas).tolist()
        for text_deltas in np.split(deltas, offsets[1:-1])
    ]
    assert actual == [prefix_token_counts(tokenizer, text) for text in texts]
    offsets, ids = map_text_chunks(pa.array(texts), token_ids(tokenizer), ChunkCache())
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        ids_of(tokenizer, text) for text in texts
    ]


def assert_encodes(tokenizer, texts, cache):
    offsets, ids = map_text_chunks(
        pa.array(texts, pa.string()), token_ids(tokenizer), cache
    )
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        ids_of(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize(
    ("slots", "room"), [(1, 1 << 20), (64, 1 << 20), (1 << 16, 20_000), (1 << 16, 0)]
)
def test_cache_collisions_and_overflow_do_not_change_ids(
    tokenizer, monkeypatch, slots, room
):
    monkeypatch.setattr(bpe, "_MEMORY_SLOTS", slots)
    monkeypatch.setattr(bpe, "_MEMORY_BYTES", room)
    cache = ChunkCache()
    for _, text in ROWS:
        assert_encodes(tokenizer, [text], cache)


def test_encodes_every_latin_character_inside_word(tokenizer):
    assert_encodes(
        tokenizer,
        [f"a{char}b {char}e\n{char}s" for char in map(chr, range(0x300))],
        ChunkCache(),
    )


def test_matches_alphabetic_added_token_inside_word(tokenizer):
    extended_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    extended_tokenizer.add_tokens(["tomiku"])
    assert_encodes(extended_tokenizer, ["batomikusel tomiku"], ChunkCache())


def test_edge_cases_match_tokenizer(docs, tokenizer):
    for row in collect_checked_records(
        with_prefix_counts(docs).withColumn("in_100", tokens_in_prefix(100))
    ):
        text = row["text"] or ""
        assert len(row["prefix_tokens"]) == len(text)
        assert (row["n_tokens"], row["in_100"]) == (
            len(ids_of(tokenizer, text)),
            len(ids_of(tokenizer, text[:100])),
        )


def test_truncation_keeps_longest_prefix_within_budget(spark, tokenizer):
    rows = [(doc_id, text and text[:80]) for doc_id, (_, text) in enumerate(ROWS)]
    for row in collect_checked_records(
        truncate_to_token_budget(with_prefix_counts(table(spark, rows)), 9), rows
    ):
        text = rows[row["doc_id"]][1]
        max_len = max(
            (
                end
                for end, count in enumerate(prefix_token_counts(tokenizer, text), 1)
                if count <= 9
            ),
            default=0,
        )
        assert (row["text"], row["n_tokens"]) == (
            text and text[:max_len],
            len(ids_of(tokenizer, row["text"])),
        )


def test_empty_table(spark):
    assert with_prefix_counts(table(spark, [])).collect() == []


def test_rejects_non_byte_level_tokenizer(docs):
    with pytest.raises(ValueError, match="byte-level"):
        with_prefix_counts(
            docs, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )
