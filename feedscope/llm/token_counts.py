"""Exact token counts for every prefix of a text, computed by dynamic programming.

The encoding of a prefix is not necessarily a prefix of the full encoding: truncating a word can change its tokens
and even increase their number. However, a token sequence is a valid BPE encoding if and only if every adjacent pair
is the encoding of its own bytes. So exactly one of the tokens ending at a position can follow the last token of the
preceding prefix, and the count at that position is that prefix's count plus one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
)
from tokenizers import Tokenizer

from feedscope.llm.arrays import to_list_array, lengths_to_offsets
from feedscope.llm.bpe import BroadcastTokenizer, encode_plain_word, valid_utf8_text
from feedscope.llm.dataflow import Columns, with_block_columns

_UTF8_START_BYTE = bytes(byte >> 6 != 2 for byte in range(256))


def with_prefix_counts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `prefix_tokens` and `n_tokens`, counted by a byte-level BPE tokenizer without adding special tokens.

    Element i (1-based) of `prefix_tokens` is the token count of the first i characters encoded on their own. Once
    it is stored, `tokens_in_prefix`, `longest_prefix` and `truncate_to_token_budget` need no tokenizer. A null or
    empty text gets an empty array and 0 tokens. A special token's string counts as that token only when complete.
    """
    compute_deltas = BroadcastTokenizer(
        docs.sparkSession, tokenizer_path, PrefixTokenCounter
    )

    def count_prefix_tokens(block: pa.RecordBatch) -> Columns:
        offsets, deltas = compute_deltas(block["text"])
        cumulative = np.cumulative_sum(deltas, dtype=np.int32, include_initial=True)
        return {
            "prefix_tokens": to_list_array(
                offsets,
                cumulative[1:] - np.repeat(cumulative[offsets[:-1]], np.diff(offsets)),
            )
        }

    docs_with_counts = with_block_columns(
        docs, count_prefix_tokens, "prefix_tokens array<int>", valid_utf8_text()
    )
    return docs_with_counts.withColumn(
        "n_tokens", tokens_in_prefix(size("prefix_tokens"))
    )


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first `n_chars` characters, or of the whole text if it is shorter."""
    last_idx = least(lit(n_chars), size("prefix_tokens")) - 1
    return coalesce(get("prefix_tokens", last_idx.cast("int")), lit(0)).cast("long")


def longest_prefix(budget: Column | int) -> Column:
    """Return the character length of the longest prefix within `budget` tokens. Counts are not monotonic, so all are scanned."""
    valid_lengths = transform(
        "prefix_tokens", lambda n_tokens, index: when(n_tokens <= budget, index + 1)
    )
    return coalesce(array_max(valid_lengths), lit(0))


def truncate_to_token_budget(
    docs_with_counts: DataFrame, budget: Column | int
) -> DataFrame:
    """Truncate each text and its token counts to its `longest_prefix`. Expects the output of `with_prefix_counts`."""
    truncated = docs_with_counts.withColumn(
        "prefix_tokens", F.slice("prefix_tokens", 1, longest_prefix(budget))
    )
    n_chars = size("prefix_tokens")
    return truncated.withColumns(
        {"text": left("text", n_chars), "n_tokens": tokens_in_prefix(n_chars)}
    )


class PrefixTokenCounter:
    """Computes the change in prefix token count at each character of each text chunk."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        encode = tokenizer.model.tokenize
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self.specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self.vocabulary = ahocorasick.Automaton()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            self.vocabulary.add_word(token, (token, len(token)))
        self.vocabulary.make_automaton()

        def can_follow(prev_token: str, token: str) -> bool:
            return [part.value for part in encode(prev_token + token)] == (
                [prev_token, token] if prev_token else [token]
            )

        self.can_follow = lru_cache(1 << 18)(can_follow)

    def __call__(self, chunks: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        offsets = lengths_to_offsets(list(map(len, chunks)))
        counts = np.fromiter(
            chain.from_iterable(map(self._counts, chunks)), np.int32, offsets[-1]
        )
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return offsets, deltas

    def _counts(self, text: str) -> list[int]:
        """Return the token count after each character. An incomplete special token is treated as plain text."""
        if not self.specials.search(text):
            return self._plain_counts(text)
        counts, base_count = [], 0
        for match in self.specials.finditer(text):
            start = len(counts)
            counts += [
                base_count + count
                for count in self._counts(text[start : match.end() - 1])
            ]
            base_count = (
                counts[match.start() - 1] if match.start() > start else base_count
            ) + 1
            counts.append(base_count)
        return counts + [
            base_count + count for count in self._plain_counts(text[len(counts) :])
        ]

    def _plain_counts(self, text: str) -> list[int]:
        counts, base_count, prev_start, prev_base_count = [], 0, 0, 0
        words = (
            [(word, (0, len(text)))]
            if (word := encode_plain_word(text))
            else self.split(text)
        )
        for word, (start, end) in words:
            counts_by_byte = self._word_counts(word, base_count)
            counts += compress(
                counts_by_byte[1:],
                text[start:end].encode()[1:].translate(_UTF8_START_BYTE) + b"\1",
            )
            if start or word[0] == "'":
                # The pre-tokenizer regex looks ahead in whitespace and contractions, so a prefix that ends just
                # after a word boundary may be split differently from the full text.
                for prefix_end in range(start + 1, min(start + 2, end) + 1):
                    tail_counts = (
                        self._word_counts(part, 0)[-1]
                        for part, _ in self.split(text[prev_start:prefix_end])
                    )
                    counts[prefix_end - 1] = prev_base_count + sum(tail_counts)
            prev_start, prev_base_count, base_count = (
                start,
                base_count,
                counts_by_byte[-1],
            )
        return counts

    def _word_counts(self, word: str, base_count: int) -> list[int]:
        """Return `base_count` plus the token count of each prefix of one pre-tokenized word, empty prefix first.

        Each character of `word` represents one byte.
        """
        last_tokens = [""]
        counts = [base_count]
        position = 0
        can_follow = self.can_follow
        for end, (token, length) in self.vocabulary.iter(word):
            if end == position and can_follow(last_tokens[-length], token):
                counts.append(counts[-length] + 1)
                last_tokens.append(token)
                position += 1
        return counts
