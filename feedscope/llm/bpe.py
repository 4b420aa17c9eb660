"""Batched byte-level BPE tokenization that encodes each distinct word once instead of at every occurrence.

The tokenizer pre-tokenizes text with a regex and never merges across the resulting boundaries. Some boundaries can
be detected from a few bytes alone. Texts are split at these into chunks, usually one word each, and each chunk's
result is cached for reuse.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from feedscope.llm.arrays import factorize, lengths_to_offsets
from feedscope.llm.texts import NON_SPACE, Texts, hash_byte_ranges

# Maps chunks to a ragged array of 32-bit integers, as offsets and values.
ChunkFunction = Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]]

DEFAULT_FILE = "byte_bpe_50k.json"
BLOCK_BYTES = 4 << 20

_MAX_FILE_BYTES = 64 << 20
_MEMORY_SLOTS, _MEMORY_BYTES = 1 << 23, 48 << 20
_CHUNK_BATCH_SIZE = 512
_ASCII_LETTER = bytes(byte < 128 and chr(byte).isalpha() for byte in range(256))
_PUNCTUATION = bytes(byte in b'.,;:!?"#$%&()*' for byte in range(256))
# Latin letters with an optional leading space, which the pre-tokenizer never splits.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]*")
# The vocabulary maps the space and non-printable Latin-1 bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CODEPOINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


class ChunkCache:
    """Size-bounded cache of chunk results, without eviction. Frequent chunks tend to appear before it fills up.

    The cache is direct-mapped: a chunk's hash selects one candidate entry, and a byte comparison confirms the hit.
    """

    def __init__(self) -> None:
        # Free slots point to entry 0, an empty sentinel that never matches because chunks are non-empty.
        self._slots = np.zeros(_MEMORY_SLOTS, np.int32)
        self._chunks = self._results = pa.array([b""], pa.large_binary())

    def recall(self, chunks: pa.Array, compute: ChunkFunction) -> pa.Array:
        """Return each chunk's integer results as bytes, calling `compute` only for cache misses."""
        data, offsets = Texts.of(chunks)
        slots = hash_byte_ranges(data, offsets[:-1], np.diff(offsets)) % _MEMORY_SLOTS
        entries = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._chunks.take(entries), chunks))
        entries[misses], new_chunks = len(self._chunks) + np.arange(
            len(misses)
        ), chunks.take(misses)
        batch_results = (
            _compute_chunks(new_chunks.slice(start, _CHUNK_BATCH_SIZE), compute)
            for start in range(0, len(new_chunks), _CHUNK_BATCH_SIZE)
        )
        results = pa.concat_arrays([self._results, *batch_results])
        if self._chunks.nbytes + new_chunks.nbytes + results.nbytes <= _MEMORY_BYTES:
            self._chunks, self._results = (
                pa.concat_arrays([self._chunks, new_chunks]),
                results,
            )
            insert_indices = misses[self._slots[slots[misses]] == 0]
            self._slots[slots[insert_indices]] = entries[insert_indices]
        return results.take(entries)


class BroadcastTokenizer:
    """A tokenizer that is read once on the driver and broadcast, so executors need no local copy of the file.

    The path defaults to `DEFAULT_FILE` in the directory given by the TOKENIZER_DIR environment variable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        prepare: Callable[[Tokenizer], ChunkFunction],
    ) -> None:
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_bytes()
        if len(definition) > _MAX_FILE_BYTES or not _is_supported_tokenizer(
            json.loads(definition)
        ):
            raise ValueError(
                "expected a byte-level BPE tokenizer with the standard split pattern and no normalizer"
            )
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._prepare = prepare

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Workers reuse broadcast values across tasks, so the tokenizer and cache stored here are reused too.
        state = self._shared.value
        if "compute" not in state:
            state.update(
                compute=self._prepare(Tokenizer.from_buffer(state["definition"])),
                known=ChunkCache(),
            )
        return map_text_chunks(column, state["compute"], state["known"])


def map_text_chunks(
    column: pa.Array, compute: ChunkFunction, known: ChunkCache
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into chunks and return its concatenated chunk results, as offsets and values."""
    texts = Texts.of(column)
    chunk_offsets = _chunk_offsets(texts)
    codes, distinct_chunks = factorize(Texts(texts.data, chunk_offsets).column())
    chunk_results = Texts.of(known.recall(distinct_chunks, compute).take(codes))
    return chunk_results.offsets[
        np.searchsorted(chunk_offsets, texts.offsets)
    ] // 4, chunk_results.data.view(np.int32)


def valid_utf8_text() -> Column:
    """Return `text` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8("text").alias("text")


def encode_plain_word(chunk: str) -> str | None:
    """Map a single plain word to the byte-level alphabet, bypassing the slow pre-tokenizer. Return None otherwise."""
    return (
        chunk.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
        if _PLAIN_WORD.fullmatch(chunk)
        else None
    )


def token_ids(tokenizer: Tokenizer) -> ChunkFunction:
    """Return a function that encodes chunks as token IDs without adding special tokens."""
    tokenize_word = tokenizer.model.tokenize
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    has_plain_added_token = any(
        encode_plain_word(token.content) for token in added_tokens
    )

    def encode_chunk(chunk: str) -> list[int]:
        if not has_plain_added_token and (word := encode_plain_word(chunk)):
            return [token.id for token in tokenize_word(word)]
        return tokenizer.encode(chunk, add_special_tokens=False).ids

    def encode_batch(chunks: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = list(map(encode_chunk, chunks))
        return lengths_to_offsets(list(map(len, ids))), np.fromiter(
            chain.from_iterable(ids), np.int32
        )

    return encode_batch


def _chunk_offsets(texts: Texts) -> np.ndarray:
    """Find guaranteed pre-tokenizer boundaries: at the start of whitespace, and between a letter and punctuation."""
    is_non_space = texts.flags(NON_SPACE)
    is_letter = texts.flags(_ASCII_LETTER)
    is_boundary = np.zeros(len(is_non_space) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & ~is_non_space[1:]
    # Don't split after a character with lead byte C2 or E1 to E3: it may be non-ASCII whitespace in the same run.
    is_boundary[2:] &= texts.data[:-1] != 0xC2
    is_boundary[3:] &= (texts.data[:-2] < 0xE1) | (texts.data[:-2] > 0xE3)
    is_boundary[1:-1] |= is_letter[:-1] & texts.flags(_PUNCTUATION)[1:]
    # Also split after a newline that is the only whitespace before a letter.
    is_boundary[1:-1] |= (
        is_boundary[:-2] & (texts.data[:-1] == ord("\n")) & is_letter[1:]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _compute_chunks(chunks: pa.Array, compute: ChunkFunction) -> pa.Array:
    offsets, values = compute(
        chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False)
    )
    return Texts(values.view(np.uint8), 4 * offsets).column()


def _is_supported_tokenizer(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    added_texts = Texts.of(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("BPE", "ByteLevel", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            definition[step] for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and np.array_equal(_chunk_offsets(added_texts), added_texts.offsets)
    )
