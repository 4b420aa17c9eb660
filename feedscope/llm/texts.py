"""Vectorized word splitting and hashing over a batch of texts stored as one UTF-8 byte array."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedscope.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

# Lookup tables for two definitions of a word. Each maps a byte to 1 if it can be part of a word.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Odd hash multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class Texts(NamedTuple):
    """A ragged array of bytes."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def column(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def lowered(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return self._replace(data=np.frombuffer(self.data.tobytes().lower(), np.uint8))

    def flags(self, table: bytes) -> np.ndarray:
        """Return a mask of the bytes that the lookup table maps to 1."""
        return np.frombuffer(self.data.tobytes().translate(table), bool)

    def words(self, word_table: bytes) -> Words:
        """Split each text into words: maximal runs of bytes that `word_table` maps to 1."""
        is_word_byte = self.flags(word_table)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return Words(
            self.data, is_word_byte, starts, ends, np.searchsorted(starts, self.offsets)
        )

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> Texts:
        """Extract the given byte ranges as separate texts."""
        return Texts(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def without(
        self, starts: np.ndarray, ends: np.ndarray, range_offsets: np.ndarray
    ) -> Texts:
        """Return the texts with the given disjoint byte ranges removed. `range_offsets` delimits each text's ranges."""
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        return Texts(
            self.data[keep_mask],
            self.offsets - lengths_to_offsets(ends - starts)[range_offsets],
        )


class Words(NamedTuple):
    """Word boundaries in `data` (`starts`, `ends`), with `offsets` delimiting each text's words."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def column(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return Texts(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        ).column()

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        return hash_byte_ranges(self.data, self.starts, self.ends - self.starts)

    def windows(
        self, width: int, *, or_whole: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each sliding window of `width` words, and the offsets of each text's windows.

        Windows never span texts. With `or_whole`, a text with at least one but fewer than `width` words is one window.
        """
        n_words = np.diff(self.offsets)
        n_windows = np.maximum(n_words - width + 1, (n_words > 0) & or_whole)
        return concat_ranges(self.offsets[:-1], n_windows), lengths_to_offsets(
            n_windows
        )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte position, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def uint64_read_plan(length: int) -> list[tuple[int, int]]:
    """Return the `sliding_uint64` reads covering `length` bytes, as (offset, left shift that drops excess bytes) pairs."""
    return [(offset, 8 * max(offset + 8 - length, 0)) for offset in range(0, length, 8)]


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return an unsigned 64-bit hash of all the bytes in each range. Ranges must be non-empty."""
    uint64s = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        shift = (np.maximum(8 - remaining, 0) << 3).view(np.uint64)
        return splitmix64(
            (uint64s[positions] << shift) + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_idx] - 1) >> 3
    range_idx = np.repeat(long_idx, n_extra_chunks)
    offsets = concat_ranges(1, n_extra_chunks) << 3
    hashes[long_idx] += segment_sums(
        hash_chunks(starts[range_idx] + offsets, lengths[range_idx] - offsets),
        lengths_to_offsets(n_extra_chunks),
    )
    return hashes
