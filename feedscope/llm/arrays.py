"""NumPy helpers for ragged arrays, shared by executor-side code.

A ragged array is a flat array of values and its `offsets`: segment i is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAIR_BATCH_SIZE = 1 << 17


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.arange(len(offsets) - 1).repeat(offsets[1:] - offsets[:-1])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Unsigned sums wrap around on overflow."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    return _run_boundaries(columns)[:-1]


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal rows."""
    return _run_boundaries(columns).nonzero()[0]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate like `np.unique`, but always by sorting, which is fastest for integers."""
    values = np.sort(values, axis=None)
    return values[run_start_mask(values)]


def batch_slices(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous batches whose total weight, excluding the last item, is below `limit`."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
        )
    ]


def stable_argsort(codes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of codes below 2**31. Sorting packed integers is several times faster than `np.argsort`."""
    return np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes))) & 0xFFFFFFFF


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values`, returning the codes and the distinct values in order of first occurrence."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each code produced by `factorize`."""
    return np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to unsigned 64-bit hashes using the SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def row_hashes(*columns: np.ndarray) -> np.ndarray:
    """Compute a signed 64-bit hash for each row of the given integer columns."""
    hashes = np.ones(len(columns[0]), np.uint64)
    for column in columns:
        hashes = splitmix64(hashes + column.astype(np.uint64))
    return hashes.view(np.int64)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(column: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and values of an Arrow list array. Null lists are treated as empty."""
    return (
        lengths_to_offsets(pc.list_value_length(column).fill_null(0).to_numpy()),
        column.flatten(),
    )


def iter_pair_batches(
    starts: np.ndarray, counts: np.ndarray, skip_mask: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of candidate pairs, pairing row i with the `counts[i]` rows starting at `starts[i]`.

    Pairs are generated in rounds, beginning with the first few candidates of every row. Rows that the caller flags
    in `skip_mask` during iteration skip later rounds, which keeps the cost near linear for large duplicate groups.
    """
    active_rows = np.flatnonzero(counts > 0)
    offset = 0
    round_size = 2
    while len(active_rows):
        pair_counts = np.minimum(counts[active_rows] - offset, round_size)
        for batch in batch_slices(pair_counts, PAIR_BATCH_SIZE):
            yield np.repeat(active_rows[batch], pair_counts[batch]), concat_ranges(
                starts[active_rows[batch]] + offset, pair_counts[batch]
            )
        offset = offset + round_size
        round_size = round_size * 4
        active_rows = active_rows[counts[active_rows] > offset]
        if skip_mask is not None:
            active_rows = active_rows[~skip_mask[active_rows]]


def union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each row pair in place. Invariant: a row's label is its component's smallest index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != (grandparents := labels[labels])).any():
            labels[:] = grandparents


def _run_boundaries(columns: tuple[np.ndarray, ...]) -> np.ndarray:
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return is_boundary
