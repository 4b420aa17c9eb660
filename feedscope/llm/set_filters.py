"""Candidate filtering and verification for a Jaccard similarity join, applied to the sets within a single task.

Sets x and y have similarity at least t if and only if they share at least t / (1 + t) * (|x| + |y|) tokens. The
threshold is a fraction, so all bounds use integer arithmetic and pairs exactly at the threshold are never missed.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from feedscope.llm.arrays import (
    factorize,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    iter_pair_batches,
    concat_ranges,
    run_offsets,
    batch_slices,
    sorted_distinct,
    segment_sums,
    union_components,
)
from feedscope.llm.texts import Words

# An entry with more candidates than this skips pairwise filtering and joins their class, deferring to verification.
MAX_TESTED_PARTNERS = 4096

_TOKEN_BATCH_SIZE = 1 << 19


def prefix_sizes(sizes: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Return each set's prefix length for the prefix filter: similar sets must share a token in their prefixes."""
    return sizes - _min_overlap(sizes, similarity) + 1


def build_bitmaps(tokens: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Build a 128-bit bitmap per set, as two 64-bit halves.

    Each token flips one bit, so the Hamming distance between two bitmaps is a lower bound on the size of the sets'
    symmetric difference.
    """
    tokens = tokens.view(np.uint64)
    bit_idx, is_high = tokens & 63, tokens >> 6 & 1
    return [
        np.bitwise_xor.reduceat(half << bit_idx, starts)
        for half in (is_high ^ 1, is_high)
    ]


def candidate_classes(
    token: np.ndarray,
    size: np.ndarray,
    position: np.ndarray,
    bitmaps: Sequence[np.ndarray],
    similarity: Fraction,
) -> np.ndarray:
    """Assign a candidate class to each entry, where an entry is a `token` at a `position` in a set's prefix.

    For any two similar sets, the entries for their first shared token get the same class. Entries are sorted by
    token and size, so the length filter and the larger set's positional filter give each entry a contiguous range
    of candidates. These are then pruned by the bitmap filter and the smaller set's positional filter.
    """
    token_keys = factorize(token)[0] << 32
    order = np.argsort(token_keys | size)
    token_keys, size, bitmaps = (
        token_keys[order],
        size[order].astype(np.int64),
        [half[order] for half in bitmaps],
    )
    keys = token_keys | size
    remaining = size - position[order]
    row_idx = np.arange(len(order))
    overlap_ratio = similarity / (1 + similarity)
    max_size = remaining * overlap_ratio.denominator // overlap_ratio.numerator - size
    range_starts = np.searchsorted(keys, token_keys + _min_overlap(size, similarity))
    n_candidates = (
        np.minimum(
            np.searchsorted(keys, token_keys + np.minimum(max_size, size), "right"),
            row_idx,
        )
        - range_starts
    )

    skip_filters = n_candidates > MAX_TESTED_PARTNERS
    chained = row_idx[
        np.minimum.accumulate(np.where(skip_filters, range_starts, row_idx)[::-1])[::-1]
        < row_idx
    ]
    labels = row_idx.copy()
    edges = np.stack([chained, chained - 1])
    for larger, smaller in iter_pair_batches(
        range_starts, n_candidates * ~skip_filters
    ):
        larger, smaller = _apply_bitmap_filter(
            larger, smaller, size, bitmaps, overlap_ratio
        )
        is_new_edge = (
            remaining[smaller]
            >= _min_overlap(size[larger] + size[smaller], overlap_ratio)
        ) & (labels[larger] != labels[smaller])
        edges = np.hstack([edges, (larger[is_new_edge], smaller[is_new_edge])])
        if edges.size > len(labels) // 4:
            union_components(labels, *edges)
            edges = edges[:, :0]
    union_components(labels, *edges)
    classes = np.empty_like(labels)
    classes[order] = labels
    return classes


def has_earlier_match(
    words: Words, tiles: np.ndarray, is_open: np.ndarray, similarity: Fraction
) -> np.ndarray:
    """Flag texts selected by `is_open` whose word set is similar to an earlier text's in the same run of `tiles`."""
    token_keys = sorted_distinct(
        parent_indices(words.offsets) << 32 | factorize(words.column())[0]
    )
    offsets = run_offsets(token_keys >> 32)
    codes = token_keys & 0xFFFFFFFF
    size = np.diff(offsets)
    bitmaps = build_bitmaps(splitmix64(codes), offsets[:-1])
    overlap_ratio = similarity / (1 + similarity)
    tile_offsets = run_offsets(tiles)
    tile_starts = tile_offsets[parent_indices(tile_offsets)]
    has_match = np.zeros(len(tiles), bool)
    for later_idx, earlier_idx in iter_pair_batches(
        tile_starts, (np.arange(len(tiles)) - tile_starts) * is_open, has_match
    ):
        later_idx, earlier_idx = _apply_bitmap_filter(
            later_idx, earlier_idx, size, bitmaps, overlap_ratio
        )
        length_mask = np.minimum(size[later_idx], size[earlier_idx]) >= _min_overlap(
            size[later_idx] + size[earlier_idx], overlap_ratio
        )
        later_idx = later_idx[length_mask]
        earlier_idx = earlier_idx[length_mask]
        for batch in batch_slices(size[later_idx], _TOKEN_BATCH_SIZE):
            later = later_idx[batch]
            earlier = earlier_idx[batch]
            search_keys = (
                np.repeat(earlier << 32, size[later])
                | codes[concat_ranges(offsets[later], size[later])]
            )
            overlap = segment_sums(
                token_keys[np.searchsorted(token_keys, search_keys)] == search_keys,
                lengths_to_offsets(size[later]),
            )
            has_match[
                later[
                    overlap >= _min_overlap(size[later] + size[earlier], overlap_ratio)
                ]
            ] = True
    return has_match


def _min_overlap(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    return -(-sizes * ratio.numerator // ratio.denominator)


def _apply_bitmap_filter(
    left: np.ndarray,
    right: np.ndarray,
    size: np.ndarray,
    bitmaps: Sequence[np.ndarray],
    overlap_ratio: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs whose bitmap Hamming distance is within the maximum allowed symmetric difference."""
    max_diff_ratio = 1 - 2 * overlap_ratio
    distances = sum(
        np.bitwise_count(half[left] ^ half[right]) for half in bitmaps
    ).astype(np.int64)
    candidates = np.flatnonzero(
        distances * max_diff_ratio.denominator
        <= (size[left] + size[right]) * max_diff_ratio.numerator
    )
    return left[candidates], right[candidates]
