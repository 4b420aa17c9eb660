"""Near-duplicate detection with SimHash (Charikar, 2002), using pivot distance tables to prune candidate pairs.

By the triangle inequality, the distance between two fingerprints is at least the difference between their distances
to any pivot. A pair is therefore pruned as soon as that difference exceeds the threshold for one pivot, and the
exact Hamming distance is computed only for the remaining pairs.

Pivot filtering still costs a lookup per pair, so fingerprints are first bucketed into cells such that every close
pair shares a cell: when the bits are split into blocks, close pairs agree on most blocks (Manku, Jain and
Das Sarma, 2007).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from feedscope.llm.arrays import (
    run_start_mask,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    iter_pair_batches,
    union_components,
)
from feedscope.llm.clusters import find_clusters
from feedscope.llm.corpus import KEY, KEY_SCHEMA, Corpus
from feedscope.llm.dataflow import Columns, map_blocks, stored
from feedscope.llm.texts import NON_SPACE, Texts

HASH_SEED = 42
# Target number of fingerprints per cell. Cells skewed by many near duplicates are split into parts.
TARGET_CELL_ROWS = 64
PART_ROWS = 1024

_MAX_MASKS = 1000
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def with_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4, pivots: int = 32
) -> DataFrame:
    """Add a 64-bit `fingerprint`, a `component_id`, and an `is_first` flag for the first text in each component.

    Text is split on ASCII whitespace, with ASCII letters lowercased. A fingerprint bit is set if it is set in more
    than half of the XXH64 hashes of the space-joined shingles. A text shorter than `shingle_words` is one shingle.
    Fingerprints within Hamming distance `max_distance` are connected, and each connected component is identified
    by its minimum document id. Texts without words have fingerprint 0, so they are all duplicates of each other.
    """
    return _flag_near_duplicates(Corpus(docs), shingle_words, max_distance, pivots)


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4, pivots: int = 32
) -> DataFrame:
    """Keep only the first row of each `with_near_duplicates` component, dropping any copies of that row."""
    corpus = Corpus(docs)
    first_docs = _flag_near_duplicates(
        corpus, shingle_words, max_distance, pivots
    ).filter("is_first")
    return (
        first_docs
        if corpus.ids_are_unique
        else first_docs.dropDuplicates(["fingerprint"])
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, n_rows: int, max_distance: int, pivots: int
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints, with the same connected components as all close pairs.

    Skewed cells are split into parts, and each pair of parts is compared in its own tile. Each task emits only a
    spanning forest of its matches, so a large group of near duplicates never produces all of its pairs.
    """
    masks = enumerate(_blocking_masks(n_rows, max_distance))
    cells = [
        xxhash64(lit(mask_idx), col("fingerprint").bitwiseAND(mask))
        for mask_idx, mask in masks
    ]
    members = fingerprints.select("fingerprint", explode(array(*cells)).alias("cell"))
    skewed_cells = stored(
        members.groupBy("cell")
        .agg(ceil(count("*") / PART_ROWS).alias("parts"))
        .filter("parts > 1")
    )
    n_parts = coalesce("parts", lit(1))
    own_part = pmod(xxhash64("fingerprint"), n_parts)
    other_part = explode(sequence(lit(0).cast("long"), n_parts - 1))
    replicated = members.join(skewed_cells, "cell", "left").withColumn(
        "other", other_part
    )
    tile = xxhash64(
        "cell", least(own_part, "other"), greatest(own_part, "other")
    ).alias("tile")
    tiles = (
        replicated.filter((own_part != col("other")) | (n_parts == 1))
        .select(tile, "fingerprint")
        .repartition("tile")
    )
    find_edges = partial(
        _find_tile_edges,
        max_distance=max_distance,
        pivots=splitmix64(np.arange(1, pivots + 1)),
    )
    return map_blocks(
        tiles.sortWithinPartitions("tile"), find_edges, "a long, b long", whole="tile"
    ).distinct()


def _flag_near_duplicates(
    corpus: Corpus, shingle_words: int, max_distance: int, pivots: int
) -> DataFrame:
    if shingle_words < 1 or pivots < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingle_words and pivots must be positive, and max_distance from 0 to 63"
        )
    fingerprint_block = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints = stored(
        map_blocks(corpus.texts(), fingerprint_block, f"{KEY_SCHEMA}, fingerprint long")
    )
    distinct_fingerprints = fingerprints.select("fingerprint").distinct()
    clusters = find_clusters(
        find_near_duplicate_edges(
            distinct_fingerprints, corpus.n_rows, max_distance, pivots
        )
    )
    members = fingerprints.join(
        clusters.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("cluster", coalesce("cluster", "fingerprint"))
    # Materialize this side so that adaptive query execution can split the skewed join for a giant component.
    first_keys = stored(
        members.groupBy("cluster").agg(F.min(struct(*KEY)).alias("first"))
    )
    result_cols = col("first.doc_id").alias("component_id"), (
        col("first") == struct(*KEY)
    ).alias("is_first")
    return corpus.with_findings(
        members.join(first_keys, "cluster").select(*KEY, "fingerprint", *result_cols)
    )


def _compute_fingerprints(
    block: pa.RecordBatch, shingle_words: int
) -> Iterator[Columns]:
    words = Texts.of(block["text"]).lowered().words(NON_SPACE)
    shingle_starts, offsets = words.windows(shingle_words, or_whole=True)
    text_idx = parent_indices(offsets)

    # Write a single space after each word so that every shingle is a slice of the same buffer.
    word_starts = lengths_to_offsets(words.ends - words.starts + 1)
    buffer = np.full(word_starts[-1], ord(" "), np.uint8)
    is_word_byte = np.ones(word_starts[-1], bool)
    is_word_byte[word_starts[1:] - 1] = False
    buffer[is_word_byte] = words.data[words.inside]
    byte_ends = (
        word_starts[
            np.minimum(shingle_starts + shingle_words, words.offsets[text_idx + 1])
        ]
        - 1
    )
    shingles = map(
        buffer.tobytes().__getitem__,
        map(slice, word_starts[shingle_starts].tolist(), byte_ends.tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        len(shingle_starts),
    )

    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(text_idx << 8 | byte, minlength=256 * len(block))
        for byte in hash_bytes
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    fingerprints = np.packbits(
        2 * bit_counts > np.diff(offsets)[:, None], axis=1, bitorder="little"
    ).view("<i8")
    yield {**{name: block[name] for name in KEY}, "fingerprint": fingerprints.ravel()}


def _blocking_masks(n_rows: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that every close pair is equal under at least one of them.

    More blocks give smaller cells but require more masks.
    """
    n_blocks = max_distance + 1
    while (
        n_rows > TARGET_CELL_ROWS * 2 ** (64 * (n_blocks - max_distance) / n_blocks)
        and n_blocks < 64
        and comb(n_blocks + 1, max_distance) <= _MAX_MASKS
    ):
        n_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return (
        np.array(
            list(map(sum, combinations(block_masks, n_blocks - max_distance))),
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _find_tile_edges(
    block: pa.RecordBatch, max_distance: int, pivots: np.ndarray
) -> Iterator[Columns]:
    # Sort by tile and distance to the first pivot so that each row's candidates immediately follow it.
    fingerprints = block["fingerprint"].to_numpy().view(np.uint64)
    keys = 128 * np.cumsum(run_start_mask(block["tile"].to_numpy())) + np.bitwise_count(
        fingerprints ^ pivots[0]
    )
    order = np.lexsort((fingerprints, keys))
    fingerprints = fingerprints[order]
    keys = keys[order]
    row_idx = np.arange(len(block))
    pivot_distances = np.bitwise_count(pivots[1:, None] ^ fingerprints).view(np.int8)

    labels = row_idx.copy()
    for left, right in iter_pair_batches(
        row_idx + 1, np.searchsorted(keys, keys + max_distance, "right") - row_idx - 1
    ):
        candidates = np.flatnonzero(labels[left] != labels[right])
        for distances in pivot_distances:
            left, right = left[candidates], right[candidates]
            candidates = np.flatnonzero(
                np.abs(distances[left] - distances[right]) <= max_distance
            )
        left, right = left[candidates], right[candidates]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        union_components(labels, left[is_match], right[is_match])
    edges = np.sort(np.stack([fingerprints, fingerprints[labels]]).view(np.int64), 0)
    yield dict(zip("ab", edges[:, edges[0] != edges[1]], strict=True))
