"""Exact substring deduplication across documents using suffix arrays (after Lee et al., 2022).

A corpus-wide suffix array does not fit on one machine, so the text is first sharded to co-locate identical windows.
A window's anchor is its minimizer: the minimum hash of its fixed-length substrings. Identical windows have the same
anchor, and about a dozen adjacent windows share one. Windows whose anchor is unique to one document cannot be
duplicates. The rest are partitioned by the text chunk where their anchor first occurs, which keeps a copied passage
contiguous. A per-shard suffix array then groups identical windows. Anchors are only used for partitioning;
duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    unhex,
    when,
)

from feedscope.llm.arrays import (
    run_start_mask,
    factorize,
    first_occurrence_indices,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_hashes,
    run_offsets,
    from_list_array,
)
from feedscope.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    Corpus,
    total_span_length,
    prevent_broadcast,
    array_or_empty,
    collect_merged_spans,
)
from feedscope.llm.dataflow import (
    MAX_TASKS,
    RECORDS_PER_BUCKET,
    Columns,
    map_blocks,
    map_packed_buckets,
    map_by_bucket,
    packed_schema,
    pack_by_bucket,
    stored,
    task_count,
    with_block_columns,
)
from feedscope.llm.suffix_array import suffix_array
from feedscope.llm.texts import GOLDEN_RATIO_64, Texts, uint64_read_plan, sliding_uint64

STRETCH_BYTES = 256
MAX_SHARD_BYTES = 2 << 20

_ARRAY_BYTES = 1 << 19
_TASK_BYTES = 4 << 20
_CACHED_WINDOWS = 1 << 14
# Anchor roles within a block: _ALONE if only one document has it, else _LEADER for the first occurrence and _FOLLOWER after.
_ALONE, _LEADER, _FOLLOWER = range(3)
_ANCHOR_SCHEMA = packed_schema(
    anchor="long",
    doc_id="long",
    version="long",
    start="int",
    windows="int",
    role="byte",
)
_SHARED_ANCHOR_SCHEMA = f"{KEY_SCHEMA}, start int, end int, anchor long, shard long"
_RANGES_SCHEMA = (
    f"{KEY_SCHEMA}, ranges array<struct<shard: long, start: int, end: int>>"
)
_PASSAGE_SCHEMA = f"{KEY_SCHEMA}, place int, shard long, text binary"
_WINDOW_OWNER_SCHEMA = "passage binary, start int, end int, owner long"


def remove_repeated_bytes(docs: DataFrame, *, width: int = 50) -> DataFrame:
    """Deduplicate substrings, adding `removed_spans` (UTF-8 byte ranges), `n_removed` and the remaining bytes as `kept`.

    A byte is removed if it lies in a window of `width` bytes that also occurs in the input text of a document with
    a smaller id. First occurrences, repeats within one document or id, and texts shorter than `width` are preserved.
    `kept` is binary because a span may end inside a character; it is empty for a null text.
    """
    if width < 1:
        raise ValueError("width must be positive")
    corpus = Corpus(docs)
    duplicates = _find_duplicate_windows(
        corpus.texts(), corpus.n_bytes, width, (width + 1) // 2
    )
    spans = stored(
        collect_merged_spans(
            duplicates.withColumn("end", col("end") + (width - 1)), "removed_spans"
        )
    )
    annotated = corpus.with_findings(spans).withColumn(
        "removed_spans", array_or_empty("removed_spans")
    )
    deduplicated = with_block_columns(
        annotated, _remove_byte_spans, "kept binary", "text", "removed_spans"
    )
    return deduplicated.withColumn("n_removed", total_span_length("removed_spans"))


def _find_duplicate_windows(
    texts: DataFrame, n_bytes: int, width: int, anchor_bytes: int
) -> DataFrame:
    """Return document keys with the ranges [`start`, `end`) of windows first seen under a smaller id, `owner`.

    Identical passages are deduplicated within each shard, keeping the minimum id. If near-duplicates still make a
    shard oversized, its passages are repartitioned with whole windows as anchors. Each shard then receives only
    windows that occur in its own text chunk, so its size no longer depends on the number of documents.
    """
    passages = _extract_passages(
        texts, _find_shared_ranges(texts, n_bytes, width, anchor_bytes), width
    )
    passages = stored(passages.withColumn("passage", unhex(sha2("text", 256))))
    distinct = stored(
        passages.groupBy("passage", "shard", "text").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    shard_sizes = distinct.groupBy("shard").agg(F.sum(length("text")).alias("size"))
    is_skewed = (col("size") > MAX_SHARD_BYTES) & lit(anchor_bytes < width)
    total_bytes, skewed_bytes = shard_sizes.agg(
        F.sum("size"), F.sum(when(is_skewed, col("size")))
    ).first()

    def find_owners(shards: DataFrame) -> DataFrame:
        partitioned = shards.repartition(
            min(task_count(texts, total_bytes or 0, _TASK_BYTES), MAX_TASKS), "shard"
        )
        block_fn = partial(_find_window_owners, width=width)
        return map_blocks(
            partitioned.sortWithinPartitions("shard"),
            block_fn,
            _WINDOW_OWNER_SCHEMA,
            block_bytes=_ARRAY_BYTES,
            whole="shard",
        )

    if skewed_bytes:
        skewed_shards = stored(shard_sizes.filter(is_skewed))
        skewed_passages = stored(
            distinct.join(skewed_shards, "shard", "semi").withColumn(
                "version", monotonically_increasing_id()
            )
        )
        skewed_duplicates = _find_duplicate_windows(
            skewed_passages.select(*KEY, "text").sortWithinPartitions(*KEY),
            skewed_bytes,
            width,
            width,
        )
        earlier_owners = skewed_duplicates.join(skewed_passages, "version").select(
            "passage", "start", "end", "owner"
        )
        passage_owners = skewed_passages.select(
            "passage", lit(0), length("text") - (width - 1), "doc_id"
        )
        owners = (
            find_owners(distinct.join(skewed_shards, "shard", "anti"))
            .union(earlier_owners)
            .union(passage_owners)
        )
    else:
        owners = find_owners(distinct)
    duplicates = passages.join(stored(owners), "passage").filter(
        col("owner") < col("doc_id")
    )
    return duplicates.select(
        *KEY,
        *[(col("place") + col(bound)).alias(bound) for bound in ("start", "end")],
        "owner",
    )


def _find_shared_ranges(
    texts: DataFrame, n_bytes: int, width: int, anchor_bytes: int
) -> DataFrame:
    """Return document keys with the maximal `ranges` of windows assigned to the same shard.

    To limit skew, only one document per block sends an anchor to that anchor's bucket. The others look up their
    shard with a join, which adaptive query execution can split if an anchor is a hot key.
    """
    buckets = task_count(
        texts, 2 * n_bytes / (width - anchor_bytes + 2), RECORDS_PER_BUCKET
    )
    anchors = map_blocks(
        texts,
        partial(_pack_anchors, width=width, anchor_bytes=anchor_bytes, buckets=buckets),
        _ANCHOR_SCHEMA,
    )
    shared = stored(
        map_packed_buckets(
            anchors, buckets, _find_shared_anchors, _SHARED_ANCHOR_SCHEMA
        )
    )
    assigned = shared.filter("shard IS NOT NULL")
    unassigned = shared.filter("shard IS NULL").drop("shard")
    shard_lookup = stored(
        assigned.filter("anchor IS NOT NULL").select("anchor", "shard").distinct()
    )
    runs = assigned.unionByName(unassigned.join(shard_lookup, "anchor")).select(
        *KEY, "shard", "start", "end"
    )
    return map_by_bucket(
        runs.withColumn("bucket", pmod(F.hash(*KEY), lit(buckets))),
        buckets,
        _merge_adjacent_runs,
        _RANGES_SCHEMA,
    )


def _pack_anchors(
    block: pa.RecordBatch, width: int, anchor_bytes: int, buckets: int
) -> Iterator[Columns]:
    """Emit one record per run of windows with the same anchor, packed by bucket."""
    texts = Texts.of(block["text"])
    minimizers = _compute_minimizers(texts.data, width, anchor_bytes)
    is_run_start = np.append(run_start_mask(minimizers), True)
    is_run_start[texts.offsets] = True
    boundaries = np.flatnonzero(is_run_start)
    text_idx = parent_indices(np.searchsorted(boundaries, texts.offsets))
    n_windows = (
        np.minimum(boundaries[1:], texts.offsets[text_idx + 1] - width + 1)
        - boundaries[:-1]
    )
    starts = boundaries[:-1][n_windows > 0]
    text_idx = text_idx[n_windows > 0]
    n_windows = n_windows[n_windows > 0]

    anchor = minimizers[starts].view(np.int64)
    doc_id = block["doc_id"].to_numpy()[text_idx]
    codes = factorize(anchor)[0]
    role = np.full(len(anchor), _FOLLOWER, np.int8)
    role[first_occurrence_indices(codes)] = _LEADER
    role[~_is_shared(codes, doc_id)] = _ALONE
    yield pack_by_bucket(
        np.where(role == _FOLLOWER, doc_id, anchor),
        buckets,
        anchor=anchor,
        doc_id=doc_id,
        version=block["version"].to_numpy()[text_idx],
        start=(starts - texts.offsets[text_idx]).astype(np.int32),
        windows=n_windows.astype(np.int32),
        role=role,
    )


def _compute_minimizers(data: np.ndarray, width: int, anchor_bytes: int) -> np.ndarray:
    """Compute the minimizer (anchor) of the window at every position, in chunks that fit the CPU cache."""
    uint64s = sliding_uint64(np.append(data, np.zeros(width, np.uint8)))
    minimizers = np.empty(len(data), np.uint64)
    for start in range(0, len(minimizers), _CACHED_WINDOWS):
        count = min(_CACHED_WINDOWS, len(minimizers) - start) + width - anchor_bytes
        hashes = np.uint64(0)
        chunk = uint64s[start : start + count + anchor_bytes].copy()
        for offset, shift in uint64_read_plan(anchor_bytes):
            values = chunk[offset : offset + count]
            hashes = (
                hashes
                ^ (hashes >> 32)
                ^ (values << shift >> shift if shift else values)
            ) * GOLDEN_RATIO_64
        span = 1
        while step := min(span, width - anchor_bytes + 1 - span):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        minimizers[start : start + len(hashes)] = hashes
    return minimizers


def _is_shared(
    codes: np.ndarray, doc_id: np.ndarray, known: np.ndarray | bool = False
) -> np.ndarray:
    """Return a mask of rows whose anchor occurs in multiple documents or is flagged as shared on any row by `known`."""
    shared = np.zeros(len(codes), bool)
    shared[
        codes[known | (doc_id != doc_id[first_occurrence_indices(codes)][codes])]
    ] = True
    return shared[codes]


def _find_shared_anchors(
    anchor: np.ndarray, role: np.ndarray, **places: np.ndarray
) -> Columns:
    """Return occurrences of cross-document anchors. `shard` is null for _FOLLOWER rows, and `anchor` for _ALONE rows."""
    codes, _ = factorize(anchor)
    rows = np.flatnonzero(_is_shared(codes, places["doc_id"], role != _ALONE))
    rows = rows[
        np.lexsort(
            [
                column[rows]
                for column in (
                    places["start"],
                    places["version"],
                    places["doc_id"],
                    codes,
                )
            ]
        )
    ]
    doc_id, version, start, n_windows = (
        places[name][rows] for name in (*KEY, "start", "windows")
    )
    anchor_offsets = run_offsets(codes[rows])
    chunk_hashes = row_hashes(doc_id, version, start // STRETCH_BYTES)
    return {
        "doc_id": doc_id,
        "version": version,
        "start": start,
        "end": start + n_windows,
        "anchor": pa.array(anchor[rows], mask=role[rows] == _ALONE),
        "shard": pa.array(
            chunk_hashes[anchor_offsets[parent_indices(anchor_offsets)]],
            mask=role[rows] == _FOLLOWER,
        ),
    }


def _merge_adjacent_runs(runs: pa.Table) -> Columns:
    """Sort the window runs of each document key and merge adjacent runs assigned to the same shard."""
    order = np.lexsort(
        [runs[name].to_numpy() for name in ("start", "version", "doc_id")]
    )
    doc_id, version, shard, start, end = (
        runs[name].to_numpy()[order] for name in (*KEY, "shard", "start", "end")
    )
    # Gaps and islands: start minus the total length of all preceding runs is constant until there is a gap.
    merged_offsets = run_offsets(
        doc_id, version, shard, start - lengths_to_offsets(end - start)[:-1]
    )
    first_idx = merged_offsets[:-1]
    last_idx = merged_offsets[1:] - 1
    ranges = pa.StructArray.from_arrays(
        [shard[first_idx], start[first_idx], end[last_idx]], ["shard", "start", "end"]
    )
    range_offsets = run_offsets(doc_id[first_idx], version[first_idx])
    key_idx = first_idx[range_offsets[:-1]]
    return {
        "doc_id": doc_id[key_idx],
        "version": version[key_idx],
        "ranges": to_list_array(range_offsets, ranges),
    }


def _extract_passages(texts: DataFrame, shared: DataFrame, width: int) -> DataFrame:
    """Extract the `text` of each window range and its byte offset in the document (`place`), splitting long ranges."""

    def extract_block(block: pa.RecordBatch) -> Iterator[Columns]:
        range_offsets, ranges = from_list_array(block["ranges"])
        shard, start, end = (field.to_numpy() for field in ranges.flatten())
        max_windows = 2 * STRETCH_BYTES
        source = Texts.of(block["text"])
        n_passages = -((start - end) // max_windows)
        range_idx = parent_indices(lengths_to_offsets(n_passages))
        text_idx = parent_indices(range_offsets)[range_idx]
        offset = start[range_idx] + max_windows * concat_ranges(0, n_passages)
        excerpts = source.excerpts(
            source.offsets[text_idx] + offset,
            np.minimum(end[range_idx] - offset, max_windows) + width - 1,
        )
        keys = {name: block[name].take(text_idx) for name in KEY}
        yield {
            **keys,
            "place": offset,
            "shard": shard[range_idx],
            "text": excerpts.column(),
        }

    return map_blocks(
        texts.join(prevent_broadcast(shared), list(KEY)),
        extract_block,
        _PASSAGE_SCHEMA,
        block_bytes=_ARRAY_BYTES,
    )


def _find_window_owners(passages: pa.RecordBatch, width: int) -> Iterator[Columns]:
    """Yield each passage's window runs with their owner, the minimum `doc_id` of any passage containing the window."""
    texts = Texts.of(passages["text"])
    passage_idx = parent_indices(texts.offsets)
    is_window = np.arange(len(passage_idx)) + width <= texts.offsets[passage_idx + 1]
    suffixes = suffix_array(texts)
    suffixes = suffixes[is_window[suffixes]]
    uint64s = sliding_uint64(texts.data)
    is_group_start = np.zeros(len(suffixes), bool)
    for offset, shift in uint64_read_plan(width):
        is_group_start |= run_start_mask(uint64s[suffixes + offset] << shift)
    min_doc_ids = np.minimum.reduceat(
        passages["doc_id"].to_numpy()[passage_idx[suffixes]],
        np.flatnonzero(is_group_start),
    )
    owner = np.zeros(len(passage_idx), np.int64)
    owner[suffixes] = min_doc_ids[np.cumsum(is_group_start) - 1]

    runs = run_offsets(passage_idx, is_window, owner)
    starts = runs[:-1][is_window[runs[:-1]]]
    ends = runs[1:][is_window[runs[:-1]]]
    base = texts.offsets[passage_idx[starts]]
    passage_hashes = passages["passage"].take(passage_idx[starts])
    yield {
        "passage": passage_hashes,
        "start": starts - base,
        "end": ends - base,
        "owner": owner[starts],
    }


def _remove_byte_spans(block: pa.RecordBatch) -> Columns:
    texts, (span_offsets, spans) = Texts.of(block["text"]), from_list_array(
        block["removed_spans"]
    )
    starts, ends = (
        texts.offsets[parent_indices(span_offsets)] + bound.to_numpy()
        for bound in spans.flatten()
    )
    return {"kept": texts.without(starts, ends, span_offsets).column()}
