"""Remove passages that appear verbatim in an earlier document, using Rabin-Karp hashes of all word windows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedscope.llm.arrays import (
    factorize,
    first_occurrence_indices,
    parent_indices,
    from_list_array,
)
from feedscope.llm.corpus import (
    KEY_SCHEMA,
    Corpus,
    total_span_length,
    array_or_empty,
    collect_merged_spans,
)
from feedscope.llm.dataflow import (
    RECORDS_PER_BUCKET,
    Columns,
    map_blocks,
    map_packed_buckets,
    packed_schema,
    pack_by_bucket,
    stored,
    task_count,
    with_block_columns,
)
from feedscope.llm.texts import GOLDEN_RATIO_64, NON_SPACE, Texts

_AVG_WORD_BYTES = 6
_WINDOW_SCHEMA = packed_schema(
    hashes="long", doc_id="long", version="long", start="int", is_repeat="boolean"
)


def remove_repeated_words(docs: DataFrame, *, width: int = 13) -> DataFrame:
    """Remove duplicate passages from `text`, and add `removed_spans` (word offsets), `n_words` and `n_removed`.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is in a
    `width`-word window that also occurs in the input text of a document with a smaller id. First occurrences,
    duplicates within a single document or id, and texts shorter than `width` words are kept. Whitespace around a
    removed span is preserved, and null texts remain null.

    Every window is hashed and shuffled to a bucket, where its occurrences are counted. Two windows are considered
    equal if they have the same 64-bit hash and a second hash assigns them to the same bucket. Bucket size is fixed,
    so the false positive rate per window is about one in 10**13, regardless of corpus size.
    """
    if width < 1:
        raise ValueError("width must be positive")
    corpus = Corpus(docs)
    buckets = task_count(
        docs, corpus.n_bytes / _AVG_WORD_BYTES, RECORDS_PER_BUCKET // 2
    )
    windows = map_blocks(
        corpus.texts(),
        partial(_pack_window_hashes, width=width, buckets=buckets),
        _WINDOW_SCHEMA,
    )
    duplicates = stored(
        map_packed_buckets(
            windows, buckets, _find_duplicate_occurrences, f"{KEY_SCHEMA}, start int"
        )
    )
    spans = stored(
        collect_merged_spans(
            duplicates.withColumn("end", col("start") + width), "removed_spans"
        )
    )
    docs_with_spans = corpus.with_findings(spans).withColumn(
        "removed_spans", array_or_empty("removed_spans")
    )
    deduped = with_block_columns(
        docs_with_spans,
        _remove_word_spans,
        "text binary, n_words long",
        "text",
        "removed_spans",
    )
    return deduped.withColumns(
        {
            "text": col("text").cast("string"),
            "n_removed": total_span_length("removed_spans"),
        }
    )


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, width: int, base: int
) -> np.ndarray:
    """Compute the polynomial hash sum(values[start + j] * base**j) mod 2**64 of each window. `base` must be odd.

    Each hash is the difference of two prefix sums, rescaled to the window start, so its cost is independent of `width`.
    """

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumulative_prod(
            np.full(len(values), factor, np.uint64), include_initial=True
        )[:-1]

    prefix_sums = np.cumulative_sum(values * compute_powers(base), include_initial=True)
    return (prefix_sums[starts + width] - prefix_sums[starts]) * compute_powers(
        pow(base, -1, 1 << 64)
    )[starts]


def _pack_window_hashes(
    block: pa.RecordBatch, width: int, buckets: int
) -> Iterator[Columns]:
    """Hash a block's windows and pack them by destination bucket.

    A window that also occurs in an earlier document of the block is flagged `is_repeat` and partitioned by its own
    document id. This limits skew: even a very common passage reaches its hash bucket from only one document per block.
    """
    words = Texts.of(block["text"]).words(NON_SPACE)
    window_starts, offsets = words.windows(width)
    text_idx = parent_indices(offsets)
    word_hashes = words.hashes()
    hashes, bucket_hashes = (
        rolling_hashes(word_hashes, window_starts, width, base).view(np.int64)
        for base in (GOLDEN_RATIO_64, 3)
    )
    doc_id, (codes, _) = block["doc_id"].to_numpy()[text_idx], factorize(hashes)
    is_repeat = doc_id > doc_id[first_occurrence_indices(codes)][codes]
    yield pack_by_bucket(
        np.where(is_repeat, doc_id, bucket_hashes),
        buckets,
        hashes=hashes,
        doc_id=doc_id,
        version=block["version"].to_numpy()[text_idx],
        start=(window_starts - words.offsets[text_idx]).astype(np.int32),
        is_repeat=is_repeat,
    )


def _find_duplicate_occurrences(
    hashes: np.ndarray, is_repeat: np.ndarray, **places: np.ndarray
) -> Columns:
    codes, distinct_hashes = factorize(hashes)
    candidates = np.flatnonzero((np.bincount(codes) > 1)[codes] | is_repeat)
    codes = codes[candidates]
    doc_id = places["doc_id"][candidates]
    min_doc_id = np.full(len(distinct_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, codes, doc_id)
    duplicate_idx = candidates[(doc_id > min_doc_id[codes]) | is_repeat[candidates]]
    return {name: values[duplicate_idx] for name, values in places.items()}


def _remove_word_spans(block: pa.RecordBatch) -> Columns:
    texts = Texts.of(block["text"])
    words = texts.words(NON_SPACE)
    span_offsets, spans = from_list_array(block["removed_spans"])
    start, end = (
        words.offsets[parent_indices(span_offsets)] + bound.to_numpy()
        for bound in spans.flatten()
    )
    deduped_text = texts.without(
        words.starts[start], words.ends[end - 1], span_offsets
    ).column()
    return {
        "text": pc.if_else(block["text"].is_valid(), deduped_text, None),
        "n_words": np.diff(words.offsets),
    }
