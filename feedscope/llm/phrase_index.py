"""Build a positional inverted index of a corpus and search it for benchmark passages.

The index is partitioned by document. Each row is a segment: a few megabytes of documents and the postings for all
their words. This keeps posting lists short even for frequent terms, and lets a search run within each segment
without shuffling postings by term.
A word is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from feedscope.llm.arrays import (
    PAIR_BATCH_SIZE,
    factorize,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    batch_slices,
    sorted_distinct,
    stable_argsort,
)
from feedscope.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    Corpus,
    total_span_length,
    array_or_empty,
    collect_merged_spans,
)
from feedscope.llm.dataflow import Columns, map_blocks, stored
from feedscope.llm.texts import ALPHANUMERIC, Texts

SEGMENT_BYTES = 4 << 20
ITEM_BLOCK_BYTES = 1 << 20
MAX_BROADCAST_BYTES = 16 << 20

# `positions` holds the concatenated posting lists of all terms, as little-endian 32-bit word offsets in the segment.
_SEGMENT_SCHEMA = (
    "doc_id array<long>, version array<long>, n_words array<long>, "
    "terms array<binary>, frequencies array<int>, positions binary"
)
_MATCH_SCHEMA = (
    f"{KEY_SCHEMA}, item_id string, item_start long, start long, end long, gaps long"
)
_POSITION_MASK = 0xFFFFFFFF


def build_index(corpus: Corpus, path: str | None = None) -> DataFrame:
    """Build the positional inverted index, write it to a new table, and return that table."""

    def build_segment(block: pa.RecordBatch) -> Iterator[Columns]:
        words = Texts.of(block["text"]).lowered().words(ALPHANUMERIC)
        codes, terms = factorize(words.column())
        list_columns = {
            "n_words": np.diff(words.offsets),
            "terms": terms,
            "frequencies": np.bincount(codes),
        }
        list_columns.update({name: block[name] for name in KEY})
        row = {
            name: to_list_array(np.array([0, len(values)]), values)
            for name, values in list_columns.items()
        }
        yield {**row, "positions": [stable_argsort(codes).astype("<u4").tobytes()]}

    return stored(
        map_blocks(
            corpus.texts(), build_segment, _SEGMENT_SCHEMA, block_bytes=SEGMENT_BYTES
        ),
        path,
    )


def find_phrases(
    index: DataFrame, items: DataFrame, *, width: int = 13, slop: int = 0
) -> DataFrame:
    """Find all occurrences of each `width`-word window of the items' `text`. A shorter item is a single window.

    A match contains the window's words in order, with at most `slop` other words in between. Each result row has
    the document key, `item_id` as a string, the window's offset `item_start`, the document word span
    [`start`, `end`), and the number of `gaps` (0 for an exact phrase). Only the shortest match at each start
    position is returned.

    Items are grouped into blocks and joined to every segment. The blocks are broadcast if their total size is
    small, and are otherwise shuffled with the index in a salted sort-merge join.
    """
    if width < 1 or slop < 0:
        raise ValueError("width must be positive, and slop must not be negative")
    items = (
        items.select(col("item_id").cast("string"), "text")
        .filter(col("text").isNotNull())
        .distinct()
    )
    n_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")) + 32)).first()[
            0
        ]
        or 0
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(n_bytes // ITEM_BLOCK_BYTES + 1))
    blocks = items.groupBy(block_id).agg(
        collect_list(struct("item_id", "text")).alias("items")
    )

    use_broadcast = n_bytes <= MAX_BROADCAST_BYTES
    n_salts = 1 if use_broadcast else max(index.count(), 1)
    salted_blocks = blocks.select(
        explode(sequence(lit(0), lit(n_salts - 1))).alias("venue"), "items"
    )
    segments = index.withColumn("venue", pmod(F.hash(*KEY), lit(n_salts)))
    joined = (
        segments.join(broadcast(salted_blocks), "venue")
        if use_broadcast
        else salted_blocks.join(segments.hint("merge"), "venue")
    )
    return map_blocks(
        joined, partial(_search_segments, width=width, slop=slop), _MATCH_SCHEMA
    )


def with_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    width: int = 13,
    slop: int = 0,
    min_share: float = 0.05,
) -> DataFrame:
    """Add `n_words`, `hit_spans` (matched word spans), `n_hit`, `item_ids` and `contaminated` columns.

    A document is contaminated if it has matches and they cover at least `min_share` of its words. `item_ids` holds
    the distinct ids of the matching items, sorted as strings. Items without words never match. Items with a null
    id count toward the hits but are omitted from `item_ids`. Rows that share an id are treated as one item.
    """
    corpus = Corpus(docs)
    threshold = Fraction(min_share).limit_denominator(10_000)
    index = build_index(corpus)
    matches = stored(
        find_phrases(index, items, width=width, slop=slop).select(
            *KEY, "item_id", "start", "end"
        )
    )
    matched_items = matches.groupBy(*KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    hits = collect_merged_spans(matches.drop("item_id").distinct(), "hit_spans").join(
        matched_items, list(KEY)
    )
    word_counts = index.select(inline(arrays_zip(*KEY, "n_words")))
    result = corpus.with_findings(word_counts.join(hits, list(KEY), "left"))
    result = result.withColumns(
        {name: array_or_empty(name) for name in ("hit_spans", "item_ids")}
    )
    meets_threshold = (
        col("n_hit") * threshold.denominator >= col("n_words") * threshold.numerator
    )
    return result.withColumn("n_hit", total_span_length("hit_spans")).withColumn(
        "contaminated", (col("n_hit") > 0) & meets_threshold
    )


def _search_segments(
    meetings: pa.RecordBatch, width: int, slop: int
) -> Iterator[Columns]:
    for segment in meetings.to_struct_array():
        item_ids, item_texts = segment["items"].values.flatten()
        words = Texts.of(item_texts).lowered().words(ALPHANUMERIC)
        window_starts, window_offsets = words.windows(width, or_whole=True)
        item_idx = parent_indices(window_offsets)
        lengths = np.minimum(np.diff(words.offsets), width)[item_idx]

        # Load only the posting lists for terms in the items, as one sorted array of packed (term, position) keys.
        codes, vocabulary = factorize(words.column())
        term_idx = (
            pc.index_in(vocabulary.cast(pa.binary()), segment["terms"].values)
            .fill_null(-1)
            .to_numpy()
        )
        frequencies = np.append(segment["frequencies"].values.to_numpy(), 0)
        term_freqs = frequencies[term_idx]
        positions = np.frombuffer(segment["positions"].as_buffer(), "<u4")
        term_positions = positions[
            concat_ranges(lengths_to_offsets(frequencies)[term_idx], term_freqs)
        ]
        postings = np.append(
            parent_indices(lengths_to_offsets(term_freqs)) << 32 | term_positions,
            np.iinfo(np.int64).max,
        )

        missing_cumsum = lengths_to_offsets(term_freqs[codes] == 0)
        candidates = np.flatnonzero(
            missing_cumsum[window_starts + lengths] == missing_cumsum[window_starts]
        )
        doc_offsets = lengths_to_offsets(segment["n_words"].values.to_numpy())
        for window, start, end in _find_occurrences(
            postings,
            term_freqs,
            codes,
            window_starts[candidates],
            lengths[candidates],
            slop,
        ):
            doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
            in_doc = end <= doc_offsets[doc_idx + 1]
            window, start, end, doc_idx = (
                candidates[window[in_doc]],
                start[in_doc],
                end[in_doc],
                doc_idx[in_doc],
            )
            yield {
                **{name: segment[name].values.take(doc_idx) for name in KEY},
                "item_id": item_ids.take(item_idx[window]),
                "item_start": window_starts[window] - words.offsets[item_idx[window]],
                "start": start - doc_offsets[doc_idx],
                "end": end - doc_offsets[doc_idx],
                "gaps": end - start - lengths[window],
            }


def _find_occurrences(
    postings: np.ndarray,
    term_freqs: np.ndarray,
    codes: np.ndarray,
    window_starts: np.ndarray,
    lengths: np.ndarray,
    slop: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (window, start, end) matches. Window i spans `lengths[i]` codes from `window_starts[i]`.

    Candidate starts are the rarest term's postings minus its offset in the window. The remaining terms filter the
    candidates in ascending order of frequency, so few candidates, if any, probe the long posting lists.
    """

    def distance_to_next(term: np.ndarray, position: np.ndarray) -> np.ndarray:
        search_keys = term << 32 | position
        return postings[np.searchsorted(postings, search_keys)] - search_keys

    term_offsets = np.minimum(np.arange(lengths.max(initial=1)), lengths[:, None] - 1)
    offsets_by_freq = np.take_along_axis(
        term_offsets,
        np.argsort(term_freqs[codes[window_starts[:, None] + term_offsets]], 1),
        1,
    )
    rarest = codes[window_starts + offsets_by_freq[:, 0]]
    posting_starts = lengths_to_offsets(term_freqs)
    for batch in batch_slices(term_freqs[rarest] * (slop + 1), PAIR_BATCH_SIZE):
        window = batch.start + parent_indices(
            lengths_to_offsets(term_freqs[rarest[batch]])
        )
        anchors = (
            postings[
                concat_ranges(posting_starts[rarest[batch]], term_freqs[rarest[batch]])
            ]
            & _POSITION_MASK
        )
        starts = (anchors - offsets_by_freq[window, 0])[:, None] - np.arange(slop + 1)
        candidates = sorted_distinct((window[:, None] << 32 | starts)[starts >= 0])
        window = candidates >> 32
        start = candidates & _POSITION_MASK
        for offset in offsets_by_freq.T[1:]:
            within_slop = (
                distance_to_next(
                    codes[window_starts[window] + offset[window]],
                    start + offset[window],
                )
                <= slop
            )
            window = window[within_slop]
            start = start[within_slop]

        # Every term is within `slop` of its expected position. Verify the term order, which also gives the match end.
        end = start
        for offset in range(term_offsets.shape[1]):
            in_window = offset < lengths[window]
            gap = (
                distance_to_next(
                    codes[window_starts[window] + term_offsets[window, offset]], end
                )
                * in_window
            )
            is_valid = gap <= (slop - (end - start - offset) if offset else 0)
            window = window[is_valid]
            start = start[is_valid]
            end = (end + in_window)[is_valid] + gap[is_valid]
        yield window, start, end
