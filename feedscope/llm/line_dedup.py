"""Near-duplicate line removal using an exact set-similarity join.

The filters follow Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008).
With each line's words sorted rarest first, two similar lines must share a word in their prefixes (prefix filter),
have similar sizes (length filter), and have enough words after the shared one (positional filter). The join runs in
three stages, each on fewer lines:

1. Deduplicate lines with identical words, keeping the first occurrence.
2. Shuffle prefix tokens with their line metadata, and assign lines that pass the filters to candidate groups.
3. Fetch the text of candidate lines only, and compare each with earlier lines until one matches.

Candidate pairs are generated only within tasks, in bounded batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from feedscope.llm.arrays import (
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_hashes,
    sorted_distinct,
    segment_sums,
    from_list_array,
)
from feedscope.llm.corpus import KEY, KEY_SCHEMA, Corpus, prevent_broadcast
from feedscope.llm.dataflow import (
    RECORDS_PER_BUCKET,
    Batches,
    Columns,
    blocks,
    map_blocks,
    map_packed_buckets,
    map_partitions,
    packed_schema,
    pack_by_bucket,
    stored,
    task_count,
    with_block_columns,
)
from feedscope.llm.set_filters import (
    build_bitmaps,
    candidate_classes,
    has_earlier_match,
    prefix_sizes,
)
from feedscope.llm.texts import NON_SPACE, Texts, Words

# A prefix token shared by this many lines is a hot key. To avoid skew, its lines are not shuffled to a single bucket;
# they form one candidate group without filtering.
CROWDED_LINES = 250_000
# Target size of each part when splitting a large candidate group.
PART_BYTES = 1 << 18

_LINE_KEY = (*KEY, "line")
_LINE_SCHEMA = f"{KEY_SCHEMA}, line int"
_LINE_SET_SCHEMA = f"{_LINE_SCHEMA}, digest_low long, digest_high long, size int, bits_low long, bits_high long, prefix binary"
_PREFIX_ENTRY_SCHEMA = packed_schema(
    **dict.fromkeys(("token", "bits_low", "bits_high", *KEY), "long"),
    **dict.fromkeys(("size", "position", "line"), "int"),
    is_crowded="boolean",
)
# Word counts are stored in a fixed-size, paged table indexed by the low bits of the word hash.
_SLOTS, _PAGE_SLOTS = 1 << 22, 1 << 13
# A token packs a word's frequency level above the low bits of its hash. Adding the line index on top gives a single
# integer sort key.
_HASH_BITS, _RARITY_BITS, _LINE_BITS = 46, 6, 11
_TOKEN_BITS = _HASH_BITS + _RARITY_BITS


def remove_similar_lines(docs: DataFrame, *, threshold: float = 0.8) -> DataFrame:
    """Remove near-duplicate lines from `text`, and add `removed_lines` (zero-based indices) and `n_lines`.

    Text is split into lines on line feeds and into words on ASCII whitespace, with A-Z lowercased. A line is removed
    if the Jaccard similarity between its word set and that of any earlier line is at least `threshold`, even if that
    earlier line is also removed. Lines are ordered by document id, then by position in the text; different texts with
    the same id are ordered by hash. Blank lines are always kept. A null text stays null and has no lines.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    similarity = Fraction(threshold).limit_denominator(10_000)
    corpus = Corpus(docs)
    broadcast = docs.sparkSession.sparkContext.broadcast
    texts = corpus.texts()

    # Hash collisions in the count table are harmless, since any global word order gives the same result.
    counts = _count_hash_slots(
        docs.select("text"), lambda block: _split_words(block["text"]).hashes()
    )
    rarity = broadcast(
        np.minimum(2 * np.log2(counts + 1), (1 << _RARITY_BITS) - 1).astype(np.uint8)
    )
    lines = map_blocks(
        texts,
        partial(_build_line_sets, rarity=rarity, similarity=similarity),
        _LINE_SET_SCHEMA,
    )
    first_occurrence = F.min(
        struct(*lines.drop("digest_low", "digest_high").columns)
    ).alias("first")
    sets = stored(
        lines.groupBy("digest_low", "digest_high")
        .agg(first_occurrence)
        .select("first.*")
    )

    counts = _count_hash_slots(
        sets.select("prefix"),
        lambda block: Texts.of(block["prefix"]).data.view(np.uint64),
    )
    buckets = task_count(docs, counts.sum(dtype=float), RECORDS_PER_BUCKET // 2)
    hot_slots = broadcast(counts > counts.mean(dtype=float) + CROWDED_LINES)
    entries = map_blocks(
        sets,
        partial(_prefix_entries, crowded=hot_slots, buckets=buckets),
        _PREFIX_ENTRY_SCHEMA,
    )
    candidates = map_packed_buckets(
        entries,
        buckets,
        partial(_assign_candidate_groups, similarity=similarity),
        f"{_LINE_SCHEMA}, group long",
    )

    duplicates = _find_duplicate_lines(_with_line_texts(candidates, texts), similarity)
    line_status = sets.select(*_LINE_KEY).unionByName(
        duplicates.withColumnRenamed("line", "gone"), allowMissingColumns=True
    )
    retained_lines = line_status.groupBy(*KEY).agg(
        array_except(collect_list("line"), collect_set("gone")).alias("kept")
    )
    # Join the retained indices as `removed_lines`, which the output overwrites, to avoid a column name collision.
    annotated = corpus.with_findings(
        stored(retained_lines).withColumnRenamed("kept", "removed_lines")
    )
    schema = "text string, removed_lines array<int>, n_lines long"
    return with_block_columns(
        annotated, _remove_lines, schema, "text", col("removed_lines").alias("kept")
    )


def _split_words(column: pa.Array) -> Words:
    return Texts.of(column).lowered().words(NON_SPACE)


def _split_lines(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    return from_list_array(pc.split_pattern(column, "\n"))


def _low_bits(values: np.ndarray, modulus: int) -> np.ndarray:
    return values.view(np.int64) & (modulus - 1)


def _count_hash_slots(
    frame: DataFrame, hash_func: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Count hashes per slot across all rows, computing partial counts per partition and merging them by page."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(_SLOTS, np.uint32)
        for block in blocks(batches):
            np.add.at(counts, _low_bits(hash_func(block), _SLOTS), np.uint32(1))
        slots = np.flatnonzero(counts > 0)
        page_offsets = np.searchsorted(slots, np.arange(0, _SLOTS + 1, _PAGE_SLOTS))
        yield {
            "page": np.arange(len(page_offsets) - 1),
            "slots": to_list_array(page_offsets, slots),
            "counts": to_list_array(page_offsets, counts[slots]),
        }

    def merge_counts(batches: Batches) -> Iterator[Columns]:
        counts, pages = np.zeros(_SLOTS, np.int64), set()
        for batch in batches:
            np.add.at(
                counts,
                batch["slots"].flatten().to_numpy(),
                batch["counts"].flatten().to_numpy(),
            )
            pages.update(batch["page"].to_numpy().tolist())
        totals = counts.reshape(-1, _PAGE_SLOTS)[sorted(pages)].astype(np.float32)
        yield {"page": sorted(pages), "counts": [page.tobytes() for page in totals]}

    partial_counts = map_partitions(
        frame, count_partition, "page int, slots array<int>, counts array<long>"
    )
    table = map_partitions(
        partial_counts.repartition("page"), merge_counts, "page int, counts binary"
    ).toArrow()
    counts = np.zeros((_SLOTS // _PAGE_SLOTS, _PAGE_SLOTS), np.float32)
    for page, totals in zip(*table.to_pydict().values(), strict=True):
        counts[page] = np.frombuffer(totals, np.float32)
    return counts.ravel()


def _build_line_sets(
    block: pa.RecordBatch, rarity: Broadcast, similarity: Fraction
) -> Iterator[Columns]:
    """Yield the word digest, set size, bitmap and token prefix of each non-blank line."""
    line_offsets, lines = _split_lines(block["text"])
    line_to_doc = parent_indices(line_offsets)
    for chunk_start in range(0, len(lines), 1 << _LINE_BITS):
        words = _split_words(lines.slice(chunk_start, 1 << _LINE_BITS))
        hashes = words.hashes()
        frequency_levels = rarity.value[_low_bits(hashes, _SLOTS)].astype(np.int64)
        tokens = frequency_levels << _HASH_BITS | _low_bits(hashes, 1 << _HASH_BITS)
        tokens = sorted_distinct(parent_indices(words.offsets) << _TOKEN_BITS | tokens)
        sizes = np.diff(
            np.searchsorted(tokens >> _TOKEN_BITS, np.arange(len(words.offsets)))
        )
        tokens = _low_bits(tokens, 1 << _TOKEN_BITS)
        non_blank = np.flatnonzero(sizes)
        sizes, doc_indices = sizes[non_blank], line_to_doc[chunk_start + non_blank]
        starts = lengths_to_offsets(sizes)[:-1]
        prefix_lengths = prefix_sizes(sizes, similarity)
        bits_low, bits_high = build_bitmaps(tokens, starts)
        yield {
            **{name: block[name].take(doc_indices) for name in KEY},
            "line": chunk_start + non_blank - line_offsets[doc_indices],
            "digest_low": segment_sums(hashes, words.offsets)[non_blank].view(np.int64),
            "digest_high": segment_sums(splitmix64(hashes), words.offsets)[
                non_blank
            ].view(np.int64),
            "size": sizes,
            "bits_low": bits_low.view(np.int64),
            "bits_high": bits_high.view(np.int64),
            "prefix": Texts(
                tokens[concat_ranges(starts, prefix_lengths)].view(np.uint8),
                8 * lengths_to_offsets(prefix_lengths),
            ).column(),
        }


def _prefix_entries(
    sets: pa.RecordBatch, crowded: Broadcast, buckets: int
) -> Iterator[Columns]:
    prefixes, sets = Texts.of(sets["prefix"]), sets.drop_columns("prefix")
    token = prefixes.data.view(np.int64)
    prefix_lengths = np.diff(prefixes.offsets) // 8
    fields = {
        name: np.repeat(sets[name].to_numpy(), prefix_lengths)
        for name in sets.schema.names
    }
    is_hot_key = crowded.value[_low_bits(token, _SLOTS)]
    position = concat_ranges(0, prefix_lengths).astype(np.int32)
    partition_keys = np.where(is_hot_key, fields["doc_id"], token)
    yield pack_by_bucket(
        partition_keys,
        buckets,
        token=token,
        position=position,
        is_crowded=is_hot_key,
        **fields,
    )


def _assign_candidate_groups(
    similarity: Fraction, is_crowded: np.ndarray, **entries: np.ndarray
) -> Columns:
    """Assign lines to the candidate groups in which they may have a match.

    A group's id is the hash of one of its line keys, so lines that share many prefix tokens are compared only once.
    Hot keys skip filtering and use the token as the group id.
    """
    regular_rows = np.flatnonzero(~is_crowded)
    hot_rows = np.flatnonzero(is_crowded)
    token, size, position = (
        entries[name][regular_rows] for name in ("token", "size", "position")
    )
    bitmaps = [
        entries[name][regular_rows].view(np.uint64)
        for name in ("bits_low", "bits_high")
    ]
    classes = candidate_classes(token, size, position, bitmaps, similarity)
    has_candidates = np.bincount(classes)[classes] > 1
    members = regular_rows[has_candidates]
    classes = classes[has_candidates]
    group_ids = np.full(len(regular_rows), np.iinfo(np.int64).max)
    np.minimum.at(
        group_ids, classes, row_hashes(*(entries[name][members] for name in _LINE_KEY))
    )
    line_keys = {
        name: entries[name][np.append(members, hot_rows)] for name in _LINE_KEY
    }
    return {
        **line_keys,
        "group": np.append(group_ids[classes], entries["token"][hot_rows]),
    }


def _with_line_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    def extract_lines(block: pa.RecordBatch) -> Iterator[Columns]:
        (line_offsets, lines), (ref_offsets, line_refs) = _split_lines(
            block["text"]
        ), from_list_array(block["wanted"])
        doc_indices, (line, group) = parent_indices(ref_offsets), line_refs.flatten()
        keys = {name: block[name].take(doc_indices) for name in KEY}
        yield {
            **keys,
            "line": line,
            "group": group,
            "text": lines.take(line_offsets[doc_indices] + line.to_numpy()),
        }

    candidates_by_doc = candidates.groupBy(*KEY).agg(
        collect_set(struct("line", "group")).alias("wanted")
    )
    joined = texts.join(prevent_broadcast(stored(candidates_by_doc)), list(KEY))
    return stored(
        map_blocks(joined, extract_lines, f"{_LINE_SCHEMA}, group long, text string")
    )


def _find_duplicate_lines(candidates: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the lines that are similar to an earlier line in any of their candidate groups.

    Large groups are split into parts, and a line with no match in its own part is replicated to probe all the others.
    Even in a group of near duplicates, each part leaves one unmatched line, so the probe count would be quadratic in
    the group size. Unmatched lines are therefore compared with each other first, repeating while each round at least
    halves the probe count, and only the remaining lines are replicated.
    """
    large_groups = _find_large_groups(candidates)
    if large_groups.isEmpty():
        return _matches(
            candidates.withColumns({"part": lit(0), "is_open": lit(True)}), similarity
        )
    salted = _split_large_groups(candidates, large_groups)
    match_frames = [stored(_matches(salted, similarity))]
    reference_lines = salted.filter("parts > 1")
    n_reference_lines, n_probes = large_groups.agg(
        F.sum("lines"), F.sum(col("lines") * (col("parts") - 1.0))
    ).first()
    unmatched = reference_lines
    while True:
        unmatched = stored(
            unmatched.join(prevent_broadcast(match_frames[-1]), list(_LINE_KEY), "anti")
        )
        prev_n_probes = n_probes
        n_probes = unmatched.agg(F.sum(col("parts") - 1.0)).first()[0] or 0
        if not n_reference_lines < n_probes <= prev_n_probes / 2:
            break
        remaining = unmatched.select(*candidates.columns)
        match_frames.append(
            stored(
                _matches(
                    _split_large_groups(remaining, _find_large_groups(remaining)),
                    similarity,
                )
            )
        )
    other_parts = explode(
        array_remove(sequence(lit(0).cast("long"), col("parts") - 1), col("part"))
    )
    cross_part_rows = unmatched.withColumn("part", other_parts).unionByName(
        reference_lines.withColumn("is_open", lit(False))
    )
    return reduce(DataFrame.union, match_frames, _matches(cross_part_rows, similarity))


def _find_large_groups(candidates: DataFrame) -> DataFrame:
    """Return the groups that need splitting, with their number of `parts` and `lines`."""
    estimated_bytes = F.sum(least(octet_length("text") + 64, lit(PART_BYTES // 16)))
    sizes = candidates.groupBy("group").agg(
        ceil(estimated_bytes / PART_BYTES).alias("parts"), count("*").alias("lines")
    )
    return stored(sizes.filter("parts > 1"))


def _split_large_groups(candidates: DataFrame, large_groups: DataFrame) -> DataFrame:
    salt = pmod(xxhash64(*_LINE_KEY), coalesce("parts", lit(1)))
    return candidates.join(large_groups.drop("lines"), "group", "left").withColumns(
        {"part": salt, "is_open": lit(True)}
    )


def _matches(rows: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the probe lines (`is_open`) that are similar to an earlier line in the same group and part."""

    def verify_candidates(block: pa.RecordBatch) -> Iterator[Columns]:
        tile_ids = block["tile"].to_numpy()
        is_probe = block["is_open"].to_numpy(zero_copy_only=False)
        is_duplicate = has_earlier_match(
            _split_words(block["text"]), tile_ids, is_probe, similarity
        )
        yield {name: block[name].filter(is_duplicate) for name in _LINE_KEY}

    partitioned = rows.select(
        xxhash64("group", "part").alias("tile"), *_LINE_KEY, "text", "is_open"
    ).repartition("tile")
    return map_blocks(
        partitioned.sortWithinPartitions("tile", *_LINE_KEY),
        verify_candidates,
        _LINE_SCHEMA,
        whole="tile",
    )


def _remove_lines(block: pa.RecordBatch) -> Columns:
    (line_offsets, lines), (retained_offsets, retained_lines) = _split_lines(
        block["text"]
    ), from_list_array(block["kept"])
    keep_mask = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() == 0
    keep_mask[
        line_offsets[parent_indices(retained_offsets)] + retained_lines.to_numpy()
    ] = True
    text = pc.binary_join(
        to_list_array(
            lengths_to_offsets(keep_mask)[line_offsets], lines.filter(keep_mask)
        ),
        pa.scalar("\n", lines.type),
    )
    return {
        "text": pc.if_else(block["text"].is_valid(), text, None),
        "removed_lines": to_list_array(
            lengths_to_offsets(~keep_mask)[line_offsets],
            concat_ranges(0, np.diff(line_offsets))[~keep_mask],
        ),
        "n_lines": np.diff(line_offsets),
    }
