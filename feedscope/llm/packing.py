"""Pack tokenized documents into fixed-length sequences with little padding and few document splits."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from feedscope.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from feedscope.llm.bpe import (
    BLOCK_BYTES,
    BroadcastTokenizer,
    token_ids,
    valid_utf8_text,
)
from feedscope.llm.cutting_stock import solve_cutting_stock
from feedscope.llm.dataflow import Columns, map_blocks, stored
from feedscope.llm.ranking import with_group_rank, uniform
from feedscope.llm.texts import Texts

ID_BYTES = 4

_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
_SLOT_COLUMNS = ("slot_length", "first_rank", "copies", "first_sequence", "offset")


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    *,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    max_padding: float = 0.01,
    payload: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Tokenize documents, split them into pieces, and assign each piece a position in a sequence.

    Returns one row per piece with `doc_id`, `start`, `length`, `ids`, `doc_tokens`, `sequence_id` and `offset`.

    Each document is encoded as its token ids followed by `end_id`; null or empty text yields only `end_id`. Documents
    are initially split only where they exceed `capacity`. A packing plan is computed from the histogram of piece
    lengths, and the r-th piece of each length fills the plan's r-th slot for that length. If the padding ratio would
    exceed `max_padding`, short pieces are split at progressively smaller strides until it is within the limit.

    `ids` holds little-endian unsigned 32-bit integers. `payload` transforms it before the shuffle, for example into a
    checksum when only the layout is needed. Rows with a duplicate or null `doc_id` are also packed and keep that id.
    Other columns are ignored. The result is independent of input row order.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity must be positive, and max_padding must not be negative"
        )
    pieces = stored(_tokenize_into_pieces(docs, capacity, tokenizer_path, end_id))
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        demand[length] = count
    stride, plan = _find_packing_plan(demand, max_padding)

    if stride < capacity:
        pieces = _split_partial_pieces(pieces, stride, capacity)
    if payload is not None:
        pieces = pieces.withColumn("ids", payload(col("ids")))
    n_pieces = sum(int(pattern.sum()) * copies for pattern, copies in plan)
    ranked = with_group_rank(
        pieces,
        n_pieces,
        "length",
        uniform("doc_id", "start"),
        "doc_id",
        "start",
        "doc_tokens",
        "ids",
    )

    # Safe to broadcast: the plan has only a few patterns per length, so the capacity alone bounds the table size.
    slots = broadcast(docs.sparkSession.createDataFrame(_slots(plan, capacity)))
    copy_index = col("rank") - col("first_rank")
    assigned = ranked.join(
        slots,
        (col("length") == col("slot_length"))
        & (copy_index >= 0)
        & (copy_index < col("copies")),
    )
    return assigned.select(
        *pieces.columns,
        (col("first_sequence") + copy_index).alias("sequence_id"),
        "offset",
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with padded `ids`, plus its pieces' `doc_ids` and `lengths` for attention masks."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(ids, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little")))
    layout = col("pieces.doc_id").alias("doc_ids"), col("pieces.length").alias(
        "lengths"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", padded.alias("ids"), *layout)
    )


def _tokenize_into_pieces(
    docs: DataFrame, capacity: int, tokenizer_path: str | None, end_id: int
) -> DataFrame:
    encode = BroadcastTokenizer(docs.sparkSession, tokenizer_path, token_ids)

    def tokenize_and_split(block: pa.RecordBatch) -> Iterator[Columns]:
        offsets, ids = encode(block["text"])
        ids = np.insert(ids.view("<u4"), offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        piece_counts = -(-doc_tokens // capacity)
        doc_indices = parent_indices(lengths_to_offsets(piece_counts))
        start = capacity * concat_ranges(0, piece_counts)
        length = np.minimum(doc_tokens[doc_indices] - start, capacity)
        yield {
            "doc_id": block["doc_id"].take(doc_indices),
            "start": start,
            "length": length,
            "ids": Texts(
                ids.view(np.uint8), ID_BYTES * lengths_to_offsets(length)
            ).column(),
            "doc_tokens": doc_tokens[doc_indices],
        }

    return map_blocks(
        docs.select("doc_id", valid_utf8_text()),
        tokenize_and_split,
        _PIECE_SCHEMA,
        block_bytes=BLOCK_BYTES,
    )


def _find_packing_plan(
    demand: np.ndarray, max_padding: float
) -> tuple[int, list[tuple[np.ndarray, int]]]:
    """Halve the stride for `_split_partial_pieces` until the plan meets `max_padding`; return the stride and plan."""
    capacity = len(demand) - 1
    lengths = np.arange(len(demand))
    max_sequences = ceil(int(lengths @ demand) * (1 + max_padding) / capacity)
    stride, plan = capacity, solve_cutting_stock(demand)
    while stride > 1 and sum(copies for _, copies in plan) > max_sequences:
        stride //= 2
        split_demand = np.zeros_like(demand)
        np.add.at(split_demand, lengths[:-1] % stride, demand[:-1])
        split_demand[[0, stride, capacity]] = (
            0,
            (lengths[:-1] // stride) @ demand[:-1],
            demand[capacity],
        )
        plan = solve_cutting_stock(split_demand)
    return stride, plan


def _split_partial_pieces(pieces: DataFrame, stride: int, capacity: int) -> DataFrame:
    """Split pieces shorter than `capacity` every `stride` tokens."""
    step = when(col("length") == capacity, capacity).otherwise(stride).cast("long")
    exploded = pieces.withColumn(
        "skipped", explode(sequence(lit(0).cast("long"), col("length") - 1, step))
    )
    offset = col("skipped")
    length = least(step, col("length") - col("skipped"))
    ids = substring(
        "ids", (offset * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    return exploded.withColumns(
        {"start": col("start") + offset, "length": length, "ids": ids}
    ).drop("skipped")


def _slots(plan: list[tuple[np.ndarray, int]], capacity: int) -> pa.Table:
    """Build a lookup table with one row per pattern slot, mapping a length and rank range to sequences and an offset."""
    rows = []
    next_rank = [0] * (capacity + 1)
    next_sequence = 0
    for pattern, copies in plan:
        offset = 0
        for length in np.repeat(np.arange(capacity + 1), pattern)[::-1].tolist():
            rows.append((length, next_rank[length], copies, next_sequence, offset))
            next_rank[length] += copies
            offset += length
        next_sequence += copies
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        list(_SLOT_COLUMNS),
    )
