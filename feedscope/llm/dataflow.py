"""Helpers for processing DataFrame rows with NumPy in bounded-size blocks, within partitions or after a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedscope.execution import session_defaults, new_intermediate_path
from feedscope.llm.arrays import (
    to_list_array,
    splitmix64,
    run_offsets,
    batch_slices,
    stable_argsort,
    segment_sums,
)

Columns = Mapping[str, np.ndarray | pa.Array | list]
Batches = Iterable[pa.RecordBatch]

BLOCK_BYTES = 2 << 20
RECORDS_PER_BUCKET = 1_500_000
# Upper limits on packed rows per block and on tasks per shuffle.
MAX_PARCELS = 8_192
MAX_TASKS = 100_000

_ROW_BYTES = 64
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Keep row groups small and check their size from the first row, since a single row can be several megabytes.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def stored(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `frame` as Parquet, clean up its upstream shuffle files, and read it back.

    `path` defaults to a new location in the shared intermediate directory.
    """
    spark = frame.sparkSession
    path = new_intermediate_path(spark) if path is None else str(path)
    with session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        frame.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def task_count(frame: DataFrame, total_size: float, max_per_task: int) -> int:
    """Return a task count large enough to stay within `max_per_task` and to use every core."""
    return max(
        int(total_size // max_per_task) + 1,
        frame.sparkSession.sparkContext.defaultParallelism,
    )


def map_partitions(
    frame: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches and return the rows it yields."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return frame.mapInArrow(process_partition, schema)


def map_blocks(
    frame: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    *,
    block_bytes: int = BLOCK_BYTES,
    whole: str | None = None,
) -> DataFrame:
    """Apply `func` to each block and return the rows it yields.

    If `whole` names a column, consecutive rows with the same value in it are never split across blocks.
    """
    split = blocks if whole is None else partial(_key_aligned_blocks, key=whole)
    return map_partitions(
        frame,
        lambda rows: (
            result for block in split(rows, block_bytes) for result in func(block)
        ),
        schema,
    )


def with_block_columns(
    frame: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *inputs: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns that `func` computes from blocks of the `inputs` columns, one output row per input row."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def compute_columns(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in blocks(
            map(pa.RecordBatch.from_struct_array, structs), block_bytes
        ):
            yield pa.RecordBatch.from_pydict(
                func(block), arrow_schema
            ).to_struct_array()

    # Mark the UDF nondeterministic; otherwise a filter on its output makes Spark evaluate it twice, in two workers.
    result = arrow_udf(compute_columns, return_type).asNondeterministic()(
        struct(*inputs)
    )
    struct_col = return_type.names[0]
    return frame.withColumn(struct_col, result).withColumns(
        {name: col(struct_col)[name] for name in return_type.names}
    )


def blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about `block_bytes` of `text`. A single longer text is never split."""
    for batch in batches:
        for row_slice in batch_slices(_estimate_row_bytes(batch), block_bytes):
            yield batch[row_slice]


def packed_schema(**fields: str) -> str:
    """Return the DDL schema of the rows that `pack_by_bucket` produces for the given fields."""
    return ", ".join(
        [
            "bucket int, onward array<int>",
            *(f"`{name}` array<{dtype}>" for name, dtype in fields.items()),
        ]
    )


def pack_by_bucket(keys: np.ndarray, buckets: int, **fields: np.ndarray) -> Columns:
    """Hash-partition records by key and pack them into one row of arrays per bucket.

    Spark adds about a microsecond and twenty bytes of overhead per shuffled row, which is too expensive with one
    record per word. Packing amortizes that overhead. To keep it effective with very many buckets, a packed row
    covers a range of buckets, and `onward` stores each record's bucket offset within that range.
    """
    bucket = ((splitmix64(keys) >> 32) * buckets >> 32).view(np.int64)
    group_size = _buckets_per_group(buckets)
    if group_size > 1:
        bucket, fields = bucket - bucket % group_size, {
            **fields,
            "onward": bucket % group_size,
        }
    return _pack_records(bucket, fields)


def map_packed_buckets(
    frame: DataFrame, buckets: int, func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Shuffle the output of `pack_by_bucket` and call `func` once per bucket with the unpacked field arrays."""
    group_size = _buckets_per_group(buckets)

    def repack_by_target_bucket(rows: pa.Table) -> Columns:
        base_bucket = rows["bucket"][0].as_py() // group_size * group_size
        return _pack_records(
            base_bucket + pc.list_flatten(rows["onward"]).to_numpy(),
            _unpack_records(rows),
        )

    if group_size > 1:
        # Two-stage shuffle: salt packed rows evenly across their bucket range, then repack records by target bucket.
        salted = frame.withColumn(
            "bucket", col("bucket") + pmod(F.hash(*frame.columns), lit(group_size))
        )
        frame = map_by_bucket(
            salted, buckets + group_size, repack_by_target_bucket, frame.schema.toDDL()
        )
    return map_by_bucket(
        frame, buckets, lambda rows: func(**_unpack_records(rows)), schema
    )


def map_by_bucket(
    frame: DataFrame, buckets: int, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Call `func` once per `bucket` with all its rows. Buckets are zero-based and spread evenly across partitions."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        runs = (
            rows[start:end]
            for rows in batches
            for start, end in pairwise(run_offsets(rows["bucket"].to_numpy()))
        )
        for _, bucket_batches in groupby(runs, lambda rows: rows["bucket"][0].as_py()):
            yield func(pa.Table.from_batches(bucket_batches))

    partitioned = frame.repartitionById(min(buckets, MAX_TASKS), "bucket")
    return map_partitions(
        (
            partitioned
            if buckets <= MAX_TASKS
            else partitioned.sortWithinPartitions("bucket")
        ),
        process_partition,
        schema,
    )


def _buckets_per_group(buckets: int) -> int:
    return -(-buckets // MAX_PARCELS)


def _pack_records(bucket: np.ndarray, fields: Mapping[str, np.ndarray]) -> Columns:
    order = stable_argsort(bucket)
    offsets = run_offsets(bucket[order])
    packed = {
        name: to_list_array(offsets, values[order]) for name, values in fields.items()
    }
    return {
        "bucket": bucket[order[offsets[:-1]]],
        "onward": pa.nulls(len(offsets) - 1),
        **packed,
    }


def _unpack_records(rows: pa.Table) -> dict[str, np.ndarray]:
    fields = rows.drop_columns(["bucket", "onward"])
    return {
        name: pc.list_flatten(fields[name]).to_numpy() for name in fields.column_names
    }


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    if "text" not in batch.schema.names:
        return np.full(len(batch), _ROW_BYTES)
    return pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES


def _key_aligned_blocks(
    batches: Batches, block_bytes: int, key: str
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        offsets = run_offsets(rows[key].to_numpy())
        chunks = [
            rows[offsets[run_slice.start] : offsets[run_slice.stop]]
            for run_slice in batch_slices(
                segment_sums(_estimate_row_bytes(rows), offsets), block_bytes
            )
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending
