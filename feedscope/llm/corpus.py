"""Document keys and helpers for joining per-text results back to the input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

KEY = ("doc_id", "version")
KEY_SCHEMA = "doc_id long, version long"

_MAX_DOC_ID = 2**63 - 1


class Corpus:
    """A document table with precomputed statistics and a non-null join key (`KEY`) for each distinct document.

    `version` distinguishes texts that share an ID. If `ids_are_unique`, it is a constant 0 and adds no shuffle cost.
    """

    def __init__(self, docs: DataFrame) -> None:
        self.docs = docs
        aggregates = (
            count("*"),
            count_distinct(_fill_null_id("doc_id")),
            F.sum(octet_length("text")),
        )
        self.n_rows, n_ids, n_bytes = docs.agg(*aggregates).first()
        self.n_bytes, self.ids_are_unique = n_bytes or 0, n_ids == self.n_rows

    def texts(self) -> DataFrame:
        """Return the key columns and `text`, deduplicated by key.

        Rows are sorted by key within each partition, so a retried task produces the same blocks.
        """
        doc_id = _fill_null_id("doc_id").alias("doc_id")
        version = self._version("text").alias("version")
        texts_df = self.docs.select(doc_id, version, "text")
        return (
            texts_df if self.ids_are_unique else texts_df.dropDuplicates(list(KEY))
        ).sortWithinPartitions(*KEY)

    def with_findings(self, results_df: DataFrame) -> DataFrame:
        """Left join `results_df` to the documents by key. Result columns are null for unmatched rows."""
        result_columns = results_df.drop(*KEY).columns
        join_condition = _fill_null_id("docs.doc_id") == col("findings.doc_id")
        if not self.ids_are_unique:
            join_condition &= self._version("docs.text") == col("findings.version")
        joined_df = (
            self.docs.drop(*result_columns)
            .alias("docs")
            .join(
                prevent_broadcast(results_df).alias("findings"), join_condition, "left"
            )
        )
        return joined_df.select(
            "docs.*", *[col(f"findings.{name}").alias(name) for name in result_columns]
        )

    def _version(self, text_column: str) -> Column:
        return lit(0).cast("long") if self.ids_are_unique else xxhash64(text_column)


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a DataFrame that grows with the corpus.

    Spark estimates table size from file size, but numeric arrays take twenty times as much space in memory.
    """
    return df.hint("merge")


def merge_spans(spans_df: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent half-open [`start`, `end`) intervals for each key."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    starts_df = spans_df.withColumn(
        "opening",
        when(prev_max_end.isNull() | (col("start") > prev_max_end), col("start")),
    )
    merged_start = (
        F.max("opening")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("start")
    )
    return (
        starts_df.select(*keys, merged_start, "end")
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
    )


def collect_merged_spans(spans_df: DataFrame, output_column: str) -> DataFrame:
    """For each key that has spans, collect its merged intervals into a sorted array named `output_column`."""
    intervals = sort_array(collect_list(struct("start", "end")))
    return merge_spans(spans_df, *KEY).groupBy(*KEY).agg(intervals.alias(output_column))


def array_or_empty(name: str) -> Column:
    """Replace nulls in an array column with empty arrays."""
    return coalesce(name, array())


def total_span_length(spans_column: str) -> Column:
    """Return the total length of an array of disjoint intervals."""
    return aggregate(
        spans_column,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _fill_null_id(id_column: str) -> Column:
    return coalesce(col(id_column).cast("long"), lit(_MAX_DOC_ID))
