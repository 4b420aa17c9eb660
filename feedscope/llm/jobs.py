"""Jobs that run the corpus operators on the tables in a data directory and report metrics and checksums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from feedscope.llm.line_dedup import remove_similar_lines
from feedscope.llm.packing import pack_documents
from feedscope.llm.phrase_index import with_contamination
from feedscope.llm.sharding import assign_shards
from feedscope.llm.simhash import with_near_duplicates
from feedscope.llm.substring_dedup import remove_repeated_words
from feedscope.llm.suffix_dedup import remove_repeated_bytes
from feedscope.llm.token_counts import with_prefix_counts
from feedscope.llm.toxicity import fit_toxicity, with_toxicity
from feedscope.llm.vector_search import build_forest, quantize_embeddings, search_top_k
from feedscope.sources.schemas import table_path

SEQUENCE_TOKENS = 1024
TOXICITY_THRESHOLD = 0.7


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `embeddings` table."""
    return spark.read.parquet(table_path(data_dir, table))


def select_training_labels(labels: DataFrame) -> DataFrame:
    """Return the labels in the training split. A third of the documents are held out for evaluation."""
    return labels.filter(~_is_held_out())


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Pack the documents into sequences, replacing each piece's token ids with a checksum."""
    return pack_documents(docs, SEQUENCE_TOKENS, payload=crc32).withColumnRenamed(
        "ids", "ids_crc32"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards, balanced by row count and stratified by source."""
    size = (_n_bytes() + 1).alias("size")
    checksum = crc32(_text_or_empty()).alias("text_crc32")
    sharded = assign_shards(
        read(spark, data_dir).select("doc_id", "source", size, checksum), 16
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for every 100th embedding, excluding self-matches."""
    vectors = quantize_embeddings(read(spark, data_dir, "embeddings"), 1024)
    return search_top_k(
        build_forest(vectors), vectors.filter(col("vec_id") % 100 == 0), 10
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return build_packing_layout(read(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and toxic passage count."""
    docs = read(spark, data_dir)
    labels = select_training_labels(read(spark, data_dir, "labels"))
    return with_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("toxic_passages").cast("long").alias("n_passages"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    return with_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the id of the first document in its near-duplicate cluster."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return with_near_duplicates(read(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    over_limit = (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit")
    token_counts = with_prefix_counts(read(spark, data_dir))
    return token_counts.select(
        "doc_id", _n_bytes().alias("n_bytes"), "n_tokens", over_limit
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and return per-document counts and checksums."""
    return remove_repeated_bytes(read(spark, data_dir), width=50).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document, and return per-document counts and checksums."""
    normalized_text = trim(
        regexp_replace(_text_or_empty(), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    deduplicated = remove_repeated_words(read(spark, data_dir), width=13)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with Jaccard similarity >= 0.8 to an earlier line, and return per-document counts and checksums."""
    return remove_similar_lines(read(spark, data_dir), threshold=0.8).select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        array_join(col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
        sha2(_text_or_empty(), 256).alias("kept_sha256"),
    )


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _n_bytes() -> Column:
    return octet_length(_text_or_empty()).cast("long")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
