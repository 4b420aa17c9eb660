"""Test that invalid UTF-8 gives well-defined results that are reproducible after losing all shuffle output."""

import pytest
from pyspark.sql.functions import col, lit

from feedscope.llm.dataflow import stored
from feedscope.llm.line_dedup import remove_similar_lines
from feedscope.llm.packing import pack_documents
from feedscope.llm.phrase_index import with_contamination
from feedscope.llm.sharding import assign_shards
from feedscope.llm.simhash import with_near_duplicates
from feedscope.llm.substring_dedup import remove_repeated_words
from feedscope.llm.suffix_dedup import remove_repeated_bytes
from feedscope.llm.token_counts import with_prefix_counts
from feedscope.llm.toxicity import fit_toxicity, with_toxicity
from tests.support import sorted_rows

# Synthetic, deliberately corrupted text. The last entry differs from the first only in its invalid bytes.
INVALID_UTF8 = b"caf\xe9 \xff broken bytes " * 12
TEXTS = [INVALID_UTF8, INVALID_UTF8, INVALID_UTF8.replace(b"\xff", b"\xfe")]


@pytest.fixture(scope="module")
def broken(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text binary")
    return stored(df.withColumn("text", col("text").cast("string")))


def collect_and_check_recovery(result_df, column):
    """Return the column's values by doc ID, asserting that they recompute identically after shuffle output is lost."""
    spark = result_df.sparkSession
    selected_df = result_df.select("doc_id", column)
    baseline = sorted_rows(selected_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert not spark._jsc.getPersistentRDDs() and sorted_rows(selected_df) == baseline
    return [value for _, value in baseline]


@pytest.mark.parametrize(
    ("operator", "column", "expected"),
    [
        (remove_repeated_bytes, "n_removed", [0, len(INVALID_UTF8), 0]),
        (remove_repeated_words, "n_removed", [0, 48, 0]),
        (remove_similar_lines, "removed_lines", [[], [0], []]),
        (with_near_duplicates, "component_id", [0, 0, 2]),
    ],
)
def test_dedup_compares_invalid_utf8_as_raw_bytes(broken, operator, column, expected):
    assert collect_and_check_recovery(operator(broken), column) == expected


def test_index_compares_invalid_utf8_as_raw_bytes(broken):
    items = broken.filter("doc_id = 0").withColumnRenamed("doc_id", "item_id")
    assert collect_and_check_recovery(with_contamination(broken, items), "n_hit") == [
        48,
        48,
        0,
    ]


@pytest.mark.parametrize(
    ("operator", "column", "added"),
    [(with_prefix_counts, "n_tokens", 0), (pack_documents, "doc_tokens", 1)],
)
def test_tokenizer_reads_invalid_utf8_as_replacement_characters(
    broken, tokenizer, operator, column, added
):
    n_tokens = len(tokenizer.encode(INVALID_UTF8.decode(errors="replace")).ids)
    assert (
        collect_and_check_recovery(operator(broken), column) == [n_tokens + added] * 3
    )


def test_toxicity_model_trains_on_invalid_utf8(broken):
    model = fit_toxicity(broken, broken.select("doc_id", lit(0).alias("toxic")))
    (score,) = set(collect_and_check_recovery(with_toxicity(broken, model), "toxicity"))
    assert 0 < score < 0.5


def test_slots_are_stable_with_duplicate_and_null_ids(docs):
    assert sorted(collect_and_check_recovery(assign_shards(docs, 1), "slot")) == list(
        range(docs.count())
    )
