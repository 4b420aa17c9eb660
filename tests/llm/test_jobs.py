"""Test the jobs on realistic tables against reference SQL, the tokenizer and held-out labels."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from feedscope.definitions import load_sql_definition
from feedscope.llm import jobs
from tests.support import assert_same_rows


def join_texts(result_df, data_dir):
    texts = pd.read_parquet(
        Path(data_dir, "documents.parquet"), columns=["doc_id", "text"]
    )
    return texts.merge(result_df.toPandas(), how="outer")


@pytest.mark.parametrize(
    "name", ["nearest_vectors", "benchmark_overlap", "repeated_words", "similar_lines"]
)
def test_job_matches_sql_definition(spark, sample_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{sample_dir}/{table}.parquet'"
        )
    assert_same_rows(
        getattr(jobs, name)(spark, sample_dir),
        connection.sql(load_sql_definition(name)).to_arrow_table(),
    )


def test_manifest_records_text_size_and_checksum(spark, sample_dir):
    for row in join_texts(
        jobs.shard_manifest(spark, sample_dir), sample_dir
    ).itertuples():
        assert (row.size, row.text_crc32) == (
            len(row.text.encode()) + 1,
            zlib.crc32(row.text.encode()),
        )


def test_token_totals_and_packed_checksums(spark, sample_dir, tokenizer):
    totals = join_texts(jobs.token_totals(spark, sample_dir), sample_dir)
    ids = dict(
        zip(
            totals.doc_id,
            (encoding.ids for encoding in tokenizer.encode_batch(totals.text)),
            strict=True,
        )
    )
    assert totals.n_tokens.tolist() == [len(ids[doc_id]) for doc_id in totals.doc_id]
    layout = jobs.packing_layout(spark, sample_dir).toPandas()
    for row in layout.itertuples():
        chunk = [*ids[row.doc_id], 0][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(
            b"".join(token.to_bytes(4, "little") for token in chunk)
        )
    assert (
        layout.length.sum()
        == (totals.n_tokens + 1).sum()
        > 0.989 * 1024 * layout.sequence_id.nunique()
    )


def test_exact_duplicates_are_emptied_and_clustered_with_original(spark, sample_dir):
    rows = join_texts(jobs.repeated_bytes(spark, sample_dir), sample_dir)
    rows = rows.merge(
        jobs.near_duplicate_classes(spark, sample_dir).toPandas()
    ).sort_values("doc_id")
    duplicates = rows[rows.text.duplicated() & (rows.n_bytes >= 50)]
    assert len(duplicates) > 20 and (duplicates.n_removed == duplicates.n_bytes).all()
    assert (duplicates.component_id < duplicates.doc_id).all()
    assert set(duplicates.kept_sha256) == {hashlib.sha256().hexdigest()}
    assert rows.fingerprint.str.fullmatch("[0-9a-f]{16}").all()


def test_toxicity_on_held_out_labels(spark, large_dir):
    rows = (
        jobs.toxicity_scores(spark, large_dir)
        .toPandas()
        .merge(pd.read_parquet(Path(large_dir, "labels.parquet")))
    )
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in rows.doc_id
    ]
    holdout = rows[rows.held_out]
    assert (
        holdout.predicted[holdout.toxic == 1].mean() > 0.85
        and holdout.predicted[holdout.toxic == 0].mean() < 0.005
    )


def test_toxicity_with_small_training_set(spark, sample_dir):
    rows = (
        jobs.toxicity_scores(spark, sample_dir)
        .toPandas()
        .merge(pd.read_parquet(Path(sample_dir, "labels.parquet")))
    )
    holdout = rows[rows.held_out]
    assert (
        holdout.predicted[holdout.toxic == 1].mean() > 0.75
        and holdout.predicted[holdout.toxic == 0].mean() < 0.02
    )
