"""Test that each pipeline stage applies its filtering and handles edge-case input."""

import random
import zlib

import pandas as pd
import pytest
from pyspark.sql.functions import length, lit

from corpus_pipeline import STAGES, run_pipeline, write_sequences
from feedscope.llm.dataflow import stored
from tests.llm.samples import CONFLICTING_COLUMNS, ROWS, random_words, table

RNG = random.Random(11)
CLEAN, OTHER, QUESTION = (
    " ".join(random_words(RNG, n_words)) for n_words in (300, 50, 20)
)
# Synthetic placeholders for insults.
TOXIC_TEXT = " grumbler grumbles grumbled"
LABELLED_DOCS = [
    (2000 + i, " ".join(random_words(RNG, 40)) + TOXIC_TEXT * (i % 4 == 0))
    for i in range(200)
]
INJECTED_DOCS = {
    5000: CLEAN,
    5001: f"{OTHER}\n{CLEAN}",
    5002: CLEAN,
    5003: CLEAN[:1000] + CLEAN[1000:].replace(" ", "\n", 1),
    5004: f"{' '.join(random_words(RNG, 80))} {QUESTION}",
    5005: " ".join(random_words(RNG, 40)) + TOXIC_TEXT,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("pipeline")
    labels = pd.DataFrame(
        [(doc_id, int(TOXIC_TEXT in text)) for doc_id, text in LABELLED_DOCS],
        columns=["doc_id", "toxic"],
    )
    labels.to_parquet(tmp_dir / "labels.parquet")
    pd.DataFrame({"item_id": [1], "text": [QUESTION]}).to_parquet(
        tmp_dir / "benchmark.parquet"
    )
    return str(tmp_dir)


def test_each_stage_drops_expected_documents(spark, data_dir):
    stage_columns = (
        "toxicity",
        "removed_lines",
        "fingerprint",
        "contaminated",
        "n_words",
    )
    docs = table(spark, ROWS + LABELLED_DOCS + list(INJECTED_DOCS.items()))
    docs = docs.withColumns(
        {
            "n_chars": length("text").cast("long"),
            **{name: lit("mine") for name in stage_columns},
        }
    )
    remaining_ids = set(INJECTED_DOCS)
    input_dtypes = docs.dtypes
    for (_, stage), dropped_id in zip(STAGES, (5005, 5002, 5003, 5004), strict=False):
        docs = stored(stage(spark, docs, data_dir))
        rows = docs.toArrow().to_pylist()
        remaining_ids.remove(dropped_id)
        assert (
            docs.dtypes == input_dtypes
            and {row["doc_id"] for row in rows} & set(INJECTED_DOCS) == remaining_ids
        )
        assert {doc_id for doc_id, text in LABELLED_DOCS if TOXIC_TEXT not in text} <= {
            row["doc_id"] for row in rows
        }
        assert all(
            row[name] == "mine"
            for row in rows
            for name in (*CONFLICTING_COLUMNS, *stage_columns)
        )
        assert all(
            row["n_chars"] == len(row["text"])
            for row in rows
            if row["text"] is not None
        )
    assert {
        row["doc_id"]: row["text"] for row in rows if row["doc_id"] in remaining_ids
    } == {5000: CLEAN, 5001: OTHER}
    assert STAGES[-1][1](spark, docs, data_dir).where("start = 0").count() == len(rows)


def test_written_sequences_match_pipeline_layout(spark, sample_dir, steps, tmp_path):
    layout = run_pipeline(spark, sample_dir).collect()
    assert len(list(steps.iterdir())) == len(STAGES)
    sequences = {
        row.sequence_id: row
        for row in write_sequences(spark, sample_dir, f"{tmp_path}/out").collect()
    }
    assert sum(len(row.doc_ids) for row in sequences.values()) == len(layout) > 500
    assert {len(row.ids) for row in sequences.values()} == {4 * 1024}
    for chunk in layout:
        ids = sequences[chunk.sequence_id].ids[
            4 * chunk.offset : 4 * (chunk.offset + chunk.length)
        ]
        assert zlib.crc32(ids) == chunk.ids_crc32


def test_write_sequences_rejects_existing_directory(spark, sample_dir, tmp_path):
    with pytest.raises(FileExistsError):
        write_sequences(spark, sample_dir, str(tmp_path))


def test_empty_table(spark, data_dir):
    table(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert run_pipeline(spark, data_dir).collect() == []
