"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last
preserve the input columns, regardless of their names; only the values of `text` and `n_chars` can change.
Every stage accepts empty input, and long texts are never truncated. IDs follow the conventions in `feedscope.llm`:
null IDs sort last, and duplicate rows are treated identically until the near-duplicate stage keeps one of them.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from feedscope.execution import materialize_and_clean_up
from feedscope.llm.dataflow import stored
from feedscope.llm.jobs import (
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    select_training_labels,
    build_packing_layout,
    read,
)
from feedscope.llm.line_dedup import remove_similar_lines
from feedscope.llm.packing import assemble_sequences, pack_documents
from feedscope.llm.phrase_index import with_contamination
from feedscope.llm.simhash import drop_near_duplicates
from feedscope.llm.toxicity import fit_toxicity, with_toxicity
from feedscope.session import create_session
from feedscope.sources.storage import exists


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents predicted to be toxic.

    Null and empty texts have no features, so they are kept unless nearly all labels are toxic.
    If there are no labels, all documents are kept.
    """
    model = fit_toxicity(docs, select_training_labels(read(spark, sf_dir, "labels")))
    return (
        with_toxicity(_pack_metadata(docs), model)
        .filter(col("toxicity") < TOXICITY_THRESHOLD)
        .transform(_unpack_metadata, docs)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines, and drop documents left with no words as a result.

    Null and empty texts pass through unchanged.
    """
    cleaned_df = remove_similar_lines(_pack_metadata(docs), threshold=0.8)
    is_changed = size("removed_lines") > 0
    if "n_chars" in docs.columns:
        n_chars = when(is_changed, length("text").cast(docs.schema["n_chars"].dataType))
        cleaned_df = cleaned_df.withColumn(
            "box",
            col("box").withField("n_chars", n_chars.otherwise(col("box.n_chars"))),
        )
    return cleaned_df.filter(~is_changed | col("text").rlike(r"[^\t-\r ]")).transform(
        _unpack_metadata, docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(
        _pack_metadata(docs), shingle_words=4, max_distance=4
    ).transform(_unpack_metadata, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Texts without words are kept."""
    flagged_df = with_contamination(
        _pack_metadata(docs), read(spark, sf_dir, "benchmark"), width=13, min_share=0.05
    )
    return flagged_df.filter(~col("contaminated")).transform(_unpack_metadata, docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, one row per segment. A null or empty text becomes one EOS token."""
    return build_packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized in the shared folder, and its intermediate tables are then deleted.
    """
    return _apply_stages(STAGES, spark, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, target: str) -> DataFrame:
    """Write the sequences that `run_pipeline` lays out, with their padded token IDs, to a new training table.

    Raises `FileExistsError` before any processing if `target` already exists.
    """
    if exists(spark, target):
        raise FileExistsError(target)
    docs = _apply_stages(STAGES[:-1], spark, sf_dir)

    def build_sequences() -> DataFrame:
        return assemble_sequences(
            pack_documents(docs, SEQUENCE_TOKENS), SEQUENCE_TOKENS
        )

    return materialize_and_clean_up(build_sequences, partial(stored, path=target))


def main() -> None:
    """Run `write_sequences` from the command line and print the sequence count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("target", help="a new folder for the sequences")
    args = parser.parse_args()
    print(
        write_sequences(create_session(), args.data_dir, args.target).count(),
        "sequences",
    )


def _apply_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir)
    for _, stage in stages:
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir), stored)
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Nest all columns except `text` in a struct so that operator output columns cannot overwrite them."""
    metadata_columns = [
        _quote_identifier(name) for name in docs.columns if name != "text"
    ]
    return docs.select("doc_id", "text", struct(*metadata_columns).alias("box"))


def _unpack_metadata(boxed: DataFrame, docs: DataFrame) -> DataFrame:
    return boxed.select(
        *[
            name if name == "text" else f"box.{_quote_identifier(name)}"
            for name in docs.columns
        ]
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


if __name__ == "__main__":
    main()
