"""Fixtures for the synthetic corpus and the reference tokenizer."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from feedscope.llm.bpe import DEFAULT_FILE
from tests.llm.samples import ROWS, table


@pytest.fixture(scope="session")
def docs(spark, tmp_path_factory):
    """Return `ROWS` split across several Parquet files, so duplicates occur both within and across partitions."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    table(spark, ROWS).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))
