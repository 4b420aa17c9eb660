"""A small test corpus covering edge cases. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, pmod

MAX_ID = 2**63 - 1
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "version",
    "rank",
    "row",
    "draw",
    "band",
    "start",
    "end",
    "line",
    "group",
    "count",
    "box",
    "docs",
    "a.b",
)
SYLLABLES = ["ba", "to", "ré", "mi", "ku", "ña", "sel", "or", "Un", "z"]


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3, 5])))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(1, 3))
    return words


def _build_sample_rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(7)
    passage = random_words(rng, 60)
    template = random_words(rng, 150)
    long_doc = random_words(rng, 12_000)

    def to_text(words: list[str]) -> str:
        return "".join(word + ("\n" if word == "z" else " ") for word in words)

    texts = [to_text(random_words(rng, rng.randrange(1, 120))) for _ in range(40)]
    texts += [
        to_text(
            random_words(rng, 20) + passage[rng.randrange(30) :] + random_words(rng, 9)
        )
        for _ in range(15)
    ]
    texts += [
        to_text(apply_random_edits(rng, template, rng.randrange(6))) for _ in range(60)
    ]
    texts += [
        " ".join(long_doc),
        " ".join(apply_random_edits(rng, long_doc, 5)),
        "x" * 3000,
        "x" * 2000 + "y",
        "ab " * 400,
        "ab " * 14,
    ]
    texts += [
        " ".join(apply_random_edits(rng, long_doc[3000:4500], 2)) for _ in range(20)
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \t\n\r\n",
        "one",
        "ONE",
        "one\none\n\none\n",
        "日本語の文、" * 30,
        "🙂 " * 20,
    ]
    texts += [
        "nul\0byte  and  <|endoftext|> they'll",
        "a b c d",
        "a b c d e",
        "e d c b a f",
        "a\vb\fc",
    ]
    ids = rng.sample(range(-50, 1000), len(texts) - 2) + [-(2**63), 2**62]
    rows = list(zip(ids, texts, strict=True))
    return rows + [
        rows[0],
        rows[0],
        rows[60],
        (ids[1], texts[2]),
        (ids[3], None),
        (None, texts[4]),
        (None, "no id"),
    ]


ROWS = _build_sample_rows()


def table(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """Build a documents DataFrame with a nullable `source` and a constant column for each of `CONFLICTING_COLUMNS`."""
    ids, texts = (
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate((pa.int64(), pa.string()))
    )
    df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    source = nullif(pmod("doc_id", lit(4)), lit(0)).cast("string")
    return df.select(
        "*",
        source.alias("source"),
        *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS],
    )


def collect_checked_records(
    result_df: DataFrame, input_rows: list = ROWS
) -> list[dict]:
    """Collect an operator's result, asserting that all input rows and pass-through columns are preserved."""
    records = result_df.toArrow().to_pylist()
    assert sorted(id_sort_key(row["doc_id"]) for row in records) == sorted(
        id_sort_key(doc_id) for doc_id, _ in input_rows
    )
    assert all(row[name] == "mine" for row in records for name in CONFLICTING_COLUMNS)
    return records


def id_sort_key(doc_id: int | None) -> int:
    return MAX_ID if doc_id is None else doc_id


def covered_positions(spans: list[dict]) -> list[int]:
    """Return the positions covered by the spans, asserting that the spans are sorted and fully merged."""
    assert all(
        span["end"] < next_span["start"]
        for span, next_span in zip(spans, spans[1:], strict=False)
    )
    return [pos for span in spans for pos in range(span["start"], span["end"])]


def make_duplicate_position_finder(tokenize, width: int):
    """Return a brute-force function that finds a row's positions in windows that also occur under a smaller doc ID."""
    min_ids = {}
    for doc_id, text in sorted(ROWS, key=lambda row: id_sort_key(row[0])):
        tokens = tokenize(text)
        for pos in range(len(tokens) - width + 1):
            min_ids.setdefault(tokens[pos : pos + width], id_sort_key(doc_id))

    def find_duplicate_positions(doc_id: int | None, text: str | None) -> set[int]:
        tokens = tokenize(text)
        starts = [
            pos
            for pos in range(len(tokens) - width + 1)
            if min_ids[tokens[pos : pos + width]] < id_sort_key(doc_id)
        ]
        return {pos for start in starts for pos in range(start, start + width)}

    return find_duplicate_positions


def utf8(text: str | None) -> bytes:
    return (text or "").encode()
