"""Test maximal segments against a reference implementation, and toxicity detection on unseen passages."""

import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedscope.llm.toxicity import fit_toxicity, maximal_segments, with_toxicity
from tests.llm.samples import ROWS, random_words, collect_checked_records, table
from tests.support import get_final_plan

# Synthetic placeholders for insults.
TOXIC_WORDS = [f"grumble{suffix}" for suffix in ("r", "s", "d", "ish", "ful")]


def reference_segments(scores, offset=0):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides of it."""
    candidates = [
        (sum(scores[i : j + 1]), i - j, i, j)
        for i in range(len(scores))
        for j in range(i, len(scores))
    ]
    score, _, i, j = max(candidates, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    left = reference_segments(scores[:i], offset)
    right = reference_segments(scores[j + 1 :], offset + j + 1)
    return [*left, (offset + i, offset + j, score), *right]


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(-6, 6), max_size=30))
def test_maximal_segments_match_reference(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert maximal_segments(positive_steps) == reference_segments(scores)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (
            2000 + i,
            " ".join(random_words(rng, 40) + rng.sample(TOXIC_WORDS, 3 * (i % 5 == 0))),
        )
        for i in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (2000, 0),
        (2001, None),
        (None, 1),
    ]
    # A heavily duplicated toxic text must not inflate the scores of the benign words it contains.
    duplicates = [
        (3000 + i, "harmless bystander words " + " ".join(TOXIC_WORDS))
        for i in range(50)
    ]
    labels += [(doc_id, 1) for doc_id, _ in duplicates] + [
        (doc_id, 0) for doc_id, _ in ROWS
    ]
    return fit_toxicity(
        table(spark, rows + duplicates + ROWS),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )


def test_benign_edge_cases_are_not_flagged(docs, model):
    assert all(
        0 <= row["toxicity"] < 0.1 and not row["toxic_passages"]
        for row in collect_checked_records(with_toxicity(docs, model))
    )


def test_detects_short_toxic_passages_in_long_text(spark, model):
    filler = " ".join(random_words(random.Random(1), 20_000))
    text = f"{filler} Grumbler, grumbles! {filler} grumblewort grumblefish"
    rows = [(1, text), (2, "harmless bystander words")]
    toxic_doc, benign_doc = sorted(
        collect_checked_records(with_toxicity(table(spark, rows), model), rows),
        key=lambda row: row["doc_id"],
    )
    passages = [
        text.encode()[passage["start"] : passage["end"]]
        for passage in toxic_doc["toxic_passages"]
    ]
    assert passages == [b"Grumbler, grumbles", b"grumblewort grumblefish"]
    assert toxic_doc["toxicity"] > 0.7 and benign_doc["toxicity"] < 0.1


def test_learns_stem_from_inflections_in_two_texts(spark):
    rng = random.Random(2)
    rows = [
        (i, " ".join(random_words(rng, 40) + rng.sample(TOXIC_WORDS, 3 * (i % 5 == 0))))
        for i in range(100)
    ]
    # A rarer synthetic insult.
    rows += [
        (i, " ".join(random_words(rng, 40)) + " snarkler snarkles snarkled snarkling")
        for i in (100, 105)
    ]
    labels = spark.createDataFrame(
        [(i, int(i % 5 == 0)) for i, _ in rows], "doc_id long, toxic int"
    )
    holdout = [(1, "you snarklefish, you snarklewort")]
    (row,) = collect_checked_records(
        with_toxicity(table(spark, holdout), fit_toxicity(table(spark, rows), labels)),
        holdout,
    )
    assert row["toxicity"] > 0.7


def test_filtering_on_score_evaluates_udf_once(docs, model):
    assert (
        get_final_plan(with_toxicity(docs, model).filter("toxicity < 0.7")).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_without_labels_or_documents(spark, docs):
    model = fit_toxicity(
        table(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert {
        row["toxicity"] for row in collect_checked_records(with_toxicity(docs, model))
    } == {0.5}
    assert with_toxicity(table(spark, []), model).collect() == []
