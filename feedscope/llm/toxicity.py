"""Toxic passage detection using maximal-scoring segments of a text's words.

Each word is scored by its log-odds of coming from a toxic text, which is slightly negative for ordinary words. A
single pass finds all maximal-scoring segments (Ruzzo and Tompa, 1999). In clean text their scores follow an extreme
value distribution (Karlin and Altschul, 1990), which gives each segment a length-adjusted p-value. As a result, a
short insult is not diluted by a long document, and a long document is not flagged because of chance matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from feedscope.llm.arrays import (
    factorize,
    to_list_array,
    splitmix64,
    parent_indices,
    run_offsets,
    sorted_distinct,
    from_list_array,
)
from feedscope.llm.dataflow import (
    Columns,
    map_blocks,
    stored,
    task_count,
    with_block_columns,
)
from feedscope.llm.texts import ALPHANUMERIC, Texts, Words, hash_byte_ranges

# A word's terms are the word itself and its prefixes of these byte lengths, so unseen inflections are scored too.
STEM_BYTES = (4, 5, 6, 7, 8)
# Each distinct word in a text adds one to the count of each of its stems, up to this cap per text.
FULL_VOTES = 4
# The prior on a term's toxic/clean split is a mixture of two Dirichlet distributions. Nearly all terms follow the
# corpus base rate. A fraction MARKER_SHARE are toxicity markers instead, with MARKER_ODDS times higher odds and a
# prior strength of MARKER_WEIGHT pseudo-counts.
MARKER_SHARE = 0.01
MARKER_ODDS = 100
MARKER_WEIGHT = 4
MIN_LOG_ODDS = 3.0
FOLDS = 5

_CLASS_FOLD_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(FOLDS)
]
_RESULT_SCHEMA = "toxicity double, toxic_passages array<struct<start: long, end: long, score: double, p_value: double>>"


class Lexicon(NamedTuple):
    """Hashes of the terms that indicate toxicity, their log-odds, and the background log-odds of all other words."""

    terms: np.ndarray
    log_odds: np.ndarray
    background: float


class TailDistribution(NamedTuple):
    """Null distribution of segment scores in clean text: segments per word and their exponential decay with score."""

    rate: float
    decay: float

    def surprise(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return -log(E), where E is the expected number of segments scoring this high in a clean text of `n_words`."""
        return self.decay * (scores - MIN_LOG_ODDS) - np.log(self.rate * n_words)


class ToxicityModel(NamedTuple):
    """Model fitted by `fit_toxicity`. `intercept` and `slope` map a text's evidence score to log-odds."""

    lexicon: Lexicon
    tail: TailDistribution
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 50_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Fit a toxicity model on `docs` joined by `doc_id` to `labels`, whose `toxic` column is 1 or 0.

    Up to `max_labelled` labels are sampled by a hash of the id, and `max_terms` caps the lexicon size. Duplicates
    and most near-duplicates count once. The extreme value distribution and the probability calibration are fitted
    on out-of-fold scores.

    Null labels and null ids are ignored, and an id with conflicting labels is toxic. Unless both classes are present
    the lexicon is empty, and every text gets the smoothed fraction of toxic labels, or 0.5 if there are no labels.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_labelled)
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    labelled = with_block_columns(labelled, _minhash_group_keys, "family long", "text")
    deduplicated = labelled.groupBy("family", "toxic").agg(
        make_valid_utf8(F.min("text")).alias("text")
    )
    examples = deduplicated.select(
        "text", "toxic", pmod("family", lit(FOLDS)).alias("fold")
    )
    examples = stored(examples.repartition(task_count(docs, max_labelled, 10_000)))

    lexicon, *fold_lexicons = _fit_lexicons(examples, max_terms)

    def score_out_of_fold(block: pa.RecordBatch) -> Iterator[Columns]:
        for fold, fold_lexicon in enumerate(fold_lexicons):
            held_out = block.filter(pc.equal(block["fold"], fold))
            words, offsets, _, _, scores = _score_segments(
                held_out["text"], fold_lexicon
            )
            yield {
                "toxic": held_out["toxic"],
                "n_words": np.diff(words.offsets),
                "scores": to_list_array(offsets, scores),
            }

    scored = map_blocks(
        examples, score_out_of_fold, "toxic int, n_words long, scores array<double>"
    ).toArrow()
    is_toxic = scored["toxic"].to_numpy() == 1
    n_words = scored["n_words"].to_numpy()
    offsets, scores = from_list_array(scored["scores"].combine_chunks())
    # Add one pseudo-segment, with the decay of true log-odds, so the fit is defined when clean texts have no segments.
    excess = np.append(
        scores.to_numpy()[~is_toxic[parent_indices(offsets)]] - MIN_LOG_ODDS, 1.0
    )
    tail = TailDistribution(
        len(excess) / (n_words[~is_toxic].sum() + 1), 1 / excess.mean()
    )
    evidence = _evidence_scores(
        tail.surprise(scores.to_numpy(), n_words[parent_indices(offsets)]), offsets
    )
    return ToxicityModel(lexicon, tail, *_fit_platt_scaling(evidence, is_toxic))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, *, significance: float = 0.05
) -> DataFrame:
    """Add `toxicity`, the probability that a document would be labelled toxic, and its `toxic_passages`.

    A passage is a segment with `p_value` at most `significance`, spanning bytes [`start`, `end`). Only the `text`
    column is used. A null or empty text has no passages and gets the baseline toxicity for zero evidence.
    """

    def score_block(block: pa.RecordBatch) -> Columns:
        words, offsets, first_word, last_word, scores = _score_segments(
            block["text"], model.lexicon
        )
        text_idx = parent_indices(offsets)
        neg_log_evalues = model.tail.surprise(scores, np.diff(words.offsets)[text_idx])
        p_values = -np.expm1(-np.exp(-neg_log_evalues))
        base = Texts.of(block["text"]).offsets[text_idx]
        fields = (
            words.starts[first_word] - base,
            words.ends[last_word] - base,
            scores,
            p_values,
        )
        significant_idx = np.flatnonzero(p_values <= significance)
        passages = pa.StructArray.from_arrays(
            fields, ["start", "end", "score", "p_value"]
        ).take(significant_idx)
        return {
            "toxicity": _sigmoid(
                model.intercept
                + model.slope * _evidence_scores(neg_log_evalues, offsets)
            ),
            "toxic_passages": to_list_array(
                np.searchsorted(significant_idx, offsets), passages
            ),
        }

    return with_block_columns(
        docs, score_block, _RESULT_SCHEMA, make_valid_utf8("text").alias("text")
    )


def maximal_segments(
    hits: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return (first position, last position, score) for every maximal-scoring segment, in linear time.

    `hits` are the positions with a positive score, in order, each with the cumulative score before and after it.
    """
    stack = []
    for last, low, high in hits:
        first, prev_idx = last, len(stack) - 1
        while True:
            # Each segment links to the nearest earlier one with a lower starting total, which avoids rescanning.
            while prev_idx >= 0 and stack[prev_idx][2] >= low:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= high:
                break
            first, _, low, _, back_pointer = stack[prev_idx]
            del stack[prev_idx:]
            prev_idx = back_pointer
        stack.append((first, last, low, high, prev_idx))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def _extract_terms(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, their dictionary codes, and for each code the hashes of the lowercased word and its stems."""
    words = Texts.of(column).words(ALPHANUMERIC)
    codes, distinct_words = factorize(words.column())
    data, offsets = Texts.of(pc.utf8_lower(distinct_words.cast(pa.large_string())))
    starts, lengths = offsets[:-1], np.diff(offsets)
    word_hashes = hash_byte_ranges(data, starts, lengths)
    stem_hashes = [
        np.where(
            lengths <= n,
            word_hashes,
            ~hash_byte_ranges(data, starts, np.minimum(lengths, n)),
        )
        for n in STEM_BYTES
    ]
    return words, codes, np.stack([word_hashes, *stem_hashes], 1).view(np.int64)


def _score_segments(
    column: pa.Array, lexicon: Lexicon
) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the words, the offsets of each text's maximal segments, and each segment's first word, last word and score."""
    words, codes, terms = _extract_terms(column)
    lexicon_idx = (
        pc.index_in(terms.ravel(), pa.array(lexicon.terms)).fill_null(-1).to_numpy()
    )
    log_odds = np.append(lexicon.log_odds, 0)[lexicon_idx].reshape(terms.shape).max(1)
    hits = np.flatnonzero((log_odds > 0)[codes])
    text_idx = np.searchsorted(words.offsets, hits, "right") - 1
    segments = []
    for text_hits in filter(len, np.split(hits, run_offsets(text_idx))):
        hit_scores = log_odds[codes[text_hits]]
        cumulative = np.cumsum(hit_scores) + lexicon.background * (
            text_hits - text_hits[0] - np.arange(len(text_hits))
        )
        segments += maximal_segments(
            zip(
                text_hits.tolist(),
                (cumulative - hit_scores).tolist(),
                cumulative.tolist(),
                strict=True,
            )
        )
    first_word, last_word, scores = np.array(segments, float).reshape(-1, 3).T
    return (
        words,
        np.searchsorted(first_word, words.offsets),
        first_word.astype(int),
        last_word.astype(int),
        scores,
    )


def _minhash_group_keys(block: pa.RecordBatch) -> Columns:
    """Compute each text's MinHash over five-word shingles. Duplicates and most near-duplicates get the same key."""
    words = Texts.of(block["text"]).words(ALPHANUMERIC)
    first_word, offsets = words.windows(5, or_whole=True)
    text_idx = parent_indices(offsets)
    prefix_sums = np.cumulative_sum(words.hashes(), include_initial=True)
    shingles = splitmix64(
        prefix_sums[np.minimum(first_word + 5, words.offsets[text_idx + 1])]
        - prefix_sums[first_word]
    )
    minhashes = np.full(len(block), np.iinfo(np.int64).max)
    np.minimum.at(minhashes, text_idx, shingles.view(np.int64))
    return {"family": minhashes}


def _term_counts(block: pa.RecordBatch) -> Iterator[Columns]:
    """Count terms by class and fold. A word counts once per text, as repeats are weaker evidence than distinct inflections."""
    words, codes, terms = _extract_terms(block["text"])
    term_codes, distinct_terms = factorize(terms.ravel())
    pairs = sorted_distinct(parent_indices(words.offsets) << 32 | codes)
    pairs = (pairs >> 32 << 32)[:, None] | term_codes.reshape(terms.shape)[
        pairs & 0xFFFFFFFF
    ]
    # A short word's own hash fills its missing stem slots, so exclude those to avoid double counting.
    pairs, pair_counts = np.unique(
        np.append(pairs[:, 0], pairs[pairs != pairs[:, :1]]), return_counts=True
    )
    class_fold_idx = (FOLDS * block["toxic"].to_numpy() + block["fold"].to_numpy())[
        pairs >> 32
    ]
    counts = np.zeros(len(_CLASS_FOLD_COLUMNS) * len(distinct_terms), np.int64)
    np.add.at(
        counts,
        class_fold_idx * len(distinct_terms) + (pairs & 0xFFFFFFFF),
        np.minimum(pair_counts, FULL_VOTES),
    )
    yield {
        "term": distinct_terms,
        **dict(
            zip(
                _CLASS_FOLD_COLUMNS,
                counts.reshape(len(_CLASS_FOLD_COLUMNS), -1),
                strict=True,
            )
        ),
    }


def _fit_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return the lexicon fitted on all examples, followed by one lexicon per held-out fold."""
    sum_exprs = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in _CLASS_FOLD_COLUMNS
    ]
    schema = ", ".join(f"{name} long" for name in ("term", *_CLASS_FOLD_COLUMNS))
    term_counts = stored(
        map_blocks(examples, _term_counts, schema).groupBy("term").agg(*sum_exprs)
    )
    totals = np.array(term_counts.agg(*sum_exprs).first()).reshape(2, FOLDS)
    total_clean, total_toxic = totals.sum(1).tolist()
    n_clean = sum(map(col, _CLASS_FOLD_COLUMNS[:FOLDS]))
    n_toxic = sum(map(col, _CLASS_FOLD_COLUMNS[FOLDS:]))
    candidates = term_counts.filter(
        (n_toxic >= 2) & (n_toxic * float(total_clean) > n_clean * 2.0 * total_toxic)
    )
    table = (
        candidates.orderBy(n_toxic.desc(), n_clean, "term").limit(max_terms).toArrow()
    )
    terms = table["term"].to_numpy()
    counts = np.array([table[name] for name in _CLASS_FOLD_COLUMNS]).reshape(
        2, FOLDS, -1
    )
    train_masks = (np.arange(FOLDS) != held_out for held_out in range(-1, FOLDS))
    return [
        _build_lexicon(terms, *counts[:, mask].sum(1), *totals[:, mask].sum(1))
        for mask in train_masks
    ]


def _build_lexicon(
    terms: np.ndarray,
    n_clean: np.ndarray,
    n_toxic: np.ndarray,
    total_clean: int,
    total_toxic: int,
) -> Lexicon:
    """Build a lexicon of the terms whose posterior log-odds of toxicity exceed the corpus's by at least `MIN_LOG_ODDS`."""
    if not total_clean or not total_toxic:
        return Lexicon(terms[:0], np.zeros(0), -1.0)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])

    def log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return log_gamma(a) + log_gamma(b) - log_gamma(a + b)

    base_rate = total_toxic / (total_toxic + total_clean)
    prior_toxic = (
        MARKER_WEIGHT
        * MARKER_ODDS
        * total_toxic
        / (MARKER_ODDS * total_toxic + total_clean)
    )
    prior_clean = MARKER_WEIGHT - prior_toxic
    marker_loglik = log_beta(n_toxic + prior_toxic, n_clean + prior_clean) - log_beta(
        prior_toxic, prior_clean
    )
    null_loglik = n_toxic * math.log(base_rate) + n_clean * math.log1p(-base_rate)
    marker_prob = _sigmoid(marker_loglik - null_loglik + math.log(MARKER_SHARE))
    toxic_rate = (
        marker_prob * (n_toxic + prior_toxic) / (n_toxic + n_clean + MARKER_WEIGHT)
        + (1 - marker_prob) * base_rate
    )
    log_odds = np.log(toxic_rate / (1 - toxic_rate) * total_clean / total_toxic)
    keep_mask = log_odds >= MIN_LOG_ODDS
    background_rates = [
        (total + 1 - counts[keep_mask].sum()) / (total + 1)
        for counts, total in ((n_toxic, total_toxic), (n_clean, total_clean))
    ]
    return Lexicon(
        terms[keep_mask],
        log_odds[keep_mask],
        math.log(background_rates[0] / background_rates[1]),
    )


def _evidence_scores(neg_log_evalues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's evidence score: log1p of the summed -log(E) of its segments with an E-value below 1."""
    return np.log1p(
        np.bincount(
            parent_indices(offsets), np.maximum(neg_log_evalues, 0), len(offsets) - 1
        )
    )


def _fit_platt_scaling(
    evidence: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling intercept and slope. Label smoothing keeps them finite when the classes are separable."""
    target = np.where(
        is_toxic,
        (is_toxic.sum() + 1) / (is_toxic.sum() + 2),
        1 / ((~is_toxic).sum() + 2),
    )
    features = np.stack([np.ones_like(evidence), evidence], 1)
    ridge = 1e-3

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.logaddexp(0, log_odds) - target * log_odds
        ).sum() + ridge * weights @ weights / 2

    weights, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-8:
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + ridge * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (target - probs) - ridge * weights)
        while loss(weights + step) >= loss(weights) and np.abs(step).max() > 1e-8:
            step /= 2
        weights += step
    return tuple(weights.round(4).tolist())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
