"""A quality classifier trained by positive-unlabelled (PU) learning, with trusted documents as the positives.

Unlabelled text is mostly good, so treating it as negative would train the model to reject good text. Instead,
the negative-class loss is estimated as the loss on all unlabelled text minus the contribution of its positives,
clamped at zero (non-negative risk; Kiryo, Niu, du Plessis and Sugiyama, 2017). The fraction of positives,
or class prior, is estimated from the data (best-bin estimation; Garg et al., 2021).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import ragged
from touchline.llm.corpus import select_texts
from touchline.llm.learning import Adam, map_texts, sample_texts, sigmoid
from touchline.llm.words import hash_strings, split_words
from touchline.session import run_in_parallel

MIN_QUALITY_SCORE = 0.7

# Word shape patterns. The fraction of a text's words matching each pattern is a feature.
WORD_FORMS = {
    "shouted": r"\p{Lu}\p{Lu}",
    "capitalised": r"^\p{Lu}",
    "without letters": r"^\PL+$",
    "with digits": r"\pN",
    "with symbols": r"[#*%&@_/\\{}\pS]",
    "with stacked marks": r"[\pP\pS]{2}",
    "ending a sentence": r"[.?。]$",
    "exclaimed": r"!$",
    "overlong": r"^.{20}",
}
# Number of feature-hashing buckets for word counts, which let the model detect vocabulary shift.
_WORD_BUCKETS = 128
_NUM_FEATURES = len(WORD_FORMS) + 3 + _WORD_BUCKETS
# Smoothing term added to the word count so that very short texts do not get extreme feature values.
_PLAIN_WORDS = 5
_STEPS, _RATE, _PENALTY = 400, 0.5, 1e-4


class QualityModel(NamedTuple):
    """A fitted quality classifier. ``prior`` is the estimated fraction of good text in the unlabelled data."""

    prior: float
    bias: float
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good."""
        features = extract_text_features(texts)
        return pa.array(
            sigmoid(self.bias + (features * self.weights).sum(axis=1))
            * features.any(axis=1)
        )


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    max_examples: int = 10_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a classifier on ``docs``, using the documents whose ``doc_id`` is in ``trusted`` as positives.

    Samples up to ``max_examples`` each of trusted and unlabelled documents, and collects only their fixed-width
    features. ``prior`` overrides the estimated class prior. Null ids are never sampled. If there are no
    trusted documents, the returned model scores every text that contains a word as 1.
    """
    positive, unlabelled = run_in_parallel(
        docs.sparkSession,
        lambda: _sample_features(docs, trusted, max_examples, seed=2),
        lambda: _sample_features(docs, docs, max_examples, seed=3),
    )
    if not len(positive):
        return QualityModel(1.0, math.inf, np.zeros(_NUM_FEATURES))
    return minimise_risk(
        positive,
        unlabelled,
        estimate_prior(positive, unlabelled) if prior is None else prior,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each row, computed from the full text without a shuffle.

    Texts with no words, including null and empty texts, score 0. Null ids and duplicate rows are scored
    normally. Empty input produces an empty result.
    """
    return select_texts(docs).select(
        "doc_id", map_texts(model.probabilities, "double").alias("score")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``, with all columns unchanged."""
    return docs.filter(map_texts(model.probabilities, "double") >= min_score)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: word fractions by shape, by three repetition types, and by hash bucket."""
    vocabulary, codes, lengths = split_words(texts)
    text_indices = ragged.segment_ids(lengths)
    forms = (
        pc.match_substring_regex(vocabulary, form).to_numpy(zero_copy_only=False)
        for form in WORD_FORMS.values()
    )
    buckets = (hash_strings(vocabulary) % _WORD_BUCKETS).astype(np.int64)
    bucket_counts = np.bincount(
        text_indices * _WORD_BUCKETS + buckets[codes],
        minlength=len(lengths) * _WORD_BUCKETS,
    )
    counts = np.column_stack(
        [
            *(ragged.segment_sums(has_form[codes], lengths) for has_form in forms),
            *(
                ragged.segment_sums(is_repeat, lengths)
                for is_repeat in _flag_repetitions(codes, text_indices)
            ),
            bucket_counts.reshape(len(lengths), _WORD_BUCKETS),
        ]
    )
    return counts / (lengths[:, None] + _PLAIN_WORDS)


def _flag_repetitions(
    codes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return masks for words that repeat the previous word, one of the previous three, or an earlier phrase."""
    order = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes))) & 0xFFFFFFFF
    is_repeat = ~(
        ragged.run_start_mask(codes[order]) | ragged.run_start_mask(text_indices[order])
    )
    distance = np.zeros(len(codes), np.int64)
    distance[order] = np.diff(order, prepend=0) * is_repeat
    seen = distance > 0
    return (
        distance == 1,
        seen & (distance <= 3),
        seen & ~ragged.run_start_mask(distance),
    )


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives in ``unlabelled`` using best-bin estimation.

    Rows are ranked by out-of-fold scores from a positive-versus-unlabelled classifier. The top-ranked rows are
    assumed to be all positive, so the fraction of unlabelled rows above a high threshold is the prior times the
    fraction of positive rows above it. Uses the threshold with the lowest upper confidence bound on that ratio.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return 1.0
    positive_scores, unlabelled_scores = [], []
    for fold in (0, 1):
        weights = _fit_logistic_regression(positive[fold::2], unlabelled[fold::2])
        median_score = np.median(positive @ weights)
        positive_scores.append(positive[1 - fold :: 2] @ weights - median_score)
        unlabelled_scores.append(unlabelled[1 - fold :: 2] @ weights - median_score)
    thresholds = np.sort(np.concatenate(positive_scores))
    sorted_unlabelled = np.sort(np.concatenate(unlabelled_scores))
    positive_above = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    unlabelled_above = 1 - np.searchsorted(sorted_unlabelled, thresholds) / len(
        sorted_unlabelled
    )
    margin = sum(
        math.sqrt(math.log(4 / 0.1) / (2 * len(scores)))
        for scores in (thresholds, sorted_unlabelled)
    )
    best_index = np.argmin((unlabelled_above + margin) / positive_above)
    return min(1.0, float(unlabelled_above[best_index] / positive_above[best_index]))


def minimise_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> QualityModel:
    """Minimise the non-negative PU risk, using logistic loss so that scores are probabilities.

    The risk is ``prior`` times the positive-class loss, plus the estimated negative-class risk. An estimate
    below zero indicates overfitting, in which case that term contributes no gradient.
    """
    bias = np.zeros((), positive.dtype)
    weights = np.zeros_like(positive[0])
    optimiser = Adam([bias, weights], _RATE, _STEPS)
    for _ in range(_STEPS):
        positive_logits = bias + positive @ weights
        unlabelled_logits = bias + unlabelled @ weights
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        negative_weight = float(negative_risk >= 0)
        positive_error = (
            prior
            * (sigmoid(positive_logits) * (1 - negative_weight) - 1)
            / len(positive)
        )
        unlabelled_error = (
            negative_weight * sigmoid(unlabelled_logits) / len(unlabelled)
        )
        optimiser.step(
            positive_error.sum() + unlabelled_error.sum(),
            positive_error @ positive
            + unlabelled_error @ unlabelled
            + _PENALTY * weights,
        )
    return QualityModel(prior, float(bias), weights)


def _fit_logistic_regression(
    positive: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a positive-versus-unlabelled logistic regression and return its weights."""
    bias = np.zeros((), positive.dtype)
    weights = np.zeros_like(positive[0])
    optimiser = Adam([bias, weights], _RATE, _STEPS)
    for _ in range(_STEPS):
        positive_error = (sigmoid(bias + positive @ weights) - 1) / len(positive)
        unlabelled_error = sigmoid(bias + unlabelled @ weights) / len(unlabelled)
        optimiser.step(
            positive_error.sum() + unlabelled_error.sum(),
            positive_error @ positive
            + unlabelled_error @ unlabelled
            + _PENALTY * weights,
        )
    return weights


def _extract_arrow_features(texts: pa.Array) -> pa.Array:
    return ragged.to_arrow(
        extract_text_features(texts).astype(np.float32).ravel(),
        np.full(len(texts), _NUM_FEATURES),
    )


def _sample_features(
    docs: DataFrame, candidates: DataFrame, max_examples: int, seed: int
) -> np.ndarray:
    sample = sample_texts(
        docs, candidates.select("doc_id").dropna(), max_examples, seed
    )
    features = sample.select(
        F.xxhash64("doc_id", "text").alias("draw"),
        map_texts(_extract_arrow_features, "array<float>").alias("features"),
    )
    # A doc_id may appear in multiple rows, so apply the limit to the rows as well.
    values, _ = ragged.from_arrow(
        features.orderBy("draw", "features").limit(max_examples).toArrow()["features"]
    )
    return values.reshape(-1, _NUM_FEATURES)
