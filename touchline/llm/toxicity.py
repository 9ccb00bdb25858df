"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector, and each pair of terms in a text contributes the dot product
of their vectors. An insult combined with a mention of a group can therefore score high even if each scores low
alone, which a linear model cannot capture. Features are binary, so a single slur is not diluted by a long text.
A term's second occurrence is a separate feature, which distinguishes repeated abuse from incidental use.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql import named_columns
from touchline.llm import ragged
from touchline.llm.corpus import select_texts
from touchline.llm.learning import Adam, map_texts, sample_texts, sigmoid
from touchline.llm.words import TokenizedTexts, hash_strings, split_words
from touchline.sources.scratch import ScratchWorkspace

_TERM_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
_STEM_LENGTHS = (3, 5, 7)

# Number of most frequent terms to keep even if uninformative alone, since they may matter in pairwise interactions.
_CONTEXT_TERMS = 64
_STEPS, _BATCH_ROWS, _RATE = 1500, 256, 0.05
# Regularisation strengths relative to the summed loss: L1 on the weights, L2 on the latent vectors.
_WEIGHT_PENALTY, _VECTOR_PENALTY = 0.6, 10.0


class FactorizationMachine(NamedTuple):
    """A fitted model: sorted term hashes, each with a linear weight and a latent vector."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic. Pairwise interactions are summed in linear time."""
        indices, lengths = _lookup_term_indices(texts, self.terms)
        linear = self.weights - 0.5 * np.square(self.vectors).sum(axis=1)
        pooled = ragged.segment_sums(self.vectors[indices], lengths)
        return pa.array(
            sigmoid(
                self.bias
                + ragged.segment_sums(linear[indices], lengths)
                + 0.5 * np.square(pooled).sum(axis=1)
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    max_terms: int = 2048,
    rank: int = 8,
) -> FactorizationMachine:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    At most ``max_examples`` labels are sampled. Spark counts terms per class and selects up to ``max_terms``
    of the most informative, so these two limits bound the data collected to the driver. Examples are
    deduplicated, and null ids and null labels are ignored. With no training examples, all scores are near 0.
    """
    valid_labels = labels.selectExpr("doc_id", "CAST(toxic AS int) AS toxic").filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sample = sample_texts(docs, valid_labels, max_examples, seed=1)
    with ScratchWorkspace(docs.sparkSession, "toxicity") as workspace:
        examples = workspace.store(
            sample.selectExpr(
                "toxic", "text", "xxhash64(text, toxic) AS digest"
            ).dropDuplicates(["digest"])
        )
        terms = _select_informative_terms(examples, max_terms, workspace)
        term_indices = map_texts(
            lambda texts: _term_indices_to_arrow(texts, terms), "array<int>"
        )
        encoded = workspace.store(
            examples.select("digest", "toxic", term_indices.alias("slots"))
        )
        # A doc_id can match multiple rows, so apply the limit to the rows as well.
        training_data = encoded.orderBy("digest").limit(max_examples).toArrow()
    return _fit_minibatch_sgd(
        terms,
        *ragged.from_arrow(training_data["slots"]),
        training_data["toxic"].to_numpy(),
        rank,
    )


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, computed on the full text without a shuffle.

    A null or empty text scores the same as a text with no known terms. Null ids and duplicate rows are
    scored like any other row, and empty input gives an empty result.
    """
    return select_texts(docs).select(
        "doc_id", map_texts(model.probabilities, "double").alias("score")
    )


def _split_terms(texts: pa.Array) -> tuple[TokenizedTexts, TokenizedTexts, np.ndarray]:
    """Return the words per text, the terms per distinct word, and each term's first- and second-occurrence hashes.

    Terms are lower-case alphanumeric runs plus their prefix stems, which generalise to unseen inflections.
    A stem is strictly shorter than its word, so a harmless word is not itself treated as a stem of longer compounds.
    """
    words = split_words(texts)
    runs = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), _TERM_SEPARATOR_PATTERN, " "
        )
    )
    forms = [
        runs.vocabulary,
        *(
            pc.utf8_replace_slice(runs.vocabulary, length, 1 << 31, "-")
            for length in _STEM_LENGTHS
        ),
    ]
    encoded = pa.concat_arrays(forms).dictionary_encode()
    codes = (
        encoded.indices.to_numpy()
        .reshape(len(forms), len(runs.vocabulary))
        .T[runs.codes]
    )
    is_valid = pc.utf8_length(runs.vocabulary).to_numpy()[runs.codes, None] > (
        0,
        *_STEM_LENGTHS,
    )
    terms = TokenizedTexts(
        encoded.dictionary,
        codes[is_valid],
        ragged.segment_sums(is_valid.sum(axis=1), runs.lengths),
    )
    hashes = hash_strings(terms.vocabulary).view(np.int64)
    return words, terms, np.column_stack([hashes, ~hashes])


def _keep_first_two_occurrences(
    codes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep each code at most twice per list. Return the codes, their occurrence indices (0 or 1) and the new lengths."""
    pairs = np.sort(ragged.segment_ids(lengths) << 32 | codes)
    is_first = ragged.run_start_mask(pairs)
    keep_mask = is_first | np.roll(is_first, 1)
    return (
        pairs[keep_mask] & 0xFFFFFFFF,
        1 - is_first[keep_mask],
        ragged.segment_sums(keep_mask, lengths),
    )


def _hash_terms(texts: pa.Array) -> pa.Array:
    words, terms, hashes = _split_terms(texts)
    codes, occurrences, lengths = _keep_first_two_occurrences(
        *ragged.expand_codes(words.codes, words.lengths, terms.codes, terms.lengths)
    )
    return ragged.to_arrow(hashes[codes, occurrences], lengths)


def _lookup_term_indices(
    texts: pa.Array, known_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct term indices into the sorted ``known_hashes``, as flat indices and lengths."""
    words, terms, hashes = _split_terms(texts)
    is_known = np.isin(hashes, known_hashes)
    in_vocab = is_known.any(axis=1)[terms.codes]
    codes, occurrences, lengths = _keep_first_two_occurrences(
        *ragged.expand_codes(
            words.codes,
            words.lengths,
            terms.codes[in_vocab],
            ragged.segment_sums(in_vocab, terms.lengths),
        )
    )
    is_feature = is_known[codes, occurrences]
    return np.searchsorted(
        known_hashes, hashes[codes, occurrences][is_feature]
    ), ragged.segment_sums(is_feature, lengths)


def _term_indices_to_arrow(texts: pa.Array, known_hashes: np.ndarray) -> pa.Array:
    indices, lengths = _lookup_term_indices(texts, known_hashes)
    return ragged.to_arrow(indices.astype(np.int32), lengths)


def _log_likelihood_sql(n_toxic: str, n_total: str) -> str:
    """Build SQL for the Bernoulli log-likelihood of ``n_toxic`` positives out of ``n_total`` at the observed rate."""
    class_counts = (n_toxic, f"{n_total} - ({n_toxic})")
    return " + ".join(
        f"IF({count} > 0, ({count}) * ln(({count}) / ({n_total})), 0)"
        for count in class_counts
    )


def _select_informative_terms(
    examples: DataFrame, max_terms: int, workspace: ScratchWorkspace
) -> np.ndarray:
    """Select the top terms by a likelihood-ratio test corrected for multiple comparisons, plus the most frequent terms."""
    n_total, n_toxic = examples.selectExpr("count(*)", "count_if(toxic = 1)").first()
    gain = (
        f"{_log_likelihood_sql('toxic', 'texts')} + {_log_likelihood_sql(f'{n_toxic} - toxic', f'{n_total} - texts')}"
        f" - ({_log_likelihood_sql(str(n_toxic), str(n_total))})"
    )
    term_stats = workspace.store(
        examples.select(
            "toxic", F.explode(map_texts(_hash_terms, "array<bigint>")).alias("term")
        )
        .groupBy("term")
        .agg(*named_columns(texts="count(*)", toxic="sum(toxic)"))
        .filter("texts > 1")
        .selectExpr("term", "texts", f"{gain} AS gain")
    )
    n_frequent = min(_CONTEXT_TERMS, max_terms // 2)
    frequent_terms = term_stats.orderBy(F.desc("texts"), "term").limit(n_frequent)
    significant_terms = term_stats.filter(
        F.col("gain") > math.log(1 + term_stats.count())
    )
    selected_terms = (
        significant_terms.orderBy(F.desc("gain"), "term")
        .limit(max_terms - n_frequent)
        .union(frequent_terms)
    )
    return np.unique(selected_terms.select("term").toArrow()["term"].to_numpy())


def _fit_minibatch_sgd(
    terms: np.ndarray,
    indices: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    rank: int,
) -> FactorizationMachine:
    """Minimise the regularised log loss using mini-batch Adam with a fixed seed."""
    n_examples = len(labels)
    rng = np.random.default_rng(0)
    bias = np.array(math.log((labels.sum() + 0.01) / (n_examples - labels.sum() + 1)))
    weights = np.zeros(len(terms))
    vectors = rng.normal(0, 0.01, (len(terms), rank))
    optimiser = Adam([bias, weights, vectors], _RATE, _STEPS)
    starts = ragged.start_offsets(lengths)
    for _ in range(_STEPS if n_examples else 0):
        rows = rng.integers(n_examples, size=_BATCH_ROWS)
        active_terms, columns = np.unique(
            ragged.gather_ranges(indices, starts[rows], lengths[rows]),
            return_inverse=True,
        )
        features = np.zeros((_BATCH_ROWS, len(active_terms)))
        features[ragged.segment_ids(lengths[rows]), columns] = 1
        pooled = features @ vectors[active_terms]
        linear = weights[active_terms] - 0.5 * np.square(vectors[active_terms]).sum(
            axis=1
        )
        error = (
            sigmoid(bias + features @ linear + 0.5 * np.square(pooled).sum(axis=1))
            - labels[rows]
        ) / _BATCH_ROWS
        term_grad = error @ features
        weight_grad = _WEIGHT_PENALTY / n_examples * np.sign(weights)
        vector_grad = _VECTOR_PENALTY / n_examples * vectors
        weight_grad[active_terms] += term_grad
        vector_grad[active_terms] += (
            features.T @ (error[:, None] * pooled)
            - term_grad[:, None] * vectors[active_terms]
        )
        optimiser.step(error.sum(), weight_grad, vector_grad)
    return FactorizationMachine(terms, float(bias), weights, vectors)
