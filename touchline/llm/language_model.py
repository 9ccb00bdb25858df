"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the uniform distribution with the maximum-likelihood estimate of each
n-gram order. The mixture weights are bucketed by the length and frequency of the longest observed context.
They are fitted by expectation-maximisation on a deleted split of the training documents, which is excluded
from the counts during fitting and included again in the final model.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import ragged
from touchline.llm.counting import (
    BLOCK_BYTES,
    Block,
    Role,
    KeyCounts,
    compute_global_counts,
    map_blocks_with_counts,
    build_word_blocks,
)
from touchline.llm.words import chain_hashes
from touchline.sources.scratch import ScratchWorkspace

# Sentinel hashes for the start-of-text and end-of-text tokens.
_START = np.uint64(0x9E3779B97F4A7C15)
_END = np.uint64(0xD1B54A32D192ED03)
# Hashes of multi-token n-grams are truncated to 56 bits, which cuts the shuffle size by a fifth.
_NGRAM_BITS = np.uint64(0xFFFFFFFFFFFFFF00)
_OCTAVES = 64
_MOST_STEPS, _TOLERANCE = 1000, 1e-6


class CorpusStats(NamedTuple):
    """Counts of ``texts``, ``tokens`` (including one end token per text) and token ``types`` (vocabulary size)."""

    texts: int
    tokens: int
    types: int


def score_texts(
    docs: DataFrame,
    held_out: str = "false",
    *,
    order: int = 3,
    deleted: str = "pmod(xxhash64(text), 10) = 0",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows that do not match ``held_out``, then score every row.

    ``held_out`` and ``deleted`` are SQL predicates on ``doc_id`` and ``text``. ``deleted`` selects the training
    rows used to fit the weights; its default keeps duplicates in the same split. Each text is tokenised into
    ASCII-lowercased words plus one end token. All training n-grams are counted, with no pruning.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10
    probabilities ``base_score`` (unigrams with add-0.5 smoothing) and ``score``, and ``perplexity``.
    A null or empty text has only the end token. Null ids and duplicate rows are counted and scored like any other.
    With no training data every token has probability 1, and empty input returns an empty result.
    """
    if not 1 <= order <= 9:
        raise ValueError("The order must be from 1 to 9.")
    role = f"CASE WHEN {held_out} THEN {Role.IGNORED} WHEN {deleted} THEN {Role.DELETED} ELSE {Role.COUNTED} END"
    with ScratchWorkspace(docs.sparkSession, "ngrams") as workspace:
        blocks = workspace.store(build_word_blocks(docs, role, block_bytes))
        global_counts = compute_global_counts(
            blocks, partial(_count_ngrams, order), workspace
        )
        retained_stats, full_stats = _compute_corpus_stats(blocks, global_counts)
        weights = _fit_weights(blocks, global_counts, retained_stats, order)
        schema = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
        scores = map_blocks_with_counts(
            blocks,
            global_counts,
            partial(_score_block, full_stats, weights, order),
            schema,
        )
        stored_scores = ScratchWorkspace(docs.sparkSession, "scores").store(scores)
    return stored_scores.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")


def _compute_corpus_stats(
    blocks: DataFrame, global_counts: DataFrame
) -> tuple[CorpusStats, CorpusStats]:
    """Return training corpus statistics, first excluding and then including the deleted split."""
    vocab_size = (
        global_counts.filter("kind = 0")
        .selectExpr("coalesce(sum(n_keys), 0)")
        .first()[0]
    )
    sizes_by_role = blocks.groupBy("role").agg(
        F.sum(F.size("doc_ids")).alias("texts"), F.sum("n_words").alias("words")
    )
    sizes = sizes_by_role.collect()

    def aggregate_stats(*roles: Role) -> CorpusStats:
        role_sizes = [row for row in sizes if row.role in roles]
        return CorpusStats(
            sum(row.texts for row in role_sizes),
            sum(row.words + row.texts for row in role_sizes),
            vocab_size,
        )

    return aggregate_stats(Role.COUNTED), aggregate_stats(Role.COUNTED, Role.DELETED)


def _lag_values(
    values: np.ndarray, block: Block, fill_value: np.uint64 | int
) -> np.ndarray:
    """Lag ``values`` by one token, using ``fill_value`` for the first token of each text."""
    shifted = np.roll(values, 1)
    shifted[ragged.start_offsets(block.lengths + 1)] = fill_value
    return shifted


def _hash_ngrams(order: int, block: Block) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for n from 1 to ``order``."""
    tokens = ngrams = np.insert(block.words, np.cumsum(block.lengths), _END)
    yield tokens
    for _ in range(1, order):
        ngrams = chain_hashes(_lag_values(ngrams, block, _START), tokens)
        yield ngrams & _NGRAM_BITS


def _count_ngrams(order: int, block: Block) -> Iterator[KeyCounts]:
    return (
        np.unique(ngrams, return_counts=True) for ngrams in _hash_ngrams(order, block)
    )


def _estimate_probabilities(
    corpus: CorpusStats, order: int, block: Block, totals: dict[int, np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return each token's unigram count, probability estimate per order (0 for an unseen context) and bucket.

    Every token except the end token has a successor, so a context's count equals the count of that n-gram.
    """
    buckets = np.zeros(len(block.words) + len(block.lengths), np.int16)
    estimates = []
    context_counts = np.full(len(buckets), corpus.tokens)
    for order_index, ngrams in enumerate(_hash_ngrams(order, block)):
        counts = totals[order_index][np.unique(ngrams, return_inverse=True)[1]]
        if order_index == 0:
            token_counts = counts
        estimates.append(counts / np.maximum(context_counts, 1))
        np.copyto(
            buckets,
            (order_index + 1) * _OCTAVES + np.frexp(context_counts)[1],
            where=context_counts > 0,
        )
        context_counts = _lag_values(counts, block, corpus.texts)
    return token_counts, estimates, buckets


def _fit_weights(
    blocks: DataFrame, global_counts: DataFrame, corpus: CorpusStats, order: int
) -> np.ndarray:
    """Fit per-bucket interpolation weights for the uniform distribution and each n-gram order.

    All tokens in the deleted split are used, binned by the log2 of their estimates. This bounds each bucket's
    table regardless of corpus size, so EM iterations need no further pass over the data. Empty buckets get
    equal weights.
    """
    mass_columns = [f"mass_{order_index}" for order_index in range(order)]

    def bin_estimates(block: Block, totals: dict[int, np.ndarray]) -> pa.Table:
        _, estimates, buckets = _estimate_probabilities(corpus, order, block, totals)
        cells = buckets.astype(np.uint64)
        for estimate in estimates:
            cells = cells * _OCTAVES + np.where(
                estimate > 0, 2 - np.frexp(estimate)[1], 0
            ).astype(np.uint64)
        cells, first_indices, cell_indices = np.unique(
            cells, return_index=True, return_inverse=True
        )
        masses = {
            name: np.bincount(cell_indices, estimate)
            for name, estimate in zip(mass_columns, estimates)
        }
        return pa.table(
            dict(
                bucket=buckets[first_indices],
                cell=cells.view(np.int64),
                tokens=np.bincount(cell_indices),
                **masses,
            )
        )

    def fit_bucket(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell")
        bucket = cells["bucket"][0].as_py()
        token_counts = cells["tokens"].to_numpy()
        means = [
            cells[name].to_numpy() / token_counts
            for name in mass_columns[: bucket // _OCTAVES]
        ]
        components = np.column_stack(
            [np.full(len(token_counts), 1 / (corpus.types + 1)), *means]
        )
        return pa.table(
            {
                "bucket": [bucket],
                "weights": [fit_mixture_weights(components, token_counts)],
            }
        )

    schema = ", ".join(
        [
            "bucket smallint, cell bigint, tokens bigint",
            *(f"{name} double" for name in mass_columns),
        ]
    )
    fitted_weights = (
        map_blocks_with_counts(
            blocks, global_counts, bin_estimates, schema, deleted=True
        )
        .groupBy("bucket", "cell")
        .agg(*(F.sum(name).alias(name) for name in ("tokens", *mass_columns)))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket bigint, weights array<double>")
    )
    component_mask = (
        np.arange(order + 1) <= np.arange((order + 1) * _OCTAVES)[:, None] // _OCTAVES
    )
    weights = component_mask / component_mask.sum(axis=1, keepdims=True)
    for bucket, bucket_weights in fitted_weights.collect():
        weights[bucket, : len(bucket_weights)] = bucket_weights
    return weights


def fit_mixture_weights(components: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of ``components`` by EM, weighting each row by ``token_counts``.

    Each component gets a pseudocount of one so that no weight drops to zero.
    """
    weights = np.full(components.shape[1], 1 / components.shape[1])
    for _ in range(_MOST_STEPS):
        expected_counts = (
            weights * ((token_counts / (components @ weights)) @ components) + 1
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def _score_block(
    corpus: CorpusStats,
    weights: np.ndarray,
    order: int,
    block: Block,
    totals: dict[int, np.ndarray],
) -> pa.Table:
    counts, estimates, buckets = _estimate_probabilities(corpus, order, block, totals)
    probabilities = weights[buckets, 0] / (corpus.types + 1)
    for component, estimate in enumerate(estimates, 1):
        probabilities += weights[buckets, component] * estimate
    n_tokens = block.lengths + 1
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_tokens": n_tokens,
            "n_known": ragged.segment_sums(counts > 0, n_tokens),
            "train_tokens": np.full(len(n_tokens), corpus.tokens),
            "base_score": ragged.segment_sums(
                np.log10((counts + 0.5) / (corpus.tokens + 0.5 * (corpus.types + 1))),
                n_tokens,
            ),
            "score": ragged.segment_sums(np.log10(probabilities), n_tokens),
        }
    )
