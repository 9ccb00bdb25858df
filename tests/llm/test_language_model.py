"""Test the distributed n-gram model against an in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_corpus_df,
    data_dir,
    generate_table_rows,
    split_words,
)
from tests.support import records, collect_sorted
from touchline.llm import queries
from touchline.llm.language_model import fit_mixture_weights, score_texts

START, END = " start", " end"


def tokenize(text):
    return [*split_words(text, lower=True), END]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.ngrams = Counter()
        self.contexts = Counter()
        for text in texts:
            for histories, token in self.events(text):
                self.ngrams.update((*history, token) for history in histories)
                self.contexts.update(histories)

    def events(self, text):
        padded = [START] * self.order + tokenize(text)
        for pos in range(self.order, len(padded)):
            yield [
                tuple(padded[pos - length : pos]) for length in range(self.order)
            ], padded[pos]

    def estimates(self, text, vocab_size):
        for histories, token in self.events(text):
            seen_histories = [
                history for history in histories if self.contexts[history]
            ]
            bucket = len(seen_histories), self.contexts[seen_histories[-1]].bit_length()
            yield bucket, [
                1 / (vocab_size + 1),
                *(
                    self.ngrams[*history, token] / self.contexts[history]
                    for history in seen_histories
                ),
            ]


def generate_markov_text(seed):
    """Generate text from a noisy second-order Markov chain."""
    rng, word_ids = random.Random(seed), [0, 1]
    for _ in range(rng.randrange(5, 60)):
        word_ids.append(
            (3 * word_ids[-2] + word_ids[-1] + 1) % 17
            if rng.random() < 0.8
            else rng.randrange(40)
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_model_with_edge_case_rows(spark, order):
    rows = [
        (doc_id, generate_markov_text(doc_id)) for doc_id in range(300)
    ] + EDGE_CASE_DOCS
    folds = [None if doc_id is None else doc_id % 5 for doc_id, _ in rows]
    full_model = ReferenceModel(
        [text for (_, text), fold in zip(rows, folds) if fold != 0], order
    )
    retained_model = ReferenceModel(
        [text for (_, text), fold in zip(rows, folds) if fold not in (0, 1)], order
    )
    vocab_size = sum(len(ngram) == 1 for ngram in full_model.ngrams)
    estimates_by_bucket = defaultdict(list)
    for text in (text for (_, text), fold in zip(rows, folds) if fold == 1):
        for bucket, estimates in retained_model.estimates(text, vocab_size):
            estimates_by_bucket[bucket].append(estimates)
    weights = {
        bucket: fit_mixture_weights(np.array(probs), np.ones(len(probs)))
        for bucket, probs in estimates_by_bucket.items()
    }

    def compute_reference_score(text):
        interpolated = [
            np.average(probs, weights=weights.get(bucket))
            for bucket, probs in full_model.estimates(text, vocab_size)
        ]
        return np.log10(interpolated).sum()

    fold_predicates = {
        "held_out": "pmod(doc_id, 5) = 0",
        "deleted": "pmod(doc_id, 5) = 1",
    }
    actual = collect_sorted(
        score_texts(
            create_corpus_df(spark, rows),
            order=order,
            block_bytes=4000,
            **fold_predicates,
        ),
        "score",
        "n_tokens",
    )
    expected = sorted(
        (compute_reference_score(text), len(tokenize(text))) for _, text in rows
    )
    assert sorted(n for _, n in actual) == sorted(n for _, n in expected)
    # The library bins estimates on a log2 scale before fitting the weights; the reference model does not.
    assert [value for value, _ in actual] == pytest.approx(
        [value for value, _ in expected], rel=0.01
    )


def test_recovers_mixture_weights():
    components = np.array([[0.7, 0.1], [0.2, 0.1], [0.1, 0.8]])
    assert fit_mixture_weights(
        components, 1e6 * components @ [0.25, 0.75]
    ) == pytest.approx([0.25, 0.75], abs=1e-3)


def test_query_returns_exact_counts_and_beats_baseline_on_held_out_text(spark):
    texts = dict(generate_table_rows("documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    n_train_tokens = train_counts.total()
    rows = records(queries.language_model_scores(spark, data_dir()))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        token_counts = [train_counts[token] for token in tokenize(texts[row["doc_id"]])]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            n_train_tokens,
        )
        smoothed_probs = [
            (count + 0.5) / (n_train_tokens + (len(train_counts) + 1) / 2)
            for count in token_counts
        ]
        assert row["base_score"] == pytest.approx(sum(map(math.log10, smoothed_probs)))
        assert row["held_out"] == (row["doc_id"] in held_out_ids)
    assert (
        np.mean([row["score"] > row["base_score"] for row in rows if row["held_out"]])
        > 0.9
    )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores = score_texts(
        create_corpus_df(spark, [(1, "a b"), (2, None)]), held_out="true"
    )
    assert collect_sorted(untrained_scores) == [
        (1, 3, 0, 0, 0.0, 0.0, 1.0),
        (2, 1, 0, 0, 0.0, 0.0, 1.0),
    ]
    assert collect_sorted(score_texts(create_corpus_df(spark, []))) == []
