"""Test the toxicity and quality classifiers on held-out rows. The insults and groups are fictional."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_corpus_df,
    data_dir,
    sort_rows,
    junk,
    prose,
    generate_table_rows,
)
from tests.support import create_df, collect_sorted
from touchline.llm import queries
from touchline.llm.quality_classifier import (
    estimate_prior,
    fit_quality_model,
    filter_by_quality,
    score_quality,
    extract_text_features,
)
from touchline.llm.toxicity import FactorizationMachine, fit_toxicity, score_toxicity
from touchline.llm.words import hash_strings

TOXIC_LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_toxicity_model_learns_pairwise_interactions(spark):
    # Each insult is toxic for only one group, so each word is toxic in exactly half of its texts.
    # A linear model cannot separate these classes.
    pair_labels = {
        ("grubby", "zorblings"): 1,
        ("slimy", "quaxians"): 1,
        ("grubby", "quaxians"): 0,
        ("slimy", "zorblings"): 0,
    }
    rows = [
        (
            doc_id,
            f"{prose(doc_id, 8)} {insult}, {prose(-doc_id, 5)} {group.title()}!",
            toxic,
        )
        for doc_id, ((insult, group), toxic) in zip(
            range(800), itertools.cycle(pair_labels.items())
        )
    ]
    docs = create_corpus_df(spark, [row[:2] for row in rows])
    model = fit_toxicity(
        docs,
        create_df(
            spark,
            [(doc_id, toxic) for doc_id, _, toxic in rows[:600]],
            TOXIC_LABELS_SCHEMA,
        ),
    )
    scores = dict(collect_sorted(score_toxicity(docs, model)))
    assert all((scores[doc_id] >= 0.5) == toxic for doc_id, _, toxic in rows[600:])


def test_linear_time_score_matches_pairwise_sum():
    terms = ["alpha", "béta", "gamma", "delta"]
    rng = np.random.default_rng(1)
    terms.sort(key=lambda term: hash_strings(pa.array([term])).view(np.int64)[0])
    hashes = hash_strings(pa.array(terms)).view(np.int64)
    model = FactorizationMachine(
        hashes, -0.5, rng.normal(size=4), rng.normal(size=(4, 3))
    )
    active_indices = [terms.index(term) for term in ("alpha", "béta", "gamma")]
    logit = -0.5 + model.weights[active_indices].sum()
    logit += sum(
        model.vectors[left] @ model.vectors[right]
        for left, right in itertools.combinations(active_indices, 2)
    )
    scores = model.probabilities(
        pa.array(["«BÉTA» alpha,gamma alpha unknown", None])
    ).to_pylist()
    assert scores == pytest.approx([1 / (1 + np.exp(-logit)), 1 / (1 + np.exp(0.5))])


def test_detects_insult_at_end_of_long_text_with_edge_case_rows(spark):
    rows = [
        (doc_id, prose(doc_id, 40) + " grubby" * (doc_id % 5 == 0))
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    labels += [(0, 1), (None, 1), (9001, 0), (9004, None), (9005, 7), (77777, 1)]
    docs = create_corpus_df(
        spark, [*rows, *EDGE_CASE_DOCS, (500, prose(500, 12_000) + " GRUBBY.")]
    )
    scores = collect_sorted(
        score_toxicity(
            docs, fit_toxicity(docs, create_df(spark, labels, TOXIC_LABELS_SCHEMA))
        )
    )
    assert len(scores) == 301 + len(EDGE_CASE_DOCS)
    assert {doc_id for doc_id, score in scores if score >= 0.3} == {
        *range(0, 300, 5),
        500,
    }


def test_flags_two_unseen_insult_compounds_but_not_single_compound_or_stem(spark):
    def make_text(doc_id):
        compounds = [f"wibblor{doc_id}a", f"wibblor{doc_id}b"]
        return " ".join(
            [
                prose(doc_id, 30),
                *(compounds, compounds[:1], ["wibblor"] * 3, [])[doc_id % 4],
            ]
        )

    docs = create_corpus_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)]
    )
    labels = create_df(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)],
        TOXIC_LABELS_SCHEMA,
    )
    scores = collect_sorted(score_toxicity(docs, fit_toxicity(docs, labels)))
    assert [doc_id for doc_id, score in scores if score >= 0.3] == list(
        range(0, 400, 4)
    )


def test_classifiers_fall_back_to_default_scores_without_labels(spark):
    docs = create_corpus_df(spark, [(1, "some text"), (2, None)])
    empty_labels = create_df(spark, [], TOXIC_LABELS_SCHEMA)
    assert all(
        0 < score < 0.05
        for _, score in collect_sorted(
            score_toxicity(docs, fit_toxicity(docs, empty_labels))
        )
    )
    assert collect_sorted(
        score_quality(docs, fit_quality_model(docs, empty_labels))
    ) == [(1, 1.0), (2, 0.0)]


def test_empty_input_returns_no_scores(spark):
    docs = create_corpus_df(spark, [])
    labels = create_df(spark, [(1, 1)], TOXIC_LABELS_SCHEMA)
    assert collect_sorted(score_toxicity(docs, fit_toxicity(docs, labels))) == []
    assert collect_sorted(score_quality(docs, fit_quality_model(docs, labels))) == []


def test_rejects_low_quality_text_with_only_positive_labels(spark):
    rows = [
        (doc_id, (junk if doc_id % 4 == 0 else prose)(doc_id, 60 + doc_id % 90))
        for doc_id in range(800)
    ]
    docs = create_corpus_df(spark, rows + EDGE_CASE_DOCS)
    positive_ids = [
        (doc_id,) for doc_id in random.Random(0).sample(range(800), 400) if doc_id % 4
    ]
    model = fit_quality_model(
        docs,
        create_df(
            spark, [*positive_ids, positive_ids[0], (None,), (9001,)], "doc_id bigint"
        ),
    )
    assert model.prior == pytest.approx(0.75, abs=0.05)
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert [
        doc_id
        for (doc_id,) in collect_sorted(filtered_df, "doc_id")
        if doc_id in range(800)
    ] == [n for n in range(800) if n % 4]
    scores = collect_sorted(score_quality(docs, model))
    assert [row[:1] for row in scores] == sort_rows(
        row[:1] for row in rows + EDGE_CASE_DOCS
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9010] > 0.7 and dict(scores)[9002] == 0


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_recovers_class_prior(prior):
    rng = np.random.default_rng(0)
    unlabelled = rng.normal(0, 0.1, (3000, 4))
    unlabelled[int(prior * 3000) :, 0] += 1
    assert estimate_prior(rng.normal(0, 0.1, (3000, 4)), unlabelled) == pytest.approx(
        prior, abs=0.03
    )


def test_text_features_are_independent_of_batching():
    texts = ["b a b a", "a a b a b", "", "b"]
    unbatched_features = np.vstack(
        [extract_text_features(pa.array([text])) for text in texts]
    )
    assert np.array_equal(extract_text_features(pa.array(texts)), unbatched_features)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy_on_generated_tables(spark, query, label):
    true_labels = dict(generate_table_rows("labels", "doc_id", label, scale="sf0.1"))
    held_out = collect_sorted(
        query(spark, data_dir("sf0.1")).filter("held_out"), "doc_id", "predicted"
    )
    is_correct = [
        predicted == true_labels[doc_id]
        for doc_id, predicted in held_out
        if doc_id in true_labels
    ]
    assert len(is_correct) > 900 and np.mean(is_correct) > 0.96
    predictions_on_positives = [
        predicted for doc_id, predicted in held_out if true_labels.get(doc_id) == 1
    ]
    assert np.mean(predictions_on_positives) > 0.9
