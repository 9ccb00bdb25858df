"""Test rule signals against reference counts, and the label model against votes of known accuracy."""

import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_corpus_df,
    data_dir,
    sort_rows,
    junk,
    prose,
    uses_python_udf,
    generate_table_rows,
    split_words,
)
from tests.support import records, collect_sorted
from touchline.llm import queries
from touchline.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    RULES,
    fit_label_model,
    apply_quality_rules,
    compute_text_signals,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_counts_with_edge_case_rows(spark):
    rows = [*EDGE_CASE_DOCS, (1, "a a a a"), (2, "a b c x a b c A b c")]
    rows += [(3, "x\r\nx\n \n \nx\r\n<#>\n"), (4, "ab c d a bc d")]
    signals = compute_text_signals(create_corpus_df(spark, rows))
    assert collect_sorted(signals, *COUNT_COLUMNS) == sort_rows(
        reference_counts(*row) for row in rows
    )
    assert not uses_python_udf(signals)


def test_query_matches_reference_counts_and_agrees_with_labels(spark):
    result = queries.quality_rule_verdicts(spark, data_dir())
    expected = [
        reference_counts(*row)
        for row in generate_table_rows("documents", "doc_id", "text")
    ]
    expected = sorted((*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected)
    assert collect_sorted(result, *COUNT_COLUMNS, "base_failed") == expected
    true_labels = dict(generate_table_rows("labels", "doc_id", "quality"))
    rows = records(result)
    assert not any(row["kept"] for row in rows if row["base_failed"])
    is_correct = [
        row["kept"] == true_labels[row["doc_id"]]
        for row in rows
        if row["doc_id"] in true_labels and not row["base_failed"]
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_recovers_rule_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.55)
    vote_pattern_counts = Counter(
        tuple(
            (
                ABSTAIN
                if rng.random() < 0.3
                else label if rng.random() < accuracy else -label
            )
            for accuracy in accuracies
        )
        for label in rng.choices((GOOD, BAD), (0.7, 0.3), k=40_000)
    )
    model = fit_label_model(vote_pattern_counts, len(accuracies))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.prior == pytest.approx(0.7, abs=0.02)


def test_accepts_good_text_despite_one_negative_vote(spark):
    duplicate_lines = "\nRead on.\nRead on.\nRead on."
    rows = [
        (
            n,
            (
                junk(n, 120)
                if n % 5 == 0
                else prose(n, 120) + duplicate_lines * (n % 5 == 1)
            ),
        )
        for n in range(300)
    ]
    results_by_id = {
        row["doc_id"]: row
        for row in records(
            apply_quality_rules(create_corpus_df(spark, rows + EDGE_CASE_DOCS))
        )
    }
    assert BAD in results_by_id[1]["votes"]
    assert [n for n in range(300) if not results_by_id[n]["accepted"]] == list(
        range(0, 300, 5)
    )
    assert (
        results_by_id[9001]["votes"]
        == results_by_id[9002]["votes"]
        == [ABSTAIN] * len(RULES)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(apply_quality_rules(create_corpus_df(spark, []))) == []
