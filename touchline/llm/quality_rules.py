"""Quality filtering with weak supervision, in pure Spark SQL.

Requiring every heuristic to pass drops good documents that fail a single noisy rule. Instead, each rule
votes good, votes bad or abstains. Rule reliability is estimated without labels from the agreement between
rules, using expectation-maximisation (Dawid and Skene, 1979). Documents are then filtered on their
posterior probability of being good.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql import literal
from touchline.llm.corpus import select_texts
from touchline.llm.expressions import ASCII_SPACE, let, index_range
from touchline.sources.scratch import materialize

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)

# The most common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with a in is for "
    "der die das und den von zu mit ist ein "
    "le la les de des et un une en que "
    "el los las y del se por con"
).split()


class Rule(NamedTuple):
    """SQL predicates on the columns of ``compute_text_signals``. The rule abstains if both are false or null."""

    bad: str
    good: str = "false"


RULES = {
    "symbols": Rule(bad="n_symbols > 0.1 * n_words"),
    "letters": Rule(
        bad="n_letters < 0.8 * word_chars", good="n_letters > 0.92 * word_chars"
    ),
    "capitals": Rule(bad="n_capitals > 0.5 * n_letters"),
    "exclamations": Rule(bad="n_exclamations > 0.2 * n_words"),
    "word_length": Rule(bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    "repeated_phrases": Rule(
        bad="n_repeat_words > 0.4 * n_words", good="n_repeat_words < 0.2 * n_words"
    ),
    "repeated_lines": Rule(bad="n_dup_lines > 0.3 * n_lines"),
    "vocabulary": Rule(bad="n_words >= 50 AND n_distinct_words < 3 * sqrt(n_words)"),
    "stop_words": Rule(
        bad="n_words >= 50 AND n_stop_words < 2", good="n_stop_words >= 4"
    ),
}

_MOST_STEPS, _TOLERANCE = 500, 1e-7
# Per-class pseudo-counts for correct votes, abstentions and incorrect votes. They keep every probability
# positive and bias rules towards better-than-chance accuracy when data is sparse.
_RIGHT, _SILENT, _WRONG = 2.0, 2.0, 0.1


class LabelModel(NamedTuple):
    """The prior probability of a good document, and each rule's vote probabilities conditional on the class."""

    prior: float
    if_good: list[dict[int, float]]
    if_bad: list[dict[int, float]]

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a document is good given its votes."""
        joint_good = self.prior * math.prod(
            probs[vote] for probs, vote in zip(self.if_good, votes)
        )
        joint_bad = (1 - self.prior) * math.prod(
            probs[vote] for probs, vote in zip(self.if_bad, votes)
        )
        return joint_good / (joint_good + joint_bad)

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        rule_accuracies = []
        for good_probs, bad_probs in zip(self.if_good, self.if_bad):
            p_correct = (
                self.prior * good_probs[GOOD] + (1 - self.prior) * bad_probs[BAD]
            )
            p_incorrect = (
                self.prior * good_probs[BAD] + (1 - self.prior) * bad_probs[GOOD]
            )
            rule_accuracies.append(p_correct / (p_correct + p_incorrect))
        return rule_accuracies


def apply_quality_rules(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's ``compute_text_signals`` columns, ``votes`` in rule order, ``p_good`` and ``accepted``.

    Texts are read once and never shuffled. Only the document count per vote pattern is collected, which is
    at most ``3 ** len(rules)`` rows. The default rules all abstain on null or empty text, and the
    ``min_probability`` threshold is inclusive. Null ids and duplicate rows are scored normally. Empty input
    produces an empty result.
    """
    vote_exprs = (
        f"CASE WHEN {bad} THEN {BAD} WHEN {good} THEN {GOOD} ELSE {ABSTAIN} END"
        for bad, good in rules.values()
    )
    with_votes = materialize(compute_text_signals(docs)).selectExpr(
        "*", f"array({', '.join(vote_exprs)}) AS votes"
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in with_votes.groupBy("votes").count().collect()
    }
    scored = with_votes.selectExpr(
        "*", f"{_posterior_sql(fit_label_model(pattern_counts, len(rules)))} AS p_good"
    )
    return scored.withColumn("accepted", F.col("p_good") >= min_probability)


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text statistics used by the rules. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    signals = {
        "n_words": "size(words)",
        "word_chars": "chars",
        "n_symbols": _count_matches("marks", r"[#*$%&|<>]"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_words_sql("words"),
        "n_lines": "size(lines)",
        "n_letters": f"chars - {_count_matches('marks', r'\P{L}')}",
        "n_capitals": _count_matches("marks", r"\p{Lu}"),
        "n_exclamations": _count_matches("marks", "!"),
        "n_distinct_words": "size(vocabulary)",
        "n_stop_words": f"size(array_intersect(vocabulary, array({', '.join(map(literal, STOP_WORDS))})))",
    }
    fields = ", ".join(
        f"'{name}', CAST({expr} AS bigint)" for name, expr in signals.items()
    )
    signals_sql = let(
        f"named_struct({fields})",
        words=rf"array_remove(split(regexp_replace(text, {literal(r'[\x09-\x0D]')}, ' '), ' '), '')",
        chars="length(concat_ws('', words))",
        vocabulary="array_distinct(words)",
        lines=rf"filter(split(text, '\n'), line -> line RLIKE {literal(f'[^{ASCII_SPACE}]')})",
        # Prose is mostly lowercase letters and spaces, so strip them first to give the character counts less to scan.
        marks=f"regexp_replace(text, {literal(rf'[\p{{Ll}}{ASCII_SPACE}\p{{M}}]+')}, '')",
    )
    return select_texts(docs).selectExpr("doc_id", f"inline(array({signals_sql}))")


def _count_matches(text_sql: str, pattern: str) -> str:
    return f"regexp_count({text_sql}, {literal(pattern)})"


def _repeated_words_sql(words: str) -> str:
    """Build SQL that counts words in repeated trigrams. Sorting makes duplicates adjacent; hashing is only for speed."""

    def equals_trigram_at(index_sql: str) -> str:
        return (
            f"get(runs, {index_sql}).digest = run.digest"
            f" AND slice({words}, get(runs, {index_sql}).place + 1, 3) = slice({words}, run.place + 1, 3)"
        )

    return let(
        "size(array_distinct(flatten(transform(repeated, run -> sequence(run.place, run.place + 2)))))",
        runs=f"""sort_array(transform({index_range(f"size({words}) - 2")},
            i -> named_struct('digest', xxhash64({words}[i], {words}[i + 1], {words}[i + 2]), 'place', i)))""",
        repeated=f"filter(runs, (run, i) -> {equals_trigram_at('i - 1')} OR {equals_trigram_at('i + 1')})",
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit the label model by expectation-maximisation on the document count of each vote pattern.

    Initial posteriors decay exponentially with the number of ``BAD`` votes.
    """
    sorted_counts = sorted(pattern_counts.items())
    posteriors = [0.3 ** votes.count(BAD) for votes, _ in sorted_counts]
    for _ in range(_MOST_STEPS):
        good_counts = [
            (votes, count * p_good)
            for (votes, count), p_good in zip(sorted_counts, posteriors)
        ]
        bad_counts = [
            (votes, count * (1 - p_good))
            for (votes, count), p_good in zip(sorted_counts, posteriors)
        ]
        model = LabelModel(
            prior=(sum(weight for _, weight in good_counts) + 1)
            / (sum(pattern_counts.values()) + 2),
            if_good=[
                _vote_probabilities(good_counts, rule_index, GOOD)
                for rule_index in range(n_rules)
            ],
            if_bad=[
                _vote_probabilities(bad_counts, rule_index, BAD)
                for rule_index in range(n_rules)
            ],
        )
        previous_posteriors, posteriors = posteriors, [
            model.posterior(votes) for votes, _ in sorted_counts
        ]
        if all(
            abs(old - new) < _TOLERANCE
            for old, new in zip(previous_posteriors, posteriors)
        ):
            break
    return model


def _vote_probabilities(
    counts: list[tuple[tuple[int, ...], float]], rule_index: int, label: int
) -> dict[int, float]:
    totals = {label: _RIGHT, ABSTAIN: _SILENT, -label: _WRONG}
    for votes, weight in counts:
        totals[votes[rule_index]] += weight
    return {vote: totals[vote] / sum(totals.values()) for vote in VOTES}


def _posterior_sql(model: LabelModel) -> str:
    log_odds_terms = [f"{math.log(model.prior / (1 - model.prior))}D"]
    for rule_index, (good_probs, bad_probs) in enumerate(
        zip(model.if_good, model.if_bad)
    ):
        log_ratios = ", ".join(
            f"{math.log(good_probs[vote] / bad_probs[vote])}D" for vote in VOTES
        )
        log_odds_terms.append(f"array({log_ratios})[votes[{rule_index}] + 1]")
    return f"1 / (1 + exp(-({' + '.join(log_odds_terms)})))"
