"""Redact personal data and the terms that disclose it, using only Spark SQL (Sánchez and Batet, 2016).

Masking an address is not enough if a nickname that always co-occurs with it remains. The protected entities
are the direct identifiers in the corpus plus any configured phrases. An entity ``c`` has information content
``-log p(c)``, of which a term ``t`` reveals the pointwise mutual information (PMI) ``log(p(c | t) / p(c))``.
The term's disclosure score is the PMI divided by the information content: 0 for an unrelated term, 1 for a
term that only occurs with the entity. All probabilities are relative document frequencies over the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql import literal, named_columns
from touchline.llm.corpus import DOC_KEY, select_keyed_rows, select_keyed_texts
from touchline.llm.expressions import extract_all_matches, let
from touchline.llm.identifiers import (
    DETECTORS,
    Detector,
    slice_characters,
    find_spans,
    apply_edits,
    find_spans_of_kind,
)
from touchline.operators.sizing import broadcast_if_small
from touchline.sources.scratch import ScratchWorkspace, materialize

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM = f"{_TERM_CHARACTER}++"
_TERM_CLASS = rf"""CASE WHEN span.value RLIKE {literal(r"^\p{N}+$")} THEN '[NUMBER]'
    WHEN span.value RLIKE {literal(r"^\p{Lu}")} THEN '[NAME]' ELSE '[TERM]' END"""


class Policy(NamedTuple):
    """Protected phrases and disclosure thresholds for sanitisation.

    ``protected`` lists case-insensitive phrases to protect in addition to the direct identifiers. A term
    co-occurs with an entity if both appear in the same document. They must co-occur in at least
    ``min_contexts`` documents with distinct contexts (the terms within ``reach`` code points of the entity),
    which filters out associations caused by chance or duplicate pages. A term is generalised if its disclosure
    score is at least ``generalise_at``, and removed if it is at least ``remove_at``.
    """

    protected: Sequence[str] = ()
    reach: int = 80
    min_contexts: int = 3
    generalise_at: float = 0.9
    remove_at: float = 0.99


def find_disclosures(
    docs: DataFrame, policy: Policy = Policy(), taxonomy: DataFrame | None = None
) -> DataFrame:
    """Return the ``DOC_KEY`` columns and ``spans`` (kind, start, end, replacement) for each document to redact.

    Spans are ordered by kind (email, ip, card, phone, entity, term), then by start, and may overlap. A
    disclosing term is flagged in every document that contains it, whether or not the entity is present. It is
    generalised using ``taxonomy`` (term, broader), falling back to a class placeholder if the broader term is
    missing or also disclosing. Duplicate rows count as separate documents. Null and empty texts have no spans.
    """
    texts = select_keyed_texts(docs)
    detectors = DETECTORS | _build_phrase_finder(policy.protected)
    postings = texts.selectExpr(
        *DOC_KEY, f"explode({_distinct_terms_sql('text')}) AS term"
    )
    with ScratchWorkspace(docs.sparkSession, "disclosures") as workspace:
        doc_mentions = workspace.store(
            texts.selectExpr(
                *DOC_KEY,
                f"explode(array({_entity_mentions_sql(detectors, policy.reach)})) AS mentions",
            )
            .filter("size(mentions) > 0")
            .groupBy(*DOC_KEY)
            .agg(*named_columns(mentions="first(mentions)", copies="count(*)"))
        )
        n_docs = docs.count()
        entity_contexts = _build_entity_contexts(
            doc_mentions, n_docs, policy, workspace
        )
        pair_counts = _count_co_occurrences(
            texts, postings, entity_contexts, policy.min_contexts, workspace
        )
        disclosing_terms = workspace.store(
            _find_disclosing_terms(pair_counts, n_docs, policy)
        )
        replacements_by_doc = workspace.store(
            postings.join(
                broadcast_if_small(
                    _with_replacements(disclosing_terms, policy, taxonomy)
                ),
                "term",
            )
            .groupBy(*DOC_KEY)
            .agg(
                *named_columns(
                    terms="map_from_entries(collect_set(struct(term, replacement)))"
                )
            )
        )
        direct = doc_mentions.selectExpr(
            *DOC_KEY,
            f"{_span_edits_sql('mentions', "'[' || upper(span.kind) || ']'")} AS direct",
        )
        indirect = _find_term_spans(
            texts.join(broadcast_if_small(replacements_by_doc), DOC_KEY)
        ).dropDuplicates(DOC_KEY)
        return materialize(
            direct.join(indirect, DOC_KEY, "full").selectExpr(
                *DOC_KEY,
                "concat(coalesce(direct, array()), coalesce(indirect, array())) AS spans",
            )
        )


def sanitise(docs: DataFrame, disclosures: DataFrame) -> DataFrame:
    """Apply the ``disclosures`` found in ``docs`` and return ``doc_id``, ``spans`` and sanitised ``text`` per row.

    Null texts stay null. Null ids and duplicate rows are processed like any other row, and empty input gives
    an empty result.
    """
    return _apply_redactions(docs, disclosures).select("doc_id", "spans", "text")


def sanitise_in_place(docs: DataFrame, disclosures: DataFrame) -> DataFrame:
    """Sanitise ``text``, preserving all rows and columns. Recompute ``n_chars``, if present, for redacted rows."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.size("spans") > 0, length).otherwise(F.col("row.n_chars")),
        )
    return _apply_redactions(docs, disclosures).select(row.alias("row")).select("row.*")


def _apply_redactions(docs: DataFrame, disclosures: DataFrame) -> DataFrame:
    return (
        select_keyed_rows(docs)
        .join(broadcast_if_small(disclosures), DOC_KEY, "left")
        .selectExpr(
            "doc_id",
            "row",
            f"IF(spans IS NULL, row.text, {apply_edits('spans')}) AS sanitised",
            "coalesce(spans, array()) AS found",
        )
        .withColumnsRenamed({"sanitised": "text", "found": "spans"})
    )


def _build_phrase_finder(phrases: Sequence[str]) -> dict[str, Detector]:
    pattern = "|".join(
        map(re.escape, sorted(filter(None, phrases), key=len, reverse=True))
    )
    return (
        {
            "entity": Detector(
                f"(?iu)(?<!{_TERM_CHARACTER})(?:{pattern})(?!{_TERM_CHARACTER})"
            )
        }
        if pattern
        else {}
    )


def _distinct_terms_sql(text_sql: str) -> str:
    """Build SQL that extracts the distinct lower-case terms of a text."""
    return f"array_distinct(transform(array_distinct({extract_all_matches(text_sql, _TERM)}), term -> lower(term)))"


def _all_terms_sql(text_sql: str) -> str:
    """Build SQL that extracts all lower-case terms of a text, including duplicates."""
    return f"transform({extract_all_matches(text_sql, _TERM)}, term -> lower(term))"


def _entity_mentions_sql(detectors: dict[str, Detector], radius: int) -> str:
    """Build SQL for protected entity spans, each with the terms entirely within ``radius`` code points of it."""
    # Pad the text so each side can be sliced with one extra code point, then drop any term touching the outer boundary.
    margin = radius + 1
    before = slice_characters("characters", "span.start", f"span.start + {margin}")
    after = slice_characters(
        "characters", f"span.end + {margin}", f"span.end + {2 * margin}"
    )
    context = f"regexp_replace({before} || ' ' || {after}, {literal(rf'\A{_TERM}|{_TERM}\z')}, '')"
    return let(
        f"transform(spans, span -> struct(span.kind, span.start, span.end, span.value, {_distinct_terms_sql(context)} AS nearby))",
        spans=find_spans(detectors),
        characters=f"IF(size(spans) > 0, split(space({margin}) || text || space({margin}), ''), NULL)",
    )


def _build_entity_contexts(
    doc_mentions: DataFrame, n_docs: int, policy: Policy, workspace: ScratchWorkspace
) -> DataFrame:
    """Return one row per document and ``entity``, for entities with at least ``min_contexts`` distinct contexts.

    ``context`` hashes the surrounding terms, and ``own`` lists the terms inside the entity's mentions.
    ``most_with_term`` is a document frequency cutoff: a more frequent term scores below ``generalise_at`` even
    if it occurs in all ``with_entity`` documents that mention the entity.
    """
    entity_key = "xxhash64(kind, IF(kind IN ('card', 'phone'), regexp_replace(value, '[^0-9]', ''), lower(value)))"
    entity_contexts = workspace.store(
        doc_mentions.selectExpr(*DOC_KEY, "copies", "inline(mentions)")
        .selectExpr(
            *DOC_KEY,
            "copies",
            f"{entity_key} AS entity",
            "xxhash64(nearby) AS context",
            f"{_all_terms_sql('value')} AS own",
        )
        .groupBy(*DOC_KEY, "copies", "entity")
        .agg(
            *named_columns(
                context="xxhash64(sort_array(collect_set(context)))",
                own="flatten(collect_list(own))",
            )
        )
    )
    max_doc_freq = (
        f"ceil(with_entity * pow({n_docs} / with_entity, {1 - policy.generalise_at}D))"
    )
    entity_stats = workspace.store(
        entity_contexts.groupBy("entity")
        .agg(
            *named_columns(
                with_entity="sum(copies)", contexts="count(DISTINCT context)"
            )
        )
        .filter(F.col("contexts") >= policy.min_contexts)
        .selectExpr("entity", "with_entity", f"{max_doc_freq} AS most_with_term")
    )
    return workspace.store(
        entity_contexts.join(broadcast_if_small(entity_stats), "entity")
    )


def _count_co_occurrences(
    texts: DataFrame,
    postings: DataFrame,
    entity_contexts: DataFrame,
    min_contexts: int,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Return joint (``with_both``) and individual document frequencies for each candidate entity-term pair.

    A term that is part of an entity only counts as co-occurring if it also appears outside the entity's mentions.
    """
    (max_doc_freq,) = entity_contexts.selectExpr(
        "coalesce(max(most_with_term), 0)"
    ).first()
    doc_freqs = (
        postings.filter(F.lit(max_doc_freq > 0))
        .groupBy("term")
        .agg(*named_columns(with_term="count(*)"))
    )
    rare_terms = workspace.store(
        doc_freqs.filter(F.col("with_term").between(min_contexts, max_doc_freq))
    )
    term_counts = (
        texts.join(
            broadcast_if_small(entity_contexts.select(*DOC_KEY)), DOC_KEY, "left_semi"
        )
        .selectExpr(*DOC_KEY, f"explode({_all_terms_sql('text')}) AS term")
        .join(broadcast_if_small(rare_terms), "term")
        .groupBy(*DOC_KEY, "term", "with_term")
        .agg(*named_columns(uses="count(*)"))
    )
    return (
        term_counts.join(broadcast_if_small(entity_contexts), DOC_KEY)
        .filter(
            "with_term <= most_with_term AND uses > copies * (size(own) - size(array_remove(own, term)))"
        )
        .groupBy("entity", "with_entity", "term", "with_term")
        .agg(
            *named_columns(with_both="sum(copies)", contexts="count(DISTINCT context)")
        )
        .filter(F.col("contexts") >= min_contexts)
    )


def _find_disclosing_terms(
    pair_counts: DataFrame, n_docs: int, policy: Policy
) -> DataFrame:
    """Return the terms whose maximum disclosure score is at least ``generalise_at``.

    An entity that occurs in every document has zero information content, so no term can disclose it.
    """
    information = f"ln({n_docs} / with_entity)"
    disclosure = (
        f"max(try_divide(ln(with_both / with_term) + {information}, {information}))"
    )
    return (
        pair_counts.groupBy("term")
        .agg(*named_columns(disclosure=disclosure))
        .filter(F.col("disclosure") >= policy.generalise_at)
    )


def _with_replacements(
    disclosing_terms: DataFrame, policy: Policy, taxonomy: DataFrame | None
) -> DataFrame:
    """Map each term to its ``replacement``: an empty string, a safe broader term, or null to use a class placeholder."""
    if taxonomy is None:
        generalised = disclosing_terms.withColumn("broader", F.lit(None).cast("string"))
    else:
        edges = taxonomy.selectExpr(
            "lower(term) AS term", "broader", "lower(broader) AS folded"
        )
        safe_edges = edges.join(
            disclosing_terms.selectExpr("term AS folded"), "folded", "left_anti"
        )
        generalised = disclosing_terms.join(
            safe_edges.groupBy("term").agg(*named_columns(broader="min(broader)")),
            "term",
            "left",
        )
    replacement = F.when(F.col("disclosure") >= policy.remove_at, "").otherwise(
        F.col("broader")
    )
    return generalised.select("term", replacement.alias("replacement"))


def _find_term_spans(texts: DataFrame) -> DataFrame:
    spans = find_spans_of_kind(
        "term", Detector(_TERM, accepts="map_contains_key(terms, lower(value))")
    )
    return texts.selectExpr(
        *DOC_KEY,
        f"{_span_edits_sql(spans, f'coalesce(terms[lower(span.value)], {_TERM_CLASS})')} AS indirect",
    )


def _span_edits_sql(spans_sql: str, replacement_sql: str) -> str:
    return f"""transform({spans_sql},
        span -> named_struct('kind', span.kind, 'start', span.start, 'end', span.end, 'replacement', {replacement_sql}))"""
