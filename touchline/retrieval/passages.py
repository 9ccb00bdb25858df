"""Passage selection and ranking for match reports.

A passage has ``doc_id``, ``source``, ``title`` and ``text``. A candidate is a passage retrieved for a
``match_id``, with a ``score`` and a ``candidate_id`` that gives its retrieval order within the match.
Each passage's text is scanned once (``profile_passages``); only the extracted features are compared with each match.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from touchline.functions.sql import case_when, literal, named_columns
from touchline.functions.text import (
    SPACE,
    WORD_CHARACTER,
    contains_any,
    first_non_empty,
    has_phrase,
    matches,
    normalize_text,
)
from touchline.operators.ordering import with_row_number
from touchline.operators.sizing import broadcast_if_small
from touchline.retrieval.aliases import MatchAliases, find_aliases

CANDIDATE_KEY = ["match_id", "candidate_id"]

# Terms that identify methodology passages, which are relevant to any match.
METHODOLOGY_TERMS = (
    "xg",
    "obv",
    "presiones",
    "recuperaciones",
    "structured streaming",
    "kafka",
    "spark",
    "informe",
    "métricas",
    "metricas",
    "calidad de datos",
    "glosario",
    "zonas",
    "intensidad",
)
GENERIC_TERMS = (*METHODOLOGY_TERMS, "pipeline")

# Keywords for each tier of methodology guide, highest priority first. Guides that match none rank last.
TIER_TERMS = (
    ("glosario",),
    ("interpretar el informe", "lectura táctica", "lectura tactica"),
    ("intensidad", "zonas", "progresión", "progresion"),
    ("calidad de datos", "pipeline", "rag"),
)

# Markers of a team-specific note: its normalised document type, or a team field.
TEAM_TYPE_MARKER = "tipo documento equipo"
TEAM_FIELD_PATTERN = rf"(?<!{WORD_CHARACTER})equipo{SPACE}*[:=]{SPACE}*[a-záéíóúüñç]"

IS_ADMISSIBLE = "verdict IN ('own_team', 'generic')"

_FIELDS = ("title", "source", "text", "doc_id")
_DEDUP_KEY_CHARS = 80


def tier_expr(title: str, text: str) -> str:
    """Return SQL for a methodology guide's priority tier, from its normalised title and text; 0 is highest."""
    title_and_text = f"concat({title}, ' ', {text})"
    return case_when(
        {
            tier: contains_any(title_and_text, terms)
            for tier, terms in enumerate(TIER_TERMS)
        },
        len(TIER_TERMS),
    )


def _with_normalized_fields(passages: DataFrame) -> DataFrame:
    """Add a normalised ``normal_<field>`` column for each field, and their concatenation as ``normal_whole``."""
    normalized = passages.selectExpr(
        "*", *(f"{normalize_text(field)} AS normal_{field}" for field in _FIELDS)
    )
    non_empty_fields = ", ".join(
        f"IF(normal_{field} = '', NULL, normal_{field})" for field in _FIELDS
    )
    return normalized.selectExpr(
        "*", f"concat_ws(' ', {non_empty_fields}) AS normal_whole"
    )


def _feature_exprs() -> dict[str, str]:
    """Return SQL expressions for the passage features that do not depend on aliases."""
    raw_text = " || ' ' || ".join(f"coalesce({field}, '')" for field in _FIELDS)
    team_marker_conditions = {
        "type_marker": contains_any("normal_whole", [TEAM_TYPE_MARKER]),
        "team_field": f"contains(normal_whole, 'equipo ') AND {matches(f'lower({raw_text})', TEAM_FIELD_PATTERN)}",
    }
    topic_exprs = ", ".join(
        f"IF({contains_any('normal_whole', [term])}, {literal(term)}, '')"
        for term in GENERIC_TERMS
    )
    return {
        "declared": case_when(team_marker_conditions),
        "topics": f"array_remove(array({topic_exprs}), '')",
        "tier": tier_expr("normal_title", "normal_text"),
    }


def _mention_expr() -> str:
    """Return SQL for a struct of an alias and flags for where it occurs in the passage."""
    in_path = f"{has_phrase('normal_source', 'alias')} OR {has_phrase('normal_doc_id', 'alias')}"
    in_text = has_phrase("normal_text", "alias")
    return f"struct(alias, in_dictionary, alias = normal_title AS is_title, {in_path} AS in_path, {in_text} AS in_text)"


def profile_passages(
    passages: DataFrame, key: str, known_aliases: DataFrame
) -> DataFrame:
    """Add match-independent features to ``passages``.

    ``mentions`` lists the aliases in a passage and where they occur, ``topics`` lists its generic terms, and
    ``tier`` is its priority as a guide. ``reason`` says why it is team-specific, and is null otherwise.
    """
    passage_exprs = {
        **{column: column for column in passages.columns if column != key},
        **_feature_exprs(),
    }
    # Every passage has exactly one row with a null alias, and only that row carries the passage-level columns.
    alias_rows = find_aliases(
        _with_normalized_fields(passages),
        [key],
        "normal_whole",
        known_aliases,
        keep_all=True,
    ).selectExpr(
        key,
        *(
            f"IF(alias IS NULL, {expr}, NULL) AS {name}"
            for name, expr in passage_exprs.items()
        ),
        f"IF(alias IS NULL, NULL, {_mention_expr()}) AS mention",
    )
    profiled = alias_rows.groupBy(key).agg(
        *named_columns(
            **{name: f"first({name}, true)" for name in passage_exprs},
            mentions="collect_list(mention)",
        )
    )
    alias_conditions = {
        "title": "exists(mentions, each -> each.in_dictionary AND each.is_title)",
        "path": "exists(mentions, each -> each.in_dictionary AND each.in_path)",
    }
    return profiled.selectExpr(
        "* EXCEPT (declared)",
        f"coalesce(declared, {case_when(alias_conditions)}) AS reason",
    )


def classify_candidates(
    candidates: DataFrame,
    aliases: MatchAliases,
    generic_terms: Iterable[str] = GENERIC_TERMS,
) -> DataFrame:
    """Add each profiled candidate's ``verdict`` and the ``team_no`` of the team it describes, if any.

    Each match's aliases are joined as a single map, which avoids join fan-out and a second aggregation.
    """
    candidates = candidates.drop("verdict", "team_no")
    with_aliases = candidates.join(
        broadcast_if_small(aliases.by_match), "match_id", "left"
    )
    is_about_team = (
        "each.is_title OR each.in_path OR (each.in_text AND reason IS NOT NULL)"
    )
    team_no_expr = f"array_min(transform(mentions, each -> IF({is_about_team}, team_by_alias[each.alias], NULL))) AS team_no"
    verdict_conditions = {
        "own_team": "exists(mentions, each -> each.in_dictionary AND team_by_alias[each.alias] IS NOT NULL)",
        "other_team": "exists(mentions, each -> each.in_dictionary)",
        "team_passage": "reason IS NOT NULL",
        "generic": f"arrays_overlap(topics, array({', '.join(map(literal, generic_terms))}))",
    }
    return with_aliases.selectExpr(
        *candidates.columns,
        team_no_expr,
        f"{case_when(verdict_conditions, 'off_topic')} AS verdict",
    )


def flag_accepted_candidates(classified: DataFrame) -> DataFrame:
    """Return each candidate's verdict and a ``kept`` flag for the first admissible one per match and passage."""
    dedup_key = first_non_empty(
        "doc_id", "source", "title", f"left(text, {_DEDUP_KEY_CHARS})"
    )
    candidates = classified.selectExpr(
        *CANDIDATE_KEY,
        "verdict",
        f"{dedup_key} AS identity",
        f"{IS_ADMISSIBLE} AS fits",
    )
    numbered = with_row_number(
        candidates,
        ["match_id", "identity", "fits"],
        ["candidate_id"],
        "copy",
        kind="bigint",
    )
    return numbered.selectExpr(
        "candidate_id", "match_id", "verdict", "fits AND copy = 1 AS kept"
    )


def rank_candidates(
    classified: DataFrame, score_expr: str = "coalesce(score, 0D)"
) -> DataFrame:
    """Rank each match's candidates as ``place``: team passages by team, then guides by tier, highest score first."""
    candidates = classified.selectExpr(
        "* EXCEPT (tier)", "IF(team_no IS NULL, tier, NULL) AS tier"
    )
    order_by = [
        "team_no",
        "tier",
        f"{score_expr} DESC",
        "coalesce(title, '')",
        "candidate_id",
    ]
    return with_row_number(candidates, ["match_id"], order_by, "place")
