"""Validate LLM-generated comments for use in match reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.sql import case_when, named_columns
from touchline.functions.text import contains_any, matches, strip_whitespace
from touchline.operators.metrics import INTERVALS, MetricTables
from touchline.operators.ordering import first_row_per_group
from touchline.operators.sizing import prepare_lookup_side, materialize_if_large
from touchline.operators.summary import LEADERS, find_leaders

MIN_CHARACTERS = 350

# Phrases indicating that the model is describing its prompt instead of the match.
BOILERPLATE = (
    "el contexto proporcionado",
    "no se proporciona suficiente información",
    "en cuanto a la pregunta específica",
    "algunas posibles preguntas",
    "en resumen, el informe proporciona",
)


def with_verdicts(comments: DataFrame, tables: MetricTables) -> DataFrame:
    """Validate each ``body`` and add a ``verdict`` column: 'accepted', or the first failed check.

    A comment must meet the minimum length, contain no boilerplate, include a number, and mention a leading
    team or player of its match if any is known.
    """
    leader_types = [
        answer_type
        for answer_type, (grain, _) in LEADERS.items()
        if grain is not INTERVALS
    ]
    leader_names = (
        find_leaders(tables, leader_types)
        .selectExpr("match_id", "explode(array(lower(team), lower(player))) AS name")
        .filter("name != ''")
        .groupBy("match_id")
        .agg(*named_columns(names="collect_set(name)"))
    )
    failure_conditions = {
        "too_short": f"body IS NULL OR length({strip_whitespace('body')}) < {MIN_CHARACTERS}",
        "boilerplate": contains_any("lowered", BOILERPLATE),
        "no_figure": "NOT " + matches("body", r"\p{Nd}"),
        "no_name": "NOT exists(names, name -> contains(lowered, name))",
    }
    return (
        comments.join(prepare_lookup_side(leader_names), "match_id", "left")
        .selectExpr("*", "lower(body) AS lowered")
        .selectExpr(
            *comments.columns, f"{case_when(failure_conditions, 'accepted')} AS verdict"
        )
    )


def get_latest_accepted(comments: DataFrame, tables: MetricTables) -> DataFrame:
    """Return the latest accepted comment for each match."""
    accepted = materialize_if_large(
        with_verdicts(comments, tables).filter("verdict = 'accepted'")
    )
    latest = first_row_per_group(
        accepted, ["match_id"], ["created_at DESC", "comment_id DESC"]
    )
    return latest.selectExpr("match_id", "comment_id", "body AS comment")
