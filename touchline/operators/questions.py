"""Answer logged questions about one match, or all matches, from the metric tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.sql import case_when, named_columns, in_literals
from touchline.functions.text import contains_any
from touchline.operators.joins import count_rows
from touchline.operators.metrics import MetricTables
from touchline.operators.ordering import collect_ordered_sql
from touchline.operators.sizing import prepare_lookup_side
from touchline.operators.summary import (
    LINEUP_ORDER,
    NO_METRICS,
    TOTALS,
    compute_leaders_and_totals,
    get_starting_lineups,
)

# Spanish and English keywords for each answer type. A question is routed to the first type with a
# substring match, including one inside a longer word.
KEYWORDS = {
    "top_team_by_recoveries": ("recuper", "recovery"),
    "top_player_by_participation": ("particip", "intervino"),
    "top_player_by_contribution": ("contrib", "obv", "destacado"),
    "top_team_by_xg": ("xg", "expected"),
    "top_team_by_pass_success": ("pase", "pass"),
    "highest_intensity_interval": ("intens", "tramo", "interval"),
    "total_shots": ("tiro", "shot"),
    "total_fouls_committed": ("falta", "foul"),
    "total_goals": ("gol", "goal"),
    "lineups": ("alineacion", "lineup", "starting"),
}
FULL_SUMMARY = "full_match_summary"

# Answer types whose value is a count rather than a leader's measure.
_COUNTS = {
    "total_shots": "shots",
    "total_fouls_committed": "fouls_committed",
    "total_goals": "goals",
    "lineups": "coalesce(array_size(lineups), 0)",
    FULL_SUMMARY: "events",
}

# Extra fields in the JSON answer, each with its SQL expression and the answer types that include it.
_DETAILS = {
    "totals": (
        f"struct({', '.join(TOTALS)})",
        ["top_team_by_xg", "top_team_by_pass_success", FULL_SUMMARY],
    ),
    "xg_total": ("xg_total", ["total_shots"]),
    "lineups": ("coalesce(lineups, array())", ["lineups"]),
    "leaders": ("map_values(leaders)", [FULL_SUMMARY]),
}


def route(questions_df: DataFrame) -> DataFrame:
    """Return distinct questions with their ``answer_type`` and ``scope`` (a match ID, or '' for all matches)."""
    rules = {
        answer_type: contains_any("lower(question)", keywords)
        for answer_type, keywords in KEYWORDS.items()
    }
    return questions_df.selectExpr(
        "question_id",
        "coalesce(match_id, '') AS scope",
        f"{case_when(rules, FULL_SUMMARY)} AS answer_type",
    ).distinct()


def _expand_scopes(tables: MetricTables) -> MetricTables:
    """Explode each row into its own match's ``scope`` and the all-matches scope."""
    scope_sql = "explode(IF(match_id != '', array(match_id, ''), array(''))) AS scope"
    return MetricTables(
        **{name: df.selectExpr("*", scope_sql) for name, df in vars(tables).items()}
    )


def build_answers(questions_df: DataFrame, tables: MetricTables) -> DataFrame:
    """Return one row per question with the requested leader or count, and the details as JSON.

    Each scope is aggregated once, regardless of how many questions refer to it. A question about a
    match without metrics gets ``NO_METRICS`` rather than falling back to another match's data.
    """
    scoped_tables = _expand_scopes(tables)
    lineups_sql = collect_ordered_sql("place", f"struct({', '.join(LINEUP_ORDER)})")
    lineups_df = (
        get_starting_lineups(scoped_tables.lineups, by="scope")
        .groupBy("scope")
        .agg(*named_columns(lineups=lineups_sql))
    )
    summaries_df = compute_leaders_and_totals(
        scoped_tables, by="scope", records=True
    ).join(lineups_df, "scope", "left")
    count_cases = " ".join(
        f"WHEN '{answer_type}' THEN {count_sql}"
        for answer_type, count_sql in _COUNTS.items()
    )
    answers_df = (
        route(questions_df)
        .join(prepare_lookup_side(summaries_df), "scope", "left")
        .selectExpr(
            "*",
            "leaders[answer_type] AS leader",
            f"double(CASE answer_type {count_cases} ELSE leaders[answer_type].value END) AS value",
        )
    )
    detail_fields = ", ".join(
        f"IF({in_literals('answer_type', answer_types)}, {detail_sql}, NULL) AS {name}"
        for name, (detail_sql, answer_types) in _DETAILS.items()
    )
    answer_json_sql = (
        f"to_json(struct(answer_type, value, leader.record AS record, {detail_fields}))"
    )
    return answers_df.selectExpr(
        "question_id",
        f"IF(events IS NULL, '{NO_METRICS}', answer_type) AS answer_type",
        "leader.team",
        "leader.player",
        "leader.interval_start",
        "IF(events IS NULL, NULL, value) AS value",
        f"IF(events IS NULL, NULL, {answer_json_sql}) AS answer",
    )


def count_rows_per_request(requests_df: DataFrame, tables: MetricTables) -> DataFrame:
    """Count the rows in each table for each ``requested`` match ID, comparing IDs as strings.

    A null or empty ID counts all rows.
    """
    scoped_tables = _expand_scopes(tables)
    counts_df = count_rows(
        "scope",
        team_rows=scoped_tables.teams,
        player_rows=scoped_tables.players,
        interval_rows=scoped_tables.intervals,
        lineup_rows=scoped_tables.lineups,
    )
    scopes_df = requests_df.selectExpr("coalesce(match_id, '') AS scope").distinct()
    return (
        scopes_df.join(counts_df, "scope", "left")
        .fillna(0)
        .withColumnRenamed("scope", "requested")
    )
