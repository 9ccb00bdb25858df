"""Build the team, player, interval and lineup lines of match reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.numbers import format_decimal
from touchline.functions.text import filled
from touchline.operators.joins import union_all
from touchline.operators.metrics import MetricTables
from touchline.operators.summary import (
    get_starting_lineups,
    rank_teams,
    top_intervals,
    top_players,
)

# Template and report section number for each line type.
TEAM_LINE = (
    "- **{team}**: {total_events} eventos, {passes} pases, {rate}% acierto, {shots} tiros, {goals} goles, "
    "xG={xg}, {ball_recoveries} recuperaciones, {pressures} presiones, OBV={obv}."
)
PLAYER_LINE = (
    "- **{player}** ({team}, {position}): {participation_total} eventos, {passes} pases, {shots} tiros, "
    "{goals} goles, xG={xg}, contribución={contribution}."
)
INTERVAL_LINE = (
    "- **{team}**, minuto {interval_start}-{interval_end}: {events} eventos, {passes} pases, {shots} tiros, "
    "{recoveries} recuperaciones, {pressures} presiones, xG={xg}."
)
LINEUP_LINE = "- {team}: {player} - {position} #{jersey_number}"
TEAM_SECTION = 2
PLAYER_SECTION = 3
INTERVAL_SECTION = 4
LINEUP_SECTION = 5

MAX_DISPLAYED_INTERVALS = 5
MAX_DISPLAYED_STARTERS = 22


def format_sum_sql(value: str) -> str:
    """Return SQL that formats a sum of xG, OBV or event values with one to three decimal places."""
    return format_decimal(value, at_least=1)


def _build_section(df: DataFrame, section: int, line_no: str, line: str) -> DataFrame:
    return df.selectExpr(
        "match_id", f"{section} AS section", f"{line_no} AS line_no", f"{line} AS line"
    )


def build_metric_lines(tables: MetricTables) -> DataFrame:
    """Return one row per report ``line``, with its ``section`` and ``line_no``, for each match with metrics."""
    xg = format_sum_sql("xg_total")
    team_line = filled(
        TEAM_LINE,
        rate=format_decimal("pass_success_rate", at_most=2),
        xg=xg,
        obv=format_sum_sql("obv_total_net"),
    )
    player_line = filled(
        PLAYER_LINE, xg=xg, contribution=format_sum_sql("game_contribution")
    )
    interval_line = filled(INTERVAL_LINE, xg=format_sum_sql("xg"))
    starters = get_starting_lineups(tables.lineups, MAX_DISPLAYED_STARTERS).join(
        tables.teams, "match_id", "left_semi"
    )
    return union_all(
        [
            _build_section(rank_teams(tables.teams), TEAM_SECTION, "rank", team_line),
            _build_section(
                top_players(tables.players), PLAYER_SECTION, "rank", player_line
            ),
            _build_section(
                top_intervals(tables.intervals, MAX_DISPLAYED_INTERVALS),
                INTERVAL_SECTION,
                "rank",
                interval_line,
            ),
            _build_section(starters, LINEUP_SECTION, "place", filled(LINEUP_LINE)),
        ]
    )
