"""Queries for match totals, leaders, rankings, summaries and question answering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import questions, summary
from touchline.operators.events import extract_lineup_entries
from touchline.operators.metrics import INTERVALS, PLAYERS, TEAMS
from touchline.operators.overview import build_overview
from touchline.plans.inputs import (
    archive,
    compute_metric_tables,
    compute_metric_table,
    materialize_metrics,
)
from touchline.sources.tables import read_table


def match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten headline totals per match and across all matches."""
    return summary.compute_totals_with_overall(
        compute_metric_table(spark, data_dir, TEAMS)
    )


def match_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each match's top team, player or interval for each of eight measures."""
    return summary.find_leaders(compute_metric_tables(spark, data_dir)).drop("record")


def match_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's teams in report order."""
    return summary.get_match_teams(
        compute_metric_table(spark, data_dir, TEAMS),
        extract_lineup_entries(archive(spark, data_dir)),
    )


def team_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each match's teams by descending activity, including all their measures."""
    ranked_teams = summary.rank_teams(compute_metric_table(spark, data_dir, TEAMS))
    return ranked_teams.selectExpr("match_id", "rank", "team", *TEAMS.measures)


def top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players per match by participation."""
    return summary.top_players(compute_metric_table(spark, data_dir, PLAYERS))


def top_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active five-minute team intervals per match."""
    return summary.top_intervals(compute_metric_table(spark, data_dir, INTERVALS))


def lineup_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30 starting lineup entries per match, ordered by team and shirt number."""
    return summary.get_starting_lineups(
        extract_lineup_entries(archive(spark, data_dir))
    )


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each match from the stored tables, flagging requested matches that are not found."""
    return summary.summarize(
        materialize_metrics(spark, data_dir),
        read_table(spark, data_dir, "match_questions"),
    )


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, leaders, teams and top-N lists across all stored matches, one row per section and rank."""
    return build_overview(materialize_metrics(spark, data_dir))


def compact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a compact summary of each match that fits in an LLM prompt."""
    return summary.build_compact_summary(materialize_metrics(spark, data_dir))


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each logged question to the metric it requests."""
    return questions.route(read_table(spark, data_dir, "match_questions")).drop("scope")


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each logged question from the stored metrics for its match."""
    return questions.build_answers(
        read_table(spark, data_dir, "match_questions"),
        materialize_metrics(spark, data_dir),
    )
