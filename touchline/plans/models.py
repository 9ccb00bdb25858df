"""Queries that train models on the archive and return predictions for the full dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.models import actions, positions, styles
from touchline.operators.events import score_events
from touchline.plans.inputs import archive
from touchline.sources.tables import read_table


def shot_goal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict expected goals (xG) for every shot, including those with no provider xG."""
    return actions.score_shots(archive(spark, data_dir))


def pass_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pass's completion probability, to distinguish skilled passing from low-risk passing."""
    return actions.score_passes(archive(spark, data_dir))


def missing_obv_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict on-ball value (OBV) for every pass and carry, to impute it for matches that lack it."""
    return actions.value_moves(archive(spark, data_dir))


def position_group_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each player's position group from their events, to fill gaps in the player dimension table."""
    scored_events = score_events(archive(spark, data_dir))
    return positions.infer_position_groups(
        scored_events, read_table(spark, data_dir, "players")
    )


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster team performances into four styles by directness, pass accuracy and pressing."""
    return styles.cluster_styles(score_events(archive(spark, data_dir)))
