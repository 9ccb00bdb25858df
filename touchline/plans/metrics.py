"""Metric table queries and data quality checks over the event archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.backfill import backfill
from touchline.operators import quality
from touchline.operators.enrichment import with_description
from touchline.operators.events import clean_events
from touchline.operators.metrics import GRAINS, TEAMS, unpivot_metrics
from touchline.operators.questions import count_rows_per_request
from touchline.plans.inputs import (
    archive,
    compute_metric_table,
    create_temp_warehouse,
    sheets,
    materialize_metrics,
)
from touchline.sources.tables import read_table


def _run_backfill(
    spark: SparkSession, data_dir: str, table: str, sheet_names: tuple[str, ...]
) -> DataFrame:
    warehouse = create_temp_warehouse(spark)
    backfill(
        warehouse,
        archive(spark, data_dir),
        sheets(spark, data_dir, sheet_names),
        [table],
    )
    return warehouse[table].read()


def backfill_team_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 21 measures per team for every archived match."""
    return _run_backfill(spark, data_dir, "teams", sheet_names=("teams",))


def backfill_player_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 19 measures per player and position for every archived match."""
    return _run_backfill(spark, data_dir, "players", sheet_names=("players",))


def backfill_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill team activity per five-minute interval for every archived match."""
    return _run_backfill(spark, data_dir, "intervals", sheet_names=())


def described_team_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the team metrics to long format and join each metric's glossary description."""
    metric_values = unpivot_metrics(compute_metric_table(spark, data_dir, TEAMS), TEAMS)
    return with_description(
        metric_values, read_table(spark, data_dir, "catalog_entries"), "metric"
    ).drop("catalogued")


def stored_match_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the four stored tables for every match referenced by a question."""
    return count_rows_per_request(
        read_table(spark, data_dir, "match_questions"),
        materialize_metrics(spark, data_dir),
    )


def metric_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three metric tables and check that they account for every archived message."""
    warehouse = create_temp_warehouse(spark)
    events = archive(spark, data_dir)
    backfill(warehouse, events, outputs=[grain.name for grain in GRAINS])
    return quality.reconcile(events, warehouse.metric_tables())


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps, duplicates, late events and missing lineups in each match's feed."""
    return quality.feed_completeness(archive(spark, data_dir))


def enrichment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report team and player names that are missing or duplicated in the dimension tables, with the events affected."""
    return quality.enrichment_gaps(
        clean_events(archive(spark, data_dir)), sheets(spark, data_dir)
    )
