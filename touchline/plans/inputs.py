"""Input loaders and builders shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.backfill import METRIC_TABLES, backfill
from touchline.operators.enrichment import DimensionTables
from touchline.operators.events import score_events
from touchline.operators.metrics import Grain, MetricTables, aggregate_metrics
from touchline.retrieval.index import TextIndex, ensure_index
from touchline.retrieval.match_context import (
    MatchContexts,
    MatchSearches,
    retrieve_contexts,
)
from touchline.session import run_in_parallel
from touchline.sources.scratch import create_scratch_folder
from touchline.sources.tables import read_table
from touchline.sources.warehouse import Warehouse


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all decoded messages from the event archive."""
    return read_table(spark, data_dir, "match_events")


def sheets(
    spark: SparkSession,
    data_dir: str,
    table_names: tuple[str, ...] = ("teams", "players"),
) -> DimensionTables:
    """Load the requested dimension tables: teams, players or both."""
    return DimensionTables.of(
        spark, **{name: read_table(spark, data_dir, name) for name in table_names}
    )


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch folder."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def compute_metric_table(spark: SparkSession, data_dir: str, grain: Grain) -> DataFrame:
    """Return one metric table as a lazy view of the archive, so unused measures are pruned."""
    return aggregate_metrics(score_events(archive(spark, data_dir)), grain)


def compute_metric_tables(spark: SparkSession, data_dir: str) -> MetricTables:
    """Compute all metric tables together from the archive."""
    return MetricTables.of(archive(spark, data_dir))


def materialize_metrics(spark: SparkSession, data_dir: str) -> MetricTables:
    """Backfill the metric tables from the archive into a temporary warehouse and read them back."""
    warehouse = create_temp_warehouse(spark)
    backfill(warehouse, archive(spark, data_dir), outputs=METRIC_TABLES)
    return warehouse.metric_tables()


def materialize_text_index(spark: SparkSession, data_dir: str) -> TextIndex:
    """Build the text index from the notes and write it to a scratch folder."""
    return ensure_index(
        read_table(spark, data_dir, "context_docs"),
        create_scratch_folder(spark, "index"),
    )


def build_metrics_and_contexts(
    spark: SparkSession, data_dir: str
) -> tuple[MetricTables, MatchContexts]:
    """Return the materialized metric tables and each match's retrieved context, building the index in parallel."""

    def build_metrics_and_searches() -> tuple[MetricTables, MatchSearches]:
        tables = materialize_metrics(spark, data_dir)
        return tables, MatchSearches.of(
            tables, read_table(spark, data_dir, "team_aliases")
        )

    (tables, searches), index = run_in_parallel(
        spark,
        build_metrics_and_searches,
        lambda: materialize_text_index(spark, data_dir),
    )
    return tables, retrieve_contexts(searches, index)
