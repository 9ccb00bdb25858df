"""End-to-end rebuild of the stored tables, metrics, text index and reports from match files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.sql import named_columns
from touchline.jobs.backfill import METRIC_TABLES, backfill
from touchline.jobs.publish import publish
from touchline.jobs.reporting import write_reports
from touchline.operators.decoding import decode_feed
from touchline.operators.enrichment import DimensionTables
from touchline.operators.joins import left_join_all
from touchline.operators.metrics import MetricTables
from touchline.operators.quality import SHOT_COUNTS, warn_of_missing_xg
from touchline.operators.shaping import empty_table
from touchline.operators.sizing import repartition_for_parallelism
from touchline.retrieval.index import ensure_index
from touchline.retrieval.match_context import MatchSearches, retrieve_contexts
from touchline.session import run_in_parallel
from touchline.sources.folders import replacing
from touchline.sources.scratch import materialize, create_scratch_folder
from touchline.sources.topics import FolderTopic
from touchline.sources.warehouse import Warehouse


def run_from_files(
    files: DataFrame,
    sheets: DimensionTables,
    notes: DataFrame,
    dictionary: DataFrame,
    glossary: DataFrame,
    output: str,
    xg_field: str = "xg",
) -> DataFrame:
    """Rebuild the warehouse at ``output``, including ``index`` and ``reports``, and return one row per match.

    The job is idempotent: each run uses its own temporary topic and overwrites every output, so reruns
    create no duplicates and ``reports`` contains only the matches from the latest run.
    """
    spark = files.sparkSession
    warehouse = Warehouse(spark, output)

    def publish_and_decode() -> DataFrame:
        topic = FolderTopic(create_scratch_folder(spark, "topic"))
        quarantine = warehouse["unreadable_files"]
        if quarantine.commits():
            quarantine.replace(empty_table(spark, quarantine.schema))
        publish(files, topic, quarantine)
        decoded = materialize(
            decode_feed(
                repartition_for_parallelism(topic.read(spark), "message_id"), xg_field
            )
        )
        warn_of_missing_xg(*decoded.selectExpr(*SHOT_COUNTS).first())
        return decoded

    events, index = run_in_parallel(
        spark,
        publish_and_decode,
        lambda: ensure_index(notes, f"{output}/index", force=True),
    )

    def build_metrics_and_reports() -> DataFrame:
        backfill(warehouse, events, sheets, METRIC_TABLES)
        tables = warehouse.metric_tables()
        contexts = retrieve_contexts(MatchSearches.of(tables, dictionary), index)
        with replacing(spark, f"{output}/reports") as folder:
            return _build_overview(
                tables, write_reports(tables, contexts, glossary, folder)
            )

    # Reports depend only on the metric tables, so the event store is written in parallel.
    overview, _ = run_in_parallel(
        spark,
        build_metrics_and_reports,
        lambda: backfill(warehouse, events, sheets, ["events"]),
    )
    return overview


def _build_overview(tables: MetricTables, reports: DataFrame) -> DataFrame:
    aggregations = named_columns(
        events="sum(total_events)",
        teams="count(*)",
        goals="sum(goals)",
        top_team="min_by(team, struct(-total_events, team))",
    )
    match_stats = (
        tables.teams.filter("match_id != ''").groupBy("match_id").agg(*aggregations)
    )
    lineup_counts = tables.lineups.groupBy("match_id").agg(
        *named_columns(lineup_rows="count(*)")
    )
    matches = left_join_all(match_stats, "match_id", lineup_counts, reports).fillna(
        {"lineup_rows": 0}
    )
    return matches.select(
        "match_id",
        "events",
        "teams",
        "goals",
        "lineup_rows",
        "top_team",
        "markdown_file",
        "markdown",
    )
