"""Ingestion queries that turn match files and topic messages into cleaned, enriched events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.backfill import backfill
from touchline.jobs.publish import publish
from touchline.operators import decoding, drift, events, match_files
from touchline.operators.enrichment import PLAYER_CONTEXT, TEAM_CONTEXT
from touchline.operators.sizing import repartition_for_parallelism
from touchline.plans.inputs import archive, create_temp_warehouse, sheets
from touchline.sources.scratch import create_scratch_folder
from touchline.sources.tables import read_table
from touchline.sources.topics import FolderTopic

# Event store columns that identify an event, plus the attributes joined from the dimension tables.
_EVENT_COLUMNS = (
    "message_id",
    "event_id",
    "match_id",
    "team",
    "player",
    "event_type",
    "minute",
)
ENRICHED_EVENT_COLUMNS = _EVENT_COLUMNS + TEAM_CONTEXT + PLAYER_CONTEXT


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, data_dir, "topic_messages"), "message_id"
    )


def match_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each match file's format, parse status, error location and event count."""
    return match_files.audit_files(read_table(spark, data_dir, "match_files"))


def publish_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish readable match files to a folder-backed topic and return the messages with their keys and order."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    quarantine = create_temp_warehouse(spark)["unreadable_files"]
    return publish(
        read_table(spark, data_dir, "match_files"), topic, quarantine
    ).messages


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the main fields of each topic message with the event schema, retaining malformed messages."""
    return decoding.decode_messages(_read_messages(spark, data_dir)).selectExpr(
        "message_id",
        "is_object",
        "id AS event_id",
        "match_id",
        "index AS event_index",
        "minute",
        "type.name AS type_name",
        "team.name AS team_name",
        "player.name AS player_name",
        "get(location, 0) AS x",
        "get(location, 1) AS y",
        "shot.xg AS shot_xg",
        "obv_total_net",
        "array_size(tactics.lineup) AS lineup_size",
    )


def coerce_metric_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each message's on-ball value, sent as a number or a string, for aggregation and display."""
    return decoding.loose_measure(_read_messages(spark, data_dir), "obv_total_net")


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field and type in the topic, when it first appeared, and whether decoding keeps, drops or nulls it."""
    return drift.detect_schema_drift(_read_messages(spark, data_dir))


def event_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each archived message as a single line for inspection and log search."""
    return decoding.log_lines(archive(spark, data_dir))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived events that have all required fields, flattened into the analysis columns."""
    return events.clean_events(archive(spark, data_dir))


def event_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned event's value and the indicator columns that the metrics aggregate."""
    return events.score_events(archive(spark, data_dir)).selectExpr(
        "message_id", "event_value", *events.INDICATORS
    )


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that fail validation and return each with all its rejection reasons."""
    warehouse = create_temp_warehouse(spark)
    backfill(warehouse, archive(spark, data_dir), outputs=["rejected_events"])
    return (
        warehouse["rejected_events"]
        .read()
        .selectExpr("message_id", "trim(match_id) AS match_id", "reasons")
    )


def reenrich_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the event store from the archive with the current dimension tables and return the stored events."""
    warehouse = create_temp_warehouse(spark)
    backfill(warehouse, archive(spark, data_dir), sheets(spark, data_dir), ["events"])
    return warehouse["events"].read().selectExpr(*ENRICHED_EVENT_COLUMNS)
