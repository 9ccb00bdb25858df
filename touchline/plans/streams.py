"""Queries that run a streaming job over all available input and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.decoding import decode_messages
from touchline.plans.ingest import ENRICHED_EVENT_COLUMNS
from touchline.plans.inputs import create_temp_warehouse, sheets
from touchline.sources.scratch import create_scratch_folder
from touchline.sources.tables import stream_table
from touchline.streaming.consumer import Consumer
from touchline.streaming.live import Scoreboard, ShotAssists, EventDeduplicator
from touchline.streaming.monitors import FeedRateMonitor, FeedSessionMonitor
from touchline.streaming.runner import LiveTable, await_all


def _read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")


def _run_consumer(
    spark: SparkSession, data_dir: str, output: str, sheet_names: tuple[str, ...]
) -> DataFrame:
    consumer = Consumer(
        create_temp_warehouse(spark),
        sheets(spark, data_dir, sheet_names),
        pace_seconds=None,
    )
    await_all(consumer.start(_read_topic_stream(spark, data_dir), [output]))
    return consumer.warehouse[output].read()


def _process_available(kind: type[LiveTable], source: DataFrame) -> DataFrame:
    table = kind(
        source.sparkSession, create_scratch_folder(source.sparkSession, "stream")
    )
    await_all(table.start(source, pace_seconds=None))
    return table.read()


def stream_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the topic's cleaned events with team and player attributes and append them to the event store."""
    return _run_consumer(
        spark, data_dir, "events", sheet_names=("teams", "players")
    ).selectExpr(*ENRICHED_EVENT_COLUMNS)


def stream_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's starting lineup entries to the lineup store; empty match IDs and teams are returned as null."""
    return _run_consumer(spark, data_dir, "lineups", sheet_names=()).replace(
        "", None, ["match_id", "team"]
    )


def stream_team_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update metrics per match and team from the topic."""
    return _run_consumer(spark, data_dir, "teams", sheet_names=("teams",))


def stream_player_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update metrics per match, player and position from the topic."""
    return _run_consumer(spark, data_dir, "players", sheet_names=("players",))


def stream_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update team activity per five-minute match interval from the topic."""
    return _run_consumer(spark, data_dir, "intervals", sheet_names=())


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's events, emitting each one once."""
    return _process_available(
        EventDeduplicator, decode_messages(_read_topic_stream(spark, data_dir))
    )


def stream_feed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track topic throughput and malformed payloads over ten-minute sliding windows."""
    return _process_available(FeedRateMonitor, _read_topic_stream(spark, data_dir))


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each match's messages to expose outages, replays and late corrections."""
    return _process_available(FeedSessionMonitor, _read_topic_stream(spark, data_dir))


def stream_shot_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shot to its key pass as both arrive on the stream."""
    return _process_available(
        ShotAssists, stream_table(spark, data_dir, "match_events")
    )


def stream_live_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each match's live score, applying corrections and ignoring duplicates."""
    return _process_available(Scoreboard, stream_table(spark, data_dir, "match_events"))
