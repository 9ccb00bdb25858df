"""Live tables that depend on previously seen events. Each consumes a stream of decoded events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.numbers import rounded_sum
from touchline.functions.sql import named_columns
from touchline.operators.events import (
    EVENT_KEY,
    NEWEST_FIRST,
    clean_events,
    score_events,
)
from touchline.operators.ordering import first_row_per_group
from touchline.operators.shaping import conform_to_schema
from touchline.sources.stored import MatchSelection, StoredTable
from touchline.streaming.runner import DEFAULT_TRIGGER_SECONDS, start_stream

KEY_PASS_JOIN_INTERVAL = "INTERVAL 10 MINUTES"


class EventDeduplicator:
    """Deduplicates valid events by event key, no matter how late a duplicate arrives."""

    SCHEMA = "match_id string, event_id string, message_id bigint, event_type string, team string, minute int"

    def __init__(self, spark: SparkSession, folder: str):
        self.checkpoint = f"{folder}/checkpoint"
        self.events = StoredTable(spark, f"{folder}/events", self.SCHEMA)

    def start(
        self, events: DataFrame, pace_seconds: float | None = DEFAULT_TRIGGER_SECONDS
    ) -> StreamingQuery:
        """Start a streaming query that appends previously unseen events."""
        return start_stream(
            conform_to_schema(clean_events(events), self.SCHEMA),
            self._update,
            self.checkpoint,
            pace_seconds,
        )

    def read(self) -> DataFrame:
        """Return one row per event processed so far."""
        return self.events.read()

    def _update(self, batch_df: DataFrame, label: str) -> None:
        """Deduplicate the batch against the stored events of its matches, so no streaming state is needed."""
        existing_df = self.events.read_matches(MatchSelection.of(batch_df))
        self.events.add(
            batch_df.dropDuplicates(EVENT_KEY).join(
                existing_df, EVENT_KEY, "left_anti"
            ),
            label,
        )


class ShotAssists:
    """Joins each shot to its key pass if they were sent within ten minutes, regardless of arrival order."""

    SCHEMA = """
        shot_message bigint, pass_message bigint, match_id string, team string,
        shooter string, passer string, xg double, is_goal boolean
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.checkpoint = f"{folder}/checkpoint"
        self.pairs = StoredTable(spark, f"{folder}/pairs", self.SCHEMA)

    def start(
        self,
        events: DataFrame,
        pace_seconds: float | None = DEFAULT_TRIGGER_SECONDS,
        max_lateness: str | None = None,
    ) -> StreamingQuery:
        """Start a stream-stream join that appends shot and key pass pairs.

        Join state is retained indefinitely unless ``max_lateness`` (e.g. '3 days') sets a watermark.
        """
        clean_df = clean_events(
            events, sent_at="sent_at", key_pass_id="trim(shot.key_pass_id)"
        )
        shots_df = clean_df.filter("event_type = 'shot'").selectExpr(
            "message_id AS shot_message",
            "sent_at AS shot_at",
            "match_id",
            "key_pass_id",
            "team",
            "player AS shooter",
            "shot_xg AS xg",
            "shot_outcome <=> 'goal' AS is_goal",
        )
        passes_df = clean_df.filter("event_type = 'pass'").selectExpr(
            "message_id AS pass_message",
            "sent_at AS pass_at",
            "match_id AS pass_match_id",
            "event_id AS pass_id",
            "player AS passer",
        )
        if max_lateness:
            shots_df = shots_df.withWatermark("shot_at", max_lateness)
            passes_df = passes_df.withWatermark("pass_at", max_lateness)
        join_condition = f"""match_id = pass_match_id AND key_pass_id = pass_id
                     AND pass_at >= shot_at - {KEY_PASS_JOIN_INTERVAL} AND pass_at <= shot_at + {KEY_PASS_JOIN_INTERVAL}"""
        pairs_df = conform_to_schema(
            shots_df.join(passes_df, F.expr(join_condition)), self.SCHEMA
        )
        return start_stream(pairs_df, self.pairs.add, self.checkpoint, pace_seconds)

    def read(self) -> DataFrame:
        """Return one row per pair of shot and pass messages joined so far."""
        return self.pairs.read()


class Scoreboard:
    """Maintains the score of every match. Corrections can add or remove goals; duplicates have no effect.

    Every event version is logged. After each micro-batch, the affected matches are recomputed from
    their latest event versions and fully overwritten, so superseded versions never affect the score.
    """

    VERSIONS = """
        match_id string, event_id string, sent_at timestamp, message_id bigint,
        team string, minute int, is_goal int, is_shot int, shot_xg double
    """
    SCHEMA = "match_id string, team string, goals bigint, rival_goals bigint, shots bigint, xg double, last_minute int"

    def __init__(self, spark: SparkSession, folder: str):
        self.checkpoint = f"{folder}/checkpoint"
        self.versions = StoredTable(spark, f"{folder}/versions", self.VERSIONS)
        self.scores = StoredTable(
            spark, f"{folder}/scores", self.SCHEMA, key=["match_id"]
        )

    def start(
        self, events: DataFrame, pace_seconds: float | None = DEFAULT_TRIGGER_SECONDS
    ) -> StreamingQuery:
        """Start a streaming query that updates the match scores."""
        versions_df = conform_to_schema(
            score_events(events, sent_at="sent_at"), self.VERSIONS
        )
        return start_stream(versions_df, self._update, self.checkpoint, pace_seconds)

    def read(self) -> DataFrame:
        """Return the current scores, one row per match and team."""
        return self.scores.read()

    def _update(self, batch_df: DataFrame, label: str) -> None:
        self.versions.add(batch_df, label)
        latest_df = first_row_per_group(
            self.versions.read_matches(MatchSelection.of(batch_df)),
            EVENT_KEY,
            NEWEST_FIRST,
        )
        team_totals_df = latest_df.groupBy("match_id", "team").agg(
            *named_columns(
                goals="sum(is_goal)",
                shots="sum(is_shot)",
                xg=rounded_sum("shot_xg"),
                minute="max(minute)",
            )
        )
        scores_df = team_totals_df.selectExpr(
            "*",
            "sum(goals) OVER (PARTITION BY match_id) - goals AS rival_goals",
            "max(minute) OVER (PARTITION BY match_id) AS last_minute",
        )
        self.scores.add(scores_df, label)
