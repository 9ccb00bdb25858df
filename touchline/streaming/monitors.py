"""Traffic monitors for the topic, covering all messages regardless of payload content.

The streams are stateless. Each micro-batch is merged into the stored aggregates, however late its data arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.json import is_object
from touchline.functions.sql import named_columns
from touchline.operators.joins import union_all
from touchline.sources.stored import StoredTable
from touchline.streaming.runner import DEFAULT_TRIGGER_SECONDS, start_stream

SESSION_GAP = "15 minutes"


def _upsert_window_aggregates(
    table: StoredTable,
    counted: DataFrame,
    time_col: str,
    label: str,
    **merge_exprs: str,
) -> None:
    """Upsert ``counted``, a batch aggregated by ``window``, into ``table``.

    The window start is stored in ``time_col``. Rows with the same table key are merged using ``merge_exprs``.
    """
    updates_df = counted.selectExpr(
        "*", f"window.start AS {time_col}", "true AS is_new"
    )
    min_start_micros = updates_df.selectExpr(
        f"coalesce(unix_micros(min({time_col})), 0)"
    ).first()[0]
    combined_df = union_all(
        [
            updates_df,
            table.read().filter(f"{time_col} >= timestamp_micros({min_start_micros})"),
        ]
    )
    table.add(
        combined_df.groupBy(*table.key)
        .agg(*named_columns(**merge_exprs, is_new="max(is_new)"))
        .filter("is_new"),
        label,
    )


class FeedRateMonitor:
    """Counts messages, malformed payloads and characters per key in ten-minute windows sliding every five minutes."""

    SCHEMA = "window_start timestamp, message_key string, messages bigint, broken bigint, characters bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self.checkpoint = f"{folder}/checkpoint"
        self.windows = StoredTable(
            spark, f"{folder}/windows", self.SCHEMA, key=["window_start", "message_key"]
        )

    def start(
        self, messages: DataFrame, pace_seconds: float | None = DEFAULT_TRIGGER_SECONDS
    ) -> StreamingQuery:
        """Start a streaming query that updates the counts. Late messages count toward their event-time windows."""
        metrics_df = messages.selectExpr(
            "sent_at",
            "message_key",
            f"NOT {is_object('payload')} AS is_broken",
            "length(payload) AS length",
        )
        return start_stream(metrics_df, self._update, self.checkpoint, pace_seconds)

    def read(self) -> DataFrame:
        """Return all windows so far, including those still open."""
        return self.windows.read()

    def _update(self, batch_df: DataFrame, label: str) -> None:
        agg_exprs = {
            "messages": "count(*)",
            "broken": "count_if(is_broken)",
            "characters": "coalesce(sum(length), 0)",
        }
        aggregated_df = batch_df.groupBy(
            F.window("sent_at", "10 minutes", "5 minutes"), "message_key"
        ).agg(*named_columns(**agg_exprs))
        _upsert_window_aggregates(
            self.windows,
            aggregated_df,
            "window_start",
            label,
            **{name: f"sum({name})" for name in agg_exprs},
        )


class FeedSessionMonitor:
    """Sessionizes each key's messages, starting a new session when inactivity exceeds the session gap.

    The table stores the first and last message timestamps per slot, a tumbling window of ``SESSION_GAP``.
    A longer gap cannot occur within a slot, so sessions can be derived exactly from the slots. A late
    message can still merge two sessions, and a hot key takes one small row per slot regardless of volume.
    """

    SCHEMA = "message_key string, slot timestamp, first_at timestamp, last_at timestamp, messages bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self.checkpoint = f"{folder}/checkpoint"
        self.slots = StoredTable(
            spark, f"{folder}/slots", self.SCHEMA, key=["message_key", "slot"]
        )

    def start(
        self, messages: DataFrame, pace_seconds: float | None = DEFAULT_TRIGGER_SECONDS
    ) -> StreamingQuery:
        """Start a streaming query that records message activity per key."""
        return start_stream(
            messages.select("message_key", "sent_at"),
            self._update,
            self.checkpoint,
            pace_seconds,
        )

    def read(self) -> DataFrame:
        """Return all sessions so far, including those still open."""
        over_clause = "OVER (PARTITION BY message_key ORDER BY slot)"
        is_same_session = (
            f"first_at <= lag(last_at) {over_clause} + INTERVAL {SESSION_GAP}"
        )
        flagged_slots_df = self.slots.read().selectExpr(
            "*", f"IF({is_same_session}, 0, 1) AS opens"
        )
        return (
            flagged_slots_df.selectExpr("*", f"sum(opens) {over_clause} AS session")
            .groupBy("message_key", "session")
            .agg(
                *named_columns(
                    first_at="min(first_at)",
                    last_at="max(last_at)",
                    messages="sum(messages)",
                )
            )
            .drop("session")
        )

    def _update(self, batch_df: DataFrame, label: str) -> None:
        aggregated_df = batch_df.groupBy(
            "message_key", F.window("sent_at", SESSION_GAP)
        ).agg(
            *named_columns(
                first_at="min(sent_at)", last_at="max(sent_at)", messages="count(*)"
            )
        )
        merge_exprs = {
            "first_at": "min(first_at)",
            "last_at": "max(last_at)",
            "messages": "sum(messages)",
        }
        _upsert_window_aggregates(
            self.slots, aggregated_df, "slot", label, **merge_exprs
        )
