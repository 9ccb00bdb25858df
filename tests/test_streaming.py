"""Streaming results match batch results regardless of arrival order, restarts and replayed micro-batches."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import odd_rows
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    make_event,
    sent,
    make_shot,
    collect_sorted,
)
from touchline.plans.inputs import sheets
from touchline.plans.sql import statements
from touchline.schemas import ARCHIVE_SCHEMA, MESSAGES_SCHEMA
from touchline.streaming.live import Scoreboard, ShotAssists
from touchline.streaming.monitors import FeedRateMonitor, FeedSessionMonitor
from touchline.streaming.runner import await_all

METRICS = ("teams", "players", "intervals")


class FileStreamSource:
    """A directory-backed streaming source that provides one Parquet file per micro-batch."""

    def __init__(self, spark, folder: Path, schema: str):
        self.spark = spark
        self.folder = folder / "feed"
        self.schema = schema
        self.folder.mkdir()

    def deliver(self, rows):
        pq.write_table(
            create_arrow_table(rows, self.schema),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )

    def stream(self):
        return (
            self.spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(self.folder))
        )


def split_randomly(rows):
    shuffled_rows = random.Random(5).sample(rows, len(rows))
    return shuffled_rows[::2], shuffled_rows[1::2]


def inject_failure_after_write(table, monkeypatch):
    """Make ``table`` fail after writing a micro-batch, before the stream commits it to the checkpoint."""
    original_add = table.add

    def add_and_fail(rows, label):
        original_add(rows, label)
        raise OSError("stopped midway")

    monkeypatch.setattr(table, "add", add_and_fail)


def run_stream_with_restarts(
    spark, tmp_path, table_cls, schema, batches, transform=lambda df: df, **options
):
    """Stream ``batches`` into a live table, restarting the query between them, and return the table's contents."""
    source = FileStreamSource(spark, tmp_path, schema)
    for rows in batches:
        source.deliver(rows)
        table = table_cls(spark, str(tmp_path / "live"))
        await_all(table.start(transform(source.stream()), pace_seconds=None, **options))
    return table.read()


@pytest.mark.parametrize(
    ("name", "kind", "schema", "rows"),
    [
        ("stream_feed_rate", FeedRateMonitor, MESSAGES_SCHEMA, odd_rows.MESSAGES),
        (
            "stream_feed_sessions",
            FeedSessionMonitor,
            MESSAGES_SCHEMA,
            odd_rows.MESSAGES,
        ),
        ("stream_shot_assists", ShotAssists, ARCHIVE_SCHEMA, odd_rows.EVENTS),
        ("stream_live_scoreboard", Scoreboard, ARCHIVE_SCHEMA, odd_rows.EVENTS),
    ],
    ids=["rate", "sessions", "assists", "scoreboard"],
)
def test_live_tables_are_independent_of_arrival_order(
    spark, odd_tables, tmp_path, name, kind, schema, rows
):
    result_df = run_stream_with_restarts(
        spark, tmp_path, kind, schema, split_randomly(rows)
    )
    assert_same_rows(result_df, odd_tables.select(statements()[name]))


def test_scoreboard_applies_correction_and_ignores_late_stale_version(spark, tmp_path):
    oldest, incorrect, corrected = sent(
        [
            make_shot("Saved", id="g"),
            make_shot("Goal", id="g"),
            make_shot("Goal", team="Sur", id="g"),
        ]
    )
    scoreboard_df = run_stream_with_restarts(
        spark,
        tmp_path,
        Scoreboard,
        ARCHIVE_SCHEMA,
        [[incorrect], [corrected], [oldest]],
    )
    assert collect_sorted(scoreboard_df, "team", "goals", "rival_goals") == [
        ("Sur", 1, 0)
    ]


def test_shot_joins_key_pass_arriving_within_allowed_lateness(spark, tmp_path):
    key_pass, goal = sent(
        [make_event(id="p", player="Bea"), make_shot("Goal", key_pass="p")]
    )
    assists_df = run_stream_with_restarts(
        spark,
        tmp_path,
        ShotAssists,
        ARCHIVE_SCHEMA,
        [[goal], [key_pass]],
        max_lateness="2 days",
    )
    assert collect_sorted(assists_df, "shooter", "passer", "is_goal") == [
        ("Ana", "Bea", True)
    ]


def as_messages(events):
    return [
        (event["message_id"], event["sent_at"], "m1", json.dumps(event, default=str))
        for event in events
    ]
