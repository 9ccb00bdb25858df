"""Incremental updates and maintenance of stored tables without a full rebuild."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.sql import named_columns
from touchline.operators.enrichment import DimensionTables
from touchline.operators.events import EVENT_KEY, clean_events, score_events
from touchline.operators.joins import count_rows, filter_by_keys, union_all
from touchline.operators.metrics import (
    GRAINS,
    STORED_GRAINS,
    Grain,
    described,
    aggregate_grouping_sets,
    select_grain,
)
from touchline.operators.shaping import column_names, conform_to_schema
from touchline.operators.sizing import broadcast_if_small
from touchline.session import run_in_parallel
from touchline.sources.scratch import materialize
from touchline.sources.stored import MatchSelection, StoredTable
from touchline.sources.warehouse import Warehouse


def refresh_metrics(
    warehouse: Warehouse,
    archive: DataFrame,
    sheets: DimensionTables,
    since: datetime,
    grains: Sequence[Grain] = GRAINS,
) -> DataFrame:
    """Recompute metrics only for matches with clean events sent at or after ``since``.

    Changed matches are found with a ``sent_at`` filter that is pushed down to the scan. They are returned
    with their ``state``: 'new', or 'replaced' if they also have earlier events.
    """
    scored = score_events(archive, sent_at="sent_at")
    changed_matches = materialize(
        scored.filter(F.col("sent_at") >= since).select("match_id").distinct()
    )
    stored_grains = [
        grain
        for grain in STORED_GRAINS
        if grain.name in {requested.name for requested in grains}
    ]
    events = filter_by_keys(scored, "match_id", broadcast_if_small(changed_matches))
    aggregates = materialize(
        aggregate_grouping_sets(
            events, stored_grains, first_at="min(sent_at)"
        ).sortWithinPartitions("grain")
    )

    def refresh_grain(grain: Grain) -> None:
        warehouse[grain.name].add(
            described(select_grain(aggregates, grain), grain, sheets)
        )

    run_in_parallel(
        warehouse.spark, *(partial(refresh_grain, grain) for grain in stored_grains)
    )
    state = F.when(F.min("first_at") < since, "replaced").otherwise("new")
    return aggregates.groupBy("match_id").agg(state.alias("state"))


def count_rows_per_match(warehouse: Warehouse) -> DataFrame:
    """Count the rows per match in each of the consumer's five output tables."""
    counts = count_rows(
        "match_id",
        event_rows=warehouse["events"].read(),
        lineup_rows=warehouse["lineups"].read(),
        team_rows=warehouse["teams"].read(),
        player_rows=warehouse["players"].read(),
        interval_rows=warehouse["intervals"].read(),
    )
    return counts.filter("match_id != ''")


def get_partition_stats(events: StoredTable) -> DataFrame:
    """Return the event counts, message id range and file count for each match and team partition."""
    return (
        events.read(file_column="file")
        .groupBy("match_id", "team")
        .agg(
            *named_columns(
                events="count(*)",
                distinct_events="count(DISTINCT event_id)",
                first_message="min(message_id)",
                last_message="max(message_id)",
                files="count(DISTINCT file)",
            )
        )
    )


class EventUpsertStore:
    """Maintains the latest version of each event by upserting batches of decoded messages.

    Every valid message is also stored in ``history``, which is used to resolve the latest version. Batches
    can therefore be split arbitrarily, overlap, arrive out of order and be replayed after an interruption.
    """

    VERSION = """
        message_id bigint, minute int, event_type string, team string, player string,
        pass_outcome string, shot_outcome string, shot_xg double
    """
    HISTORY = f"match_id string, event_id string, sent_at timestamp, {VERSION}"

    def __init__(self, spark: SparkSession, folder: str):
        self.history = StoredTable(spark, f"{folder}/history", self.HISTORY)
        self.current = StoredTable(
            spark,
            f"{folder}/current",
            f"{self.HISTORY}, versions bigint",
            key=EVENT_KEY,
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert the events in ``batch``, keeping the latest version; only those events are rewritten."""
        incoming = conform_to_schema(
            clean_events(batch, sent_at="sent_at"), self.HISTORY
        )
        existing = self.history.read_matches(MatchSelection.of(incoming))
        all_versions = union_all(
            [existing, incoming.selectExpr("*", "true AS is_offered")]
        )
        latest = all_versions.groupBy(*EVENT_KEY).agg(
            *named_columns(
                newest=f"max(struct(sent_at, {', '.join(column_names(self.VERSION))}))",
                versions="count(DISTINCT message_id)",
                is_offered="max(is_offered)",
            )
        )
        upserts = latest.filter("is_offered").selectExpr(
            *EVENT_KEY, "newest.*", "versions"
        )
        run_in_parallel(
            batch.sparkSession,
            partial(self.history.add, incoming),
            partial(self.current.add, upserts),
        )

    def read(self) -> DataFrame:
        """Return the latest row for each event, with its number of valid ``versions``."""
        return self.current.read()
