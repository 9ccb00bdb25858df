"""Helpers to start and supervise streaming queries that write to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.session import session_settings

DEFAULT_TRIGGER_SECONDS = 10

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_POLL_SECONDS = 0.2


class LiveTable(Protocol):
    """A table stored in its own directory and maintained by a single streaming query."""

    def __init__(self, spark: SparkSession, folder: str): ...

    def start(
        self, source: DataFrame, /, pace_seconds: float | None
    ) -> StreamingQuery: ...

    def read(self) -> DataFrame: ...


def _get_state_store_conf(spark: SparkSession) -> dict[str, object]:
    """Return default state store settings, omitting those the session already configures.

    An unmatched event may stay in join state for months, so RocksDB is used to keep that state off-heap.
    """
    conf: dict[str, object] = {}
    if spark.conf.get(_STATE_PROVIDER_KEY, None) is None:
        conf[_STATE_PROVIDER_KEY] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
        conf[
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
        ] = "true"
    if spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, None
    ) is None and spark.sparkContext.master.startswith("local"):
        conf[_SHUFFLE_PARTITIONS_KEY] = spark.sparkContext.defaultParallelism
    return conf


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint_path: str,
    pace_seconds: float | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, label)`` for each non-empty micro-batch of ``stream_df``.

    The label is an idempotency key: a batch replayed after a restart has the same label, so a stored
    table can skip it. ``pace_seconds`` is the trigger interval; if it is ``None``, the query processes
    all available data and then terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_df.persist()
        try:
            if batch_df.count():
                write_batch(batch_df, f"{query_id}-{batch_id}")
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    if pace_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{pace_seconds} seconds")
    with session_settings(
        stream_df.sparkSession, _get_state_store_conf(stream_df.sparkSession)
    ):
        return writer.start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
