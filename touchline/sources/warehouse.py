"""Output tables of the event pipeline, stored under a single root directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from touchline import schemas
from touchline.operators.metrics import (
    GRAINS,
    UNROUNDED_SUMS_SCHEMA,
    MetricTables,
    with_numeric_measures,
)
from touchline.sources.stored import StoredTable


class Warehouse:
    """A catalog of stored tables, keyed by name.

    Contains the base tables ``events`` and ``lineups``, the metric tables ``teams``, ``players`` and
    ``intervals``, and the quarantine tables ``rejected_events`` and ``unreadable_files``.

    Events and lineups are partitioned by match and team.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        partition_options = {"folders": ("match_id", "team")}
        table_specs = {
            "events": (schemas.ENRICHED_EVENTS_SCHEMA, partition_options),
            "lineups": (schemas.LINEUPS_SCHEMA, partition_options),
            **{
                grain.name: (
                    grain.schema,
                    {"key": grain.key, "working": UNROUNDED_SUMS_SCHEMA},
                )
                for grain in GRAINS
            },
            "rejected_events": (schemas.REJECTED_EVENTS_SCHEMA, {}),
            "unreadable_files": (
                schemas.QUARANTINED_FILES_SCHEMA,
                {"key": ("file_path",)},
            ),
        }
        self.tables = {
            name: StoredTable(spark, f"{root}/{name}", schema, **options)
            for name, (schema, options) in table_specs.items()
        }

    def __getitem__(self, name: str) -> StoredTable:
        return self.tables[name]

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the given stream."""
        return f"{self.root}/checkpoints/{stream_name}"

    def metric_tables(self, match_id: str | None = None) -> MetricTables:
        """Read the metric tables and lineups, optionally filtered to one match. Missing tables are empty."""
        match_id = match_id or None
        metrics_by_grain = {
            grain.name: with_numeric_measures(self[grain.name].read(match_id), grain)
            for grain in GRAINS
        }
        return MetricTables(lineups=self["lineups"].read(match_id), **metrics_by_grain)
