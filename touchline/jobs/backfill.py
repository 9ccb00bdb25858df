"""Backfill a warehouse from decoded events in a single batch, overwriting existing data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from touchline.errors import InputError
from touchline.operators.enrichment import DimensionTables, enrich
from touchline.operators.events import (
    extract_lineup_entries,
    rejected_events,
    score_events,
)
from touchline.operators.metrics import STORED_GRAINS, described, aggregate_by_grain
from touchline.session import run_in_parallel
from touchline.sources.tables import read_parquet_folder
from touchline.sources.warehouse import Warehouse

METRIC_TABLES = ("teams", "players", "intervals", "lineups")
ALL_OUTPUTS = ("events", *METRIC_TABLES, "rejected_events")


def backfill(
    warehouse: Warehouse,
    events: DataFrame,
    dimensions: DimensionTables | None = None,
    outputs: Sequence[str] = ALL_OUTPUTS,
) -> None:
    """Overwrite the tables named in ``outputs`` in parallel."""
    if unknown_outputs := set(outputs) - set(ALL_OUTPUTS):
        raise InputError(f"No such output: {', '.join(sorted(unknown_outputs))}")
    spark = warehouse.spark
    dimensions = dimensions or DimensionTables.of(spark)
    grains = [grain for grain in STORED_GRAINS if grain.name in outputs]
    table_builders = {
        "events": lambda: enrich(score_events(events), dimensions),
        "lineups": lambda: extract_lineup_entries(events),
        "rejected_events": lambda: rejected_events(events),
    }

    def overwrite_table(table_name: str, build_df: Callable[[], DataFrame]) -> None:
        warehouse[table_name].replace(build_df())

    def overwrite_metrics() -> None:
        aggregates = aggregate_by_grain(score_events(events), grains)
        metric_builders = {
            grain.name: partial(described, aggregates[grain.name], grain, dimensions)
            for grain in grains
        }
        run_in_parallel(
            spark,
            *(
                partial(overwrite_table, name, build_df)
                for name, build_df in metric_builders.items()
            ),
        )

    write_tasks = [
        partial(overwrite_table, name, build_df)
        for name, build_df in table_builders.items()
        if name in outputs
    ]
    run_in_parallel(spark, *write_tasks, *([overwrite_metrics] if grains else []))


def import_table(warehouse: Warehouse, table_name: str, path: str) -> None:
    """Overwrite a table with an external Parquet folder, conformed to the table's schema."""
    table = warehouse[table_name]
    table.replace(read_parquet_folder(warehouse.spark, path, table.schema))
