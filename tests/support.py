"""Helpers for building test inputs and comparing results. All clubs, players and texts in the tests are fictional."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.operators.sizing import ROWS_PER_TASK, SMALL_INPUT_BYTES
from touchline.plans.sql import inline_dependencies
from touchline.schemas import ARCHIVE_SCHEMA, INPUT_TABLE_SCHEMAS

KICK_OFF = datetime(2026, 1, 10, 18, tzinfo=UTC)

# Force the large-input plans: no input counts as small, and any group with more than ten rows counts as skewed.
LARGE_INPUT_CONF = {
    SMALL_INPUT_BYTES: -1,
    ROWS_PER_TASK: 10,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

Record = dict[str, Any]


class Tables:
    """A data directory whose tables are registered as DuckDB views."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._connection = duckdb.connect()
        self._connection.sql("SET TimeZone = 'UTC'")
        for name in INPUT_TABLE_SCHEMAS:
            self._connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    def select(self, statement: str) -> pa.Table:
        """Run a SQL statement, inlining any of the library's SQL files that it references."""
        return self._connection.sql(inline_dependencies(statement)).to_arrow_table()

    def records(self, statement: str) -> list[Record]:
        return self.select(statement).to_pylist()


def create_arrow_table(rows: Iterable[Mapping | Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(
        create_arrow_table(rows, INPUT_TABLE_SCHEMAS.get(schema, schema))
    )


def write_tables(folder: Path, **rows: Iterable[Mapping | Sequence]) -> Tables:
    """Write every input table to ``folder`` as Parquet. Tables omitted from ``rows`` are empty."""
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return Tables(folder)


def name(value: str | None, identifier: int | None = None) -> Record:
    """Build the id/name struct that the feed uses for categorical values."""
    return {"id": identifier, "name": value}


def make_event(
    kind: str | None = "Pass",
    team: str | None = "Norte",
    player: str | None = "Ana",
    **fields: Any,
) -> Record:
    """Build a decoded event with valid defaults, overridden by ``fields``. Use ``pass_`` for the ``pass`` field."""
    overrides = {key.rstrip("_"): value for key, value in fields.items()}
    return {
        "match_id": "m1",
        "minute": 1,
        "type": name(kind),
        "team": name(team),
        "player": name(player),
        **overrides,
    }


def make_shot(
    outcome: str = "Saved",
    xg: float | None = 0.1,
    key_pass: str | None = None,
    **fields: Any,
) -> Record:
    return make_event(
        "Shot",
        shot={"outcome": name(outcome), "xg": xg, "key_pass_id": key_pass},
        **fields,
    )


def make_starting_xi(
    team: str | None, players: Sequence[str | None], formation: int = 442, **fields: Any
) -> Record:
    """Build a Starting XI event with jersey numbers from 1. A None player becomes a null lineup entry."""
    lineup = [
        (
            None
            if player is None
            else {
                "player": name(player),
                "position": name("Wing"),
                "jersey_number": jersey_number,
            }
        )
        for jersey_number, player in enumerate(players, 1)
    ]
    return make_event(
        "Starting XI",
        team,
        None,
        tactics={"formation": formation, "lineup": lineup},
        **fields,
    )


def sent(events: Iterable[Record], first_id: int = 1) -> list[Record]:
    """Convert ``events`` to archived messages sent one second apart, generating event IDs where absent."""
    return [
        {
            "message_id": message_id,
            "sent_at": KICK_OFF + timedelta(seconds=message_id),
            "id": f"e{message_id}",
            **event,
        }
        for message_id, event in enumerate(events, first_id)
    ]


def archive(spark: SparkSession, events: Iterable[Record]) -> DataFrame:
    return create_df(spark, sent(events), ARCHIVE_SCHEMA)


def records(rows: DataFrame) -> list[Record]:
    return rows.toArrow().to_pylist()


def _sort_key(row: Sequence) -> list[tuple]:
    """Return a sort key that puts nulls last and rounds floats so summation error does not affect the order."""
    return [
        (value is None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]


def collect_sorted(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect ``rows`` as sorted tuples, optionally selecting only ``columns``."""
    if isinstance(rows, DataFrame):
        rows = (rows.selectExpr(*columns) if columns else rows).toArrow()
    elif columns:
        rows = rows.select(columns)
    return sorted(zip(*(column.to_pylist() for column in rows.columns)), key=_sort_key)


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point summation error."""
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted(actual)
    expected_rows = collect_sorted(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_scan_metrics(rows: DataFrame, metric: str) -> list[int]:
    """Execute ``rows`` and return ``metric`` (e.g. numFiles or numOutputRows) for each Parquet scan."""

    def walk(node) -> list[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return walk(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return [node.metrics().apply(metric).value()]
        return [
            value
            for i in range(node.children().size())
            for value in walk(node.children().apply(i))
        ]

    rows.collect()
    return walk(rows._jdf.queryExecution().executedPlan())
