"""Enrich rows from manually maintained dimension tables and glossaries. Lookups never add or drop rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.sql import literal, named_columns
from touchline.operators.ordering import first_row_per_group
from touchline.operators.shaping import empty_table
from touchline.operators.sizing import broadcast_if_small
from touchline.schemas import INPUT_TABLE_SCHEMAS
from touchline.sources.scratch import materialize

UNKNOWN = "unknown"
TEAM_CONTEXT = ("coach", "tactical_style", "historical_context")
PLAYER_CONTEXT = ("position_group", "player_profile")


@dataclass(frozen=True)
class DimensionTables:
    """The team and player dimension tables. For duplicate keys, the row with the lowest ``line_no`` is used."""

    teams: DataFrame
    players: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> DimensionTables:
        """Build an instance from the named tables, using an empty table for any that is omitted."""
        missing = {"teams", "players"} - tables.keys()
        return cls(
            **tables,
            **{name: empty_table(spark, INPUT_TABLE_SCHEMAS[name]) for name in missing},
        )

    def stored(self) -> DimensionTables:
        """Snapshot both tables so that edits to their source files do not affect a long-running job."""
        return DimensionTables(materialize(self.teams), materialize(self.players))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_keys: list[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from the first ``lookup`` row (by ``line_no``) matching on ``join_keys``, or null if unmatched."""
    deduplicated = first_row_per_group(lookup, join_keys, ["line_no"]).selectExpr(
        *join_keys, *columns
    )
    return rows.join(broadcast_if_small(deduplicated), join_keys, "left")


def _with_context(
    rows: DataFrame, lookup: DataFrame, join_keys: list[str], columns: Sequence[str]
) -> DataFrame:
    filled_columns = (
        f"coalesce({column}, '{UNKNOWN}') AS {column}" for column in columns
    )
    return join_lookup(rows, lookup, join_keys, columns).selectExpr(
        *rows.columns, *filled_columns
    )


def with_team_context(rows: DataFrame, sheets: DimensionTables) -> DataFrame:
    """Add the coach, style and history for each row's ``team``, defaulting to 'unknown'."""
    return _with_context(rows, sheets.teams, ["team"], TEAM_CONTEXT)


def with_player_context(rows: DataFrame, sheets: DimensionTables) -> DataFrame:
    """Add the position group and profile for each row's ``player`` and ``team``, defaulting to 'unknown'."""
    return _with_context(rows, sheets.players, ["player", "team"], PLAYER_CONTEXT)


def enrich(events: DataFrame, sheets: DimensionTables) -> DataFrame:
    """Add the team and player context columns to cleaned events."""
    return with_player_context(with_team_context(events, sheets), sheets)


def with_description(
    rows: DataFrame, glossary: DataFrame, kind: str, *, ignore_case: bool = False
) -> DataFrame:
    """Look up the column named by ``kind`` in the glossary terms of that kind.

    Adds ``catalogued`` and ``description``. ``ignore_case`` lowercases the glossary terms only.
    """
    term_expr = "lower(term)" if ignore_case else "term"
    entries = glossary.filter(f"kind = {literal(kind)}").select(
        "line_no", "description", *named_columns(**{kind: term_expr})
    )
    return join_lookup(rows, entries, [kind], ["line_no", "description"]).selectExpr(
        *rows.columns, "line_no IS NOT NULL AS catalogued", "description"
    )
