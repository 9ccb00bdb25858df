"""Team, player and five-minute interval metric tables, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.numbers import percentage, round_half_up, rounded_sum
from touchline.functions.pitch import INTERVAL_MINUTES, interval_start
from touchline.functions.sql import case_when, named_columns
from touchline.operators.enrichment import (
    DimensionTables,
    with_player_context,
    with_team_context,
)
from touchline.operators.events import extract_lineup_entries, score_events
from touchline.operators.joins import union_all
from touchline.operators.shaping import column_names, column_types, conform_to_schema
from touchline.operators.sizing import is_small
from touchline.sources.scratch import materialize

# The SQL aggregate expression for each measure, evaluated over scored events.
MEASURES = {
    "events": "count(*)",
    "passes": "sum(is_pass)",
    "successful_passes": "sum(is_successful_pass)",
    "pass_success_rate": round_half_up(
        percentage("sum(is_successful_pass)", "sum(is_pass)"), 2
    ),
    "shot_assists": "sum(is_shot_assist)",
    "goal_assists": "sum(is_goal_assist)",
    "shots": "sum(is_shot)",
    "goals": "sum(is_goal)",
    "xg_total": rounded_sum("shot_xg"),
    "fouls_committed": "sum(is_foul_committed)",
    "fouls_won": "sum(is_foul_won)",
    "ball_recoveries": "sum(is_ball_recovery)",
    "pressures": "sum(is_pressure)",
    "interceptions": "sum(is_interception)",
    "clearances": "sum(is_clearance)",
    "carries": "sum(is_carry)",
    "dribbles": "sum(is_dribble)",
    "successful_dribbles": "sum(is_successful_dribble)",
    "final_third_events": "sum(is_final_third_event)",
    "attacking_third_entries": "sum(is_attacking_third_entry)",
    "avg_event_x": round_half_up("avg(x)", 2),
    "event_value_total": rounded_sum("event_value"),
    "obv_total_net": rounded_sum("obv_total_net"),
    "xg_sum": "sum(shot_xg)",
    "value_sum": "sum(event_value)",
    "obv_sum": "sum(obv_total_net)",
    "x_sum": "sum(x)",
    "x_count": "count(x)",
}

# Maps each rounded sum to its unrounded column. Stored tables keep both to support incremental updates.
_UNROUNDED_COLUMNS = {
    "xg_total": "xg_sum",
    "event_value_total": "value_sum",
    "obv_total_net": "obv_sum",
}
UNROUNDED_SUMS_SCHEMA = (
    "xg_sum double, value_sum double, obv_sum double, x_sum double, x_count bigint"
)

# Output columns that are aliases of a measure.
_MEASURE_ALIASES = {
    "total_events": "events",
    "participation_total": "events",
    "game_contribution": "event_value_total",
    "events_in_interval": "events",
    "passes_in_interval": "passes",
    "shots_in_interval": "shots",
    "goals_in_interval": "goals",
    "recoveries_in_interval": "ball_recoveries",
    "pressures_in_interval": "pressures",
    "xg_in_interval": "xg_total",
    "interval_value": "event_value_total",
}


@dataclass(frozen=True)
class Grain:
    """A metric table definition: its schema, grouping key, filter predicate and optional dimension join."""

    name: str
    schema: str
    key: tuple[str, ...]
    keeps: str = "true"
    describe: Callable[[DataFrame, DimensionTables], DataFrame] | None = None

    @property
    def measures(self) -> dict[str, str]:
        """The table's measure columns in schema order, mapped to their keys in ``MEASURES``."""
        resolved_names = {
            column: _MEASURE_ALIASES.get(column, column)
            for column in column_names(self.schema)
        }
        return {
            column: measure
            for column, measure in resolved_names.items()
            if measure in MEASURES
        }


TEAMS = Grain(
    "teams",
    schemas.TEAM_METRICS_SCHEMA,
    ("match_id", "team"),
    describe=with_team_context,
)
PLAYERS = Grain(
    "players",
    schemas.PLAYER_METRICS_SCHEMA,
    ("match_id", "team", "player", "position"),
    keeps="player IS NOT NULL",
    describe=with_player_context,
)
INTERVALS = Grain(
    "intervals",
    schemas.INTERVAL_METRICS_SCHEMA,
    ("match_id", "team", "minute_interval_start", "minute_interval_end"),
)
GRAINS = (TEAMS, PLAYERS, INTERVALS)
STORED_GRAINS = tuple(
    replace(grain, schema=f"{grain.schema}, {UNROUNDED_SUMS_SCHEMA}")
    for grain in GRAINS
)


def _with_interval(scored_df: DataFrame) -> DataFrame:
    start = interval_start("minute")
    return scored_df.selectExpr(
        "*",
        f"{start} AS minute_interval_start",
        f"{start} + {INTERVAL_MINUTES} AS minute_interval_end",
    )


def aggregate_metrics(scored_df: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate scored events to ``grain``, returning its key and measure columns."""
    aggregates = {column: MEASURES[name] for column, name in grain.measures.items()}
    return (
        _with_interval(scored_df)
        .filter(grain.keeps)
        .groupBy(*grain.key)
        .agg(*named_columns(**aggregates))
    )


def aggregate_grouping_sets(
    scored_df: DataFrame, grains: Sequence[Grain], **extra_aggregates: str
) -> DataFrame:
    """Compute several grains and any ``extra_aggregates`` in one pass over the events; see ``select_grain``."""
    key_cols = list(dict.fromkeys(column for grain in grains for column in grain.key))
    aggregates = {
        name: MEASURES[name] for grain in grains for name in grain.measures.values()
    }
    grain_conditions = {
        grain.name: " AND ".join(
            f"grouping({column}) = {int(column not in grain.key)}"
            for column in key_cols
        )
        for grain in grains
    }
    grouped = _with_interval(scored_df).groupingSets(
        [grain.key for grain in grains], *key_cols
    )
    return grouped.agg(
        *named_columns(
            grain=case_when(grain_conditions), **aggregates, **extra_aggregates
        )
    )


def select_grain(grouping_sets_df: DataFrame, grain: Grain) -> DataFrame:
    """Select one grain from an ``aggregate_grouping_sets`` result, with the same columns as ``aggregate_metrics``."""
    return grouping_sets_df.filter(
        f"grain = '{grain.name}' AND {grain.keeps}"
    ).selectExpr(
        *grain.key, *(f"{name} AS {column}" for column, name in grain.measures.items())
    )


def aggregate_by_grain(
    scored_df: DataFrame, grains: Sequence[Grain]
) -> dict[str, DataFrame]:
    """Return a batch's metrics for each of ``grains``, keyed by grain name. A large batch is scanned only once."""
    if len(grains) <= 1 or is_small(scored_df):
        return {grain.name: aggregate_metrics(scored_df, grain) for grain in grains}
    grouping_sets_df = materialize(
        aggregate_grouping_sets(scored_df, grains).sortWithinPartitions("grain")
    )
    return {grain.name: select_grain(grouping_sets_df, grain) for grain in grains}


def merge_metrics(stored_df: DataFrame, new_df: DataFrame, grain: Grain) -> DataFrame:
    """Merge new and stored metrics for one of ``STORED_GRAINS``, returning only the groups in ``new_df``.

    Rows written by other tools have no unrounded sums, so their rounded values are used instead.
    """
    column_by_measure = {name: column for column, name in grain.measures.items()}

    def rounded_sql(name: str) -> str:
        return (
            f"nanvl({column_by_measure[name]}, NULL)"
            if name in column_by_measure
            else "NULL"
        )

    totals = {
        name: f"sum(coalesce({column}, 0))"
        for name, column in column_by_measure.items()
    }
    for name, unrounded_col in _UNROUNDED_COLUMNS.items():
        totals[unrounded_col] = (
            f"sum(coalesce({unrounded_col}, {rounded_sql(name)}, 0D))"
        )
        totals[name] = round_half_up(totals[unrounded_col])
    totals["x_sum"] = (
        f"sum(coalesce(x_sum, {rounded_sql('avg_event_x')} * {column_by_measure['events']}))"
    )
    totals["x_count"] = (
        f"sum(coalesce(x_count, IF({rounded_sql('avg_event_x')} IS NULL, 0, {column_by_measure['events']})))"
    )
    totals["avg_event_x"] = round_half_up(
        f"try_divide({totals['x_sum']}, {totals['x_count']})", 2
    )
    if "pass_success_rate" in totals:
        totals["pass_success_rate"] = round_half_up(
            percentage(totals["successful_passes"], totals["passes"]), 2
        )
    aggregates = named_columns(
        **{column: totals[name] for column, name in grain.measures.items()},
        is_new="max(is_new)",
    )
    combined_df = union_all([new_df.selectExpr("*", "true AS is_new"), stored_df])
    return (
        combined_df.groupBy(*grain.key).agg(*aggregates).filter("is_new").drop("is_new")
    )


def described(measured: DataFrame, grain: Grain, sheets: DimensionTables) -> DataFrame:
    """Enrich aggregated metrics with any dimension attributes and conform them to the grain's schema.

    Dimensions are joined after aggregation: this is cheaper than joining them to the events, and
    updating a dimension table never splits a group.
    """
    return conform_to_schema(
        grain.describe(measured, sheets) if grain.describe else measured, grain.schema
    )


def with_numeric_measures(metrics_df: DataFrame, grain: Grain) -> DataFrame:
    """Return the key and measures of a stored table, replacing missing or non-numeric measures with zero."""
    declared_types = column_types(grain.schema)

    def nan_to_zero(column: str) -> str:
        return f"nanvl({column}, 0D)" if declared_types[column] == "double" else column

    zero_filled = (
        f"coalesce({nan_to_zero(column)}, 0) AS {column}" for column in grain.measures
    )
    return conform_to_schema(metrics_df, grain.schema).selectExpr(
        *grain.key, *zero_filled
    )


def unpivot_metrics(metrics_df: DataFrame, grain: Grain) -> DataFrame:
    """Unpivot to one row per group and measure, with ``metric`` and ``value`` columns."""
    value_cols = [F.expr(f"double({column}) AS {column}") for column in grain.measures]
    return with_numeric_measures(metrics_df, grain).unpivot(
        list(grain.key), value_cols, "metric", "value"
    )


@dataclass(frozen=True)
class MetricTables:
    """The four source tables for match summaries, question answering and reports."""

    teams: DataFrame
    players: DataFrame
    intervals: DataFrame
    lineups: DataFrame

    @classmethod
    def of(cls, events: DataFrame) -> MetricTables:
        """Build the tables from a batch of decoded events, without writing them to a warehouse."""
        return cls(
            lineups=extract_lineup_entries(events),
            **aggregate_by_grain(score_events(events), GRAINS),
        )
