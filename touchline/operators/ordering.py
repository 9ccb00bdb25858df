"""Top-N selection, row numbers and running aggregates that stay parallel under data skew.

An ``order`` is a list of SQL expressions, each optionally followed by `` DESC``. Nulls sort last.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql import named_columns
from touchline.operators.joins import join_null_safe
from touchline.operators.sizing import (
    find_skewed_groups,
    prepare_lookup_side,
    materialize_if_large,
)
from touchline.sources.scratch import materialize

_MAX_PUSHDOWN_LIMIT = 1000


class RunningAggregate(NamedTuple):
    """The sum or maximum of ``value`` over a group's rows up to and including the current row."""

    function: Literal["sum", "max"]
    value: str

    def continued(self, preceding: str, current: str) -> str:
        """Return SQL that combines the aggregate of ``preceding`` slices with the ``current`` slice's running value."""
        if self.function == "max":
            return f"greatest({preceding}, {current})"
        return f"coalesce({preceding} + {current}, {preceding}, {current})"


def _window_sql(
    group_cols: Sequence[str], order: Sequence[str], frame: str = ""
) -> str:
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    return f"OVER ({partition_clause} ORDER BY {', '.join(f'{key} NULLS LAST' for key in order)} {frame})"


def _sort_column(key: str) -> Column:
    column = F.expr(key.removesuffix(" DESC"))
    return (
        column.desc_nulls_last() if key.endswith(" DESC") else column.asc_nulls_last()
    )


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the column ``rank``.

    Spark pushes limits of up to 1,000 down to each task before the shuffle, so skewed groups are
    pruned on the map side.
    """
    if limit > _MAX_PUSHDOWN_LIMIT:
        return with_row_number(rows, group_cols, order, rank).filter(
            f"{rank} <= {limit}"
        )
    return rows.selectExpr(
        "*", f"row_number() {_window_sql(group_cols, order)} AS {rank}"
    ).filter(f"{rank} <= {limit}")


def first_row_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, group_cols, order, 1, rank="_first").drop("_first")


def with_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    output_col: str,
    *,
    kind: str = "int",
    stored: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_col``, cast to SQL type ``kind``."""
    numbered_df = with_running_aggregates(
        rows,
        group_cols,
        order,
        stored=stored,
        **{output_col: RunningAggregate("sum", "1")},
    )
    return numbered_df.withColumn(output_col, F.expr(f"CAST({output_col} AS {kind})"))


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    *,
    stored: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate. With no ``group_cols``, the whole table is one group.

    Non-skewed groups use one window partition each. Skewed groups are range-partitioned into slices
    that are aggregated in parallel, then combined with the totals of the preceding slices.

    Skew detection needs an extra pass, so a large input is materialized first. Set ``stored`` to
    skip this when the input is read directly from a stored table.
    """
    if not stored:
        rows = materialize_if_large(rows)
    skewed_keys_df = find_skewed_groups(rows, group_cols)
    if skewed_keys_df is None:
        return _aggregate_over_windows(rows, group_cols, order, aggregates)
    num_slices = skewed_keys_df.agg(F.sum("pieces")).first()[0]
    if not group_cols:
        return _aggregate_over_slices(rows, group_cols, order, aggregates, num_slices)
    non_skewed_df = _aggregate_over_windows(
        join_null_safe(rows, skewed_keys_df, group_cols, "left_anti"),
        group_cols,
        order,
        aggregates,
    )
    skewed_df = join_null_safe(rows, skewed_keys_df, group_cols, "left_semi")
    return non_skewed_df.unionByName(
        _aggregate_over_slices(skewed_df, group_cols, order, aggregates, num_slices)
    )


def with_small_group_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates without skew detection, for input already aggregated to a few rows per group."""
    return _aggregate_over_windows(rows, group_cols, order, aggregates)


def _aggregate_over_windows(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    running_window = _window_sql(group_cols, order, "ROWS UNBOUNDED PRECEDING")
    return rows.selectExpr(
        "*",
        *(
            f"{function}({value}) {running_window} AS {name}"
            for name, (function, value) in aggregates.items()
        ),
    )


def _aggregate_over_slices(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    num_slices: int,
) -> DataFrame:
    # Range bounds are sampled, so materialize the slices to keep them consistent for both steps below.
    partitioned_df = rows.repartitionByRange(
        num_slices, *group_cols, *map(_sort_column, order)
    )
    sliced_df = materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))
    slice_key = [*group_cols, "_slice"]

    slice_totals_df = sliced_df.groupBy(*slice_key).agg(
        *named_columns(
            **{
                name: f"{function}({value})"
                for name, (function, value) in aggregates.items()
            }
        )
    )
    preceding_window = _window_sql(
        group_cols, ["_slice"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    preceding_totals_df = slice_totals_df.selectExpr(
        *slice_key,
        *(
            f"{function}({name}) {preceding_window} AS _earlier_{name}"
            for name, (function, _) in aggregates.items()
        ),
    )

    partial_df = _aggregate_over_windows(sliced_df, slice_key, order, aggregates)
    return join_null_safe(
        partial_df, prepare_lookup_side(preceding_totals_df), slice_key, "inner"
    ).selectExpr(
        *rows.columns,
        *(
            f"{aggregate.continued(f'_earlier_{name}', name)} AS {name}"
            for name, aggregate in aggregates.items()
        ),
    )


def collect_ordered_sql(sort_key: str, value: str) -> str:
    """Return SQL that collects ``value`` into an array ordered by ``sort_key``. Groups must be bounded in size."""
    return f"sort_array(collect_list(named_struct('position', {sort_key}, 'value', {value}))).value"
