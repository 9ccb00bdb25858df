"""Join and union helpers that the DataFrame API does not provide."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql import named_columns


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, also: str = "true"
) -> DataFrame:
    """Perform a null-safe equi-join with the extra condition ``also``, keeping the key columns from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        [*(f"{key} <=> {right_key}" for key, right_key in right_keys.items()), also]
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def filter_by_keys(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to rows whose ``key`` occurs in ``keys_df``, using a skew-safe semi-join.

    After a plain semi-join, downstream operations on the key reuse its partitioning, so a hot key stays in
    one task. A null-safe join's partitioning cannot be reused, which also lets AQE split skewed partitions.
    """
    return join_null_safe(df, keys_df, [key], "left_semi")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def left_join_all(base: DataFrame, key: str, *others: DataFrame) -> DataFrame:
    """Left-join each of ``others`` to ``base`` on ``key``."""
    return reduce(lambda left, right: left.join(right, key, "left"), others, base)


def count_rows(group_key: str, **tables: DataFrame) -> DataFrame:
    """Count rows per ``group_key`` value found in any of ``tables``, with one count column per table."""
    tagged = union_all(
        table.selectExpr(group_key, f"1 AS {name}") for name, table in tables.items()
    )
    return tagged.groupBy(group_key).agg(
        *named_columns(**{name: f"count({name})" for name in tables})
    )
