"""Tests that skew-safe operators match plain window functions and that size checks determine the query plan."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted
from touchline.operators.ordering import (
    RunningAggregate,
    with_running_aggregates,
    top_n_per_group,
)
from touchline.operators.sizing import (
    broadcast_if_small,
    repartition_with_salting,
    find_skewed_groups,
)

SCHEMA = "id int, key string, score int, amount int"


@pytest.fixture(scope="module")
def rows():
    """Return rows with two skewed keys (one null), several small groups, and tied and null scores."""
    choice = random.Random(1).choice
    keys = ["hot"] * 12 + [None] * 6 + list("abcdefghijkl")
    return [
        (row_id, choice(keys), choice([1, 2, 2, 3, None]), choice([None, -4, 1, 9]))
        for row_id in range(150)
    ]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def reference_running_totals(rows, grouped):
    amounts_by_key, result = {}, []
    for row_id, key, _, amount in sorted(
        rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[0])
    ):
        amounts = amounts_by_key.setdefault(key if grouped else "all", [])
        amounts.append(amount)
        non_null = [value for value in amounts if value is not None]
        result.append(
            (
                row_id,
                len(amounts),
                sum(non_null) if non_null else None,
                max(non_null, default=None),
            )
        )
    return sorted(result)


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize("group", [["key"], []])
def test_running_aggregates(spark, request, rows, group, large):
    if large:
        request.getfixturevalue("as_if_large")
    aggregates = {
        "n": RunningAggregate("sum", "1"),
        "total": RunningAggregate("sum", "amount"),
        "most": RunningAggregate("max", "amount"),
    }
    result_df = with_running_aggregates(
        create_df(spark, rows, SCHEMA), group, ["score DESC", "id"], **aggregates
    )
    assert collect_sorted(result_df, "id", *aggregates) == reference_running_totals(
        rows, bool(group)
    )
    assert ("_slice" in get_executed_plan(result_df)) == large


def test_top_n_applies_partial_limit_before_shuffle(spark, rows):
    top_df = top_n_per_group(
        create_df(spark, rows, SCHEMA), ["key"], ["score DESC", "id"], 2
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_top_n_enforces_limit_above_pushdown_threshold(spark):
    top_df = top_n_per_group(
        spark.range(3000).selectExpr("id", "id % 2 AS key"), ["key"], ["id DESC"], 1200
    )
    assert collect_sorted(top_df, "id", "rank") == [
        (row_id, (2999 - row_id) // 2 + 1) for row_id in range(600, 3000)
    ]


def test_salting_splits_only_skewed_groups_across_partitions(spark, rows, as_if_large):
    df = create_df(spark, rows, SCHEMA)
    skewed_keys = {key for key, _ in collect_sorted(find_skewed_groups(df, ["key"]))}
    assignments = collect_sorted(
        repartition_with_salting(df, ["key"]).select("key", F.spark_partition_id())
    )
    split_keys = {
        key
        for key, partition in assignments
        if any(k == key and p != partition for k, p in assignments)
    }
    assert len(assignments) == len(rows) and split_keys == skewed_keys == {"hot", None}


def test_broadcasts_only_small_dataframes(spark, request, rows):
    df = create_df(spark, rows, SCHEMA)
    assert "BroadcastHashJoin" in get_executed_plan(
        spark.range(9).join(broadcast_if_small(df), "id")
    )
    request.getfixturevalue("as_if_large")
    assert "Broadcast" not in get_executed_plan(
        spark.range(9).join(broadcast_if_small(df), "id")
    )
