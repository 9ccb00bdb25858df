"""Tests for per-partition compaction of tables on a mounted file system."""

import pytest

from tests.support import create_df, collect_sorted
from touchline.operators.sizing import ROWS_PER_TASK
from touchline.session import session_settings
from touchline.sources.folders import HadoopFolder
from touchline.sources.stored import StoredTable

SCHEMA = "match_id string, team string, goals int"


def make_partitioned_table(spark, path, schema=SCHEMA):
    return StoredTable(spark, str(path), schema, folders=["match_id", "team"])


def test_compaction_avoids_full_scan_and_splits_only_skewed_partitions(
    spark, tmp_path, monkeypatch
):
    partition_values = ["007", "a/b", "100%", "", "_x", "ñ" * 300, None]
    batch_df = create_df(
        spark,
        [(value, value, 1) for value in partition_values]
        + [("hot", "hot", n) for n in range(10)],
        SCHEMA,
    )
    table = make_partitioned_table(spark, tmp_path)
    for _ in range(2):
        table.add(batch_df)
    with monkeypatch.context() as patched, session_settings(spark, {ROWS_PER_TASK: 10}):
        patched.setattr(
            table,
            "_scan",
            lambda *_: pytest.fail("Every file was listed in one place."),
        )
        table.compact()
    assert collect_sorted(table.read()) == collect_sorted(batch_df.union(batch_df))
    file_counts_df = (
        table.read(file_column="file")
        .select("team", "file")
        .distinct()
        .groupBy("team")
        .count()
    )
    assert dict(collect_sorted(file_counts_df)) == {
        **dict.fromkeys(partition_values, 1),
        "hot": 2,
    }


def test_compaction_merges_files_with_different_writers_and_schemas(
    spark, tmp_path, monkeypatch
):
    df = create_df(spark, [("m1", "Norte", 2)], SCHEMA).selectExpr(
        "*", "timestamp'2026-01-10 18:00:00.000001' AS at"
    )
    with monkeypatch.context() as patched:
        patched.setattr(HadoopFolder, "mounted", None)
        make_partitioned_table(
            spark, tmp_path, "match_id string, team string, at timestamp"
        ).add(df)
    table = make_partitioned_table(spark, tmp_path, f"{SCHEMA}, at timestamp")
    table.add(df)
    rows_before = collect_sorted(table.read())
    table.compact()
    assert (
        collect_sorted(table.read()) == rows_before
        and len(table.read().inputFiles()) == 1
    )


def test_failed_compaction_leaves_commits_unchanged(spark, tmp_path):
    table = make_partitioned_table(spark, tmp_path)
    for goals in range(2):
        table.add(create_df(spark, [("m1", "Norte", goals)], SCHEMA))
    commits_before = table.commits()
    # Corrupt one data file to make compaction fail.
    next(tmp_path.rglob("*.parquet")).write_bytes(b"not a table")
    with pytest.raises(Exception, match="Parquet"):
        table.compact()
    assert table.commits() == commits_before
