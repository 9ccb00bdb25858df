"""Tests that tables with many small partitions follow Spark's directory layout and are read with few tasks."""

import pytest

from tests.support import create_df, collect_sorted
from touchline.jobs.maintenance import get_partition_stats
from touchline.sources.filing import write_partitioned
from touchline.sources.folders import HadoopFolder
from touchline.sources.warehouse import Warehouse


def create_matches_df(spark, num_matches):
    return spark.range(num_matches).selectExpr(
        "id AS message_id", "string(id) AS match_id", "'Norte' AS team"
    )


def test_fragmented_table_is_read_with_few_tasks_and_compacts_to_one_file_per_partition(
    spark, tmp_path
):
    table = Warehouse(spark, str(tmp_path))["events"]
    for _ in range(3):
        table.add(create_matches_df(spark, 80))
    assert table.read().rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    table.compact()
    assert (
        collect_sorted(get_partition_stats(table), "events", "files") == [(3, 1)] * 80
    )


def test_partitioned_write_is_consistent_across_mounted_and_other_file_systems(
    spark, tmp_path, monkeypatch
):
    def write_and_read_back(name):
        write_partitioned(df, ["team"], str(tmp_path / name))
        partition_dirs = sorted(
            file.parent.name for file in (tmp_path / name).glob("team=*/*.parquet")
        )
        return partition_dirs, collect_sorted(
            spark.read.schema(df.schema).parquet(str(tmp_path / name))
        )

    teams_df = create_df(
        spark,
        [("".join(map(chr, range(start, start + 32))),) for start in range(1, 160, 32)],
        "team string",
    )
    df = teams_df.union(create_df(spark, [(None,)], "team string")).repartition(
        2, "team"
    )
    df = df.selectExpr(
        "explode(sequence(1, 4000)) AS number",
        "timestamp'2026-01-10 18:00:00.000001' AS at",
        "*",
    )
    mounted_result = write_and_read_back("mounted disk")
    monkeypatch.setattr(HadoopFolder, "mounted", None)
    assert mounted_result == write_and_read_back("other")


def test_failed_write_leaves_no_success_marker(spark, tmp_path):
    df = spark.range(0, 4, 1, 4).selectExpr(
        "string(id) AS team", "IF(id = 3, raise_error('lost midway'), 1) AS n"
    )
    with pytest.raises(Exception, match="lost midway"):
        write_partitioned(df, ["team"], str(tmp_path / "table"))
    assert not (tmp_path / "table" / "_SUCCESS").exists()
