"""Stored tables: atomic writes, upserts, partition directory names and commit cleanup."""

from pathlib import Path

import pytest

from tests.support import create_df, get_scan_metrics, collect_sorted
from touchline.session import run_in_parallel, session_settings
from touchline.sources import stored
from touchline.sources.folders import OwnedFolder, replacing
from touchline.sources.scratch import ScratchWorkspace, materialize
from touchline.sources.stored import MatchSelection, StoredTable

SCHEMA = "match_id string, team string, goals int"


@pytest.fixture
def table_with(spark, tmp_path):
    return lambda **options: StoredTable(
        spark, str(tmp_path / "table"), SCHEMA, **options
    )


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, SCHEMA)


def test_unwritten_table_reads_as_empty(table_with):
    df = table_with().read()
    assert df.columns == ["match_id", "team", "goals"] and df.isEmpty()


def test_upsert_replaces_all_rows_for_key_including_null_key(table_with, rows):
    table = table_with(key=["match_id"])
    table.replace(rows(("a", "x", 1), ("a", "y", 1), ("b", "x", 1), (None, "x", 1)))
    table.add(rows(("a", "z", 2), (None, "x", 2)))
    table.add(rows(("c", "x", 3), (None, "x", 3)))
    expected = [("a", "z", 2), ("b", "x", 1), ("c", "x", 3), (None, "x", 3)]
    assert collect_sorted(table.read()) == expected
    table.compact()
    assert collect_sorted(table.read()) == expected and len(table.commits()) == 1


def test_labelled_batch_is_idempotent_across_writers(table_with, rows):
    for _ in range(2):
        table_with().add(rows(("a", "x", 1)), "stream-0")
    assert table_with().read().count() == 1


def test_failed_write_leaves_table_unchanged(spark, table_with, rows):
    table = table_with()
    table.replace(rows(("a", "x", 1)))
    with pytest.raises(Exception, match="lost midway"):
        table.replace(
            spark.range(0, 4, 1, 4).selectExpr(
                "IF(id = 3, raise_error('lost midway'), 1) AS goals"
            )
        )
    assert collect_sorted(table_with().read()) == [("a", "x", 1)]


def test_arbitrary_partition_values_round_trip(table_with, rows):
    partition_values = [
        "007",
        "7",
        "a/b",
        "100%",
        "%41",
        "Peña\t",
        "..",
        "",
        "~",
        "x._COPYING_",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    input_df = rows(
        *(
            (value, value, i)
            for i, value in enumerate([*partition_values, "ñ" * 300, None])
        )
    )
    table = table_with(folders=["match_id", "team"])
    table.replace(input_df)
    assert collect_sorted(table.read()) == collect_sorted(input_df)
    assert [
        collect_sorted(table.read(match_id), "goals") for match_id in ("007", "", "07")
    ] == [[(0,)], [(7,)], []]
    assert list(Path(table.path).glob("*/match_id=007/team=007/*.parquet"))


@pytest.mark.parametrize("matches", [0, 3, 101])
def test_read_matches_returns_only_selected_matches(
    spark, table_with, monkeypatch, matches
):
    monkeypatch.setattr(stored, "MOST_FILTER_VALUES", 100)
    table = table_with()
    all_matches_df = spark.range(200).selectExpr("string(id) AS match_id")
    table.replace(all_matches_df)
    selected_df = all_matches_df.filter(f"int(match_id) < {matches}")
    assert collect_sorted(
        table.read_matches(MatchSelection.of(selected_df)), "match_id"
    ) == collect_sorted(selected_df)


def test_merging_commits_preserves_rows(table_with, rows, monkeypatch):
    monkeypatch.setattr(stored, "MERGE_WIDTH", 2)
    table = table_with(key=["match_id"])
    for i in range(6):
        table.add(rows((str(i % 4), "x", i)), f"stream-{i}")
    table.add(rows(("1", "x", -1)), "stream-5")
    assert collect_sorted(table.read(), "goals") == [(2,), (3,), (4,), (5,)]
    assert [(commit.first, commit.last) for commit in table.commits()] == [
        (0, 0),
        (1, 4),
        (5, 5),
    ]


def test_compaction_during_concurrent_merge_does_not_need_superseded_commits(
    table_with, rows, monkeypatch
):
    monkeypatch.setattr(stored, "MERGE_WIDTH", 2)
    writer, compactor = table_with(), table_with()
    for i in range(2):
        writer.add(rows(("a", "x", i)))
    stale_commits = compactor.commits()
    writer.add(rows(("a", "x", 2)))
    monkeypatch.setattr(compactor, "commits", lambda: stale_commits)
    compactor.compact()
    assert [(commit.first, commit.last) for commit in writer.commits()] == [
        (0, 1),
        (2, 2),
    ]
    assert collect_sorted(writer.read(), "goals") == [(0,), (1,), (2,)]


def test_read_fails_when_a_commit_is_missing(table_with):
    table = table_with()
    second_commit_dir = Path(table.path, stored.Commit(1, 1, "attempt", "add").folder)
    second_commit_dir.mkdir(parents=True)
    (second_commit_dir / "_SUCCESS").touch()
    with pytest.raises(FileNotFoundError, match="before it was superseded"):
        table.read()


def test_single_match_read_does_not_list_other_partitions(table_with, rows):
    table = table_with(folders=["match_id", "team"])
    table.add(rows(("007", "x", 1), ("7", "x", 2)))
    table.add(rows(("7", "x", 3)))
    assert len(table.read("007").inputFiles()) == 1 and collect_sorted(
        table.read("7"), "goals"
    ) == [(2,), (3,)]


def test_writer_deletes_only_its_own_commits_and_keeps_recent_snapshot_readable(
    table_with, rows
):
    table_with().replace(rows(("earlier run", "x", 0)))
    table = table_with()
    for goals in (1, 2):
        table.replace(rows(("a", "x", goals)))
    snapshot_df = table.read()
    table.replace(rows(("a", "x", 3)))
    assert [commit.last for commit in table.superseded()] == [0, 2]
    assert collect_sorted(snapshot_df, "goals") == [(2,)]


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_materialize_writes_to_session_checkpoint_directory(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": tmp_path}):
            files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_reading_hundreds_of_matches_skips_unrelated_row_groups(
    spark, table_with, monkeypatch
):
    monkeypatch.setattr(stored, "_ROW_GROUP_BYTES", 16 << 10)
    history_df = spark.range(0, 100_000, 1, 1).selectExpr(
        "string(10000 + id % 10000) AS match_id", "string(id) AS team"
    )
    table = table_with()
    selected_df = history_df.filter(
        "match_id BETWEEN '12000' AND '12149' OR match_id >= '19850'"
    )
    table.add(history_df)
    assert table.read_matches(MatchSelection.of(selected_df)).count() == 3000
    assert (
        sum(
            get_scan_metrics(
                table.read_matches(MatchSelection.of(selected_df)), "numOutputRows"
            )
        )
        < 10_000
    )
    monkeypatch.setattr(stored, "MOST_FILTER_VALUES", 100)
    assert table.read_matches(MatchSelection.of(selected_df)).count() == 3000


def test_match_id_is_not_interpreted_as_sql(table_with, rows):
    table = table_with()
    special_chars_id = "it's ${env:HOME} \\ ñ"
    table.add(rows((special_chars_id, "Norte", 1), ("", "Sur", 2)))
    assert collect_sorted(table.read(special_chars_id), "goals") == [
        (1,)
    ] and collect_sorted(table.read(""), "goals") == [(2,)]


def test_expire_deletes_only_superseded_commits_from_current_run(table_with, rows):
    table_with().replace(rows(("m1", "Norte", 0)))
    table = table_with()
    for goals in (1, 2):
        table.replace(rows(("m1", "Norte", goals)))
    table.expire()
    assert [commit.last for commit in table.superseded()] == [0] and collect_sorted(
        table.read(), "goals"
    ) == [(2,)]


def test_parallel_reads_work_inside_session_settings(spark, table_with, rows):
    table = table_with()
    table.add(rows(("m1", "Norte", 1)))
    with session_settings(spark, {"spark.touchline.example": 1}):
        assert run_in_parallel(spark, *[lambda: table.read().count()] * 3) == [1, 1, 1]
    assert spark.conf.get("spark.touchline.example", None) is None


def test_scratch_workspace_is_deleted_on_exit(spark, rows):
    with ScratchWorkspace(spark, "trial") as workspace:
        file = Path(
            workspace.store(rows(("m1", "Norte", 1)))
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert file.exists()
    assert not file.exists()


def test_failed_replacement_preserves_original_directory(spark, tmp_path, rows):
    (tmp_path / "out").mkdir()
    with pytest.raises(OSError, match="midway"), replacing(
        spark, str(tmp_path / "out")
    ) as staging_dir:
        rows(("m1", "Norte", 1)).write.parquet(staging_dir)
        raise OSError("stopped midway")
    assert [path.name for path in tmp_path.rglob("*")] == ["out"]
