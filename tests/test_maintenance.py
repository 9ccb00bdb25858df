"""Tests for idempotency and failure recovery in backfills, refreshes, upserts and compaction."""

from datetime import timedelta

import pytest

from tests.support import (
    KICK_OFF,
    archive,
    make_event,
    create_df,
    sent,
    make_shot,
    make_starting_xi,
    collect_sorted,
)
from touchline.errors import InputError
from touchline.jobs import maintenance
from touchline.jobs.backfill import backfill, import_table
from touchline.jobs.maintenance import (
    EventUpsertStore,
    get_partition_stats,
    refresh_metrics,
    count_rows_per_match,
)
from touchline.operators.enrichment import DimensionTables, enrich
from touchline.operators.events import score_events
from touchline.plans.ingest import reenrich_event_store
from touchline.schemas import ARCHIVE_SCHEMA
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_table
from touchline.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_backfill_rerun_applies_dimension_updates_without_duplicates(spark, warehouse):
    events_df = archive(
        spark,
        [
            make_starting_xi("Norte", ["Ana", "Bea"]),
            make_event(),
            make_event(minute=999, duration=2.5),
        ],
    )
    backfill(warehouse, events_df)
    backfill(
        warehouse,
        events_df,
        DimensionTables.of(
            spark, teams=create_df(spark, [(1, "Norte", "Inés", None, None)], "teams")
        ),
    )
    assert collect_sorted(count_rows_per_match(warehouse)) == [("m1", 2, 2, 1, 1, 1)]
    assert (
        collect_sorted(warehouse["events"].read(), "coach", "tactical_style")
        == [("Inés", "unknown")] * 2
    )
    assert collect_sorted(
        warehouse["rejected_events"].read(), "duration", "reasons"
    ) == [(2.5, "bad_minute")]


def test_refresh_rewrites_only_matches_with_new_events(spark, warehouse):
    since = KICK_OFF + timedelta(days=1)
    initial_events = [make_event(match_id="kept"), make_event(match_id="replaced")]
    events_df = archive(
        spark,
        [
            *initial_events,
            *(
                make_event(match_id=match_id, sent_at=since)
                for match_id in ("replaced", "new")
            ),
        ],
    )
    backfill(warehouse, archive(spark, initial_events), outputs=["teams"])
    for _ in range(2):
        changed_df = refresh_metrics(
            warehouse, events_df, DimensionTables.of(spark), since
        )
        assert collect_sorted(changed_df) == [("new", "new"), ("replaced", "replaced")]
        stored_df = warehouse["teams"].read(file_column="file")
        in_first_commit = f"contains(file, '{warehouse['teams'].commits()[0].attempt}')"
        assert collect_sorted(
            stored_df, "match_id", "total_events", in_first_commit
        ) == [
            ("kept", 1, True),
            ("new", 1, False),
            ("replaced", 2, False),
        ]


@pytest.mark.parametrize(
    "loads",
    [[[0, 1, 2, 3, 4]], [[2, 3], [0, 4], [1], [1, 2]]],
    ids=["at once", "late and twice"],
)
def test_upsert_is_idempotent_and_independent_of_batch_order(spark, tmp_path, loads):
    versions = [
        make_shot("Goal", id="a"),
        make_shot("Saved", id="a"),
        make_shot("Post", None, id=" a"),
        make_shot(id="a", minute=-1),
    ]
    messages = sent([*versions, make_shot(id="A")])
    table = EventUpsertStore(spark, str(tmp_path))
    for batch_indices in loads:
        table.merge(
            create_df(spark, [messages[i] for i in batch_indices], ARCHIVE_SCHEMA)
        )
    current_rows = collect_sorted(
        table.read(), "event_id", "versions", "shot_outcome", "shot_xg"
    )
    assert current_rows == [("A", 1, "saved", 0.1), ("a", 3, "post", None)]


@pytest.mark.parametrize("lost", ["history", "current"])
def test_interrupted_upsert_can_be_retried(spark, tmp_path, monkeypatch, lost):
    batch_df = archive(spark, [make_shot(id="a"), make_shot("Goal", id="a")])
    interrupted_table = EventUpsertStore(spark, str(tmp_path))
    monkeypatch.setattr(getattr(interrupted_table, lost), "add", lambda df: None)
    interrupted_table.merge(batch_df)
    table = EventUpsertStore(spark, str(tmp_path))
    table.merge(batch_df)
    assert collect_sorted(table.read(), "versions", "shot_outcome") == [(2, "goal")]


def test_compaction_preserves_rows_and_writes_one_file_per_unskewed_partition(
    spark, warehouse, as_if_large
):
    events_df = archive(
        spark, [make_event(team=team) for team in ["Hot"] * 40 + ["Sur", ""] * 4]
    )
    table = warehouse["events"]
    for remainder in range(3):
        table.add(
            enrich(score_events(events_df), DimensionTables.of(spark)).filter(
                f"message_id % 3 = {remainder}"
            )
        )
    rows_before = collect_sorted(table.read())
    table.compact()
    assert collect_sorted(table.read()) == rows_before
    partition_stats = collect_sorted(
        get_partition_stats(table), "team", "events", "files = 1"
    )
    assert partition_stats == [("", 4, True), ("Hot", 40, False), ("Sur", 4, True)]


def test_imports_external_parquet_and_casts_metrics_to_numbers(
    spark, warehouse, tmp_path
):
    schema = "match_id string, team string, total_events string, xg_total string"
    external_df = create_df(
        spark, [("007", "A/B", "12.0", "n/a"), ("007", "Sur", None, "NaN")], schema
    )
    external_df.write.partitionBy("match_id", "team").parquet(str(tmp_path / "loose"))
    import_table(warehouse, "teams", str(tmp_path / "loose"))
    teams_df = warehouse.metric_tables("007").teams
    assert collect_sorted(teams_df, "team", "total_events", "xg_total", "goals") == [
        ("A/B", 12, 0.0, 0),
        ("Sur", 0, 0.0, 0),
    ]
    assert (
        warehouse.metric_tables("7").teams.isEmpty()
        and warehouse.metric_tables().players.isEmpty()
    )


def test_import_from_missing_path_leaves_table_unchanged(spark, warehouse, tmp_path):
    backfill(warehouse, archive(spark, [make_event()]), outputs=["teams"])
    with pytest.raises(InputError, match="No Parquet files"):
        import_table(warehouse, "teams", str(tmp_path / "mistyped"))
    assert warehouse["teams"].read().count() == 1


def test_refresh_pushes_down_sent_at_filter(spark, warehouse, odd_tables, monkeypatch):
    def materialize_spy(df):
        scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        pushed_filters.append(scan.metadata().apply("PushedFilters"))
        return materialize(df)

    pushed_filters = []
    monkeypatch.setattr(maintenance, "materialize", materialize_spy)
    refresh_metrics(
        warehouse,
        read_table(spark, odd_tables.folder, "match_events"),
        DimensionTables.of(spark),
        KICK_OFF,
    )
    assert "GreaterThanOrEqual(sent_at" in pushed_filters[0]


def test_rebuilt_event_store_is_partitioned_by_match_and_team(spark, odd_tables):
    files = reenrich_event_store(spark, odd_tables.folder).inputFiles()
    assert files and all("/match_id=" in file and "/team=" in file for file in files)
