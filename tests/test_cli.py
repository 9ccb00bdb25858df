"""End-to-end CLI tests, from input files to generated reports."""

import json

import pyarrow.parquet as pq
import pytest

from tests import odd_rows
from tests.support import (
    KICK_OFF,
    make_event,
    make_shot,
    make_starting_xi,
    write_tables,
)
from touchline.cli import main


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Write one match, its reference CSVs and two notes, and return a CLI runner. ``@name`` means ``tmp_path/name``."""
    events = [
        make_starting_xi("Norte", ["Ana"]),
        make_event(),
        make_shot("Goal", 0.3, team="Sur", player="Cris"),
    ]
    files = {
        "inbox/007.json": json.dumps(
            [
                {**event, "id": str(n), "match_id": "007"}
                for n, event in enumerate(events)
            ]
        ),
        "sheets/teams.csv": "team,coach\nNorte,Inés\n",
        "sheets/team_aliases.csv": "canonical,alias\nnorte,norte\neste,este\n",
        "notes/norte.md": "# Norte\n\nEl Norte presiona arriba en cada partido.",
        "notes/este.md": "# Este\n\nEl Este espera atrás en cada partido.",
    }
    for file_name, content in files.items():
        (tmp_path / file_name).parent.mkdir(exist_ok=True)
        (tmp_path / file_name).write_text(content, encoding="utf-8")

    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_individual_commands_build_report_from_input_files(run, tmp_path):
    assert "Sent 3 events of 1 matches" in run(
        "publish @inbox --topic @topic --warehouse @out"
    )
    run("consume --topic @topic --once --sheets @sheets --warehouse @out")
    assert json.loads(run("ask goles --match-id 007 --warehouse @out"))["value"] == 1
    assert json.loads(run("summary --match-id 7 --warehouse @out")) == {
        "match_id": "7",
        "status": "no_metrics_found",
    }
    assert "holds 2 paragraphs" in run("index --notes @notes --index @index")
    assert json.loads(run("search presiona -k 1 --index @index"))["doc_id"] == "norte_1"

    # The draft comment is synthetic test data.
    write_tables(
        tmp_path, draft_comments=[(5, KICK_OFF, "007", "Sur marcó 1 gol. " * 30)]
    )
    report_command = "report --match-id 007 --warehouse @out --sheets @sheets --index @index --reports @reports"
    assert (
        json.loads(run(f"{report_command} --comments @draft_comments.parquet"))[
            "comment_id"
        ]
        == 5
    )
    markdown = (tmp_path / "reports/report_007.md").read_text(encoding="utf-8")
    assert (
        "presiona arriba" in markdown
        and "espera atrás" not in markdown
        and "Sur marcó" in markdown
    )

    run(f"{report_command} --comments @draft_comments.parquet --no-comments")
    html = (tmp_path / "reports/report_007.html").read_text(encoding="utf-8")
    assert html.startswith("<!doctype html>") and "Sur marcó" not in html


def test_full_run_is_idempotent(run, tmp_path):
    first, second = (
        json.loads(run("run @inbox --sheets @sheets --notes @notes --warehouse @out"))
        for _ in range(2)
    )
    assert first == second and (
        first["events"],
        first["lineup_rows"],
        first["top_team"],
    ) == (3, 1, "Norte")
    assert sorted(path.name for path in (tmp_path / "out/reports").iterdir()) == [
        "report_007.html",
        "report_007.md",
    ]


def test_rerun_with_new_input_removes_stale_reports_and_overwrites_export(
    run, tmp_path
):
    (tmp_path / "008.json").write_text(
        json.dumps([{**make_event(team="A/B%é"), "id": "1", "match_id": "008"}])
    )
    for input_path in ("@inbox", "@008.json"):
        run(f"run {input_path} --sheets @sheets --notes @notes --warehouse @out")
        run("export @plain --warehouse @out")
    assert sorted(path.name for path in (tmp_path / "out/reports").iterdir()) == [
        "report_008.html",
        "report_008.md",
    ]
    for table in ("events", "team_metrics", "player_metrics", "intensity"):
        exported = pq.read_table(
            tmp_path / "plain" / table, columns=["match_id", "team"]
        )
        assert exported.to_pylist() == [{"match_id": "008", "team": "A/B%é"}]
    assert {
        json.loads(line)["scope"]
        for line in run("summary --warehouse @out").splitlines()
    } == {"latest_available"}
    with pytest.raises(SystemExit, match="is not an export"):
        run("export @out --warehouse @out")


def test_archive_commands(spark, run, tmp_path, odd_tables):
    archive_args = (
        f"{odd_tables.folder}/match_events.parquet --sheets @sheets --warehouse @out"
    )
    run(f"backfill {archive_args} --only teams")
    refreshed = map(
        json.loads, run(f"refresh {archive_args} --since 2026-03-01").splitlines()
    )
    assert {row["match_id"]: row["state"] for row in refreshed} == dict.fromkeys(
        odd_rows.FIXTURES, "replaced"
    )
    assert len(run("compact --only teams --warehouse @out").splitlines()) == 2
    run(f"query route_questions {odd_tables.folder} --save @routes")
    assert spark.read.parquet(str(tmp_path / "routes")).columns == [
        "question_id",
        "answer_type",
    ]


def test_invalid_input_exits_with_clear_error_message(run):
    with pytest.raises(SystemExit, match="touchline: No text index at"):
        run("search anything --index @nowhere")
