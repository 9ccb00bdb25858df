"""JSON payloads of match summaries and answers."""

import json
from dataclasses import replace

import pytest

from tests.support import (
    KICK_OFF,
    archive,
    make_event,
    create_df,
    records,
    make_shot,
    make_starting_xi,
    collect_sorted,
)
from touchline.operators.metrics import TEAMS, MetricTables
from touchline.operators.overview import build_overview
from touchline.operators.questions import build_answers
from touchline.operators.summary import LEADERS, summarize, build_compact_summary


@pytest.fixture(scope="module")
def metrics(spark):
    passes = [make_event(player=f"P{i:02}", minute=5 * i) for i in range(12)]
    other_events = [
        make_shot("Goal", 0.5, team="Sur"),
        make_starting_xi("Sur", ["Ana"]),
        make_shot(xg=0.9, team="Este", match_id="m2"),
    ]
    return MetricTables.of(archive(spark, passes + other_events))


def test_summary_contains_totals_leaders_and_all_lists(metrics):
    m1_summary, m2_summary = (
        json.loads(row["summary"])
        for row in records(summarize(metrics).orderBy("match_id"))
    )
    assert m1_summary["totals"]["events"] == 14 and {
        entry["answer_type"] for entry in m1_summary["leaders"]
    } == set(LEADERS)
    assert [entry["team"] for entry in m1_summary["teams"]] == ["Norte", "Sur"]
    assert set(m1_summary["teams"][0]) > set(TEAMS.measures)
    assert [entry["rank"] for entry in m1_summary["top_players"]] == list(
        range(1, 11)
    ) and len(m1_summary["top_intervals"]) == 10
    assert [entry["player"] for entry in m1_summary["lineups"]] == [
        "Ana"
    ] and m2_summary["lineups"] == []


def test_compact_summary_truncates_lists_and_omits_lineups(metrics):
    payload = json.loads(
        build_compact_summary(metrics).filter("match_id = 'm1'").first().payload
    )
    lengths = {
        name: len(value) for name, value in payload.items() if isinstance(value, list)
    }
    assert (
        lengths == {"leaders": 8, "teams": 2, "players": 6, "intervals": 5}
        and payload["totals"]["goals"] == 1
    )


def test_answers_include_supporting_details(spark, metrics):
    questions = [
        ("m1", "xG?"),
        (None, "xG?"),
        ("m1", "tiros"),
        ("m1", "lineup"),
        ("m1", "resumen"),
        ("m9", "xG?"),
    ]
    questions_df = create_df(
        spark,
        [(i, KICK_OFF, *question) for i, question in enumerate(questions)],
        "match_questions",
    )
    *answers, unknown_match_answer = (
        row["answer"]
        for row in records(build_answers(questions_df, metrics).orderBy("question_id"))
    )
    match_xg, overall_xg, shots, lineups, summary = map(json.loads, answers)
    assert (
        match_xg["record"]["team"],
        match_xg["record"]["goals"],
        match_xg["totals"]["xg_total"],
    ) == ("Sur", 1, 0.5)
    assert (overall_xg["record"]["match_id"], overall_xg["totals"]["xg_total"]) == (
        "m2",
        1.4,
    )
    assert (shots["value"], shots["xg_total"]) == (1, 0.5)
    assert [entry["player"] for entry in lineups["lineups"]] == ["Ana"]
    assert len(summary["leaders"]) == 8 and summary["totals"]["events"] == 14
    assert unknown_match_answer is None


def test_empty_team_metrics_do_not_drop_other_leaders(spark, metrics):
    partial_metrics = replace(metrics, teams=metrics.teams.limit(0))
    columns = (
        "match_id",
        "status",
        "events",
        "top_team_by_xg",
        "top_player_by_xg",
        "busiest_team",
    )
    summaries = collect_sorted(summarize(partial_metrics), *columns)
    assert summaries == [
        ("m1", "ok", 0, None, "Ana", "Sur"),
        ("m2", "ok", 0, None, "Ana", "Este"),
    ]
    questions_df = create_df(
        spark, [(1, KICK_OFF, "m1", "¿Quién intervino más?")], "match_questions"
    )
    assert collect_sorted(
        build_answers(questions_df, partial_metrics), "player", "value"
    ) == [("Ana", 1.0)]
    sections = {
        section
        for (section,) in collect_sorted(build_overview(partial_metrics), "section")
    }
    assert {"players", "intervals", "lineups", "top_player_by_xg"} < sections and not {
        "teams",
        "goals",
    } & sections


def test_overview_ranks_per_match_rows_across_matches(metrics):
    rows = {
        (row["section"], row["place"]): row for row in records(build_overview(metrics))
    }
    teams = [rows["teams", rank] for rank in (1, 2, 3)]
    ranking = [(row["match_id"], row["team"], row["value"]) for row in teams]
    assert ranking == [("m1", "Norte", 12), ("m1", "Sur", 2), ("m2", "Este", 1)]
    assert (rows["top_team_by_xg", 1]["match_id"], rows["xg_total", 1]["value"]) == (
        "m2",
        1.4,
    )
    assert (
        ("players", 10) in rows
        and ("players", 11) not in rows
        and rows["lineups", 1]["value"] == 1
    )
    assert set(json.loads(teams[0]["record"])) >= set(TEAMS.measures) - {"avg_event_x"}
    assert json.loads(rows["events", 1]["record"])["scope"] == "latest_available"
