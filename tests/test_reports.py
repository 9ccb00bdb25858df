"""Markdown reports, HTML pages and model commentary. Model responses are stubbed."""

import html
import io
import json
import re
import urllib.request

import pytest
from pyspark.errors import PythonException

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
from touchline.errors import InputError
from touchline.operators.metrics import MetricTables
from touchline.plans.reports import generate_match_commentary, match_prompts
from touchline.reports.commentary import ChatModel, generate_commentary, draft_comments
from touchline.reports.html import with_html_pages
from touchline.reports.markdown import (
    NO_COMMENT_NOTE,
    NO_DATA,
    NO_METRICS_NOTICE,
    render_reports,
    build_match_facts,
)


@pytest.fixture(scope="module")
def metrics(spark):
    full_match_events = [
        make_starting_xi("Norte", ["Ana"]),
        make_event(),
        make_shot("Goal", 0.26, team="Sur", player="Cris", minute=7),
    ]
    return MetricTables.of(
        archive(
            spark,
            [
                *full_match_events,
                make_event(player=None, match_id="bare"),
                make_event(match_id="mute"),
            ],
        )
    )


@pytest.fixture(scope="module")
def reports(spark, metrics):
    contexts_df = create_df(
        spark,
        [("m1", 1, "Norte", "Presiona.")],
        "match_id string, place int, title string, text string",
    )
    comments_df = create_df(
        spark,
        [("m1", 7, "Gran partido.")],
        "match_id string, comment_id bigint, comment string",
    )
    reports_df = render_reports(
        build_match_facts(metrics, comments_df),
        contexts_df,
        create_df(spark, [("m9",)], "match_id string"),
    )
    return {row["match_id"]: row["markdown"] for row in records(reports_df)}


def parse_sections(markdown):
    parts = re.split(r"\n\n## (\d)\. .*\n\n", markdown.partition("\n\n---")[0])
    return dict(zip(map(int, parts[1::2]), parts[2::2]))


def test_full_report_renders_all_sections(reports):
    sections = parse_sections(reports["m1"])
    assert list(sections) == list(range(1, 10)) and reports["m1"].endswith(
        "\n\n---\n\nGran partido."
    )
    assert (
        "**3 eventos**" in sections[1]
        and "xG=0.26" in sections[1]
        and sections[1].count("\n- ") == 8
    )
    assert sections[2].splitlines() == [
        "- **Norte**: 2 eventos, 1 pases, 100% acierto, 0 tiros, 0 goles, "
        "xG=0.0, 0 recuperaciones, 0 presiones, OBV=0.0.",
        "- **Sur**: 1 eventos, 0 pases, 0% acierto, 1 tiros, 1 goles, "
        "xG=0.26, 0 recuperaciones, 0 presiones, OBV=0.0.",
    ]
    assert (sections[5], sections[6]) == (
        "- Norte: Ana - Wing #1",
        "- Nota 1, Norte: Presiona.",
    )


def test_empty_sections_show_placeholder_and_missing_lineups_are_omitted(reports):
    sections = parse_sections(reports["bare"])
    assert 5 not in sections and sections[3] == sections[6] == NO_DATA
    assert "None" not in reports["bare"] and reports["bare"].endswith(NO_COMMENT_NOTE)


def test_unknown_match_renders_only_a_notice(reports):
    assert reports["m9"] == f"# Informe del partido m9\n\n{NO_METRICS_NOTICE}"


def test_html_pages_escape_content_exactly_once(spark):
    body = "<script>&amp; \"a\" 'ñ'\r\n**b**<br>\n"
    row = with_html_pages(
        create_df(spark, [(body, KICK_OFF)], "body string, at timestamp"), "body", "at"
    ).first()
    assert (
        html.unescape(row.html_body.replace("<br>\n", "\n")) == body
        and "<script>" not in row.page
    )
    assert (
        row.page.startswith("<!doctype html>")
        and f"<div>{row.html_body}</div>" in row.page
    )
    assert "Generado en 2026-01-10T18:00:00Z" in row.page


def test_commentary_uses_only_valid_model_responses(spark, metrics):
    def fake_model(instructions, prompt):
        responses = {"m1": "Sur marcó 1 gol. " * 30, "bare": "Bien."}
        return responses.get(json.loads(prompt.splitlines()[1])["match_id"])

    contexts_df = create_df(
        spark,
        [{"match_id": "m1", "candidate_id": 1, "text": "Presiona."}],
        "context_candidates",
    )
    rows = {
        row["match_id"]: row
        for row in records(generate_commentary(metrics, contexts_df, fake_model))
    }
    assert {
        match_id: (row["origin"], row["model_verdict"])
        for match_id, row in rows.items()
    } == {
        "m1": ("model", "accepted"),
        "bare": ("template", "too_short"),
        "mute": ("template", "no_answer"),
    }
    assert (
        rows["m1"]["prompt"].endswith("[1] documento (desconocido)\nPresiona.")
        and "Norte" in rows["mute"]["body"]
    )


def test_commentary_falls_back_to_template_without_model(spark, odd_tables):
    rows = records(generate_match_commentary(spark, odd_tables.folder))
    match_totals = odd_tables.records(
        "SELECT * FROM match_totals WHERE scope = 'match'"
    )
    bodies = {row["match_id"]: row["body"] for row in rows}
    assert {(row["origin"], row["model_verdict"]) for row in rows} == {
        ("template", "no_model")
    }
    assert len(rows) == len(match_totals) and all(
        f" {totals['events']} eventos" in bodies[totals["match_id"]]
        for totals in match_totals
    )


def test_chat_model_sends_both_messages_and_retries_on_timeout(monkeypatch):
    sent_prompts = []

    def fake_urlopen(request, timeout):
        messages = json.loads(request.data)["messages"]
        sent_prompts.append(messages[1]["content"])
        if messages[1]["content"] == "too late":
            raise TimeoutError
        response = {
            "choices": [
                {
                    "message": {
                        "content": "+".join(message["content"] for message in messages)
                    }
                }
            ]
        }
        return io.StringIO(json.dumps(response))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    model = ChatModel(
        "http://model.invalid/v1/chat/completions", "small", pause_seconds=0
    )
    assert (model("rules", "match"), model("rules", "too late")) == (
        "rules+match",
        None,
    )
    assert sent_prompts == ["match", *["too late"] * model.attempts]


def test_job_fails_when_model_never_responds(spark, metrics):
    with pytest.raises(InputError, match="answered none of 3 prompts"):
        generate_commentary(
            metrics,
            create_df(spark, [], "context_candidates"),
            lambda instructions, prompt: None,
        )


def test_model_outage_fails_task_instead_of_skipping_matches(spark):
    responses = iter(["Bien.", *[None] * 5, "Bien.", "Bien."])
    match_metrics = MetricTables.of(
        archive(spark, [make_event(match_id=f"m{i}") for i in range(8)])
    )
    with pytest.raises(PythonException, match="answered none of 5 prompts in a row"):
        draft_comments(
            match_metrics,
            create_df(spark, [], "context_candidates"),
            lambda *args: next(responses),
            open_calls=1,
        )
