"""Tests for event parsing, cleaning and metrics, using hand-computed expected values."""

import json
import random
from datetime import timedelta

import pytest

from tests.support import (
    KICK_OFF,
    archive,
    make_event,
    create_df,
    name,
    records,
    make_shot,
    make_starting_xi,
    collect_sorted,
)
from touchline.operators.drift import detect_schema_drift
from touchline.operators.enrichment import DimensionTables, enrich
from touchline.operators.events import clean_events, rejected_events, score_events
from touchline.operators.match_files import audit_files
from touchline.operators.metrics import (
    GRAINS,
    INTERVALS,
    PLAYERS,
    TEAMS,
    aggregate_metrics,
    aggregate_by_grain,
)
from touchline.operators.shaping import column_types
from touchline.plans.inputs import archive as read_archive
from touchline.plans.streams import stream_feed_rate
from touchline.schemas import ENRICHED_EVENTS_SCHEMA


def generate_corrupt_json(value):
    """Serialize ``value`` to JSON and return every prefix plus a few thousand random mutations."""
    serialized = json.dumps(value)
    rng = random.Random(3)
    variants = [serialized[:length] for length in range(len(serialized) + 1)]
    for _ in range(4000):
        offset = rng.randrange(len(serialized))
        variants.append(
            serialized[:offset]
            + rng.choice([*'{}[]",:\\\t x0', ""])
            + serialized[offset + rng.randrange(3) :]
        )
    return variants


def try_parse_json(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


NESTED_EVENT = make_starting_xi(
    'Peña "N"', ["Ana", None], id="e1", location=[1.5e1, -2], shot={"open_goal": True}
)


def test_corrupt_file_is_valid_exactly_when_python_parses_only_objects(spark):
    def is_valid(body):
        events = (
            try_parse_json(body)
            if body.lstrip().startswith("[")
            else [try_parse_json(body)] * bool(body.strip())
        )
        return events is not None and all(isinstance(event, dict) for event in events)

    bodies = {
        f"{i}.json": body
        for i, body in enumerate(
            generate_corrupt_json([NESTED_EVENT, {}])
            + generate_corrupt_json(NESTED_EVENT)
        )
    }
    valid_by_path = dict(
        collect_sorted(
            audit_files(create_df(spark, bodies.items(), "match_files")),
            "file_path",
            "valid",
        )
    )
    assert [
        body for path, body in bodies.items() if valid_by_path[path] != is_valid(body)
    ] == []


def test_every_message_is_either_clean_or_rejected_with_all_reasons(spark):
    incomplete_event = make_event(None, None, id=None, minute=None)
    events_df = archive(
        spark,
        [
            make_event(minute=130),
            make_event(team=" "),
            make_event(minute=131),
            incomplete_event,
        ],
    )
    assert collect_sorted(clean_events(events_df), "message_id", "team") == [
        (1, "Norte"),
        (2, ""),
    ]
    assert collect_sorted(rejected_events(events_df), "reasons") == [
        ("bad_minute",),
        ("no_id,no_team,no_type,no_minute",),
    ]


def test_enriched_events_match_event_store_schema(spark):
    enriched_df = enrich(score_events(archive(spark, [])), DimensionTables.of(spark))
    assert enriched_df.dtypes == list(column_types(ENRICHED_EVENTS_SCHEMA).items())


@pytest.fixture(scope="module")
def small_match(spark):
    """Return scored events: Norte completes two of three passes and has a shot saved; Sur recovers the ball, fouls and scores."""
    return score_events(
        archive(
            spark,
            [
                make_starting_xi("Norte", ["Ana", "Bea"], minute=0),
                make_event(
                    location=[30.0, 1.0],
                    pass_={"end_location": [80.0, 1.0]},
                    obv_total_net=0.0125,
                ),
                make_event(location=[50.0, 1.0], pass_={"shot_assist": True}, minute=4),
                make_event(
                    location=[80.0, 1.0],
                    pass_={"outcome": name("Out")},
                    minute=5,
                    position=name("Wing"),
                ),
                make_shot(
                    "Saved", 0.25, player="Bea", location=[100.5, 40.0], minute=9
                ),
                make_event("Ball Recovery", "Sur", "Cris", minute=44),
                make_event("Foul Committed", "Sur", "Cris", minute=45),
                make_shot(
                    " GOAL ",
                    0.4,
                    team="Sur",
                    player="Cris",
                    obv_total_net=0.6,
                    minute=49,
                ),
            ],
        )
    )


def test_team_metrics_for_small_match(small_match):
    teams_df = aggregate_metrics(small_match, TEAMS)
    count_columns = [
        "total_events",
        "passes",
        "goals",
        "final_third_events",
        "attacking_third_entries",
    ]
    assert collect_sorted(teams_df, "team", *count_columns) == [
        ("Norte", 5, 3, 0, 2, 1),
        ("Sur", 3, 0, 1, 0, 0),
    ]
    float_columns = [
        "pass_success_rate",
        "avg_event_x",
        "xg_total",
        "obv_total_net",
        "event_value_total",
    ]
    assert collect_sorted(teams_df, "team", *float_columns) == [
        ("Norte", 66.67, 65.13, 0.25, 0.013, 0.263),
        ("Sur", 0.0, None, 0.4, 0.6, 0.65),
    ]


def test_player_and_interval_metrics_for_small_match(small_match):
    players = collect_sorted(
        aggregate_metrics(small_match, PLAYERS),
        "player",
        "position",
        "participation_total",
        "shot_assists",
    )
    assert players == [
        ("Ana", "Wing", 1, 0),
        ("Ana", None, 2, 1),
        ("Bea", None, 1, 0),
        ("Cris", None, 3, 0),
    ]
    intervals = collect_sorted(
        aggregate_metrics(small_match, INTERVALS),
        "minute_interval_start",
        "events_in_interval",
    )
    assert intervals == [(0, 3), (5, 2), (40, 1), (45, 2)]


def test_scan_uses_predicate_pushdown_and_nested_schema_pruning(spark, tables, capsys):
    aggregate_metrics(score_events(read_archive(spark, tables.folder)), TEAMS).select(
        "xg_total"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "IsNotNull(team.name)" in plan and "LessThanOrEqual(minute,130)" in plan
    assert "shot:struct<xg:double>" in plan and "pass:struct" not in plan


def test_single_pass_aggregation_matches_per_grain_aggregation(
    small_match, as_if_large
):
    metrics_by_grain = aggregate_by_grain(small_match, GRAINS)
    assert all(
        collect_sorted(metrics_by_grain[grain.name])
        == collect_sorted(aggregate_metrics(small_match, grain))
        for grain in GRAINS
    )


def as_messages(payloads):
    return [
        (i, KICK_OFF + timedelta(seconds=i), "m1", payload)
        for i, payload in enumerate(payloads)
    ]


def test_schema_drift_reports_status_for_every_path_and_type(spark):
    payloads = [
        '{"id": "a", "id": 7, "minute": 7.0, "location": [1, 2.5, 3, null]}',
        r'{"i\u0064": 1'
        + "0" * 40
        + ', "tactics": {"lineup": [{"Age": [true]}]}, "shot.xg": "x"}',
        *("[1]", '{"id": NaN}', '{"id": 1} 2', "{}", "", None),
    ]
    drift_df = detect_schema_drift(
        create_df(spark, as_messages(payloads), "topic_messages")
    )
    assert collect_sorted(
        drift_df,
        "* EXCEPT (first_seen, last_seen)",
        "second(first_seen)",
        "second(last_seen)",
    ) == [
        ("id", "integer", "ok", 2, 2, 0, 1),
        ("location", "array", "ok", 1, 1, 0, 0),
        ("location[]", "integer", "ok", 2, 1, 0, 0),
        ("location[]", "null", "ok", 1, 1, 0, 0),
        ("location[]", "number", "ok", 1, 1, 0, 0),
        ("minute", "number", "mistyped", 1, 1, 0, 0),
        ("shot.xg", "string", "mistyped", 1, 1, 1, 1),
        ("tactics", "object", "ok", 1, 1, 1, 1),
        ("tactics.lineup", "array", "ok", 1, 1, 1, 1),
        ("tactics.lineup[]", "object", "ok", 1, 1, 1, 1),
        ("tactics.lineup[].Age", "array", "unknown", 1, 1, 1, 1),
        ("tactics.lineup[].Age[]", "boolean", "unknown", 1, 1, 1, 1),
    ]
