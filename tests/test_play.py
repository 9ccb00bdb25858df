"""Tests for match analytics and feed checks, using synthetic matches and hand-computed expected values."""

import math

import pytest

from tests.support import (
    archive,
    make_event,
    create_df,
    name,
    records,
    make_shot,
    make_starting_xi,
    collect_sorted,
)
from touchline.analytics import flow, passing, profiles, season
from touchline.analytics.chances import expected_points
from touchline.analytics.threat import expected_threat
from touchline.operators.events import (
    MOVE_END_COLUMNS,
    clean_events,
    get_latest_events,
    score_events,
)

OUT = {"outcome": name("Out")}


@pytest.fixture
def current(spark):
    return lambda *events, **extra_columns: get_latest_events(
        archive(spark, events), **extra_columns
    )


@pytest.fixture
def scored(spark):
    return lambda *events, **extra_columns: score_events(
        archive(spark, events), **extra_columns
    )


def at(seconds, kind="Pass", period=1, **fields):
    return make_event(
        kind, period=period, minute=seconds // 60, second=seconds % 60, **fields
    )


def test_standings_credit_own_goals_to_opponent_and_skip_three_team_matches(current):
    won_match = [
        make_event("Own Goal Against"),
        make_shot("Goal", 0.25, team="Sur"),
        make_shot("Goal", 0.5),
    ]
    drawn_match = [make_event(team=team, match_id="m2") for team in ("Este", "Oeste")]
    three_team_match = [
        make_shot("Goal", team=team, match_id="m3") for team in ("Norte", "Sur", " ")
    ]
    assert collect_sorted(
        season.standings(current(*won_match, *drawn_match, *three_team_match))
    ) == [
        ("Este", 2, 1, 0, 1, 0, 0, 0, 1, 0.0),
        ("Norte", 4, 1, 0, 0, 1, 1, 2, 0, 0.5),
        ("Oeste", 3, 1, 0, 1, 0, 0, 0, 1, 0.0),
        ("Sur", 1, 1, 1, 0, 0, 2, 1, 3, 0.25),
    ]


def test_formation_results_use_latest_starting_formation(current):
    lineups = [make_starting_xi("Norte", [], 442), make_starting_xi("Norte", [], 433)]
    events_df = current(
        *lineups,
        make_shot("Goal", 0.4),
        make_event(team="Sur"),
        formation="tactics.formation",
    )
    assert collect_sorted(season.formation_results(events_df)) == [
        (433, None, 1, 1, 0, 0.4, 0.0),
        (None, 433, 1, 0, 0, 0.0, 0.4),
    ]


def test_rolling_form_uses_five_match_window(scored):
    shots = [
        make_shot(xg=match_no / 10, match_id=f"m{match_no}") for match_no in range(1, 7)
    ]
    form = collect_sorted(
        season.rolling_form(scored(*shots, sent_at="sent_at")),
        "match_no",
        "shots",
        "xg",
    )
    assert form == [
        (1, 1, 0.1),
        (2, 2, 0.3),
        (3, 3, 0.6),
        (4, 4, 1.0),
        (5, 5, 1.5),
        (6, 5, 2.0),
    ]


def test_player_ranking_breaks_ties_by_name(scored):
    events = [
        make_shot(xg=0.1, player="Bea"),
        make_event(player="Bea", match_id="m2"),
        make_event("Ball Recovery"),
    ]
    assert collect_sorted(
        season.player_totals(scored(*events, make_event(player=None)))
    ) == [
        ("Norte", "Ana", 1, 1, 0, 1, 0.0, 0.1, 1),
        ("Norte", "Bea", 2, 2, 2, 0, 0.1, 0.1, 2),
    ]


def test_expected_points_handle_even_odds_clamped_xg_and_no_shots(current):
    even_odds = [
        make_shot(xg=0.5),
        make_shot(xg=0.5),
        make_shot(xg=0.5, team="Sur"),
        make_shot(xg=None, team="Sur"),
    ]
    out_of_range = [
        make_shot(xg=7.0, match_id="m2"),
        make_shot(xg=-1.0, team="Sur", match_id="m2"),
    ]
    no_shots = [make_event(team=team, match_id="m3") for team in ("Norte", "Sur")]
    assert collect_sorted(
        expected_points(
            current(*even_odds, *out_of_range, *no_shots, make_shot(match_id="alone"))
        )
    ) == [
        ("m1", "Norte", "Sur", 2, 0.5, 0.375, 0.125, 1.875),
        ("m1", "Sur", "Norte", 1, 0.125, 0.375, 0.5, 0.75),
        ("m2", "Norte", "Sur", 1, 1.0, 0.0, 0.0, 3.0),
        ("m2", "Sur", "Norte", 1, 0.0, 0.0, 1.0, 0.0),
        ("m3", "Norte", "Sur", 0, 0.0, 1.0, 0.0, 1.0),
        ("m3", "Sur", "Norte", 0, 0.0, 1.0, 0.0, 1.0),
    ]


def test_expected_points_aggregate_large_shot_counts_in_chunks(current):
    shots = [make_shot(xg=0.5, team=team) for team in ("Norte", "Sur") * 150]
    for row in records(expected_points(current(*shots), parts_at_once=6)):
        assert row["p_draw"] == pytest.approx(math.comb(300, 150) / 2**300)
        assert row["p_win"] == pytest.approx((1 - row["p_draw"]) / 2)


def test_possession_chain_follows_event_order_and_excludes_opponent_events(current):
    possession_fields = {"possession": 4, "possession_team": name("Norte")}
    events = [
        make_shot(
            xg=0.2,
            index=3,
            minute=1,
            second=9,
            location=[100.0, 40.0],
            **possession_fields,
        ),
        at(60, index=1, play_pattern=name("From Corner"), **possession_fields),
        at(65, "Carry", index=2, location=[110.0, 5.0], **possession_fields),
        at(99, "Pressure", team="Sur", index=4, **possession_fields),
    ]
    expected_chain = (
        "m1",
        4,
        "Norte",
        "From Corner",
        "shot",
        3,
        1,
        1,
        110.0,
        110.0,
        9,
        0.2,
    )
    assert collect_sorted(flow.possession_chains(current(*events))) == [expected_chain]


def test_xg_timeline_orders_added_time_before_next_period(current):
    events = [
        make_shot("Goal", 0.3, team="Sur", period=2, minute=45),
        make_shot("Goal", 0.1, period=1, minute=47),
    ]
    timeline = collect_sorted(
        flow.xg_timeline(current(*events)), "* EXCEPT (match_id, event_id)"
    )
    assert timeline == [
        (1, "Norte", 47, 1, 0, 0.1, 0.0),
        (2, "Sur", 45, 1, 1, 0.3, 0.1),
    ]


def test_pressure_regains_count_only_within_five_seconds(current):
    pressures = [
        at(start, "Pressure", location=[90.0, 1.0]) for start in (0, 100, 200, 300)
    ]
    recoveries = [
        at(5, "Interception"),
        at(106, "Ball Recovery"),
        at(201, "Interception", 2),
    ]
    regains_df = flow.pressure_regains(
        current(*pressures, *recoveries, at(301, "Interception", team="Sur"))
    )
    assert collect_sorted(
        regains_df, "team", "pressures", "regains", "regain_rate"
    ) == [("Norte", 4, 1, 0.25)]


def test_peak_window_excludes_300_second_boundary_and_breaks_ties_by_earliest_start(
    current,
):
    events = [at(0), at(300), at(1000), at(1299), at(2000), at(2299)]
    assert collect_sorted(
        flow.peak_windows(current(*events)), "start_clock", "events"
    ) == [(1000, 2)]


def test_zone_profile_splits_thirds_at_40_and_80(spark, scored):
    events_df = scored(
        *(
            make_event(location=[x, 1.0])
            for x in (39.9, 40.0, 79.9, 80.0, 80.0, 500.0, 120.0)
        ),
        make_event(),
    )
    counts = collect_sorted(
        profiles.zone_profile(events_df, create_df(spark, [], "catalog_entries")),
        "events",
        "share",
    )
    assert counts == [(1, 0.125), (1, 0.125), (2, 0.25), (4, 0.5)]


def test_event_type_profile_uses_first_case_insensitive_glossary_match(spark, scored):
    glossary_df = create_df(
        spark,
        [(2, "event_type", "pass", "later"), (1, "event_type", "PASS", "first")],
        "catalog_entries",
    )
    profile_df = profiles.event_type_profile(
        scored(
            make_event(), make_event(), make_event(match_id="m2"), make_event("Duel")
        ),
        glossary_df,
    )
    assert collect_sorted(profile_df) == [
        ("Norte", "duel", 1, 1, False, None),
        ("Norte", "pass", 3, 2, True, "first"),
    ]


def test_progression_counts_attempts_and_completions(scored):
    pass_fields = [{"end_location": [80.0, 1.0], **outcome} for outcome in ({}, OUT)]
    forward_passes = [
        make_event(location=[10.0, 1.0], obv_total_net=0.0125, pass_=fields)
        for fields in pass_fields
    ]
    progression_df = profiles.zone_progression(scored(*forward_passes, make_shot()))
    assert collect_sorted(
        progression_df, "from_zone != to_zone", "moves", "completed", "obv"
    ) == [(True, 2, 1, 0.025)]


def test_expected_threat_propagates_to_origin_of_completed_passes(scored):
    shots = [
        make_shot(outcome, location=[115.0, 45.0]) for outcome in ("Goal", "Saved")
    ]
    passes = [
        make_event(
            location=[-3.0, 5.0], pass_={"end_location": [110.0, 40.0], **outcome}
        )
        for outcome in ({}, OUT)
    ]
    grid_df = expected_threat(scored(*shots, *passes, **MOVE_END_COLUMNS))
    assert grid_df.count() == 96 and collect_sorted(grid_df.filter("threat > 0")) == [
        (0, 0, 2, 0, 0.25),
        (11, 4, 2, 1, 0.5),
    ]


def test_expected_assists_join_key_passes_only_within_same_match(current):
    shots = [
        make_shot("Goal", 0.3, " p", player="Bea"),
        make_shot("Saved", 0.2, "p", player="Bea"),
    ]
    events_df = current(
        make_event(id="p"),
        *shots,
        make_shot(key_pass="p", match_id="m2"),
        key_pass_id="trim(shot.key_pass_id)",
    )
    assert collect_sorted(passing.expected_assists(events_df)) == [
        ("Norte", "Ana", 2, 1, 1, 0.5)
    ]


def test_pass_network_counts_completions_in_reverse_direction(current):
    def make_pass(passer, recipient, x, **pass_fields):
        return make_event(
            player=passer,
            location=[x, 8.0],
            pass_={"recipient": name(recipient), **pass_fields},
        )

    events_df = current(
        make_pass("Ana", "Bea", 10.0),
        make_pass("Ana", "Bea", 30.0, **OUT),
        make_pass("Bea", "Ana", 50.0, **OUT),
    )
    edges = collect_sorted(passing.pass_network(events_df), "* EXCEPT (match_id, team)")
    assert edges == [
        ("Ana", "Bea", 2, 1, 0, 20.0, 8.0),
        ("Bea", "Ana", 1, 0, 1, 50.0, 8.0),
    ]
