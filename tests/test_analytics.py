"""Test iterative and approximate analytics against direct solutions and exact counts."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tests.support import (
    archive,
    make_event,
    create_df,
    name,
    records,
    make_shot,
    collect_sorted,
)
from touchline.analytics.passing import centrality
from touchline.analytics.ratings import colley_ratings
from touchline.analytics.sketches import distinct_estimates, monthly_sketches
from touchline.errors import ConvergenceError
from touchline.operators.events import get_latest_events, score_events
from touchline.operators.graphs import connected_components
from touchline.plans import analytics


@pytest.fixture(params=["tables", "odd_tables"])
def data(request):
    return request.getfixturevalue(request.param)


def reference_page_rank(passes):
    """Compute exact PageRank by solving the standard equations as a dense linear system."""
    players = sorted({player for edge in passes for player in edge})
    weights = np.zeros((len(players), len(players)))
    for passer, recipient in passes:
        weights[players.index(recipient), players.index(passer)] += 1
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(players)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            players,
            np.linalg.solve(coefficients, np.full(len(players), 0.15 / len(players))),
        )
    )


def test_centrality_matches_reference_page_rank(spark, data):
    graphs = data.records(
        "SELECT team, list([passer, recipient]) AS passes FROM completed_links GROUP BY team"
    )
    expected = {
        (graph["team"], player): rank
        for graph in graphs
        for player, rank in reference_page_rank(graph["passes"]).items()
    }
    actual = records(analytics.pass_network_centrality(spark, data.folder))
    assert {
        (row["team"], row["player"]): row["centrality"] for row in actual
    } == pytest.approx(expected, abs=1e-10)


def test_centrality_matches_reference_when_graph_exceeds_single_task_limit(
    spark, as_if_large
):
    graphs = {
        "Large": [
            (passer, recipient) for passer in "AB" for recipient in "BCDEFGHIJKLMNOP"
        ],
        "Small": ["AB"],
    }
    passes = [
        make_event("Pass", team, a, pass_={"recipient": name(b)})
        for team, edges in graphs.items()
        for a, b in edges
    ]
    actual = collect_sorted(
        centrality(score_events(archive(spark, passes))), "team", "player", "centrality"
    )
    expected = {
        (team, player): rank
        for team, edges in graphs.items()
        for player, rank in reference_page_rank(edges).items()
    }
    assert {(team, player): rank for team, player, rank in actual} == pytest.approx(
        expected, abs=1e-10
    )


def test_ratings_satisfy_colley_equations(spark, data):
    teams = {
        row["team"]: row
        for row in records(analytics.team_strength_ratings(spark, data.folder))
    }
    for schedule in data.records(
        "SELECT team, list(rival) AS rivals FROM match_results GROUP BY team"
    ):
        team = teams[schedule["team"]]
        opponent_rating_sum = sum(
            teams[rival]["rating"] for rival in schedule["rivals"]
        )
        lhs = (2 + team["played"]) * team["rating"] - opponent_rating_sum
        assert lhs == pytest.approx(1 + (team["won"] - team["lost"]) / 2, abs=1e-9)


def test_join_based_ratings_converge_on_chain_of_wins(spark, as_if_large):
    wins = [("A", "B"), ("B", "C"), ("C", "D")]
    events = [
        event
        for a, b in wins
        for event in (
            make_shot("Goal", team=a, match_id=a),
            make_event(team=b, match_id=a),
        )
    ]
    ratings = dict(
        collect_sorted(
            colley_ratings(get_latest_events(archive(spark, events))), "team", "rating"
        )
    )
    assert ratings == pytest.approx(
        {"A": 19 / 28, "B": 15 / 28, "C": 13 / 28, "D": 9 / 28}
    )
    with pytest.raises(ConvergenceError):
        colley_ratings(get_latest_events(archive(spark, events)), most_steps=1)


def test_long_chain_forms_single_connected_component(spark):
    edges = [*((node, node + 1) for node in range(40)), (100, 101), (200, 200)]
    labels = dict(
        collect_sorted(
            connected_components(create_df(spark, edges, "node bigint, other bigint"))
        )
    )
    assert (
        len({labels[node] for node in range(41)}) == 1
        and labels[100] == labels[101] != labels[0]
        and 200 not in labels
    )


def test_distinct_estimates_are_within_tolerance(spark, data):
    exact = data.records(
        """SELECT team, coalesce(month, 'all') AS month, count(*) AS messages,
                  count(DISTINCT (match_id, event_id)) AS distinct_events, count(DISTINCT player) AS distinct_players
           FROM (SELECT *, strftime(sent_at, '%Y-%m') AS month FROM timed_events) GROUP BY team, ROLLUP (month)"""
    )
    estimated_rows = records(analytics.approx_team_distincts(spark, data.folder))
    estimates = {(row["team"], row["month"]): row for row in estimated_rows}
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row["team"], row["month"]]
        assert estimate["messages"] == row["messages"]
        for column in ("distinct_events", "distinct_players"):
            assert abs(estimate[column] - row[column]) <= (
                max(0.05 * row[column], 2) if row[column] else 0
            )


def test_high_cardinality_estimate_ignores_row_order_and_duplicates(spark):
    def collect_estimates(ids_df):
        constant_exprs = [
            "'Norte' AS team",
            "'m1' AS match_id",
            "'' AS player",
            "timestamp_seconds(0) AS sent_at",
        ]
        sketches_df = monthly_sketches(
            ids_df.selectExpr("string(id) AS event_id", *constant_exprs)
        )
        return set(
            collect_sorted(
                distinct_estimates(sketches_df), "distinct_events", "distinct_players"
            )
        )

    ascending_df = spark.range(0, 30_000, 1, 1)
    descending_df = spark.range(29_999, -1, -1, 3)
    ((event_count, player_count),) = collect_estimates(
        ascending_df
    ) | collect_estimates(descending_df.union(ascending_df))
    assert event_count == pytest.approx(30_000, rel=0.05) and player_count == 1


def test_pass_length_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    exact = data.records(
        """SELECT team, list(pass_length ORDER BY pass_length) AS lengths FROM clean_events
           WHERE event_type = 'pass' AND pass_length IS NOT NULL GROUP BY team"""
    )
    estimates = {
        row["team"]: row
        for row in records(analytics.approx_pass_length_quantiles(spark, data.folder))
    }
    assert {team: row["passes"] for team, row in estimates.items()} == {
        r["team"]: len(r["lengths"]) for r in exact
    }
    for row in exact:
        lengths, rank_tolerance = row["lengths"], 0.01 * len(row["lengths"]) + 1
        for percentile in (25, 50, 75, 95):
            value = estimates[row["team"]][f"p{percentile}"]
            ranks = range(
                bisect_left(lengths, value) + 1, bisect_right(lengths, value) + 1
            )
            assert any(
                abs(rank - percentile / 100 * len(lengths)) <= rank_tolerance
                for rank in ranks
            )
