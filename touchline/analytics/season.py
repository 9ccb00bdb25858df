"""Results, form and player totals over all matches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.numbers import percentage, rounded_sum
from touchline.functions.sql import named_columns
from touchline.operators.ordering import with_row_number

POINTS_PER_WIN = 3
FORM_MATCHES = 5

_SCORE_AGGREGATES = {"goals": "sum(is_goal)", "xg": "sum(shot_xg)"}


def match_results(current: DataFrame, **measures: str) -> DataFrame:
    """Return one row per team for each match with exactly two teams, with ``side`` and ``rival`` structs.

    Both structs contain ``team`` and the ``measures``, which are aggregates over that team's current events.
    """
    team_struct = f"struct(team, {', '.join(measures)})"
    return (
        current.groupBy("match_id", "team")
        .agg(*named_columns(**measures))
        .groupBy("match_id")
        .agg(
            *named_columns(
                teams="count(*)", one=f"min({team_struct})", other=f"max({team_struct})"
            )
        )
        .filter("teams = 2")
        .selectExpr("match_id", "stack(2, one, other, other, one) AS (side, rival)")
    )


def standings(current: DataFrame) -> DataFrame:
    """Build a single league table over all matches, ranked by points, goal difference and goals scored.

    An own goal counts for the opponent of the team that conceded it.
    """
    records = (
        match_results(
            current,
            **_SCORE_AGGREGATES,
            own_goals="count_if(event_type = 'own goal against')",
        )
        .selectExpr(
            "side.team",
            "side.xg",
            "side.goals - side.own_goals + rival.own_goals AS scored",
            "rival.goals - rival.own_goals + side.own_goals AS conceded",
        )
        .groupBy("team")
        .agg(
            *named_columns(
                played="count(*)",
                won="count_if(scored > conceded)",
                drawn="count_if(scored = conceded)",
                lost="count_if(scored < conceded)",
                goals_for="sum(scored)",
                goals_against="sum(conceded)",
                xg_for=rounded_sum("xg"),
            )
        )
        .selectExpr("*", f"{POINTS_PER_WIN} * won + drawn AS points")
    )
    order_by = [
        "points DESC",
        "goals_for - goals_against DESC",
        "goals_for DESC",
        "team",
    ]
    return with_row_number(records, [], order_by, "place").selectExpr(
        "team",
        "place",
        "played",
        "won",
        "drawn",
        "lost",
        "goals_for",
        "goals_against",
        "points",
        "xg_for",
    )


def formation_results(current: DataFrame) -> DataFrame:
    """Aggregate results by pair of opposing starting formations; requires the ``formation`` column."""
    starting_formation = (
        "max_by(formation, IF(event_type = 'starting xi', message_id, NULL))"
    )
    return (
        match_results(current, **_SCORE_AGGREGATES, formation=starting_formation)
        .groupBy(
            *named_columns(
                formation="side.formation", rival_formation="rival.formation"
            )
        )
        .agg(
            *named_columns(
                sides="count(*)",
                won="count_if(side.goals > rival.goals)",
                drawn="count_if(side.goals = rival.goals)",
                xg_for=rounded_sum("side.xg"),
                xg_against=rounded_sum("rival.xg"),
            )
        )
    )


def rolling_form(scored: DataFrame, num_matches: int = FORM_MATCHES) -> DataFrame:
    """Compute each team's metrics over its last ``num_matches`` matches, as of every match; requires ``sent_at``."""
    match_stats = scored.groupBy("team", "match_id").agg(
        *named_columns(
            first_at="min(sent_at)",
            shots="sum(is_shot)",
            pressures="sum(is_pressure)",
            xg="sum(shot_xg)",
            passes="sum(is_pass)",
            completed="sum(is_successful_pass)",
        )
    )
    with_start_time = match_stats.selectExpr(
        "*", "min(first_at) OVER (PARTITION BY match_id) AS started_at"
    )
    numbered = with_row_number(
        with_start_time, ["team"], ["started_at", "match_id"], "own_no"
    )
    # Explode each match into the few windows that contain it, so no task needs a team's full history.
    windows = numbered.selectExpr(
        "*", f"explode(sequence(own_no, own_no + {num_matches - 1})) AS match_no"
    )
    form = windows.groupBy("team", "match_no").agg(
        *named_columns(
            match_id="max(IF(own_no = match_no, match_id, NULL))",
            started_at="max(started_at)",
            shots="sum(shots)",
            pressures="sum(pressures)",
            xg=rounded_sum("xg"),
            pass_success_rate=percentage("sum(completed)", "sum(passes)"),
        )
    )
    return form.filter("match_id IS NOT NULL").selectExpr(
        "team",
        "match_id",
        "match_no",
        "started_at",
        "shots",
        "pressures",
        "xg",
        "pass_success_rate",
    )


def player_totals(scored: DataFrame) -> DataFrame:
    """Aggregate player totals over all matches and positions, ranked within each team by total event value."""
    players = (
        scored.filter("player IS NOT NULL")
        .groupBy("team", "player")
        .agg(
            *named_columns(
                matches="count(DISTINCT match_id)",
                events="count(*)",
                offensive_events="sum(is_pass + is_carry + is_dribble + is_shot)",
                defensive_events="sum(is_pressure + is_ball_recovery + is_interception + is_clearance + is_duel)",
                xg_total=rounded_sum("shot_xg"),
                contribution=rounded_sum("event_value"),
            )
        )
    )
    return with_row_number(
        players, ["team"], ["contribution DESC", "player"], "team_rank"
    )
