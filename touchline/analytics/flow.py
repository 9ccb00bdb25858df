"""Match flow metrics: possessions, xG timeline, pressing and peak activity. Each function takes current events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.numbers import round_half_up, rounded_sum
from touchline.functions.pitch import MATCH_CLOCK
from touchline.functions.sql import named_columns
from touchline.operators.ordering import (
    RunningAggregate,
    first_row_per_group,
    with_running_aggregates,
)

REGAIN_SECONDS = 5
PEAK_SECONDS = 300


def possession_chains(current: DataFrame) -> DataFrame:
    """Summarise each possession's start, progression and outcome, using only the possessing team's events."""
    sort_key = "struct(event_index IS NULL, event_index, message_id)"
    clock = "60L * minute + coalesce(second, 0)"
    return (
        current.filter("possession IS NOT NULL AND team = possession_team")
        .groupBy("match_id", "possession", "team")
        .agg(
            *named_columns(
                play_pattern=f"min_by(play_pattern, {sort_key})",
                last_type=f"max_by(event_type, {sort_key})",
                events="count(*)",
                passes="sum(is_pass)",
                shots="sum(is_shot)",
                start_x=f"min_by(x, IF(x IS NULL, NULL, {sort_key}))",
                max_x="max(x)",
                seconds=f"max({clock}) - min({clock})",
                xg=rounded_sum("shot_xg"),
            )
        )
    )


def xg_timeline(current: DataFrame) -> DataFrame:
    """Compute the running score and xG after each shot and own goal, relative to the event's team."""
    order_by = ["period", "minute", "second", "event_index", "message_id"]
    chances = current.filter("is_shot = 1 OR is_goal = 1").selectExpr(
        "match_id",
        "event_id",
        "team",
        *order_by,
        "is_goal",
        "coalesce(shot_xg, 0D) AS xg",
    )
    goals = RunningAggregate("sum", "is_goal")
    xg = RunningAggregate("sum", "xg")
    match_totals = with_running_aggregates(
        chances,
        ["match_id"],
        order_by,
        step=RunningAggregate("sum", "1"),
        all_goals=goals,
        all_xg=xg,
    )
    return with_running_aggregates(
        match_totals, ["match_id", "team"], ["step"], goals_for=goals, own_xg=xg
    ).selectExpr(
        "match_id",
        "int(step) AS step",
        "event_id",
        "team",
        "minute",
        "goals_for",
        "all_goals - goals_for AS goals_against",
        f"{round_half_up('own_xg')} AS xg_for",
        f"{round_half_up('all_xg - own_xg')} AS xg_against",
    )


def _aggregate_per_second(
    current: DataFrame, *extra_keys: str, **counts: str
) -> DataFrame:
    """Pre-aggregate events per second, so window partitions are bounded by period length, not event count."""
    return current.groupBy(
        "match_id", "team", "period", *named_columns(clock=MATCH_CLOCK), *extra_keys
    ).agg(*named_columns(**counts))


def _clock_range_window(start: str, end: str) -> str:
    return f"OVER (PARTITION BY match_id, team, period ORDER BY clock RANGE BETWEEN {start} AND {end})"


def pressure_regains(
    current: DataFrame, window_seconds: int = REGAIN_SECONDS
) -> DataFrame:
    """Count the pressures followed by a ball regain within ``window_seconds``, per team and zone."""
    per_second = _aggregate_per_second(
        current.filter("is_pressure + is_ball_recovery + is_interception > 0"),
        "location_zone",
        pressures="sum(is_pressure)",
        wins="sum(is_ball_recovery + is_interception)",
    )
    regains_in_window = (
        f"sum(wins) {_clock_range_window('CURRENT ROW', f'{window_seconds} FOLLOWING')}"
    )
    return (
        per_second.selectExpr(
            "*",
            f"period IS NOT NULL AND clock IS NOT NULL AND {regains_in_window} > 0 AS succeeds",
        )
        .filter("pressures > 0")
        .groupBy("team", *named_columns(zone="location_zone"))
        .agg(
            *named_columns(
                pressures="sum(pressures)", regains="sum(IF(succeeds, pressures, 0))"
            )
        )
        .selectExpr("*", "regains / pressures AS regain_rate")
    )


def peak_windows(current: DataFrame, window_seconds: int = PEAK_SECONDS) -> DataFrame:
    """Find each team's busiest window per match. Windows start at one of its events and never span periods."""
    counts = {
        "events": "count(*)",
        "passes": "sum(is_pass)",
        "shots": "sum(is_shot)",
        "pressures": "sum(is_pressure)",
    }
    per_second = _aggregate_per_second(
        current.filter("period IS NOT NULL AND second IS NOT NULL"), **counts
    )
    # Subtract two cumulative sums: each is O(1) per row, whereas a sliding frame is recomputed for every row.
    through_end = _clock_range_window(
        "UNBOUNDED PRECEDING", f"{window_seconds - 1} FOLLOWING"
    )
    before_start = _clock_range_window("UNBOUNDED PRECEDING", "1 PRECEDING")
    windows = per_second.selectExpr(
        "match_id",
        "team",
        "period",
        "clock AS start_clock",
        *(
            f"sum({name}) {through_end} - coalesce(sum({name}) {before_start}, 0) AS {name}"
            for name in counts
        ),
    )
    return first_row_per_group(
        windows, ["match_id", "team"], ["events DESC", "period", "start_clock"]
    )
