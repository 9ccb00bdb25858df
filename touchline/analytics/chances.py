"""Expected points: match outcome probabilities computed from both teams' shots.

A team's goal count is a sum of independent Bernoulli trials, so its distribution is a convolution. It is
computed by tree aggregation with bounded fan-in, and tail probabilities that underflow a double are dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.analytics.season import POINTS_PER_WIN, match_results
from touchline.functions.pitch import clamp
from touchline.functions.sql import named_columns
from touchline.sources.scratch import materialize

# ``shares`` holds the probabilities of consecutive goal counts, starting at ``fewest``.
_GOAL_DISTRIBUTION_TYPE = "struct<fewest: bigint, shares: array<double>>"
_ZERO_GOALS_DISTRIBUTION = "named_struct('fewest', 0L, 'shares', array(1D))"


def expected_points(current: DataFrame, parts_at_once: int = 64) -> DataFrame:
    """Compute exact win, draw and loss probabilities and expected points per match and team.

    Only matches with exactly two teams are included. Each shot with an xG value is treated as an
    independent trial with that scoring probability, clamped to [0, 1].
    """
    goal_probability = (
        f"IF(is_shot = 1 AND shot_xg IS NOT NULL, {clamp('shot_xg', 0, 1)}, NULL)"
    )
    # Other events only show that a team played, so they are deduplicated to one row per match and team.
    shot_id = "IF(chance IS NULL, NULL, event_id)"
    events = materialize(
        current.select(
            "match_id", "team", *named_columns(chance=goal_probability, shot=shot_id)
        ).distinct()
    )
    results = match_results(events, chances="count(chance)")
    match_teams = materialize(
        results.selectExpr(
            "match_id", "side.team", "rival.team AS rival", "side.chances"
        )
    )
    distributions = materialize(
        _compute_goal_distributions(
            events.where("chance IS NOT NULL"), match_teams, parts_at_once
        )
    )
    team_dist, opponent_dist = (
        F.expr(f"coalesce({name}, {_ZERO_GOALS_DISTRIBUTION})")
        for name in ("goals", "rival_goals")
    )
    outcomes_udf = F.pandas_udf(
        _compute_outcome_probabilities, "p_win double, p_draw double, p_loss double"
    )
    return (
        match_teams.join(distributions, ["match_id", "team"], "left")
        .join(
            distributions.selectExpr(
                "match_id", "team AS rival", "goals AS rival_goals"
            ),
            ["match_id", "rival"],
            "left",
        )
        .select(
            *match_teams.columns, outcomes_udf(team_dist, opponent_dist).alias("odds")
        )
        .selectExpr(
            *match_teams.columns,
            "odds.*",
            f"{POINTS_PER_WIN} * odds.p_win + odds.p_draw AS expected_points",
        )
    )


def _compute_goal_distributions(
    shots: DataFrame, match_teams: DataFrame, fan_in: int
) -> DataFrame:
    shot_distribution = (
        "named_struct('fewest', 0L, 'shares', array(1 - chance, chance))"
    )
    parts = shots.join(match_teams, ["match_id", "team"]).select(
        "match_id",
        "team",
        *named_columns(part="pmod(xxhash64(shot), chances)", goals=shot_distribution),
    )
    convolve_udf = F.pandas_udf(
        lambda groups: pd.DataFrame(
            map(_convolve_distributions, groups), columns=["fewest", "shares"]
        ),
        _GOAL_DISTRIBUTION_TYPE,
    )
    max_parts = match_teams.selectExpr("greatest(max(chances), 2)").first()[0]
    while max_parts > 1:
        groups = parts.groupBy(
            "match_id", "team", *named_columns(part=f"part DIV {fan_in}")
        )
        parts = groups.agg(
            convolve_udf(F.sort_array(F.collect_list("goals"))).alias("goals")
        )
        max_parts = -(-max_parts // fan_in)
    return parts.drop("part")


def _convolve_distributions(parts: Iterable[Mapping]) -> tuple[int, np.ndarray]:
    min_goals, pmf = 0, np.ones(1)
    for part in parts:
        pmf = np.convolve(pmf, part["shares"])
        first, last = np.flatnonzero(pmf)[[0, -1]]
        min_goals = min_goals + part["fewest"] + first
        pmf = pmf[first : last + 1]
    return min_goals, pmf


def _compute_outcome_probabilities(
    own: pd.DataFrame, other: pd.DataFrame
) -> pd.DataFrame:
    def compute_win_draw(team, opponent) -> tuple[float, float]:
        goal_diff_pmf = np.convolve(team.shares, opponent.shares[::-1])
        goal_diff = (
            team.fewest
            - (opponent.fewest + len(opponent.shares) - 1)
            + np.arange(len(goal_diff_pmf))
        )
        return goal_diff_pmf[goal_diff > 0].sum(), goal_diff_pmf[goal_diff == 0].sum()

    pairs = zip(own.itertuples(), other.itertuples())
    probabilities = [
        (*compute_win_draw(team, opponent), compute_win_draw(opponent, team)[0])
        for team, opponent in pairs
    ]
    return pd.DataFrame(probabilities, columns=["p_win", "p_draw", "p_loss"])
