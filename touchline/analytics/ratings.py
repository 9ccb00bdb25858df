"""Colley ratings: team ratings on a common scale, adjusted for strength of schedule.

Each team contributes one equation: (2 + played) * rating - sum of opponent ratings = 1 + (won - lost) / 2.
The system is symmetric positive definite. It is solved with the Chronopoulos and Gear (1989) variant of
the conjugate gradient method, which needs one join and one pair of sums per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.analytics.season import match_results
from touchline.errors import ConvergenceError
from touchline.functions.sql import named_columns
from touchline.sources.scratch import ScratchWorkspace, materialize

_SQUARED_ERROR_TOLERANCE = 1e-24
_RECORD_AGGREGATES = {
    "played": "count(*)",
    "won": "count_if(side.goals > rival.goals)",
    "lost": "count_if(side.goals < rival.goals)",
}


def colley_ratings(current: DataFrame, most_steps: int = 500) -> DataFrame:
    """Compute each team's record and rating; ratings average 0.5. Matches are pre-aggregated per team pair."""
    with ScratchWorkspace(current.sparkSession, "ratings") as workspace:
        pairs = match_results(current, goals="sum(is_goal)").groupBy(
            *named_columns(team="side.team", rival="rival.team")
        )
        matchups = workspace.store(pairs.agg(*named_columns(**_RECORD_AGGREGATES)))
        records = matchups.groupBy("team").agg(
            *named_columns(**{name: f"sum({name})" for name in _RECORD_AGGREGATES})
        )
        teams = records.select(
            "*",
            *named_columns(
                direction="0D", effect="0D", rating="0.5D", residual="(won - lost) / 2"
            ),
        )
        prev_error, alpha = float("inf"), 1.0
        for _ in range(most_steps):
            preconditioned = workspace.store(_with_trial_step(teams, matchups))
            error, curvature = preconditioned.selectExpr(
                "sum(residual * trial)", "sum(trial_effect * trial)"
            ).first()
            if error is None or error <= _SQUARED_ERROR_TOLERANCE:
                return materialize(
                    preconditioned.select("team", *_RECORD_AGGREGATES, "rating")
                )
            beta = error / prev_error
            prev_error, alpha = error, error / (curvature - beta * error / alpha)
            direction, matvec = (
                f"(trial + {beta}D * direction)",
                f"(trial_effect + {beta}D * effect)",
            )
            teams = preconditioned.selectExpr(
                "team",
                *_RECORD_AGGREGATES,
                f"{direction} AS direction",
                f"{matvec} AS effect",
                f"rating + {alpha}D * {direction} AS rating",
                f"residual - {alpha}D * {matvec} AS residual",
            )
    raise ConvergenceError(f"The ratings did not settle in {most_steps} steps.")


def _with_trial_step(teams: DataFrame, matchups: DataFrame) -> DataFrame:
    """Add the Jacobi-preconditioned residual (``trial``) and its product with the Colley matrix (``trial_effect``)."""
    preconditioned = teams.selectExpr("*", "residual / (2 + played) AS trial")
    opponents = matchups.join(
        preconditioned.selectExpr("team AS rival", "trial"), "rival"
    )
    opponent_sums = opponents.groupBy("team").agg(
        *named_columns(pull="sum(played * trial)")
    )
    return preconditioned.join(opponent_sums, "team").selectExpr(
        "* EXCEPT (pull)", "(2 + played) * trial - pull AS trial_effect"
    )
