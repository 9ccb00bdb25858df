"""Infer each player's position group from the locations and types of their events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.pitch import PITCH_LENGTH, clamp
from touchline.functions.sql import named_columns
from touchline.operators.enrichment import join_lookup
from touchline.operators.sizing import prepare_lookup_side
from touchline.sources.scratch import materialize

MIN_LOCATED_EVENTS = 20

_DEPTH = f"({clamp('x', 0, PITCH_LENGTH)}) / {PITCH_LENGTH}"

# Per-player features, each scaled to roughly 0 to 1.
POSITION_FEATURES = {
    "depth": f"avg({_DEPTH})",
    "roaming": f"stddev_pop({_DEPTH})",
    "keeping": "sqrt(avg(int(event_type = 'goal keeper')))",
    "shooting": "sqrt(avg(is_shot))",
    "defending": "sqrt(avg(is_clearance + is_interception))",
}
_MIN_VARIANCE = 1e-4


def infer_position_groups(
    scored_events: DataFrame, player_dimension: DataFrame
) -> DataFrame:
    """Return the recorded ``sheet_group`` and the ``predicted_group`` for each player with enough located events.

    Uses diagonal linear discriminant analysis. Its sufficient statistics are sums, so subtracting a team's
    sums from the totals gives a leave-one-team-out model with no label leakage and no per-team refit.
    """
    players = (
        scored_events.filter("player IS NOT NULL AND x IS NOT NULL")
        .groupBy("team", "player")
        .agg(*named_columns(events="count(*)", **POSITION_FEATURES))
        .filter(f"events >= {MIN_LOCATED_EVENTS}")
    )
    players = materialize(
        join_lookup(players, player_dimension, ["team", "player"], ["position_group"])
    )
    features = players.unpivot(
        ["team", "player", "position_group"], list(POSITION_FEATURES), "trait", "value"
    )

    distances = (
        features.drop("position_group")
        .join(prepare_lookup_side(_fit_leave_one_team_out(features)), ["team", "trait"])
        .groupBy("team", "player", "position_group")
        .agg(
            *named_columns(
                distance="sum(pow(value - mean, 2) / variance) - 2 * ln(max(n))"
            )
        )
    )
    predictions = distances.groupBy("team", "player").agg(
        *named_columns(
            predicted_group="min_by(position_group, struct(distance, position_group))"
        )
    )
    return players.join(predictions, ["team", "player"], "left").selectExpr(
        "team", "player", "events", "position_group AS sheet_group", "predicted_group"
    )


def _fit_leave_one_team_out(features: DataFrame) -> DataFrame:
    """Compute the count ``n``, ``mean`` and pooled ``variance`` per team, group and feature over all other teams."""
    aggregates = {
        "n": "count(*)",
        "total": "sum(value)",
        "squares": "sum(value * value)",
    }
    keys = ["team", "position_group", "trait"]
    labelled = features.filter("position_group IS NOT NULL")
    global_stats = labelled.groupBy("position_group", "trait").agg(
        *named_columns(**aggregates)
    )
    team_stats = labelled.groupBy(*keys).agg(
        *named_columns(**{f"own_{name}": expr for name, expr in aggregates.items()})
    )
    other_team_stats = (
        features.select("team", "trait")
        .distinct()
        .join(prepare_lookup_side(global_stats), "trait")
        .join(team_stats, keys, "left")
        .selectExpr(
            *keys,
            *(f"{name} - coalesce(own_{name}, 0) AS {name}" for name in aggregates),
        )
        .filter("n > 0")
    )
    window = "OVER (PARTITION BY team, trait)"
    pooled_variance = f"sum(squares - total * total / n) {window} / sum(n) {window} + {_MIN_VARIANCE}D"
    return other_team_stats.selectExpr(
        *keys, "n", "total / n AS mean", f"{pooled_variance} AS variance"
    )
