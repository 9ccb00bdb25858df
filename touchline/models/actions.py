"""Action-level models for expected goals, pass completion and on-ball value.

Each model takes decoded events, trains on matches that started before a cut-off and scores all matches.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.pitch import (
    PITCH_LENGTH,
    PITCH_WIDTH,
    clamp,
    goal_angle,
    goal_distance,
)
from touchline.models.fitting import with_estimate, with_probability
from touchline.operators.events import MOVE_END_COLUMNS, get_latest_events
from touchline.operators.sizing import prepare_lookup_side
from touchline.sources.scratch import materialize

TRAIN_BEFORE = datetime(2026, 3, 1, tzinfo=UTC)

_SHOT_FLAGS = ("first_time", "one_on_one", "open_goal")
_LENGTH = "hypot(to_x - x, to_y - y)"

# Longer shots either have almost no chance of scoring or have bad coordinates, so extra distance adds no signal.
_MAX_SHOT_DISTANCE = 36

SHOT_FEATURES = (
    f"least({goal_distance('x', 'y')}, {_MAX_SHOT_DISTANCE})",
    f"{goal_distance('x', 'y')} > {_MAX_SHOT_DISTANCE}",
    goal_angle("x", "y"),
    "lower(shot_body_part) = 'head'",
    "lower(shot_type) = 'penalty'",
    "lower(shot_type) = 'free kick'",
    *_SHOT_FLAGS,
)

PASS_FEATURES = (
    _LENGTH,
    f"sqrt({_LENGTH})",
    "x",
    "to_x",
    f"exp(-{goal_distance('to_x', 'to_y')} / 20)",
    "lower(pass_height) = 'high'",
    "lower(pass_height) = 'low'",
    "pass_type IS NOT NULL",
    "lower(pass_type) = 'corner'",
)


def _threat_features(x: str, y: str) -> list[str]:
    """Build smooth SQL features for the attacking threat of possession at a pitch location."""
    progress_features = [f"pow({x} / {PITCH_LENGTH}, {power})" for power in (1, 3, 6)]
    return [
        *progress_features,
        *(f"exp(-{goal_distance(x, y)} / {decay_scale})" for decay_scale in (8, 20)),
    ]


# A move's value is the change in threat from start to end. Moves that lose possession get separate coefficients.
VALUE_FEATURES = (
    "is_pass",
    "NOT kept",
    *(
        f"IF(kept, {threat}, 0)"
        for threat in _threat_features("x", "y") + _threat_features("to_x", "to_y")
    ),
    *(
        f"IF(kept, 0, {threat})"
        for threat in _threat_features("x", "y") + _threat_features("to_x", "to_y")
    ),
)


def _prepare_actions(
    latest_events: DataFrame, predicate: str, columns: list[str], train_before: datetime
) -> DataFrame:
    """Materialize events that have a location and match ``predicate``, clamped to the pitch and flagged ``is_train``."""
    limits = {
        "x": PITCH_LENGTH,
        "y": PITCH_WIDTH,
        "to_x": PITCH_LENGTH,
        "to_y": PITCH_WIDTH,
    }
    fields = [
        "message_id",
        *columns,
        *(f"{clamp(axis, 0, limit)} AS {axis}" for axis, limit in limits.items()),
    ]
    action_expr = f"IF(x + y IS NOT NULL AND {predicate}, struct({', '.join(fields)}), NULL) AS action"
    events = materialize(latest_events.selectExpr("match_id", "sent_at", action_expr))
    matches = events.groupBy("match_id").agg(
        (F.min("sent_at") < F.lit(train_before)).alias("is_train")
    )
    actions = events.filter("action IS NOT NULL").join(
        prepare_lookup_side(matches), "match_id"
    )
    return materialize(actions.select("action.*", "is_train"))


def score_shots(events: DataFrame, train_before: datetime = TRAIN_BEFORE) -> DataFrame:
    """Predict each shot's goal probability from features known when the shot is taken."""
    latest_events = get_latest_events(
        events, **MOVE_END_COLUMNS, **{flag: f"shot.{flag}" for flag in _SHOT_FLAGS}
    )
    columns = ["is_goal = 1 AS is_goal", "shot_body_part", "shot_type", *_SHOT_FLAGS]
    shots = _prepare_actions(latest_events, "is_shot = 1", columns, train_before)
    scored = with_probability(shots, "is_goal", SHOT_FEATURES, "p_goal")
    return scored.select("message_id", "is_train", "is_goal", "p_goal")


def score_passes(events: DataFrame, train_before: datetime = TRAIN_BEFORE) -> DataFrame:
    """Predict each pass's completion probability from its start and end locations, height and type."""
    columns = ["is_successful_pass = 1 AS completed", "pass_height", "pass_type"]
    predicate = "is_pass = 1 AND to_x + to_y IS NOT NULL"
    passes = _prepare_actions(
        get_latest_events(events, **MOVE_END_COLUMNS), predicate, columns, train_before
    )
    scored = with_probability(passes, "completed", PASS_FEATURES, "p_complete")
    return scored.select("message_id", "is_train", "completed", "p_complete")


def value_moves(events: DataFrame, train_before: datetime = TRAIN_BEFORE) -> DataFrame:
    """Estimate the on-ball value of each pass and carry, alongside the provider's value where available."""
    columns = [
        "obv_total_net AS obv",
        "is_pass",
        "is_carry + is_successful_pass = 1 AS kept",
    ]
    moves = _prepare_actions(
        get_latest_events(events, **MOVE_END_COLUMNS),
        "to_x + to_y IS NOT NULL",
        columns,
        train_before,
    )
    return with_estimate(moves, "obv", VALUE_FEATURES, "predicted").select(
        "message_id", "is_train", "obv", "predicted"
    )
