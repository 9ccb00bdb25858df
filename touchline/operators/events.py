"""Validate, flatten and score decoded events. Only ``get_latest_events`` requires a batch DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.pitch import FINAL_THIRD_START, zone
from touchline.operators.ordering import first_row_per_group

# Conditions that a valid event must meet, keyed by rejection reason.
VALIDATION_RULES = {
    "no_id": "id IS NOT NULL",
    "no_match": "match_id IS NOT NULL",
    "no_team": "team.name IS NOT NULL",
    "no_type": "type.name IS NOT NULL",
    "no_minute": "minute IS NOT NULL",
    "bad_minute": "minute >= 0 AND minute <= 130",
}
IS_CLEAN = " AND ".join(VALIDATION_RULES.values())
IS_STARTING_XI = "lower(trim(type.name)) = 'starting xi'"

# The deduplication key for events, and the sort order that puts the latest version first.
EVENT_KEY = ["match_id", "event_id"]
NEWEST_FIRST = ["sent_at DESC", "message_id DESC"]

_END_LOCATION = "coalesce(pass.end_location, carry.end_location, shot.end_location)"


def _name_sql(field: str) -> str:
    return f"trim({field}.name)"


def _lowercase_name_sql(field: str) -> str:
    """Build SQL for the field's trimmed, lowercased name, so that rules match it case-insensitively."""
    return f"lower({_name_sql(field)})"


# Maps each analysis column to its SQL expression over a decoded event.
FLAT_COLUMNS = {
    "message_id": "message_id",
    "event_id": "trim(id)",
    "match_id": "trim(match_id)",
    "event_index": "index",
    "period": "period",
    "timestamp": "timestamp",
    "minute": "minute",
    "second": "second",
    "event_type": _lowercase_name_sql("type"),
    "event_type_raw": _name_sql("type"),
    "possession": "possession",
    "possession_team_id": "possession_team.id",
    "possession_team": _name_sql("possession_team"),
    "play_pattern": _name_sql("play_pattern"),
    "team_id": "team.id",
    "team": _name_sql("team"),
    "player_id": "player.id",
    "player": _name_sql("player"),
    "position_id": "position.id",
    "position": _name_sql("position"),
    "x": "get(location, 0)",
    "y": "get(location, 1)",
    "end_x": f"get({_END_LOCATION}, 0)",
    "end_y": f"get({_END_LOCATION}, 1)",
    "location_zone": zone("get(location, 0)"),
    "duration": "duration",
    "pass_outcome": _lowercase_name_sql("pass.outcome"),
    "pass_height": _name_sql("pass.height"),
    "pass_type": _name_sql("pass.type"),
    "pass_recipient": _name_sql("pass.recipient"),
    "pass_length": "pass.length",
    "pass_angle": "pass.angle",
    "pass_shot_assist": "coalesce(pass.shot_assist, false)",
    "pass_goal_assist": "coalesce(pass.goal_assist, false)",
    "shot_xg": "shot.xg",
    "shot_outcome": _lowercase_name_sql("shot.outcome"),
    "shot_body_part": _name_sql("shot.body_part"),
    "shot_type": _name_sql("shot.type"),
    "dribble_outcome": _lowercase_name_sql("dribble.outcome"),
    "duel_type": _name_sql("duel.type"),
    "duel_outcome": _name_sql("duel.outcome"),
    "foul_card": _name_sql("foul_committed.card"),
    "interception_outcome": _name_sql("interception.outcome"),
    "ball_receipt_outcome": _name_sql("ball_receipt.outcome"),
    "keeper_type": _name_sql("goalkeeper.type"),
    "keeper_outcome": _name_sql("goalkeeper.outcome"),
    "obv_total_net": "obv_total_net",
}

# Extra columns for ball movement analysis: the end location of a pass or carry.
_MOVE_END_LOCATION = f"CASE {_lowercase_name_sql('type')} WHEN 'pass' THEN pass.end_location WHEN 'carry' THEN carry.end_location END"
MOVE_END_COLUMNS = {
    "to_x": f"get({_MOVE_END_LOCATION}, 0)",
    "to_y": f"get({_MOVE_END_LOCATION}, 1)",
}

# Indicator columns that all metrics aggregate, and the condition that sets each to 1. Own goals are
# credited to the team on the event, and shoot-outs are treated like any other period.
INDICATORS = {
    "is_pass": "event_type = 'pass'",
    "is_successful_pass": "event_type = 'pass' AND pass_outcome IS NULL",
    "is_shot": "event_type = 'shot'",
    "is_goal": "(event_type = 'shot' AND shot_outcome = 'goal') OR event_type = 'own goal against'",
    "is_foul_committed": "event_type = 'foul committed'",
    "is_foul_won": "event_type = 'foul won'",
    "is_ball_recovery": "event_type = 'ball recovery'",
    "is_pressure": "event_type = 'pressure'",
    "is_interception": "event_type = 'interception'",
    "is_clearance": "event_type = 'clearance'",
    "is_carry": "event_type = 'carry'",
    "is_dribble": "event_type = 'dribble'",
    "is_successful_dribble": "event_type = 'dribble' AND dribble_outcome = 'complete'",
    "is_duel": "event_type = 'duel'",
    "is_final_third_event": f"x >= {FINAL_THIRD_START}",
    "is_attacking_third_entry": f"event_type IN ('pass', 'carry') AND end_x >= {FINAL_THIRD_START}",
    "is_shot_assist": "event_type = 'pass' AND pass_shot_assist",
    "is_goal_assist": "event_type = 'pass' AND pass_goal_assist",
}

# Default event values, used when the provider supplies neither an on-ball value nor expected goals.
FALLBACK_VALUES = {"ball recovery": 0.10, "interception": 0.15, "foul committed": -0.05}


def clean_events(events: DataFrame, **extra_columns: str) -> DataFrame:
    """Filter to valid events and flatten them into the analysis columns, without deduplicating.

    ``extra_columns`` adds or overrides columns, as SQL expressions over the decoded event.
    """
    columns = {**FLAT_COLUMNS, **extra_columns}
    return events.filter(IS_CLEAN).selectExpr(
        *(f"{expr} AS {name}" for name, expr in columns.items())
    )


def rejected_events(events: DataFrame) -> DataFrame:
    """Return events that fail validation, with all original columns and their comma-separated ``reasons``."""
    reasons = ", ".join(
        f"IF(NOT ({check}), '{reason}', NULL)"
        for reason, check in VALIDATION_RULES.items()
    )
    return events.filter(f"NOT ({IS_CLEAN})").selectExpr(
        "*", f"concat_ws(',', {reasons}) AS reasons"
    )


def with_indicators(cleaned_events: DataFrame) -> DataFrame:
    """Add ``event_value`` and the indicator columns, which are 1 or 0 and never null."""
    fallback_cases = " ".join(
        f"WHEN '{event_type}' THEN {value}D"
        for event_type, value in FALLBACK_VALUES.items()
    )
    return cleaned_events.selectExpr(
        "*",
        f"coalesce(obv_total_net, shot_xg, CASE event_type {fallback_cases} ELSE 0D END) AS event_value",
        *(f"IF({condition}, 1, 0) AS {name}" for name, condition in INDICATORS.items()),
    )


def score_events(events: DataFrame, **extra_columns: str) -> DataFrame:
    """Clean the events, then add ``event_value`` and the indicator columns."""
    return with_indicators(clean_events(events, **extra_columns))


def get_latest_events(events: DataFrame, **extra_columns: str) -> DataFrame:
    """Return the latest valid version of each event, with ``sent_at``, ``event_value`` and the indicator columns."""
    versions = clean_events(events, sent_at="sent_at", **extra_columns)
    return with_indicators(first_row_per_group(versions, EVENT_KEY, NEWEST_FIRST))


def extract_lineup_entries(events: DataFrame) -> DataFrame:
    """Return one row per player in each Starting XI event, including events that fail validation."""
    lineup_entries = events.filter(IS_STARTING_XI).selectExpr(
        "match_id", "team", "tactics.formation", "inline(tactics.lineup)"
    )
    columns = [
        "match_id",
        "team_id",
        "team",
        "formation",
        "player_id",
        "player",
        "position_id",
        "position",
    ]
    return lineup_entries.selectExpr(
        *(f"{FLAT_COLUMNS.get(name, name)} AS {name}" for name in columns),
        "jersey_number",
    )
