"""Pitch geometry and match time. x runs from 0 to 120 towards the opponent's goal, y from 0 to 80."""

from __future__ import annotations

from touchline.functions.sql import case_when

PITCH_LENGTH = 120
PITCH_WIDTH = 80
GOAL_WIDTH = 8
MIDDLE_THIRD_START = 40
FINAL_THIRD_START = 80

INTERVAL_MINUTES = 5

# Seconds since kick-off on the match clock; null if `second` is null.
MATCH_CLOCK = "60L * minute + second"


def zone(x: str) -> str:
    """Return the third of the pitch containing ``x``, or 'unknown' if ``x`` is null."""
    thirds = {
        "defensive_third": f"{x} < {MIDDLE_THIRD_START}",
        "middle_third": f"{x} < {FINAL_THIRD_START}",
        "final_third": f"{x} >= {FINAL_THIRD_START}",
    }
    return case_when(thirds, otherwise="unknown")


def interval_start(minute: str) -> str:
    """Round ``minute`` down to the start of its five-minute interval."""
    return f"floor({minute} / {INTERVAL_MINUTES}) * {INTERVAL_MINUTES}"


def goal_distance(x: str, y: str) -> str:
    """Return the distance from a point to the centre of the opponent's goal."""
    return f"hypot({PITCH_LENGTH} - {x}, {PITCH_WIDTH // 2} - {y})"


def goal_angle(x: str, y: str) -> str:
    """Return the angle in radians between the two goalposts, as seen from a point."""
    near_post = (PITCH_WIDTH - GOAL_WIDTH) // 2
    far_post = (PITCH_WIDTH + GOAL_WIDTH) // 2
    depth = f"abs({PITCH_LENGTH} - {x})"
    return f"(atan2({far_post} - {y}, {depth}) - atan2({near_post} - {y}, {depth}))"


def clamp(value: str, low: int, high: int) -> str:
    """Clamp ``value`` between ``low`` and ``high``, preserving nulls."""
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"
