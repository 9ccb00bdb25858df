"""Edge-case tests for the scalar SQL expression helpers."""

from datetime import UTC, datetime

import pytest

from tests.support import create_df
from touchline.functions import numbers, pitch, text, times
from touchline.session import session_settings


def evaluate_expression(spark, expression, cases, data_type="string"):
    """Evaluate ``expression`` with each key of ``cases`` as column ``v`` and return the results keyed by input."""
    return dict(
        create_df(spark, [(value,) for value in cases], f"v {data_type}")
        .selectExpr("v", expression)
        .collect()
    )


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            numbers.round_half_up("v"),
            {3.0564999999999998: 3.057, -0.0005: -0.001, 0.00049: 0.0},
        ),
        (
            numbers.format_decimal("v"),
            {0.0305: "0.031", -2.0: "-2", -0.0004: "0", 1e15: "1000000000000000"},
        ),
        (
            numbers.format_decimal("v", at_least=1),
            {0.0: "0.0", 0.26: "0.26", -1.0: "-1.0"},
        ),
        (
            pitch.zone("v"),
            {
                39.99: "defensive_third",
                40.0: "middle_third",
                79.99: "middle_third",
                80.0: "final_third",
            },
        ),
        (
            pitch.zone("v"),
            {-1.0: "defensive_third", 125.0: "final_third", None: "unknown"},
        ),
    ],
    ids=lambda value: "" if isinstance(value, dict) else value[:24],
)
def test_numeric_expressions(spark, expression, cases):
    assert evaluate_expression(spark, expression, cases, "double") == cases


def test_timestamps_are_formatted_in_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        (datetime(2026, 1, 31, 23, 59, 59, 999999, UTC),),
        (datetime(2026, 3, 29, 2, 30, tzinfo=UTC),),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Madrid"}):
        df = create_df(spark, timestamps, "v timestamp")
        formatted = df.selectExpr(
            times.format_utc_instant("v"), times.format_utc_month("v")
        ).collect()
    assert formatted == [
        ("2026-01-31T23:59:59Z", "2026-01"),
        ("2026-03-29T02:30:00Z", "2026-03"),
    ]
