"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: str | int | None) -> str:
    """Render a library constant as a SQL literal. Use ``F.lit`` for user-supplied values instead."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="SQL expression"`` pairs."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def case_when(
    conditions: Mapping[str, str] | Mapping[int, str],
    otherwise: str | int | None = None,
) -> str:
    """Build a CASE expression that returns the first matching label in ``{label: condition}``."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def in_literals(value: str, choices: Iterable[str]) -> str:
    """Build an IN predicate that tests ``value`` against the constant ``choices``."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def in_pushdown_filter(column: str, values: Iterable[str]) -> str:
    """Build an IN predicate on ``column`` for data-derived ``values`` that supports Parquet predicate pushdown.

    The values are hex-encoded so they need no escaping, and thousands can be sent to the JVM in one call.
    """
    literals = ", ".join(f"string(x'{value.encode().hex()}')" for value in values)
    return f"{column} IN ({literals})" if literals else "false"


def finite_or_null(number: str) -> str:
    """Return ``number``, or null if it is NaN or infinite."""
    return f"IF(abs({number}) < double('inf'), {number}, NULL)"
