"""Rounding, lenient parsing and formatting of numbers."""

from __future__ import annotations

from touchline.functions.sql import finite_or_null
from touchline.functions.text import matches

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

# Beyond this many decimal places, floating-point sums depend on summation order.
_RELIABLE_DECIMALS = 9


def round_half_up(number: str, decimals: int = 3) -> str:
    """Round an aggregate half up, giving the same result regardless of partitioning.

    Floating-point summation error is removed first, so 3.0564999999999998 is treated as the tie 3.0565.
    """
    return f"round(round({number}, {_RELIABLE_DECIMALS}), {decimals})"


def rounded_sum(number: str) -> str:
    """Sum ``number`` and round to three decimal places, treating nulls as zero."""
    return round_half_up(f"sum(coalesce({number}, 0D))")


def percentage(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or zero if the denominator is zero or null."""
    return f"coalesce(try_divide(100D * {numerator}, {denominator}), 0D)"


def parse_number(text: str) -> str:
    """Parse ``text`` as a finite decimal number; invalid values such as '0,04', 'NaN' and '1d' become null."""
    return f"IF({matches(text, _DECIMAL_PATTERN)}, {finite_or_null(f'try_cast({text} AS double)')}, NULL)"


def format_decimal(number: str, *, at_least: int = 0, at_most: int = 3) -> str:
    """Round ``number`` half up and format it with as few decimal places as needed, never as '-0' or '1E3'."""
    pattern = "0." + "0" * at_least + "#" * (at_most - at_least)
    return f"format_number(round({number}, {at_most}), '{pattern}')"
