"""SQL expression builders for processing whole texts in linear time."""

from __future__ import annotations

import string

from touchline.functions.sql import literal

ASCII_SPACE = r"\x20\x09-\x0D"

_SCAN_WIDTH = 64


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in let-bindings. Each binding is evaluated once and may reference earlier ones.

    Spark inlines a column into any lambda that uses it and re-evaluates it for every element.
    Lambda parameters are never inlined.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def index_range(count: str) -> str:
    """Return SQL for the array 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return f"IF({count} > 0, sequence(0, CAST({count} AS int) - 1), array())"


def prefix_scan(values: str, combine: str) -> str:
    """Return SQL for an inclusive prefix scan of the integers ``values`` with the lambda ``combine``, starting at 0.

    Appending to an array copies it, so the scan aggregates over short chunks and their totals instead.
    """
    return let(
        f"""flatten(transform(_chunks, (_chunk, _c) -> {
            let(
                f"transform(_chunk, (_, _i) -> aggregate(slice(_chunk, 1, _i + 1), _carried, {combine}))",
                _carried=f"aggregate(slice(_totals, 1, _c), 0, {combine})",
            )
        }))""",
        _values=values,
        _chunks=f"""transform({index_range(f"ceil(size(_values) / {_SCAN_WIDTH})")},
            _c -> slice(_values, _c * {_SCAN_WIDTH} + 1, {_SCAN_WIDTH}))""",
        _totals=f"transform(_chunks, _chunk -> aggregate(_chunk, 0, {combine}))",
    )


def extract_all_matches(text: str, pattern: str) -> str:
    """Return SQL that extracts the leftmost non-overlapping matches of ``pattern``."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases the ASCII letters in ``text`` and leaves other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
