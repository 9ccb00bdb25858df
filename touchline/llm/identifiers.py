"""Detect direct identifiers (PII) as text spans and apply span-based edits, in pure Spark SQL.

A span has a ``kind``, a ``start`` and an exclusive ``end`` offset in code points, and the matched ``value``.
"""

from __future__ import annotations

from typing import NamedTuple

from touchline.functions.sql import literal
from touchline.llm.expressions import extract_all_matches, let, prefix_scan


class Detector(NamedTuple):
    """A regex ``pattern``, a predicate that validates each matched ``value``, and a cheap prefilter on ``text``.

    The prefilter must be true for any text that contains a match.
    """

    pattern: str
    accepts: str = "true"
    worth_trying: str = "true"


_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM = """aggregate(transform(split(reverse(digits), ''), (digit, i) -> int(digit) * (1 + i % 2)),
    0, (total, doubled) -> total + doubled - IF(doubled > 9, 9, 0))"""
_OCTET_PATTERN = literal(r"^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)$")

# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic backtracking and
# regex stack overflows on very long runs of letters or digits.
DETECTORS = {
    "email": Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        worth_trying="contains(text, '@')",
    ),
    "ip": Detector(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        accepts=f"forall(split(value, '[.]'), part -> part RLIKE {_OCTET_PATTERN})",
        worth_trying="has_digit",
    ),
    "card": Detector(
        r"[0-9](?:[\x20-]?[0-9])++",
        accepts=let(
            f"IF(length(digits) BETWEEN 16 AND 19, {_LUHN_SUM} % 10 = 0, false)",
            digits=_DIGITS,
        ),
        worth_trying="has_digit",
    ),
    "phone": Detector(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        accepts=f"length({_DIGITS}) BETWEEN 8 AND 15",
        worth_trying="has_digit AND contains(text, '+')",
    ),
}


def find_spans(detectors: dict[str, Detector]) -> str:
    """Return SQL for all spans in the ``text`` column, ordered by kind as in ``detectors`` and then by start.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped, not retried.
    """
    spans_by_kind = (
        f"IF({detector.worth_trying}, {find_spans_of_kind(kind, detector)}, array())"
        for kind, detector in detectors.items()
    )
    return let(f"concat({', '.join(spans_by_kind)})", has_digit="text RLIKE '[0-9]'")


def find_spans_of_kind(kind: str, detector: Detector) -> str:
    """Return SQL for the spans of one kind in ``text``. End offsets are a prefix sum of gap and match lengths."""
    span = f"named_struct('kind', {literal(kind)}, 'start', stop - length(value), 'end', stop, 'value', value)"
    return let(
        f"filter(zip_with(found, ends, (value, stop) -> IF({detector.accepts}, {span}, NULL)), span -> span IS NOT NULL)",
        found=extract_all_matches("text", detector.pattern),
        gaps=f"split(text, {literal(detector.pattern)}, -1)",
        ends=prefix_scan(
            "transform(found, (value, i) -> length(gaps[i]) + length(value))",
            "(a, b) -> a + b",
        ),
    )


def format_spans(spans: str) -> str:
    """Return SQL that formats ``spans`` as comma-separated ``kind:start:end`` entries."""
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"


def slice_characters(characters: str, start: str, end: str) -> str:
    """Return SQL for a substring of the ``characters`` array, which unlike a string supports random access."""
    return f"array_join(slice({characters}, {start} + 1, greatest({end} - ({start}), 0)), '')"


def apply_edits(edits: str) -> str:
    """Return SQL that applies ``edits`` (start, end, replacement) to the ``text`` column.

    Overlapping edits are merged and use the replacement of the earliest edit, with ties going to the longest.
    """
    prev_end = "IF(i = 0, 0, reached[i - 1])"
    segments = f"""transform(ordered, (edit, i) ->
        IF(edit.start < {prev_end}, '', {slice_characters("characters", prev_end, "edit.start")} || edit.replacement))"""
    edited_text = let(
        f"array_join({segments}, '') || substring(text, element_at(reached, -1) + 1)",
        ordered=f"""sort_array(transform({edits},
            edit -> struct(edit.start AS start, -edit.end AS reach, edit.replacement AS replacement)))""",
        reached=prefix_scan(
            "transform(ordered, edit -> -edit.reach)", "(a, b) -> greatest(a, b)"
        ),
        characters="split(text, '')",
    )
    return f"IF(size({edits}) = 0, text, {edited_text})"
