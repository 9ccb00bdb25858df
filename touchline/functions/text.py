"""SQL expressions for whitespace handling, text normalisation, phrase matching and templating."""

from __future__ import annotations

from collections.abc import Iterable
from string import Formatter, ascii_lowercase, digits

from touchline.functions.sql import literal

# All Unicode whitespace characters.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Regex character classes for Unicode whitespace, word and non-word characters.
SPACE = r"\p{IsWhite_Space}"
WORD_CHARACTER = r"[\p{L}\p{N}_]"
NON_WORD_CHARACTER = r"[^\p{L}\p{N}_]"

# Characters that must not be adjacent to a matched phrase, and characters preserved by normalisation.
# They are enumerated because Java matches such a class several times faster than one with ranges.
ASCII_ALPHANUMERICS = ascii_lowercase + digits
NORMALIZED_CHARACTERS = ASCII_ALPHANUMERICS + "áéíóúüñç"


def matches(text: str, pattern: str) -> str:
    """Check whether the regex ``pattern`` matches anywhere in ``text``."""
    return f"({text} RLIKE {literal(pattern)})"


def replace_pattern(text: str, pattern: str, replacement: str) -> str:
    """Replace every match of the regex ``pattern`` in ``text``."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def split_on_pattern(text: str, pattern: str) -> str:
    """Split ``text`` on the regex ``pattern``."""
    return f"split({text}, {literal(pattern)})"


def is_blank(text: str) -> str:
    """Check whether ``text`` is empty or contains only whitespace."""
    return f"(NOT {matches(text, f'[^{SPACE}]')})"


def rstrip_whitespace(text: str) -> str:
    """Strip trailing whitespace from ``text``."""
    return f"trim(TRAILING {literal(WHITE_SPACE)} FROM {text})"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace from ``text``; a plain ``trim`` removes only spaces."""
    return f"trim(BOTH {literal(WHITE_SPACE)} FROM {text})"


def collapse_whitespace(text: str) -> str:
    """Collapse each run of whitespace in ``text`` to a single space and trim both ends."""
    return f"trim({replace_pattern(text, f'{SPACE}+', ' ')})"


def normalize_text(text: str) -> str:
    """Normalise ``text`` for name matching: lowercase it and replace each run of punctuation with a space.

    Null becomes an empty string.
    """
    lowered = f"lower(coalesce({text}, ''))"
    return f"trim({replace_pattern(lowered, f'[^{NORMALIZED_CHARACTERS}]+', ' ')})"


def has_phrase(text: str, phrase: str) -> str:
    """Check whether normalised ``text`` contains ``phrase`` with no adjacent ASCII letter or digit."""
    left_boundary = literal(rf"(?<![{ASCII_ALPHANUMERICS}])\Q")
    right_boundary = literal(rf"\E(?![{ASCII_ALPHANUMERICS}])")
    return f"(contains({text}, {phrase}) AND {text} RLIKE concat({left_boundary}, {phrase}, {right_boundary}))"


def contains_any(text: str, terms: Iterable[str]) -> str:
    """Check whether ``text`` contains any of the constant ``terms``, ignoring word boundaries."""
    return (
        "(" + " OR ".join(f"contains({text}, {literal(term)})" for term in terms) + ")"
    )


def starts_with_any(text: str, prefixes: Iterable[str]) -> str:
    """Check whether ``text`` starts with any of the constant ``prefixes``."""
    return (
        "("
        + " OR ".join(f"startswith({text}, {literal(prefix)})" for prefix in prefixes)
        + ")"
    )


def first_non_empty(*texts: str) -> str:
    """Return the first of ``texts`` that is neither null nor empty, defaulting to an empty string."""
    return (
        "CASE "
        + " ".join(f"WHEN {text} != '' THEN {text}" for text in texts)
        + " ELSE '' END"
    )


def truncate_with_ellipsis(text: str, max_chars: str | int) -> str:
    """Truncate ``text`` to ``max_chars``, strip trailing whitespace and append an ellipsis."""
    return f"concat({rstrip_whitespace(f'left({text}, {max_chars})')}, '...')"


def tokens(text: str) -> str:
    """Tokenise ``text`` into lowercase words of two or more characters, preserving order."""
    return f"regexp_extract_all(lower({text}), {literal(WORD_CHARACTER + '{2,}')}, 0)"


def file_stem(path: str) -> str:
    """Return the file name of ``path`` without its directory or last extension."""
    return replace_pattern(
        f"substring_index({path}, '/', -1)", r"(?s)(?<=.)\.[^.]+\z", ""
    )


def filled(template: str, **values: str) -> str:
    """Substitute each ``{field}`` placeholder in ``template``, rendering nulls as ``None``.

    Each field is looked up in ``values`` and otherwise treated as a column name.
    """
    parts = []
    for literal_text, field, _, _ in Formatter().parse(template):
        if literal_text:
            parts.append(literal(literal_text))
        if field:
            parts.append(f"coalesce(string({values.get(field, field)}), 'None')")
    return f"concat({', '.join(parts)})"
