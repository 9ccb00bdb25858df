"""Extract titles and content paragraphs from Markdown notes using row-level expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.sql import literal, named_columns
from touchline.functions.text import (
    NON_WORD_CHARACTER,
    SPACE,
    WORD_CHARACTER,
    contains_any,
    matches,
    collapse_whitespace,
    split_on_pattern,
    starts_with_any,
    strip_whitespace,
    replace_pattern,
)
from touchline.operators.sizing import repartition_for_parallelism

# Lines with these prefixes are note metadata and are excluded from the text.
METADATA_PREFIXES = (
    "tipo_documento:",
    "tipo documento:",
    "equipo:",
    "categoria:",
    "categoría:",
    "fuente:",
    "source:",
    "tags:",
)
# A paragraph is also metadata if every line has one of these prefixes or matches 'key: value' or 'key = value'.
LOOSE_METADATA_PREFIXES = ("tipo_documento", "tipo documento", "equipo =")
KEY_VALUE_PATTERN = rf"(?s)\A[a-záéíóúüñ_ -]{{2,30}}{SPACE}*[:=]."

# A paragraph of up to this many words is a stub, unless it contains an allowlisted term.
MAX_STUB_WORDS = 3
STUB_ALLOWLIST_TERMS = ("xg", "obv", "spark", "kafka")

_FIRST_HEADING = r"(?:\A|[\r\n])(#[^\r\n]*)"
_CR_LINE_ENDINGS = r"\r\n?"
_BLANK_LINE = rf"\n[{SPACE}&&[^\n]]*+\n"
_NON_STUB_PATTERN = rf"\A{NON_WORD_CHARACTER}*+(?:{WORD_CHARACTER}++{NON_WORD_CHARACTER}++){{{MAX_STUB_WORDS}}}{WORD_CHARACTER}"
_LETTER_OR_NON_LETTER_RUN = r"\p{L}+|\P{L}+"
_LETTER = r"\p{L}"


def _title_case(text: str) -> str:
    """Return SQL that capitalises each run of letters; ``initcap`` only splits words on spaces."""
    runs = f"regexp_extract_all({text}, {literal(_LETTER_OR_NON_LETTER_RUN)}, 0)"
    capitalised = f"IF({matches('run', _LETTER)}, upper(left(run, 1)) || lower(substr(run, 2)), run)"
    return f"array_join(transform({runs}, run -> {capitalised}), '')"


def with_titles(notes: DataFrame) -> DataFrame:
    """Filter to ``.md`` notes and add ``stem`` and ``title`` (the first heading, falling back to the file name)."""
    heading = strip_whitespace(
        f"btrim(regexp_extract(body, {literal(_FIRST_HEADING)}, 1), '# ')"
    )
    fallback_title = _title_case("replace(stem, '_', ' ')")
    markdown_notes = notes.filter("endswith(file_name, '.md')").selectExpr(
        "*", "left(file_name, length(file_name) - 3) AS stem", f"{heading} AS heading"
    )
    return markdown_notes.selectExpr(
        *notes.columns,
        "stem",
        f"IF(heading != '', heading, {fallback_title}) AS title",
        "heading != '' AS from_heading",
    )


def _split_paragraphs(body: str) -> str:
    """Return SQL that splits ``body`` into paragraphs, each an array of stripped, non-empty lines."""
    paragraphs = split_on_pattern(
        replace_pattern(body, _CR_LINE_ENDINGS, "\n"), _BLANK_LINE
    )
    lines = split_on_pattern("block", "\n")
    return f"transform({paragraphs}, block -> array_remove(transform({lines}, line -> {strip_whitespace('line')}), ''))"


def _extract_content(lines: str) -> str:
    """Return SQL that extracts the text from a paragraph's ``lines``, or an empty string if it has no content."""
    lowercase_lines = f"transform({lines}, line -> lower(line))"
    has_prefix = starts_with_any("line", METADATA_PREFIXES + LOOSE_METADATA_PREFIXES)
    is_metadata = f"forall({lowercase_lines}, line -> {has_prefix} OR {matches('line', KEY_VALUE_PATTERN)})"

    full_text = f"array_join({lines}, ' ')"
    is_stub = f"NOT ({matches(full_text, _NON_STUB_PATTERN)} OR {contains_any(f'lower({full_text})', STUB_ALLOWLIST_TERMS)})"

    is_excluded = starts_with_any("lowered", ("#", *METADATA_PREFIXES))
    content = f"array_join(zip_with({lines}, {lowercase_lines}, (line, lowered) -> IF({is_excluded}, NULL, line)), ' ')"
    return f"IF({is_metadata} OR {is_stub}, '', {collapse_whitespace(content)})"


def chunk_notes(notes: DataFrame) -> DataFrame:
    """Return one row per content paragraph: ``doc_id`` (stem and number), ``source``, ``title`` and ``text``."""
    chunks_expr = f"array_remove(transform({_split_paragraphs('body')}, lines -> {_extract_content('lines')}), '')"
    return (
        with_titles(repartition_for_parallelism(notes, "file_name"))
        .selectExpr(
            "file_name", "stem", "title", f"posexplode({chunks_expr}) AS (offset, text)"
        )
        .select(
            *named_columns(doc_id="concat(stem, '_', offset + 1)", source="file_name"),
            "title",
            "text",
        )
    )
