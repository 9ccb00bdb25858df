"""Render Markdown text as escaped HTML pages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.sql import literal
from touchline.functions.text import filled
from touchline.functions.times import format_utc_instant

# HTML replacements, applied in order. The ampersand must come first to avoid double-escaping the others.
ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "'": "&#x27;",
    "\n": "<br>\n",
}

PAGE = """<!doctype html>
<html lang="es">
<head>
<meta charset="utf-8">
<meta name="viewport" content="width=device-width, initial-scale=1">
<title>Informe del partido</title>
<style>main, footer {{ font: 1rem/1.6 system-ui; margin: 2rem auto; width: min(90%, 70ch) }}</style>
</head>
<body>
<main><div>{html_body}</div></main>
<footer><small>Generado en {generated}</small></footer>
</body>
</html>
"""


def with_html_pages(df: DataFrame, text: str, generated_at: str) -> DataFrame:
    """Add ``html_body`` (the escaped ``text``), ``generated`` (the UTC timestamp) and ``page`` (the full HTML)."""
    escaped = f"coalesce({text}, '')"
    for character, replacement in ESCAPES.items():
        escaped = f"replace({escaped}, {literal(character)}, {literal(replacement)})"
    page_fields = df.selectExpr(
        "*",
        f"{escaped} AS html_body",
        f"{format_utc_instant(generated_at)} AS generated",
    )
    return page_fields.selectExpr("*", f"{filled(PAGE)} AS page")
