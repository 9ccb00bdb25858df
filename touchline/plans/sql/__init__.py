"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements favor easy verification over performance, and the tests compare each query with its
reference. Each file is named after its result and may select from other files by name. A
``-- use NAME for OTHER`` directive overrides one dependency, e.g. to read the topic instead of the archive.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

# Free-form columns, such as JSON and prose, that each query's reference SQL omits.
OMITTED_COLUMNS = {
    "answer_questions": ("answer",),
    "compact_summary": ("payload",),
    "feed_schema_drift": ("status",),
    "full_run_from_files": ("markdown",),
    "match_reports": ("markdown",),
    "match_summary": ("summary",),
    "missing_obv_model": ("predicted",),
    "overall_summary": ("record",),
    "pass_completion_model": ("p_complete",),
    "pass_network_centrality": ("centrality",),
    "position_group_model": ("predicted_group",),
    "publish_match_files": ("payload",),
    "render_html_pages": ("page",),
    "shot_goal_model": ("p_goal",),
    "stream_drop_resends": ("message_id", "event_type", "team", "minute"),
    "team_strength_ratings": ("rating",),
    "team_style_clusters": ("style",),
}

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_TABLE_OVERRIDE_PATTERN = re.compile(r"^-- use (\w+) for (\w+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the contents of each SQL file, keyed by file name without the extension."""
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def inline_dependencies(statement: str) -> str:
    """Return ``statement`` with its transitive SQL file dependencies inlined as CTEs."""
    overrides = {
        original: replacement
        for replacement, original in _TABLE_OVERRIDE_PATTERN.findall(statement)
    }
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in statements() and name not in dependencies:
                body = statements()[overrides.get(name, name)]
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(statement)
    ctes = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in {**dependencies, "result": statement}.items()
    )
    return f"WITH {ctes}\nSELECT * FROM result"
