"""Render the nine sections of each match report with a single SQL expression over one row per match."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.numbers import format_decimal
from touchline.functions.pitch import INTERVAL_MINUTES
from touchline.functions.sql import literal, named_columns
from touchline.functions.text import filled
from touchline.operators.joins import left_join_all
from touchline.operators.metrics import MetricTables
from touchline.operators.ordering import collect_ordered_sql
from touchline.operators.summary import (
    compute_leaders_and_totals,
    with_requested_matches,
)
from touchline.reports.lines import (
    INTERVAL_SECTION,
    LINEUP_SECTION,
    PLAYER_SECTION,
    TEAM_SECTION,
    build_metric_lines,
    format_sum_sql,
)

CONTEXT_SECTION = 6

TITLE = "# Informe del partido {match_id}"
HEADINGS = {
    1: "El partido en cifras",
    TEAM_SECTION: "Equipos",
    PLAYER_SECTION: "Jugadores más activos",
    INTERVAL_SECTION: "Tramos más intensos",
    LINEUP_SECTION: "Alineaciones",
    CONTEXT_SECTION: "Contexto",
    7: "Claves de lectura",
    8: "Fuentes",
    9: "Conclusión",
}

TOTALS_TEXT = (
    "Se registraron **{events} eventos**: {passes} pases ({successful_passes} completados), {shots} tiros, "
    "**{goals} goles**, {fouls_committed} faltas, {ball_recoveries} recuperaciones y {pressures} presiones. "
    "En conjunto suman xG={xg} y OBV={obv}."
)
LEADER_LINES = {
    "top_team_by_total_events": "- Equipo con más eventos: **{team}** ({count})",
    "top_team_by_xg": "- Equipo con más xG: **{team}** ({sum})",
    "top_team_by_recoveries": "- Equipo con más recuperaciones: **{team}** ({count})",
    "top_team_by_pass_success": "- Equipo más preciso en el pase: **{team}** ({count}%)",
    "top_player_by_participation": "- Jugador con más eventos: **{player}**, de {team} ({count})",
    "top_player_by_contribution": "- Jugador con mayor contribución: **{player}**, de {team} ({sum})",
    "top_player_by_xg": "- Jugador con más xG: **{player}**, de {team} ({sum})",
    "highest_intensity_interval": "- Tramo con más eventos: **{start}-{end}**, de {team} ({count})",
}
CONTEXT_LINE = "- Nota {place}, {title}: {text}"
READING_LINES = {
    "top_team_by_total_events": "- Nadie intervino más que **{team}**, lo que no equivale por sí solo a dominar.",
    "top_team_by_xg": "- Nadie superó a **{team}** en xG, que mide la calidad de las ocasiones y no su número.",
    "top_team_by_recoveries": "- Las {count} recuperaciones de **{team}** dan la medida de su trabajo sin balón.",
    "highest_intensity_interval": "- Para la sesión de vídeo, conviene empezar por el tramo **{start}-{end}**.",
}
SOURCES_TEXT = (
    "- Toda cifra sale de las tablas de métricas, calculadas a partir de los eventos del partido.\n"
    "- El contexto sale de las notas indexadas y no modifica ninguna cifra."
)
CONCLUSION_TEXT = "El partido deja {goals} goles en {shots} tiros, frente a los {xg} que cabía esperar por xG."

NO_DATA = "No hay datos para este apartado."
NO_METRICS_NOTICE = "No hay métricas de este partido. Comprueba su identificador y que sus eventos estén cargados."
NO_COMMENT_NOTE = "**Nota:** este informe no lleva comentario de un modelo de lenguaje."

_LINE_BREAK = literal("\n")
_BLANK_LINE = literal("\n\n")


def _leader_lines_sql(templates: dict[str, str]) -> str:
    """Return SQL that renders one line per leader in ``templates``, skipping null leaders."""
    lines = []
    for answer_type, template in templates.items():
        leader = f"leaders.{answer_type}"
        line = filled(
            template,
            team=f"{leader}.team",
            player=f"{leader}.player",
            count=format_decimal(f"{leader}.value"),
            sum=format_sum_sql(f"{leader}.value"),
            start=f"{leader}.interval_start",
            end=f"{leader}.interval_start + {INTERVAL_MINUTES}",
        )
        lines.append(f"IF({leader} IS NULL, NULL, {line})")
    return f"concat_ws({_LINE_BREAK}, {', '.join(lines)})"


def _report_sql() -> str:
    formatted_totals = {
        "xg": format_sum_sql("xg_total"),
        "obv": format_sum_sql("obv_total_net"),
    }
    section_bodies = {
        1: f"concat_ws({_BLANK_LINE}, {filled(TOTALS_TEXT, **formatted_totals)}, {_leader_lines_sql(LEADER_LINES)})",
        LINEUP_SECTION: f"listings[{LINEUP_SECTION}]",
        CONTEXT_SECTION: f"coalesce(context, {literal(NO_DATA)})",
        7: _leader_lines_sql(READING_LINES),
        8: literal(SOURCES_TEXT),
        9: filled(CONCLUSION_TEXT, **formatted_totals),
    }
    # A null body makes the whole section null, heading included, so reports without lineups omit that section.
    sections = (
        f"{literal(f'## {n}. {heading}')} || {_BLANK_LINE} || "
        + section_bodies.get(n, f"coalesce(listings[{n}], {literal(NO_DATA)})")
        for n, heading in HEADINGS.items()
    )
    parts = [
        filled(TITLE),
        *sections,
        "'---'",
        f"coalesce(comment, {literal(NO_COMMENT_NOTE)})",
    ]
    return f"concat_ws({_BLANK_LINE}, {', '.join(parts)})"


def _concat_ordered_lines_sql(sort_key: str, line: str) -> str:
    return f"array_join({collect_ordered_sql(sort_key, line)}, {_LINE_BREAK})"


def build_match_facts(tables: MetricTables, comments: DataFrame) -> DataFrame:
    """Return all report inputs except context, one row per match. ``comments`` must be unique by ``match_id``."""
    listings = (
        build_metric_lines(tables)
        .groupBy("match_id", "section")
        .agg(
            *named_columns(
                body=_concat_ordered_lines_sql("line_no", "line"), lines="count(*)"
            )
        )
        .groupBy("match_id")
        .agg(
            *named_columns(
                listings="map_from_entries(collect_list(struct(section, body)))",
                metric_lines="sum(lines)",
            )
        )
    )
    return left_join_all(
        compute_leaders_and_totals(tables), "match_id", listings, comments
    )


def render_reports(
    facts: DataFrame, display_passages: DataFrame, requested: DataFrame | None = None
) -> DataFrame:
    """Render the output of ``build_match_facts`` as one row per match with ``markdown``, file names and metadata.

    A requested match without metrics gets only a notice.
    """
    context_expr = _concat_ordered_lines_sql(
        "place", filled(CONTEXT_LINE, text="coalesce(text, '')")
    )
    contexts = display_passages.groupBy("match_id").agg(
        *named_columns(context=context_expr, context_lines="count(*)")
    )
    matches = facts.join(contexts, "match_id", "left")
    notice = f"{filled(TITLE)} || {_BLANK_LINE} || {literal(NO_METRICS_NOTICE)}"
    return with_requested_matches(matches, requested).selectExpr(
        "match_id",
        "status",
        "concat('report_', match_id, '.md') AS markdown_file",
        "concat('report_', match_id, '.html') AS html_file",
        f"IF(status = 'ok', {len(HEADINGS)} - int(listings[{LINEUP_SECTION}] IS NULL), 0) AS sections",
        "int(coalesce(metric_lines, 0)) AS metric_lines",
        "int(coalesce(context_lines, 0)) AS context_lines",
        "comment_id",
        f"IF(status = 'ok', {_report_sql()}, {notice}) AS markdown",
    )
