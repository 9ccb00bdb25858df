"""Reporting job that renders metrics, retrieved context and an accepted comment to Markdown and HTML files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.operators.metrics import MetricTables
from touchline.operators.shaping import empty_table
from touchline.operators.sizing import repartition_for_parallelism
from touchline.reports.comments import get_latest_accepted
from touchline.reports.html import with_html_pages
from touchline.reports.markdown import render_reports, build_match_facts
from touchline.retrieval.display import select_display_passages, merge_by_title
from touchline.retrieval.match_context import MatchContexts
from touchline.retrieval.passages import IS_ADMISSIBLE, classify_candidates
from touchline.session import run_in_parallel
from touchline.sources.scratch import materialize
from touchline.sources.text_files import write_text_files


def write_reports(
    tables: MetricTables,
    contexts: MatchContexts,
    glossary: DataFrame,
    folder: str,
    *,
    comments: DataFrame | None = None,
    requested: DataFrame | None = None,
) -> DataFrame:
    """Write a Markdown and an HTML report for each match to ``folder``, overwriting existing ones.

    Contexts are revalidated against the match's teams, regardless of their source. If no draft
    ``comments`` are given, the reports omit the comment. Returns one row per report.
    """
    spark = glossary.sparkSession

    def build_facts() -> DataFrame:
        if comments is None:
            accepted_comments = empty_table(
                spark, "match_id string, comment_id bigint, comment string"
            )
        else:
            accepted_comments = get_latest_accepted(comments, tables)
        return materialize(build_match_facts(tables, accepted_comments))

    def select_passages() -> DataFrame:
        admissible = classify_candidates(contexts.offers, contexts.aliases).filter(
            IS_ADMISSIBLE
        )
        return select_display_passages(
            merge_by_title(admissible, glossary), contexts.aliases
        )

    reports = materialize(
        render_reports(*run_in_parallel(spark, build_facts, select_passages), requested)
    )
    pages = with_html_pages(
        repartition_for_parallelism(reports, "match_id"),
        "markdown",
        "current_timestamp()",
    )
    files = pages.selectExpr(
        "stack(2, markdown_file, markdown, html_file, page) AS (file_name, text)"
    )
    write_text_files(files, folder)
    return reports
