"""Queries that build match reports and their components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.full_run import run_from_files
from touchline.jobs.reporting import write_reports
from touchline.operators.sizing import repartition_for_parallelism
from touchline.plans.inputs import (
    compute_metric_tables,
    build_metrics_and_contexts,
    sheets,
)
from touchline.reports.commentary import ChatModel, generate_commentary, build_prompts
from touchline.reports.comments import with_verdicts
from touchline.reports.html import with_html_pages
from touchline.reports.lines import build_metric_lines
from touchline.sources.scratch import create_scratch_folder
from touchline.sources.tables import read_table
from touchline.sources.text_files import write_text_files

# Spark config keys for the chat-completions endpoint URL and model name.
MODEL_URL = "spark.touchline.model.url"
MODEL_NAME = "spark.touchline.model.name"


def report_metric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team, player, interval and lineup lines for each match report."""
    return build_metric_lines(compute_metric_tables(spark, data_dir))


def comment_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each draft comment and return its verdict: accepted, or the first failed check."""
    checked_comments = with_verdicts(
        read_table(spark, data_dir, "draft_comments"),
        compute_metric_tables(spark, data_dir),
    )
    return checked_comments.select("comment_id", "verdict")


def render_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each draft comment as a sanitized HTML page, dated with the comment's creation time."""
    pages = with_html_pages(
        repartition_for_parallelism(
            read_table(spark, data_dir, "draft_comments"), "comment_id"
        ),
        "body",
        "created_at",
    )
    files = pages.selectExpr(
        "concat('comment_', comment_id, '.html') AS file_name", "page AS text"
    )
    write_text_files(files, create_scratch_folder(spark, "pages"))
    return pages.select("comment_id", "html_body", "generated", "page")


def match_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the LLM prompt for each match, for review or external batch inference."""
    tables, contexts = build_metrics_and_contexts(spark, data_dir)
    return build_prompts(tables, contexts.offers)


def generate_match_commentary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate short commentary for each match with the session's configured model, falling back to a template."""
    url = spark.conf.get(MODEL_URL, None)
    model = ChatModel(url, spark.conf.get(MODEL_NAME)) if url else None
    tables, contexts = build_metrics_and_contexts(spark, data_dir)
    return generate_commentary(tables, contexts.offers, model)


def match_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Markdown and HTML reports for every played or requested match and return one row per report."""
    return write_reports(
        *build_metrics_and_contexts(spark, data_dir),
        read_table(spark, data_dir, "catalog_entries"),
        create_scratch_folder(spark, "reports"),
        comments=read_table(spark, data_dir, "draft_comments"),
        requested=read_table(spark, data_dir, "match_questions"),
    )


def full_run_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from the match files and return each match's key metrics and report."""
    return run_from_files(
        files=read_table(spark, data_dir, "match_files"),
        sheets=sheets(spark, data_dir),
        notes=read_table(spark, data_dir, "context_docs"),
        dictionary=read_table(spark, data_dir, "team_aliases"),
        glossary=read_table(spark, data_dir, "catalog_entries"),
        output=create_scratch_folder(spark, "run"),
    )
