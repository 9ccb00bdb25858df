"""Queries that retrieve, filter, rank and format context passages for each match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.events import clean_events
from touchline.operators.sizing import repartition_for_parallelism
from touchline.operators.summary import get_match_teams
from touchline.plans import summaries
from touchline.plans.inputs import (
    archive,
    compute_metric_tables,
    build_metrics_and_contexts,
    materialize_text_index,
)
from touchline.retrieval import display, passages
from touchline.retrieval.aliases import (
    MatchAliases,
    expand_aliases,
    get_known_aliases,
    find_note_mentions,
)
from touchline.retrieval.coverage import compute_note_coverage
from touchline.retrieval.match_context import build_context_queries
from touchline.session import run_in_parallel
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_table


def _read_team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "team_aliases")


def _read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, data_dir, "context_candidates"), "candidate_id"
    )


def _build_match_aliases(spark: SparkSession, data_dir: str) -> MatchAliases:
    return MatchAliases.of(
        materialize(summaries.match_teams(spark, data_dir)),
        _read_team_aliases(spark, data_dir),
    )


def _assess_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    aliases = _build_match_aliases(spark, data_dir)
    return passages.classify_candidates(
        passages.profile_passages(
            _read_candidates(spark, data_dir), "candidate_id", aliases.known
        ),
        aliases,
    )


def _merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    candidates = display.with_snippets(_read_candidates(spark, data_dir))
    return display.merge_by_title(
        candidates, read_table(spark, data_dir, "catalog_entries")
    )


def team_alias_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all aliases for each team that appears in the events."""
    teams = materialize(
        clean_events(archive(spark, data_dir)).select("team").distinct()
    )
    return expand_aliases(teams, _read_team_aliases(spark, data_dir))


def team_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams mentioned in each note and the aliases that matched."""
    return find_note_mentions(
        read_table(spark, data_dir, "context_docs"), _read_team_aliases(spark, data_dir)
    )


def team_note_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which teams have no aliases, no notes, or notes that a team name search misses."""
    index = materialize_text_index(spark, data_dir)
    return compute_note_coverage(
        clean_events(archive(spark, data_dir)),
        index,
        _read_team_aliases(spark, data_dir),
    )


def team_passage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each candidate passage is team-specific, with the reason."""
    known_aliases = get_known_aliases(_read_team_aliases(spark, data_dir))
    profiled_candidates = passages.profile_passages(
        _read_candidates(spark, data_dir), "candidate_id", known_aliases
    )
    return profiled_candidates.selectExpr(
        "candidate_id", "reason IS NOT NULL AS is_team_passage", "reason"
    )


def admit_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each match's candidate passages as accepted or rejected, with rejection reasons."""
    return passages.flag_accepted_candidates(_assess_candidates(spark, data_dir))


def prioritize_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each match's candidates: passages about its teams first, then methodology guides by relevance."""
    classified_candidates = _assess_candidates(spark, data_dir)
    ranked_candidates = passages.rank_candidates(
        classified_candidates.select(
            "candidate_id", "match_id", "team_no", "tier", "score", "title"
        )
    )
    return ranked_candidates.select(
        "candidate_id", "match_id", "team_no", "tier", "place"
    )


def clean_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip short headings and metadata lines from each candidate passage."""
    return display.with_snippets(_read_candidates(spark, data_dir)).select(
        "candidate_id", "snippet"
    )


def contexts_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each match's candidate passages by title, using the longest snippet or a fallback text."""
    return display.rank_by_candidate_order(_merge_candidates(spark, data_dir))


def display_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and truncate the five candidate passages to display in each match report."""
    inputs = run_in_parallel(
        spark,
        lambda: _merge_candidates(spark, data_dir),
        lambda: _build_match_aliases(spark, data_dir),
    )
    return display.select_display_passages(*inputs)


def pack_context_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each match's candidate passages into the prompt's character budget."""
    return display.pack_prompt_context(
        read_table(spark, data_dir, "context_candidates")
    )


def context_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ordered context retrieval queries for each match from its teams and metric leaders."""
    tables = compute_metric_tables(spark, data_dir)
    return build_context_queries(tables, get_match_teams(tables.teams, tables.lineups))


def match_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve and rank notes for each match, covering its own teams and methodology."""
    _, contexts = build_metrics_and_contexts(spark, data_dir)
    return contexts.offers.select(
        "match_id", "doc_id", "place", "query_no", "title", "score"
    )
