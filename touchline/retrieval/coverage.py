"""Measure note coverage per team, flagging missing aliases, missing notes and notes that search fails to retrieve."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.sql import case_when, named_columns
from touchline.operators.joins import left_join_all
from touchline.operators.sizing import broadcast_if_small, repartition_for_parallelism
from touchline.retrieval.aliases import expand_aliases, get_known_aliases
from touchline.retrieval.index import TextIndex
from touchline.retrieval.match_context import HITS_PER_SEARCH
from touchline.retrieval.passages import profile_passages
from touchline.retrieval.search import search
from touchline.session import run_in_parallel
from touchline.sources.scratch import materialize

_COUNT_COLUMNS = ["notes", "passages", "hits", "own_hits", "foreign_hits"]
_STATUS_EXPR = case_when(
    {
        "no_alias": "has_alias IS NULL",
        "no_notes": "passages = 0",
        "not_retrieved": "own_hits = 0",
    },
    otherwise="ok",
)


def compute_note_coverage(
    clean_events: DataFrame, index: TextIndex, dictionary: DataFrame
) -> DataFrame:
    """Count the notes and passages mentioning each named team and the search hits for its name, and add a ``status``.

    ``own_hits`` contain one of the team's dictionary aliases; ``foreign_hits`` are the remaining hits about any club.
    """
    match_counts = (
        clean_events.filter("team != ''")
        .groupBy("team")
        .agg(*named_columns(matches="count(DISTINCT match_id)"))
    )
    teams = materialize(
        match_counts.selectExpr("*", "monotonically_increasing_id() AS query_id")
    )
    queries = teams.selectExpr(
        "query_id", "team AS query_text", f"{HITS_PER_SEARCH} AS k"
    )
    profiled = profile_passages(
        repartition_for_parallelism(index.chunks, "doc_id"),
        "doc_id",
        get_known_aliases(dictionary),
    ).selectExpr(
        "doc_id",
        "source",
        "mentions.alias AS aliases",
        "size(mentions) > 0 OR reason IS NOT NULL AS on_a_club",
    )
    aliases, passages, hits = run_in_parallel(
        clean_events.sparkSession,
        lambda: materialize(expand_aliases(teams, dictionary).filter("in_dictionary")),
        lambda: materialize(profiled),
        lambda: materialize(search(queries, index).join(teams, "query_id")),
    )
    alias_mentions = passages.selectExpr(
        "doc_id", "source", "explode(aliases) AS alias"
    )
    team_mentions = alias_mentions.join(broadcast_if_small(aliases), "alias")
    team_passages = materialize(
        team_mentions.select("team", "doc_id", "source").distinct()
    )
    mention_counts = team_passages.groupBy("team").agg(
        *named_columns(notes="count(DISTINCT source)", passages="count(*)")
    )
    hit_stats = (
        hits.join(passages.select("doc_id", "on_a_club"), "doc_id")
        .join(
            team_passages.selectExpr("team", "doc_id", "true AS is_own"),
            ["team", "doc_id"],
            "left",
        )
        .groupBy("team")
        .agg(
            *named_columns(
                hits="count(*)",
                own_hits="count(is_own)",
                foreign_hits="count_if(is_own IS NULL AND on_a_club)",
                first_own_rank="min(IF(is_own, rank, NULL))",
            )
        )
    )
    teams_with_alias = aliases.selectExpr("team", "true AS has_alias").distinct()
    coverage = left_join_all(
        teams, "team", teams_with_alias, mention_counts, hit_stats
    ).fillna(0, _COUNT_COLUMNS)
    return coverage.selectExpr(
        "team",
        "matches",
        *_COUNT_COLUMNS,
        "first_own_rank",
        f"{_STATUS_EXPR} AS status",
    )
