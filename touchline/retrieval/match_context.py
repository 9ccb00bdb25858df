"""Batch retrieval of context passages for all matches from the text index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql import literal
from touchline.functions.text import filled
from touchline.operators.metrics import MetricTables
from touchline.operators.ordering import (
    RunningAggregate,
    first_row_per_group,
    with_small_group_running_aggregates,
)
from touchline.operators.sizing import (
    broadcast_if_small,
    prepare_lookup_side,
    repartition_for_parallelism,
)
from touchline.operators.summary import collect_leaders_by_type, get_match_teams
from touchline.retrieval.aliases import MatchAliases
from touchline.retrieval.display import with_snippets
from touchline.retrieval.index import TextIndex
from touchline.retrieval.passages import (
    IS_ADMISSIBLE,
    METHODOLOGY_TERMS,
    classify_candidates,
    rank_candidates,
    profile_passages,
)
from touchline.retrieval.search import QUANTIZED_SCORE, search
from touchline.session import run_in_parallel
from touchline.sources.scratch import materialize

HITS_PER_SEARCH = 5

# Queries for each match, in order: two per team, three on its stat leaders and three on methodology.
TEAM_QUERY_TEMPLATES = (
    "{team}",
    "{team} contexto tactico analisis partido xG presiones recuperaciones",
)
STYLE_QUERY_TEMPLATE = "estilo tactico {busiest}"
PRESSING_QUERY_TEMPLATE = "recuperaciones presion contexto tactico {recovering}"
PLAYER_QUERY_TEMPLATE = "perfil jugador {involved}"
METHODOLOGY_QUERIES = (
    "metricas xG OBV presiones recuperaciones tiros pases",
    "intensidad temporal zonas progresion lectura tactica",
    "como interpretar informe partido datos Kafka Spark RAG",
)


def build_context_queries(tables: MetricTables, teams: DataFrame) -> DataFrame:
    """Build each match's queries (``query_no``, ``query_text``) from its metrics and numbered ``teams``."""
    team_queries = teams.selectExpr(
        "match_id",
        "team_no",
        f"posexplode(array({', '.join(map(filled, TEAM_QUERY_TEMPLATES))})) AS (step, query_text)",
    )
    leader_types = [
        "top_team_by_total_events",
        "top_team_by_recoveries",
        "top_player_by_participation",
    ]
    leaders = collect_leaders_by_type(tables, leader_types).selectExpr(
        "match_id",
        "leaders.top_team_by_total_events.team AS busiest",
        "leaders.top_team_by_recoveries.team AS recovering",
        "leaders.top_player_by_participation.player AS involved",
    )
    match_query_exprs = [
        f"IF(busiest != '', {filled(STYLE_QUERY_TEMPLATE)}, NULL)",
        f"IF(recovering NOT IN ('', busiest), {filled(PRESSING_QUERY_TEMPLATE)}, NULL)",
        f"IF(involved != '', {filled(PLAYER_QUERY_TEMPLATE)}, NULL)",
        *map(literal, METHODOLOGY_QUERIES),
    ]
    match_queries = leaders.selectExpr(
        "match_id",
        "int(NULL) AS team_no",
        f"posexplode(array({', '.join(match_query_exprs)})) AS (step, query_text)",
    )
    queries = team_queries.unionByName(match_queries.filter("query_text IS NOT NULL"))
    numbered = with_small_group_running_aggregates(
        queries,
        ["match_id"],
        ["team_no", "step"],
        query_no=RunningAggregate("sum", "1"),
    )
    return numbered.selectExpr("match_id", "int(query_no) AS query_no", "query_text")


@dataclass(frozen=True)
class MatchSearches:
    """Materialized retrieval inputs for all matches, independent of the index.

    Matches share most of their queries, so ``queries`` holds the deduplicated query texts from ``by_match``.
    """

    by_match: DataFrame
    queries: DataFrame
    aliases: MatchAliases

    @classmethod
    def of(cls, tables: MetricTables, dictionary: DataFrame) -> MatchSearches:
        """Build the queries and team aliases for every match in ``tables``."""
        teams = materialize(get_match_teams(tables.teams, tables.lineups))

        def materialize_queries() -> tuple[DataFrame, DataFrame]:
            by_match = materialize(build_context_queries(tables, teams))
            query_texts = by_match.select("query_text").distinct()
            queries = query_texts.selectExpr(
                "*",
                "monotonically_increasing_id() AS query_id",
                f"{HITS_PER_SEARCH} AS k",
            )
            return by_match, materialize(queries)

        query_tables, aliases = run_in_parallel(
            teams.sparkSession,
            materialize_queries,
            lambda: MatchAliases.of(teams, dictionary).stored(),
        )
        return cls(*query_tables, aliases)


@dataclass(frozen=True)
class MatchContexts:
    """Profiled, ranked candidate passages with snippets (``offers``) and each match's team aliases."""

    offers: DataFrame
    aliases: MatchAliases


def retrieve_contexts(searches: MatchSearches, index: TextIndex) -> MatchContexts:
    """Retrieve the chunks for each match's queries, excluding other clubs' notes, ranked by ``place``.

    Each chunk is profiled once, however many matches retrieve it. Hits are deduplicated per match and chunk,
    keeping the first. Candidates are classified and ranked without their text, which is joined back at the end.
    """
    hits = materialize(
        search(searches.queries, index).join(searches.queries, "query_id")
    )
    match_hits = searches.by_match.join(hits, "query_text").selectExpr(
        "match_id",
        "doc_id",
        "query_no",
        "score",
        f"bigint(query_no) * {HITS_PER_SEARCH} + rank AS candidate_id",
    )
    retrieved_chunks = repartition_for_parallelism(
        index.chunks.join(
            prepare_lookup_side(hits.select("doc_id").distinct()), "doc_id"
        ),
        "doc_id",
    )
    passages = materialize(
        profile_passages(
            with_snippets(retrieved_chunks), "doc_id", searches.aliases.known
        )
    )
    features = prepare_lookup_side(passages.drop("text", "snippet"))
    candidates = first_row_per_group(
        match_hits, ["match_id", "doc_id"], ["candidate_id"]
    ).join(features, "doc_id")
    ranked = rank_candidates(
        classify_candidates(candidates, searches.aliases, METHODOLOGY_TERMS).filter(
            IS_ADMISSIBLE
        ),
        QUANTIZED_SCORE,
    )
    ranked_with_text = ranked.join(
        broadcast_if_small(passages.select("doc_id", "text", "snippet")), "doc_id"
    )
    return MatchContexts(
        ranked_with_text.withColumn("candidate_id", F.expr("bigint(place)")),
        searches.aliases,
    )
