"""Tests for shuffle size when many matches retrieve the same long passage, using synthetic notes and matches."""

from tests.shuffles import sum_shuffle_metric
from tests.support import create_df, collect_sorted
from touchline.retrieval.aliases import MatchAliases
from touchline.retrieval.display import MAX_PROMPT_CHARS, pack_prompt_context
from touchline.retrieval.index import ensure_index
from touchline.retrieval.match_context import MatchSearches, retrieve_contexts

LONG_TEXT = " ".join(["lectura del xG"] * 2000)
NUM_MATCHES = 100


def test_retrieval_does_not_shuffle_full_passage_per_match(spark, tmp_path):
    index = ensure_index(
        create_df(spark, [("guia.md", LONG_TEXT)], "context_docs"), str(tmp_path)
    )
    matches_df = spark.range(NUM_MATCHES).selectExpr("string(id) AS match_id")
    teams_df = matches_df.selectExpr("*", "'Norte' AS team", "1 AS team_no")
    searches = MatchSearches(
        matches_df.selectExpr("*", "1 AS query_no", "'xg' AS query_text"),
        create_df(spark, [(1, "xg", 5)], "search_queries"),
        MatchAliases.of(
            teams_df, create_df(spark, [("norte", "norte")], "team_aliases")
        ).stored(),
    )
    candidates_df = retrieve_contexts(searches, index).offers
    assert collect_sorted(candidates_df.groupBy("text", "snippet").count()) == [
        (LONG_TEXT, LONG_TEXT, NUM_MATCHES)
    ]
    assert (
        0
        < sum_shuffle_metric(pack_prompt_context(candidates_df), "dataSize")
        < NUM_MATCHES * 2 * MAX_PROMPT_CHARS
    )


def test_packing_truncates_long_passage_before_shuffle_and_omits_later_passages(spark):
    passages = [
        {"candidate_id": 1, "text": " " * 2000 + LONG_TEXT},
        {"candidate_id": 2, "text": "xG"},
    ]
    candidates = [
        {"match_id": f"m{n}", "title": "t", "source": "s", **passage}
        for n in range(NUM_MATCHES)
        for passage in passages
    ]
    packed_df = pack_prompt_context(create_df(spark, candidates, "context_candidates"))
    assert (
        0
        < sum_shuffle_metric(packed_df, "dataSize")
        < NUM_MATCHES * 2 * MAX_PROMPT_CHARS
    )
    expected_block = f"[1] t (s)\n{LONG_TEXT}"[:MAX_PROMPT_CHARS].rstrip() + "..."
    assert (
        collect_sorted(packed_df, "block", "pieces", "offered", "cut")
        == [(expected_block, 1, 2, True)] * NUM_MATCHES
    )
