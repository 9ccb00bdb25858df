"""Top-k pruning for queries that share common terms, using synthetic documents and queries."""

import random

import pytest

from tests.support import assert_same_rows, create_df, collect_sorted
from touchline.retrieval import prefixes
from touchline.retrieval import search as searching
from touchline.retrieval.index import ensure_index
from touchline.retrieval.search import search
from touchline.sources.scratch import materialize


def build_test_index(spark, paragraphs, index_dir):
    return ensure_index(
        create_df(spark, [("a.md", "\n\n".join(paragraphs))], "context_docs"),
        str(index_dir),
    )


def test_pruning_limits_scored_pairs_when_many_chunks_mention_the_club(
    spark, tmp_path, monkeypatch
):
    def scores_spy(products_df):
        scored_dfs.append(materialize(original_scores(products_df)))
        return scored_dfs[-1]

    paragraphs = [
        f"club{i % 40} contexto tactico " + f"nota{i} " * (1 + i % 9)
        for i in range(800)
    ]
    index = build_test_index(spark, paragraphs, tmp_path)
    queries_df = create_df(
        spark,
        [(club, f"club{club} contexto tactico", 3) for club in range(40)],
        "search_queries",
    )
    expected_df = search(queries_df, index, prune=False)

    scored_dfs = []
    original_scores = searching._scores
    monkeypatch.setattr(searching, "_scores", scores_spy)
    assert_same_rows(search(queries_df, index, prune=True), expected_df)
    assert 0 < sum(df.count() for df in scored_dfs) < 2 * len(paragraphs)


def test_pruned_search_matches_exhaustive_search_on_random_text_with_duplicates(
    spark, tmp_path, monkeypatch
):
    def random_text(num_words):
        return " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(num_words))

    rng = random.Random(1)
    paragraphs = [random_text(rng.randint(4, 12)) for _ in range(400)]
    index = build_test_index(spark, paragraphs + paragraphs[:5] * 40, tmp_path)
    query_rows = [
        (i, random_text(rng.randint(1, 8)), rng.choice([None, 1, 3, 7]))
        for i in range(300)
    ]
    queries_df = create_df(spark, query_rows, "search_queries")
    monkeypatch.setattr(prefixes, "_WEIGHTS_PER_BLOCK", 700)
    assert_same_rows(
        search(queries_df, index, prune=True), search(queries_df, index, prune=False)
    )
    assert search(
        create_df(spark, [(1, "inaudito", 2)], "search_queries"), index, prune=True
    ).isEmpty()


def test_top_k_candidates_include_chunk_tied_after_rounding(spark):
    schema = "query_id int, k int, term string, term_count int, idf double, chunks int, query_weight double"
    terms_df = create_df(spark, [(1, 1, "xg", 1, 9.0, 50, 1.0)], schema)
    postings_df = spark.range(50).selectExpr(
        "id AS doc_id", "'xg' AS term", "IF(id = 0, 0.4999996D, 0.5000004D) weight"
    )
    candidates_df = prefixes.find_top_k_candidates(terms_df, postings_df, 50, 1)
    assert collect_sorted(candidates_df, "doc_id", "weight * query_weight") == [
        (0, pytest.approx(0.4999996, abs=1e-12)),
        (1, pytest.approx(0.5000004, abs=1e-12)),
    ]
