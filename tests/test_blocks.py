"""Tests for the index built for a specific set of queries, using synthetic documents."""

from tests.support import assert_same_rows, create_df
from touchline.retrieval import blocks, index
from touchline.retrieval.index import (
    build_index_for_queries,
    count_terms,
    unit_vectors,
    build_vocabulary,
)
from touchline.sources.scratch import materialize


def test_index_materializes_only_query_terms_with_exact_weights(spark, monkeypatch):
    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    regular_docs = [
        (i, f"Presión alta zona{i % 7} y zona{i % 3} alta nota{i}") for i in range(40)
    ]
    edge_cases = [
        (3, "alta otra vez"),
        (None, "sin presión"),
        (None, "sin clave"),
        (50, None),
        (51, "a b"),
        (52, "ALTA"),
    ]
    docs_df = create_df(spark, regular_docs + edge_cases, "doc_id bigint, text string")
    queries_df = create_df(
        spark,
        [(1, "presión alta", 2), (2, "nota7 inaudito", 2), (3, None, 2)],
        "search_queries",
    )
    counts_df = count_terms(docs_df, ["doc_id"])
    expected_df = unit_vectors(
        counts_df, build_vocabulary(counts_df, len(regular_docs + edge_cases)), "doc_id"
    )
    expected_df = expected_df.filter(
        "term IN ('presión', 'alta', 'presión alta', 'nota7')"
    )

    materialized_dfs = []
    monkeypatch.setattr(index, "materialize", materialize_spy)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 500)
    weights_df = build_index_for_queries(docs_df, queries_df).weights
    assert_same_rows(weights_df, expected_df.select(weights_df.columns))
    assert max(df.count() for df in materialized_dfs) == weights_df.count()
