"""Scoring of terms shared by many queries that differ only by club name, using synthetic documents."""

from tests.support import assert_same_rows, create_df
from touchline.retrieval import search as searching
from touchline.retrieval.index import ensure_index
from touchline.retrieval.search import search
from touchline.sources.scratch import materialize


def test_shared_query_terms_are_scored_once_without_losing_hits(
    spark, tmp_path, monkeypatch
):
    def scores_spy(products_df):
        scored_dfs.append(materialize(original_scores(products_df)))
        return scored_dfs[-1]

    generic_paragraphs = [
        "contexto tactico " * (1 + i % 3) + f"del partido nota{i}" for i in range(600)
    ]
    club_paragraphs = [
        f"club{i} " * (1 + i % 4) + "juega muy bien " * (1 + i) for i in range(20)
    ]
    index = ensure_index(
        create_df(
            spark,
            [("a.md", "\n\n".join(generic_paragraphs + club_paragraphs))],
            "context_docs",
        ),
        str(tmp_path),
    )
    query_texts = [f"club{i} contexto tactico" for i in range(100)] + [
        "contexto contexto tactico",
        "muy bien",
    ]
    queries_df = create_df(
        spark,
        [(i, text, 1 + i % 5) for i, text in enumerate(query_texts)],
        "search_queries",
    )
    expected_df = search(queries_df, index, prune=False)

    scored_dfs = []
    original_scores = searching._scores
    monkeypatch.setattr(searching, "_scores", scores_spy)
    assert_same_rows(search(queries_df, index, prune=True), expected_df)
    assert (
        sum(df.count() for df in scored_dfs)
        < len(query_texts) * len(generic_paragraphs) / 5
    )
