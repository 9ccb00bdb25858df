"""Exact rescoring of approximate search candidates, using synthetic documents."""

from tests.shuffles import sum_shuffle_metric
from tests.support import assert_same_rows, create_df
from touchline.retrieval.index import ensure_index
from touchline.retrieval.search import search, search_approximately
from touchline.session import session_settings


def test_rescoring_shuffles_only_candidate_chunk_weights(spark, tmp_path):
    paragraphs = ["xg " * (1 + i % 7) + f"nota{i}" for i in range(3000)]
    index = ensure_index(
        create_df(spark, [("a.md", "\n\n".join(paragraphs))], "context_docs"),
        str(tmp_path),
    )
    queries_df = create_df(spark, [(1, "xg", 2)], "search_queries")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        hits_df = search_approximately(queries_df, index)
        assert (
            0
            < sum_shuffle_metric(hits_df, "shuffleRecordsWritten")
            < len(paragraphs) / 10
        )
    assert_same_rows(hits_df, search(queries_df, index))
