"""Vocabulary lookup for query terms, using synthetic documents."""

from tests.shuffles import sum_shuffle_metric
from tests.support import create_df, collect_sorted
from touchline.operators.sizing import SMALL_INPUT_BYTES, estimate_input_bytes
from touchline.retrieval import search as searching
from touchline.retrieval.index import ensure_index, unit_vectors
from touchline.session import session_settings


def test_term_lookup_does_not_shuffle_vocabulary_too_large_to_broadcast(
    spark, tmp_path, monkeypatch
):
    def unit_vectors_spy(*args):
        vectors_df = unit_vectors(*args)
        shuffle_record_counts.append(
            sum_shuffle_metric(vectors_df, "shuffleRecordsWritten")
        )
        return vectors_df

    paragraphs = [f"xG del club{i}" for i in range(2000)]
    index = ensure_index(
        create_df(spark, [("a.md", "\n\n".join(paragraphs))], "context_docs"),
        str(tmp_path),
    )
    shuffle_record_counts = []
    monkeypatch.setattr(searching, "unit_vectors", unit_vectors_spy)
    no_broadcast_conf = {
        SMALL_INPUT_BYTES: estimate_input_bytes(index.vocabulary) - 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, no_broadcast_conf):
        hits_df = searching.search(
            create_df(spark, [(1, "club7 inaudito", 5)], "search_queries"), index
        )
        assert collect_sorted(hits_df, "doc_id") == [("a_8",)]
    assert 0 < sum(shuffle_record_counts) < 20
