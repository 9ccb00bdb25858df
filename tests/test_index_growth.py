"""Tests that index builds scale by adding tasks of bounded size, using synthetic notes."""

from tests.support import assert_same_rows, create_df
from touchline.retrieval import blocks
from touchline.retrieval.index import (
    ensure_index,
    count_terms,
    unit_vectors,
    build_vocabulary,
)


def test_index_build_bounds_block_size_and_matches_plain_join_weights(
    spark, tmp_path, monkeypatch
):
    def repartition_spy(df, key, tasks):
        task_counts.append(tasks)
        return original_repartition(df, key, tasks)

    bodies = [
        f"xG del partido{i % 7} y del equipo{i} del equipo{i}" for i in range(240)
    ]
    notes_df = create_df(
        spark,
        [(f"n{n}.md", body) for n, body in enumerate([*bodies, "a b c d"])],
        "context_docs",
    )
    task_counts = []
    original_repartition = blocks.dealt
    monkeypatch.setattr(blocks, "dealt", repartition_spy)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1000)
    index = ensure_index(notes_df, str(tmp_path))
    assert task_counts and min(task_counts) >= sum(map(len, bodies)) / 1000

    term_counts_df = count_terms(index.chunks, ["doc_id"])
    vocabulary_df = build_vocabulary(term_counts_df, len(bodies) + 1)
    assert_same_rows(index.vocabulary.drop("bucket"), vocabulary_df)
    assert_same_rows(
        index.weights,
        unit_vectors(term_counts_df, vocabulary_df, "doc_id").select(
            *index.weights.columns
        ),
    )
