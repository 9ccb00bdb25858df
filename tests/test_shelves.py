"""File partitioning of term weights, using synthetic documents."""

import random

from tests.support import create_df
from touchline.retrieval import blocks
from touchline.retrieval import index as indexing
from touchline.session import session_settings


def test_bucket_too_large_for_one_task_is_split_by_term(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    docs = [
        (f"n{i}.md", " ".join(f"w{rng.randrange(400)}" for _ in range(10)))
        for i in range(2000)
    ]
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 24_000)
    monkeypatch.setattr(indexing, "_WEIGHTS_PER_SHELF", 400, raising=False)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "48k"}
    ):
        index = indexing.ensure_index(
            create_df(spark, docs, "context_docs"), str(tmp_path)
        )

    unigram_files_df = (
        index.postings.filter("term NOT LIKE '% %'")
        .selectExpr("term", "input_file_name() AS file")
        .distinct()
    )
    assert 400 <= unigram_files_df.count() < 600
    assert index.postings.join(
        index.vocabulary, ["term", "bucket"], "left_anti"
    ).isEmpty()
