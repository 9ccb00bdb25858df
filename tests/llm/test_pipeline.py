"""Test the pipeline end to end on a corpus with one injected case per stage. The email address is fictional."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import EDGE_CASE_DOCS, create_corpus_df, junk, prose
from tests.support import create_arrow_table, collect_sorted
from touchline.llm.queries import TOKENIZER_FILE
from touchline.llm.tokenization import get_tokenizer_path

BENCHMARK_ITEM = prose(5000, 30)
CLEAN_DOCS = {doc_id: prose(doc_id + 100, 80) for doc_id in range(300) if doc_id % 4}
INJECTED_DOCS = {
    **{doc_id: junk(doc_id, 80) for doc_id in range(0, 300, 4)},
    400: CLEAN_DOCS[1],
    401: f"{CLEAN_DOCS[2]} more",
    402: f"{prose(402, 40)} {BENCHMARK_ITEM}",
    403: f"{prose(403, 80)} ana@mail.test",
    404: None,
}


def write_folder(spark, data_path, rows):
    create_corpus_df(spark, rows).write.parquet(str(data_path / "documents.parquet"))
    pq.write_table(
        create_arrow_table([(1, BENCHMARK_ITEM)], "item_id bigint, text string"),
        data_path / "benchmark.parquet",
    )
    labels = create_arrow_table(
        [(doc_id, 1) for doc_id in CLEAN_DOCS], "doc_id bigint, quality int"
    )
    pq.write_table(labels, data_path / "labels.parquet")
    return str(data_path)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rows = [*CLEAN_DOCS.items(), *INJECTED_DOCS.items(), (1, CLEAN_DOCS[1])]
    packed_df = corpus_pipeline.run(spark, write_folder(spark, tmp_path, rows))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    assert collect_sorted(packed_df, "doc_id", "ids") == [
        (
            doc_id,
            np.array(
                [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
            ).tobytes(),
        )
        for doc_id, text in {**CLEAN_DOCS, 403: f"{prose(403, 80)} [EMAIL]"}.items()
    ]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCS], ids=["empty", "odd"])
def test_all_stages_handle_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    sf_dir = write_folder(spark, tmp_path, rows)
    docs = create_corpus_df(spark, rows)
    results = [stage(spark, docs, sf_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    counts = [result.count() for result in results[:-1]] + [
        results[-1].filter("piece = 0").count()
    ]
    assert counts == ([12, 13, 16, 16, 16] if rows else [0] * 5)
