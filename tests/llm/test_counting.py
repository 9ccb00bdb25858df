"""Test that corpus-wide counts are propagated back to every block, both directly and through relays."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_corpus_df, prose, split_words
from tests.support import collect_sorted
from touchline.llm import counting, ragged
from touchline.llm.counting import (
    Role,
    compute_global_counts,
    map_blocks_with_counts,
    build_word_blocks,
)
from touchline.sources.scratch import ScratchWorkspace


@pytest.mark.parametrize("fan_out", [100, 4])
def test_global_word_counts_with_and_without_deleted_fold(spark, monkeypatch, fan_out):
    def count_block_words(block):
        return [np.unique(block.words, return_counts=True)]

    def build_counts_table(block, totals):
        counts = totals[0][np.unique(block.words, return_inverse=True)[1]]
        return pa.table(
            {"doc_id": block.doc_ids, "counts": ragged.to_arrow(counts, block.lengths)}
        )

    def compute_expected(output_roles, counted_roles):
        totals = Counter(
            word
            for doc_id, text in rows
            if doc_id % 3 in counted_roles
            for word in split_words(text, lower=True)
        )
        return [
            (n, [totals[word] for word in split_words(text, lower=True)])
            for n, text in rows
            if n % 3 in output_roles
        ], totals

    monkeypatch.setattr(counting, "_WORDS_PER_SHARD", 60)
    rows = [(doc_id, prose(doc_id, 40)) for doc_id in range(60)]
    schema = "doc_id bigint, counts array<bigint>"
    with ScratchWorkspace(spark, "counts") as workspace:
        blocks = workspace.store(
            build_word_blocks(
                create_corpus_df(spark, rows), "int(doc_id % 3)", block_bytes=1500
            )
        )
        global_counts = compute_global_counts(
            blocks, count_block_words, workspace, fan_out
        )
        expected_all, totals = compute_expected(
            output_roles=set(Role), counted_roles={Role.COUNTED, Role.DELETED}
        )
        assert (
            collect_sorted(
                map_blocks_with_counts(
                    blocks, global_counts, build_counts_table, schema
                )
            )
            == expected_all
        )
        assert collect_sorted(global_counts, "sum(n_keys)") == [(len(totals),)]
        expected_deleted, _ = compute_expected(
            output_roles={Role.DELETED}, counted_roles={Role.COUNTED}
        )
        assert (
            collect_sorted(
                map_blocks_with_counts(
                    blocks, global_counts, build_counts_table, schema, deleted=True
                )
            )
            == expected_deleted
        )
