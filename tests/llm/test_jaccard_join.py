"""Test the prefix-tree similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_corpus_df,
    data_dir,
    sort_rows,
    prose,
    generate_table_rows,
    split_words,
)
from tests.support import collect_sorted
from touchline.llm import jaccard_join, queries
from touchline.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from touchline.llm.prefix_tree import IndexedSet, PrefixTree


def brute_force_groups(rows, width, threshold_pct):
    shingle_sets = []
    for _, text in rows:
        words = split_words(text, lower=True)
        shingle_sets.append(
            {
                " ".join(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    groups = [{i} for i in range(len(rows))]
    degrees = Counter()
    for (left_idx, left_set), (right_idx, right_set) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        passes_length_filter = (
            0
            < threshold_pct * max(len(left_set), len(right_set))
            <= 100 * min(len(left_set), len(right_set))
        )
        if passes_length_filter and 100 * len(
            left_set & right_set
        ) >= threshold_pct * len(left_set | right_set):
            degrees.update((left_idx, right_idx))
            merged = groups[left_idx] | groups[right_idx]
            for i in merged:
                groups[i] = merged
    component_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return sort_rows(
        (doc_id, len(shingle_sets[i]), component_ids[i], degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    )


def make_near_duplicate_docs():
    """Generate a large near-duplicate cluster, a transitive chain of sliding windows, and many exact duplicates."""
    rng, texts = random.Random(0), []
    for _ in range(120):
        words = prose(10, 150).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(150)] = rng.choice("pqr")
        texts.append(" ".join(words[: 150 - rng.randrange(6)]))
    texts += [
        " ".join(prose(11, 300).split()[offset : offset + 100])
        for offset in range(0, 160, 4)
    ]
    texts += [prose(12, 20)] * 60 + [
        f"{prose(13, 30)} {prose(seed, 30)}" for seed in range(100, 130)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_groups_and_degrees_match_brute_force_with_skew_and_edge_cases(
    spark, width, percent
):
    rows = make_near_duplicate_docs() + EDGE_CASE_DOCS
    small_chunk_options = {"chunk_shingles": 4000, "block_bytes": 30_000}
    groups_df = jaccard_groups(
        create_corpus_df(spark, rows),
        width=width,
        threshold=percent / 100,
        **small_chunk_options,
    )
    assert collect_sorted(groups_df) == brute_force_groups(rows, width, percent)


def test_large_input_plans_match_brute_force(spark, as_if_large):
    assert collect_sorted(
        jaccard_groups(create_corpus_df(spark, make_near_duplicate_docs()))
    ) == brute_force_groups(make_near_duplicate_docs(), 5, 80)


def test_query_matches_brute_force(spark):
    expected = brute_force_groups(
        generate_table_rows("documents", "doc_id", "text"), 3, 90
    )
    assert collect_sorted(queries.near_duplicate_groups(spark, data_dir())) == expected


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g h"),
    ]
    groups_df = jaccard_groups(create_corpus_df(spark, rows), width=1, threshold=0.9)
    assert collect_sorted(groups_df) == [(1, 10, 1, 1), (2, 9, 1, 1), (3, 8, 3, 0)]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = create_corpus_df(spark, [*EDGE_CASE_DOCS, (7, prose(1, 59)), (9002, "")])
    deduplicated_df = drop_near_duplicates(docs)
    dropped_rows = {(9005, "ONE"), (9008, prose(1, 60)), (None, prose(4, 30))}
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(
        {*EDGE_CASE_DOCS, (7, prose(1, 59))} - dropped_rows
    )


def test_pruning_intra_cluster_pairs_matches_brute_force(spark):
    deduplicated_df = drop_near_duplicates(
        create_corpus_df(spark, make_near_duplicate_docs()),
        threshold=0.88,
        chunk_shingles=1000,
    )
    component_ids = {
        component_id
        for _, _, component_id, _ in brute_force_groups(
            make_near_duplicate_docs(), 5, 88
        )
    }
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in sorted(component_ids)
    ]


def test_deduplicates_large_cluster_without_joining_all_chunks(spark, monkeypatch):
    original_join, join_stats = jaccard_join._meet, []

    def join_spy(chunked_df, *args):
        join_stats.append(
            chunked_df.selectExpr(
                "count(*) AS members", "coalesce(sum(partners), 0) AS sent"
            ).first()
        )
        return original_join(chunked_df, *args)

    monkeypatch.setattr(jaccard_join, "_meet", join_spy)
    docs = create_corpus_df(
        spark, [(doc_id, f"{prose(10, 100)} ending{doc_id}") for doc_id in range(600)]
    )
    assert collect_sorted(
        drop_near_duplicates(docs, chunk_shingles=1500), "doc_id"
    ) == [(0,)]
    assert (
        join_stats[0].members == 600
        and sum(stats.sent for stats in join_stats) < 3 * 600
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    assert collect_sorted(jaccard_groups(create_corpus_df(spark, rows))) == [
        (doc_id, 0, doc_id, 0) for doc_id, _ in rows
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
        min_size=2,
        max_size=14,
    ),
    st.sets(st.integers(0, 9)),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_prefix_tree_finds_only_similar_pairs_whose_first_shared_element_is_an_anchor(
    samples, anchors, threshold
):
    indexed_sets = [
        IndexedSet(np.array(sorted(shared)), len(shared) + n_unshared)
        for shared, n_unshared in samples
    ]
    matches = PrefixTree(indexed_sets[::2]).join(
        indexed_sets, threshold, np.array(sorted(anchors))
    )
    expected = [
        (build_idx, probe_idx)
        for (build_idx, (build_set, n_build_unshared)), (
            probe_idx,
            (probe_set, n_probe_unshared),
        ) in itertools.product(enumerate(samples[::2]), enumerate(samples))
        if len(build_set & probe_set)
        >= threshold
        * (len(build_set | probe_set) + n_build_unshared + n_probe_unshared)
        and min(build_set & probe_set) in anchors
    ]
    assert (
        sorted(
            (build_idx, int(probe_idx))
            for build_idx, probe_indices in matches
            for probe_idx in probe_indices
        )
        == expected
    )
