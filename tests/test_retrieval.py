"""Index persistence, exact and approximate search, chunking and context packing, using synthetic documents."""

import math
from operator import itemgetter

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    records,
    get_scan_metrics,
    collect_sorted,
)
from touchline.errors import InputError
from touchline.plans.inputs import materialize_text_index
from touchline.retrieval.chunks import chunk_notes
from touchline.retrieval.display import pack_prompt_context
from touchline.retrieval.index import ensure_index, load_index
from touchline.retrieval.search import (
    CHAMPION_LIST_SIZE,
    padded,
    search,
    search_approximately,
)
from touchline.sources.tables import read_table


def notes(spark, **bodies):
    return create_df(
        spark, [(f"{stem}.md", body) for stem, body in bodies.items()], "context_docs"
    )


def test_only_content_paragraphs_become_chunks(spark):
    paragraphs = [
        "## Peña Norte ##",
        "tipo_documento: equipo\nestilo = directo",
        "# Juego\n Presiona\xa0 arriba\r\nFuente: archivo\ntodo el partido.",
        "Tres palabras solas",
        "Poco xG",
    ]
    assert collect_sorted(
        chunk_notes(notes(spark, norte="\n \t\n".join(paragraphs)))
    ) == [
        ("norte_1", "norte.md", "Peña Norte", "Presiona arriba todo el partido."),
        ("norte_2", "norte.md", "Peña Norte", "Poco xG"),
    ]


def test_index_stores_normalized_tfidf_weights(spark, tmp_path):
    index = ensure_index(notes(spark, a="xG y XG", b="xg", c="a b c d"), str(tmp_path))
    unigram_tfidf = 2 * (math.log(4 / 3) + 1)
    bigram_tfidf = math.log(4 / 2) + 1
    assert collect_sorted(index.weights) == [
        (
            "a_1",
            "xg",
            2,
            pytest.approx(unigram_tfidf / math.hypot(unigram_tfidf, bigram_tfidf)),
        ),
        (
            "a_1",
            "xg xg",
            1,
            pytest.approx(bigram_tfidf / math.hypot(unigram_tfidf, bigram_tfidf)),
        ),
        ("b_1", "xg", 1, pytest.approx(1)),
    ]


def test_padding_fills_short_lists_with_zero_scores(spark, tmp_path):
    index = ensure_index(
        notes(spark, a="solo xG", b="puro OBV", c="otro xG"), str(tmp_path)
    )
    queries_df = create_df(
        spark, [(1, "obv", 2), (2, "inaudito", None), (3, "obv", 0)], "search_queries"
    )
    assert collect_sorted(
        padded(search(queries_df, index), queries_df, index),
        "query_id",
        "rank",
        "doc_id",
        "score > 0",
    ) == [
        (1, 1, "b_1", True),
        (1, 2, "a_1", False),
        *(
            (2, rank, doc_id, False)
            for rank, doc_id in enumerate(["a_1", "b_1", "c_1"], 1)
        ),
    ]


def test_stored_index_is_reused_until_rebuild_succeeds(spark, tmp_path):
    def collect_sources(index):
        return collect_sorted(index.chunks, "source")

    index_dir = str(tmp_path)
    with pytest.raises(InputError, match="No text index"):
        load_index(spark, index_dir)
    ensure_index(notes(spark, old="solo xG"), index_dir)
    assert collect_sources(ensure_index(notes(spark, new="solo OBV"), index_dir)) == [
        ("old.md",)
    ]
    with pytest.raises(InputError, match="Nothing to index"):
        ensure_index(notes(spark, empty="# Título"), index_dir, force=True)
    assert collect_sources(load_index(spark, index_dir)) == [("old.md",)]
    ensure_index(notes(spark, new="solo OBV"), index_dir, force=True)
    assert collect_sources(load_index(spark, index_dir)) == [("new.md",)]


@pytest.fixture(scope="module", params=["tables", "odd_tables"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def index(spark, data):
    return materialize_text_index(spark, data.folder)


def test_pruned_search_returns_all_expected_hits(spark, data, index, as_if_large):
    hits_df = search(
        read_table(spark, data.folder, "search_queries"), index, prune=True
    )
    assert_same_rows(hits_df, data.select("SELECT * FROM search_hits"))


@pytest.mark.parametrize("champions", [CHAMPION_LIST_SIZE, 15])
def test_approximate_search_reaches_90_percent_recall_with_exact_scores(
    spark, data, index, champions
):
    approx_hits = records(
        search_approximately(
            read_table(spark, data.folder, "search_queries"), index, champions
        )
    )
    exact_hits = data.records("SELECT * FROM search_hits ORDER BY rank")
    exact_scores = {
        (row["query_id"], row["doc_id"]): row["score"]
        for row in data.records("SELECT * FROM search_scores")
    }
    cutoff_scores = {row["query_id"]: round(row["score"], 6) for row in exact_hits}

    rank_key = itemgetter("query_id", "rank")
    assert sorted(map(rank_key, approx_hits)) == sorted(map(rank_key, exact_hits))
    assert all(
        row["score"] == pytest.approx(exact_scores[row["query_id"], row["doc_id"]])
        for row in approx_hits
    )
    assert sum(
        round(row["score"], 6) >= cutoff_scores[row["query_id"]] for row in approx_hits
    ) >= 0.9 * len(exact_hits)


@pytest.mark.parametrize(
    ("budget", "pieces", "cut"),
    [(620, 2, False), (619, 2, True), (431, 2, True), (430, 1, False), (100, 0, False)],
)
def test_context_packing_at_budget_boundaries(spark, budget, pieces, cut):
    passage = {"match_id": "m1", "title": "t", "source": "s", "text": "x" * 300}
    candidates_df = create_df(
        spark, [{**passage, "candidate_id": i} for i in range(3)], "context_candidates"
    )
    assert collect_sorted(
        pack_prompt_context(candidates_df, budget),
        "pieces",
        "offered",
        "cut",
        "endswith(block, '...')",
    ) == [(pieces, 3, cut, cut)]


def test_single_term_query_scans_only_matching_weight_files(spark, tmp_path):
    bodies = {f"n{i}": f"xG del partido{i} y del equipo{i}" for i in range(50)}
    index = ensure_index(notes(spark, **bodies), str(tmp_path))
    hits_df = search(create_df(spark, [(1, "partido7", 1)], "search_queries"), index)
    assert (
        len(index.weights.inputFiles()) >= 8
        and max(get_scan_metrics(hits_df, "numFiles")) == 1
    )
    assert collect_sorted(hits_df, "doc_id") == [("n7_1",)]


def test_champion_lists_for_common_terms_are_stored_and_yield_exact_hits(
    spark, tmp_path
):
    paragraphs = [
        "xg " * (1 + i % 7) + f"nota{i}" for i in range(CHAMPION_LIST_SIZE + 200)
    ]
    index = ensure_index(notes(spark, a="\n\n".join(paragraphs)), str(tmp_path))
    assert collect_sorted(index.champions.groupBy("term").count()) == [
        ("xg", CHAMPION_LIST_SIZE),
        ("xg xg", CHAMPION_LIST_SIZE),
    ]
    for k in (3, CHAMPION_LIST_SIZE + 1):
        queries_df = create_df(
            spark, [(1, "xg", k), (2, "xg nota7", 2)], "search_queries"
        )
        assert_same_rows(
            search_approximately(queries_df, index), search(queries_df, index)
        )
