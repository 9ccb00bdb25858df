"""Batch cosine similarity search, implemented as joins on terms.

Queries have ``query_id``, ``query_text`` and ``k``. Hits have ``query_id``, ``rank``, ``doc_id`` and
their exact ``score``; a chunk that shares no term with a query is never a hit.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from touchline.functions.sql import in_pushdown_filter, named_columns
from touchline.operators.joins import filter_by_keys, union_all
from touchline.operators.ordering import top_n_per_group
from touchline.operators.sizing import (
    broadcast_if_small,
    prepare_lookup_side,
    materialize_if_large,
    get_rows_per_task,
    get_shuffle_partitions,
)
from touchline.retrieval.index import (
    CHAMPION_LIST_SIZE,
    CHAMPION_ORDER,
    TextIndex,
    count_terms,
    unit_vectors,
)
from touchline.retrieval.prefixes import find_top_k_candidates
from touchline.session import run_in_parallel
from touchline.sources.scratch import materialize

DEFAULT_HITS = 4

# Compare scores at six decimal places so that duplicates tie regardless of floating-point summation order.
QUANTIZED_SCORE = "floor(score * 1e6 + 0.5D)"
_RANKING_ORDER = [f"{QUANTIZED_SCORE} DESC", "doc_id"]

# Maximum number of terms in a pushdown filter. Beyond this, the terms span every bucket anyway.
_MAX_FILTER_TERMS = 2000

_RESCORED_PER_HIT = 10

# Estimated cost of pruning, measured in weight multiplications: a cost per posting read,
# plus an overhead for each row that the cluster could have processed in the meantime.
_PRODUCTS_PER_WEIGHT = 4
_PRODUCTS_PER_ROW = 4

# Number of weight products that one task can aggregate in memory.
_PRODUCTS_PER_TASK = 4_000_000


class _QueryTerms(NamedTuple):
    """Materialized query vectors and their maximum ``k``.

    ``weights`` counts the postings for their terms, and ``products`` the multiplications for exhaustive scoring.
    ``listed`` holds each term's bucket and document frequency, or is None if there are too many to push down.
    """

    rows: DataFrame
    most_hits: int
    weights: int
    products: int
    listed: list[Row] | None


def search(
    queries: DataFrame, index: TextIndex, *, prune: bool | None = None
) -> DataFrame:
    """Return the exact top ``k`` chunks for each query.

    Common terms shared by many queries make each query match most of the corpus. With ``prune``,
    those terms are scored once, and only the chunks that can still reach a query's top ``k`` are shuffled.
    Both strategies give the same result; by default the one with the lower estimated cost is used.
    """
    terms = _vectorize_queries(queries, index)
    postings = _lookup_postings(index.postings, terms)
    if not (_should_prune(terms) if prune is None else prune):
        return _select_top_hits(
            _accumulate_scores(terms.rows, postings, terms.products), terms.most_hits
        )
    candidates = find_top_k_candidates(
        terms.rows, materialize(postings), terms.weights, terms.most_hits
    )
    return _select_top_hits(_scores(candidates), terms.most_hits)


def search_approximately(
    queries: DataFrame, index: TextIndex, champion_list_size: int = CHAMPION_LIST_SIZE
) -> DataFrame:
    """Return as many hits as ``search``, taking candidates only from each query term's champion list.

    Champion lists are precomputed at index time, so the scoring cost per query does not grow with the corpus.
    A chunk is missed if it is not in the champion list of any query term.
    """
    terms = _vectorize_queries(queries, index)
    candidates = postings = _lookup_postings(index.postings, terms)
    if (depth := max(champion_list_size, terms.most_hits)) <= CHAMPION_LIST_SIZE:
        candidates = _lookup_postings(
            index.postings, terms, CHAMPION_LIST_SIZE
        ).unionByName(_lookup_postings(index.champions, terms))
    if depth != CHAMPION_LIST_SIZE:
        candidates = _select_champions(terms, candidates, depth)
    return _select_top_hits(
        _rescore(
            _shortlist_candidates(terms, candidates, _RESCORED_PER_HIT),
            terms.rows,
            postings,
        ),
        terms.most_hits,
    )


def padded(hits: DataFrame, queries: DataFrame, index: TextIndex) -> DataFrame:
    """Pad ``hits`` to each query's ``k`` with other chunks, taken in ``doc_id`` order and scored zero."""
    query_limits = _prepare_queries(queries).select("query_id", "k")
    max_hits = query_limits.selectExpr("coalesce(max(k), 1)").first()[0]
    first_doc_ids = (
        index.chunks.orderBy("doc_id")
        .limit(max_hits)
        .selectExpr("collect_list(doc_id)")
        .scalar()
    )
    padding = query_limits.select(
        "*", F.explode(first_doc_ids).alias("doc_id"), F.lit(0.0).alias("score")
    )
    combined = union_all([hits.join(query_limits, "query_id"), padding])
    return _select_top_hits(
        combined.groupBy("query_id", "k", "doc_id").agg(
            *named_columns(score="max(score)")
        ),
        max_hits,
    )


def with_chunks(hits: DataFrame, index: TextIndex) -> DataFrame:
    """Join each hit to its chunk's source, title and text."""
    return hits.join(index.chunks, "doc_id").select(
        "query_id", "rank", "doc_id", "source", "title", "score", "text"
    )


def _prepare_queries(queries: DataFrame) -> DataFrame:
    return queries.selectExpr(
        "query_id", "query_text", f"coalesce(k, {DEFAULT_HITS}) AS k"
    ).filter("k > 0")


def _vectorize_queries(queries: DataFrame, index: TextIndex) -> _QueryTerms:
    counts = materialize_if_large(
        count_terms(_prepare_queries(queries), ["query_id", "k"], "query_text")
    )
    # The vocabulary grows with the corpus, so filter it to the query terms before joining.
    vectors = unit_vectors(
        counts, _filter_by_terms(index.vocabulary, counts), "query_id"
    )
    query_terms = materialize(
        vectors.selectExpr(
            "query_id",
            "k",
            "term",
            "term_count",
            "idf",
            "bucket",
            "chunks",
            "weight AS query_weight",
        )
    )
    term_stats = query_terms.groupBy("term", "bucket", "chunks").agg(
        *named_columns(k="max(k)", products="sum(chunks)")
    )
    collected_terms, (max_hits, num_weights, num_products) = run_in_parallel(
        query_terms.sparkSession,
        term_stats.limit(_MAX_FILTER_TERMS + 1).collect,
        term_stats.selectExpr("max(k)", "sum(chunks)", "sum(products)").first,
    )
    can_push_down = len(collected_terms) <= _MAX_FILTER_TERMS
    return _QueryTerms(
        query_terms,
        max_hits or 1,
        num_weights or 0,
        num_products or 0,
        collected_terms if can_push_down else None,
    )


def _lookup_postings(
    weights: DataFrame, terms: _QueryTerms, max_doc_freq: float = math.inf
) -> DataFrame:
    """Filter ``weights`` to the query terms that occur in at most ``max_doc_freq`` chunks."""
    if terms.listed is None:
        return _filter_by_terms(
            weights, terms.rows.filter(F.col("chunks") <= max_doc_freq)
        ).drop("bucket")
    selected_terms = [row for row in terms.listed if row.chunks <= max_doc_freq]
    bucket_postings = weights.filter(
        F.col("bucket").isin(sorted({row.bucket for row in selected_terms}))
    )
    return bucket_postings.filter(
        in_pushdown_filter("term", (row.term for row in selected_terms))
    ).drop("bucket")


def _should_prune(terms: _QueryTerms) -> bool:
    spark = terms.rows.sparkSession
    cluster_row_capacity = (
        get_rows_per_task(spark) * spark.sparkContext.defaultParallelism
    )
    return (
        terms.products
        > terms.weights * _PRODUCTS_PER_WEIGHT
        + cluster_row_capacity * _PRODUCTS_PER_ROW
    )


def _filter_by_terms(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the ``rows`` whose term appears in ``terms``."""
    return filter_by_keys(
        rows, "term", prepare_lookup_side(terms.select("term").distinct())
    )


def _scores(products: DataFrame) -> DataFrame:
    return products.groupBy("query_id", "k", "doc_id").agg(
        *named_columns(score="sum(weight * query_weight)")
    )


def _select_top_hits(scores: DataFrame, max_hits: int) -> DataFrame:
    hits = top_n_per_group(scores, ["query_id"], _RANKING_ORDER, max_hits).filter(
        "rank <= k"
    )
    return hits.select("query_id", "rank", "doc_id", "score")


def _accumulate_scores(
    terms: DataFrame, postings: DataFrame, products: int = 0
) -> DataFrame:
    """Score each chunk against the query ``terms``, using only the given ``postings``.

    Postings are repartitioned by ``doc_id`` before the join, so the far more numerous weight products are
    aggregated locally instead of being shuffled. The partition count scales with their number, ``products``.
    """
    num_partitions = max(
        get_shuffle_partitions(postings.sparkSession), products // _PRODUCTS_PER_TASK
    )
    return _scores(
        postings.repartition(num_partitions, "doc_id").join(
            broadcast_if_small(terms), "term"
        )
    )


def _rescore(shortlist: DataFrame, terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Compute the exact score of each query-chunk pair in ``shortlist``, using only those chunks' postings."""
    pairs = materialize(shortlist.select("query_id", "doc_id"))
    candidate_postings = filter_by_keys(
        postings, "doc_id", prepare_lookup_side(pairs.select("doc_id").distinct())
    )
    return _scores(
        pairs.join(broadcast_if_small(terms), "query_id").join(
            candidate_postings, ["doc_id", "term"]
        )
    )


def _select_champions(terms: _QueryTerms, postings: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(
        postings, ["term"], CHAMPION_ORDER, max(count, terms.most_hits)
    ).drop("rank")


def _shortlist_candidates(
    terms: _QueryTerms, champions: DataFrame, candidates_per_hit: int
) -> DataFrame:
    """Return the top candidates for each query, scored on champion list postings only."""
    return top_n_per_group(
        _accumulate_scores(terms.rows, champions),
        ["query_id"],
        _RANKING_ORDER,
        terms.most_hits * candidates_per_hit,
    )
