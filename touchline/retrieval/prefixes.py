"""Exact top-k retrieval for a batch of queries, scoring shared query prefixes only once.

Each query's terms are sorted by descending document frequency and expanded into prefixes. A chunk reaches its
full score at the prefix ending in the rarest term it shares with the query, and no other chunk's partial score
there exceeds its full score. So every hit ranks in the top k among the chunks containing the last term of some prefix.

Queries that differ only in rare terms share the prefixes that end in common terms, and each distinct prefix
is scored once. Prefixes are identified by a 64-bit hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.functions.sql import named_columns
from touchline.operators.ordering import top_n_per_group
from touchline.operators.sizing import broadcast_if_small
from touchline.retrieval.blocks import dealt
from touchline.sources.scratch import materialize

_WEIGHTS_PER_BLOCK = 1_000_000

# Scores that are this far apart cannot tie when rounded to six decimal places.
_TIE_TOLERANCE = 2e-6


def find_top_k_candidates(
    terms: DataFrame, postings: DataFrame, weights: int, max_hits: int
) -> DataFrame:
    """Return a small superset of each query's top ``max_hits`` chunks. ``weights`` is the row count of ``postings``.

    ``weight * query_weight`` is the exact score for a top chunk and a lower bound for any other candidate.
    """
    query_prefixes = materialize(_build_query_prefixes(terms))
    prefixes = query_prefixes.groupBy("prefix", "depth", "term", "pull").agg(
        *named_columns(
            first="min(place)",
            last="max(place)",
            margin=f"{_TIE_TOLERANCE} / min(query_weight)",
        )
    )
    top_chunks = materialize(
        _find_top_chunks_per_prefix(prefixes, postings, weights, max_hits)
    )
    candidates = query_prefixes.join(
        broadcast_if_small(top_chunks), "prefix"
    ).repartition("query_id")
    return candidates.groupBy("query_id", "k", "doc_id").agg(
        *named_columns(weight="max(weight)", query_weight="max(query_weight)")
    )


def _build_query_prefixes(terms: DataFrame) -> DataFrame:
    """Return each query's prefixes, with the last term's raw weight (``pull``) and the query's normalisation factor.

    Queries are numbered in order of their sorted term lists, so those sharing a prefix are adjacent by ``place``.
    """
    query_vectors = terms.groupBy("query_id", "k").agg(
        *named_columns(
            wording="sort_array(collect_list(struct(chunks, term, term_count * idf AS pull)), false)",
            query_weight="max(query_weight / (term_count * idf))",
        )
    )
    sorted_queries = query_vectors.orderBy("wording").selectExpr(
        "*", "monotonically_increasing_id() AS place"
    )
    query_columns = "query_id", "k", "query_weight", "place"
    prefix_hash_expr = "bit_xor(xxhash64(step)) OVER (PARTITION BY place ORDER BY depth ROWS UNBOUNDED PRECEDING) AS prefix"
    exploded_terms = sorted_queries.selectExpr(
        *query_columns, "posexplode(wording) AS (depth, step)"
    )
    return exploded_terms.selectExpr(
        *query_columns, "depth", "step.term", "step.pull", prefix_hash_expr
    )


def _find_top_chunks_per_prefix(
    prefixes: DataFrame, postings: DataFrame, weights: int, max_hits: int
) -> DataFrame:
    """Return the top-scoring chunks for each prefix. A prefix is only sent to blocks that contain its last term."""

    def score_block(block_postings: pa.Table, block_prefixes: pa.Table) -> pa.Table:
        return _find_top_chunks_in_block(block_postings, block_prefixes, max_hits)

    num_blocks = max(
        postings.sparkSession.sparkContext.defaultParallelism,
        -(-weights // _WEIGHTS_PER_BLOCK),
    )
    block_postings = postings.selectExpr(
        f"int(pmod(xxhash64(doc_id), {num_blocks})) AS block",
        "doc_id",
        "term",
        "weight",
    )
    block_prefixes = (
        block_postings.select("term", "block").distinct().join(prefixes, "term")
    )
    # Both sides derive from the postings, so re-alias one to avoid ambiguous column references in the cogroup.
    cogrouped = dealt(block_postings, "block", num_blocks).cogroup(
        dealt(block_prefixes.toDF(*block_prefixes.columns), "block", num_blocks)
    )
    schema = f"prefix bigint, margin double, doc_id {dict(postings.dtypes)['doc_id']}, weight double"
    window_spec = "PARTITION BY prefix ORDER BY weight DESC ROWS UNBOUNDED PRECEDING"
    ranked = cogrouped.applyInArrow(score_block, schema).selectExpr(
        "*", f"nth_value(weight, {max_hits}) OVER ({window_spec}) bar"
    )
    candidates = ranked.filter("bar IS NULL OR weight >= bar - margin")
    return top_n_per_group(
        candidates, ["prefix", "weight"], ["doc_id"], max_hits
    ).select("prefix", "doc_id", "weight")


def _find_top_chunks_in_block(
    postings: pa.Table, prefixes: pa.Table, max_hits: int
) -> pa.Table:
    """Find each prefix's top chunks depth-first, adding its last term's scores and reverting them on backtracking."""
    doc_ids = pc.unique(postings["doc_id"]).sort()
    terms = pc.unique(postings["term"])
    term_indices = pc.index_in(postings["term"], terms).to_numpy()
    order = np.argsort(term_indices, kind="stable")
    offsets = np.append(0, np.cumsum(np.bincount(term_indices)))
    chunk_indices = (
        pc.index_in(postings["doc_id"], doc_ids).to_numpy()[order].astype(np.intp)
    )
    weights = postings["weight"].to_numpy()[order]

    prefixes = prefixes.sort_by([("first", "ascending"), ("depth", "ascending")])
    last_term_indices = pc.index_in(prefixes["term"], terms).to_numpy()
    prefix_columns = (
        prefixes[name].to_numpy() for name in ("pull", "first", "last", "margin")
    )
    scores, stack = np.zeros(len(doc_ids)), []
    top_chunks = [chunk_indices[:0]]
    top_scores = [weights[:0]]
    for start, end, term_weight, first_query, last_query, margin in zip(
        offsets[last_term_indices], offsets[last_term_indices + 1], *prefix_columns
    ):
        while stack and stack[-1][0] < first_query:
            _, _, chunks, old_scores = stack.pop()
            scores[chunks] = old_scores
        chunks = chunk_indices[start:end]
        threshold = stack[-1][1] if stack else 0.0
        old_scores = scores[chunks]
        scores[chunks] = new_scores = old_scores + term_weight * weights[start:end]
        selected = np.flatnonzero(new_scores >= threshold - margin)
        if len(selected) >= max_hits:
            threshold = max(
                threshold, np.partition(new_scores[selected], -max_hits)[-max_hits]
            )
            selected = selected[new_scores[selected] >= threshold - margin]
        if len(selected) > max_hits:
            # Among chunks with identical scores, such as duplicates, only the first max_hits can be hits.
            selected = selected[np.lexsort((chunks[selected], new_scores[selected]))]
            selected = np.delete(
                selected,
                max_hits
                + np.flatnonzero(
                    new_scores[selected[max_hits:]] == new_scores[selected[:-max_hits]]
                ),
            )
        stack.append((last_query, threshold, chunks, old_scores))
        top_chunks.append(chunks[selected])
        top_scores.append(new_scores[selected])
    result = prefixes.select(["prefix", "margin"]).take(
        np.repeat(np.arange(-1, len(prefixes)), list(map(len, top_chunks)))
    )
    result = result.append_column("doc_id", doc_ids.take(np.concatenate(top_chunks)))
    return result.append_column("weight", pa.array(np.concatenate(top_scores)))
