"""Compute term frequencies and TF-IDF weights without shuffling one row per (document, term) pair.

A document's L2 norm depends on the document frequency of all its terms. Documents are hash-partitioned into blocks,
and each block sends its distinct terms once, in batches, to the shards that aggregate them. Shards respond in request
order, so the terms need not be shuffled back. Each term costs one entry per block, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from touchline.functions.text import tokens
from touchline.operators.shaping import empty_table
from touchline.operators.sizing import get_target_parallelism

BLOCK_BYTES = 8 << 20

_REQUEST_SCHEMA = (
    "block int, shard int, terms string, holders array<int>, occurrences array<int>"
)
_RESPONSE_SCHEMA = (
    "block int, shard int, holders array<bigint>, is_asked array<boolean>"
)


class _BlockTerms(NamedTuple):
    """Sparse document-term counts for one block. Term order is independent of document order.

    Each term is a pair of indices into ``words``, ``first`` and ``second``; ``second`` is -1 for unigrams.
    Document ``ids[text[n]]`` contains the term at index ``term[n]`` exactly ``term_count[n]`` times.
    """

    ids: pa.Array
    words: pa.Array
    first: np.ndarray
    second: np.ndarray
    text: np.ndarray
    term: np.ndarray
    term_count: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _BlockTerms:
        ids = rows["id"].combine_chunks().dictionary_encode(null_encoding="encode")
        token_lists = pc.split_pattern(rows["words"].combine_chunks(), " ")
        vocabulary = pc.unique(token_lists.flatten()).sort()
        token_ids = (
            pc.index_in(token_lists.flatten(), vocabulary).to_numpy().astype(np.int64)
        )
        row_indices = pc.list_parent_indices(token_lists).to_numpy()
        is_bigram = row_indices[:-1] == row_indices[1:]
        encoded_terms = np.concatenate(
            [token_ids << 32, (token_ids[:-1] << 32 | token_ids[1:] + 1)[is_bigram]]
        )
        doc_indices = ids.indices.to_numpy()[
            np.concatenate([row_indices, row_indices[1:][is_bigram]])
        ]
        terms, term_indices = np.unique(encoded_terms, return_inverse=True)
        term_doc_pairs, counts = np.unique(
            term_indices << 32 | doc_indices, return_counts=True
        )
        (first, second), (term, text) = np.divmod(terms, 1 << 32), np.divmod(
            term_doc_pairs, 1 << 32
        )
        return cls(ids.dictionary, vocabulary, first, second - 1, text, term, counts)

    def shards(self, count: int) -> np.ndarray:
        hashes = np.append(
            pd.util.hash_array(self.words.to_numpy(zero_copy_only=False)), np.uint64(0)
        )
        return ((hashes[self.first] * 31 + hashes[self.second]) % count).astype(
            np.int32
        )

    def spelled(self, terms: np.ndarray) -> pa.Array:
        second = self.words.take(
            pa.array(self.second[terms], mask=self.second[terms] < 0)
        )
        return pc.binary_join_element_wise(
            self.words.take(self.first[terms]), second, " ", null_handling="skip"
        )


@dataclass(frozen=True)
class TextBlocks:
    """Tokenized documents (``words``) in ``count`` size-bounded blocks, and their ``requests`` to ``count`` shards."""

    words: DataFrame
    requests: DataFrame
    count: int

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        key: str,
        text: str,
        materialize_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> TextBlocks:
        """Partition ``texts`` into blocks. Pass ``materialize_fn`` to avoid re-tokenizing when they are reused."""
        num_blocks = _estimate_block_count(texts, text)
        tokenized = materialize_fn(_tokenize_into_blocks(texts, key, text, num_blocks))
        return cls(
            tokenized,
            materialize_fn(_build_shard_requests(tokenized, num_blocks, num_blocks)),
            num_blocks,
        )

    def frequencies(self) -> DataFrame:
        """Return each ``term`` with its document frequency (``chunks``) and total ``occurrences``."""
        shards = dealt(self.requests, "shard", self.count)
        return shards.applyInArrow(
            _aggregate_term_frequencies,
            "term string, chunks bigint, occurrences bigint",
        )

    def weights(self, total: int, queries: DataFrame | None = None) -> DataFrame:
        """Compute term counts and TF-IDF weights over ``total`` documents, limited to terms in ``queries`` if given."""
        num_partitions = self.count
        include_all_terms = queries is None

        def compute_block_weights(rows: pa.Table, responses: pa.Table) -> pa.Table:
            block = _BlockTerms.of(rows)
            responses = responses.sort_by("shard")
            order = np.argsort(block.shards(num_partitions), kind="stable")
            idf = np.empty(len(order))
            is_requested = np.empty(len(order), bool)
            idf[order] = (
                np.log(
                    (1 + total) / (1 + pc.list_flatten(responses["holders"]).to_numpy())
                )
                + 1
            )
            is_requested[order] = (
                include_all_terms or pc.list_flatten(responses["is_asked"]).to_numpy()
            )
            tf_idf = block.term_count * idf[block.term]
            norms = np.sqrt(np.bincount(block.text, tf_idf**2))
            mask = is_requested[block.term]
            return pa.table(
                {
                    "doc_id": block.ids.take(block.text[mask]),
                    "term": block.spelled(block.term[mask]),
                    "term_count": block.term_count[mask],
                    "weight": tf_idf[mask] / norms[block.text[mask]],
                }
            )

        query_requests = (
            empty_table(self.words.sparkSession, _REQUEST_SCHEMA)
            if include_all_terms
            else self._requests_of(queries)
        )
        shards = dealt(
            self.requests.drop("occurrences"), "shard", num_partitions
        ).cogroup(dealt(query_requests, "shard", num_partitions))
        responses = dealt(
            shards.applyInArrow(_build_shard_responses, _RESPONSE_SCHEMA),
            "block",
            num_partitions,
        )
        output_schema = f"doc_id {dict(self.words.dtypes)['id']}, term string, term_count bigint, weight double"
        return (
            dealt(self.words, "block", num_partitions)
            .cogroup(responses)
            .applyInArrow(compute_block_weights, output_schema)
        )

    def _requests_of(self, queries: DataFrame) -> DataFrame:
        """Build shard requests for ``queries``, which have their own blocks but must use the documents' shards."""
        num_blocks = _estimate_block_count(queries, "query_text")
        return _build_shard_requests(
            _tokenize_into_blocks(queries, "query_id", "query_text", num_blocks),
            num_blocks,
            self.count,
        )


def compute_weights_for_query_terms(
    texts: DataFrame, queries: DataFrame, total: int
) -> DataFrame:
    """Return ``doc_id``, ``term``, ``term_count`` and ``weight`` for query terms in a corpus of ``total`` texts."""
    return TextBlocks.of(texts, "doc_id", "text").weights(total, queries)


def _estimate_block_count(rows: DataFrame, text: str) -> int:
    total_bytes = rows.selectExpr(f"coalesce(sum(octet_length({text})), 0)").first()[0]
    return max(get_target_parallelism(rows) or 1, -(-total_bytes // BLOCK_BYTES))


def _tokenize_into_blocks(
    rows: DataFrame, key: str, text: str, count: int
) -> DataFrame:
    # Explode a single-element array to prevent pushdown of the filter below, which would tokenize each text twice.
    words_expr = f"explode(array(array_join({tokens(text)}, ' '))) AS words"
    tokenized = rows.selectExpr(
        f"int(pmod(xxhash64({key}), {count})) AS block", f"{key} AS id", words_expr
    )
    return tokenized.where("words != ''")


def dealt(rows: DataFrame, key: str, tasks: int) -> GroupedData:
    """Group ``rows`` by ``key`` with an explicit partition count (``tasks``) that Spark will not coalesce."""
    return rows.repartition(tasks, key).groupBy(key)


def _build_shard_requests(words: DataFrame, blocks: int, num_shards: int) -> DataFrame:
    def build_requests(rows: pa.Table) -> pa.Table:
        return _build_block_requests(rows, num_shards)

    return dealt(words, "block", blocks).applyInArrow(build_requests, _REQUEST_SCHEMA)


def _build_block_requests(rows: pa.Table, num_shards: int) -> pa.Table:
    block = _BlockTerms.of(rows)
    term_shards = block.shards(num_shards)
    order, (shard_ids, shard_sizes) = np.argsort(term_shards, kind="stable"), np.unique(
        term_shards, return_counts=True
    )
    offsets = pa.array(np.append(0, np.cumsum(shard_sizes)), pa.int32())
    doc_freqs = np.bincount(block.term)
    occurrences = np.bincount(block.term, block.term_count)
    return pa.table(
        {
            "block": pa.repeat(rows["block"][0], len(shard_ids)),
            "shard": shard_ids,
            "terms": pc.binary_join(
                pa.ListArray.from_arrays(offsets, block.spelled(order)), ","
            ),
            "holders": pa.ListArray.from_arrays(
                offsets, doc_freqs[order].astype(np.int32)
            ),
            "occurrences": pa.ListArray.from_arrays(
                offsets, occurrences[order].astype(np.int32)
            ),
        }
    )


def _aggregate_term_frequencies(held: pa.Table) -> pa.Table:
    def sum_by_term(column: str) -> np.ndarray:
        return np.bincount(
            terms.indices.to_numpy(), pc.list_flatten(held[column]).to_numpy()
        ).astype(np.int64)

    terms = (
        pc.split_pattern(held["terms"].combine_chunks(), ",")
        .flatten()
        .dictionary_encode()
    )
    return pa.table(
        {
            "term": terms.dictionary,
            "chunks": sum_by_term("holders"),
            "occurrences": sum_by_term("occurrences"),
        }
    )


def _build_shard_responses(held: pa.Table, asked: pa.Table) -> pa.Table:
    term_lists = pc.split_pattern(held["terms"].combine_chunks(), ",")
    terms = term_lists.flatten().dictionary_encode()
    term_indices = terms.indices.to_numpy()
    doc_freqs = np.bincount(
        term_indices, pc.list_flatten(held["holders"]).to_numpy()
    ).astype(np.int64)
    is_requested = pc.is_in(
        terms.dictionary,
        pc.split_pattern(asked["terms"].combine_chunks(), ",").flatten(),
    )
    return pa.table(
        {
            "block": held["block"],
            "shard": held["shard"],
            "holders": pa.ListArray.from_arrays(
                term_lists.offsets, doc_freqs[term_indices]
            ),
            "is_asked": pa.ListArray.from_arrays(
                term_lists.offsets, is_requested.take(term_indices)
            ),
        }
    )
