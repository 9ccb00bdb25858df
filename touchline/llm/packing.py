"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split. Pieces are processed in descending order of length and assigned
to the best-fitting open sequence, which a segment tree over the remaining capacities finds in logarithmic time.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. A single global plan
can therefore be computed from the length histogram, whose size is bounded by the capacity. Spark then ranks the
pieces within each length and joins them to the plan, which avoids the efficiency loss of per-partition packing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.errors import InputError
from touchline.functions.sql import named_columns
from touchline.llm import ragged
from touchline.llm.corpus import select_texts
from touchline.llm.tokenization import TextEncoder, ids_to_binary
from touchline.llm.words import iter_row_batches
from touchline.operators.ordering import collect_ordered_sql
from touchline.operators.sizing import get_shuffle_partitions
from touchline.sources.scratch import ScratchWorkspace

SEQUENCE_TOKENS = 4096
_SALT_BUCKETS_PER_TASK = 4


class CapacityTree:
    """A max segment tree over remaining capacities from 0 to ``capacity``.

    A leaf stores its capacity if a sequence has exactly that much left. Internal nodes store their subtree's maximum.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)

    def mark(self, free_space: int, available: bool) -> None:
        """Record whether any sequence has exactly ``free_space`` tokens of capacity left."""
        node = self._leaves + free_space
        self._largest[node] = free_space if available else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def tightest(self, length: int) -> int | None:
        """Return the smallest available capacity that fits ``length``, or None if there is none."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        return node - self._leaves


class Placement(NamedTuple):
    """Assigns ``pieces`` of one ``length``, from ``first_rank`` on, to consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    each: int
    first_offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a best-fit decreasing plan from a ``{length: piece count}`` histogram.

    Equal-length pieces are assigned in bulk to ranges of sequences with equal free space. A sequence remains
    the best fit until the next piece no longer fits, so it receives as many pieces as it can hold. This at
    least halves its free space, and each length creates at most two new ranges, so the plan has
    O(capacity * log(capacity)) entries regardless of the number of pieces.
    """
    tree = CapacityTree(capacity)
    plan = []
    n_sequences = 0
    ranges_by_free_space: dict[int, list[range]] = defaultdict(list)

    def register_sequences(sequences: range, free_space: int) -> None:
        if sequences:
            ranges_by_free_space[free_space].append(sequences)
        tree.mark(free_space, bool(ranges_by_free_space[free_space]))

    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            free_space = tree.tightest(length) or capacity
            per_seq = min(free_space // length, remaining)
            if free_space == capacity:
                sequences = range(
                    n_sequences, n_sequences := n_sequences + remaining // per_seq
                )
            else:
                sequences = ranges_by_free_space[free_space].pop()
            filled = sequences[: remaining // per_seq]
            n_pieces = len(filled) * per_seq
            plan.append(
                Placement(
                    length,
                    histogram[length] - remaining,
                    n_pieces,
                    filled[0],
                    per_seq,
                    capacity - free_space,
                )
            )
            remaining -= n_pieces
            register_sequences(sequences[len(filled) :], free_space)
            register_sequences(filled, free_space - per_seq * length)
    return plan


def split_into_pieces(
    docs: DataFrame, encoder: TextEncoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``capacity`` tokens. Only the last piece may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document, its ``length``,
    and its ``ids`` as little-endian unsigned 32-bit integers. A null or empty text produces one piece containing
    only the end token. Rows with a null ``doc_id`` and duplicate rows are processed normally.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_batches(batches):
            ids, n_tokens = encoder.encode(batch["text"])
            n_pieces = -(-n_tokens // capacity)
            row_indices = ragged.segment_ids(n_pieces)
            piece_indices = (
                np.arange(len(row_indices))
                - ragged.start_offsets(n_pieces)[row_indices]
            )
            lengths = np.minimum(
                capacity, n_tokens[row_indices] - piece_indices * capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": ids_to_binary(ids, lengths),
                }
            )

    return select_texts(docs).mapInArrow(
        split_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Other columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. The order of equal-length pieces is a deterministic
    function of ``doc_id`` and ``piece``. Raises ``InputError`` if a length is null or not between 1 and
    ``capacity``. Empty input produces an empty result.
    """
    spark = pieces.sparkSession
    rows = pieces.drop("sequence_id", "offset").select(
        "doc_id", "piece", "length", F.struct("*").alias("row")
    )
    materialized = ScratchWorkspace(spark, "pieces").store(rows)
    histogram = dict(
        materialized.groupBy(
            F.expr(f"IF(length BETWEEN 1 AND {capacity}, length, NULL)")
        )
        .count()
        .collect()
    )
    if None in histogram:
        raise InputError(f"Every piece must have from 1 to {capacity} tokens.")
    placements = np.array(plan_best_fit(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan = spark.createDataFrame(pa.table(dict(zip(Placement._fields, placements.T))))
    return (
        _rank_within_length(materialized, histogram)
        .join(F.broadcast(plan), "length")
        .selectExpr("*", "rank - first_rank AS place")
        .filter("place >= 0 AND place < pieces")
        .selectExpr(
            "row.*",
            "first_sequence + place DIV each AS sequence_id",
            "first_offset + place % each * length AS offset",
        )
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length to the materialized ``pieces``.

    To handle skew, each length is salted into buckets of roughly equal size. Buckets are ranked in parallel and
    then offset by cumulative counts. The broadcast tables have one row per length, plus a few per task.
    """
    spark = pieces.sparkSession
    lengths, counts = np.array(list(histogram.items()), np.int64).reshape(-1, 2).T
    bucket_size = (
        counts.sum() // (_SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)) + 1
    )
    buckets = spark.createDataFrame(
        pa.table({"length": lengths, "lots": counts // bucket_size + 1})
    )
    salted = pieces.join(F.broadcast(buckets), "length").selectExpr(
        "*", "pmod(xxhash64(doc_id, piece), lots) AS lot"
    )
    offset_sql = "sum(count) OVER (PARTITION BY length ORDER BY lot) - count AS earlier"
    bucket_offsets = (
        salted.groupBy("length", "lot").count().selectExpr("length", "lot", offset_sql)
    )
    rank_sql = "earlier + row_number() OVER (PARTITION BY length, lot ORDER BY doc_id, piece) - 1 AS rank"
    return salted.join(F.broadcast(bucket_offsets), ["length", "lot"]).selectExpr(
        "*", rank_sql
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``packed`` pieces into one row per sequence: ``ids``, plus ``doc_ids`` and ``offsets`` for masking."""
    return packed.groupBy("sequence_id").agg(
        *named_columns(
            n_tokens="sum(length)",
            doc_ids=collect_ordered_sql("offset", "doc_id"),
            offsets="sort_array(collect_list(offset))",
            ids="listagg(ids) WITHIN GROUP (ORDER BY offset)",
        )
    )
