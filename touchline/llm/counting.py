"""Exact corpus-wide n-gram counts, joined back to the documents that contain the n-grams.

One row per n-gram would shuffle many times the corpus size. Instead, the corpus is split into blocks of a few
megabytes. Each block sends every distinct n-gram hash once, with its local count, to the shard that owns the
hash, as one sorted, compressed array per shard. The shard sums the counts and responds in request order, so
responses contain no hashes. Even a frequent n-gram costs only one entry per block, so there are no hot keys.

With millions of shards, a block's arrays would shrink to single hashes. Fan-out is therefore capped at a few
thousand receivers per sender: relays merge the requests of many blocks for a hash range and forward them.

N-grams are identified by 64-bit hashes, as in other large count-based models.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from touchline.llm import ragged
from touchline.llm.corpus import select_keyed_texts
from touchline.llm.words import hash_strings, iter_row_batches, split_words, text_sizes
from touchline.operators.sizing import get_shuffle_partitions
from touchline.sources.scratch import ScratchWorkspace

BLOCK_BYTES = 8 << 20
_WORDS_PER_SHARD = 1_500_000
_FAN_OUT = 8192

_BLOCK_SCHEMA = """
    block string, role int, doc_ids array<bigint>, text_keys array<bigint>,
    lengths binary, n_words bigint, hashes binary, codes binary
"""
_REQUEST_SCHEMA = (
    "kind int, shard int, block string, role int, keys binary, counts binary"
)
_RESPONSE_SCHEMA = (
    "kind int, shard int, block string, totals binary, retained binary, n_keys bigint"
)


class Role(IntEnum):
    """Whether a document is counted. DELETED documents are, but also receive totals that exclude their role."""

    COUNTED = 0
    DELETED = 1
    IGNORED = 2


class Block(NamedTuple):
    """Documents with the same role: their concatenated word hashes and per-document word counts."""

    doc_ids: pa.Array
    text_keys: pa.Array
    words: np.ndarray
    lengths: np.ndarray


# The distinct hashes of one kind of n-gram in a block, sorted ascending, and their local counts.
KeyCounts = tuple[np.ndarray, np.ndarray]


def build_word_blocks(
    docs: DataFrame, role: str = str(Role.COUNTED), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenise documents into blocks of ASCII-lowercased words, grouped by the SQL expression ``role``.

    Block ids are regenerated on every evaluation, so materialise the result before using it.
    """

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffers: dict[int, list[pa.RecordBatch]] = {}
        for batch in iter_row_batches(batches, max(1, block_bytes // 8)):
            for role in pc.unique(batch["role"]).to_pylist():
                buffers.setdefault(role, []).append(
                    batch.filter(pc.equal(batch["role"], role))
                )
                if (
                    sum(text_sizes(rows["text"]).sum() for rows in buffers[role])
                    >= block_bytes
                ):
                    yield _serialize_block(pa.concat_batches(buffers.pop(role)))
        yield from (
            _serialize_block(pa.concat_batches(remaining))
            for remaining in buffers.values()
        )

    return (
        select_keyed_texts(docs)
        .selectExpr("doc_id", "text_key", "text", f"{role} AS role")
        .mapInArrow(split_into_blocks, _BLOCK_SCHEMA)
    )


def compute_global_counts(
    blocks: DataFrame,
    count_keys: Callable[[Block], Iterable[KeyCounts]],
    workspace: ScratchWorkspace,
    fan_out: int = _FAN_OUT,
) -> DataFrame:
    """Sum ``count_keys`` over the materialised ``blocks`` and store the totals for ``map_blocks_with_counts``.

    The n-th ``KeyCounts`` of each block has ``kind`` n. Summing ``n_keys`` over the rows of a kind gives
    its number of distinct hashes with a positive total.
    """
    total_words = blocks.selectExpr("coalesce(sum(n_words), 0)").first()[0]
    shards_per_level = [
        max(
            get_shuffle_partitions(blocks.sparkSession),
            -(-total_words // _WORDS_PER_SHARD),
        )
    ]
    while shards_per_level[0] > fan_out:
        shards_per_level.insert(0, -(-shards_per_level[0] // fan_out))

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            for kind, key_counts in enumerate(count_keys(_deserialize_block(row))):
                yield _build_shard_requests(
                    kind,
                    row["block"][0],
                    row["role"][0],
                    key_counts,
                    shards_per_level[0],
                )

    return workspace.store(
        _resolve_requests(
            blocks.mapInArrow(emit_requests, _REQUEST_SCHEMA),
            shards_per_level,
            workspace,
        )
    )


def map_blocks_with_counts(
    blocks: DataFrame,
    counted: DataFrame,
    func: Callable[[Block, dict[int, np.ndarray]], pa.Table],
    schema: str,
    *,
    deleted: bool = False,
) -> DataFrame:
    """Apply ``func(block, totals)`` to each block; ``totals[kind]`` is aligned with its ``KeyCounts`` of that kind.

    If ``deleted`` is set, only ``Role.DELETED`` blocks are processed, and the totals exclude all such blocks.
    """
    if deleted:
        blocks = blocks.filter(f"role = {Role.DELETED}")
        counted = counted.selectExpr(
            "block", "kind", "shard", "retained AS totals"
        ).dropna()

    def process_block(row: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by([("kind", "ascending"), ("shard", "ascending")])
        kinds = responses["kind"].to_numpy()
        totals = {
            int(kinds[run.start]): np.concatenate(
                _decompress_arrays(responses["totals"][run])
            ).view(np.int64)
            for run in ragged.iter_run_slices(kinds)
        }
        return func(_deserialize_block(row), totals)

    responses = counted.select("block", "kind", "shard", "totals")
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _serialize_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    vocabulary, codes, lengths = split_words(pc.ascii_lower(rows["text"]))
    return pa.record_batch(
        {
            "block": [uuid.uuid4().hex],
            "role": rows["role"][:1],
            "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
            "text_keys": pa.ListArray.from_arrays([0, len(rows)], rows["text_key"]),
            "lengths": _compress_arrays([lengths]),
            "n_words": [len(codes)],
            "hashes": _compress_arrays([hash_strings(vocabulary)]),
            "codes": _compress_arrays([codes]),
        }
    )


def _deserialize_block(row: pa.RecordBatch | pa.Table) -> Block:
    (lengths,), (hashes,), (codes,) = (
        _decompress_arrays(row[name]) for name in ("lengths", "hashes", "codes")
    )
    doc_ids = row["doc_ids"][0].values
    text_keys = row["text_keys"][0].values
    return Block(
        doc_ids, text_keys, hashes[codes.view(np.int64)], lengths.view(np.int64)
    )


def _build_shard_requests(
    kind: int, sender: pa.Scalar, role: pa.Scalar, key_counts: KeyCounts, n_shards: int
) -> pa.RecordBatch:
    """Partition ``key_counts`` into ``n_shards`` equal hash ranges, with one request per non-empty range."""
    keys, counts = key_counts
    shard_ids = (keys >> 32) * n_shards >> 32
    runs = list(ragged.iter_run_slices(shard_ids))
    return pa.record_batch(
        {
            "kind": pa.array([kind] * len(runs), pa.int32()),
            "shard": pa.array(shard_ids[[run.start for run in runs]], pa.int32()),
            "block": pa.repeat(sender, len(runs)),
            "role": pa.repeat(role, len(runs)),
            "keys": _compress_arrays(
                np.diff(keys[run], prepend=np.uint64(0)) for run in runs
            ),
            "counts": _compress_arrays(counts[run] for run in runs),
        }
    )


def _resolve_requests(
    requests: DataFrame, shards_per_level: list[int], workspace: ScratchWorkspace
) -> DataFrame:
    """Resolve ``requests`` partitioned into ``shards_per_level[0]`` hash ranges, recursing through finer levels."""
    n_shards, *next_levels = shards_per_level
    if not next_levels:
        return requests.groupBy("kind", "shard").applyInArrow(
            _aggregate_requests, _RESPONSE_SCHEMA
        )

    def forward_requests(group: pa.Table) -> pa.Table:
        keys, key_indices, _ = _merge_request_keys(group)
        key_counts = keys, np.bincount(
            key_indices, np.concatenate(_decompress_arrays(group["counts"]))
        )
        return pa.table(
            _build_shard_requests(
                group["kind"][0].as_py(),
                group["relay"][0],
                group["role"][0],
                key_counts,
                next_levels[0],
            )
        )

    relay_expr = f"concat_ws('/', kind, shard, role, pmod(xxhash64(block), {-(-next_levels[-1] // n_shards)})) AS relay"
    relays = workspace.store(requests.selectExpr("*", relay_expr)).groupBy("relay")
    responses = _resolve_requests(
        relays.applyInArrow(forward_requests, _REQUEST_SCHEMA), next_levels, workspace
    )
    return relays.cogroup(responses.groupBy("block")).applyInArrow(
        _propagate_responses, _RESPONSE_SCHEMA
    )


def _merge_request_keys(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes in ``requests``, each requested hash's index into them, and the request sizes."""
    request_keys = [
        np.cumsum(deltas) for deltas in _decompress_arrays(requests["keys"])
    ]
    return *np.unique(np.concatenate(request_keys), return_inverse=True), np.array(
        [len(keys) for keys in request_keys]
    )


def _aggregate_requests(requests: pa.Table) -> pa.Table:
    _, key_indices, sizes = _merge_request_keys(requests)
    counts = np.concatenate(_decompress_arrays(requests["counts"]))
    roles = np.repeat(requests["role"].to_numpy(), sizes)
    totals, retained = (
        np.bincount(key_indices, counts * mask)
        for mask in (roles != Role.IGNORED, roles == Role.COUNTED)
    )
    return _build_response_rows(
        requests,
        np.split(key_indices, np.cumsum(sizes)[:-1]),
        totals,
        retained,
        np.count_nonzero(totals),
    )


def _propagate_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    _, key_indices, sizes = _merge_request_keys(requests)
    answers = answers.sort_by("shard")
    totals = np.concatenate(_decompress_arrays(answers["totals"]))
    retained = (
        None
        if answers["retained"].null_count
        else np.concatenate(_decompress_arrays(answers["retained"]))
    )
    n_keys = pc.sum(answers["n_keys"]).as_py()
    return _build_response_rows(
        requests, np.split(key_indices, np.cumsum(sizes)[:-1]), totals, retained, n_keys
    )


def _build_response_rows(
    requests: pa.Table,
    key_indices: list[np.ndarray],
    totals: np.ndarray,
    retained: np.ndarray | None,
    n_keys: int,
) -> pa.Table:
    deleted_mask = requests["role"].to_numpy() == Role.DELETED
    return pa.table(
        {
            **{name: requests[name] for name in ("kind", "shard", "block")},
            "totals": _compress_arrays(totals[indices] for indices in key_indices),
            "retained": _compress_arrays(
                retained[indices] if deleted else None
                for indices, deleted in zip(key_indices, deleted_mask)
            ),
            "n_keys": [n_keys, *[0] * (len(key_indices) - 1)],
        }
    )


def _compress_arrays(arrays: Iterable[np.ndarray | None]) -> pa.Array:
    """Compress arrays of non-negative integers one byte plane at a time, dropping unused high-order bytes."""
    compressor = zstandard.ZstdCompressor(level=1)

    def compress(values: np.ndarray) -> bytes:
        byte_width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
        stream = compressor.compressobj(size=len(values) * byte_width)
        chunks = [bytes([byte_width])]
        for plane in values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]:
            chunks += stream.compress(plane.tobytes()), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        return b"".join([*chunks, stream.flush()])

    return pa.array(
        [None if values is None else compress(values) for values in arrays], pa.binary()
    )


def _decompress_arrays(compressed: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()

    def decompress(data: bytes) -> np.ndarray:
        planes = np.frombuffer(decompressor.decompress(data[1:]), np.uint8).reshape(
            data[0], -1
        )
        values = np.zeros((planes.shape[1], 8), np.uint8)
        for byte_index, plane in enumerate(planes):
            values[:, byte_index] = plane
        return values.view("<u8").ravel()

    return [decompress(data) for data in compressed.to_pylist()]
