"""On-disk storage for a tokenised corpus, entropy-coded in independently decodable blocks.

A store is a directory of three Parquet tables, so it works on any filesystem Spark can write to::

    frequencies/  token_id, frequency: the frequency table shared by all blocks
    blocks/       part, offset, doc_ids, lengths, frame: whole documents in ascending order (see ``rans``)
    parts/        part, first_token, n_tokens: the position of each range partition in the global token stream

``parts`` is written last and marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.errors import InputError
from touchline.llm import ragged
from touchline.llm.corpus import select_texts
from touchline.llm.rans import Codec, normalize_frequencies
from touchline.llm.tokenization import ID_TYPE, TextEncoder, ids_to_binary
from touchline.llm.words import iter_row_batches
from touchline.operators.sizing import get_shuffle_partitions
from touchline.sources.folders import HadoopFolder, create_parquet_writer
from touchline.sources.scratch import BULK_WRITE_OPTIONS, ScratchWorkspace

_FREQUENCIES_SCHEMA = "token_id bigint, frequency bigint"
_BLOCKS_SCHEMA = "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, frame binary"
_PARTS_SCHEMA = "part int, first_token bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_store(
    docs: DataFrame, path: str, encoder: TextEncoder, *, block_bytes: int = 4 << 20
) -> None:
    """Write the token ids of all rows to a new store at ``path``, in ascending order of ``doc_id``.

    Texts are range-partitioned by id in a single shuffle and tokenised once. A block holds about
    ``block_bytes`` of text, or one larger document. Only per-token counts and per-partition totals are collected
    to the driver. A null or empty text encodes to just the end-of-text token. Null ids sort first, and rows
    with duplicate ids are all kept, in a deterministic order. Empty input gives an empty store.
    """
    spark = docs.sparkSession
    if HadoopFolder(spark, f"{path}/frequencies").exists():
        raise InputError(f"There is a token store at {path} already.")
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with ScratchWorkspace(spark, "tokens") as workspace:
        raw_blocks = workspace.store(
            _build_uncompressed_blocks(
                sorted_docs.withColumn("part", F.spark_partition_id()),
                encoder,
                block_bytes,
            )
        )
        frequencies = normalize_frequencies(
            _to_frequency_array(_count_token_ids(raw_blocks))
        )
        used_ids = np.flatnonzero(frequencies)
        frequency_table = pa.table(
            {"token_id": used_ids, "frequency": frequencies[used_ids]}
        )
        _write_single_parquet_file(
            spark, frequency_table, _FREQUENCIES_SCHEMA, f"{path}/frequencies"
        )
        writer = create_parquet_writer(
            _compress_blocks(raw_blocks, frequencies)
        ).options(**BULK_WRITE_OPTIONS | {"compression": "none"})
        writer.parquet(f"{path}/blocks")
        parts = (
            raw_blocks.groupBy("part")
            .agg(F.sum("n_tokens").alias("n_tokens"))
            .toArrow()
            .sort_by("part")
        )
    starts = pa.array(ragged.start_offsets(parts["n_tokens"].to_numpy()))
    _write_single_parquet_file(
        spark,
        parts.add_column(1, "first_token", starts),
        _PARTS_SCHEMA,
        f"{path}/parts",
    )


def read_token_store(
    spark: SparkSession, path: str, start: int = 0, stop: int = 1 << 62
) -> DataFrame:
    """Read the documents that overlap the range ``[start, stop)`` of the global token stream.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers). Blocks are
    decoded in parallel without a shuffle, each from its nearest checkpoint. A corrupt block fails the job.
    """
    if not HadoopFolder(spark, f"{path}/parts/_SUCCESS").exists():
        raise InputError(f"There is no complete token store at {path}.")
    frequencies = _to_frequency_array(
        spark.read.schema(_FREQUENCIES_SCHEMA).parquet(f"{path}/frequencies")
    )
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts").collect()
    part_offsets = {
        part: offset
        for part, offset, n_tokens in parts
        if offset < stop and offset + n_tokens > start
    }

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(frequencies)
        for batch in batches:
            for part, offset, _, doc_ids, lengths, frame in zip(*batch.columns):
                block_start = part_offsets[part.as_py()] + offset.as_py()
                lengths = lengths.values.to_numpy()
                starts = block_start + ragged.start_offsets(lengths)
                overlaps = (starts < stop) & (starts + lengths > start)
                if overlaps.any():
                    starts = starts[overlaps]
                    lengths = lengths[overlaps]
                    ids = codec.decode(
                        frame.as_py(),
                        starts[0] - block_start,
                        starts[-1] + lengths[-1] - block_start,
                    )
                    columns = [
                        doc_ids.values.filter(overlaps),
                        starts,
                        lengths,
                        ids_to_binary(ids, lengths),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

    part_filter = F.col("part").between(
        min(part_offsets, default=0), max(part_offsets, default=-1)
    )
    return (
        spark.read.schema(_BLOCKS_SCHEMA)
        .parquet(f"{path}/blocks")
        .filter(part_filter)
        .mapInArrow(decode, _DOCUMENTS_SCHEMA)
    )


def _build_uncompressed_blocks(
    sorted_docs: DataFrame, encoder: TextEncoder, block_bytes: int
) -> DataFrame:
    """Tokenise documents into blocks whose ``frame`` holds raw token ids, 16-bit if they all fit and 32-bit otherwise."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in iter_row_batches(batches, block_bytes):
            ids, lengths = encoder.encode(batch["text"])
            yield pa.record_batch(
                {
                    "part": batch["part"][:1],
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [lengths],
                    "frame": [
                        ids.astype("<u2" if ids.max() < 1 << 16 else ID_TYPE).tobytes()
                    ],
                }
            )
            offset += len(ids)

    return sorted_docs.mapInArrow(tokenise, _BLOCKS_SCHEMA)


def _iter_uncompressed_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        data = row["frame"][0].as_buffer()
        yield row, np.frombuffer(data, f"<u{len(data) // row['n_tokens'][0].as_py()}")


def _count_token_ids(raw_blocks: DataFrame) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for _, ids in _iter_uncompressed_blocks(batches):
            counts = np.bincount(ids, minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
        yield pa.record_batch(
            {"token_id": np.flatnonzero(totals), "frequency": totals[totals > 0]}
        )

    partial_counts = raw_blocks.select("n_tokens", "frame").mapInArrow(
        count_tokens, _FREQUENCIES_SCHEMA
    )
    return partial_counts.groupBy("token_id").agg(F.sum("frequency").alias("frequency"))


def _compress_blocks(raw_blocks: DataFrame, frequencies: np.ndarray) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(frequencies)
        for row, ids in _iter_uncompressed_blocks(batches):
            yield row.drop_columns("frame").append_column(
                "frame", pa.array([codec.encode(ids)])
            )

    return raw_blocks.mapInArrow(encode, _BLOCKS_SCHEMA)


def _to_frequency_array(frequencies: DataFrame) -> np.ndarray:
    """Collect the frequency table into a dense array indexed by token id, bounded by the vocabulary size."""
    ids, values = (column.to_numpy() for column in frequencies.toArrow().columns)
    dense = np.zeros(ids.max(initial=0) + 1, np.int64)
    dense[ids] = values
    return dense


def _write_single_parquet_file(
    spark: SparkSession, table: pa.Table, schema: str, path: str
) -> None:
    create_parquet_writer(spark.createDataFrame(table, schema).coalesce(1)).parquet(
        path
    )
