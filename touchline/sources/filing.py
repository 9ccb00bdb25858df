"""Write and compact Parquet tables with a very large number of small ``column=value`` partitions."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import batched, chain, groupby, islice
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.functions.sql import named_columns
from touchline.operators.sizing import get_rows_per_task, get_shuffle_partitions
from touchline.sources.folders import HadoopFolder, create_parquet_writer

_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_IGNORED_NAME_PATTERN = re.compile(r"\A\.|\A_[^=]*\Z|\._COPYING_\Z")
_NAMES_PER_BATCH = 10_000

# For files up to this many rows, per-column dictionaries and statistics are a large share of the write cost.
_SMALL_BATCH_ROWS = 1000
# Without buffering, writing each column of a file takes several system calls.
_BUFFER_BYTES = 256 << 10


def write_partitioned(
    df: DataFrame, partition_columns: Sequence[str], path: str
) -> None:
    """Write a hash-partitioned DataFrame to a new Parquet directory, partitioned by the given string columns.

    On a mounted file system, Hadoop may fork a process for every file and directory it creates and then renames
    them one at a time, so tasks write directly with Arrow instead. A retried task receives the same rows and
    overwrites its own files. Both write paths create the ``_SUCCESS`` marker last.
    """
    root = HadoopFolder(df.sparkSession, path).mounted
    if root is None:
        create_parquet_writer(df).parquet(path, partitionBy=list(partition_columns))
        return

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for index, (values, slices) in enumerate(
            groupby(_split_by_partition(batches, partition_columns), itemgetter(0))
        ):
            file_path = root.joinpath(
                *map(_format_partition_dir, partition_columns, values),
                f"part-{partition_id:05d}-{index:05d}.parquet",
            )
            _write_file(file_path, map(itemgetter(1), slices))
        return iter(())

    root.mkdir(parents=True)
    df.sortWithinPartitions(*partition_columns).mapInArrow(
        write_batches, "written int"
    ).collect()
    (root / "_SUCCESS").touch()


def merge_partitioned_tables(
    spark: SparkSession,
    source_dirs: Sequence[Path],
    depth: int,
    schema: StructType,
    target_dir: Path,
) -> None:
    """Compact partitioned tables on a mounted file system into a new table at ``target_dir``.

    ``depth`` is the number of partition levels and ``schema`` is the schema of the data files.
    Rows are already grouped by partition, so only file paths are shuffled, and none are collected to the driver.
    Each partition is written as a single file unless it has too many rows for one task.
    """
    arrow_schema = to_arrow_schema(schema)
    num_partitions = get_shuffle_partitions(spark)

    def merge_file_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group in chain.from_iterable(batch.to_pylist() for batch in batches):
            table = pa.concat_tables(
                _read_file(file_path, arrow_schema) for file_path in group["files"]
            )
            _write_file(
                target_dir / group["folder"] / f"part-{group['number']:05d}.parquet",
                iter([table]),
            )
        return iter(())

    folders_df = spark.createDataFrame(
        pa.table(
            {"root": list(map(str, source_dirs)), "folder": [""] * len(source_dirs)}
        )
    )
    for _ in range(depth):
        folders_df = folders_df.mapInArrow(
            _list_subfolders, "root string, folder string"
        ).repartition(num_partitions, "folder")
    files_df = folders_df.mapInArrow(
        _list_data_files, "folder string, file string, size bigint"
    ).repartition(num_partitions, "folder")
    row_offset_sql = "sum(size) OVER (PARTITION BY folder ORDER BY file ROWS UNBOUNDED PRECEDING) - size"
    binned_df = files_df.selectExpr(
        "*", f"({row_offset_sql}) DIV {get_rows_per_task(spark)} AS number"
    )
    file_groups_df = binned_df.groupBy("folder", "number").agg(
        *named_columns(files="sort_array(collect_list(file))")
    )
    target_dir.mkdir(parents=True)
    file_groups_df.mapInArrow(merge_file_groups, "written int").collect()
    (target_dir / "_SUCCESS").touch()


def _iter_visible_entries(
    folders: pa.RecordBatch,
) -> Iterator[tuple[str, str, os.DirEntry]]:
    """Yield the entries of each ``root``/``folder`` directory, skipping names that Spark's readers ignore."""
    for root, folder in zip(folders["root"].to_pylist(), folders["folder"].to_pylist()):
        with os.scandir(os.path.join(root, folder)) as entries:
            yield from (
                (root, folder, entry)
                for entry in entries
                if not _IGNORED_NAME_PATTERN.search(entry.name)
            )


def _list_subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entries in batched(
        chain.from_iterable(map(_iter_visible_entries, batches)), _NAMES_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist(
            [
                {"root": root, "folder": os.path.join(folder, entry.name)}
                for root, folder, entry in entries
            ]
        )


def _list_data_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_file_metadata(folder: str, file_path: str) -> dict[str, str | int]:
        with pa.OSFile(file_path) as source:
            return {
                "folder": folder,
                "file": file_path,
                "size": pq.ParquetFile(source).metadata.num_rows,
            }

    for entries in batched(
        chain.from_iterable(map(_iter_visible_entries, batches)), _NAMES_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist(
            [read_file_metadata(folder, entry.path) for _, folder, entry in entries]
        )


def _read_file(file_path: str, schema: pa.Schema) -> pa.Table:
    """Read a Parquet file, conforming it to ``schema`` if it was written with a different one."""
    buffer = pa.BufferReader(Path(file_path).read_bytes())
    table = pq.ParquetFile(buffer, coerce_int96_timestamp_unit="us").read(
        use_threads=False
    )
    if table.schema.equals(schema):
        return table
    columns_by_name = dict(zip(table.column_names, table.columns))
    return pa.table(
        [
            columns_by_name.get(field.name, pa.nulls(len(table))).cast(field.type)
            for field in schema
        ],
        schema=schema,
    )


def _split_by_partition(
    batches: Iterator[pa.RecordBatch], partition_columns: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield the partition values and data columns for each run of consecutive rows in the same partition."""
    for batch in batches:
        data_columns = [
            name for name in batch.schema.names if name not in partition_columns
        ]
        data_batch = pa.record_batch(
            [batch[name] for name in data_columns], names=data_columns
        )
        offset = 0
        for values, group in groupby(
            zip(
                *(
                    batch[column].to_numpy(zero_copy_only=False)
                    for column in partition_columns
                )
            )
        ):
            length = len(list(group))
            yield values, data_batch.slice(offset, length)
            offset += length


def _format_partition_dir(column: str, value: str | None) -> str:
    if value is None:
        return f"{column}={_HIVE_DEFAULT_PARTITION}"
    return f"{column}={_PARTITION_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value)}"


def _write_file(file_path: Path, chunks: Iterator[pa.RecordBatch | pa.Table]) -> None:
    """Write to a hidden temporary file and rename it, so concurrent task attempts cannot corrupt the output."""
    file_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = file_path.with_name(f".{uuid.uuid4().hex}")
    first_chunks = list(islice(chunks, 2))
    is_large = len(first_chunks) > 1 or len(first_chunks[0]) > _SMALL_BATCH_ROWS
    options = {
        "use_dictionary": is_large,
        "write_statistics": is_large,
        "store_schema": False,
    }
    with (
        pa.output_stream(
            str(temp_path), compression=None, buffer_size=_BUFFER_BYTES
        ) as sink,
        pq.ParquetWriter(sink, first_chunks[0].schema, **options) as writer,
    ):
        for chunk in chain(first_chunks, chunks):
            writer.write(chunk)
    temp_path.replace(file_path)
