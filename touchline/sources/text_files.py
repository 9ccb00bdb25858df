"""Text file I/O with one row per file: read match files and notes, and write reports and pages."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.errors import InputError
from touchline.sources.folders import HadoopFolder, OwnedFolder, escape_glob

_UNSAFE_FILE_NAME_CHARS = re.compile(r"[/\\%\x00-\x1f]")
_MAX_FILE_NAME_BYTES = 240


def _percent_decode(path_expr: str) -> str:
    """Build a SQL expression that decodes a percent-encoded Spark path, preserving literal plus signs."""
    return f"url_decode(replace({path_expr}, '+', '%2B'))"


def _split_uri(qualified_path: str) -> tuple[str, ...]:
    """Split a Hadoop path into scheme, authority and path. Unlike a URI, it is not percent-encoded."""
    return re.fullmatch(r"(?s)([^:]+):(//[^/]*)?(.*)", qualified_path).groups("")


def _resolve_arrow_path(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path for use on executors."""
    scheme, authority, path = _split_uri(qualified_path)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority or '//'}{quote(path)}"
    )


def _read_whole_files(
    spark: SparkSession, path: str, suffix: str, *, recursive: bool
) -> DataFrame:
    """Read files ending in ``suffix`` as ``file_path`` and ``body``, including those with hidden paths.

    Spark reads hidden directories such as ``_old`` only when they are passed explicitly. It never reads hidden
    files such as ``_2.json``, so tasks read those with Arrow.
    """
    hidden_files, hidden_dirs = HadoopFolder(spark, path).hidden_entries(
        recursive=recursive
    )
    roots = [escape_glob(root) for root in (path, *(hidden_dirs if recursive else ()))]
    raw_df = spark.read.text(
        roots, wholetext=True, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
    )
    visible_df = raw_df.selectExpr(
        f"{_percent_decode('_metadata.file_path')} AS file_path", "value AS body"
    )
    if not recursive:
        # Recursive lookup stays on to disable partition discovery; files in subdirectories are pruned unopened.
        base_dir = _split_uri(HadoopFolder(spark, path).qualified)[-1]
        visible_df = visible_df.filter(
            F.regexp_replace("file_path", "/[^/]*$", "").endswith(base_dir)
        )
    hidden_paths = [
        file_path for file_path in hidden_files if file_path.endswith(suffix)
    ]
    if not hidden_paths:
        return visible_df
    hidden_paths_df = spark.createDataFrame(pa.table({"file_path": hidden_paths}))
    hidden_df = hidden_paths_df.mapInArrow(
        _read_file_bodies, "file_path string, body binary"
    )
    return visible_df.union(hidden_df.selectExpr("file_path", "string(body)"))


def _read_file_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        file_system, arrow_path = _resolve_arrow_path(path)
        with file_system.open_input_stream(arrow_path, compression=None) as file:
            yield pa.record_batch({"file_path": [path], "body": [file.read()]})


def read_match_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``.json`` file, or all of them in a directory tree, as ``file_path`` and ``body``."""
    if not HadoopFolder(spark, path).exists():
        raise InputError(f"No match file or folder at {path}")
    return _read_whole_files(spark, path, ".json", recursive=True)


def read_notes(spark: SparkSession, notes_dir: str) -> DataFrame:
    """Read the Markdown notes in ``notes_dir`` as ``file_name`` and ``body``."""
    if not HadoopFolder(spark, notes_dir).exists():
        raise InputError(f"No notes folder at {notes_dir}")
    notes_df = _read_whole_files(spark, notes_dir, ".md", recursive=False)
    return notes_df.selectExpr(
        "substring_index(file_path, '/', -1) AS file_name", "body"
    )


def sanitize_file_name(name: str) -> str:
    """Convert ``name`` to a safe file name. Names come from input data and must not allow path traversal.

    Slashes, '%' and control characters are percent-encoded. An overlong result is shortened to its first 32
    characters, the SHA-256 of the original name and its last 8 characters, joined by '~'.
    """
    escaped = _UNSAFE_FILE_NAME_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", name)
    if len(escaped.encode()) <= _MAX_FILE_NAME_BYTES:
        return escaped
    return f"{escaped[:32]}~{hashlib.sha256(name.encode()).hexdigest()}~{escaped[-8:]}"


def write_text_files(files_df: DataFrame, output_dir: str) -> int:
    """Write each row's ``text`` to the UTF-8 file ``file_name`` and return the number of files written.

    Spark's writers cannot set file names, so tasks write the files directly, naming them with
    ``sanitize_file_name``. Existing files are overwritten, which makes task retries idempotent.
    The job fails if an executor does not share the output directory with the driver.
    """
    spark = files_df.sparkSession
    qualified_dir = HadoopFolder(spark, output_dir).qualified
    marker_name = f"_writing-{uuid.uuid4().hex}"

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_arrow_path(qualified_dir)
        if (
            file_system.get_file_info(f"{root}/{marker_name}").type
            == fs.FileType.NotFound
        ):
            raise InputError(
                f"{qualified_dir} is not a folder that all executors share."
            )
        for batch in batches:
            for name, text in zip(batch["file_name"], batch["text"]):
                path = f"{root}/{sanitize_file_name(name.as_py())}"
                with file_system.open_output_stream(path, compression=None) as file:
                    file.write(text.as_buffer())
            yield batch.select(["file_name"])

    marker_dir = OwnedFolder(spark, f"{qualified_dir}/{marker_name}")
    marker_dir.create()
    try:
        return (
            files_df.select("file_name", "text")
            .mapInArrow(write_batches, "file_name string")
            .count()
        )
    finally:
        marker_dir.remove()
