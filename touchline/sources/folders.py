"""Path utilities for any Hadoop-compatible file system accessible to the cluster."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Spark does not treat a name starting with '_' as hidden if it looks like a partition directory.
_HIDDEN_NAME = re.compile(r"/(?:\.[^/]*|_[^/=]*)\Z")


class HadoopFolder:
    """A path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._path).toString()

    @property
    def mounted(self) -> Path | None:
        """The local path if it is on a mounted (``file:``) file system, otherwise ``None``."""
        uri = self._file_system.makeQualified(self._path).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._file_system.isFile(self._path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def subfolders(self, prefix: str, holding: str) -> list[str]:
        """Return the sorted names of subdirectories that start with ``prefix`` and contain the file ``holding``."""
        statuses = self._matching(f"{prefix}*/{holding}")
        folders = (
            status.getPath().toString().removesuffix(f"/{holding}")
            for status in statuses
        )
        return sorted(folder.rpartition("/")[2] for folder in folders)

    def hidden_entries(self, *, recursive: bool) -> tuple[list[str], list[str]]:
        """Return the files at or under the path, and the directories under it, that Spark treats as hidden."""
        statuses = (
            [self._file_system.getFileStatus(self._path)]
            if self.is_file()
            else list(self._matching("[_.]*"))
        )
        glob_prefix = "*/"
        while recursive and len(self._matching(f"{glob_prefix}*")):
            statuses, glob_prefix = (
                statuses + list(self._matching(f"{glob_prefix}[_.]*")),
                f"{glob_prefix}*/",
            )
        is_file = {status.getPath().toString(): status.isFile() for status in statuses}
        hidden_paths = list(filter(_HIDDEN_NAME.search, is_file))
        return [path for path in hidden_paths if is_file[path]], [
            path for path in hidden_paths if not is_file[path]
        ]

    def rename(self, path: str) -> None:
        """Move the directory to ``path``, which must not already exist."""
        target = self._new_path(path)
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            self._path, target
        ):
            raise OSError(f"Could not move {self.qualified} to {path}")

    def _matching(self, pattern: str):
        return (
            self._file_system.globStatus(
                self._new_path(f"{escape_glob(self._path.toString())}/{pattern}")
            )
            or []
        )


class OwnedFolder(HadoopFolder):
    """A directory that the current run creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{path} was not made by this run")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. It must already exist."""
        self._file_system.deleteOnExit(self._path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces the directory at ``path`` if the block succeeds.

    Readers never see a mix of old and new files. The previous directory is archived under a sibling
    ``_replaced`` directory, where a retention policy can expire it.
    """
    parent, _, name = HadoopFolder(spark, path).qualified.rpartition("/")
    unique_suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = OwnedFolder(spark, f"{parent}/_new-{name}-{unique_suffix}")
    try:
        yield staging_dir.qualified
    except BaseException:
        staging_dir.remove()
        raise
    if HadoopFolder(spark, path).exists():
        HadoopFolder(spark, path).rename(f"{parent}/_replaced/{name}-{unique_suffix}")
    staging_dir.rename(path)


def create_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Create a Parquet writer that never overwrites and writes a ``_SUCCESS`` marker on completion.

    Parquet pages have their own checksums, so Hadoop's checksum sidecar files are disabled on mounted
    file systems, unless the session already configures ``fs.file.impl``.
    """
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    if df.sparkSession._jsc.hadoopConfiguration().get("fs.file.impl") is None:
        options |= {
            "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "fs.file.impl.disable.cache": "true",
        }
    return df.write.options(**options)
