"""Intermediate tables stored in the cluster's shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from touchline.errors import InputError
from touchline.session import session_settings
from touchline.sources.folders import OwnedFolder, create_parquet_writer

# A single row can be several megabytes, so check the row group size after every row.
BULK_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
# Clean up shuffle files as soon as a table is written, and send small Arrow batches to Python workers.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20,
}


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise InputError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


def _create_owned_folder(spark: SparkSession, label: str) -> tuple[str, OwnedFolder]:
    path = (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/touchline-{label}-{uuid.uuid4().hex}"
    )
    folder = OwnedFolder(spark, path)
    folder.create()
    folder.remove_at_exit()
    return path, folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that is removed when the application ends.

    Only a local session may leave that setting unset; it then gets a temporary folder.
    """
    return _create_owned_folder(spark, label)[0]


def materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back."""
    create_parquet_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    Unlike a cache or an RDD checkpoint, a Parquet table allows downstream column pruning and
    gives the optimizer accurate size statistics.
    """
    return materialize_to_parquet(
        df, f"{create_scratch_folder(df.sparkSession, 'step')}/rows"
    )


class ScratchWorkspace:
    """A scratch directory that limits the disk usage of a job's large or short-lived tables.

    Tables are compressed with zstd, and their shuffle files are cleaned up after each write.
    The directory is deleted on leaving the ``with`` block, or on application exit if used without one.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._path, self._folder = _create_owned_folder(spark, label)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the workspace and read it back."""
        spark = df.sparkSession
        path = f"{self._path}/{uuid.uuid4().hex}"
        with session_settings(spark, _LOW_FOOTPRINT_CONF):
            create_parquet_writer(df).options(**BULK_WRITE_OPTIONS).parquet(path)
        return spark.read.schema(df.schema).parquet(path)
