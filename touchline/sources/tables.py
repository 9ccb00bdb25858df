"""Read plain Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.errors import InputError
from touchline.operators.shaping import conform_to_schema
from touchline.operators.sizing import get_target_parallelism
from touchline.schemas import INPUT_TABLE_SCHEMAS
from touchline.session import session_settings
from touchline.sources.folders import HadoopFolder


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from the file or directory ``<table_name>.parquet`` in ``data_dir``."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream an input table of messages. Files added to its directory arrive in later micro-batches."""
    path = f"{data_dir}/{table_name}.parquet"
    # The file stream source accepts only directories and globs, so match a single file with a glob.
    source_path = (
        f"{data_dir}/{{{table_name}.parquet}}"
        if HadoopFolder(spark, path).is_file()
        else path
    )
    df = spark.readStream.schema(INPUT_TABLE_SCHEMAS[table_name]).parquet(source_path)
    num_partitions = (
        get_target_parallelism(read_table(spark, data_dir, table_name))
        if "payload" in df.columns
        else None
    )
    return df.repartition(num_partitions, "message_id") if num_partitions else df


def read_parquet_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory written by another tool and conform it to ``schema``.

    Partition values are read as raw strings without type inference, which preserves leading zeros.
    """
    if (
        not HadoopFolder(spark, path).exists()
        or not spark.read.schema(schema).parquet(path).inputFiles()
    ):
        raise InputError(f"No Parquet files at {path}")
    with session_settings(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    ):
        return conform_to_schema(
            spark.read.option("mergeSchema", "true").parquet(path), schema
        )
