"""Size checks that choose between a plan optimized for small inputs and one that scales to any size."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.sql import named_columns
from touchline.operators.joins import join_null_safe
from touchline.session import session_settings
from touchline.sources.scratch import materialize

# Session config keys: the small-input threshold in bytes, and the maximum rows of one group per task.
SMALL_INPUT_BYTES = "spark.touchline.smallInputBytes"
ROWS_PER_TASK = "spark.touchline.rowsPerTask"
_DEFAULTS = {SMALL_INPUT_BYTES: 8 << 20, ROWS_PER_TASK: 200_000}

# A Parquet row group of up to this size is read by one task, regardless of how the file is split.
_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 64 << 10
_UNKNOWN_BYTES = 2**63 - 1


def _get_int_conf(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is considered skewed and is split across tasks."""
    return _get_int_conf(spark, ROWS_PER_TASK)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that feeds compute-heavy work and must not be coalesced by size."""
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        num_cores, int(spark.conf.get("spark.sql.shuffle.partitions", str(num_cores)))
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the distinct inputs of ``df`` from plan statistics, without running a job.

    An input of unknown size is treated as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    inputs = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        {
            leaf.semanticHash(): int(str(leaf.stats().sizeInBytes())) for leaf in inputs
        }.values()
    )


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is a batch DataFrame whose combined inputs fit easily into one task."""
    return not df.isStreaming and estimate_input_bytes(df) <= _get_int_conf(
        df.sparkSession, SMALL_INPUT_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small join side; a larger one is shuffled and split by AQE."""
    return F.broadcast(df) if is_small(df) else df


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless its input is small enough that recomputing is cheaper."""
    return df if is_small(df) else materialize(df)


def prepare_lookup_side(df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join to a DataFrame whose join key may be skewed.

    Once materialized, its actual size determines whether it is broadcast. If it is too large, both
    sides of the join come directly from a shuffle, which AQE requires for skew join optimization.
    """
    return broadcast_if_small(materialize_if_large(df))


def get_target_parallelism(df: DataFrame) -> int | None:
    """Return the task count for expensive per-row work on ``df``, or None if no repartitioning is needed."""
    input_bytes = estimate_input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        input_bytes <= _MIN_BYTES_PER_TASK
        or input_bytes >= num_cores * _ROW_GROUP_BYTES
    ):
        return None
    return min(num_cores, -(-input_bytes // _MIN_BYTES_PER_TASK))


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by a unique ``key`` when its files have too few row groups to use all cores."""
    num_partitions = get_target_parallelism(df)
    return df.repartition(num_partitions, key) if num_partitions else df


def repartition_by_size(df: DataFrame, key: str, partition_bytes: int) -> DataFrame:
    """Repartition ``df`` by ``key`` for in-memory work, targeting at most ``partition_bytes`` of input per task."""
    num_partitions = max(
        _num_partitions_for_size(df, partition_bytes), get_target_parallelism(df) or 1
    )
    return df.repartition(num_partitions, key) if num_partitions > 1 else df


def sized_shuffle_partitions(
    df: DataFrame, partition_bytes: int
) -> AbstractContextManager[None]:
    """Return a context manager that ensures at least one shuffle partition per ``partition_bytes`` of input to ``df``.

    Unlike repartitioning up front, this allows partial aggregation of a skewed key before the shuffle.
    """
    spark = df.sparkSession
    num_partitions = _num_partitions_for_size(df, partition_bytes)
    overrides = (
        {"spark.sql.shuffle.partitions": num_partitions}
        if num_partitions > get_shuffle_partitions(spark)
        else {}
    )
    return session_settings(spark, overrides)


def _num_partitions_for_size(df: DataFrame, partition_bytes: int) -> int:
    input_bytes = estimate_input_bytes(df)
    return (
        -(-input_bytes // partition_bytes)
        if input_bytes < _UNKNOWN_BYTES
        else get_shuffle_partitions(df.sparkSession)
    )


def find_skewed_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame | None:
    """Return the groups too large for one task, with their split count in ``pieces``, or None if there are none."""
    if is_small(df):
        return None
    rows_per_task = get_rows_per_task(df.sparkSession)
    skewed_keys_df = (
        df.groupBy(*group_cols)
        .agg(*named_columns(pieces=f"ceil(count(*) / {rows_per_task})"))
        .filter("pieces > 1")
    )
    return None if skewed_keys_df.isEmpty() else prepare_lookup_side(skewed_keys_df)


def repartition_with_salting(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Colocate each group in one partition, salting skewed groups across as many partitions as they need."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    if is_small(df):
        # A small input cannot overload a task, so colocate groups that share their first column.
        return df.repartition(num_partitions, group_cols[0])
    skewed_keys_df = find_skewed_groups(df, group_cols)
    if skewed_keys_df is None:
        return df.repartition(num_partitions, *group_cols)
    salt = F.expr(f"IF(pieces > 1, pmod(xxhash64({', '.join(df.columns)}), pieces), 0)")
    return (
        join_null_safe(df, skewed_keys_df, group_cols, "left")
        .repartition(num_partitions, *group_cols, salt)
        .drop("pieces")
    )
