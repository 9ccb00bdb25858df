"""Output tables with atomic commits, so readers never see partial writes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.sql import in_pushdown_filter, named_columns
from touchline.functions.text import matches
from touchline.operators.joins import filter_by_keys, join_null_safe
from touchline.operators.shaping import column_names, conform_to_schema, empty_table
from touchline.operators.sizing import repartition_with_salting, estimate_input_bytes
from touchline.session import session_settings
from touchline.sources.filing import merge_partitioned_tables, write_partitioned
from touchline.sources.folders import HadoopFolder, OwnedFolder, create_parquet_writer

# Compact this many commits of equal span into one, so a long-running stream leaves few commits to read.
# Automatic compaction is limited to this many levels; larger merges would stall a stream and are left to ``compact``.
MERGE_WIDTH = 16
_COMPACTION_LEVELS = 2

# Partition values that Spark would read back as null or skip as an in-progress copy.
_INVALID_PARTITION_VALUE = r"\A\z|\A__HIVE_DEFAULT_PARTITION__\z|\._COPYING_\z|\x00"
_MAX_PARTITION_VALUE_BYTES = 80
_SAFE_PARTITION_VALUE = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]{0,63}")

# Maximum number of match IDs to look up with a filter instead of a join, and by partition path, respectively.
MOST_FILTER_VALUES = 20_000
_MAX_PARTITION_LOOKUPS = 100
# Predicate pushdown skips whole row groups, so keep them small.
_ROW_GROUP_BYTES = 16 << 20
# Spark estimates the cost of opening a file in megabytes, so it would assign only a few small files to each task.
_WRITE_BYTES_PER_TASK = 16 << 20


class MatchSelection(NamedTuple):
    """Distinct match IDs as a DataFrame (``rows``) and as a list (``ids``, ``None`` if too many for a filter)."""

    rows: DataFrame
    ids: list[str] | None

    @classmethod
    def of(cls, rows: DataFrame) -> MatchSelection:
        """Build a selection from the distinct non-null match IDs in ``rows``."""
        match_ids_df = rows.select("match_id").dropna().distinct()
        ids = (
            match_ids_df.limit(MOST_FILTER_VALUES + 1).toArrow()["match_id"].to_pylist()
        )
        return cls(match_ids_df, ids if len(ids) <= MOST_FILTER_VALUES else None)


class Commit(NamedTuple):
    """A complete Parquet directory covering write sequence numbers ``first`` through ``last``."""

    last: int
    first: int
    attempt: str
    label: str

    @classmethod
    def parse(cls, folder: str) -> Commit:
        """Parse a commit from its directory name."""
        last, first, attempt, label = folder.removeprefix("commit=").split("-", 3)
        return cls(int(last), int(first), attempt, label)

    @property
    def folder(self) -> str:
        """The directory name, formatted so that newer commits sort later."""
        return f"commit={self.last:010d}-{self.first:010d}-{self.attempt}-{self.label}"


class StoredTable:
    """A Parquet table in which every write creates a new ``commit=`` directory.

    A commit becomes visible once its ``_SUCCESS`` marker exists, so a failed job leaves the table unchanged.
    Files are never overwritten. Only one writer is supported at a time, but ``compact`` may run concurrently.

    If ``key`` is set, added rows replace all existing rows with the same key. ``folders`` lists the string
    columns that partition each commit, starting with ``match_id``. In unpartitioned tables, files are sorted
    by ``match_id`` if that column exists. ``working`` is the schema of internal columns that are stored
    only to support table updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        key: Sequence[str] = (),
        folders: Sequence[str] = (),
        working: str = "",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._stored_schema = f"{schema}, {working}" if working else schema
        self.key = list(key)
        self.folders = list(folders)
        self._own_commits: dict[Commit, OwnedFolder] = {}

    def read(
        self, match_id: str | None = None, *, file_column: str | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered to one match. A table with no commits is empty.

        If ``file_column`` is set, add a column of that name with each row's source file path.
        """
        df = self._read(
            self.commits(), None if match_id is None else [match_id], file_column
        )
        return df.drop(
            *column_names(self._stored_schema)[len(column_names(self.schema)) :]
        )

    def read_matches(self, matches: MatchSelection) -> DataFrame:
        """Read the current rows of the selected matches, including the internal columns needed to update them.

        When available as a list, the IDs are pushed down as a filter to prune partitions and row groups.
        """
        df = self._read(self.commits(), matches.ids)
        return (
            df
            if matches.ids is not None
            else filter_by_keys(df, "match_id", matches.rows)
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the entire contents of the table with ``rows``."""
        self._write(
            rows,
            first=0,
            last=_next_write_number(self._complete_commits()),
            label="replace",
        )

    def add(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows``, or upsert them if the table has a key. ``label`` is an optional idempotency key."""
        completed_commits = self._complete_commits()
        if label in (commit.label for commit in completed_commits):
            return
        write_number = _next_write_number(completed_commits)
        self._write(rows, first=write_number, last=write_number, label=label or "add")
        while write_number >= MERGE_WIDTH and (mergeable_commits := self._mergeable()):
            self._merge(mergeable_commits)

    def compact(self) -> None:
        """Rewrite the table as a single commit, with one file per partition unless the partition is oversized."""
        commits = self.commits()
        if len(commits) > 1:
            self._merge(commits)

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first: the widest ranges that cover every write exactly once."""
        completed_commits = self._complete_commits()
        chains_by_start: dict[int, list[Commit]] = {
            _next_write_number(completed_commits): []
        }
        for commit in sorted(
            completed_commits,
            key=lambda commit: (commit.first, commit.last),
            reverse=True,
        ):
            if commit.last + 1 in chains_by_start:
                chains_by_start.setdefault(
                    commit.first, [commit, *chains_by_start[commit.last + 1]]
                )
        if 0 not in chains_by_start:
            raise FileNotFoundError(
                f"A commit folder of {self.path} was removed before it was superseded."
            )
        return chains_by_start[0]

    def superseded(self) -> list[Commit]:
        """Return the commits outside the current snapshot, which a retention policy may expire."""
        return sorted(set(self._complete_commits()) - set(self.commits()))

    def expire(self) -> None:
        """Delete superseded commits written by this instance. Commits from earlier runs are never deleted."""
        for commit in self._own_commits.keys() & self.superseded():
            self._own_commits.pop(commit).remove()

    def _complete_commits(self) -> list[Commit]:
        return [
            Commit.parse(name)
            for name in HadoopFolder(self.spark, self.path).subfolders(
                "commit=", holding="_SUCCESS"
            )
        ]

    def _mergeable(self) -> list[Commit]:
        """Return the recent commits that are due for automatic compaction, if any.

        The oldest commit may be an arbitrarily large backfill, so only ``compact`` rewrites it.
        """
        candidates = self.commits()[1:][-MERGE_WIDTH:]
        spans = {commit.last - commit.first for commit in candidates}
        should_merge = (
            len(candidates) == MERGE_WIDTH
            and len(spans) == 1
            and spans.pop() + 1 < MERGE_WIDTH**_COMPACTION_LEVELS
        )
        return candidates if should_merge else []

    def _merge(self, commits: list[Commit]) -> None:
        commit_args = commits[0].first, commits[-1].last, commits[-1].label
        root = HadoopFolder(self.spark, self.path).mounted
        if root is None or self.key or not self.folders:
            self._write(self._read(commits), *commit_args)
            return
        file_schema_df = _encode_partition_values(
            empty_table(self.spark, self._stored_schema), self.folders
        ).drop(*self.folders)
        source_dirs = [root / commit.folder for commit in commits]
        target_dir = root / self._new_commit(*commit_args).folder
        merge_partitioned_tables(
            self.spark,
            source_dirs,
            len(self.folders),
            file_schema_df.schema,
            target_dir,
        )

    def _new_commit(self, first: int, last: int, label: str) -> Commit:
        if first < last:
            # Expire just before a rewrite, so in-flight readers have the interval between rewrites to finish.
            self.expire()
        commit = Commit(last, first, uuid.uuid4().hex[:12], label)
        self._own_commits[commit] = OwnedFolder(
            self.spark, f"{self.path}/{commit.folder}"
        )
        return commit

    def _write(self, rows: DataFrame, first: int, last: int, label: str) -> None:
        path = f"{self.path}/{self._new_commit(first, last, label).folder}"
        rows = conform_to_schema(rows, self._stored_schema)
        if self.folders:
            write_partitioned(
                _encode_partition_values(
                    repartition_with_salting(rows, self.folders), self.folders
                ),
                self.folders,
                path,
            )
            return
        if "match_id" in rows.columns:
            rows = rows.sortWithinPartitions("match_id")
        create_parquet_writer(rows).option(
            "parquet.block.size", _ROW_GROUP_BYTES
        ).parquet(path)

    def _read(
        self,
        commits: list[Commit],
        match_ids: list[str] | None = None,
        file_column: str | None = None,
    ) -> DataFrame:
        schema = (
            f"{self._stored_schema}, {file_column} string"
            if file_column
            else self._stored_schema
        )
        if not commits:
            return empty_table(self.spark, schema)
        df = self._scan(commits, match_ids, file_column)
        if self.key and len(commits) > 1:
            latest_commits_df = (
                self._scan(commits[1:], match_ids)
                .groupBy(*self.key)
                .agg(*named_columns(newest_commit="max(commit)"))
            )
            df = join_null_safe(
                df,
                latest_commits_df,
                self.key,
                "left_anti",
                also="commit < newest_commit",
            )
        return df.selectExpr(*column_names(schema))

    def _scan(
        self,
        commits: list[Commit],
        match_ids: list[str] | None,
        file_column: str | None = None,
    ) -> DataFrame:
        paths = [f"{self.path}/{commit.folder}" for commit in commits]
        within_lookup_limit = match_ids and len(match_ids) <= _MAX_PARTITION_LOOKUPS
        if (
            self.folders
            and within_lookup_limit
            and all(map(_SAFE_PARTITION_VALUE.fullmatch, match_ids))
        ):
            # Read the requested partitions by path to avoid listing all the others.
            partition_paths = (
                f"{path}/match_id={match_id}"
                for path in paths
                for match_id in match_ids
            )
            paths = [
                path
                for path in partition_paths
                if HadoopFolder(self.spark, path).exists()
            ]
        text_columns_ddl = "".join(f"{column}_text string, " for column in self.folders)
        reader = self.spark.read.schema(
            f"{self._stored_schema}, {text_columns_ddl}commit string"
        )
        # Cap partition discovery parallelism; by default, Spark starts one task per directory it lists.
        parallelism = self.spark.sparkContext.defaultParallelism
        with session_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            df = reader.option("basePath", self.path).parquet(*paths)
        if file_column:
            df = df.withColumn(file_column, F.col("_metadata.file_path"))
        if self.folders:
            if match_ids is not None:
                df = df.filter(
                    f"{in_pushdown_filter('match_id', match_ids)} OR startswith(match_id, '~')"
                )
            df = df.withColumns(
                {
                    name: F.expr(f"coalesce({name}_text, {name})")
                    for name in self.folders
                }
            )
            df = df.coalesce(
                parallelism
                * (
                    1
                    + estimate_input_bytes(df) // (parallelism * _WRITE_BYTES_PER_TASK)
                )
            )
        return (
            df
            if match_ids is None
            else df.filter(in_pushdown_filter("match_id", match_ids))
        )


def _next_write_number(commits: list[Commit]) -> int:
    return max((commit.last + 1 for commit in commits), default=0)


def _encode_partition_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Hash partition values that are unusable as directory names, keeping the originals in ``<column>_text``."""
    replacements = {}
    for column in columns:
        is_invalid = f"octet_length({column}) > {_MAX_PARTITION_VALUE_BYTES} OR {matches(column, _INVALID_PARTITION_VALUE)}"
        replacements[f"{column}_text"] = F.expr(f"IF({is_invalid}, {column}, NULL)")
        replacements[column] = F.expr(
            f"IF({is_invalid}, concat('~', md5({column})), {column})"
        )
    return rows.withColumns(replacements)
