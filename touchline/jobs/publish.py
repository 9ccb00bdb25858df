"""Producer job that publishes events from match files to the event topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.errors import InputError
from touchline.operators import match_files
from touchline.session import run_in_parallel
from touchline.sources.folders import HadoopFolder
from touchline.sources.scratch import materialize
from touchline.sources.stored import StoredTable
from touchline.sources.text_files import read_match_files
from touchline.sources.topics import Topic


@dataclass(frozen=True)
class PublishResult:
    """The published messages, with counts of events, matches and unreadable files."""

    messages: DataFrame
    events: int
    matches: int
    unreadable_files: int


def publish(
    files: DataFrame,
    topic: Topic,
    quarantine: StoredTable,
    match_id: str | None = None,
    *,
    strict: bool = False,
) -> PublishResult:
    """Publish every event in the readable ``files`` to ``topic``, keyed by match and in order of play.

    Each file is read once. Unreadable files are skipped entirely and recorded in ``quarantine``. If ``strict``
    is set, any unreadable file fails the job before anything is published.
    """
    extracted = materialize(match_files.extract_events(files, match_id))
    unreadable_files = match_files.unreadable(extracted)
    counts_df = extracted.selectExpr(
        "count(valid) > 0 AS has_files",
        "count(event_no) AS events",
        "count(DISTINCT IF(event_no IS NULL, NULL, message_key)) AS matches",
        "count_if(NOT valid) AS unreadable",
    )
    counts, _ = run_in_parallel(
        files.sparkSession, counts_df.first, lambda: quarantine.add(unreadable_files)
    )
    if not counts.has_files:
        raise InputError("No '.json' match file with any content was found.")
    if strict and counts.unreadable:
        first_error = unreadable_files.selectExpr(
            "min(concat_ws(', line ', file_path, first_bad_line))"
        ).first()[0]
        raise InputError(
            f"Nothing was sent, as {counts.unreadable} files are unreadable. The first is {first_error}."
        )
    if not counts.events:
        raise InputError(
            f"No events were found; {counts.unreadable} unreadable files are in {quarantine.path}."
        )
    messages = match_files.messages(extracted)
    topic.send(messages)
    return PublishResult(messages, counts.events, counts.matches, counts.unreadable)


def publish_path(
    path: str,
    topic: Topic,
    quarantine: StoredTable,
    match_id: str | None = None,
    *,
    strict: bool = False,
) -> PublishResult:
    """Publish a match file or directory tree. ``match_id`` overrides the file stem, for a single file only."""
    files = read_match_files(quarantine.spark, path)
    if match_id and not HadoopFolder(quarantine.spark, path).is_file():
        raise InputError("A match id can be given for a single file only.")
    return publish(files, topic, quarantine, match_id, strict=strict)
