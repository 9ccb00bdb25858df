"""Validate match files and split them into keyed, ordered messages.

A match file holds either one JSON array of events or one event per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.json import (
    is_object,
    object_count,
    objects_as_written,
    parsed,
    with_default_field,
)
from touchline.functions.sql import case_when
from touchline.functions.text import (
    SPACE,
    file_stem,
    is_blank,
    matches,
    strip_whitespace,
)
from touchline.operators.ordering import with_row_number
from touchline.operators.sizing import repartition_for_parallelism

UNKNOWN_MATCH = "unknown_match"

_FORMAT = case_when(
    {
        "skipped": "NOT endswith(file_path, '.json')",
        "blank": is_blank("body"),
        "array": matches("body", rf"\A{SPACE}*\["),
    },
    otherwise="lines",
)


def _validate_files(files_df: DataFrame) -> DataFrame:
    """Detect each file's format, prepare its text for parsing and add the validation result."""
    text_df = repartition_for_parallelism(files_df, "file_path").selectExpr(
        "*",
        f"{file_stem('file_path')} AS stem",
        f"{_FORMAT} AS format",
        f"{strip_whitespace('body')} AS text",
    )
    lines_df = text_df.selectExpr(
        "*", "IF(format = 'lines', split(text, char(10)), NULL) AS lines"
    )
    invalid_line_flags = (
        f"transform(lines, line -> NOT {is_blank('line')} AND NOT {is_object('line')})"
    )
    checked_df = lines_df.selectExpr(
        "*",
        f"int(array_position({invalid_line_flags}, true)) AS bad_line",
        f"filter(lines, line -> NOT {is_blank('line')}) AS event_lines",
        f"IF(format = 'array', {object_count('text')}, NULL) AS array_length",
    )
    counted_df = checked_df.selectExpr(
        "*",
        "IF(bad_line > 0, bad_line, NULL) AS first_bad_line",
        """bigint(CASE WHEN format = 'blank' THEN 0
                       WHEN bad_line = 0 THEN array_size(event_lines)
                       ELSE array_length END) AS events""",
    )
    return counted_df.selectExpr(
        "*", "IF(format = 'skipped', NULL, events IS NOT NULL) AS valid"
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its format, validity, first invalid line and event count.

    Line numbering starts at the first non-blank line.
    """
    return _validate_files(files_df).selectExpr(
        "file_path", "stem", "format", "valid", "first_bad_line", "events"
    )


def extract_events(files_df: DataFrame, match_id: str | None = None) -> DataFrame:
    """Return one row per event in the valid files, and one row with a null event for every other file.

    A missing ``match_id`` field defaults to the given ID, or else to the file stem; the rest of the
    event is preserved verbatim. Pass the result to ``messages`` and ``unreadable``.
    """
    events_sql = f"""CASE WHEN valid AND format = 'array' THEN {objects_as_written("text", "events")}
                      WHEN valid THEN event_lines END"""
    exploded_df = _validate_files(files_df).selectExpr(
        "file_path",
        "stem",
        "format",
        "valid",
        "first_bad_line",
        "IF(NOT valid, body, NULL) AS body",
        f"posexplode_outer({events_sql}) AS (offset, event)",
    )
    if match_id:
        exploded_df = exploded_df.withColumn("stem", F.lit(match_id))
    payloads_df = exploded_df.selectExpr(
        "*", f"{with_default_field('event', 'match_id', 'stem')} AS payload"
    )
    parsed_df = payloads_df.selectExpr(
        "*", f"{parsed('payload', 'match_id string, index bigint')} AS head"
    )
    return parsed_df.selectExpr(
        "file_path",
        "format",
        "valid",
        "first_bad_line",
        "body",
        "offset + 1 AS event_no",
        f"IF(head.match_id != '', head.match_id, '{UNKNOWN_MATCH}') AS message_key",
        "coalesce(head.index, 0) AS event_index",
        "payload",
    )


def messages(extracted_df: DataFrame) -> DataFrame:
    """Return the events of a materialized ``extract_events`` result, with ``send_order`` in play order per key."""
    events_df = extracted_df.filter("event_no IS NOT NULL").selectExpr(
        "file_path", "event_no", "message_key", "event_index", "payload"
    )
    order = ["event_index", "file_path", "event_no"]
    numbered_df = with_row_number(
        events_df, ["message_key"], order, "send_order", kind="bigint", stored=True
    )
    return numbered_df.selectExpr(
        "file_path", "event_no", "message_key", "send_order", "payload"
    )


def unreadable(extracted_df: DataFrame) -> DataFrame:
    """Return malformed files, which produce no messages, with their full body and first invalid line if known."""
    return extracted_df.filter("NOT valid").selectExpr(
        "file_path", "format", "first_bad_line", "body"
    )
