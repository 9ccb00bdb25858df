"""Detect schema drift between the topic's payloads and the declared event schema."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from touchline.functions.sql import case_when, named_columns, in_literals
from touchline.schemas import EVENT_SCHEMA

# The JSON types that each declared type accepts, besides null.
_COMPATIBLE_JSON_TYPES = {
    "struct": ("object",),
    "array": ("array",),
    "string": ("string", "integer"),
    "boolean": ("boolean",),
    "integer": ("integer",),
    "double": ("number", "integer"),
}
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "number",
}
_PATH_COUNTS_SCHEMA = "path string, json_type string, occurrences bigint, messages bigint, first bigint, last bigint"


def detect_schema_drift(messages: DataFrame, schema: str = EVENT_SCHEMA) -> DataFrame:
    """Report counts, first and last seen times and a ``status`` per ``path`` and ``json_type`` in object payloads.

    Paths use dot notation, with '[]' for array elements. Decoding drops 'unknown' fields and sets 'mistyped'
    fields to null. If an object has duplicate keys, the last value is used.
    """
    declared_types = dict(_iter_schema_paths(StructType.fromDDL(schema)))
    valid_pairs = (
        f"{path} {json_type}"
        for path, type_name in declared_types.items()
        for json_type in (*_COMPATIBLE_JSON_TYPES[type_name], "null")
    )
    status_conditions = {
        "ok": in_literals("path || ' ' || json_type", valid_pairs),
        "mistyped": in_literals("path", declared_types),
    }
    return (
        messages.selectExpr("payload", "unix_micros(sent_at) AS sent")
        .mapInArrow(_count_json_paths, _PATH_COUNTS_SCHEMA)
        .groupBy("path", "json_type")
        .agg(
            *named_columns(
                status=case_when(status_conditions, "unknown"),
                occurrences="sum(occurrences)",
                messages="sum(messages)",
                first_seen="timestamp_micros(min(first))",
                last_seen="timestamp_micros(max(last))",
            )
        )
    )


def _iter_schema_paths(
    data_type: DataType, path: str = ""
) -> Iterator[tuple[str, str]]:
    if path:
        yield path, data_type.typeName()
    if isinstance(data_type, ArrayType):
        yield from _iter_schema_paths(data_type.elementType, f"{path}[]")
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_schema_paths(
                field.dataType, f"{path}.{field.name}" if path else field.name
            )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _count_json_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count JSON paths and types per batch.

    Parses in Python because Spark's JSON readers cannot distinguish 7.0 from 7 in undeclared fields.
    """
    # Only a number's type matters, so skip converting values, which may be arbitrarily long.
    decoder = json.JSONDecoder(
        parse_int=lambda _: 0,
        parse_float=lambda _: 0.0,
        parse_constant=_reject_json_constant,
    )
    for batch in batches:
        path_stats: dict[tuple[str, str], list[int]] = {}
        for payload, sent_at in zip(*batch.sort_by("sent").to_pydict().values()):
            for key, count in Counter(_iter_json_paths(decoder, payload)).items():
                stats = path_stats.setdefault(key, [0, 0, sent_at, sent_at])
                stats[0], stats[1], stats[3] = stats[0] + count, stats[1] + 1, sent_at
        rows = [
            (path.encode(errors="replace").decode(), json_type, *stats)
            for (path, json_type), stats in path_stats.items()
        ]
        if rows:
            column_names = [
                "path",
                "json_type",
                "occurrences",
                "messages",
                "first",
                "last",
            ]
            yield pa.record_batch(list(map(list, zip(*rows))), column_names)


def _iter_json_paths(
    decoder: json.JSONDecoder, payload: str | None
) -> Iterator[tuple[str, str]]:
    try:
        event = decoder.decode(payload or "")
    except (ValueError, RecursionError):
        return
    stack = list(event.items()) if isinstance(event, dict) else []
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPES.get(type(value), "null")
        if isinstance(value, dict):
            stack += ((f"{path}.{name}", member) for name, member in value.items())
        elif isinstance(value, list):
            stack += ((f"{path}[]", element) for element in value)
