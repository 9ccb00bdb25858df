"""Conform DataFrames to a declared schema."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StringType, StructType


@cache
def column_types(schema: str) -> dict[str, str]:
    """Map each column of a DDL ``schema`` to its SQL type, in order."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL ``schema``, in order."""
    return list(column_types(schema))


def iter_string_field_paths(data_type: DataType, path: str) -> Iterator[str]:
    """Recursively yield the dotted paths of all string fields in the column ``path`` of type ``data_type``."""
    match data_type:
        case StringType():
            yield path
        case ArrayType():
            yield from iter_string_field_paths(data_type.elementType, path)
        case StructType():
            for field in data_type:
                yield from iter_string_field_paths(
                    field.dataType, f"{path}.{field.name}"
                )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast exactly the columns of ``schema``. Missing columns and failed casts become null."""
    source_types = dict(df.dtypes)
    target_types = column_types(schema)
    if list(source_types.items()) == list(target_types.items()):
        return df

    def cast_sql(name: str, data_type: str) -> str:
        if source_types.get(name) == data_type:
            return name
        value = name if name in source_types else "NULL"
        if source_types.get(name) == "string" and data_type in ("int", "bigint"):
            value = f"try_cast({name} AS decimal(38, 10))"
        return f"try_cast({value} AS {data_type}) AS {name}"

    return df.selectExpr(
        *(cast_sql(name, data_type) for name, data_type in target_types.items())
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in column_types(schema).items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")
