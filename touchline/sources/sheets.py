"""Manually maintained CSV reference data: teams, players, team aliases and glossaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas
from touchline.functions.sql import named_columns
from touchline.functions.text import normalize_text
from touchline.operators.enrichment import DimensionTables
from touchline.operators.shaping import conform_to_schema, empty_table
from touchline.sources.folders import HadoopFolder

# Standard CSV: quotes are escaped by doubling, values may span lines, and whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_sheet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns from a CSV as raw strings, matched by header name, and add ``line_no``.

    Missing columns are filled with nulls and extra columns are dropped. A missing file yields an empty DataFrame.
    """
    output_schema = f"line_no bigint, {schema}"
    if not HadoopFolder(spark, path).exists():
        return empty_table(spark, output_schema)
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    df = df.toDF(*(header.lstrip("\N{BYTE ORDER MARK}") for header in df.columns))
    # A multi-line CSV file is not splittable, so the generated IDs follow its row order.
    return conform_to_schema(
        df.drop("line_no").selectExpr(
            "*", "monotonically_increasing_id() + 1 AS line_no"
        ),
        output_schema,
    )


def write_sheet(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new CSV directory in a format that round-trips through ``read_sheet``."""
    df.write.options(**CSV_OPTIONS, quoteAll="true").csv(path)


def read_sheets(spark: SparkSession, reference_dir: str) -> DimensionTables:
    """Read the team and player dimension tables from ``teams.csv`` and ``players.csv``."""
    return DimensionTables(
        teams=read_sheet(
            spark, f"{reference_dir}/teams.csv", schemas.TEAM_SHEET_SCHEMA
        ),
        players=read_sheet(
            spark, f"{reference_dir}/players.csv", schemas.PLAYER_SHEET_SCHEMA
        ),
    )


def read_aliases(spark: SparkSession, reference_dir: str) -> DataFrame:
    """The names that clubs go by, from ``team_aliases.csv``, in the form in which names are compared."""
    raw_df = read_sheet(
        spark, f"{reference_dir}/team_aliases.csv", schemas.TEAM_ALIASES_SCHEMA
    )
    normalized_df = raw_df.select(
        *named_columns(
            canonical=normalize_text("canonical"), alias=normalize_text("alias")
        )
    )
    return normalized_df.filter("canonical != '' AND alias != ''").distinct()


def read_glossary(spark: SparkSession, reference_dir: str) -> DataFrame:
    """Read the zone, event type, metric and fallback glossaries from ``glossary.csv``."""
    return read_sheet(spark, f"{reference_dir}/glossary.csv", schemas.GLOSSARY_SCHEMA)
