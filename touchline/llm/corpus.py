"""The document schema shared by all operators, and the key for joining their results back to the input rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Join key derived from id and text, so documents with a null or duplicate id can still be joined.
# Rows with the same id and text share a key, and so get the same result from every operator.
DOC_KEY = ["id_key", "text_key"]
_DOC_KEY_EXPRS = (
    "coalesce(doc_id, -1) AS id_key",
    "xxhash64(doc_id, text) AS text_key",
)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return _with_row_struct(docs).drop("row")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Like ``select_texts``, but also include the ``DOC_KEY`` columns."""
    return select_keyed_rows(docs).drop("row")


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Like ``select_keyed_texts``, but also nest all input columns in a ``row`` struct to avoid name collisions."""
    return _with_row_struct(docs).selectExpr("*", *_DOC_KEY_EXPRS)


def _with_row_struct(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.expr("CAST(doc_id AS bigint) AS doc_id"),
        F.expr("coalesce(CAST(text AS string), '') AS text"),
        F.struct("*").alias("row"),
    )


def in_fold(fold: int, n_folds: int) -> str:
    """Build a predicate selecting one of ``n_folds`` folds by the CRC-32 of ``doc_id``. Null ids match no fold."""
    return f"crc32(CAST(doc_id AS string)) % {n_folds} <=> {fold}"
