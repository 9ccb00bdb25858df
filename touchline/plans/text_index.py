"""Queries that index and search notes and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.inputs import materialize_text_index
from touchline.retrieval.chunks import chunk_notes, with_titles
from touchline.retrieval.index import (
    build_index_for_queries,
    count_terms,
    build_vocabulary,
)
from touchline.retrieval.search import search, search_approximately, with_chunks
from touchline.sources.scratch import materialize
from touchline.sources.tables import read_table


def document_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each Markdown note's title from its first heading, falling back to its file name."""
    return with_titles(read_table(spark, data_dir, "context_docs")).select(
        "file_name", "title", "from_heading"
    )


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the notes into paragraph chunks, dropping headings, metadata and short fragments."""
    return chunk_notes(read_table(spark, data_dir, "context_docs"))


def index_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unigram and bigram in the notes with its frequencies and inverse document frequency."""
    chunks = materialize(chunk_documents(spark, data_dir).select("doc_id", "text"))
    return build_vocabulary(count_terms(chunks, ["doc_id"]), chunks.count())


def build_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the text index of the notes, and return the term weights for each chunk."""
    return materialize_text_index(spark, data_dir).weights


def search_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k chunks for each saved search query."""
    index = materialize_text_index(spark, data_dir)
    return with_chunks(
        search(read_table(spark, data_dir, "search_queries"), index), index
    )


def approx_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top-k chunks for each saved search query, scoring a bounded number of candidates."""
    return search_approximately(
        read_table(spark, data_dir, "search_queries"),
        materialize_text_index(spark, data_dir),
    )


def search_whole_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents most similar to each benchmark text, indexing whole documents without chunking."""
    queries = read_table(spark, data_dir, "benchmark").selectExpr(
        "item_id AS query_id", "text AS query_text", "int(NULL) AS k"
    )
    index = build_index_for_queries(read_table(spark, data_dir, "documents"), queries)
    return search(queries, index).withColumnRenamed("query_id", "item_id")
