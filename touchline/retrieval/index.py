"""TF-IDF index over unigrams and bigrams, stored as Parquet tables with no vocabulary size limit."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.errors import InputError
from touchline.functions.sql import named_columns
from touchline.functions.text import tokens
from touchline.operators.joins import filter_by_keys
from touchline.operators.ordering import top_n_per_group
from touchline.operators.sizing import (
    broadcast_if_small,
    repartition_by_size,
    prepare_lookup_side,
    get_shuffle_partitions,
    sized_shuffle_partitions,
)
from touchline.retrieval.blocks import TextBlocks, compute_weights_for_query_terms
from touchline.retrieval.chunks import chunk_notes
from touchline.session import run_in_parallel
from touchline.sources.folders import HadoopFolder, create_parquet_writer
from touchline.sources.scratch import (
    ScratchWorkspace,
    materialize,
    materialize_to_parquet,
)

# A champion list holds a term's highest-weighted chunks. It is only stored for terms in more chunks than this.
CHAMPION_LIST_SIZE = 1000
CHAMPION_ORDER = ["weight DESC", "doc_id"]

_WEIGHTS_SCHEMA = (
    "doc_id string, term string, term_count bigint, weight double, bucket int"
)
_LEAST_BUCKETS = 8
_WEIGHTS_PER_BUCKET = 20_000_000
_WEIGHTS_PER_SHELF = 500_000
# Counting terms takes 100 bytes of memory or more per byte of stored text.
_COUNTED_BYTES_PER_TASK = 2 << 20
# The number of distinct bigrams grows with the corpus, so the vocabulary aggregation also needs more tasks.
_SUMMED_BYTES_PER_TASK = 4 << 20


@dataclass(frozen=True)
class TextIndex:
    """The indexed texts, their vocabulary and their L2-normalised TF-IDF vectors.

    ``chunks``: doc_id, text, the text's digest and any metadata columns. ``vocabulary``: term, chunks,
    occurrences, idf, bucket. ``postings``: doc_id, term, term_count, weight, bucket. ``champions``: the top
    postings of terms in more than ``CHAMPION_LIST_SIZE`` chunks. Stored postings are partitioned by term
    bucket and sorted by term, so a search can skip most of the data for other terms.
    """

    chunks: DataFrame
    vocabulary: DataFrame
    postings: DataFrame
    champions: DataFrame

    @property
    def weights(self) -> DataFrame:
        """The postings without the ``bucket`` partition column."""
        return self.postings.drop("bucket")


def count_terms(texts: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """Count the occurrences of each unigram and bigram in each text."""
    tokenized = repartition_by_size(texts, key[0], _COUNTED_BYTES_PER_TASK).selectExpr(
        *key, f"{tokens(text)} AS words"
    )
    word_pairs = tokenized.selectExpr(
        *key,
        "inline(arrays_zip(words, slice(words, 2, array_size(words)))) AS (word, following)",
    )
    terms = word_pairs.selectExpr(
        *key, "explode(array(word, concat(word, ' ', following))) AS term"
    )
    return (
        terms.filter("term IS NOT NULL")
        .groupBy(*key, "term")
        .agg(*named_columns(term_count="count(*)"))
    )


def _idf(texts: int, doc_freq_expr: str) -> str:
    return f"ln({1 + texts}D / (1 + {doc_freq_expr})) + 1"


def build_vocabulary(counts: DataFrame, texts: int) -> DataFrame:
    """Compute and materialize each term's frequencies and smoothed IDF for a corpus of ``texts`` documents."""
    aggregations = named_columns(
        chunks="count(*)", occurrences="sum(term_count)", idf=_idf(texts, "count(*)")
    )
    with sized_shuffle_partitions(counts, _SUMMED_BYTES_PER_TASK):
        return materialize(counts.groupBy("term").agg(*aggregations))


def unit_vectors(counts: DataFrame, vocabulary: DataFrame, key: str) -> DataFrame:
    """Add an L2-normalised TF-IDF ``weight`` to ``counts``, dropping out-of-vocabulary terms."""
    counts_with_idf = counts.join(broadcast_if_small(vocabulary), "term")
    norm_expr = f"sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY {key}))"
    return counts_with_idf.selectExpr("*", f"term_count * idf / {norm_expr} AS weight")


def build_index_for_queries(texts: DataFrame, queries: DataFrame) -> TextIndex:
    """Build a single-use index of ``texts`` that contains only the terms in ``queries``.

    Other terms still contribute to each vector's norm, but are aggregated locally.
    """
    num_texts = texts.count()
    weights = materialize(
        compute_weights_for_query_terms(texts, queries, num_texts).selectExpr(
            "*", "0 AS bucket"
        )
    )
    vocabulary = build_vocabulary(weights, num_texts).selectExpr("*", "0 AS bucket")
    return TextIndex(
        _with_digests(texts),
        vocabulary,
        weights,
        _build_champion_lists(weights, vocabulary),
    )


def _with_digests(texts: DataFrame) -> DataFrame:
    return texts.selectExpr("*", "sha2(text, 256) AS digest")


def _build_champion_lists(weights: DataFrame, vocabulary: DataFrame) -> DataFrame:
    frequent_terms = prepare_lookup_side(
        vocabulary.filter(f"chunks > {CHAMPION_LIST_SIZE}").select("term")
    )
    return top_n_per_group(
        filter_by_keys(weights, "term", frequent_terms),
        ["term"],
        CHAMPION_ORDER,
        CHAMPION_LIST_SIZE,
    ).drop("rank")


def _repartition_weights(weights: DataFrame, count: int, buckets: int) -> DataFrame:
    """Rebalance the ``count`` rows of ``weights`` by term hash into sub-buckets (``shelf``) sized for one task.

    Rebalancing by bucket alone would split each bucket by chunk, and every partition would emit its own champion
    candidates for each term. Only sub-buckets with skewed terms are still split that way.
    """
    num_sub_buckets = buckets * -(-count // (buckets * _WEIGHTS_PER_SHELF))
    sub_bucketed = weights.selectExpr(
        "*", f"int(pmod(xxhash64(term), {num_sub_buckets})) AS shelf"
    )
    return sub_bucketed.hint(
        "rebalance",
        max(num_sub_buckets, get_shuffle_partitions(weights.sparkSession)),
        "shelf",
    ).drop("shelf")


def _write_index(chunks: DataFrame, folder: str) -> TextIndex:
    """Index ``chunks`` into a new folder, tokenising them once. The build is complete when all four tables exist."""
    spark = chunks.sparkSession
    chunks = materialize_to_parquet(_with_digests(chunks), f"{folder}/chunks")
    with ScratchWorkspace(spark, "index") as workspace:
        blocks, num_texts = run_in_parallel(
            spark,
            lambda: TextBlocks.of(chunks, "doc_id", "text", workspace.store),
            chunks.count,
        )
        frequencies = workspace.store(blocks.frequencies())
        if not (num_weights := frequencies.selectExpr("sum(chunks)").first()[0]):
            raise InputError(
                "Nothing to index: no '.md' note has a content paragraph with words."
            )
        num_buckets = max(_LEAST_BUCKETS, num_weights // _WEIGHTS_PER_BUCKET)
        bucket_expr = f"int(pmod(xxhash64(term), {num_buckets})) AS bucket"
        term_stats = frequencies.selectExpr(
            "*", f"{_idf(num_texts, 'chunks')} AS idf", bucket_expr
        )
        vocabulary = materialize_to_parquet(term_stats, f"{folder}/vocabulary")
        bucketed_weights = _repartition_weights(
            blocks.weights(num_texts).selectExpr("*", bucket_expr),
            num_weights,
            num_buckets,
        )
        writer = create_parquet_writer(
            bucketed_weights.sortWithinPartitions("bucket", "term")
        )
        writer.parquet(f"{folder}/weights", partitionBy="bucket")
    weights = spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{folder}/weights")
    champions = materialize_to_parquet(
        _build_champion_lists(weights, vocabulary), f"{folder}/champions"
    )
    return TextIndex(chunks, vocabulary, weights, champions)


def _list_complete_builds(spark: SparkSession, location: str) -> list[str]:
    return HadoopFolder(spark, location).subfolders(
        "build-", holding="champions/_SUCCESS"
    )


def load_index(spark: SparkSession, location: str) -> TextIndex:
    """Load the latest complete index build from ``location``."""
    builds = _list_complete_builds(spark, location)
    if not builds:
        raise InputError(f"No text index at {location}")
    table_names = ("chunks", "vocabulary", "weights", "champions")
    return TextIndex(
        *(spark.read.parquet(f"{location}/{builds[-1]}/{name}") for name in table_names)
    )


def ensure_index(notes: DataFrame, location: str, *, force: bool = False) -> TextIndex:
    """Load the index at ``location``, or build it from ``notes`` if it is missing or ``force`` is set.

    Each build has its own folder, so searches keep using the previous build until the new one is complete.
    """
    builds = _list_complete_builds(notes.sparkSession, location)
    if builds and not force:
        return load_index(notes.sparkSession, location)
    build_number = int(builds[-1].split("-")[1]) + 1 if builds else 1
    return _write_index(
        chunk_notes(notes),
        f"{location}/build-{build_number:06d}-{uuid.uuid4().hex[:12]}",
    )
