"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. All but the last preserve the ``documents`` schema.
The data directory contains the ``documents``, ``labels`` and ``benchmark`` tables; see ``touchline.llm.queries``.
Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.decontamination import drop_contaminated, find_leaks
from touchline.llm.jaccard_join import drop_near_duplicates
from touchline.llm.packing import split_into_pieces, pack_pieces
from touchline.llm.quality_classifier import fit_quality_model, filter_by_quality
from touchline.llm.queries import (
    PACKING_END_ID,
    TOKENIZER_FILE,
    read_corpus_table,
    read_training_labels,
)
from touchline.llm.sanitisation import find_disclosures, sanitise_in_place
from touchline.llm.tokenization import TextEncoder, get_tokenizer_path
from touchline.sources.scratch import ScratchWorkspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on documents labelled good, then drop the documents it rejects and any with no words."""
    return filter_by_quality(
        docs,
        fit_quality_model(
            docs, read_training_labels(spark, sf_dir).filter("quality = 1")
        ),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Null and empty texts never match other documents.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and the terms that disclose them. No rows are dropped, and null text stays null."""
    return sanitise_in_place(docs, find_disclosures(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its token IDs, sequence and offset.

    A null or empty text is encoded as a single end token.
    """
    pieces = split_into_pieces(
        docs, TextEncoder(spark, get_tokenizer_path(TOKENIZER_FILE), PACKING_END_ID)
    )
    return pack_pieces(pieces).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with ScratchWorkspace(spark, "corpus") as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return ScratchWorkspace(spark, last_name).store(last_stage(spark, docs, sf_dir))
