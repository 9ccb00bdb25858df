"""Predefined corpus queries. Each takes a SparkSession and a data directory and applies one operator to a full table.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.sql import in_literals
from touchline.llm.corpus import in_fold
from touchline.llm.decontamination import find_leaks, flag_contaminated
from touchline.llm.identifiers import DETECTORS, format_spans
from touchline.llm.jaccard_join import jaccard_groups
from touchline.llm.language_model import score_texts
from touchline.llm.packing import split_into_pieces, pack_pieces
from touchline.llm.quality_classifier import (
    MIN_QUALITY_SCORE,
    fit_quality_model,
    score_quality,
)
from touchline.llm.quality_rules import apply_quality_rules
from touchline.llm.sanitisation import find_disclosures, sanitise
from touchline.llm.token_store import read_token_store, write_token_store
from touchline.llm.tokenization import TextEncoder, get_tokenizer_path
from touchline.llm.toxicity import fit_toxicity, score_toxicity
from touchline.llm.url_rules import (
    ListedRule,
    apply_listed_rules,
    classify_urls,
    mine_rules,
    build_seed_labels,
)
from touchline.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
STORE_END_ID, PACKING_END_ID = 2, 1
TOXICITY_THRESHOLD = 0.3

# Folds held out from training, used to evaluate the classifiers and the language model.
CLASSIFIER_FOLD = in_fold(2, 4)
LANGUAGE_MODEL_FOLD = in_fold(1, 5)

URL_LIST = (
    ListedRule("block", "net", "/"),
    ListedRule("allow", "example.net", "/en/"),
    ListedRule("block", "example.com", "/de/"),
    ListedRule("allow", "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory with all its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT ({CLASSIFIER_FOLD})"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with a factorization machine. ``predicted`` is 1 for scores >= 0.3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _with_prediction(
        score_toxicity(docs, fit_toxicity(docs, read_training_labels(spark, data_dir))),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training on those labelled good as positives. ``predicted`` is 1 for scores >= 0.7."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_training_labels(spark, data_dir).filter("quality = 1")
    )
    return _with_prediction(score_quality(docs, model), MIN_QUALITY_SCORE)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under an interpolated trigram model and a unigram baseline."""
    scores = score_texts(
        read_corpus_table(spark, data_dir, "documents"), LANGUAGE_MODEL_FOLD
    )
    return scores.selectExpr(
        "doc_id", f"{LANGUAGE_MODEL_FOLD} AS held_out", "* EXCEPT (doc_id)"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a document as ``kept`` if the rules accept it and it has at least 50 words, at most half repeated."""
    return apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        "accepted AND NOT base_failed AS kept",
        "p_good",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's direct identifiers, plus all PII spans including disclosing terms."""
    docs = read_corpus_table(spark, data_dir, "documents")
    direct_spans_sql = f"filter(spans, found -> {in_literals('found.kind', DETECTORS)})"
    return sanitise(docs, find_disclosures(docs)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in DETECTORS
        ),
        f"sha2({format_spans(direct_spans_sql)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at Jaccard >= 0.9 on three-word shingles."""
    return jaccard_groups(
        read_corpus_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_LIST``, falling back to rules mined from URLs labelled by it and seed words."""
    urls = apply_listed_rules(read_corpus_table(spark, data_dir, "pages"), URL_LIST)
    return classify_urls(urls, mine_rules(build_seed_labels(urls)))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a scratch token store, then read back each one's offset, token count and checksum."""
    path = create_scratch_folder(spark, "token-store")
    encoder = TextEncoder(spark, get_tokenizer_path(TOKENIZER_FILE), STORE_END_ID)
    write_token_store(read_corpus_table(spark, data_dir, "documents"), path, encoder)
    return read_token_store(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens and return each piece's sequence and offset."""
    encoder = TextEncoder(spark, get_tokenizer_path(TOKENIZER_FILE), PACKING_END_ID)
    pieces = split_into_pieces(read_corpus_table(spark, data_dir, "documents"), encoder)
    return pack_pieces(pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    prediction_sql = f"int(score >= {threshold}D) AS predicted"
    return scores.selectExpr(
        "doc_id", f"{CLASSIFIER_FOLD} AS held_out", "score", prediction_sql
    )
