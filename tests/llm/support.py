"""Small test corpora and helpers. All texts, names, addresses and numbers are synthetic."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

Doc = tuple[int | None, str | None]

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names used internally by the operators that may collide with input columns.
CONFLICTING_COLUMNS = (
    "score held_out predicted row id_key text_key role block node spans term words votes n_words kept "
    "component_id n_shingles piece start length offset sequence_id ids part item digest host path rule verdict"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ne ti lo mu ra se ko di fa an el".split()
_FUNCTION_WORDS = "the of and to in that with for".split()


def prose(seed: int, n_words: int) -> str:
    """Generate sentences that mix synthetic words with real function words."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + "." * (rng.random() < 0.08))
    return " ".join(words)


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways, selected by the seed."""
    words = prose(seed, n_words).split()
    corrupted_variants = (
        [f"{word.upper()}!!" for word in words],
        [f"{word}###" for word in words],
        [words[i // 20] for i in range(n_words)],
    )
    return " ".join(corrupted_variants[seed % 3])


EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "Two  words\n"),
    (
        9007,
        "É\u00a0é 😀 İstanbul ΟΔΟΣ e\u0301 \u0301x 日本語\u2028x\x00y\x1cz it's <|endoftext|>",
    ),
    (9008, prose(1, 60)),
    (9008, prose(1, 60)),
    (9009, prose(2, 30)),
    (9009, prose(3, 30)),
    (None, prose(4, 30)),
    (None, None),
    (-1, prose(4, 30)),
    (9010, prose(5, 12_000)),
    (9011, "x" * 30_000),
]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[Doc], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    return (
        create_df(spark, rows, schema)
        .repartition(3)
        .select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
    )


def split_words(text: str | None, *, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def data_dir(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def generate_table_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching the order of ``collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
