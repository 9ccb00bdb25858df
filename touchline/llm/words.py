"""Vectorised tokenisation and hashing of text batches within a task.

Arrow splits and dictionary-encodes the words, so Python only processes the distinct words in each batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from touchline.llm import ragged

# Bytes of text per batch. Together with the longest single text, this bounds a task's memory use.
BATCH_BYTES = 2 << 20
# Per-row overhead, so that batches of very short texts are also bounded.
_ROW_BYTES = 128


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``codes`` index into ``vocabulary``, and ``lengths`` holds each text's word count."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return the size of each text in bytes, including per-row overhead."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES


def batch_texts(texts: pa.Array) -> list[pa.Array]:
    """Split ``texts`` into one or more batches of bounded size, preserving order."""
    return [
        texts[chunk] for chunk in ragged.chunks(text_sizes(texts), BATCH_BYTES)
    ] or [texts]


def iter_row_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that each holds at most roughly ``max_bytes`` of ``text``, preserving row order."""
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in ragged.chunks(text_sizes(batch["text"]), max_bytes)
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenise ``texts`` on ASCII whitespace. Null texts produce no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    lengths = pc.list_value_length(tokens).to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces an empty token.
    is_word = codes != encoded.dictionary.index("").as_py()
    if not is_word.all():
        codes = codes[is_word]
        lengths = ragged.segment_sums(is_word, lengths)
    return TokenizedTexts(encoded.dictionary, codes, lengths)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def chain_hashes(prefix_hashes: np.ndarray, last_word_hashes: np.ndarray) -> np.ndarray:
    """Compute n-gram hashes by combining each prefix hash with the hash of the last word."""
    # The SplitMix64 finaliser, a bijection on 64-bit integers.
    mixed = (prefix_hashes ^ (prefix_hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    mixed += last_word_hashes
    return mixed
