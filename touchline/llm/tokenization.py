"""Encode texts as token ids inside a Spark task, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from touchline.llm import ragged
from touchline.llm.words import split_words

# Binary layout of serialised token ids.
ID_TYPE = np.dtype("<u4")

_CACHED_WORDS = 300_000
_WORD_BATCH_SIZE = 2000

_NFC = {"type": "NFC"}
_LOWER_CASE = {"type": "Lowercase"}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_SPLIT_BY_CLASS = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}

# Tokenizer steps that never cross a whitespace boundary: normalisers, and pre-tokenizers that discard whitespace.
_WORDWISE_NORMALISERS = (_NFC, {"type": "NFD"}, _COLLAPSE_WHITESPACE, _LOWER_CASE)
_WORDWISE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    _SPLIT_BY_CLASS,
)

# For Latin letters followed by punctuation, these steps only lower-case the letters and split off the punctuation.
# Each part of such a word can therefore be looked up separately, and the letters passed directly to the tokenizer's model.
_FAST_PATH_STEPS = [
    _NFC,
    _COLLAPSE_WHITESPACE,
    _LOWER_CASE,
    _SPLIT_BY_CLASS,
    _BYTE_LEVEL,
]
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = '.,;:!?#$%&*)"'
_FAST_PATH_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_BYTE_TO_UNICODE = {
    byte: 0x100 + n for n, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes each text to the same ids as ``tokenizers``, without special tokens, and appends ``end_id``.

    The tokenizer file is read on the driver and broadcast, so executors do not need a local copy.
    If the tokenizer encodes words independently, each worker caches the encoding of each word, which
    gives the same ids many times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._wordwise, self._plain = _detect_fast_paths(json.loads(definition))
        # Workers reuse a broadcast value across tasks, so the tokenizer and word cache stored in it are reused too.
        self._state: Broadcast = spark.sparkContext.broadcast(
            {"definition": definition}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count per text. Nulls are treated as empty."""
        if self._wordwise:
            words = split_words(texts)
            encodings = (
                self._by_parts(words.vocabulary)
                if self._plain
                else self._remembered(words.vocabulary)
            )
            ids, lengths = ragged.expand_codes(words.codes, words.lengths, *encodings)
        else:
            ids, lengths = self._encoded(texts.fill_null(""))
        return np.insert(ids, np.cumsum(lengths), self._end_id), lengths + 1

    def _tokenizer(self) -> Tokenizer:
        state = self._state.value
        if "tokenizer" not in state:
            # Default to single-threaded tokenisation, since Spark allocates one core per task.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["tokenizer"] = Tokenizer.from_str(state["definition"])
            state["tokenizer"].no_truncation()
            state["tokenizer"].no_padding()
        return state["tokenizer"]

    def _encoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_encodings(
            encoding.ids
            for batch in batched(texts.to_pylist(), _WORD_BATCH_SIZE)
            for encoding in self._tokenizer().encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        )

    def _modelled(self, letters: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode runs of lower-case Latin letters directly with the tokenizer's model."""
        byte_text = (
            " ".join(letters.to_numpy(zero_copy_only=False))
            .encode()
            .decode("latin-1")
            .translate(_BYTE_TO_UNICODE)
        )
        runs = byte_text.split(" ".translate(_BYTE_TO_UNICODE)) if byte_text else []
        return _flatten_encodings(
            [token.id for token in tokens]
            for tokens in map(self._tokenizer().model.tokenize, runs)
        )

    def _by_parts(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``words``. Fast-path words that differ only in case or trailing punctuation share a cache entry."""
        is_fast_path = pc.match_substring_regex(words, _FAST_PATH_WORD_PATTERN)
        base_words = pc.if_else(
            is_fast_path, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        punctuation = pc.if_else(is_fast_path, pc.utf8_ltrim(words, _LETTERS), "")
        parts = pa.concat_arrays([base_words, punctuation]).dictionary_encode()
        codes = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        return ragged.expand_codes(
            codes, np.full(len(words), 2), *self._remembered(parts.dictionary)
        )

    def _remembered(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct ``words`` using the cache. Lookups are vectorised; only misses are processed in Python."""
        cached_words, ids, lengths = self._state.value.get(
            "cache", (words[:0], *_flatten_encodings([]))
        )
        cache_idx = np.full(len(words), -1)
        word_idx = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)

        misses = np.flatnonzero(cache_idx < 0)
        is_fast_path = (
            pc.match_substring_regex(
                words.take(misses), _FAST_PATH_WORD_PATTERN
            ).to_numpy(zero_copy_only=False)
            & self._plain
        )
        for indices, encode in (
            (misses[is_fast_path], self._modelled),
            (misses[~is_fast_path], self._encoded),
        ):
            cache_idx[indices] = len(cached_words) + np.arange(len(indices))
            cached_words = pa.concat_arrays([cached_words, words.take(indices)])
            ids, lengths = map(
                np.concatenate, zip((ids, lengths), encode(words.take(indices)))
            )

        # Frequent words tend to appear early, so evict the newest entries when the cache is full.
        cached_lengths = lengths[:_CACHED_WORDS]
        self._state.value["cache"] = (
            cached_words[:_CACHED_WORDS],
            ids[: cached_lengths.sum()],
            cached_lengths,
        )
        return (
            ragged.gather_ranges(
                ids, ragged.start_offsets(lengths)[cache_idx], lengths[cache_idx]
            ),
            lengths[cache_idx],
        )


def _flatten_encodings(encodings: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = [], []
    for encoding in encodings:
        ids += encoding
        lengths.append(len(encoding))
    return np.array(ids, ID_TYPE), np.array(lengths, np.int64)


def _detect_fast_paths(definition: dict) -> tuple[bool, bool]:
    """Return whether a tokenizer encodes words independently, and whether it supports the Latin-letter fast path."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition.get(component)
        return step.get(sequence_key, [step]) if step else []

    normalisers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    added_tokens = [token["content"] for token in definition.get("added_tokens", [])]
    is_wordwise = (
        all(step in _WORDWISE_NORMALISERS for step in normalisers)
        and any(step in _WORDWISE_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(step["type"] in ("ByteLevel", "Digits") for step in pre_tokenizers[1:])
        and all(token.split() == [token] for token in added_tokens)
    )
    return is_wordwise, normalisers + pre_tokenizers == _FAST_PATH_STEPS and all(
        "<" in token for token in added_tokens
    )


def ids_to_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Serialise each list of token ids as a binary value of little-endian unsigned 32-bit integers."""
    offsets = pa.array(
        np.append(ragged.start_offsets(lengths), len(ids)) * ID_TYPE.itemsize,
        pa.int32(),
    )
    data = pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], data]
    )
