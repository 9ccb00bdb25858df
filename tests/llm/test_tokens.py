"""Tests for tokenisation, the rANS codec, the token store and packing against reference implementations."""

import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCS,
    create_corpus_df,
    data_dir,
    sort_rows,
    prose,
    generate_table_rows,
)
from tests.support import create_df, records, collect_sorted
from touchline.errors import InputError
from touchline.llm import queries, tokenization
from touchline.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_best_fit,
)
from touchline.llm.rans import Codec, CorruptFrameError, normalize_frequencies
from touchline.llm.token_store import read_token_store, write_token_store
from touchline.llm.tokenization import TextEncoder, get_tokenizer_path


@cache
def tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_text(text, eos_id, name=queries.TOKENIZER_FILE):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def reference_best_fit(lengths, capacity):
    """Return the sorted sequence lengths produced by brute-force best-fit decreasing."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            i for i, used in enumerate(sequence_lengths) if used + length <= capacity
        ]
        if candidates:
            sequence_lengths[
                max(candidates, key=sequence_lengths.__getitem__)
            ] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def get_validated_sequence_lengths(placements):
    """Assert that (sequence, offset, length) rows have no gaps or overlaps and return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    return sorted(sequence_lengths.values())


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, get_tokenizer_path(queries.TOKENIZER_FILE), 2)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0'sSΣİe\u0301,.1<|>"),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    assert ids.tolist() == [
        token_id for text in texts for token_id in encode_text(text, 2)
    ]
    assert lengths.tolist() == [len(encode_text(text, 2)) for text in texts]


def test_word_cache_ignores_case_and_trailing_punctuation(spark, monkeypatch):
    monkeypatch.setattr(tokenization, "_CACHED_WORDS", 8)
    encoder = TextEncoder(spark, get_tokenizer_path(queries.TOKENIZER_FILE), 2)
    text = " ".join(
        word + suffix
        for word in "pase Pase PASE área Área gol Gol".split()
        for suffix in ("", ",", ".")
    )
    for _ in range(2):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(text, 2)
        assert sorted(encoder._state.value["cache"][0].to_pylist()) == [
            "",
            ",",
            ".",
            "gol",
            "pase",
            "área",
        ]


def test_latin_characters_match_reference_encoding_alone_and_in_context(encoder):
    texts = [
        f'{char} A{char}z ab{char} {char}.,;:!?#$%&*)" x.{char}'
        for char in map(chr, range(0x250))
    ]
    assert encoder.encode(pa.array(texts))[0].tolist() == [
        token_id for text in texts for token_id in encode_text(text, 2)
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoding_handles_full_cache_and_whitespace_preserving_tokenizer(
    spark, monkeypatch, name
):
    monkeypatch.setattr(tokenization, "_CACHED_WORDS", 8)
    encoder = TextEncoder(spark, get_tokenizer_path(name), 0)
    for _, text in EDGE_CASE_DOCS:
        assert encoder.encode(pa.array([text], pa.string()))[0].tolist() == encode_text(
            text, 0, name
        )


@pytest.mark.parametrize("count", [0, 1, 1023, 1024, 5001, 70_000])
def test_codec_decodes_ranges_from_checkpoints(count):
    ids = np.random.default_rng(count).zipf(1.3, count) % 100_000
    codec = Codec(normalize_frequencies(np.bincount(ids, minlength=1)))
    frame = codec.encode(ids, segment_rows=37)
    for start, stop in (
        (0, count),
        (count // 3, count // 2),
        (max(count - 1, 0), count + 5),
    ):
        assert np.array_equal(codec.decode(frame, start, stop), ids[start:stop])


def test_codec_compresses_near_entropy_and_round_trips_single_symbol():
    ids = np.random.default_rng(0).zipf(1.2, 400_000) % 50_000
    counts = np.bincount(ids)
    assert (
        len(Codec(normalize_frequencies(counts)).encode(ids))
        < 1.03 * -np.log2(counts[ids] / len(ids)).sum() / 8
    )
    single_symbol_codec = Codec(normalize_frequencies(np.array([0, 0, 9])))
    assert (
        single_symbol_codec.decode(single_symbol_codec.encode(np.full(300, 2))).tolist()
        == [2] * 300
    )


def test_codec_detects_corruption_and_mismatched_frequency_table():
    ids = np.arange(200) % 7
    codec = Codec(normalize_frequencies(np.bincount(ids)))
    frame = codec.encode(ids)
    # Deliberately corrupt the frame: flip one bit in each byte in turn, then try two truncations.
    flipped_frames = (
        frame[:i] + bytes([frame[i] ^ 1]) + frame[i + 1 :] for i in range(len(frame))
    )
    for corrupt_frame in (*flipped_frames, frame[:-3], b""):
        with pytest.raises(CorruptFrameError):
            codec.decode(corrupt_frame)
    with pytest.raises(CorruptFrameError):
        Codec(normalize_frequencies(np.arange(7))).decode(frame)


def test_store_round_trips_edge_cases_in_order_and_supports_range_reads(
    spark, encoder, tmp_path
):
    rows = EDGE_CASE_DOCS + [(i, prose(i, i)) for i in range(100)]
    write_token_store(
        create_corpus_df(spark, rows), str(tmp_path), encoder, block_bytes=3000
    )
    stored = collect_sorted(
        read_token_store(spark, str(tmp_path)), "start", "n_tokens", "doc_id", "ids"
    )
    assert sort_rows(row[2:] for row in stored) == sort_rows(
        (doc_id, as_bytes(encode_text(text, 2))) for doc_id, text in rows
    )
    assert [row[2] for row in stored] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert (
        len(
            get_validated_sequence_lengths(
                (0, start, n_tokens) for start, n_tokens, *_ in stored
            )
        )
        == 1
    )
    range_rows = collect_sorted(
        read_token_store(spark, str(tmp_path), 2000, 5000),
        "start",
        "n_tokens",
        "doc_id",
        "ids",
    )
    assert range_rows == [
        row for row in stored if row[0] < 5000 and row[0] + row[1] > 2000
    ]
    with pytest.raises(InputError):
        write_token_store(create_corpus_df(spark, rows), str(tmp_path), encoder)


def test_empty_input_produces_empty_store_and_no_sequences(spark, encoder, tmp_path):
    with pytest.raises(InputError):
        read_token_store(spark, str(tmp_path))
    write_token_store(create_corpus_df(spark, []), str(tmp_path), encoder)
    assert collect_sorted(read_token_store(spark, str(tmp_path))) == []
    assert (
        collect_sorted(
            pack_pieces(split_into_pieces(create_corpus_df(spark, []), encoder))
        )
        == []
    )


def test_store_query_matches_reference_tokenizer(spark):
    expected, start = [], 0
    for doc_id, text in sorted(generate_table_rows("documents", "doc_id", "text")):
        ids = encode_text(text, 2)
        expected.append((doc_id, start, len(ids), zlib.crc32(as_bytes(ids))))
        start += len(ids)
    assert collect_sorted(queries.stored_token_ids(spark, data_dir())) == expected


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda limit: st.tuples(
            st.just(limit), st.lists(st.integers(1, limit), max_size=80)
        )
    )
)
def test_packing_plan_matches_best_fit_decreasing(example):
    capacity, lengths = example
    placements = [
        (
            first_sequence + i // per_sequence,
            first_offset + i % per_sequence * length,
            length,
        )
        for length, _, num_pieces, first_sequence, per_sequence, first_offset in plan_best_fit(
            Counter(lengths * 3), capacity
        )
        for i in range(num_pieces)
    ]
    assert Counter(length for *_, length in placements) == Counter(lengths * 3)
    assert get_validated_sequence_lengths(placements) == reference_best_fit(
        lengths * 3, capacity
    )


def test_packing_plan_stays_small_for_billions_of_pieces():
    histogram = {length: 10**10 // (length + 50) for length in range(1, 4097)}
    plan = plan_best_fit(histogram, 4096)
    assert len(plan) < 30_000 and sum(entry.pieces for entry in plan) == sum(
        histogram.values()
    )


def test_packing_preserves_all_tokens_with_edge_cases_and_skewed_lengths(
    spark, encoder, as_if_large
):
    rows = EDGE_CASE_DOCS + [(i, "the same length") for i in range(60)]
    packed_df = pack_pieces(
        split_into_pieces(create_corpus_df(spark, rows), encoder, 256), 256
    )
    encoded = [(doc_id, encode_text(text, 2)) for doc_id, text in rows]
    expected = [
        (doc_id, start, as_bytes(ids[start : start + 256]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 256)
    ]
    pieces = collect_sorted(
        packed_df, "sequence_id", "offset", "length", "doc_id", "start", "ids"
    )
    assert sort_rows(row[3:] for row in pieces) == sort_rows(expected)
    assert get_validated_sequence_lengths(
        row[:3] for row in pieces
    ) == reference_best_fit([row[2] for row in pieces], 256)
    for sequence in records(assemble_sequences(packed_df)):
        seq_pieces = [row for row in pieces if row[0] == sequence["sequence_id"]]
        assert (sequence["ids"], sequence["doc_ids"]) == (
            b"".join(row[5] for row in seq_pieces),
            [row[3] for row in seq_pieces],
        )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_packing_rejects_invalid_piece_length(spark, length):
    with pytest.raises(InputError):
        pack_pieces(
            create_df(
                spark, [(1, 0, length)], "doc_id bigint, piece int, length bigint"
            ),
            8,
        )


def test_packing_query_matches_global_best_fit(spark):
    expected = []
    for doc_id, text in sorted(generate_table_rows("documents", "doc_id", "text")):
        ids = encode_text(text, 1)
        for piece, start in enumerate(range(0, len(ids), 4096)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(ids[start : start + 4096]),
                    zlib.crc32(as_bytes(ids[start : start + 4096])),
                )
            )
    rows = collect_sorted(queries.packed_pieces(spark, data_dir()))
    assert [row[:5] for row in rows] == expected
    assert get_validated_sequence_lengths(
        (row[5], row[6], row[3]) for row in rows
    ) == reference_best_fit([row[3] for row in rows], 4096)
