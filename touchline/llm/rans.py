"""Token store frame codec using a static range asymmetric numeral system (rANS; Duda, 2013; Giesen, 2014).

A frame's token ids are interleaved round-robin across lanes. Each lane has a 64-bit coder state, and all
lanes share one stream of 32-bit words, so each step encodes a full row of ids. Periodic checkpoints record
all lane states and the stream offset, so each segment can be decoded independently of earlier ones.

All numbers are little-endian::

    header       magic, CRC-32 of the frequency table, id count, lane count, rows per segment   (4 bytes each)
    checkpoints  per segment: word offset (4), CRC-32 of its ids (4), lane states (8 each)
    stream       32-bit words
    trailer      CRC-32 of everything above
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from touchline.llm.tokenization import ID_TYPE

PRECISION_BITS = 22
_STATE_LOWER_BOUND = 1 << 31
_MOST_LANES, _SEGMENT_ROWS = 2048, 512
_MAGIC = b"RAN1"
_HEADER_FORMAT = "<4sIIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_TRAILER_BYTES = 4


class CorruptFrameError(ValueError):
    """Raised when a frame is corrupt or was written with a different frequency table."""


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to frequencies that sum to 2 ** PRECISION_BITS, with a minimum of 1 for each observed id."""
    observed = counts > 0
    if not observed.any():
        return counts.astype(ID_TYPE)
    free_slots = (1 << PRECISION_BITS) - np.count_nonzero(observed)
    if free_slots < 0:
        raise ValueError(
            "There are more distinct ids than the coder's precision can tell apart."
        )
    frequencies = (counts / counts.sum() * free_slots).astype(np.int64) + observed
    frequencies[counts.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
    return frequencies.astype(ID_TYPE)


class Codec:
    """Encodes and decodes frames using a frequency table from ``normalize_frequencies``, indexed by token id."""

    def __init__(self, frequencies: np.ndarray):
        self._checksum = _crc(frequencies)
        self._widths = frequencies.astype(np.uint64)
        self._floors = np.cumsum(self._widths) - self._widths
        ids = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self._id_of_slot = np.repeat(ids, frequencies)

    def encode(self, ids: np.ndarray, segment_rows: int = _SEGMENT_ROWS) -> bytes:
        """Encode ``ids`` as one frame. They are encoded in reverse so that they decode in their original order."""
        if not self._widths[ids].all():
            raise ValueError("An id is missing from the frequency table.")
        n_lanes = min(max(1, len(ids) // (2 * _SEGMENT_ROWS) + 1), _MOST_LANES)
        segment_size = n_lanes * segment_rows
        checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(n_lanes))
        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
        stream = []
        n_words = 0
        for offset in reversed(range(0, len(ids), n_lanes)):
            row = ids[offset : offset + n_lanes].astype(np.intp)
            state = states[: len(row)]
            frequency = self._widths[row]
            renorm_lanes = np.flatnonzero(state >= frequency << (63 - PRECISION_BITS))
            stream.append(state[renorm_lanes].astype("<u4").tobytes())
            n_words += len(renorm_lanes)
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << PRECISION_BITS) + remainder + self._floors[row]
            if offset % segment_size == 0:
                checkpoints[offset // segment_size] = (
                    n_words,
                    _crc(ids[offset : offset + segment_size]),
                    states,
                )
        checkpoints["word"] = n_words - checkpoints["word"]
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, self._checksum, len(ids), n_lanes, segment_rows
        )
        frame = b"".join([header, checkpoints.tobytes(), *reversed(stream)])
        return frame + _crc_trailer(frame)

    def decode(
        self, frame: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the ids in ``[start, stop)``, decoding only the segments that contain them."""
        body = memoryview(frame)[:-_TRAILER_BYTES]
        if len(body) < _HEADER_BYTES or _crc_trailer(body) != frame[-_TRAILER_BYTES:]:
            raise CorruptFrameError("The frame does not match its checksum.")
        magic, table_checksum, n_ids, n_lanes, segment_rows = struct.unpack_from(
            _HEADER_FORMAT, body
        )
        if (magic, table_checksum) != (_MAGIC, self._checksum):
            raise CorruptFrameError(
                "The frame was not written with this frequency table."
            )
        segment_size = n_lanes * segment_rows
        stop = n_ids if stop is None else min(stop, n_ids)
        checkpoints = np.frombuffer(
            body, _checkpoint_dtype(n_lanes), -(-n_ids // segment_size), _HEADER_BYTES
        )
        stream = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)
        ids = np.empty(n_ids, ID_TYPE)
        for index in range(start // segment_size, -(-stop // segment_size)):
            self._decode_segment(
                checkpoints[index],
                stream,
                ids[index * segment_size : (index + 1) * segment_size],
            )
        return ids[start:stop]

    def _decode_segment(
        self, checkpoint: np.void, stream: np.ndarray, ids: np.ndarray
    ) -> None:
        word_offset = int(checkpoint["word"])
        states = checkpoint["states"].copy()
        for offset in range(0, len(ids), len(states)):
            state = states[: len(ids) - offset]
            slot = state & ((1 << PRECISION_BITS) - 1)
            row = ids[offset : offset + len(state)] = self._id_of_slot[
                slot.view(np.int64)
            ].astype(np.intp)
            state[:] = (
                self._widths[row] * (state >> PRECISION_BITS) + slot - self._floors[row]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | stream[word_offset : word_offset + len(renorm_lanes)]
            )
            word_offset += len(renorm_lanes)
        if _crc(ids) != checkpoint["crc"]:
            raise CorruptFrameError("The decoded ids do not match their checksum.")


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype([("word", "<u4"), ("crc", "<u4"), ("states", "<u8", (n_lanes,))])


def _crc_trailer(body: bytes | memoryview) -> bytes:
    return zlib.crc32(body).to_bytes(_TRAILER_BYTES, "little")


def _crc(values: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(values, ID_TYPE))
