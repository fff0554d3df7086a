"""Hashed words of whole columns of texts, found with array operations.

The texts of an Arrow column lie one after another in one buffer of UTF-8
bytes. Words are runs of bytes of one class, so all words of a batch are found
and hashed together, without a Python object for each word. The bytes are
worked through in blocks cut between words: memory follows the block and the
number of words, not the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
BATCH_BYTES = 4 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_class(*spans: tuple[int, int]) -> np.ndarray:
    """Flags for the byte values inside the given inclusive spans."""
    flags = np.zeros(256, dtype=bool)
    for low, high in spans:
        flags[low : high + 1] = True
    return flags


#: Everything but the space and the control characters tab to carriage return.
UNSPACED = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Digits, letters and everything beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Byte codes that do not tell A-Z from a-z.
CASELESS_CODES = _BYTE_CODES.copy()
CASELESS_CODES[0x41:0x5B] = _BYTE_CODES[0x61:0x7B]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    out = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) & (2**64 - 1))
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for the usual block length."""
    if length not in _POWERS:
        _POWERS.clear()
        steps = np.full((2, length), [[_BASE], [_BASE_INVERSE]], dtype=np.uint64)
        steps[:, 0] = 1
        _POWERS[length] = tuple(np.multiply.accumulate(steps, axis=1))
    return _POWERS[length]


@dataclass
class Words:
    """The words of several texts: ``hashes``, byte ``starts`` and ``ends`` in
    ``data``; the words of text i are those from ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; a null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hashed_words(
    texts: pa.Array, word_bytes: np.ndarray = UNSPACED, codes: np.ndarray = CASELESS_CODES
) -> Words:
    """Find and hash the words of every text: longest runs of ``word_bytes``."""
    data, offsets = text_bytes(texts)
    starts, ends, hashes = [], [], []
    low, size = 0, len(data)
    while low < size:
        high = _cut(data, offsets, low, min(low + BLOCK_BYTES, size), word_bytes)
        block = data[low:high]
        inside = np.zeros(len(block) + 2, dtype=bool)
        inside[1:-1] = word_bytes[block]
        begins = inside[1:] & ~inside[:-1]
        stops = inside[:-1] & ~inside[1:]
        edges = offsets[np.searchsorted(offsets, low, "right") : np.searchsorted(offsets, high, "left")] - low
        begins[edges] = inside[1:][edges]
        stops[edges] = inside[:-1][edges]
        begin, stop = np.flatnonzero(begins), np.flatnonzero(stops)
        power, inverse = _powers(max(2 * BLOCK_BYTES, 1 << int(len(block)).bit_length()))
        total = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(codes[block] * power[: len(block)], out=total[1:])
        hashes.append(mix((total[stop] - total[begin]) * inverse[begin]))
        starts.append(begin + low)
        ends.append(stop + low)
        low = high
    empty = np.zeros(0, np.int64)
    starts = np.concatenate([empty, *starts])
    first = np.searchsorted(starts, offsets, "left")
    return Words(data, offsets, np.concatenate([np.zeros(0, np.uint64), *hashes]), starts, np.concatenate([empty, *ends]), first)


def _cut(data: np.ndarray, offsets: np.ndarray, low: int, high: int, word_bytes: np.ndarray) -> int:
    """The first place from ``high`` on that lies between two words."""
    size = len(data)
    limit = offsets[min(np.searchsorted(offsets, high, "left"), len(offsets) - 1)] if high < size else size
    step = 1 << 12
    while high < limit:
        gaps = np.flatnonzero(~word_bytes[data[high : min(high + step, limit)]])
        if len(gaps):
            return int(high + gaps[0])
        high, step = min(high + step, limit), step * 2
    return int(high)


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` neighbouring words."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:count].copy()
    for shift in range(1, width):
        out *= _BASE
        out += hashes[shift : shift + count]
    return mix(out, width)


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold a few megabytes; a
    text longer than that comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column).cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        row = 0
        while row < len(texts):
            after = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BATCH_BYTES, "right")) - 1)
            yield batch.slice(row, after - row)
            row = after
