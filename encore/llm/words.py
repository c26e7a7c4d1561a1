"""Words of many texts at once, as NumPy arrays over an Arrow column's own bytes.

The texts of a batch stay one block of UTF-8.  Word bounds come from a table of
separator bytes, and any stretch of bytes (or of words) is hashed in constant
time from running sums of a polynomial, so no Python code runs per word.

All separators used here are ASCII, which never occur inside a multi-byte
character, so splitting bytes splits code points as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; arrays over them take some 30 times as much.
SLICE_BYTES = 2 << 20


def _separators(codes: list[int]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[codes] = True
    return table


#: Blank characters: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = _separators([0x20, *range(0x09, 0x0E)])
#: Every ASCII character but digits and letters.
NOT_ALPHANUMERIC = _separators([c for c in range(128) if not chr(c).isalnum()])

#: Maps A-Z to a-z and leaves all other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """base ** 0, 1, 2 ... modulo 2 ** 64, at least ``size`` of them."""
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        _powers[int(base)] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def stretch_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of codes[start:end] for each pair; equal stretches hash alike wherever they lie."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_table(_BASE, len(codes))[: len(codes)], out=sums[1:])
    # The length tells apart stretches that differ by a code of zero.
    moved = (sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(codes) + 1)[starts]
    return mix(moved + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a slice of texts; ``doc`` counts texts from 0 within the slice."""

    data: np.ndarray  # the bytes of all texts
    offsets: np.ndarray  # where each text begins; one more entry than texts
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    first: np.ndarray  # number of words before each text; one more entry than texts

    def hashes(self) -> np.ndarray:
        return stretch_hashes(_BYTE_CODES[self.data], self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column as one array of bytes and the offsets of its texts; null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, separators: np.ndarray = BLANKS, lower: bool = False) -> Words:
    """The words of each text: longest runs of bytes that are no separators."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    # A text that begins or ends with a word cuts it from its neighbour's.
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    stops[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, offsets)
    return Words(data, offsets, starts, ends, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text; a longer text comes alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, at = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), 0
        while at < len(lengths):
            to = max(at + 1, int(np.searchsorted(total, total[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``length`` of them, joined."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
