"""Token ids of many texts, encoding each distinct piece of text once.

A tokenizer of the BPE kind splits a text before it merges characters, and never
joins a word with the blank that follows it.  So a text may be cut in front of
any run of blanks without changing its ids, and most pieces recur.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa

from encore.llm.words import _BYTE_CODES, BLANKS, ragged, stretch_hashes, text_bytes

#: Pieces remembered by a Python worker before it starts afresh.
REMEMBERED = 3_000_000

#: Last two bytes of blank characters outside ASCII; no cut is made after them.
_WIDE_BLANKS = np.array(
    sorted({int.from_bytes(chr(c).encode()[-2:], "big") for c in [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]})
)


class PieceEncoder:
    """Encodes columns of texts with the tokenizer in a JSON file."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        if len(self.known) + len(hashes) > REMEMBERED:
            self._forget()
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum()))
        where = np.searchsorted(self.known, hashes)
        self.at = np.insert(self.at, where, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, where, size)
        self.known = np.insert(self.known, where, hashes)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, joined, and where each text's ids begin; null counts as empty."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        blank = BLANKS[data]
        cut = np.zeros(len(data), bool)
        cut[1:] = blank[1:] & ~blank[:-1] & (data[:-1] > 0x1F)
        at = np.flatnonzero(cut)
        at = at[at > 1]
        wide = data[at - 1] > 0x7F
        pairs = data[at - 2].astype(np.int64) * 256 + data[at - 1]
        cut[at[wide & np.isin(pairs, _WIDE_BLANKS)]] = False
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        distinct, first, which = np.unique(stretch_hashes(_BYTE_CODES[data], starts, ends), return_index=True, return_inverse=True)
        if len(distinct) + len(self.known) > REMEMBERED:
            self._forget()
        where = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        new = first[self.known[where] != distinct] if len(self.known) else first
        if len(new):
            raw = data.tobytes()
            self._learn(
                distinct[self.known[where] != distinct] if len(self.known) else distinct,
                [raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)],
            )
        where = np.searchsorted(self.known, distinct)[which]
        size = self.size[where]
        before = np.concatenate([[0], np.cumsum(size)])
        return self.ids[ragged(self.at[where], size)], before[np.searchsorted(starts, offsets)]


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """This Python worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def with_end(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end`` after those of each text."""
    return np.insert(ids, bounds[1:], end).astype("<u4"), bounds + np.arange(len(bounds))
