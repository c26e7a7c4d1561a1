"""A compressed full-text index over words: Burrows-Wheeler transform and wavelet tree.

The tree is kept as one bit vector per level (a wavelet matrix), packed 64 to a word
with running counts, so that counting a symbol before a position takes one look per
level.  All searches of a step run at once as NumPy arrays.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits with constant-time counts of ones before any position."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(packed) // 8 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.zeros(len(self.words), np.int32)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


class WaveletTree:
    """Counts of each symbol before any position of a sequence."""

    def __init__(self, symbols: np.ndarray, size: int) -> None:
        self.levels: list[tuple[int, BitVector, int]] = []
        for shift in reversed(range(max(1, int(size - 1).bit_length()))):
            bits = (symbols >> shift) & 1 == 1
            self.levels.append((shift, BitVector(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.start = self._down(np.arange(size), np.zeros(size, np.int64))

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((symbols >> shift) & 1 == 1, zeros + ones, at - ones)
        return at

    def count(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._down(symbols, at) - self.start[symbols]


class PassageIndex:
    """Finds passages of up to ``depth`` words in a text of integer symbols, the last of which no search contains.

    Suffixes are sorted by their first ``depth`` symbols, which is all that searches
    of that length need.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        _, rank = np.unique(text, return_inverse=True)
        self.text, size = rank, int(rank.max()) + 1
        known = 1
        while known < depth:
            step = min(known, depth - known)
            later = np.zeros(len(rank), np.int64)
            later[:-step] = rank[step:] + 1
            _, rank = np.unique(rank * (len(rank) + 1) + later, return_inverse=True)
            known += step
        self.suffixes = np.argsort(rank, kind="stable")
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.text, minlength=size))])
        self.tree = WaveletTree(self.text[self.suffixes - 1], size)

    def earliest(self, starts: np.ndarray, length: int) -> np.ndarray:
        """For each passage text[start:start + length]: the first place where it occurs.

        Backward search narrows the range of suffixes word by word; a range of one
        suffix is the passage itself and needs no further steps.
        """
        found, active = starts.copy(), np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.text))
        for k in reversed(range(length)):
            symbols = self.text[starts[active] + k]
            low = self.first[symbols] + self.tree.count(symbols, low)
            high = self.first[symbols] + self.tree.count(symbols, high)
            many = high - low > 1
            active, low, high = active[many], low[many], high[many]
        if len(active):
            # Ranges of equal passages coincide and others don't overlap.
            ranges, which = np.unique(low, return_inverse=True)
            ends = np.zeros(len(ranges), np.int64)
            ends[which] = high
            bounds = np.column_stack([ranges, ends]).ravel()
            least = np.minimum.reduceat(np.append(self.suffixes, len(self.text)), bounds)[::2]
            found[active] = least[which]
        return found
