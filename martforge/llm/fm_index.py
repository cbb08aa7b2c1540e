"""A compressed full-text index over integer symbols, searched backwards."""

from __future__ import annotations

import numpy as np

MOST_KEPT = 8  # symbols whose intervals an index keeps


class BitVector:
    """Bits packed into 64-bit words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, dtype="<u8")
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.zeros(len(self.words), dtype=np.int64)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def ones(self, ends: np.ndarray) -> np.ndarray:
        """Number of ones before each position."""
        word = ends >> 6
        mask = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletTree:
    """Counts of a symbol before a position, with one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        top = int(symbols.max()) if len(symbols) else 0
        self.levels = []
        for bit in range(max(1, top.bit_length()) - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitVector(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.start = self._descend(np.arange(top + 1), np.zeros(top + 1, dtype=np.int64))

    def _descend(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        for bit, vector, zeros in self.levels:
            ones = vector.ones(ends)
            ends = np.where(symbols >> bit & 1, zeros + ones, ends - ones)
        return ends

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        return self._descend(symbols, ends) - self.start[symbols]


def _ranked(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dense ranks of the pairs."""
    return np.unique(first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64), return_inverse=True)[1]


class FMIndex:
    """Index of a text for searching its own windows of up to ``depth`` symbols.

    Suffixes are sorted by their first ``depth`` symbols only, which is as good
    as full order for windows no longer than that. Sorting ranks the first few
    symbols of every suffix on the way; their intervals are kept, so a backward
    search starts from a window's last symbols at once instead of one by one.
    """

    def __init__(self, text: np.ndarray, depth: int):
        size = len(text)
        self.text = text

        def shifted(ranks: np.ndarray, by: int) -> np.ndarray:
            """Ranks from ``by`` places later; 0 stands for the end of the text."""
            return np.concatenate([ranks[by:] + 1, np.zeros(min(by, size), dtype=np.int64)])

        ranks, known = text.astype(np.int64), 1
        self.kept, kept_ranks = known, ranks
        while known < depth:
            if known <= MOST_KEPT:
                self.kept, kept_ranks = known, ranks
            step = min(known, depth - known)  # prefixes may overlap
            ranks, known = _ranked(ranks, shifted(ranks, step)), known + step
        self.end = np.concatenate([[0], np.cumsum(np.bincount(kept_ranks))])
        self.kept_ranks = kept_ranks
        order = np.argsort(ranks, kind="stable")
        self.tree = WaveletTree(text[order - 1])  # the symbol before each suffix
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])

    def intervals(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(low, high) of the suffixes that begin with the ``length`` symbols at each start.

        Reads each window from its last symbols to its first. A window whose end
        is found once only can't repeat, whatever comes before it, so its search
        stops there.
        """
        last = self.kept_ranks[starts + length - self.kept]
        low, high = self.end[last], self.end[last + 1]
        active = np.flatnonzero(high - low > 1)
        for place in range(length - self.kept - 1, -1, -1):
            symbols = self.text[starts[active] + place]
            low[active] = self.first[symbols] + self.tree.rank(symbols, low[active])
            high[active] = self.first[symbols] + self.tree.rank(symbols, high[active])
            active = active[high[active] - low[active] > 1]
        return low, high
