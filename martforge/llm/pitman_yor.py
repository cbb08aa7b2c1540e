"""Hierarchical Pitman-Yor restaurants for words and their spelling.

Customers are word tokens, dishes are words. A word's first token opens a
table, later ones join a table or open another. Each table draws its word from
the parent, which spells it byte by byte: a restaurant for every context of four
bytes, whose tables are customers of the restaurant for the last three of them,
and so on up to a restaurant without context and the uniform choice of a byte.
Contexts with the same last bytes thus share their parents.
"""

from __future__ import annotations

import numpy as np

CONTEXT = 4
DISCOUNT, STRENGTH = 0.5, 1.0


def seat(customers: np.ndarray, chance: np.ndarray, discount: float, weight: np.ndarray, rng) -> np.ndarray:
    """Sample how many tables each dish's customers take, given all other dishes.

    ``chance`` is the dish's probability in the parent, ``weight`` the
    restaurant's strength of opening tables. Customers sit down one by one at
    first, then in groups of a tenth of those seated, so that millions of
    customers take a few hundred steps.
    """
    tables = np.minimum(customers, 1)
    seated = tables.copy()
    left = np.flatnonzero(customers > seated)
    while len(left):
        group = np.minimum(np.maximum(seated[left] // 10, 1), customers[left] - seated[left])
        opens = weight[left] * chance[left]
        joins = np.maximum(seated[left] - discount * tables[left], 1e-12)
        tables[left] += rng.binomial(group, opens / (opens + joins))
        seated[left] += group
        left = left[customers[left] > seated[left]]
    return tables


def shorter(codes: np.ndarray, context: int) -> np.ndarray:
    """The codes with that many context bytes only."""
    return codes & ((1 << 8 * (context + 1)) - 1)


def _lookup(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


class Spelling:
    """Probability of the next byte after up to ``CONTEXT`` bytes.

    A code holds the context bytes and, lowest, the next byte. Per context size
    there are the codes seen with their probability, and the contexts seen with
    the share that they leave to the parent.
    """

    def __init__(self, customers: dict[int, tuple[np.ndarray, np.ndarray]], rng, before: Spelling | None = None):
        """Seat the spelled tables, given per context size as codes and their numbers.

        ``before`` is the state of the last sweep, whose parents weigh new tables.
        """
        seated = {}
        rising = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for size in range(CONTEXT, -1, -1):
            given = customers.get(size, rising)
            merged = [np.concatenate(pair) for pair in zip(given, rising, strict=True)] if size in customers else rising
            codes, where = np.unique(merged[0], return_inverse=True)
            counts = np.bincount(where, weights=merged[1], minlength=len(codes)).astype(np.int64)
            contexts, owner = np.unique(codes >> 8, return_inverse=True)
            dishes = np.bincount(owner, minlength=len(contexts))
            parent = before.chance(shorter(codes, size - 1), size - 1) if before and size else np.full(len(codes), 1 / 256)
            tables = seat(counts, parent, DISCOUNT, STRENGTH + DISCOUNT * dishes[owner], rng)
            seated[size] = codes, counts, tables, contexts, owner
            rising = shorter(codes, size - 1), tables
        self.codes, self.chances, self.contexts, self.spares = {}, {}, {}, {}
        for size in range(CONTEXT + 1):
            codes, counts, tables, contexts, owner = seated[size]
            total = np.bincount(owner, weights=counts) + STRENGTH
            spare = (STRENGTH + DISCOUNT * np.bincount(owner, weights=tables)) / total
            parent = self.chance(shorter(codes, size - 1), size - 1) if size else np.full(len(codes), 1 / 256)
            self.codes[size], self.contexts[size], self.spares[size] = codes, contexts, spare
            self.chances[size] = (counts - DISCOUNT * tables) / total[owner] + spare[owner] * parent

    def chance(self, codes: np.ndarray, size: int = CONTEXT) -> np.ndarray:
        """Probability of each code's last byte after its context of ``size`` bytes."""
        if size < 0:
            return np.full(len(codes), 1 / 256)
        if not len(self.codes[size]):
            return self.chance(shorter(codes, size - 1), size - 1)
        at, known = _lookup(self.codes[size], codes)
        found = self.chances[size][at]
        new = np.flatnonzero(~known)
        if len(new):
            at, known = _lookup(self.contexts[size], codes[new] >> 8)
            share = np.where(known, self.spares[size][at], 1.0)
            found[new] = share * self.chance(shorter(codes[new], size - 1), size - 1)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        """Probability of spelling each word and ending it."""
        codes, sizes = spelled(words)
        distinct, where = np.unique(codes, return_inverse=True)
        logs = np.log(self.chance(distinct))[where]
        return np.exp(np.add.reduceat(logs, np.cumsum(sizes) - sizes))


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The codes of every byte of the words and of their ends, and the words' sizes with the end.

    White space never occurs within a word: a space ends one, and the places
    before its first byte count as spaces.
    """
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    text = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8).astype(np.int64)
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    codes = text.copy()
    for back in range(1, CONTEXT + 1):
        codes |= np.where(place >= back, np.roll(text, back), 0x20) << 8 * back
    return codes, sizes
