"""Grouping spelling variants: words of a corpus that differ by one letter, under the commonest of them.

Near words are found by composing a minimised acceptor of the vocabulary with a transducer that
makes exactly one edit, and with the acceptor again: a pair that the composition accepts is a pair
of words one edit apart. The acceptor is dealt over tasks by its initial states. Every initial state
stands for a context, which is a word but for one short stretch, and accepts the stretches that
complete it; the edit lies inside one stretch, so each pair is accepted from exactly one of them.
Only words of one context ever meet in a task.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.text import saved

LETTERS = r"[A-Za-zÀ-ÿ]+"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
STRETCH, MOST_STRETCHES = 3, 8
WORDS_PER_BATCH = 100_000
WORDS_COUNTED = 500_000
STATES_KEPT = 200_000


class Acceptor:
    """An acyclic acceptor without equivalent states, with an initial state for every set of words."""

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple[bool, dict[str, int]]] = []

    def _number(self, accepts: bool, arcs: list[tuple[str, int]]) -> int:
        found = self.numbers.setdefault((accepts, tuple(arcs)), len(self.states))
        if found == len(self.states):
            self.states.append((accepts, dict(arcs)))
        return found

    def initial(self, words: list[str]) -> int:
        """The state that accepts exactly these distinct words, given in order."""
        path, last = [[False, []]], ""  # the states along the last word, which later words may still extend

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                state = self._number(*path.pop())
                path[-1][1].append((last[len(path) - 1], state))

        for word in words:
            shared = len(commonprefix((last, word)))
            close(shared)
            path += [[False, []] for _ in word[shared:]]
            path[-1][0] = True
            last = word
        close(0)
        return self._number(*path[0])

    def replacements(self, start: int) -> Iterator[tuple[str, str]]:
        """Each pair of words that this state accepts and that differ by one replaced letter, once."""
        left = [(start, start, False, "", "")]
        while left:
            p, q, edited, u, v = left.pop()
            (ends, arcs), (other_ends, other_arcs) = self.states[p], self.states[q]
            if edited and ends and other_ends:
                yield u, v
            for a, p_next in arcs.items():
                if a in other_arcs:
                    left.append((p_next, other_arcs[a], edited, u + a, v + a))
                if not edited:
                    left += [(p_next, q_next, True, u + a, v + b) for b, q_next in arcs.items() if a < b]

    def insertions(self, start: int, longer: int, at_end: bool) -> Iterator[tuple[str, str]]:
        """Pairs of a word that ``start`` accepts and one with an inserted letter that ``longer`` accepts.

        In a run of equal letters, the inserted one counts as the last. ``at_end`` allows it behind the word.
        """
        left = [(start, longer, False, "", "")]
        while left:
            p, q, edited, u, v = left.pop()
            (ends, arcs), (other_ends, other_arcs) = self.states[p], self.states[q]
            if edited and ends and other_ends:
                yield u, v
            left += [(arcs[a], other_arcs[a], edited, u + a, v + a) for a in arcs if a in other_arcs]
            if not edited:
                for b, q_next in other_arcs.items():
                    next_ends, next_arcs = self.states[q_next]
                    if at_end and ends and next_ends:
                        yield u, v + b
                    left += [(arcs[a], next_arcs[a], True, u + a, v + b + a) for a in arcs if a != b and a in next_arcs]


def stretches(length: int) -> list[tuple[int, int]]:
    """(start, end) of the stretches of a word: three letters or less each, but never more than eight of them."""
    parts = min(-(-length // STRETCH), MOST_STRETCHES)
    return list(pairwise(length * k // parts for k in range(parts + 1)))


def word_counts(documents: DataFrame, text: str, letters: str, least_letters: int, least_count: int) -> DataFrame:
    """(word, n) for words of enough letters that the texts hold often enough; only A-Z are lower-cased."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern, counts = re.compile(letters), Counter()

        def batch() -> pa.RecordBatch:
            found = Counter()
            for word, n in counts.items():
                if len(word) >= least_letters:
                    found[word.translate(LOWER)] += n
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for given in batches:
            for value in given.column(0):
                counts.update(pattern.findall(value.as_py() or ""))
                if len(counts) > WORDS_COUNTED:
                    yield batch()
                    counts.clear()
        yield batch()

    counted = documents.select(F.col(text).cast("string")).mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def context_rows(vocabulary: DataFrame, least_letters: int) -> DataFrame:
    """Every word under the hash of each context it completes.

    A context belongs to words of some length and those one letter longer.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, word in enumerate(batch.column(0).to_pylist()):
                for length in range(max(len(word) - 1, least_letters), len(word) + 1):
                    for number, (start, end) in enumerate(stretches(length)):
                        tail = len(word) - length + end
                        context = f"{length} {number} {word[:start]} {word[tail:]}"
                        rows.append((row, xxhash.xxh64_intdigest(context.encode()) - (1 << 63), length, start, tail))
            if rows:
                row, *columns = zip(*rows, strict=True)
                arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), *[pa.int32()] * 3), strict=True)]
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(arrays + taken.columns, ["h", "length", "start", "tail", "word", "n"])

    return vocabulary.select("word", "n").mapInArrow(run, "h bigint, length int, start int, tail int, word string, n bigint")


def shared_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of each context hash that has at least two, from batches sorted by it."""
    held, last = [], None
    for batch in batches:
        hashes = np.asarray(batch.column(0))
        bounds = [0, *(np.flatnonzero(np.diff(hashes)) + 1).tolist(), len(hashes)]
        for low, high in pairwise(bounds):
            if hashes[low] != last:
                if len(held) > 1:
                    yield held
                held, last = [], hashes[low]
            # A context that begins and ends inside the batch with one row has no pair.
            if high - low > 1 or low == 0 or high == len(hashes):
                held += zip(*(column.to_pylist() for column in batch.slice(low, high - low).columns[1:]), strict=True)
    if len(held) > 1:
        yield held


def near_words(vocabulary: DataFrame, least_letters: int = 2) -> DataFrame:
    """(word, near, near_n) for every two words of (word, n) one inserted, deleted or replaced letter apart, both ways."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acceptor, rows = Acceptor(), []

        def batch() -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)]
            return pa.RecordBatch.from_arrays(arrays, ["word", "near", "near_n"])

        for found in shared_contexts(batches):
            contexts: dict[tuple, tuple[dict, dict]] = {}
            for length, start, tail, word, n in found:
                key = length, start, word[:start], word[tail:]
                contexts.setdefault(key, ({}, {}))[len(word) - length][word[start:tail]] = word, n
            for (length, _, _, after), (words, longer) in contexts.items():
                if not words or len(words) + len(longer) < 2:
                    continue
                start = acceptor.initial(sorted(words))
                pairs = [(words[u], words[v]) for u, v in acceptor.replacements(start)]
                if longer:
                    inserted = acceptor.insertions(start, acceptor.initial(sorted(longer)), at_end=not after)
                    pairs += [(words[u], longer[v]) for u, v in inserted]
                for (a, a_n), (b, b_n) in pairs:
                    rows += [(a, b, b_n), (b, a, a_n)]
            if len(acceptor.states) > STATES_KEPT:
                acceptor = Acceptor()
            if len(rows) > WORDS_PER_BATCH:
                yield batch()
                rows.clear()
        if rows:
            yield batch()

    dealt = context_rows(vocabulary, least_letters).repartition("h").sortWithinPartitions("h")
    return dealt.mapInArrow(run, "word string, near string, near_n bigint")


def followed(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of (word, form); every round halves what is left of the chains."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.select("word", "root").join(further, "root", "left")
        roots = saved(moved.select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")


def spelling_variants(
    documents: DataFrame,
    text: str = "text",
    letters: str = LETTERS,
    least_letters: int = 6,
    least_count: int = 5,
    dominance: int = 5,
) -> DataFrame:
    """One row per word of the texts with its commoner form, if it has one.

    Words are runs of ``letters``, lower-cased in A-Z, of at least ``least_letters`` letters and
    ``least_count`` occurrences. ``n`` counts those and ``n_near`` the words one edit away. ``form``
    is the commonest of these, the first in code-point order among equals, if it is at least
    ``dominance`` times as common as the word, else NULL; ``root`` is reached by following forms to
    the last. NULL texts have no words, repeated rows count each, and an empty table gives no rows.
    """
    vocabulary = saved(word_counts(documents, text, letters, least_letters, least_count), "vocabulary")
    alone = vocabulary.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("bigint").alias("near_n"))
    near = near_words(vocabulary, least_letters).select("word", F.lit(None).cast("bigint").alias("n"), "near", "near_n")
    first = F.min(F.when(F.isnotnull("near"), F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))))
    counted = alone.union(near).groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), first.alias("first"))
    common = -F.col("first.n") >= dominance * F.col("n")
    described = saved(
        counted.select(
            "word", F.when(common, F.col("first.word")).alias("form"), "n", "n_near", F.when(common, -F.col("first.n")).alias("form_n")
        ),
        "spellings",
    )
    roots = followed(described.where("form IS NOT NULL"))
    return described.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
