"""Removing passages that already stand earlier in the corpus.

A passage is a window of ``window`` words. Each window has an anchor: the
smallest hash among its short word runs. Equal windows have equal anchors, so
windows can be sharded by anchor, and a window whose anchor occurs once in the
corpus can't repeat. Neighbouring windows mostly share their anchor and travel
together as one stretch of text.

Each shard builds a compressed FM-index of its stretches and streams them
against it: backward search gives the interval of equal windows, and the
earliest of these is the one that stays. Equal stretches are merged before, so
a passage that a third of all documents share is indexed once. Around a common
passage each document has its own words, so its stretches all differ. Anchors
with more words than an index takes are therefore split into single windows,
which are merged and sharded by their content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.fm_index import FMIndex
from martforge.llm.text import saved

RUN = 8  # words hashed together for an anchor
WORDS_PER_INDEX = 1_000_000
MAX_REMEMBERED = 300_000
LONG_WORD = 256  # bytes; longer words are hashed one by one
MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], dtype=np.uint64)  # odd, so equal-length words of 8 bytes never collide
LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word, taken eight bytes at a time for all words together."""
    data = np.frombuffer(text + bytes(8), dtype=np.uint8)
    blank = np.ones(len(text) + 2, dtype=bool)
    blank[1:-1] = ((data[:-8] - np.uint8(9)) < 5) | (data[:-8] == 32)
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    at, left = edges[::2], edges[1::2] - edges[::2]
    eights = np.ndarray(len(text) + 1, dtype="<u8", buffer=data, strides=(1,))
    values = left.astype(np.uint64) * MIX[0]
    long = left > LONG_WORD
    for k in np.flatnonzero(long):
        values[k] = xxhash.xxh64_intdigest(text[at[k] : at[k] + left[k]])
    rest = np.flatnonzero(~long)
    at, left = at[rest], left[rest]
    while len(rest):
        part = eights[at] & LOW_BYTES[np.minimum(left, 8)]
        mixed = (values[rest] ^ part) * MIX[0]
        values[rest] = (mixed ^ mixed >> np.uint64(32)) * MIX[1]
        more = left > 8
        rest, at, left = rest[more], at[more] + 8, left[more] - 8
    return values ^ values >> np.uint64(29)


def anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows with one anchor: anchor, first window, number of windows, runs in the text equal to it."""
    none = np.zeros(0, dtype=np.int64)
    if len(hashes) < window:
        return none, none, none, none
    runs = np.zeros(len(hashes) - RUN + 1, dtype=np.uint64)
    for k in range(RUN):
        runs = runs * MIX[0] + hashes[k : k + len(runs)]
    runs ^= runs >> np.uint64(31)
    runs *= MIX[1]
    least, width, wanted = runs, 1, window - RUN + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    value = least[first]
    ordered = np.sort(runs)
    equal = np.searchsorted(ordered, value, "right") - np.searchsorted(ordered, value, "left")
    return value.view(np.int64), first, np.diff(np.append(first, len(least))), equal


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _batch(schema: str, columns: list) -> pa.RecordBatch:
    kinds = {
        "bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(),
        "array<bigint>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
    }
    fields = [field.split() for field in schema.split(", ")]
    arrays = [pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def _survey(documents: DataFrame, window: int) -> DataFrame:
    """Per document: word count, digest of the whole text, and its stretches."""
    schema = (
        "row bigint, key bigint, n_words bigint, digest string, anchors array<bigint>, "
        "firsts array<int>, sizes array<int>, equal array<int>"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, key, text in zip(*(batch.column(k).to_pylist() for k in (0, 1)), batch.column(2), strict=True):
                given = (text.as_py() or "").encode()
                words = given.split()
                rows.append((row, key, len(words), _digest(words), *anchors(word_hashes(given), window)))
            if rows:
                yield _batch(schema, list(zip(*rows, strict=True)))

    return documents.mapInArrow(run, schema)


def _stretches(documents: DataFrame, window: int) -> DataFrame:
    """The words of every listed stretch, as 32-bit hashes, with a hash of the whole.

    Stretches marked ``split`` come as single windows, with a shard for each content.

    Equal stretches met again in the same task come without their words, which
    the first of them has. What a task remembers is bounded; beyond that, words
    are sent again, which does no harm.
    """
    schema = "key bigint, row bigint, start int, anchor bigint, content bigint, check bigint, codes binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[tuple[int, int]] = set()
        for batch in batches:
            rows = []
            if len(sent) > MAX_REMEMBERED:
                sent.clear()
            for key, row, text, listed in zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True):
                hashes = word_hashes(text.encode())
                codes = (hashes >> np.uint64(32)).astype("<u4")
                for item in listed:
                    first, end = item["start"], item["start"] + item["size"]
                    for start in range(first, end) if item["split"] else [first]:
                        part = slice(start, (start + 1 if item["split"] else end) + window - 1)
                        content, check = (xxhash.xxh64_intdigest(hashes[part].tobytes(), s) - (1 << 63) for s in (0, 1))
                        known = (content, check) in sent
                        sent.add((content, check))
                        anchor = content if item["split"] else item["anchor"]
                        rows.append((key, row, start, anchor, content, check, None if known else codes[part].tobytes()))
            if rows:
                yield _batch(schema, list(zip(*rows, strict=True)))

    return documents.mapInArrow(run, schema)


def earliest_windows(
    codes: list[bytes], keys: list[int], rows: list[int], starts: list[int], window: int
) -> list[tuple[list, list]]:
    """For each stretch, the place (rows, starts) where each of its windows stands first, by key, then row."""
    sizes = np.array([len(code) // 4 for code in codes])
    ends = np.cumsum(sizes + 1)
    begins = ends - sizes - 1
    text = np.zeros(ends[-1], dtype=np.int64)  # 0 separates the stretches
    inside = np.ones(len(text), dtype=bool)
    inside[ends - 1] = False
    text[inside] = np.unique(np.frombuffer(b"".join(codes), "<u4"), return_inverse=True)[1] + 1

    counts = sizes - window + 1
    owner = np.repeat(np.arange(len(codes)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    key, row, start = np.array(keys)[owner], np.array(rows)[owner], np.array(starts)[owner] + offset
    low, high = FMIndex(text, window).intervals(begins[owner] + offset, window)

    # Windows with the same interval are equal; within one, the earliest place comes first.
    first = np.arange(len(owner))
    shared = np.flatnonzero(high - low > 1)
    shared = shared[np.lexsort((start[shared], row[shared], key[shared], low[shared]))]
    if len(shared):
        heads = np.flatnonzero(np.concatenate([[True], np.diff(low[shared]) != 0]))
        first[shared] = np.repeat(shared[heads], np.diff(np.append(heads, len(shared))))
    parts = np.cumsum(counts)[:-1]
    return list(zip(np.split(row[first], parts), np.split(start[first], parts), strict=True))


def _search(stretches: DataFrame, window: int) -> DataFrame:
    """Search every shard of distinct stretches (content, key, row, start, codes), sorted by anchor."""
    schema = "content bigint, check bigint, first_rows array<bigint>, first_starts array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None

        def searched() -> pa.RecordBatch:
            content, check, keys, rows, starts, codes = zip(*held, strict=True)
            found = earliest_windows(codes, keys, rows, starts, window)
            return _batch(schema, [content, check, *zip(*found, strict=True)])

        for batch in batches:
            for anchor, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                # An index may end wherever the anchor changes: equal windows share theirs.
                if size >= WORDS_PER_INDEX and anchor != last:
                    yield searched()
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row[-1]) // 4, anchor
        if held:
            yield searched()

    return stretches.select("anchor", "content", "check", "key", "row", "start", "codes").mapInArrow(run, schema)


def without_repeated_passages(
    documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20, with_text: bool = True
) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text``.

    A word goes if it lies in a window that also starts earlier: in a smaller
    key, or before in the same document. Words are separated by ASCII white
    space; the kept ones are joined by one space. NULL text has no words. Rows
    with equal keys are documents of their own, compared in the order in which
    they are read; NULL comes before all other keys.
    ``kept_text`` is NULL without ``with_text``.
    """
    given = saved(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(key).cast("bigint").alias("key"),
            F.col(text).cast("string").alias("text"),
        ),
        "numbered",
    )
    surveyed = saved(_survey(given, window), "surveyed")
    zipped = F.arrays_zip(
        F.col("anchors").alias("anchor"), F.col("firsts").alias("start"), F.col("sizes").alias("size"), F.col("equal")
    )
    runs = surveyed.select("row", F.inline(zipped))
    often = runs.groupBy("anchor").agg(F.sum("equal").alias("n"), F.sum(F.col("size") + window - 1).alias("words"))
    often = often.where("n > 1").select("anchor", (F.col("words") > WORDS_PER_INDEX).alias("split"))
    listed = runs.join(often, "anchor").groupBy("row").agg(
        F.collect_set(F.struct("start", "size", "anchor", "split")).alias("listed")
    )
    suspects = saved(given.join(listed, "row"), "suspects")

    ordered = F.coalesce("key", F.lit(-(1 << 63))).alias("key")
    places = saved(_stretches(suspects.select(ordered, "row", "text", "listed"), window), "stretches")
    distinct = places.groupBy("anchor", "content", "check").agg(
        F.min(F.struct("key", "row", "start")).alias("place"), F.max("codes").alias("codes")
    )
    shards = distinct.select("*", "place.*").repartition("anchor").sortWithinPartitions("anchor")
    found = saved(_search(shards, window), "first-places")

    own = F.transform("first_rows", lambda first, i: F.struct(first, F.get("first_starts", i)))
    repeats = F.filter(
        F.transform(own, lambda place, i: F.when(place != F.struct(F.col("row"), F.col("start") + i), F.col("start") + i)),
        lambda start: start.isNotNull(),
    )
    gone = places.drop("codes").join(found, ["content", "check"]).select("row", F.explode(repeats).alias("start"))
    gone = gone.groupBy("row").agg(F.collect_set("start").alias("starts"))

    schema = "row bigint, n_removed bigint, kept_digest string, kept_text string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, value, starts in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                words = value.encode().split()
                change = np.zeros(len(words) + window + 1, dtype=np.int64)
                np.add.at(change, np.array(starts), 1)
                np.add.at(change, np.array(starts) + window, -1)
                covered = np.cumsum(change)[: len(words)] > 0
                kept = [words[k] for k in np.flatnonzero(~covered)]
                rows.append((name, int(covered.sum()), _digest(kept), b" ".join(kept).decode() if with_text else None))
            if rows:
                yield _batch(schema, list(zip(*rows, strict=True)))

    shortened = suspects.select("row", "text").join(gone, "row").select("row", "text", "starts").mapInArrow(cut, schema)
    whole = surveyed.select("row", "key", "n_words", "digest")
    if with_text:
        whole = whole.join(given.select("row", "text"), "row")
    else:
        whole = whole.withColumn("text", F.lit(None).cast("string"))
    return whole.join(shortened, "row", "left").select(
        "key",
        "n_words",
        F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce("kept_digest", "digest").alias("kept_sha256"),
        F.coalesce("kept_text", "text").alias("kept_text"),
    )
