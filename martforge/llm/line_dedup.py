"""Lines that repeat across documents, exactly or up to a few edits.

How many edits two lines may differ by grows with the shorter one's length. Two
lines within ``edits`` edits keep at least one of ``edits + 1`` segments
unchanged, shifted by a few places at most. So every line is filed under its own
segments, looks up the substrings that could be another line's segment, and the
pairs found are verified by edit distance.

Lines are compared as UTF-8 bytes. Equal lines are merged before the search, so
a line that stands in a third of all documents counts once. A 64-bit parity of
byte values travels with each line: one edit changes two of its bits at most,
which discards nearly all false pairs before their texts are fetched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.components import connected_components
from martforge.llm.text import free_names, saved

MAX_BROADCAST_LINES = 200_000
BYTES_PER_EDIT, MOST_EDITS = 32, 4


def allowed_edits(length: int) -> int:
    """Edits by which a line may differ from another one that is as long or longer."""
    return min(max(length // BYTES_PER_EDIT, 1), MOST_EDITS)


def size_class(length: int) -> int:
    """The length rounded down by up to an eighth; lines of one class have segments of the same size."""
    return length & -(1 << max(3, length.bit_length() - 3))


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """(start, end) of ``edits + 1`` segments: the first half counted from the line's start, the others from its end."""
    width = size_class(length) // (edits + 1)
    starts = [k * width if 2 * k <= edits else length - (edits + 1 - k) * width for k in range(edits + 1)]
    return [(start, start + width) for start in starts]


def lookups(length: int, least_bytes: int, allowed: Callable[[int], int]) -> list[tuple[int, int, int, int]]:
    """(size class, segment, start, end) of the substrings to look up.

    Only lines of the same length or shorter are looked for, as the longer line
    of a pair finds the other. Some unchanged segment k has at most k edits
    before it and ``edits - k`` after it. This bounds its shift against the
    line's start and against its end, so the lengths need not be known.
    """
    found = {}
    for shorter in range(length, max(least_bytes, length - allowed(length)) - 1, -1):
        edits = allowed(shorter)
        if length - shorter <= edits and (size_class(shorter), edits) not in found:
            places = found[size_class(shorter), edits] = []
            width = size_class(shorter) // (edits + 1)
            for k in range(edits + 1):
                reach = min(k, edits - k)
                start = k * width if 2 * k <= edits else length - (edits + 1 - k) * width
                places += [(k, s, s + width) for s in range(start - reach, start + reach + 1) if 0 <= s <= length - width]
    return [(size, *place) for (size, _), places in found.items() for place in places]


def within_edits(a: bytes, b: bytes, edits: int) -> bool:
    """Whether the edit distance is at most ``edits``.

    ``reach[d]`` holds, as bits, the diagonals that d edits can reach; bit
    ``edits`` is the main diagonal. Only the band of ``2 * edits + 1`` diagonals
    matters, so a step handles them all at once.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    # What both lines begin and end with needs no edits.
    for step in (1, -1):
        size = min(len(a), len(b))
        differ = np.frombuffer(a[::step], np.uint8, size) != np.frombuffer(b[::step], np.uint8, size) if size else np.zeros(0, bool)
        same = int(differ.argmax()) if differ.any() else size
        a, b = a[::step][same:][::step], b[::step][same:][::step]
    band = (1 << (2 * edits + 1)) - 1
    reach = [1 << edits]
    for d in range(1, edits + 1):
        reach.append((reach[-1] | reach[-1] << 1) & band)
    for j, byte in enumerate(b):
        equal = sum(1 << k for k in range(2 * edits + 1) if 0 <= (i := j + k - edits) < len(a) and a[i] == byte)
        inside = sum(1 << k for k in range(2 * edits + 1) if 0 <= j + 1 + k - edits <= len(a))
        before, reach = reach, []
        for d, ends in enumerate(before):
            ends &= equal
            if d:
                ends |= before[d - 1] | before[d - 1] >> 1 | reach[d - 1] << 1
            reach.append(ends & band & inside)
        if not reach[-1]:
            return False
    return bool(reach[-1] >> (len(a) - len(b) + edits) & 1)


def line_signatures(
    documents: DataFrame, key: str, text: str, allowed: Callable[[int], int], least_bytes: int
) -> DataFrame:
    """One row per line with a word: its place, hash, length, allowed edits, parity, and the hashes to file and look up.

    Lines below ``least_bytes`` have none of these hashes: they only repeat exactly.
    """
    schema = (
        "key bigint, line int, h bigint, length int, edits int, parity bigint, filed array<bigint>, looked array<bigint>"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans: dict[int, tuple[list, list]] = {}

        def plan(length: int) -> tuple[list, list]:
            if length not in plans:
                own = [(size_class(length), k, s, e) for k, (s, e) in enumerate(segments(length, allowed(length)))]
                both = own, lookups(length, least_bytes, allowed)
                plans[length] = tuple([(size << 8 | k, s, e) for size, k, s, e in found] for found in both)
            return plans[length]

        def hashes(line: bytes) -> list[list[int]]:
            if len(line) < least_bytes:
                return [[], []]
            return [[xxhash.xxh64_intdigest(line[s:e], seed) - (1 << 63) for seed, s, e in part] for part in plan(len(line))]

        for batch in batches:
            rows = []
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for number, line in enumerate((value.as_py() or "").encode().split(b"\n")):
                    if line.strip(b" \t\n\r\x0b\x0c"):
                        odd = np.bincount(np.frombuffer(line, np.uint8) & 63, minlength=64) & 1
                        parity = int(np.packbits(odd.astype(np.uint8)).view(">i8")[0])
                        h = xxhash.xxh64_intdigest(line) - (1 << 63)
                        rows.append((name, number, h, len(line), allowed(len(line)), parity, *hashes(line)))
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int64()] + [pa.list_(pa.int64())] * 2
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in schema.split(", ")])

    given = documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    return given.mapInArrow(run, schema)


def similar_lines(documents: DataFrame, key: str, text: str, distinct: DataFrame) -> DataFrame:
    """Links (a, b) between hashes of different lines within the edits that the shorter one allows."""
    looked = distinct.select(
        F.col("h").alias("a"), F.col("length").alias("length_a"), F.col("parity").alias("parity_a"), F.explode("looked").alias("hash")
    )
    filed = distinct.select(
        F.col("h").alias("b"), "length", "edits", F.col("parity").alias("parity_b"), F.explode("filed").alias("hash")
    )
    longer = F.col("length_a") - F.col("length")
    near = longer.between(0, F.col("edits")) & ((longer > 0) | (F.col("a") > F.col("b")))
    alike = F.bit_count(F.col("parity_a").bitwiseXOR(F.col("parity_b"))) <= 2 * F.col("edits")
    pairs = saved(looked.join(filed, "hash").where(near & alike).select("a", "b", "edits").distinct(), "line-pairs")

    # Texts of the lines in question, each from its first place.
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("h")).distinct().join(distinct, "h")
    wanted = saved(wanted.select("h", "first.key", "first.line"), "lines-to-verify")
    if wanted.count() <= MAX_BROADCAST_LINES:
        wanted = F.broadcast(wanted)
    given = documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    texts = given.join(wanted, "key").select("h", F.get(F.split("text", "\n"), F.col("line")).cast("binary").alias("line"))
    texts = saved(texts, "line-texts")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)), strict=True)
            yield batch.select(["a", "b"]).filter(pa.array([within_edits(*line) for line in lines], pa.bool_()))

    both = pairs.join(texts.select(F.col("h").alias("a"), F.col("line").alias("line_a")), "a")
    both = both.join(texts.select(F.col("h").alias("b"), F.col("line").alias("line_b")), "b")
    return both.select("a", "b", "line_a", "line_b", "edits").mapInArrow(verify, "a bigint, b bigint")


def repeated_lines(
    documents: DataFrame, key: str, text: str = "text", edits: int | None = None, least_bytes: int = 24
) -> DataFrame:
    """One row per document with lines: ``key``, ``n_lines``, ``n_links`` and ``repeated``.

    Lines linked by a chain of near-equal lines form a class, whose first line
    (smallest key, then line number) is its original. ``repeated`` lists every
    other line with the place of its original; ``n_links`` counts links of the
    document's lines to different lines. Without ``edits``, longer lines may
    differ by more edits (``allowed_edits``). Keys must be unique and not NULL.
    """
    allowed = allowed_edits if edits is None else lambda _: edits
    lines = saved(line_signatures(documents, key, text, allowed, least_bytes), "lines")
    payload = [c for c in lines.columns if c not in ("key", "line", "h")]
    distinct = saved(
        lines.groupBy("h").agg(F.min(F.struct("key", "line")).alias("first"), *[F.max(c).alias(c) for c in payload]),
        "distinct-lines",
    )
    links = saved(similar_lines(documents, key, text, distinct), "line-links")
    classes = connected_components(links)
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    linked = classes.join(degrees, "node").join(distinct.select(F.col("h").alias("node"), "first"), "node")
    originals = linked.groupBy("component").agg(F.min("first").alias("original"))
    linked = linked.join(originals, "component").select(F.col("node").alias("h"), "original", "links")
    named = distinct.select("h", "first").join(linked, "h", "left")
    named = named.select("h", F.coalesce("original", "first").alias("original"), F.coalesce("links", F.lit(0)).alias("links"))
    # Both sides of this join are plain shuffles, so Spark can split the partition of a very common line.
    placed = lines.select("key", "line", "h").join(saved(named, "line-originals"), "h")
    copy = F.struct("key", "line") != F.col("original")
    place = F.struct("line", F.col("original.key").alias("original_key"), F.col("original.line").alias("original_line"))
    return placed.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("links").alias("n_links"),
        F.array_sort(F.collect_list(F.when(copy, place))).alias("repeated"),
    )


def without_repeated_lines(documents: DataFrame, text: str = "text", **options) -> DataFrame:
    """Documents without the lines that repeat an earlier one, other columns unchanged.

    A document of which nothing but repeated lines was left goes. Rows are
    numbered first, so repeated or NULL ids do no harm; NULL and blank texts stay.
    """
    row, repeated, n_lines = free_names(documents, "_row", "_repeated", "_n_lines")
    numbered = saved(documents.withColumn(row, F.monotonically_increasing_id()), "numbered")
    found = repeated_lines(numbered, row, text, **options).where(F.size("repeated") > 0)
    found = found.select(
        F.col("key").alias(row), F.transform("repeated", lambda r: r["line"]).alias(repeated), F.col("n_lines").alias(n_lines)
    )
    joined = numbered.join(found, row, "left").where(f"{repeated} is null or size({repeated}) < {n_lines}")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(repeated, i)), "\n")
    shorter = F.when(F.col(repeated).isNull(), F.col(text)).otherwise(left)
    return joined.select(*[(shorter if c == text else F.col(f"`{c}`")).alias(c) for c in documents.columns])
