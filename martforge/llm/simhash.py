"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; near-duplicates differ in few of them. The bits are
cut into segments. If two fingerprints differ in at most ``distance`` bits, at
least one of their segments differs in at most ``distance / segments`` bits. So
every fingerprint is filed under each of its segments, looks up all values
within that small radius, and the full distance of what it finds is checked.

Equal fingerprints are merged before any lookup, so thousands of copies count as
one entry.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.components import connected_components
from martforge.llm.text import free_names, saved

BITS = 64


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of the word shingles, as a signed 64-bit integer; 0 without words.

    Words are split at ASCII white space after lower-casing A-Z. Repeated
    shingles count each time. A text of fewer words is one shingle.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    hashes = np.fromiter(
        (
            xxhash.xxh64_intdigest(b" ".join(found[i : i + shingle]), seed)
            for i in range(max(1, len(found) - shingle + 1))
        ),
        dtype="<u8",
    )
    ones = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(hashes), 65536):  # bounds the memory for very long texts
        bits = np.unpackbits(hashes[k : k + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, key: str, text: str = "text", shingle: int = 4) -> DataFrame:
    """One row (key, fingerprint) per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(value.as_py(), shingle) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["key", "fingerprint"])

    rows = documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "key bigint, fingerprint bigint")


def segment_radii(rows: int, distance: int) -> list[tuple[int, int, int]]:
    """(first bit, width, search radius) of each segment to look up.

    Segments of about log2(rows) bits keep buckets small. With ``distance =
    segments * radius + rest``, only the first ``rest + 1`` segments need the
    full radius, the others one less.
    """
    count = max(2, min(distance + 1, BITS // max(1, math.ceil(math.log2(max(rows, 2))))))
    radius, rest = divmod(distance, count)
    edges = [BITS * k // count for k in range(count + 1)]
    return [
        (start, end - start, radius - (k > rest))
        for k, (start, end) in enumerate(itertools.pairwise(edges))
        if radius - (k > rest) >= 0
    ]


def _ball(width: int, radius: int) -> list[int]:
    """All masks of ``width`` bits with at most ``radius`` ones."""
    return [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in itertools.combinations(range(width), size)
    ]


def near_pairs(distinct: DataFrame, distance: int = 4) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``distance`` bits."""
    segments = segment_radii(distinct.count(), distance)

    def value(start: int, width: int) -> Column:
        part = F.shiftrightunsigned("fingerprint", start) if start else F.col("fingerprint")
        return part.bitwiseAND(F.lit((1 << width) - 1))

    filed = F.array(*[F.struct(F.lit(k).alias("segment"), value(s, w).alias("part")) for k, (s, w, _) in enumerate(segments)])

    def around(segment: int, start: int, width: int, radius: int) -> Column:
        masks = F.array(*[F.lit(mask).cast("bigint") for mask in _ball(width, radius)])
        return F.transform(
            masks,
            lambda mask: F.struct(
                F.lit(segment).alias("segment"), value(start, width).bitwiseXOR(mask).alias("part")
            ),
        )

    probes = F.concat(*[around(k, *segment) for k, segment in enumerate(segments)])
    table = distinct.select(F.col("fingerprint").alias("b"), F.inline(filed))
    lookups = distinct.select(F.col("fingerprint").alias("a"), F.inline(probes))
    found = lookups.join(table, ["segment", "part"])
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return found.where((F.col("a") < F.col("b")) & close).select("a", "b")


def near_duplicates(documents: DataFrame, key: str, text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row (key, fingerprint, component) per document.

    ``component`` is the smallest key among the documents that can be reached
    over links. Documents without words share fingerprint 0 and are linked like
    any others. Rows with a NULL key take part; NULL is never the smallest key.
    """
    prints = saved(fingerprints(documents, key, text, shingle), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("key").alias("least")), "distinct-fingerprints")
    linked = connected_components(near_pairs(distinct, distance))
    grouped = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")
    )
    roots = grouped.groupBy("root").agg(F.min("least").alias("component"))
    named = grouped.join(roots, "root").select("fingerprint", "component")
    return prints.join(named, "fingerprint").select("key", "fingerprint", "component")


def without_near_duplicates(documents: DataFrame, text: str = "text", **options) -> DataFrame:
    """One document of each group of near-duplicates, columns unchanged.

    Rows get a number of their own first, so repeated or NULL ids do no harm.
    The first row of a group stays.
    """
    (row,) = free_names(documents, "_row")
    numbered = saved(documents.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(numbered, row, text, **options)
    gone = groups.where("key <> component").select(F.col("key").alias(row))
    return numbered.join(gone, row, "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])
