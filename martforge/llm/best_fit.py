"""Packing documents into as few training sequences as best fit finds, planned on counts.

Documents of one length are interchangeable, so the plan needs only how many there are of each.
Best fit, longest first, then fills many equal sequences in one step, and its work and the size of
its plan depend on the sequence size alone, not on the number of documents. Afterwards every piece
looks up its slot in the plan by its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.text import saved
from martforge.llm.word_tokens import load_word_tokens

PIECE = "key bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int64(), pa.int64())
TOKENS_PER_BATCH = 4_000_000
ROWS_PER_BATCH = 20_000
RANK_BITS = 48


def best_fit_slots(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Slots for ``counts[length]`` pieces of each length, in sequences of ``size`` tokens.

    Each slot is (length, first rank, pieces per sequence, first sequence, offset): from that rank
    on, pieces of the length go to consecutive sequences, so many to each, starting at the offset.
    A step fills a run of equal sequences, the tightest that still hold the length, or uses up the
    length. Filling leaves less than half the room, so there are few steps.
    """
    slots, sequences = [], 0
    runs: dict[int, list[tuple[int, int]]] = {size: []}  # room left: (first sequence, how many)
    rooms = [size]
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            room = rooms[at]
            each = room // length
            wanted = max(left // each, 1)
            if room == size:
                first, found = sequences, wanted
                sequences += wanted
            else:
                first, found = runs[room].pop()
                if found > wanted:
                    runs[room].append((first + wanted, found - wanted))
                    found = wanted
                if not runs[room]:
                    del runs[room], rooms[at]
            each = min(each, left)
            slots.append((length, rank, each, first, size - room))
            rank, left, room = rank + found * each, left - found * each, room - each * length
            if room:
                if room not in runs:
                    runs[room] = []
                    insort(rooms, room)
                runs[room].append((first, found))
    return slots


def tokenised_pieces(documents: DataFrame, tokenizer: str, key: str, text: str, size: int, end_id: int, with_ids: bool) -> DataFrame:
    """Pieces of up to ``size`` tokens with their task and their rank among its pieces of the same length."""
    schema = f"{PIECE}, ids array<int>, part bigint, rank bigint"
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = load_word_tokens(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        seen = np.zeros(size + 1, dtype=np.int64)
        part, rows, held = TaskContext.get().partitionId(), [], 0

        def batch() -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PIECE_TYPES, strict=True)], names)

        for given in batches:
            for name, value in zip(given.column(0).to_pylist(), given.column(1), strict=True):
                ids = encode(value.as_py() or "") + end
                for number, start in enumerate(range(0, len(ids), 4 * size)):
                    cut = ids[start : start + 4 * size]
                    length = len(cut) // 4
                    kept = np.frombuffer(cut, dtype="<i4") if with_ids else None
                    rows.append((name, number, start // 4, length, zlib.crc32(cut), kept, part, int(seen[length])))
                    seen[length] += 1
                    held += length if with_ids else 0
                    if len(rows) >= ROWS_PER_BATCH or held >= TOKENS_PER_BATCH:
                        yield batch()
                        rows, held = [], 0
        if rows:
            yield batch()

    given = documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    return given.mapInArrow(run, schema)


def best_fit_packed(
    documents: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    size: int = 4096,
    end_id: int = 1,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document in a training sequence of at most ``size`` tokens.

    Only documents longer than that are cut, into pieces of ``size`` tokens and a rest. ``piece``,
    ``start`` and ``length`` locate a piece in its document, ``sequence_id`` and ``offset`` in the
    packed sequences. Every document ends with ``end_id``; NULL and empty texts have only that.
    Repeated rows are packed once each, and an empty table gives no rows. ``ids`` is NULL without
    ``with_ids``.
    """
    pieces = saved(tokenised_pieces(documents, tokenizer, key, text, size, end_id, with_ids), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per length reaches the driver.
    totals = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = np.array(sorted(best_fit_slots(totals, size)), dtype=np.int64).reshape(-1, 5)
    plan = documents.sparkSession.sparkContext.broadcast(slots)
    # A window holds one row per task for a length, however many documents have it.
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    ranked = pieces.join(counts.select("part", "length", before.alias("before")), ["part", "length"])
    columns = [field.split()[0] for field in PIECE.split(", ")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first_rank, each, sequence, offset = plan.value.T
        firsts = (length << RANK_BITS) + first_rank
        for batch in batches:
            lengths, rank = (np.asarray(batch.column(name)) for name in ("length", "rank"))
            at = np.searchsorted(firsts, (lengths << RANK_BITS) + rank, side="right") - 1
            row, place = np.divmod(rank - first_rank[at], each[at])
            arrays = [batch.column(name) for name in columns]
            arrays += [pa.array(sequence[at] + row), pa.array(offset[at] + place * lengths), batch.column("ids")]
            yield pa.RecordBatch.from_arrays(arrays, [*columns, "sequence_id", "offset", "ids"])

    ranked = ranked.select(*columns, "ids", (F.col("rank") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(place, f"{PIECE}, sequence_id bigint, offset bigint, ids array<int>")
