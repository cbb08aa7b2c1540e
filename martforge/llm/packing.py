"""Packing tokenised documents into fixed-size training sequences.

Each task packs its own documents in one pass. Full windows are cut off a
document first; the rest goes into an open window, or a new one, such that the
sum over all fill levels of (number of windows at that level) squared becomes
least. This keeps the levels mixed, so nearly every later piece finds a window
that it fills. What is still open at the end is cut once more to fill windows,
which leaves one padded window per task.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
PIECE = (
    "key bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids array<int>"
)
ROWS_PER_BATCH = 20_000


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary from a tokenizer JSON file, encoded by tiktoken.

    tiktoken gives the ids that the tokenizers library gives, about five times
    as fast.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    # Byte-level vocabularies write bytes that have no printable character as code points from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    ranks = {
        bytes(byte_of[c] for c in token): rank
        for token, rank in stored["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Piece:
    """A run of one document's token ids."""

    __slots__ = ("doc_tokens", "ids", "key", "start")

    def __init__(self, key: int | None, doc_tokens: int, start: int, ids: np.ndarray):
        self.key, self.doc_tokens, self.start, self.ids = key, doc_tokens, start, ids

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.key, self.doc_tokens, self.start, self.ids[:at]),
            Piece(self.key, self.doc_tokens, self.start + at, self.ids[at:]),
        )


class LevelPacker:
    """Sum-of-squares packing into windows of ``size`` tokens."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size, dtype=np.int64)  # open windows at each fill level
        self.open: dict[int, list[list[Piece]]] = {}

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; yields the windows that this fills."""
        while len(piece.ids) >= self.size:
            full, piece = piece.cut(self.size)
            yield [full]
        length = len(piece.ids)
        if not length:
            return
        before = self.counts[: self.size - length + 1]
        # Change of the sum of squares when a window moves from each level to that level plus length.
        change = np.where(before > 0, 1 - 2 * before, np.iinfo(np.int64).max // 2)
        change[0] = 0
        change[: self.size - length] += 2 * self.counts[length:] + 1
        level = len(change) - 1 - int(np.argmin(change[::-1]))  # the fullest window among equals
        window = self._take(level) if level else []
        window.append(piece)
        if level + length == self.size:
            yield window
        else:
            self._put(level + length, window)

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        return self.open[level].pop()

    def _put(self, level: int, window: list[Piece]) -> None:
        self.counts[level] += 1
        self.open.setdefault(level, []).append(window)

    def finish(self) -> Iterator[list[Piece]]:
        """Fill the fullest open windows with pieces cut from the emptiest."""
        left = [window for level in sorted(self.open) for window in self.open[level]]
        spare: list[Piece] = []
        while left:
            window = left.pop()
            room = self.size - sum(len(piece.ids) for piece in window)
            while room and (spare or left):
                if not spare:
                    spare = left.pop(0)
                piece = spare.pop()
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    spare.append(rest)
                window.append(piece)
                room -= len(piece.ids)
            yield window
            if spare and not left:
                left, spare = [spare], []


def packed(
    documents: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    size: int = 1024,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document in a training sequence.

    ``start`` and ``length`` locate the piece in its document of ``doc_tokens``
    tokens, ``sequence_id`` and ``offset`` in the packed sequences. Every
    document ends with ``end_id``; NULL and empty texts have only that. ``ids``
    is NULL without ``with_ids``. Repeated rows are packed once each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_tokenizer(tokenizer)
        special = encoding.special_tokens_set
        packer, rows = LevelPacker(size), []
        sequence = TaskContext.get().partitionId() << 40

        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    value = value.as_py() or ""
                    marked = any(token in value for token in special)
                    found = encoding.encode(value, allowed_special="all") if marked else encoding.encode_ordinary(value)
                    found.append(end_id)
                    yield Piece(name, len(found), 0, np.array(found, dtype="<u4"))

        def windows() -> Iterator[list[Piece]]:
            for piece in pieces():
                yield from packer.add(piece)
            yield from packer.finish()

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            types = [pa.int64()] * 7 + [pa.list_(pa.int32())]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, [field.split()[0] for field in PIECE.split(", ")])

        for window in windows():
            offset = 0
            for piece in window:
                ids = piece.ids.astype(np.int32) if with_ids else None
                crc = zlib.crc32(piece.ids.tobytes())
                rows.append((piece.key, piece.start, len(piece.ids), crc, piece.doc_tokens, sequence, offset, ids))
                offset += len(piece.ids)
            sequence += 1
            if len(rows) >= ROWS_PER_BATCH:
                yield batch()
                rows.clear()
        if rows:
            yield batch()

    given = documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    return given.mapInArrow(run, PIECE)
