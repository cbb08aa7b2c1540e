"""Repairing the structure of conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant turns in alternation,
begun by the user. Every way to edit a conversation into a sound one is a path through a lattice of
(turns read, who spoke last). A bidirectional Dijkstra search finds the cheapest paths: heaps from
both ends meet in the middle, the search goes on until every crossing of equal cost is known, and
the least audit, which is the edits' letters in order, decides among these.

Long conversations pass in blocks. Only the best way to each last speaker goes on to the next one,
so a task holds one block of texts, however long the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK = 256
ROWS_PER_BATCH = 5_000
RESULT = (
    "key bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired_sha256 string, turns array<struct<role:string,text:string>>"
)
RESULT_TYPES = [pa.int64()] * 7 + [pa.string()] * 2 + [pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]

NOBODY, SYSTEM, USER, ASSISTANT = range(4)  # who spoke last
MAY_SPEAK = {(NOBODY, "s"): SYSTEM, (NOBODY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT = {NOBODY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping a turn costs nothing
BLANK_FAULT, DUPLICATE_FAULT, TRUNCATED_FAULT = "blank", "duplicate", "truncated"


class Turn(NamedTuple):
    role: str
    text: str
    fault: str | None


class Way(NamedTuple):
    """The best edits so far that leave a certain speaker last."""

    cost: int
    audit: str
    digest: object
    begun: bool
    turns: tuple | None  # (turns before, turns of the last block)


def row_edits(turn: Turn) -> Iterator[tuple[int, str, int, int]]:
    """(speaker before, edit, cost, speaker after) of everything that can happen to a turn."""
    extra = TRUNCATED if turn.fault == TRUNCATED_FAULT else 0
    for before, after in NEXT.items():
        yield before, "D", DELETE, before
        if turn.fault not in (BLANK_FAULT, DUPLICATE_FAULT):
            yield before, "R", REROLE + extra, after
            if (before, turn.role[:1]) in MAY_SPEAK:
                yield before, "K", extra, MAY_SPEAK[before, turn.role[:1]]


def cheapest_edits(
    turns: list[Turn], sources: dict[int, tuple[int, str]], targets: Iterable[int], last: bool = True
) -> tuple[int, str] | None:
    """Least (cost, audit) from a source speaker, whose own cost and audit count, to a target speaker.

    ``last`` allows turns to be inserted behind the others.
    """
    size = len(turns)
    edits = [list(row_edits(turn)) for turn in turns]

    def steps(side: int, row: int, speaker: int) -> Iterator[tuple[int, int, str, int]]:
        """(row, speaker, edit, cost) of the next nodes forward, or of the previous ones."""
        if side == 0:
            if row < size:
                yield from ((row + 1, after, edit, cost) for before, edit, cost, after in edits[row] if before == speaker)
        elif row:
            yield from ((row - 1, before, edit, cost) for before, edit, cost, after in edits[row - 1] if after == speaker)
        if row < size or last:
            yield from ((row, (before, after)[1 - side], "I", INSERT) for before, after in NEXT.items() if (before, after)[side] == speaker)

    labels = ({(0, s): label for s, label in sources.items()}, {(size, s): (0, "") for s in targets})
    # Only kept turns are free, and these move on by a row: ordered by cost and rows passed, a node is final when it is taken.
    heaps = [[(cost, 0, s) for s, (cost, _) in sources.items()], [(0, 0, s) for s in targets]]
    heapify(heaps[0])
    taken: tuple[set, set] = (set(), set())
    best = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = 0 if heaps[0][0] <= heaps[1][0] else 1
        cost, passed, speaker = heappop(heaps[side])
        node = (size - passed if side else passed), speaker
        if node in taken[side]:
            continue
        taken[side].add(node)
        if node in labels[1 - side]:
            best = min(best, cost + labels[1 - side][node][0])
        audit = labels[side][node][1]
        for row, other, edit, price in steps(side, *node):
            label = cost + price, edit + audit if side else audit + edit
            known = labels[side].get((row, other))
            if known is None or label < known:
                labels[side][row, other] = label
                heappush(heaps[side], (label[0], size - row if side else row, other))
    met = labels[0].keys() & labels[1].keys()
    return min(((labels[0][n][0] + labels[1][n][0], labels[0][n][1] + labels[1][n][1]) for n in met), default=None)


def edited(turns: list[Turn], speaker: int, audit: str) -> Iterator[tuple[str, str]]:
    """(role, text) of the turns that the edits leave."""
    rows = iter(turns)
    for edit in audit:
        turn = None if edit == "I" else next(rows)
        if edit == "K":
            speaker = MAY_SPEAK[speaker, turn.role[:1]]
            yield turn.role, turn.text
        elif edit != "D":
            speaker = NEXT[speaker]
            yield NAMES[speaker], turn.text if turn else ""


def extended(ways: dict[int, Way], turns: list[Turn], last: bool, with_turns: bool) -> dict[int, Way]:
    """The best ways after another block of turns; behind the last block, one way that ends soundly."""
    order = sorted(ways, key=lambda speaker: ways[speaker].audit)
    # One letter stands for the audit so far. No audit is the beginning of another, so this keeps their order.
    sources = {speaker: (ways[speaker].cost, chr(rank)) for rank, speaker in enumerate(order)}
    found = {}
    for targets in [(NOBODY, ASSISTANT)] if last else [(speaker,) for speaker in NEXT]:
        label = cheapest_edits(turns, sources, targets, last)
        if label is None:
            continue
        cost, audit = label
        speaker, audit = order[ord(audit[0])], audit[1:]
        before = ways[speaker]
        kept = list(edited(turns, speaker, audit))
        digest = before.digest.copy()
        said = "\n".join(f"{role}:{text}" for role, text in kept)
        digest.update(("\n" + said if kept and before.begun else said).encode())
        chain = (before.turns, kept) if with_turns else None
        found[targets[-1]] = Way(cost, before.audit + audit, digest, before.begun or bool(kept), chain)
    return found


def repaired_conversations(
    turns: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    with_turns: bool = True,
) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits that make it sound, and its turns after these.

    Turns stand in order of ``turn``, missing numbers first and equal ones by role and text. Blank,
    duplicate (role and text stood earlier) and truncated (no final ``.``, ``!`` or ``?``) turns are
    counted once each, ``illegal`` counts neighbours out of turn, and ``gaps`` the missing turn
    numbers. ``audit`` has a letter per edit: Keep, Rerole, Delete or Insert. NULL roles and texts
    count as one space. ``turns`` is NULL without ``with_turns``. Rows with a NULL key form one
    conversation, and an empty table gives no rows.
    """

    def read(rows: Iterator[tuple], counts: dict) -> Iterator[Turn]:
        """The turns of one conversation with their faults, counted on the way."""
        seen, before, numbers = set(), None, None
        for _, number, role, value in rows:
            if number is not None:
                first, previous, distinct = numbers or (number, None, 0)
                numbers = first, number, distinct + (number != previous)
                counts["gaps"] = number - first + 1 - numbers[2]
            words = value.rstrip(WHITE_SPACE)
            mark = hashlib.blake2b(f"{len(role)}:{role}{value}".encode(), digest_size=16).digest()
            fault = None
            if not words:
                fault = BLANK_FAULT
            elif mark in seen:
                fault = DUPLICATE_FAULT
            elif words[-1] not in ".!?":
                fault = TRUNCATED_FAULT
            seen.add(mark)
            if fault:
                counts[fault] += 1
            if before is not None and before + role[:1] not in ("su", "ua", "au"):
                counts["illegal"] += 1
            before = role[:1]
            yield Turn(role, value, fault)

    def repaired(name: object, rows: Iterator[tuple]) -> tuple:
        counts = dict.fromkeys(("gaps", BLANK_FAULT, DUPLICATE_FAULT, TRUNCATED_FAULT, "illegal"), 0)
        left = read(rows, counts)
        ways = {NOBODY: Way(0, "", hashlib.sha256(), False, None)}
        block = list(islice(left, BLOCK))
        while block:
            following = list(islice(left, BLOCK))
            ways = extended(ways, block, not following, with_turns)
            block = following
        (way,) = ways.values()
        said, chain = [], way.turns
        while chain:
            chain, kept = chain
            said[:0] = [{"role": role, "text": text} for role, text in kept]
        return name, *counts.values(), way.cost, way.audit, way.digest.hexdigest(), said if with_turns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        results = (repaired(name, conversation) for name, conversation in groupby(rows, key=lambda row: row[0]))
        while found := list(islice(results, ROWS_PER_BATCH)):
            arrays = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), RESULT_TYPES, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, [field.split()[0] for field in RESULT.split(", ")])

    given = turns.select(
        F.col(key).cast("bigint").alias("key"),
        F.col(turn).cast("bigint").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))],
    )
    return given.repartition("key").sortWithinPartitions("key", "turn", "role", "text").mapInArrow(run, RESULT)
