"""Spelling variants, best-fit packing and conversation repair against brute force on small rows, odd ones included."""

import hashlib
import itertools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from martforge.llm import turn_repair
from martforge.llm.best_fit import best_fit_packed, best_fit_slots
from martforge.llm.spelling import followed, near_words, spelling_variants
from martforge.llm.turn_repair import Turn, cheapest_edits, repaired_conversations
from martforge.llm.word_tokens import load_word_tokens


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_near_words_of_any_length(spark):
    draw = random.Random(4)
    words = {"".join(draw.choices("abé", k=draw.randint(2, 7))) for _ in range(600)}
    for _ in range(12):
        word = "".join(draw.choices("ab", k=draw.randint(25, 40)))
        at = draw.randrange(len(word))
        words |= {word, word[:at] + word[at + 1 :], word[:at] + "c" + word[at:], word[:at] + "c" + word[at + 1 :], word + "x"}
    expected = {(a, b) for a, b in itertools.permutations(words, 2) if one_edit_apart(a, b)}
    found = near_words(spark.createDataFrame([(word, 1) for word in words], "word string, n long")).collect()
    assert {(row["word"], row["near"]) for row in found} == expected
    assert len(found) == len(expected)


def test_spelling_chains_and_ties(spark):
    # Made-up words: "planets" leads over "planetsa" to no further form, "gardez" has two equal neighbours.
    counts = {"planetz": 5, "planets": 25, "planett": 125, "gardez": 5, "gardea": 30, "gardeb": 30, "short": 50, "rareword": 4}
    text = " ".join(f"{word.title()}. " * n for word, n in counts.items())
    documents = spark.createDataFrame([(text, 1), (None, 2), ("", 3), ("é" * 300_000, 4)], "text string, word long")
    found = {row["word"]: tuple(row)[1:] for row in spelling_variants(documents).collect()}
    assert found == {
        "planett": (None, "planett", 125, 2, None),
        "planets": ("planett", "planett", 25, 2, 125),
        "planetz": ("planett", "planett", 5, 2, 125),
        "gardea": (None, "gardea", 30, 2, None),
        "gardeb": (None, "gardeb", 30, 2, None),
        "gardez": ("gardea", "gardea", 5, 2, 30),
    }
    assert spelling_variants(documents.limit(0)).count() == 0


def test_long_chains_are_followed(spark):
    forms = spark.createDataFrame([(str(k), str(k + 1)) for k in range(20)] + [("x", "y")], "word string, form string")
    assert {row["word"]: row["root"] for row in followed(forms).collect()} == {str(k): "20" for k in range(20)} | {"x": "y"}


def best_fit(lengths, size):
    """Number of sequences when each length, longest first, goes to the fullest that holds it."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        room = min(fitting, default=size)
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    return len(rooms)


def test_plan_equals_best_fit_by_piece():
    draw = random.Random(2)
    for _ in range(300):
        size = draw.randint(1, 40)
        counts = Counter(draw.randint(1, size) if draw.random() < 0.7 else 1 for _ in range(draw.randint(0, 60)))
        slots, filled = sorted(best_fit_slots(counts, size)), defaultdict(list)
        for length, n in counts.items():
            for rank in range(n):
                _, first, each, sequence, offset = [slot for slot in slots if slot[0] == length and slot[1] <= rank][-1]
                row, place = divmod(rank - first, each)
                filled[sequence + row].append((offset + place * length, length))
        for pieces in filled.values():
            ends = [0, *itertools.accumulate(length for _, length in sorted(pieces))]
            assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= size
        assert len(filled) == best_fit(counts.elements(), size)


def test_packed_documents_keep_their_ids(spark, tokenizer):
    texts = ["One two, THREE!", None, "", "l'été " * 900, "x\x1cy 　 łódź <|endoftext|>", "n" * 5_000, "one two, three!"] + ["a b"] * 40
    documents = spark.createDataFrame([(k, text, 0) for k, text in enumerate(texts)], "doc_id long, text string, piece long")
    rows = best_fit_packed(documents.repartition(3), tokenizer, size=256).collect()
    exact = Tokenizer.from_file(tokenizer)
    exact.encode_special_tokens = True
    found, filled = defaultdict(list), defaultdict(list)
    for row in rows:
        assert row["ids_crc32"] == zlib.crc32(np.array(row["ids"], dtype="<u4").tobytes()) and row["length"] == len(row["ids"])
        found[row["key"]].append((row["piece"], row["start"], row["ids"]))
        filled[row["sequence_id"]].append((row["offset"], row["length"]))
    for k, text in enumerate(texts):
        expected = [*exact.encode(text or "", add_special_tokens=False).ids, 1]
        cuts = range(0, len(expected), 256)
        assert sorted(found[k]) == [(n, start, expected[start : start + 256]) for n, start in enumerate(cuts)]
    for pieces in filled.values():
        ends = [0, *itertools.accumulate(length for _, length in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 256
    assert len(filled) == best_fit([row["length"] for row in rows], 256)
    assert best_fit_packed(documents.limit(0), tokenizer).count() == 0


def test_word_tokens_equal_the_tokenizer(tokenizer):
    encode, draw = load_word_tokens(tokenizer), random.Random(1)
    for _ in range(5_000):
        letters = [draw.choice([draw.randrange(1, 0x250), draw.randrange(32, 127), draw.randrange(1, 0x3000), 0x20]) for _ in range(6)]
        text = "".join(map(chr, letters))
        assert np.frombuffer(encode(text), "<u4").tolist() == encode.exact.encode(text, add_special_tokens=False).ids


def least_label(turns):
    """Least (cost, audit) by relaxing every edit until nothing changes."""
    labels, changed = {(0, turn_repair.NOBODY): (0, "")}, True
    while changed:
        changed = False
        for (row, speaker), (cost, audit) in list(labels.items()):
            steps = [((row, turn_repair.NEXT[speaker]), (cost + turn_repair.INSERT, audit + "I"))]
            if row < len(turns):
                edits = turn_repair.row_edits(turns[row])
                steps += [((row + 1, after), (cost + price, audit + edit)) for before, edit, price, after in edits if before == speaker]
            for node, label in steps:
                if node not in labels or label < labels[node]:
                    labels[node], changed = label, True
    return min(labels[node] for node in ((len(turns), turn_repair.NOBODY), (len(turns), turn_repair.ASSISTANT)) if node in labels)


def test_cheapest_edits_in_one_or_more_blocks():
    # Made-up turns with random roles and faults.
    draw = random.Random(4)
    for _ in range(400):
        roles = draw.choices(["system", "user", "assistant", "user", "assistant", "x", ""], k=draw.randint(1, 9))
        turns = [Turn(role, "t", draw.choice([None, None, None, "blank", "duplicate", "truncated"])) for role in roles]
        expected = least_label(turns)
        ends = (turn_repair.NOBODY, turn_repair.ASSISTANT)
        assert cheapest_edits(turns, {turn_repair.NOBODY: (0, "")}, ends) == expected
        for block in (1, 2, 4):
            ways = {turn_repair.NOBODY: turn_repair.Way(0, "", hashlib.sha256(), False, None)}
            for start in range(0, len(turns), block):
                ways = turn_repair.extended(ways, turns[start : start + block], start + block >= len(turns), False)
            (way,) = ways.values()
            said = "\n".join(f"{role}:{text}" for role, text in turn_repair.edited(turns, turn_repair.NOBODY, way.audit))
            assert (way.cost, way.audit, way.digest.hexdigest()) == (*expected, hashlib.sha256(said.encode()).hexdigest())


def test_repaired_conversations(spark):
    # Made-up turns: a gap, a turn said twice, a missing answer, nothing but NULLs, and a conversation of many blocks.
    rows = [(1, 0, "system", "Be kind."), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 3, "user", "Hello?"), (1, 4, "assistant", "Yes")]
    rows += [(None, None, None, None), (None, None, None, None)]
    rows += [(2, k, ("user", "assistant")[k % 2], f"Number {k}.") for k in range(1_000)]
    turns = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn long, role string, text string, key long")
    found = {row["key"]: row for row in repaired_conversations(turns).collect()}
    assert tuple(found[1])[1:8] == (1, 0, 1, 1, 2, 5, "KKDRD")
    assert [tuple(said) for said in found[1]["turns"]] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello?")]
    assert tuple(found[None])[1:8] == (0, 2, 0, 0, 1, 4, "DD") and found[None]["turns"] == []
    assert tuple(found[2])[1:8] == (0, 0, 0, 0, 0, 0, "K" * 1_000) and len(found[2]["turns"]) == 1_000
    assert repaired_conversations(turns.limit(0)).count() == 0
