"""Finding benchmark passages in training documents.

Benchmark items are cut into windows of consecutive normalised words; an item
shorter than a window is one window of its own length. A hash table of the
items' short word runs ("grams") is sent to every task. Any window of ``length``
words covers a gram that starts at a multiple of the stride ``length - gram +
1``, so a document is scanned at those places only, and each place found in the
table is verified word by word against the item before it counts.

The scan happens within the row: documents are never moved, whatever their
length and however many share a passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.lookup import HashTable, constant
from martforge.llm.text import NOT_ALPHANUMERIC, free_names, lower_ascii, saved, words

MATCHES = "array<struct<start:int,length:int,item:string>>"
WORDS_PER_PASS = 2_000_000
WORD = r"0-9A-Za-z\x{80}-\x{10FFFF}"


def normalised_words(text: Column) -> Column:
    return words(lower_ascii(text), NOT_ALPHANUMERIC)


def _gram(found: Column, start: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(found, start + k) for k in range(size)])


def _matches(found: Column, items: DataFrame, length: int) -> Column:
    """Windows of ``length`` words that a document shares with the items (id, words, n)."""
    size = (length + 1) // 2
    shifts = length - size
    rows = items.collect()
    grams = items.select(
        "at", F.posexplode(F.transform(F.sequence(F.lit(0), F.col("n") - size), lambda i: _gram(F.col("words"), i, size)))
    )
    # Python numbers the collected items by their place in the list, not by id.
    place = {row["at"]: k for k, row in enumerate(rows)}
    table = HashTable(
        [{"h": h, "i": place[at], "o": offset} for at, offset, h in grams.collect()], "i:int,o:int"
    )
    texts = constant(
        [{"id": row["id"], "words": row["words"]} for row in rows], "array<struct<id:string,words:array<string>>>"
    )

    def verified(start: Column, entry: Column) -> Column:
        """Every window around a shared gram that lies in both texts and has equal words."""
        item = F.get(texts, entry["i"])

        def same(shift: Column) -> Column:
            inside = (entry["o"] >= shift) & (entry["o"] - shift + length <= F.size(item["words"]))
            equal = F.forall(
                F.sequence(F.lit(0), F.lit(length - 1)),
                lambda k: F.get(found, start - shift + k).eqNullSafe(F.get(item["words"], entry["o"] - shift + k)),
            )
            return (start >= shift) & inside & equal

        return F.transform(
            F.filter(F.sequence(F.lit(0), F.lit(shifts)), same),
            lambda shift: F.struct(
                (start - shift).alias("start"), F.lit(length).alias("length"), item["id"].alias("item")
            ),
        )

    starts = F.when(
        F.size(found) >= length, F.sequence(F.lit(0), F.size(found) - size, F.lit(shifts + 1))
    ).otherwise(F.array().cast("array<int>"))
    keyed = F.transform(starts, lambda i: F.struct(i.alias("start"), _gram(found, i, size).alias("h")))
    shared = F.filter(keyed, lambda gram: F.size(table.find(gram["h"])) > 0)
    return F.flatten(
        F.transform(
            shared,
            lambda gram: F.flatten(
                F.transform(table.find(gram["h"]), lambda entry: verified(gram["start"], entry))
            ),
        )
    ).cast(MATCHES)


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    item_text: str = "text",
    item_id: str = "item_id",
    words_into: str = "words",
    matches_into: str = "matches",
) -> DataFrame:
    """Add each document's normalised words and its windows shared with benchmark items.

    The two new columns must not exist yet. A benchmark of more words than one
    pass may hold is scanned for in several passes, so a task's hash table stays
    bounded. NULL or empty texts have no words and match nothing.
    """
    items = benchmark.select(
        F.col(item_id).cast("string").alias("id"), normalised_words(F.col(item_text)).alias("words")
    ).withColumn("n", F.size("words"))
    items = saved(items.where("n > 0").distinct(), "benchmark-items")
    items = items.withColumn("at", F.xxhash64("id", "words"))
    sizes = items.groupBy(F.least("n", F.lit(window)).alias("length")).agg(F.sum("n").alias("total")).collect()

    scanned = documents.withColumn(words_into, normalised_words(F.col(text)))
    scanned = scanned.withColumn(matches_into, F.array().cast(MATCHES))
    held = 0
    for length, total in sorted((row["length"], row["total"]) for row in sizes):
        passes = -(-total // WORDS_PER_PASS)
        for k in range(passes):
            part = items.where((F.least("n", F.lit(window)) == length) & (F.pmod("at", F.lit(passes)) == k))
            if held + total / passes > WORDS_PER_PASS:
                scanned, held = saved(scanned, "benchmark-pass"), 0
            held += total / passes
            more = _matches(F.col(words_into), part, length)
            scanned = scanned.withColumn(matches_into, F.concat(matches_into, more))
    return scanned


def covered_words(matches: Column) -> Column:
    """Sorted positions of the words inside any match."""
    spans = F.transform(matches, lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1))
    return F.array_sort(F.array_distinct(F.flatten(spans)))


def decontaminated(documents: DataFrame, benchmark: DataFrame, spans: bool = False, **options) -> DataFrame:
    """Documents without benchmark passages.

    By default a document with a passage goes. With ``spans``, it stays and
    loses only the passage's words. Columns and clean rows are unchanged.
    """
    text = options.get("text", "text")
    found, matches, kept = free_names(documents, "_words", "_matches", "_kept")
    scanned = benchmark_matches(documents, benchmark, words_into=found, matches_into=matches, **options)
    if not spans:
        return scanned.where(F.size(matches) == 0).select(*[F.col(f"`{c}`") for c in documents.columns])
    # A piece is a word with the separators after it.
    pieces = F.regexp_extract_all(F.col(text), F.lit(f"([{WORD}]+[^{WORD}]*)"), 1)
    before = F.regexp_extract(F.col(text), f"^([^{WORD}]*)", 1)
    scanned = scanned.withColumn(kept, covered_words(F.col(matches)))
    shortened = F.concat(
        before,
        F.array_join(F.filter(pieces, lambda piece, i: ~F.array_contains(F.col(kept), i)), ""),
    )
    value = F.when(F.size(matches) > 0, shortened).otherwise(F.col(text))
    return scanned.select(*[(value if c == text else F.col(f"`{c}`")).alias(c) for c in documents.columns])
