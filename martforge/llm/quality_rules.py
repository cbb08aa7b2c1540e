"""Quality rules whose thresholds follow the data of each language and source.

Every document gets a few measures of its text. KLL quantile sketches of these
measures are built per language and source; sketches merge, so the sketch of a
language is the merge of its sources' sketches and serves the sources with few
documents. A document fails if a measure lies far outside the middle half of
its group. Fixed rules for very short and very repetitive texts come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.text import WHITE_SPACE, free_names, saved, words

SYMBOLS = r"[#*$%&|<>]"
# Measure: the least width of the middle half that counts, so that a group of
# nearly equal documents doesn't reject ordinary ones.
LEAST_SPREAD = {"word_length": 0.5, "symbol_share": 0.01, "duplicate_line_share": 0.05, "repeat_share": 0.05}
UPPER_ONLY = ("symbol_share", "duplicate_line_share", "repeat_share")
MAX_BROADCAST_GROUPS = 100_000


def text_measures(documents: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """Add a struct of counts over the whole text; NULL text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those that equal an earlier line) and
    ``n_repeat_words`` (words in three-word windows that occur at least twice).
    """
    given = F.coalesce(F.col(text), F.lit(""))
    found, windows, ordered, base = free_names(documents, "_found", "_windows", "_ordered", "_base")
    lines = F.filter(F.split(given, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    triples = F.transform(
        F.sequence(F.lit(0), F.size(found) - 3),
        lambda i: F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)),
    )
    frame = documents.withColumn(found, words(F.col(text), WHITE_SPACE))
    # Each step drops what later ones don't need: these arrays are copied from step to step.
    frame = frame.select(
        *[F.col(f"`{c}`") for c in documents.columns],
        F.struct(
            F.size(found).cast("bigint").alias("n_words"),
            F.length(F.array_join(found, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(given, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
            F.size(lines).cast("bigint").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        ).alias(base),
        F.when(F.size(found) >= 3, triples).otherwise(F.array().cast("array<bigint>")).alias(windows),
    ).withColumn(ordered, F.sort_array(windows))
    counts = [F.col(base)[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")]
    repeated = F.filter(ordered, lambda h, i: h == F.get(ordered, i + 1))
    frame = frame.select(
        *[F.col(f"`{c}`") for c in documents.columns], base, windows, F.array_distinct(repeated).alias(ordered)
    )
    measures = F.struct(*counts, _repeat_words(F.col(windows), F.col(ordered)).cast("bigint").alias("n_repeat_words"))
    return frame.withColumn(into, measures).drop(windows, ordered, base)


def _covered(starts: Column) -> Column:
    return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))


def _repeat_words(windows: Column, repeated: Column) -> Column:
    """Number of words in three-word windows whose hash is among the repeated ones.

    A few repeated hashes are looked for one by one, which is fastest; many are
    found by sorting the windows, so very repetitive long texts stay cheap too.
    """
    found = F.filter(
        F.transform(windows, lambda h, i: F.when(F.array_contains(repeated, h), i)), lambda i: i.isNotNull()
    )
    return (
        F.when(F.size(repeated) == 0, F.lit(0))
        .when(F.size(repeated) <= 32, _covered(found))
        .otherwise(_repeated(windows))
    )


def _repeated(windows: Column) -> Column:
    """Number of words that lie in a three-word window whose hash occurs at least twice."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Equal windows are neighbours now; slots beyond either end are NULL.
    marked = F.filter(
        F.zip_with(ordered, F.concat(F.array(F.lit(None)), ordered), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
        lambda pair: pair["a"]["h"] == pair["b"]["h"],
    )
    starts = F.flatten(F.transform(marked, lambda pair: F.array(pair["a"]["i"], pair["b"]["i"])))
    return _covered(starts)


def failed_fixed_rules(measures: Column) -> Column:
    """Fewer than 50 words, or over half of the words in repeated windows."""
    return (measures["n_words"] < 50) | (100 * measures["n_repeat_words"] > 50 * measures["n_words"])


def _shares(measures: Column) -> dict[str, Column]:
    n_words, chars = F.greatest(measures["n_words"], F.lit(1)), F.greatest(measures["word_chars"], F.lit(1))
    return {
        "word_length": measures["word_chars"] / n_words,
        "symbol_share": measures["n_symbols"] / chars,
        "duplicate_line_share": measures["n_dup_lines"] / F.greatest(measures["n_lines"], F.lit(1)),
        "repeat_share": measures["n_repeat_words"] / n_words,
    }


def thresholds(measured: DataFrame, measures: str, lang: str, source: str, least_rows: int, reach: float) -> DataFrame:
    """Lowest and highest accepted value of each measure, per language and source.

    Only documents that pass the fixed rules are sketched. A source with fewer
    than ``least_rows`` of them gets the thresholds of its whole language.
    """
    shares = _shares(F.col(measures))
    counted = measured.where(~failed_fixed_rules(F.col(measures)))
    by_source = counted.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(value.cast("double")).alias(name) for name, value in shares.items()],
    )
    by_lang = by_source.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(name) for name in shares])
    own, whole = by_source.alias("own"), by_lang.alias("whole")
    joined = own.join(whole, F.col("own.lang").eqNullSafe(F.col("whole.lang")))
    limits = []
    for name, spread in LEAST_SPREAD.items():
        sketch = F.when(F.col("n") >= least_rows, F.col(f"own.{name}")).otherwise(F.col(f"whole.{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in (0.25, 0.75))
        width = reach * F.greatest(high - low, F.lit(spread))
        least = F.lit(float("-inf")) if name in UPPER_ONLY else low - width
        limits.append(F.struct(least.alias("least"), (high + width).alias("most")).alias(name))
    return joined.select("own.lang", "own.source", F.struct(*limits).alias("limits"))


def judged(
    measured: DataFrame,
    measures: str = "measures",
    lang: str = "lang",
    source: str = "source",
    least_rows: int = 200,
    reach: float = 6.0,
    into: str = "kept",
) -> DataFrame:
    """Add the verdict to documents that have their measures.

    ``measured`` is read twice, so pass a saved table. NULL language or source
    is a group like any other.
    """
    limits = saved(thresholds(measured, measures, lang, source, least_rows, reach), "quality-thresholds")
    if limits.count() <= MAX_BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    given = measured.alias("given")
    groups = F.col(f"given.{lang}").eqNullSafe(F.col("limit.lang")) & F.col(f"given.{source}").eqNullSafe(
        F.col("limit.source")
    )
    inside = F.lit(True)
    for name, value in _shares(F.col(f"given.{measures}")).items():
        limit = F.col("limit.limits")[name]
        inside = inside & value.between(limit["least"], limit["most"])
    verdict = ~failed_fixed_rules(F.col(f"given.{measures}")) & F.coalesce(inside, F.lit(True))
    return given.join(limits.alias("limit"), groups, "left").select("given.*", verdict.alias(into))


def passing(documents: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that pass every rule, with their columns unchanged."""
    measures, kept = free_names(documents, "_measures", "_kept")
    measured = saved(text_measures(documents, text, measures), "quality-measures")
    return judged(measured, measures, into=kept, **options).where(F.col(kept)).select(
        *[F.col(f"`{c}`") for c in documents.columns]
    )
