"""Word and table helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.session import scratch_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is.

    ``translate`` does this for any text but is slow; for pure ASCII text the
    much faster ``lower`` gives the same.
    """
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The words between separators; NULL text has none."""
    return computed_once(text, F.array_remove(F.split(text, separators), ""))


def computed_once(text: Column, found: Column) -> Column:
    """An array of strings found in a text, none in NULL.

    The optimizer moves filters below the column they test, and would copy the
    search into them, once per array element. It leaves columns alone that are
    not deterministic, such as a row number; that this is never negative
    changes no value.
    """
    numbered = F.monotonically_increasing_id() >= 0
    return F.when(text.isNotNull() & numbered, found).otherwise(F.array().cast("array<string>"))


def free_names(frame: DataFrame, *names: str) -> Sequence[str]:
    """The names, each with underscores added until no column of the frame has it."""
    taken = {c.lower() for c in frame.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        free.append(name)
    return free


def saved(frame: DataFrame, label: str) -> DataFrame:
    """Write the rows once to the shared checkpoint folder and read them back.

    Later steps then start from files that survive lost executors. Nothing reads
    the shuffle files of the write again, so Spark removes them when it is done.
    """
    path, conf = scratch_path(frame.sparkSession, label), frame.sparkSession.conf
    before = conf.get(REMOVE_SHUFFLES, None)
    conf.set(REMOVE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        if before is None:
            conf.unset(REMOVE_SHUFFLES)
        else:
            conf.set(REMOVE_SHUFFLES, before)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
