"""Appending late rows to a fact without duplicating what is already loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martforge.sources.landing import path_exists


def append_unseen(new_rows: DataFrame, target: str, key: list[str]) -> None:
    """Append rows whose key is not in the table at ``target`` yet; each key once.

    Rows sharing a key are copies, so keeping one of them loses nothing. The
    table is only ever appended to; loaded rows are never rewritten, and
    running the same batch again appends nothing.
    """
    spark = new_rows.sparkSession
    fresh = new_rows.dropDuplicates(key)
    if path_exists(spark, target):
        loaded = spark.read.parquet(target).select(*key)
        fresh = fresh.join(loaded, key, "left_anti")
    fresh.write.mode("append").parquet(target)
