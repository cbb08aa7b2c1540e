"""Corrections on immutable tables: the changed table is a new DataFrame.

Parquet tables take no UPDATE or DELETE, so each correction returns the table
as it should be, for the caller to write to a new location. Key-set forms use
semi and anti joins, which Spark plans as shuffles or broadcasts by size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """INSERT ... SELECT: the table with ``rows`` added, matched by column name."""
    return table.unionByName(rows)


def update_where(df: DataFrame, condition: Column, values: dict[str, Column]) -> DataFrame:
    """Set ``values`` on the rows where ``condition`` is true; other rows are untouched.

    A NULL condition leaves the row as it is.
    """
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({name: F.when(hit, value).otherwise(F.col(name)) for name, value in values.items()})


def update_keys(df: DataFrame, keys: DataFrame, on: list[str], values: dict[str, Column]) -> DataFrame:
    """Set ``values`` on rows whose ``on`` columns appear in ``keys``."""
    marked = keys.select(*on).distinct().withColumn("_hit", F.lit(True))
    joined = df.join(marked, on, "left")
    return update_where(joined, F.col("_hit"), values).drop("_hit").select(*df.columns)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where ``condition`` is true; a NULL condition keeps the row."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def delete_keys(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Drop rows whose ``on`` columns appear in ``keys``."""
    return df.join(keys.select(*on), on, "left_anti")


def keep_keys(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Keep only rows whose ``on`` columns appear in ``keys``."""
    return df.join(keys.select(*on), on, "left_semi")
