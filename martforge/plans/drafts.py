"""Drafting data checks for raw tables from what the tables hold."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import written_once
from martforge.sources.landing import union_all

LEAST_COVERAGE = 0.99
Place = tuple[str, str, str]  # table, column and its type


def value_counts(tables: Mapping[str, DataFrame], places: Sequence[Place]) -> DataFrame:
    """(type, place, value, n): how many rows of each column hold each value.

    Exactly repeated rows count once. Values are compared as text within their type, which keeps
    different values apart. Types and columns go by their number, as every value carries them.
    Counting starts before the shuffle, so a value in most rows is one row per task.
    """
    types = sorted({kind for _, _, kind in places})
    cells = []
    for name, rows in tables.items():
        columns = [
            F.struct(F.lit(types.index(kind)).alias("type"), F.lit(number).alias("place"), F.col(column).cast("string").alias("value"))
            for number, (table, column, kind) in enumerate(places)
            if table == name
        ]
        cells.append(rows.distinct().select(F.inline(F.array(*columns))))
    return union_all(cells).groupBy("value", "type", "place").agg(F.count(F.lit(1)).alias("n"))


def drafted_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Checks that the tables pass today: filled columns, unique columns and references between columns.

    A column refers to another one of the same type, which is filled and unique, if at least 99% of
    its rows with a value find that value there. ``coverage`` is that share. Columns without any
    value get no check.
    """
    places = [(name, field.name, field.dataType.simpleString()) for name, rows in tables.items() for field in rows.schema]
    counts = written_once(value_counts(tables, places), "value-counts")
    filled = F.isnotnull("value")
    columns = counts.groupBy("type", "place").agg(
        F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("n_filled"),
        (F.count_if(~filled) == 0).alias("not_null"),
        F.coalesce(F.max(F.when(filled, F.col("n"))) == 1, F.lit(False)).alias("unique"),
    ).where("n_filled > 0")
    names = [(number, table, column) for number, (table, column, _) in enumerate(places)]
    names = counts.sparkSession.createDataFrame(names, "place int, table_name string, column_name string")
    # One row per column of the tables: always small enough to broadcast.
    columns = written_once(columns.join(F.broadcast(names), "place"), "columns")
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("parent_table", "string"), ("parent_column", "string"), ("coverage", "double"))]
    own = [columns.where(kind).select(F.lit(kind).alias("kind"), "table_name", "column_name", *none) for kind in ("not_null", "unique")]

    # A parent holds each value once, so a value meets as many rows as the tables have columns, at most.
    parents = columns.where("not_null AND unique")
    values = counts.where(filled).join(F.broadcast(parents.select("type").distinct()), "type", "left_semi")
    held = values.join(F.broadcast(parents.select("place")), "place", "left_semi").select("value", "type", F.col("place").alias("parent"))
    found = values.join(held, ["value", "type"]).where("place <> parent").groupBy("place", "parent").agg(F.sum("n").alias("n_found"))
    coverage = F.col("n_found") / F.col("n_filled")
    # Compared as whole numbers, so that exactly 99% counts.
    covered = F.col("n_found") * 100 >= F.col("n_filled") * round(LEAST_COVERAGE * 100)
    of_parent = parents.select(F.col("place").alias("parent"), F.col("table_name").alias("parent_table"), F.col("column_name").alias("parent_column"))
    references = found.join(F.broadcast(columns), "place").where(covered).join(F.broadcast(of_parent), "parent").select(
        F.lit("relationships").alias("kind"), "table_name", "column_name", "parent_table", "parent_column", coverage.alias("coverage")
    )
    return union_all([*own, references])
