"""Generic data checks. Each returns the rows that should not exist: no rows means pass.

The checks work on any DataFrame. Row-level checks are filters; key checks
group on the key (partial aggregation keeps hot keys cheap); relationship
checks are anti-joins; total checks compare two one-row aggregates.
"""

from __future__ import annotations

import decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.columns import col_of
from martforge.session import spread


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """(unique_field, n_records) for values held by two or more rows; NULLs are ignored.

    Values that should be unique hardly repeat, so they are dealt out before they are counted.
    """
    return (
        spread(df.select(column).filter(F.col(column).isNotNull()), column)
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
        .withColumn("unique_field", F.col("unique_field").cast("string"))
    )


def unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """(columns..., n_records) for tuples held by two or more rows; NULLs group together."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """(value_field, n_records) per value outside ``values``; NULL passes."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).cast("string").alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """``from_field`` once per child row whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    orphans = child.filter(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )
    return orphans.select(F.col(column).cast("string").alias("from_field"))


def positive_value(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is zero, negative or NULL (NULL fails here)."""
    return df.filter(F.coalesce(F.col(column) <= 0, F.lit(True)))


def breaks(predicate: Column) -> Column:
    """True when a CHECK predicate is false; a NULL predicate passes."""
    return ~F.coalesce(predicate, F.lit(True))


def check_constraint(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows breaking a CHECK predicate; NULL passes, as in a CHECK constraint."""
    return df.filter(breaks(predicate))


def broken_rules(rules: dict[str, Column]) -> Column:
    """Array of the names of the rules a row breaks (empty when it passes all)."""
    flagged = [F.when(breaks(pred), F.lit(name)) for name, pred in rules.items()]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


def _tolerance(tol: float) -> Column:
    # An exact decimal, so a difference of exactly ``tol`` compares as equal.
    return F.lit(decimal.Decimal(str(tol)))


def measure_equals_parts(df: DataFrame, measure: str, parts: Column, tol: float = 0.01) -> DataFrame:
    """Rows where ``measure`` differs from ``parts`` by more than ``tol``; NULLs are skipped."""
    diff = F.abs(F.col(measure) - parts)
    return df.filter(diff.isNotNull() & (diff > _tolerance(tol)))


def _total(df: DataFrame, value: Column, name: str) -> DataFrame:
    return df.agg(F.coalesce(F.sum(value), F.lit(0)).cast("decimal(18,2)").alias(name))


def totals_differ(
    left: DataFrame,
    left_value: str | Column,
    left_name: str,
    right: DataFrame,
    right_value: str | Column,
    right_name: str,
    tol: float = 0.01,
) -> DataFrame:
    """One row with both totals when they differ by more than ``tol``, else no row.

    A total over no rows is 0, so an empty side still compares.
    """
    a = _total(left, col_of(left_value), left_name)
    b = _total(right, col_of(right_value), right_name)
    # Both sides are one-row aggregates: this cross join is one row by one row.
    both = a.crossJoin(b)
    return both.filter(F.abs(F.col(left_name) - F.col(right_name)) > _tolerance(tol))


def no_fan_out(
    fact: DataFrame,
    other: DataFrame,
    on: str,
    measure: str,
    tol: float = 0.01,
) -> DataFrame:
    """Both totals when a left join to ``other`` changes the measure's sum."""
    joined = fact.select(on, measure).join(other.select(on), on, "left")
    return totals_differ(fact, measure, "before_total", joined, measure, "after_total", tol)


def flag_matches_presence(df: DataFrame, flag: str, column: str) -> DataFrame:
    """Rows whose boolean flag disagrees with ``column`` being present."""
    return df.filter(F.col(flag) != F.col(column).isNotNull())


def unknown_member_share(
    fact: DataFrame, fact_name: str, keys: list[str], max_share: float = 0.01, unknown: str = "-1"
) -> DataFrame:
    """(fact_name, total_rows, unknown_rows) when over ``max_share`` of rows hit the unknown key."""
    any_unknown = reduce(lambda a, b: a | b, [F.col(k) == unknown for k in keys])
    counts = fact.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(any_unknown).alias("unknown_rows")
    )
    share = F.try_divide(F.col("unknown_rows").cast("double"), F.col("total_rows").cast("double"))
    return counts.filter(F.coalesce(share > F.lit(max_share), F.lit(False))).select(
        F.lit(fact_name).alias("fact_name"), "total_rows", "unknown_rows"
    )


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with the NULL count of each column, from a single scan."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
