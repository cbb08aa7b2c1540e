"""Generic dimension operators: key lookups, unknown members, compact keys.

These work on any fact and dimension DataFrames. Joins are plain equi-joins;
Spark's adaptive execution broadcasts a side when its measured size allows and
splits hot keys of the fact side, so nothing here forces a strategy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.columns import UNKNOWN_KEY
from martforge.session import checkpoint_root


def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str],
    key: str,
    alias: str | None = None,
    current_only: bool = False,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Attach ``dim.key`` to each fact row by business key without dropping rows.

    ``columns`` come along from the same join, NULL where there is no match.

    A fact row with no matching dimension row gets the unknown key '-1'. The
    dimension must be unique on ``on`` (restricted to current versions when
    ``current_only``), so the join never multiplies fact rows.
    """
    cols = [on] if isinstance(on, str) else list(on)
    side = dim.filter(F.col("is_current")) if current_only else dim
    out_name = alias or key
    side = side.select(*cols, F.col(key).alias(out_name), *columns)
    return fact.join(side, cols, "left").withColumn(
        out_name, F.coalesce(F.col(out_name), F.lit(UNKNOWN_KEY))
    )


# Size of the filter that picks rows by hashed key: at most a million numbers, whatever the number of keys.
FILTER_BITS = 1 << 26


def mark_likely(rows: DataFrame, keys: DataFrame, on: str, mark: str) -> DataFrame:
    """Mark all rows whose key is among the given ones, and few others, without a shuffle of the rows.

    Every task gets a bitmap of the hashed keys. A row whose bit another key has set is marked too, so a
    join that has to be exact comes after it, on far fewer rows.
    """
    place = F.pmod(F.xxhash64(on), F.lit(FILTER_BITS))
    bit = "shiftleft(1L, cast(_place & 63 AS int))"
    spots = keys.select(place.alias("_place"))
    words = spots.groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.bit_or(F.expr(bit)).alias("_bits"))
    placed = rows.withColumn("_place", place).withColumn("_word", F.shiftright("_place", 6))
    found = placed.join(F.broadcast(words), "_word", "left")  # at most FILTER_BITS / 64 rows: bounded, so broadcast
    return found.select(*rows.columns, F.expr(f"coalesce(_bits & {bit}, 0L) != 0").alias(mark))


def likely_among(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """All rows whose key is among the given ones, and few others; see :func:`mark_likely`."""
    return mark_likely(rows, keys, on, "_likely").where("_likely").drop("_likely")


def _default_value(field: T.StructField, policy: str):
    dtype = field.dataType
    if policy == "null":
        return None
    if isinstance(dtype, (T.IntegralType, T.DecimalType, T.FractionalType)):
        return 0
    if isinstance(dtype, T.DateType):
        return dt.date(1900, 1, 1)
    return None


def unknown_member_row(
    dim: DataFrame,
    key: str,
    text_ids: tuple[str, ...] = (),
    overrides: dict | None = None,
    policy: str = "typed",
) -> DataFrame:
    """The one-row unknown member matching ``dim``'s schema.

    ``key`` is '-1', text id columns are 'UNK' and other text is 'unknown'.
    With ``policy='typed'`` numbers are 0 and dates 1900-01-01; with
    ``policy='null'`` every non-text attribute is NULL. ``overrides`` wins.
    """
    overrides = dict(overrides or {})
    cols: list[Column] = []
    for field in dim.schema.fields:
        name = field.name
        if name in overrides:
            value = overrides[name]
        elif name == key:
            value = UNKNOWN_KEY
        elif isinstance(field.dataType, T.StringType):
            value = "UNK" if name in text_ids else "unknown"
        else:
            value = _default_value(field, policy)
        cols.append(F.lit(value).cast(field.dataType).alias(name))
    return dim.sparkSession.range(1).select(*cols)


def with_unknown_member(
    dim: DataFrame,
    key: str,
    text_ids: tuple[str, ...] = (),
    overrides: dict | None = None,
    policy: str = "typed",
) -> DataFrame:
    """The dimension plus its unknown member, the target of failed lookups."""
    return dim.unionByName(unknown_member_row(dim, key, text_ids, overrides, policy))


def with_integer_key(
    df: DataFrame,
    order_by: list[str],
    key_name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 1, 2, 3, ... in ``order_by`` order without a global window.

    Rows are range-partitioned on the ordering columns and sorted within each
    partition; each row's position is its partition's offset (rows in all
    earlier partitions) plus its place inside the partition. The numbered
    frame is checkpointed so a recomputed task can never renumber rows. Only
    the per-partition counts, one row per partition, are combined.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    rowid = F.monotonically_increasing_id()
    tagged = ordered.withColumn("_rowid", rowid)
    tagged = tagged.withColumn("_part", F.shiftright("_rowid", 33)).withColumn(
        "_pos", F.col("_rowid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a running total over them stays tiny.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(key_name, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
        .drop("_rowid", "_part", "_pos", "_offset")
    )


def lookup_as_of(
    fact: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    columns: list[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Give each fact row the version of its key valid on its date.

    An equi-join on the business key with a range condition on the validity
    dates (inclusive at both ends); versions of one key never overlap, so at
    most one matches and fact rows are never multiplied. A row with no valid
    version keeps NULL version columns.
    """
    v = versions.select(
        F.col(key).alias("_v_key"),
        F.col(valid_from).alias("_v_from"),
        F.col(valid_to).alias("_v_to"),
        *[F.col(c).alias(f"_v_{c}") for c in columns],
    )
    cond = (
        (F.col(key) == F.col("_v_key"))
        & (F.col(date_col) >= F.col("_v_from"))
        & (F.col(date_col) <= F.col("_v_to"))
    )
    joined = fact.join(v, cond, "left")
    for c in columns:
        joined = joined.withColumnRenamed(f"_v_{c}", c)
    return joined.drop("_v_key", "_v_from", "_v_to")
