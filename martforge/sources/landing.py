"""Reading raw tables by logical name, landing them and writing tables.

Every raw table is one Parquet dataset named after the table under a source
location. Reads check the stored schema against the declaration first (a
footer read, no data scan), so a missing table or a changed type fails loudly
instead of turning into NULLs or silent casts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.sources.schemas import RAW_TABLES


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    return stored.simpleString() == declared.simpleString()


def read_source(
    spark: SparkSession,
    location: str,
    name: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Scan a landed table by logical name under its declared schema.

    Columns come back in declared order. Extra stored columns are ignored; a
    missing column or a different type raises :class:`SchemaMismatch`.
    """
    declared = schema if schema is not None else RAW_TABLES[name]
    df = spark.read.parquet(table_path(location, name))
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{name}.{field.name} is missing")
        elif not _same_type(stored[field.name], field.dataType):
            problems.append(
                f"{name}.{field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


class SourceTables:
    """Lazy access to the raw tables under one location, by attribute name.

    ``SourceTables(spark, path).order_items`` reads and checks that table on
    first use and returns the same DataFrame afterwards.
    """

    def __init__(self, spark: SparkSession, location: str, schemas=None):
        self._spark = spark
        self._location = location
        self._schemas = dict(schemas or RAW_TABLES)
        self._frames: dict[str, DataFrame] = {}

    @property
    def spark(self) -> SparkSession:
        return self._spark

    @property
    def location(self) -> str:
        return self._location

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._schemas:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_source(
                self._spark, self._location, name, self._schemas[name]
            )
        return self._frames[name]

    def override(self, **frames: DataFrame) -> "SourceTables":
        """A copy that serves the given DataFrames in place of stored tables."""
        other = SourceTables(self._spark, self._location, self._schemas)
        other._frames = {**self._frames, **frames}
        return other


def null_count(df: DataFrame) -> Column:
    """Number of NULL cells in the current row, over all columns."""
    flags = [F.col(c).isNull().cast("int") for c in df.columns]
    return reduce(lambda a, b: a + b, flags) if flags else F.lit(0)


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """One row: table_name, row_count, null_cells, distinct_rows.

    One aggregation over all columns gives every figure: grouping by the whole
    row (NULLs equal each other) yields the distinct rows with their
    multiplicity, and a second, partial-aggregated pass sums them up.
    """
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    grouped = grouped.withColumn("_nulls", null_count(df))
    return grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.col("_n") * F.col("_nulls")), F.lit(0))
        .cast("bigint")
        .alias("null_cells"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select(F.lit(name).alias("table_name"), "row_count", "null_cells", "distinct_rows")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
) -> None:
    """Materialize a DataFrame as Parquet at a new location.

    By default an existing location is an error, so nothing a caller points
    at is ever deleted; a full refresh writes a new folder (see
    :class:`martforge.sources.publish.VersionedTables` for switching readers).
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def register_views(frames: dict[str, DataFrame]) -> None:
    """Expose DataFrames to ad-hoc SQL under their names."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)


def land_sources(
    spark: SparkSession,
    source_location: str,
    target_location: str,
    names: list[str] | None = None,
) -> DataFrame:
    """Land raw tables under their declared schemas and profile what arrived.

    Each table is read by logical name (schema checked), written unchanged to
    ``target_location/<name>.parquet``, and profiled from the landed copy. A
    full refresh lands into a new target location; an existing one is an
    error. Returns one row per table.
    """
    names = list(names or RAW_TABLES)
    profiles = []
    for name in names:
        df = read_source(spark, source_location, name)
        write_table(df, table_path(target_location, name))
        landed = read_source(spark, target_location, name)
        profiles.append(table_profile(name, landed))
    return union_all(profiles)
