"""Type-2 history: apply an extract to a versioned table, and keep the table between runs.

A version row carries the business key, the tracked columns, ``valid_from``,
``valid_to`` (inclusive; open versions end 9999-12-31) and ``is_current``.
Applying an extract is one full outer join of the open versions with the
extract on the key: a new key opens a version, a change in a checked column
closes the open version the day before the extract date and opens another,
and other columns are overwritten on the open version only. Closed versions
are never touched again, so a run only needs the open versions and the
extract, and only stores what it changed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.columns import OPEN_END

VALIDITY = ["valid_from", "valid_to", "is_current"]
WHOLE = "whole"


def _changed(check_cols: list[str]) -> Column:
    diffs = [~F.col(f"c.{c}").eqNullSafe(F.col(f"i.{c}")) for c in check_cols]
    return reduce(lambda a, b: a | b, diffs)


def extract_changes(
    current: DataFrame,
    extract: DataFrame,
    key: str,
    check_cols: list[str],
    as_of: dt.date,
    first_valid_from: str | None = None,
    only_changed: bool = False,
) -> DataFrame:
    """Open versions after the extract, plus the versions it closes.

    With ``only_changed`` open versions that stay as they were are left out.

    ``current`` holds the open versions (one per key), ``extract`` one row per
    key with the same attribute columns. Each joined row yields its open
    version and, on a change, also the version it closes; one pass over the
    join, no union of branches.
    """
    attrs = list(extract.columns)
    as_of_lit = F.lit(as_of)
    open_end = F.lit(OPEN_END).cast("date")
    joined = current.alias("c").join(
        extract.alias("i"), F.col(f"c.{key}") == F.col(f"i.{key}"), "full"
    )
    in_c = F.col(f"c.{key}").isNotNull()
    in_i = F.col(f"i.{key}").isNotNull()
    changed = in_c & in_i & _changed(check_cols)
    # A second change on the day a version opened replaces that version.
    same_day = F.col("c.valid_from") == as_of_lit
    close_and_open = changed & ~same_day
    start_new = F.col(f"i.{first_valid_from}") if first_valid_from else as_of_lit

    def version(side: str, valid_from: Column, valid_to: Column, is_current: bool) -> Column:
        return F.struct(
            *[F.col(f"{side}.{a}").alias(a) for a in attrs],
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
            F.lit(is_current).alias("is_current"),
        )

    same = in_c & in_i & ~_changed([c for c in attrs if c != key])
    untouched = ~in_i | same if only_changed else F.lit(False)
    open_version = (
        F.when(untouched, None)
        .when(~in_i, version("c", F.col("c.valid_from"), F.col("c.valid_to"), True))
        .when(~in_c, version("i", start_new, open_end, True))
        .when(close_and_open, version("i", as_of_lit, open_end, True))
        .otherwise(version("i", F.col("c.valid_from"), open_end, True))
    )
    closed_version = F.when(
        close_and_open, version("c", F.col("c.valid_from"), F.date_sub(as_of_lit, 1), False)
    )
    rows = joined.select(F.explode(F.array(open_version, closed_version)).alias("v"))
    return rows.filter(F.col("v").isNotNull()).select("v.*")


def apply_extract(
    history: DataFrame,
    extract: DataFrame,
    key: str,
    check_cols: list[str],
    as_of: dt.date,
    first_valid_from: str | None = None,
) -> DataFrame:
    """The whole history after applying ``extract`` (one row per key) dated ``as_of``.

    A new key's first version starts at ``first_valid_from`` (a column of the
    extract) or else at ``as_of``. A key missing from the extract stays as it
    is. Reapplying the same extract changes nothing.
    """
    attrs = list(extract.columns)
    closed = history.filter(~F.col("is_current")).select(*attrs, *VALIDITY)
    current = history.filter(F.col("is_current"))
    return closed.unionByName(
        extract_changes(current, extract, key, check_cols, as_of, first_valid_from)
    )


class HistoryStore:
    """A versioned table kept between runs that stores only what each run changed.

    A run writes the versions it opened, closed or overwrote to a folder of its own under
    ``<root>/runs`` and commits by creating the marker ``<root>/applied/<date>.<kind>.<id>``. Creating
    a file is atomic, so readers never see half a run. They merge the runs: of several rows for the
    same key and start, that of the newest run counts. Every so often a run stores the whole history
    instead, so that no more than ``runs_merged`` runs are ever merged. A run of an extract without
    news stores no row.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, runs_merged: int = 24):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.runs_merged = runs_merged
        validity = [T.StructField(n, t()) for n, t in zip(VALIDITY, (T.DateType, T.DateType, T.BooleanType), strict=True)]
        self.schema = T.StructType([*schema.fields, *validity])
        self.columns = self.schema.fieldNames()

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _runs(self) -> list[str]:
        """Markers of the committed runs, oldest first."""
        folder, fs = self._path("applied")
        return sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []

    def applied_dates(self) -> list[dt.date]:
        """Extract dates already applied, oldest first."""
        return [dt.date.fromisoformat(run.partition(".")[0]) for run in self._runs()]

    def _merged(self, runs: list[str], only_current: bool = False) -> DataFrame:
        """The versions after the given runs."""
        whole = max((k for k, run in enumerate(runs) if f".{WHOLE}." in run), default=0)
        runs = runs[whole:]
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField("applied_on", T.DateType())])
        rows = self.spark.read.schema(stored).parquet(*[f"{self.root}/runs/{run}" for run in runs])
        if only_current:
            # Versions that were closed in the first of these runs stay closed.
            first = dt.date.fromisoformat(runs[0].partition(".")[0])
            rows = rows.where(F.col("is_current") | (F.col("applied_on") > F.lit(first)))
        if len(runs) > 1:
            newest = F.max_by(F.struct(*self.columns), "applied_on").alias("v")
            rows = rows.groupBy(self.key, "valid_from").agg(newest).select("v.*")
        rows = rows.select(*self.columns)
        return rows.where("is_current") if only_current else rows

    def current(self) -> DataFrame:
        """Open versions after the newest applied run."""
        return self._merged(self._runs(), only_current=True)

    def snapshot(self) -> DataFrame:
        """The history as readers see it: every closed version and the open ones."""
        return self._merged(self._runs())

    def apply(
        self,
        extract: DataFrame,
        check_cols: list[str],
        as_of: dt.date,
        first_valid_from: str | None = None,
    ) -> bool:
        """Apply one extract as one run; returns False when it was already applied.

        An extract older than the newest applied one is rejected: history cannot
        be rewritten backwards.
        """
        runs, dates = self._runs(), self.applied_dates()
        if as_of in dates:
            return False
        if dates and as_of < dates[-1]:
            raise ValueError(f"extract of {as_of} is older than the last applied one, {dates[-1]}")
        since_whole = next((n for n, run in enumerate(reversed(runs)) if f".{WHOLE}." in run), len(runs))
        kind = WHOLE if since_whole >= self.runs_merged - 1 else "changes"
        if kind == WHOLE:
            rows = apply_extract(self._merged(runs), extract, self.key, check_cols, as_of, first_valid_from)
        else:
            current = self._merged(runs, only_current=True)
            rows = extract_changes(current, extract, self.key, check_cols, as_of, first_valid_from, only_changed=True)
        run = f"{as_of.isoformat()}.{kind}.{uuid.uuid4().hex[:12]}"
        rows.select(*self.columns, F.lit(as_of).alias("applied_on")).write.parquet(f"{self.root}/runs/{run}")
        marker, fs = self._path(f"applied/{run}")
        fs.create(marker, False).close()
        return True
