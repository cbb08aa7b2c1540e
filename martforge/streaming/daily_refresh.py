"""Keep a day-grained mart current from a stream of fact rows.

Each micro-batch holds only rows the stream has not seen before (the stream
drops replays with Spark's own deduplication state before this point). The
batch is written to a ledger folder of its own, ``<root>/ledger/batch_id=N``,
partitioned by month. Then only the days the batch touched are recomputed
from the whole ledger and written over those days of ``<root>/mart``, which is
partitioned by day. Nothing is read from the mart, so a stop during the write
harms no other day, and the restarted batch writes its days again: no row is
lost or counted twice, and a late row just recomputes its own day. Only the
list of touched days, bounded by the calendar, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martforge.sources.landing import path_exists

MONTH = "activity_month"


class DailyRefresh:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        to_fact: Callable[[DataFrame], DataFrame],
        aggregate: Callable[[DataFrame], DataFrame],
        raw_schema: StructType,
        day_col: str = "activity_date",
    ):
        """``to_fact`` turns new raw rows into dated fact rows (with ``day_col``);
        ``aggregate`` turns all fact rows of some days into the mart rows of those days.
        ``raw_schema`` is that of the raw rows."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.to_fact = to_fact
        self.aggregate = aggregate
        self.raw_schema = raw_schema
        self.day_col = day_col

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    @property
    def mart_path(self) -> str:
        return f"{self.root}/mart"

    def _month(self) -> F.Column:
        return F.trunc(F.col(self.day_col), "month")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Rebalance by month: adaptive execution merges small months into few
        # files and splits a hot one into pieces of the advisory size.
        facts = self.to_fact(batch).withColumn(MONTH, self._month()).hint("rebalance", MONTH)
        batch_folder = f"{self.ledger_path}/batch_id={batch_id}"
        # Only a replay of this same batch can have left this folder behind.
        facts.write.mode("overwrite").partitionBy(MONTH).parquet(batch_folder)
        # A batch may hold nothing new; its folder then has no file to infer a schema from.
        written = self.spark.read.schema(facts.schema).parquet(batch_folder)
        days = [r[0] for r in written.select(self.day_col).distinct().collect()]
        if not days:
            return
        months = sorted({d.replace(day=1) for d in days})
        ledger = self.spark.read.schema(facts.schema.add("batch_id", "long")).parquet(self.ledger_path).filter(
            (F.col("batch_id") <= F.lit(batch_id))
            & F.col(MONTH).isin(months)
            & F.col(self.day_col).isin(days)
        )
        fresh = self.aggregate(ledger.drop("batch_id", MONTH))
        (
            fresh.hint("rebalance", self.day_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.day_col)
            .parquet(self.mart_path)
        )

    def mart(self) -> DataFrame:
        """The mart so far; empty while no row has counted."""
        none = self.aggregate(self.to_fact(self.spark.createDataFrame([], self.raw_schema)))
        if not path_exists(self.spark, self.mart_path):
            return none
        return self.spark.read.schema(none.schema).parquet(self.mart_path).select(*none.columns)
