"""Keeping the facts and the daily funnel current, batch by batch, without rebuilding the warehouse.

Every batch of new and corrected raw rows is kept in a folder of its own. A batch touches the days of
the orders, payments and carts it names. Only these days are computed again, from the raw rows, and
written over their partitions of the stored facts and then of the mart. Nothing is read from a table
that is being written, so a stop harms no other day and the batch can simply be applied again. A
marker per finished batch makes a later repeat do nothing.

A batch is small next to the rows before it. Those it needs are picked by their hashed keys where they
are read, so that the others aren't shuffled. The first load needs every row, and picks none.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.operators.lookups import likely_among
from martforge.plans import marts
from martforge.plans.warehouse import Warehouse
from martforge.sources.landing import SourceTables, path_exists, union_all
from martforge.sources.publish import COMPRESSION
from martforge.sources.schemas import RAW_TABLES

FACTS = ("fct_carts", "fct_order_items", "fct_transactions")
# What identifies a row whose newest arrival counts; cart items have no key, and all of them count.
ROW_KEYS = {"carts": ["cart_id"], "cart_items": [], "shop_orders": ["order_id"], "order_items": ["order_id", "line_no"], "payments": ["txn_id"]}
# The raw table and time that date each fact's rows.
DATED_BY = {"fct_carts": ("carts", "created_ts"), "fct_order_items": ("shop_orders", "order_ts"), "fct_transactions": ("payments", "txn_ts")}


class StarRefresh:
    def __init__(self, static: SourceTables, root: str):
        """``static`` serves users, merchants and products; everything kept between batches is under ``root``."""
        self.static = static
        self.spark = static.spark
        self.root = root.rstrip("/")
        wh = Warehouse(static)
        self.calendar, self.dim_dates = wh.calendar, wh.dim_dates
        self.schemas = {name: wh.model(name).schema for name in (*FACTS, "mart_funnel_daily")}

    def _marker(self, batch: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/applied/{batch}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _arrived(self, name: str) -> DataFrame:
        """All rows of a raw table so far, with the batch they came in."""
        schema = T.StructType([*RAW_TABLES[name].fields, T.StructField("batch", T.StringType())])
        return self.spark.read.schema(schema).parquet(f"{self.root}/raw/{name}")

    def _newest(self, name: str, among: DataFrame | None = None, on: str = "") -> DataFrame:
        """The raw rows that count. With ``among``, all with a key among the given ones, and maybe a few others."""
        rows = self._arrived(name)
        if among is not None:
            rows = likely_among(rows, among, on)
        if not ROW_KEYS[name]:
            return rows.drop("batch")
        # Ranked, not aggregated, so that columns nobody reads are left out of the shuffle.
        newest_first = Window.partitionBy(*ROW_KEYS[name]).orderBy(F.desc("batch"))
        return rows.withColumn("_rank", F.row_number().over(newest_first)).where("_rank = 1").drop("_rank", "batch")

    def _day(self, time: str) -> F.Column:
        return self.calendar.key(F.to_date(time))

    def _touched(self, batch: Mapping[str, DataFrame], pool: ThreadPoolExecutor, first: bool) -> dict[str, list[str]]:
        """Per fact, the date keys of the days it has to compute again: a bounded list."""
        arrived = {fact: self._arrived(table) for fact, (table, _) in DATED_BY.items()}
        if not first:
            orders = union_all([batch[name].select("order_id") for name in ("shop_orders", "order_items", "payments")]).distinct()
            carts = union_all([batch[name].select("cart_id") for name in ("carts", "cart_items", "shop_orders")]).distinct()
            for fact, rows in arrived.items():
                keys, on = (carts, "cart_id") if fact == "fct_carts" else (orders, "order_id")
                # Not a semi join: Spark would move it below the filter, and shuffle all rows.
                arrived[fact] = likely_among(rows, keys, on).join(keys, on)
        days = [rows.select(self._day(DATED_BY[fact][1]).alias("day")).distinct() for fact, rows in arrived.items()]
        found = pool.map(lambda frame: [row["day"] for row in frame.collect()], days)
        return dict(zip(arrived, found, strict=True))

    def _fact(self, name: str, days: list[str], first: bool) -> DataFrame:
        """One fact's rows of the given days, from the raw rows that these need."""
        table, time = DATED_BY[name]
        # Also rows that were corrected since: their key may have left these days, and the newest row tells.
        dated = None if first else self._arrived(table).where(self._day(time).isin(days))
        if name == "fct_carts":
            raw = {part: self._newest(part, dated, "cart_id") for part in ("carts", "cart_items", "shop_orders")}
        elif name == "fct_order_items":
            raw = {part: self._newest(part, dated, "order_id") for part in ("shop_orders", "order_items")}
        else:
            raw = {"payments": self._newest("payments", dated, "txn_id"), "shop_orders": self._newest("shop_orders", dated, "order_id")}
        return Warehouse(self.static.override(**raw), facts_by_day=True).model(name).where(F.col("date_key").isin(days))

    def _write_days(self, rows: DataFrame, name: str, by: str) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
        writer.partitionBy(by).parquet(f"{self.root}/{name}")

    def _stored(self, name: str) -> DataFrame:
        schema = self.schemas[name]
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}").select(*schema.fieldNames())

    def apply(self, batch_id: str, batch: Mapping[str, DataFrame]) -> bool:
        """Apply new and corrected rows of the five raw tables; False if the batch was applied before.

        Batch ids grow in the order of arrival: of two rows with the same key, the later one counts.
        """
        marker, fs = self._marker(batch_id)
        if fs.exists(marker):
            return False
        first = not path_exists(self.spark, f"{self.root}/applied")

        def keep(name: str) -> None:
            # Only an earlier try of this same batch can have left its folder behind.
            batch[name].write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{self.root}/raw/{name}/batch={batch_id}")

        def refresh(fact: str) -> None:
            if touched[fact]:
                self._write_days(self._fact(fact, touched[fact], first), fact, "date_key")

        with ThreadPoolExecutor(len(ROW_KEYS)) as pool:  # the tables don't depend on each other, nor do the facts
            list(pool.map(keep, ROW_KEYS))
            touched = self._touched(batch, pool, first)
            list(pool.map(refresh, FACTS))
        days = sorted({day for found in touched.values() for day in found})
        of_days = [self._stored(fact).where(F.col("date_key").isin(days)) for fact in FACTS]
        funnel = marts.mart_funnel_daily(*of_days, self.dim_dates)
        self._write_days(funnel.hint("rebalance", "activity_date"), "mart_funnel_daily", "activity_date")
        fs.create(marker, False).close()
        return True

    def funnel(self) -> DataFrame:
        """The daily funnel after the batches applied so far."""
        return self._stored("mart_funnel_daily")
