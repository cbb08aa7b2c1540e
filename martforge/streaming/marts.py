"""Streaming forms of the hourly payment mart and the merchant daily mart.

Raw rows arrive as Parquet files in a folder, in any order and batching. Replays
are dropped by key with Spark's streaming deduplication, whose state lives in
the query's checkpoint (RocksDB when the session selects it), with no watermark:
a late row is never dropped, it updates its own day. Dimension tables are
static. Progress is saved in the checkpoint, so a restarted query continues
where it stopped without counting a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge.functions.columns import UNKNOWN_KEY, round_money
from martforge.plans import dimensions, facts, staging
from martforge.plans.dimensions import DEFAULT_CALENDAR, Calendar
from martforge.sources.landing import SourceTables
from martforge.sources.schemas import ORDER_ITEMS, PAYMENTS
from martforge.streaming.daily_refresh import DailyRefresh

def _start(
    stream: DataFrame,
    refresh: DailyRefresh,
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(refresh.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _read_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def hourly_payments(
    spark: SparkSession,
    payments_folder: str,
    static: SourceTables,
    root: str,
    checkpoint: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, DailyRefresh]:
    """Start the hourly payment mart stream; its mart is at ``DailyRefresh.mart_path``."""
    stg_orders = staging.stg_orders(static.shop_orders)
    dim_dates = dimensions.dim_dates(spark, calendar)

    def to_fact(batch: DataFrame) -> DataFrame:
        fct = facts.fct_transactions(staging.stg_transactions(batch), stg_orders, None, calendar)
        dated = fct.filter(F.col("date_key") != UNKNOWN_KEY).join(
            F.broadcast(dim_dates.select("date_key", "date_day")), "date_key"
        )
        return dated.select(
            F.col("date_day").alias("activity_date"),
            F.col("time_key").alias("hour_24"),
            "order_id",
            "is_approved",
            "is_declined",
            "approved_amount",
            "declined_amount",
        )

    def aggregate(rows: DataFrame) -> DataFrame:
        return rows.groupBy("activity_date", "hour_24").agg(
            F.count(F.lit(1)).alias("attempts"),
            F.sum("is_approved").cast("bigint").alias("approvals"),
            F.sum("is_declined").cast("bigint").alias("declines"),
            round_money(F.sum("approved_amount")).alias("approved_amount"),
            round_money(F.sum("declined_amount")).alias("declined_amount"),
            F.count_distinct("order_id").alias("orders_touched"),
        )

    refresh = DailyRefresh(spark, root, to_fact, aggregate, PAYMENTS)
    stream = _read_stream(spark, payments_folder, PAYMENTS, files_per_batch).dropDuplicates(["txn_id"])
    return _start(stream, refresh, checkpoint, available_now), refresh


def merchant_daily(
    spark: SparkSession,
    order_items_folder: str,
    static: SourceTables,
    root: str,
    checkpoint: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, DailyRefresh]:
    """Start the merchant daily sales stream; re-sent (order_id, line_no) rows count once."""
    stg_orders = staging.stg_orders(static.shop_orders)
    stg_products = staging.stg_products(static.products)
    stg_merchants = staging.stg_merchants(static.merchants)
    dim_dates = dimensions.dim_dates(spark, calendar)

    def to_fact(batch: DataFrame) -> DataFrame:
        lines = facts.order_line_fact(
            staging.stg_order_items(batch),
            stg_orders,
            stg_products,
            stg_merchants,
            None,
            None,
            calendar,
        )
        settled = lines.filter(F.col("is_settled") & (F.col("date_key") != UNKNOWN_KEY))
        dated = settled.join(F.broadcast(dim_dates.select("date_key", "date_day")), "date_key")
        return dated.select(
            F.col("date_day").alias("activity_date"),
            "merchant_id",
            "order_id",
            "units",
            "net_amount",
            "commission_amount",
            "margin_amount",
        )

    def aggregate(rows: DataFrame) -> DataFrame:
        return rows.groupBy("activity_date", "merchant_id").agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("units").cast("bigint").alias("units"),
            round_money(F.sum("net_amount")).alias("net_revenue"),
            round_money(F.sum("commission_amount")).alias("commission"),
            round_money(F.sum("margin_amount")).alias("margin"),
        )

    refresh = DailyRefresh(spark, root, to_fact, aggregate, ORDER_ITEMS)
    stream = _read_stream(spark, order_items_folder, ORDER_ITEMS, files_per_batch).dropDuplicates(
        ["order_id", "line_no"]
    )
    return _start(stream, refresh, checkpoint, available_now), refresh


HOURLY_COLUMNS = [
    "activity_date",
    "hour_24",
    "attempts",
    "approvals",
    "declines",
    "approved_amount",
    "declined_amount",
    "orders_touched",
]
MERCHANT_DAILY_COLUMNS = ["activity_date", "merchant_id", "orders", "units", "net_revenue", "commission", "margin"]


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; raise its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
