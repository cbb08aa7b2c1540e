"""Merchant history from the monthly merchant extracts, and sales dated against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.columns import UNKNOWN_KEY, round_money, surrogate_key
from martforge.operators.history import HistoryStore
from martforge.operators.lookups import lookup_as_of
from martforge.plans.facts import FCT_ORDER_ITEMS_COLUMNS
from martforge.sources.schemas import MERCHANT_FEED

MERCHANT_CHECK_COLUMNS = ["merchant_tier", "commission_pct", "merchant_name"]
SNAPSHOT_COLUMNS = [
    "merchant_version_sk",
    "merchant_id",
    "merchant_name",
    "merchant_category",
    "merchant_country",
    "merchant_tier",
    "commission_pct",
    "joined_on",
    "valid_from",
    "valid_to",
    "is_current",
]


def merchant_extract(merchant_feed: DataFrame) -> DataFrame:
    """The feed renamed like stg_merchants, keeping its feed_date."""
    return merchant_feed.select(
        "feed_date",
        "merchant_id",
        "merchant_name",
        F.col("category").alias("merchant_category"),
        F.col("country").alias("merchant_country"),
        F.col("tier").alias("merchant_tier"),
        "commission_pct",
        F.col("joined_date").alias("joined_on"),
    )


def merchant_store(spark: SparkSession, root: str) -> HistoryStore:
    """The merchant history kept at ``root``, one run per applied extract."""
    empty_feed = spark.createDataFrame([], MERCHANT_FEED)
    return HistoryStore(spark, root, merchant_extract(empty_feed).drop("feed_date").schema, "merchant_id")


def apply_merchant_extracts(store: HistoryStore, merchant_feed: DataFrame) -> list:
    """Apply each feed date not yet applied, oldest first; returns the dates applied now.

    Only the list of feed dates (one per extract) reaches the driver.
    """
    extracts = merchant_extract(merchant_feed)
    dates = [r["feed_date"] for r in extracts.select("feed_date").distinct().orderBy("feed_date").collect()]
    applied = []
    for day in dates:
        batch = extracts.filter(F.col("feed_date") == F.lit(day)).drop("feed_date").dropDuplicates()
        if store.apply(batch, MERCHANT_CHECK_COLUMNS, day, "joined_on"):
            applied.append(day)
    return applied


def merchant_versions(store: HistoryStore) -> DataFrame:
    """The snapshot with its version key: md5 of merchant_id and valid_from."""
    snap = store.snapshot()
    return snap.select(
        surrogate_key("merchant_id", "valid_from").alias("merchant_version_sk"), *snap.columns
    ).select(*SNAPSHOT_COLUMNS)


def order_lines_as_of_commission(enriched_lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Each line with the merchant version valid on its order date, and both commissions."""
    lines = enriched_lines.withColumn("order_date", F.to_date("ordered_at")).withColumnRenamed(
        "commission_amount", "commission_amount_now"
    )
    dated = lookup_as_of(
        lines,
        versions.select(
            "merchant_id",
            "valid_from",
            "valid_to",
            F.col("merchant_tier").alias("merchant_tier_then"),
            F.col("commission_pct").alias("commission_pct_then"),
        ),
        "merchant_id",
        "order_date",
        ["merchant_tier_then", "commission_pct_then"],
    )
    return dated.select(
        "order_id",
        "line_no",
        "merchant_id",
        "order_date",
        "net_amount",
        "merchant_tier_then",
        "commission_pct_then",
        round_money(F.col("net_amount") * F.col("commission_pct_then")).alias("commission_amount_then"),
        "commission_amount_now",
        "is_settled",
    )


def commission_at_historic_rates(lines_as_of: DataFrame) -> DataFrame:
    """Per merchant and order month: settled commission at the rate of the sale's time against today's."""
    settled = lines_as_of.filter(F.col("is_settled"))
    zero = F.lit(0).cast("decimal(18,2)")
    per_month = settled.groupBy("merchant_id", F.trunc("order_date", "month").alias("order_month")).agg(
        round_money(F.sum("net_amount")).alias("net_revenue"),
        F.coalesce(round_money(F.sum("commission_amount_then")), zero).alias("commission_then"),
        round_money(F.sum("commission_amount_now")).alias("commission_now"),
        F.count_if(F.col("commission_amount_then").isNull()).alias("lines_without_version"),
    )
    return per_month.withColumn(
        "difference", round_money(F.col("commission_now") - F.col("commission_then"))
    )


def merchant_tier_changes(versions: DataFrame) -> DataFrame:
    """Merchants moving between tiers, per month of the change and tier pair.

    A version whose tier differs from the merchant's previous version marks a
    move in the month it opened. The window runs per merchant, over that
    merchant's few versions only.
    """
    by_merchant = Window.partitionBy("merchant_id").orderBy("valid_from")
    moves = versions.select(
        "merchant_id",
        "valid_from",
        F.lag("merchant_tier").over(by_merchant).alias("from_tier"),
        F.col("merchant_tier").alias("to_tier"),
        F.lag("valid_from").over(by_merchant).alias("previous_from"),
    ).filter(F.col("previous_from").isNotNull() & ~F.col("from_tier").eqNullSafe(F.col("to_tier")))
    return moves.groupBy(
        F.trunc("valid_from", "month").alias("change_month"), "from_tier", "to_tier"
    ).agg(F.count(F.lit(1)).alias("merchants"))


def fct_order_items_versioned(order_line_fact: DataFrame, versions: DataFrame) -> DataFrame:
    """The order-line fact with the key and commission rate of the merchant version valid at the sale.

    A sale that no version covers points to '-1' and has no commission.
    """
    dated = lookup_as_of(
        order_line_fact.withColumn("order_date", F.to_date("ordered_at")),
        versions.select("merchant_id", "valid_from", "valid_to", "merchant_version_sk", "commission_pct"),
        "merchant_id",
        "order_date",
        ["merchant_version_sk", "commission_pct"],
    )
    commission = F.coalesce(round_money(F.col("net_amount") * F.col("commission_pct")), F.lit(0).cast("decimal(18,2)"))
    dated = dated.withColumns(
        {
            "merchant_version_sk": F.coalesce("merchant_version_sk", F.lit(UNKNOWN_KEY)),
            "commission_amount": commission,
        }
    )
    return dated.select(*["merchant_version_sk" if c == "merchant_sk" else c for c in FCT_ORDER_ITEMS_COLUMNS])


def revenue_by_tier_at_sale(lines_as_of: DataFrame, stg_merchants: DataFrame) -> DataFrame:
    """Settled revenue per month and tier: by the tier held at the sale, and by the tier held today."""
    month = F.trunc("order_date", "month").alias("order_month")
    tier_then = F.coalesce("merchant_tier_then", F.lit("unknown")).alias("tier_then")
    sums = lines_as_of.where("is_settled").groupBy("merchant_id", month, tier_then).agg(F.sum("net_amount").alias("net"))
    zero = F.lit(0)
    both = F.array(
        F.struct(F.col("tier_then").alias("merchant_tier"), F.col("net").alias("then"), zero.cast("decimal(28,2)").alias("now")),
        F.struct(F.col("merchant_tier"), zero.cast("decimal(28,2)").alias("then"), F.col("net").alias("now")),
    )
    tiers = sums.join(stg_merchants.select("merchant_id", "merchant_tier"), "merchant_id").select("order_month", F.inline(both))
    return tiers.groupBy("order_month", "merchant_tier").agg(
        round_money(F.sum("then")).alias("net_revenue_then"), round_money(F.sum("now")).alias("net_revenue_now")
    )
