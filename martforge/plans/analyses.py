"""Questions answered from the facts and marts.

Top-k answers sort with a tie-break on the key, so they are deterministic;
Spark plans ``orderBy().limit(k)`` as a per-partition top-k plus one small merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.columns import method_family, ratio, round_money
from martforge.session import written_once

PRIOR_START = dt.date(2026, 6, 2)
RECENT_START = dt.date(2026, 6, 16)
INCIDENT_DAY = dt.date(2026, 6, 10)


def revenue_summary(fct_order_items: DataFrame) -> DataFrame:
    """One row over settled lines: net revenue, settled orders, AOV and fact rows."""
    settled = fct_order_items.filter(F.col("is_settled"))
    totals = settled.agg(
        F.sum("net_amount").alias("_net"),
        F.count_distinct("order_id").alias("settled_orders"),
        F.count(F.lit(1)).alias("fact_rows"),
    )
    aov = F.round(F.try_divide(F.col("_net"), F.col("settled_orders")), 2).cast("double")
    return totals.select(
        round_money("_net").alias("net_revenue"),
        "settled_orders",
        aov.alias("aov"),
        "fact_rows",
    )


def merchant_drop(
    mart_merchant_daily: DataFrame,
    prior_start: dt.date = PRIOR_START,
    recent_start: dt.date = RECENT_START,
    k: int = 5,
) -> DataFrame:
    """The k merchants whose revenue fell most from the prior window to the recent one.

    The prior window is [prior_start, recent_start); the recent one has no
    upper bound. Revenues are rounded to whole units.
    """
    day = F.col("activity_date")
    recent = F.sum(F.when(day >= F.lit(recent_start), F.col("net_revenue")))
    prior = F.sum(
        F.when((day >= F.lit(prior_start)) & (day < F.lit(recent_start)), F.col("net_revenue"))
    )
    zero = F.lit(0).cast("decimal(18,0)")
    per_merchant = mart_merchant_daily.groupBy("merchant_id", "merchant_name").agg(
        F.coalesce(round_money(recent, 0), zero).alias("recent_revenue"),
        F.coalesce(round_money(prior, 0), zero).alias("prior_revenue"),
    )
    return (
        per_merchant.orderBy(
            (F.col("recent_revenue") - F.col("prior_revenue")).asc(), F.col("merchant_id").asc()
        )
        .limit(k)
        .select("merchant_id", "merchant_name", "recent_revenue", "prior_revenue")
    )


def peak_hours(mart_hourly_transactions: DataFrame, k: int = 6) -> DataFrame:
    """The k busiest hours of the day over all days, by attempts."""
    per_hour = mart_hourly_transactions.groupBy("hour_label", "daypart").agg(
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum("approvals").cast("bigint").alias("approvals"),
    )
    return per_hour.orderBy(F.col("attempts").desc(), F.col("hour_label").asc()).limit(k)


def peak_hour(v_hour_of_day: DataFrame) -> DataFrame:
    """Peak hour by attempts for all days, weekdays and weekends; ties to the lowest hour."""
    spark = v_hour_of_day.sparkSession
    scoped = v_hour_of_day.select(
        F.explode(
            F.array(
                F.lit("all"), F.when(F.col("is_weekend"), "weekend").otherwise("weekday")
            )
        ).alias("scope"),
        "hour_24",
        "attempts",
    )
    per_hour = scoped.groupBy("scope", "hour_24").agg(F.sum("attempts").alias("attempts"))
    best = per_hour.groupBy("scope").agg(
        F.max_by("hour_24", F.struct(F.col("attempts"), -F.col("hour_24"))).alias("peak_hour_24"),
        F.max("attempts").alias("attempts"),
    )
    scopes = spark.createDataFrame([("all",), ("weekday",), ("weekend",)], "scope string")
    return scopes.join(best, "scope", "left").select(
        "scope",
        F.col("peak_hour_24").cast("int").alias("peak_hour_24"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
    )


def sales_decomposition(
    mart_funnel_daily: DataFrame,
    prior_start: dt.date = PRIOR_START,
    recent_start: dt.date = RECENT_START,
) -> DataFrame:
    """Sales per period as carts x conversion x average order value.

    conversion = paid_orders / carts_created and aov = net_revenue / paid_orders,
    so the three multiply back to net revenue.
    """
    spark = mart_funnel_daily.sparkSession
    day = F.col("activity_date")
    period = F.when(day >= F.lit(recent_start), "recent").when(
        day >= F.lit(prior_start), "prior"
    )
    sums = (
        mart_funnel_daily.withColumn("period", period)
        .filter(F.col("period").isNotNull())
        .groupBy("period")
        .agg(
            F.sum("carts_created").alias("carts_created"),
            F.sum("paid_orders").alias("paid_orders"),
            F.sum("net_revenue").alias("net_revenue"),
        )
    )
    periods = spark.createDataFrame([("prior",), ("recent",)], "period string")
    zero = F.lit(0).cast("bigint")
    out = periods.join(sums, "period", "left").select(
        "period",
        F.coalesce(F.col("carts_created").cast("bigint"), zero).alias("carts_created"),
        F.coalesce(F.col("paid_orders").cast("bigint"), zero).alias("paid_orders"),
        F.coalesce(round_money("net_revenue"), F.lit(0).cast("decimal(18,2)")).alias("net_revenue"),
    )
    return out.select(
        "*",
        ratio("paid_orders", "carts_created").alias("conversion"),
        ratio("net_revenue", "paid_orders").alias("aov"),
    )


def decline_triage(
    mart_payment_health_daily: DataFrame,
    incident_day: dt.date = INCIDENT_DAY,
    floor: int = 30,
) -> DataFrame:
    """Decline rate per method label on an incident day against all other days."""
    on_day = F.col("activity_date") == F.lit(incident_day)
    per_label = mart_payment_health_daily.groupBy("method_label").agg(
        F.sum(F.when(on_day, F.col("attempts")).otherwise(0)).cast("bigint").alias("incident_attempts"),
        F.sum(F.when(on_day, F.col("declines")).otherwise(0)).cast("bigint").alias("incident_declines"),
        F.sum(F.when(~on_day, F.col("attempts")).otherwise(0)).cast("bigint").alias("other_attempts"),
        F.sum(F.when(~on_day, F.col("declines")).otherwise(0)).cast("bigint").alias("other_declines"),
    )
    return per_label.select(
        "method_label",
        "incident_attempts",
        "incident_declines",
        ratio("incident_declines", "incident_attempts").alias("incident_decline_rate"),
        "other_attempts",
        "other_declines",
        ratio("other_declines", "other_attempts").alias("other_decline_rate"),
        (F.col("incident_attempts") < floor).alias("small_sample"),
    )


def payment_recovery(stg_transactions: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Per method family of an order's first attempt: orders whose first attempt was
    declined, how many were approved later, and the recovery rate.

    The first attempt is the earliest, ties to the lowest txn_id; replays are
    copies and change nothing. One aggregation per order, then one per family.
    """
    attempts = stg_transactions.join(stg_orders.select("order_id"), "order_id", "left_semi")
    order_key = F.struct("attempted_at", "txn_id")
    per_order = attempts.groupBy("order_id").agg(
        F.min_by(F.struct(F.col("is_declined"), method_family("payment_method").alias("family")), order_key)
        .alias("first"),
        F.min(order_key).alias("first_at"),
        F.max(F.when(F.col("is_approved") == 1, order_key)).alias("last_approval_at"),
    )
    declined_first = per_order.filter(F.col("first.is_declined") == 1)
    per_family = declined_first.groupBy(F.col("first.family").alias("method_family")).agg(
        F.count(F.lit(1)).alias("orders_first_declined"),
        F.count_if(F.col("last_approval_at") > F.col("first_at")).alias("recovered_orders"),
    )
    return per_family.withColumn("recovery_rate", ratio("recovered_orders", "orders_first_declined"))


def cart_abandonment_by_merchant(v_cart: DataFrame) -> DataFrame:
    """Per dominant merchant: carts, abandoned carts, abandoned list value and rate."""
    per_merchant = v_cart.groupBy("merchant_id", "merchant_name").agg(
        F.count(F.lit(1)).alias("carts"),
        F.count_if(~F.col("is_converted")).alias("abandoned_carts"),
        round_money(F.sum("abandoned_value")).alias("abandoned_value"),
    )
    return per_merchant.withColumn("abandonment_rate", ratio("abandoned_carts", "carts"))


def products_bought_together(
    stg_orders: DataFrame, stg_order_items: DataFrame, stg_products: DataFrame, companions: int = 5
) -> DataFrame:
    """For every product, the products most typically bought with it.

    A basket is a settled order's set of known products. Similarity is the share of baskets with
    both among those with either, so a best-seller is no companion of everything. Each pair is
    counted once, and Spark keeps only the best few per product before they are ranked in one place.
    """
    settled = stg_orders.where("is_settled").select("order_id")
    known = stg_products.select("product_id").distinct()
    basket = written_once(
        stg_order_items.select("order_id", "product_id").distinct().join(settled, "order_id", "left_semi").join(known, "product_id", "left_semi"),
        "baskets",
    )
    other = basket.select("order_id", F.col("product_id").alias("companion_id"))
    both = basket.join(other, "order_id").where("product_id < companion_id").groupBy("product_id", "companion_id").agg(
        F.count(F.lit(1)).alias("orders_both")
    )
    sizes = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    rated = both.join(sizes, "product_id").join(sizes.toDF("companion_id", "companion_orders"), "companion_id")
    similarity = F.col("orders_both") / (F.col("orders") + F.col("companion_orders") - F.col("orders_both"))
    way = F.struct("product_id", "companion_id"), F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"))
    rated = rated.select("orders_both", similarity.alias("similarity"), F.inline(F.array(*way)))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("similarity"), "companion_id"))
    ranked = rated.withColumn("companion_rank", rank).where(F.col("companion_rank") <= companions)
    return ranked.select("product_id", "companion_rank", "companion_id", "orders_both", "similarity")
