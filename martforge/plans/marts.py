"""Marts: facts aggregated to a daily or hourly grain.

Each mart aggregates its fact on the dimension keys first and joins the
dimensions to the aggregated rows, so the joins see one row per group instead
of one per fact row. Ratios are kept as numerator and denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.columns import UNKNOWN_KEY, round_money


def _zero_money():
    return F.lit(0).cast("decimal(18,2)")


def _calendar(dim_dates: DataFrame, *cols: str) -> DataFrame:
    # dim_dates has one row per day between two fixed dates: bounded, so broadcast.
    return F.broadcast(dim_dates.select("date_key", *cols))


def mart_merchant_daily(
    fct_order_items: DataFrame, dim_merchants: DataFrame, dim_dates: DataFrame
) -> DataFrame:
    """Settled sales per day and merchant; an order spanning merchants counts once per merchant."""
    settled = fct_order_items.filter(F.col("is_settled") & (F.col("date_key") != UNKNOWN_KEY))
    daily = settled.groupBy("date_key", "merchant_sk").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        round_money(F.sum("gross_amount")).alias("gross_revenue"),
        round_money(F.sum("discount_amount")).alias("discounts"),
        round_money(F.sum("net_amount")).alias("net_revenue"),
        round_money(F.sum("commission_amount")).alias("commission"),
        round_money(F.sum("margin_amount")).alias("margin"),
    )
    merchants = dim_merchants.select(
        "merchant_sk", "merchant_id", "merchant_name", "merchant_category", "merchant_tier"
    )
    return (
        daily.join(_calendar(dim_dates, "date_day"), "date_key", "inner")
        .join(merchants, "merchant_sk", "inner")
        .select(
            F.col("date_day").alias("activity_date"),
            "merchant_id",
            "merchant_name",
            "merchant_category",
            "merchant_tier",
            "orders",
            "units",
            "gross_revenue",
            "discounts",
            "net_revenue",
            "commission",
            "margin",
            F.col("net_revenue").alias("aov_numerator"),
            F.col("orders").alias("aov_denominator"),
        )
    )


def hourly_attempts(fct_transactions: DataFrame, distinct_orders) -> DataFrame:
    """Attempts per (date_key, time_key) inside the calendar."""
    dated = fct_transactions.filter(F.col("date_key") != UNKNOWN_KEY)
    return dated.groupBy("date_key", "time_key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("is_approved").cast("bigint").alias("approvals"),
        F.sum("is_declined").cast("bigint").alias("declines"),
        round_money(F.sum("approved_amount")).alias("approved_amount"),
        round_money(F.sum("declined_amount")).alias("declined_amount"),
        distinct_orders,
    )


def mart_hourly_transactions(
    fct_transactions: DataFrame, dim_dates: DataFrame, dim_time_of_day: DataFrame
) -> DataFrame:
    """Payment attempts per day and hour; empty hours have no row."""
    hourly = hourly_attempts(
        fct_transactions, F.count_distinct("order_id").alias("orders_touched")
    )
    return _with_day_and_hour(hourly, dim_dates, dim_time_of_day).select(
        "activity_date",
        "day_name",
        "is_weekend",
        "hour_24",
        "hour_label",
        "daypart",
        "attempts",
        "approvals",
        "declines",
        "approved_amount",
        "declined_amount",
        "orders_touched",
    )


def _with_day_and_hour(hourly: DataFrame, dim_dates: DataFrame, dim_time_of_day: DataFrame) -> DataFrame:
    # 24 rows: bounded, so broadcast.
    hours = F.broadcast(dim_time_of_day.select("time_key", "hour_24", "hour_label", "daypart"))
    return (
        hourly.join(_calendar(dim_dates, "date_day", "day_name", "is_weekend"), "date_key", "inner")
        .join(hours, "time_key", "inner")
        .withColumnRenamed("date_day", "activity_date")
    )


def mart_funnel_daily(
    fct_carts: DataFrame,
    fct_order_items: DataFrame,
    fct_transactions: DataFrame,
    dim_dates: DataFrame,
) -> DataFrame:
    """Daily funnel; each fact is aggregated to the day before the joins.

    Days come from the carts: a day with sales or payments but no carts has no
    row. Missing sales or payment figures are 0.
    """
    inside = F.col("date_key") != UNKNOWN_KEY
    carts = fct_carts.filter(inside).groupBy("date_key").agg(
        F.count(F.lit(1)).alias("carts_created"),
        F.count_if("is_converted").alias("carts_converted"),
        round_money(F.sum("cart_value")).alias("cart_value"),
        round_money(F.sum("abandoned_value")).alias("abandoned_value"),
    )
    sales = (
        fct_order_items.filter(inside & F.col("is_settled"))
        .groupBy("date_key")
        .agg(
            F.count_distinct("order_id").alias("paid_orders"),
            round_money(F.sum("net_amount")).alias("net_revenue"),
            F.sum("units").cast("bigint").alias("units"),
        )
    )
    payments = fct_transactions.filter(inside).groupBy("date_key").agg(
        F.count(F.lit(1)).alias("payment_attempts"),
        F.sum("is_declined").cast("bigint").alias("declines"),
        round_money(F.sum("declined_amount")).alias("declined_amount"),
    )
    joined = (
        carts.join(sales, "date_key", "left")
        .join(payments, "date_key", "left")
        .join(_calendar(dim_dates, "date_day"), "date_key", "inner")
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        F.col("date_day").alias("activity_date"),
        "carts_created",
        "carts_converted",
        "cart_value",
        "abandoned_value",
        F.coalesce("paid_orders", zero).alias("paid_orders"),
        F.coalesce("net_revenue", _zero_money()).alias("net_revenue"),
        F.coalesce("units", zero).alias("units"),
        F.coalesce("payment_attempts", zero).alias("payment_attempts"),
        F.coalesce("declines", zero).alias("declines"),
        F.coalesce("declined_amount", _zero_money()).alias("declined_amount"),
    )


def mart_payment_health_daily(
    fct_transactions: DataFrame, dim_payment_methods: DataFrame, dim_dates: DataFrame
) -> DataFrame:
    """Payment health per day and method with the most frequent decline reason.

    The top reason comes from the same aggregation: ``mode`` over the reasons
    of declined rows keeps one small count map per group (a handful of reason
    codes), merges partially on the map side, and breaks ties towards the
    lowest value. A group without declines gets 'none'.
    """
    dated = fct_transactions.filter(F.col("date_key") != UNKNOWN_KEY)
    declined_reason = F.when(F.col("is_declined") == 1, F.col("decline_reason"))
    daily = dated.groupBy("date_key", "payment_method_sk").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("is_approved").cast("bigint").alias("approvals"),
        F.sum("is_declined").cast("bigint").alias("declines"),
        F.sum("is_refund").cast("bigint").alias("refunds"),
        round_money(F.sum("approved_amount")).alias("approved_amount"),
        round_money(F.sum("declined_amount")).alias("declined_amount"),
        F.mode(declined_reason, deterministic=True).alias("top_decline_reason"),
    )
    methods = dim_payment_methods.select(
        "payment_method_sk", "payment_method", "method_label", "method_family"
    )
    joined = daily.join(_calendar(dim_dates, "date_day"), "date_key", "inner").join(
        methods, "payment_method_sk", "left"
    )
    unknown = F.col("payment_method_sk") == UNKNOWN_KEY
    return joined.select(
        F.col("date_day").alias("activity_date"),
        "payment_method_sk",
        F.when(unknown, F.lit(None).cast("string"))
        .otherwise(F.col("payment_method"))
        .alias("payment_method"),
        F.when(unknown, F.lit("unknown")).otherwise(F.col("method_label")).alias("method_label"),
        F.when(unknown, F.lit("unknown")).otherwise(F.col("method_family")).alias("method_family"),
        "attempts",
        "approvals",
        "declines",
        "refunds",
        "approved_amount",
        "declined_amount",
        F.coalesce("top_decline_reason", F.lit("none")).alias("top_decline_reason"),
    )


def approx_distinct(column: str, lg_config_k: int = 14):
    """Estimated distinct count as a double, from a mergeable HLL sketch.

    The sketch keeps exact coupon lists for small groups and switches to
    2^lg_config_k registers (relative standard error about 0.8% at 14) for
    large ones, so each group's memory is bounded and the partial sketches
    merge across partitions in any order.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k)).cast("double")


def approx_orders_touched_hourly(
    fct_transactions: DataFrame, dim_dates: DataFrame, dim_time_of_day: DataFrame
) -> DataFrame:
    """The hourly payment mart with the distinct-orders count estimated."""
    hourly = hourly_attempts(fct_transactions, approx_distinct("order_id").alias("approx_orders_touched"))
    return _with_day_and_hour(hourly, dim_dates, dim_time_of_day).select(
        "activity_date", "hour_24", "attempts", "approvals", "declines", "approx_orders_touched"
    )


def approx_merchant_daily_orders(
    fct_order_items: DataFrame, dim_merchants: DataFrame, dim_dates: DataFrame
) -> DataFrame:
    """Merchant daily sales with the distinct settled-order count estimated."""
    settled = fct_order_items.filter(F.col("is_settled") & (F.col("date_key") != UNKNOWN_KEY))
    daily = settled.groupBy("date_key", "merchant_sk").agg(
        F.sum("units").cast("bigint").alias("units"),
        round_money(F.sum("net_amount")).alias("net_revenue"),
        approx_distinct("order_id").alias("approx_orders"),
    )
    return (
        daily.join(_calendar(dim_dates, "date_day"), "date_key", "inner")
        .join(dim_merchants.select("merchant_sk", "merchant_id"), "merchant_sk", "inner")
        .select(
            F.col("date_day").alias("activity_date"),
            "merchant_id",
            "units",
            "net_revenue",
            "approx_orders",
            F.try_divide(F.col("net_revenue").cast("double"), F.col("approx_orders")).alias("aov_estimate"),
        )
    )
