"""Orders against the money that moved for them, refunds, and how cohorts of merchants stay active."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.columns import UNKNOWN_KEY, method_family, ratio, round_money

TOLERANCE = Decimal("0.01")


def orders_to_payments(
    stg_orders: DataFrame, stg_order_items: DataFrame, stg_transactions: DataFrame, tol: Decimal = TOLERANCE
) -> DataFrame:
    """One row per order id in the orders or the payments: its sales, the money moved, and whether they match.

    Repeated lines and replayed payments count once. Both sides are dealt by
    order id once, which serves dropping the copies, the sums and the joins.
    """
    lines = stg_order_items.repartition("order_id").dropDuplicates(["order_id", "line_no"])
    sales = lines.groupBy("order_id").agg(F.sum("net_amount").alias("sold"))
    attempts = stg_transactions.repartition("order_id").dropDuplicates(["order_id", "txn_id"])
    money = attempts.groupBy("order_id").agg(
        F.sum("approved_amount").alias("approved"), F.sum(F.when(F.col("is_refund") == 1, F.col("amount"))).alias("refunded")
    )
    orders = stg_orders.select("order_id", "order_status", "is_settled").join(sales, "order_id", "left")
    zero = F.lit(0)
    joined = orders.join(money, "order_id", "full").select(
        "order_id",
        "order_status",
        round_money(F.coalesce(F.when(F.col("is_settled"), F.col("sold")), zero)).alias("net_revenue"),
        round_money(F.coalesce("approved", zero)).alias("approved_amount"),
        round_money(F.coalesce("refunded", zero)).alias("refunded_amount"),
    )
    difference = F.col("difference")
    return joined.withColumns(
        {
            "settled_amount": round_money(F.col("approved_amount") + F.col("refunded_amount")),
            "difference": round_money(F.col("approved_amount") - F.col("net_revenue")),
        }
    ).withColumn(
        "outcome",
        F.when(F.abs(difference) <= F.lit(tol), "matched").when(difference < 0, "underpaid").otherwise("overpaid"),
    )


def refund_lag(stg_transactions: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Days from order to refund per payment method family: number, mean, median and 90th percentile.

    Refunds are counted per family and lag first, so the percentiles, which are
    lags that occur, come from a running total over a few rows per family.
    """
    refunds = stg_transactions.where("is_refund = 1").dropDuplicates(["order_id", "txn_id"])
    dated = refunds.join(stg_orders.select("order_id", "ordered_at"), "order_id")
    lag = F.datediff(F.to_date("attempted_at"), F.to_date("ordered_at"))
    per_lag = dated.groupBy(method_family("payment_method").alias("method_family"), lag.alias("lag")).agg(
        F.count(F.lit(1)).alias("n")
    )
    family = Window.partitionBy("method_family")
    ranked = per_lag.select(
        "*", F.sum("n").over(family).alias("total"), F.sum("n").over(family.orderBy("lag")).alias("up_to")
    )

    def percentile(share: int) -> F.Column:
        return F.min(F.when(100 * F.col("up_to") >= share * F.col("total"), F.col("lag")))

    return ranked.groupBy("method_family").agg(
        F.sum("n").alias("refunds"),
        ratio(F.sum(F.col("n") * F.col("lag")), F.sum("n")).alias("mean_days"),
        percentile(50).alias("p50_days"),
        percentile(90).alias("p90_days"),
    )


def merchant_cohort_activity(order_lines: DataFrame, stg_merchants: DataFrame) -> DataFrame:
    """Per join month of merchants and later month: how many of them had settled sales in it.

    ``order_lines`` needs merchant_id, ordered_at, date_key and is_settled. Months
    run from the first to the last with a settled sale of any merchant.
    """
    sold = order_lines.where(F.col("is_settled") & (F.col("date_key") != UNKNOWN_KEY))
    active = sold.select("merchant_id", F.trunc("ordered_at", "month").alias("activity_month")).distinct()
    cohort = F.trunc("joined_on", "month").alias("cohort_month")
    merchants = stg_merchants.select("merchant_id", cohort)
    # Merchants per cohort and month; what remains is a few rows per pair of months.
    counted = active.join(merchants, "merchant_id", "right").groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_merchants")
    )
    sizes = merchants.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_merchants"))
    span = sold.agg(
        F.trunc(F.min("ordered_at"), "month").alias("first"), F.trunc(F.max("ordered_at"), "month").alias("last")
    )
    start = F.greatest("first", F.add_months("cohort_month", 1))
    months = F.when(start <= F.col("last"), F.sequence(start, F.col("last"), F.expr("interval 1 month")))
    grid = sizes.crossJoin(F.broadcast(span)).select("cohort_month", "cohort_merchants", F.explode(months).alias("activity_month"))
    since = 12 * (F.year("activity_month") - F.year("cohort_month")) + F.month("activity_month") - F.month("cohort_month")
    return grid.join(counted, ["cohort_month", "activity_month"], "left").select(
        "cohort_month",
        "activity_month",
        since.cast("int").alias("months_since_join"),
        "cohort_merchants",
        F.coalesce("active_merchants", F.lit(0)).cast("bigint").alias("active_merchants"),
        ratio(F.coalesce("active_merchants", F.lit(0)), "cohort_merchants").alias("active_share"),
    )
