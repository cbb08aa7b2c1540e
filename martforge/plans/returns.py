"""Returns as a subject area: refunds, and the orders and revenue they take back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.columns import round_money


def fct_refunds(fct_transactions: DataFrame) -> DataFrame:
    """The refunds among the payment attempts; one sent again counts once."""
    return fct_transactions.where("is_refund = 1").dropDuplicates(["txn_id"])


def mart_merchant_returns(order_lines_enriched: DataFrame, refunds: DataFrame) -> DataFrame:
    """Settled orders per merchant and order month, and how many of them were returned with what revenue.

    An order with any refund, of whatever amount and date, is returned, and counts whole. An order
    with lines of several merchants counts once for each. Lines are summed per order first: this
    counts orders without a distinct count and spreads a large merchant over many tasks.
    """
    settled = order_lines_enriched.where("is_settled")
    orders = settled.groupBy("merchant_id", F.to_date(F.trunc("ordered_at", "month")).alias("order_month"), "order_id").agg(
        F.sum("net_amount").alias("net")
    )
    returned = refunds.select("order_id").distinct().withColumn("returned", F.lit(True))
    is_returned = F.coalesce("returned", F.lit(False))
    return orders.join(returned, "order_id", "left").groupBy("merchant_id", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_returned).alias("returned_orders"),
        round_money(F.sum("net")).alias("net_revenue"),
        round_money(F.sum(F.when(is_returned, F.col("net")).otherwise(0))).alias("returned_revenue"),
    )
