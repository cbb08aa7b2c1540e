"""Money by party: what each merchant is paid out, and what each customer brought in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.columns import round_money

CENTS = "decimal(20,0)"


def _cents(amount: Column) -> Column:
    return (amount * 100).cast(CENTS)


def refund_shares(refunds: DataFrame, sales: DataFrame) -> DataFrame:
    """(merchant_id, refunded_on, refund): refunds split among the merchants of their order.

    ``sales`` has (order_id, merchant_id, net). Shares follow the merchants' sales, negative ones
    counting as nothing, or are equal if there are none. They are cut to whole cents, and what
    remains goes to the merchant with the largest sales, the first by id among equals.
    """
    seller = F.struct((-F.col("net")).alias("rank"), "merchant_id", _cents(F.greatest("net", F.lit(0))).alias("weight"))
    orders = sales.groupBy("order_id").agg(F.array_sort(F.collect_list(seller)).alias("sellers"))
    orders = orders.withColumn("total", F.aggregate("sellers", F.lit(0).cast(CENTS), lambda sum_, s: (sum_ + s["weight"]).cast(CENTS)))
    joined = refunds.select("order_id", F.to_date("attempted_at").alias("refunded_on"), _cents(F.col("amount")).alias("cents"))
    joined = joined.join(orders, "order_id")
    split = "transform(sellers, s -> IF(total = 0, cents div size(sellers), (cents * s.weight) div total))"
    shares = joined.withColumn("shares", F.expr(split))
    rest = F.col("cents") - F.aggregate("shares", F.lit(0).cast("bigint"), lambda sum_, share: sum_ + share)
    exploded = shares.select("refunded_on", "sellers", "shares", rest.alias("rest"), F.posexplode("sellers").alias("place", "seller"))
    share = F.get("shares", F.col("place")) + F.when(F.col("place") == 0, F.col("rest")).otherwise(0)
    return exploded.select("seller.merchant_id", "refunded_on", (share.cast(CENTS) / 100).cast("decimal(18,2)").alias("refund"))


def merchant_payouts(lines_as_of: DataFrame, stg_transactions: DataFrame) -> DataFrame:
    """Per merchant and month: settled sales, less commission at the rate of the time, less refunds.

    Repeated lines and refunds sent again count once. A refund falls in the month it was made, and
    doesn't lower the commission.
    """
    lines = lines_as_of.where("is_settled").dropDuplicates(["order_id", "line_no"])
    commission = F.coalesce("commission_amount_then", "commission_amount_now")
    orders = lines.groupBy("order_id", "merchant_id", "order_date").agg(
        F.sum("net_amount").alias("net"), F.sum(commission).alias("commission")
    )
    refunds = stg_transactions.where("is_refund = 1").dropDuplicates(["txn_id"])
    taken = refund_shares(refunds, orders).where("refund <> 0")
    nothing = F.lit(0).cast("decimal(18,2)")
    entries = orders.select("merchant_id", F.col("order_date").alias("day"), "net", "commission", nothing.alias("refund")).union(
        taken.select("merchant_id", "refunded_on", nothing, nothing, "refund")
    )
    months = entries.groupBy("merchant_id", F.trunc("day", "month").alias("payout_month")).agg(
        *[F.coalesce(round_money(F.sum(c)), nothing).alias(name) for c, name in
          (("net", "net_revenue"), ("commission", "commission"), ("refund", "refunds"))]
    )
    return months.withColumn("payout", round_money(F.col("net_revenue") - F.col("commission") + F.col("refunds")))


def customer_lifetime_value(stg_users: DataFrame, stg_orders: DataFrame, stg_transactions: DataFrame) -> DataFrame:
    """Per customer: accounts, settled orders, the first of them, and the money received less refunds.

    Accounts with the same email, whatever its case and outer spaces, are one customer, named after
    the first account. An account without an email is a customer of its own. Orders are summed per
    account before the join, so a shared guest account is one row there.
    """
    money = stg_transactions.where("is_approved = 1 OR is_refund = 1").dropDuplicates(["txn_id"])
    per_order = money.groupBy("order_id").agg(F.sum("amount").alias("value"))
    settled_at = F.when(F.col("is_settled"), F.col("ordered_at"))
    per_account = stg_orders.join(per_order, "order_id", "left").groupBy("user_id").agg(
        F.count_if("is_settled").alias("orders"), F.min(settled_at).alias("first_order_at"), F.sum("value").alias("value")
    )
    email = F.lower(F.trim("email"))
    customer = F.struct(email.alias("email"), F.when(email.isNull(), F.col("user_id")).alias("user_id"))
    first = F.min(F.struct("signed_up_at", "user_id", "acquisition_channel"))
    customers = stg_users.join(per_account, "user_id", "left").groupBy(customer.alias("customer")).agg(
        first.alias("first"),
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.min("first_order_at").alias("first_order_at"),
        F.coalesce(round_money(F.sum("value")), F.lit(0).cast("decimal(18,2)")).alias("lifetime_value"),
    )
    return customers.select(
        F.col("first.user_id").alias("customer_id"), "first.acquisition_channel", "accounts", "orders", "first_order_at", "lifetime_value"
    )
