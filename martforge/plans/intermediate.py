"""Intermediate models: enriched order lines, cart contents, payments per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.columns import round_money
from martforge.session import spread

ENRICHED_LINE_COLUMNS = [
    "order_id",
    "line_no",
    "user_id",
    "product_id",
    "merchant_id",
    "ordered_at",
    "is_settled",
    "quantity",
    "unit_price",
    "gross_amount",
    "discount_amt",
    "net_amount",
    "commission_amount",
    "cost_amount",
    "margin_amount",
]


def enrich_lines(
    stg_order_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    merchants: DataFrame,
    keep_orphans: bool = False,
) -> DataFrame:
    """Join lines to their order, product and the line's own merchant.

    ``orders`` needs order_id, user_id, ordered_at, is_settled; ``products``
    needs product_id and unit_cost; ``merchants`` needs merchant_id and
    commission_pct. Extra columns on those sides (for example precomputed
    dimension keys) pass through, so a fact can resolve several keys with the
    same three joins. Each side is unique on its key, so no line is repeated.

    With ``keep_orphans`` a line needs only its order: a missing product
    counts as unit cost 0 and a missing merchant as commission rate 0.

    The order comes last, so that totals per order need no other shuffle and
    their groups are spread over many tasks, whatever a merchant's size.
    """
    how = "left" if keep_orphans else "inner"
    priced = stg_order_items.join(products, "product_id", how).join(merchants, "merchant_id", how)
    joined = spread(priced, "order_id").join(spread(orders, "order_id"), "order_id", "inner")
    qty = F.col("quantity").cast("decimal(10,0)")
    net = F.col("net_amount")
    if keep_orphans:
        cost = qty * F.coalesce(F.col("unit_cost"), F.lit(0).cast("decimal(12,2)"))
        rate = F.coalesce(F.col("commission_pct"), F.lit(0).cast("decimal(5,4)"))
    else:
        cost = qty * F.col("unit_cost")
        rate = F.col("commission_pct")
    return joined.withColumns(
        {
            "commission_amount": round_money(net * rate),
            "cost_amount": round_money(cost),
            "margin_amount": round_money(net - cost),
        }
    )


def order_lines_enriched(
    stg_order_items: DataFrame,
    stg_orders: DataFrame,
    stg_products: DataFrame,
    stg_merchants: DataFrame,
) -> DataFrame:
    """Lines whose order, product and merchant all exist, with commission, cost and margin."""
    joined = enrich_lines(
        stg_order_items,
        stg_orders.select("order_id", "user_id", "ordered_at", "is_settled"),
        stg_products.select("product_id", "unit_cost"),
        stg_merchants.select("merchant_id", "commission_pct"),
    )
    return joined.select(*ENRICHED_LINE_COLUMNS)


def cart_contents(stg_cart_items: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Per cart: rows, units, list value and the merchant of the most valuable line.

    The dominant merchant comes from the same aggregation through ``min_by``
    over (value missing, -value, merchant_id), so there is no second pass and
    no window; ties go to the lowest merchant id.
    """
    prices = stg_products.select("product_id", "merchant_id", "list_price")
    lines = stg_cart_items.join(prices, "product_id", "inner").withColumn(
        "line_value", F.col("quantity").cast("decimal(10,0)") * F.col("list_price")
    )
    rank = F.struct(
        F.col("line_value").isNull(), -F.col("line_value"), F.col("merchant_id")
    )
    return lines.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("distinct_products"),
        F.sum("quantity").cast("bigint").alias("units"),
        round_money(F.sum("line_value")).alias("cart_value"),
        F.min_by("merchant_id", rank).alias("dominant_merchant_id"),
    )


def payments_per_order(stg_transactions: DataFrame) -> DataFrame:
    """Payment attempts rolled up to one row per order id."""
    return stg_transactions.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_attempts"),
        F.sum("is_approved").cast("bigint").alias("approvals"),
        F.sum("is_declined").cast("bigint").alias("declines"),
        F.sum("is_refund").cast("bigint").alias("refunds"),
        round_money(F.sum("approved_amount")).alias("approved_amount"),
        round_money(F.sum("declined_amount")).alias("declined_amount"),
        F.min("attempted_at").alias("first_attempt_at"),
        F.max("attempted_at").alias("last_attempt_at"),
    )
