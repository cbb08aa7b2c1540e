"""Staging models: rename, type and derive; no joins and no row filters.

Each function takes the raw table and returns one row per stored row. Text
passes through unchanged, so dirty values stay visible to the checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.columns import price_tier, round_money


def stg_users(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id",
        "email",
        F.col("signup_ts").alias("signed_up_at"),
        F.col("country").alias("user_country"),
        F.coalesce("city", F.lit("unknown")).alias("user_city"),
        F.coalesce("acquisition_channel", F.lit("unknown")).alias("acquisition_channel"),
        (F.col("is_guest") != 0).alias("is_guest"),
    )


def stg_merchants(merchants: DataFrame) -> DataFrame:
    return merchants.select(
        "merchant_id",
        "merchant_name",
        F.col("category").alias("merchant_category"),
        F.col("country").alias("merchant_country"),
        F.col("tier").alias("merchant_tier"),
        "commission_pct",
        F.col("joined_date").alias("joined_on"),
    )


def stg_products(products: DataFrame, bands: tuple[float, float] = (25, 80)) -> DataFrame:
    low, high = bands
    return products.select(
        "product_id",
        "merchant_id",
        "sku",
        "product_name",
        F.col("category").alias("product_category"),
        "list_price",
        "unit_cost",
        F.col("launched_date").alias("launched_on"),
        F.col("status").alias("product_status"),
        price_tier("list_price", low, high).alias("price_tier"),
    )


def stg_carts(carts: DataFrame) -> DataFrame:
    return carts.select(
        "cart_id",
        "user_id",
        F.col("created_ts").alias("created_at"),
        F.col("status").alias("cart_status"),
    )


def stg_cart_items(cart_items: DataFrame) -> DataFrame:
    return cart_items.select(
        "cart_id", "product_id", "quantity", F.col("added_ts").alias("added_at")
    )


SETTLED_STATUSES = ("paid", "refunded")


def stg_orders(orders: DataFrame) -> DataFrame:
    """Order headers; refunded orders count as settled."""
    return orders.select(
        "order_id",
        "user_id",
        "cart_id",
        F.col("order_ts").alias("ordered_at"),
        F.col("status").alias("order_status"),
        "ship_country",
        "currency",
        (F.col("status").isNotNull() & F.col("status").isin(*SETTLED_STATUSES)).alias("is_settled"),
    )


def stg_order_items(order_items: DataFrame) -> DataFrame:
    """Order lines with exact decimal gross and net amounts."""
    gross = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    return order_items.select(
        "order_id",
        "line_no",
        "product_id",
        "merchant_id",
        "quantity",
        "unit_price",
        "discount_amt",
        round_money(gross).alias("gross_amount"),
        round_money(gross - F.col("discount_amt")).alias("net_amount"),
    )


def stg_transactions(payments: DataFrame) -> DataFrame:
    """Payment attempts with outcome flags and amounts split by outcome."""
    status = F.col("status")
    approved = (status == "approved").cast("int")
    declined = (status == "declined").cast("int")
    refunded = (status == "refunded").cast("int")
    zero = F.lit(0).cast("decimal(12,2)")
    return payments.select(
        "txn_id",
        "order_id",
        F.col("txn_ts").alias("attempted_at"),
        "amount",
        "currency",
        "payment_method",
        status.alias("txn_status"),
        F.coalesce("decline_reason", F.lit("none")).alias("decline_reason"),
        "psp_ref",
        F.coalesce(approved, F.lit(0)).alias("is_approved"),
        F.coalesce(declined, F.lit(0)).alias("is_declined"),
        F.coalesce(refunded, F.lit(0)).alias("is_refund"),
        F.when(status == "approved", F.col("amount")).otherwise(zero).alias("approved_amount"),
        F.when(status == "declined", F.col("amount")).otherwise(zero).alias("declined_amount"),
    )
