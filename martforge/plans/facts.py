"""Facts at order-line, payment-attempt and cart grain.

Dimension keys are resolved without dropping fact rows: a miss becomes the
unknown key '-1'. Keys are hashes of business keys, so once a join has shown
that the dimension row exists the key is computed, not looked up again. Each
user lookup runs on order or cart headers, never on the much larger line table.

A dimension given as None is not looked up, and the fact has no key column for
it. Totals by day, hour or merchant are built that way: Spark can't drop a left
join by itself when nobody reads the key.

``attributes`` name dimension columns per key that the fact brings along from
the same lookups, for views that would otherwise join the dimension again.

With ``by_day`` the rows of a day come together, ready to be written by day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.columns import UNKNOWN_KEY, method_family, method_label, seconds_between, surrogate_key
from martforge.plans.dimensions import DEFAULT_CALENDAR, Calendar, payment_method_key
from martforge.plans.intermediate import enrich_lines


Brought = Mapping[str, Sequence[str]]
NOTHING: Brought = MappingProxyType({})


def _looked_up(rows: DataFrame, dim: DataFrame | None, on: str, key: str, attributes: Brought) -> DataFrame:
    """Mark the rows whose ``on`` is in the dimension, and bring its attributes along."""
    if dim is None:
        return rows
    columns = [c for c in attributes.get(key, ()) if c != on]
    return rows.join(dim.select(on, F.lit(True).alias(f"_has_{key}"), *columns), on, "left")


def _key(dim: DataFrame | None, on: str, key: str) -> list[F.Column]:
    """The key column of a dimension that was looked up, computed last: a hash hardly compresses in a shuffle."""
    return [] if dim is None else [_known(f"_has_{key}", surrogate_key(on)).alias(key)]


def _dealt_by_day(rows: DataFrame, time: str, by_day: bool) -> DataFrame:
    """Rows of a day together, for a table partitioned by day; before any key is hashed, as hashes hardly compress."""
    return rows.withColumn("_day", F.to_date(time)).hint("rebalance", "_day") if by_day else rows


def _brought(attributes: Brought, besides: Sequence[str] = ()) -> list[str]:
    return [c for columns in attributes.values() for c in columns if c not in besides]


def _known(flag: str, key) -> F.Column:
    return F.when(F.col(flag), key).otherwise(F.lit(UNKNOWN_KEY))


def order_line_fact(
    stg_order_items: DataFrame,
    stg_orders: DataFrame,
    stg_products: DataFrame,
    stg_merchants: DataFrame,
    dim_users: DataFrame | None,
    dim_products: DataFrame | None,
    calendar: Calendar = DEFAULT_CALENDAR,
    keep_orphans: bool = False,
    attributes: Brought = NOTHING,
    by_day: bool = False,
) -> DataFrame:
    """The order-line fact plus the order time and merchant id, for partitioning and dating.

    With ``keep_orphans`` lines with a missing product or merchant survive with
    key '-1', unit cost 0 and commission rate 0.
    """
    orders = stg_orders.select("order_id", "user_id", "ordered_at", "is_settled")
    orders = _looked_up(orders, dim_users, "user_id", "user_sk", attributes)
    products = stg_products.select("product_id", "unit_cost")
    products = _looked_up(products, dim_products, "product_id", "product_sk", attributes)
    of_merchant = [c for c in attributes.get("merchant_sk", ()) if c != "merchant_id"]
    merchants = stg_merchants.select(
        "merchant_id", "commission_pct", F.lit(True).alias("_has_merchant"), *of_merchant
    )
    lines = _dealt_by_day(enrich_lines(stg_order_items, orders, products, merchants, keep_orphans), "ordered_at", by_day)
    order_date = F.to_date("ordered_at")
    keyed = lines.select(
        surrogate_key("order_id", "line_no").alias("order_item_sk"),
        calendar.key(order_date).alias("date_key"),
        F.hour("ordered_at").alias("time_key"),
        *_key(dim_users, "user_id", "user_sk"),
        _known("_has_merchant", surrogate_key("merchant_id")).alias("merchant_sk"),
        *_key(dim_products, "product_id", "product_sk"),
        "order_id",
        "line_no",
        F.col("quantity").alias("units"),
        "unit_price",
        "gross_amount",
        F.col("discount_amt").alias("discount_amount"),
        "net_amount",
        "commission_amount",
        "cost_amount",
        "margin_amount",
        "is_settled",
        "ordered_at",
        "merchant_id",
        *_brought(attributes, besides=["merchant_id"]),
    )
    return keyed


FCT_ORDER_ITEMS_COLUMNS = [
    "order_item_sk",
    "date_key",
    "time_key",
    "user_sk",
    "merchant_sk",
    "product_sk",
    "order_id",
    "line_no",
    "units",
    "unit_price",
    "gross_amount",
    "discount_amount",
    "net_amount",
    "commission_amount",
    "cost_amount",
    "margin_amount",
    "is_settled",
]


def fct_order_items(
    stg_order_items: DataFrame,
    stg_orders: DataFrame,
    stg_products: DataFrame,
    stg_merchants: DataFrame,
    dim_users: DataFrame,
    dim_products: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    keep_orphans: bool = False,
) -> DataFrame:
    """Revenue fact: one row per enriched order line, settled or not."""
    wide = order_line_fact(
        stg_order_items,
        stg_orders,
        stg_products,
        stg_merchants,
        dim_users,
        dim_products,
        calendar,
        keep_orphans,
    )
    return wide.select(*FCT_ORDER_ITEMS_COLUMNS)


def fct_transactions(
    stg_transactions: DataFrame,
    stg_orders: DataFrame,
    dim_users: DataFrame | None,
    calendar: Calendar = DEFAULT_CALENDAR,
    attributes: Brought = NOTHING,
    by_day: bool = False,
) -> DataFrame:
    """One row per payment attempt of an existing order, dated by the attempt.

    The method key is the hash of the method: dim_payment_methods is built from
    the same attempts, so every non-NULL method has a row there.
    """
    orders = _looked_up(stg_orders.select("order_id", "user_id"), dim_users, "user_id", "user_sk", attributes)
    txns = _dealt_by_day(stg_transactions.join(orders, "order_id", "inner"), "attempted_at", by_day)
    txns = txns.withColumns({"method_label": method_label("payment_method"), "method_family": method_family("payment_method")})
    attempt_date = F.to_date("attempted_at")
    return txns.select(
        surrogate_key("txn_id").alias("txn_sk"),
        calendar.key(attempt_date).alias("date_key"),
        F.hour("attempted_at").alias("time_key"),
        *_key(dim_users, "user_id", "user_sk"),
        payment_method_key("payment_method").alias("payment_method_sk"),
        "txn_id",
        "order_id",
        F.col("amount").alias("attempt_amount"),
        "approved_amount",
        "declined_amount",
        "is_approved",
        "is_declined",
        "is_refund",
        "decline_reason",
        *_brought(attributes),
    )


def fct_carts(
    stg_carts: DataFrame,
    contents: DataFrame,
    stg_orders: DataFrame,
    dim_users: DataFrame | None,
    dim_merchants: DataFrame | None,
    calendar: Calendar = DEFAULT_CALENDAR,
    attributes: Brought = NOTHING,
    by_day: bool = False,
) -> DataFrame:
    """One row per non-empty cart and order (one row with no order if none)."""
    orders = stg_orders.filter(F.col("cart_id").isNotNull()).select(
        "cart_id", "order_id", "ordered_at"
    )
    carts = stg_carts.select("cart_id", "user_id", "created_at").join(contents, "cart_id", "inner")
    carts = _looked_up(carts, dim_users, "user_id", "user_sk", attributes)
    carts = _looked_up(
        carts.withColumnRenamed("dominant_merchant_id", "merchant_id"),
        dim_merchants,
        "merchant_id",
        "merchant_sk",
        attributes,
    )
    joined = _dealt_by_day(carts.join(orders, "cart_id", "left"), "created_at", by_day)
    converted = F.col("order_id").isNotNull()
    minutes = F.round(
        seconds_between("created_at", "ordered_at").cast("decimal(20,0)") / F.lit(60), 1
    ).cast("double")
    return joined.select(
        surrogate_key("cart_id").alias("cart_sk"),
        calendar.key(F.to_date("created_at")).alias("date_key"),
        F.hour("created_at").alias("time_key"),
        *_key(dim_users, "user_id", "user_sk"),
        *_key(dim_merchants, "merchant_id", "merchant_sk"),
        "cart_id",
        "order_id",
        "distinct_products",
        "units",
        "cart_value",
        converted.alias("is_converted"),
        F.when(converted, F.lit(0).cast("decimal(18,2)"))
        .otherwise(F.col("cart_value"))
        .alias("abandoned_value"),
        F.when(converted, minutes).alias("minutes_to_order"),
        *_brought(attributes),
    )
