"""Declared schemas of the raw tables the warehouse receives.

Money is ``decimal(12,2)``, commission rates ``decimal(5,4)`` and times
``timestamp_ntz`` in whole seconds, UTC by convention.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(5, 4)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(
    ("user_id", T.LongType()),
    ("email", T.StringType()),
    ("signup_ts", TS),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("acquisition_channel", T.StringType()),
    ("is_guest", T.IntegerType()),
)

MERCHANTS = _schema(
    ("merchant_id", T.StringType()),
    ("merchant_name", T.StringType()),
    ("category", T.StringType()),
    ("country", T.StringType()),
    ("tier", T.StringType()),
    ("commission_pct", RATE),
    ("joined_date", T.DateType()),
)

MERCHANT_FEED = _schema(
    ("merchant_id", T.StringType()),
    ("feed_date", T.DateType()),
    ("merchant_name", T.StringType()),
    ("category", T.StringType()),
    ("country", T.StringType()),
    ("tier", T.StringType()),
    ("commission_pct", RATE),
    ("joined_date", T.DateType()),
)

PRODUCTS = _schema(
    ("product_id", T.LongType()),
    ("merchant_id", T.StringType()),
    ("sku", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("list_price", MONEY),
    ("unit_cost", MONEY),
    ("launched_date", T.DateType()),
    ("status", T.StringType()),
)

CARTS = _schema(
    ("cart_id", T.LongType()),
    ("user_id", T.LongType()),
    ("created_ts", TS),
    ("status", T.StringType()),
)

CART_ITEMS = _schema(
    ("cart_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("added_ts", TS),
)

SHOP_ORDERS = _schema(
    ("order_id", T.LongType()),
    ("user_id", T.LongType()),
    ("cart_id", T.LongType()),
    ("order_ts", TS),
    ("status", T.StringType()),
    ("ship_country", T.StringType()),
    ("currency", T.StringType()),
)

ORDER_ITEMS = _schema(
    ("order_id", T.LongType()),
    ("line_no", T.IntegerType()),
    ("product_id", T.LongType()),
    ("merchant_id", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("discount_amt", MONEY),
)

PAYMENTS = _schema(
    ("txn_id", T.LongType()),
    ("order_id", T.LongType()),
    ("txn_ts", TS),
    ("amount", MONEY),
    ("currency", T.StringType()),
    ("payment_method", T.StringType()),
    ("status", T.StringType()),
    ("decline_reason", T.StringType()),
    ("psp_ref", T.StringType()),
)

LINEAGE_NODES = _schema(
    ("node_id", T.StringType()),
    ("node_type", T.StringType()),
    ("layer", T.StringType()),
    ("materialized", T.StringType()),
    ("tests", T.IntegerType()),
)

LINEAGE_EDGES = _schema(
    ("from_node", T.StringType()),
    ("to_node", T.StringType()),
)

# The eight operational shop tables, in dependency order.
SHOP_TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "merchants": MERCHANTS,
    "products": PRODUCTS,
    "carts": CARTS,
    "cart_items": CART_ITEMS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "payments": PAYMENTS,
}

# Every raw table the warehouse lands: the shop tables, the monthly merchant
# extracts and the lineage graph of the transformation project.
RAW_TABLES: dict[str, T.StructType] = {
    **SHOP_TABLES,
    "merchant_feed": MERCHANT_FEED,
    "lineage_nodes": LINEAGE_NODES,
    "lineage_edges": LINEAGE_EDGES,
}
