"""Models and sources against rows worked out by hand; all rows are invented for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martforge.plans.dimensions import dim_payment_methods
from martforge.plans.intermediate import cart_contents
from martforge.plans.staging import stg_orders
from martforge.streaming.daily_refresh import DailyRefresh


def test_cart_contents(spark):
    items = spark.createDataFrame([(1, 10, 2), (1, 11, 1), (1, 12, 1), (2, 13, 3), (3, 99, 1)], "cart_id long, product_id long, quantity int")
    products = spark.createDataFrame(
        [(10, "B", Decimal("5.00")), (11, "A", Decimal("10.00")), (12, "C", None), (13, "D", None)],
        "product_id long, merchant_id string, list_price decimal(12,2)",
    )
    rows = {r["cart_id"]: r.asDict() for r in cart_contents(items, products).collect()}
    # Lines of 10.00 tie, so the lower merchant id leads; an unknown product is no line.
    assert rows[1] == {"cart_id": 1, "distinct_products": 3, "units": 4, "cart_value": Decimal("20.00"), "dominant_merchant_id": "A"}
    assert rows[2]["cart_value"] is None and rows[2]["dominant_merchant_id"] == "D" and set(rows) == {1, 2}


def test_payment_methods(spark):
    payments = spark.createDataFrame([("card_visa",), ("paynow",), ("grabpay",), (None,), ("card_visa",), ("cash",)], "payment_method string")
    rows = {r["payment_method"]: (r["method_label"], r["method_family"]) for r in dim_payment_methods(payments).collect()}
    assert rows == {
        "card_visa": ("Visa", "card"), "paynow": ("PayNow", "bank"), "grabpay": ("GrabPay", "wallet"),
        None: ("unknown", "unknown"), "cash": ("unknown", "unknown"),
    }


def test_order_without_status_is_not_settled(spark):
    orders = spark.createDataFrame(
        [(1, 1, 1, dt.datetime(2026, 1, 1), None, "SG", "SGD"), (2, 1, 1, dt.datetime(2026, 1, 1), "paid", "SG", "SGD")],
        "order_id long, user_id long, cart_id long, order_ts timestamp_ntz, status string, ship_country string, currency string",
    )
    assert {r["order_id"]: r["is_settled"] for r in stg_orders(orders).collect()} == {1: False, 2: True}


def test_stream_survives_batches_without_news(spark, scratch):
    rows = spark.createDataFrame([(dt.date(2026, 1, 5), 3)], "activity_date date, amount int")
    def by_day(facts):
        return facts.groupBy("activity_date").agg(F.sum("amount").alias("amount"))

    mart = DailyRefresh(spark, scratch, lambda batch: batch, by_day, rows.schema)
    for batch_id, batch in enumerate([rows.limit(0), rows, rows.limit(0), rows]):
        mart.process(batch, batch_id)
    assert [tuple(r) for r in mart.mart().collect()] == [(dt.date(2026, 1, 5), 6)]
