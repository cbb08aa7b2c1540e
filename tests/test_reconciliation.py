"""Reconciliation, refunds, cohorts and sales by merchant version against rows worked out by hand.

All rows are invented for the tests.
"""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from martforge.plans.reconciliation import merchant_cohort_activity, orders_to_payments, refund_lag
from martforge.plans.snapshots import fct_order_items_versioned, revenue_by_tier_at_sale
from martforge.plans.facts import FCT_ORDER_ITEMS_COLUMNS


def day(month, number=1, hour=0):
    return dt.datetime(2026, month, number, hour)


def test_orders_against_payments(spark):
    orders = spark.createDataFrame(
        [(1, "paid", True), (2, "refunded", True), (3, "payment_failed", False), (4, None, False)],
        "order_id long, order_status string, is_settled boolean",
    )
    lines = spark.createDataFrame(
        [(1, 1, D("10.00")), (1, 1, D("10.00")), (1, 2, D("5.00")), (2, 1, D("8.00")), (3, 1, D("9.00"))],
        "order_id long, line_no int, net_amount decimal(18,2)",
    )
    payments = spark.createDataFrame(
        [(1, 11, D("14.99"), D("14.99"), 0), (1, 11, D("14.99"), D("14.99"), 0), (2, 12, D("7.98"), D("7.98"), 0),
         (2, 13, D("-7.98"), D("0.00"), 1), (9, 14, D("3.00"), D("3.00"), 0)],
        "order_id long, txn_id long, amount decimal(12,2), approved_amount decimal(12,2), is_refund int",
    )
    rows = {r["order_id"]: tuple(r)[1:] for r in orders_to_payments(orders, lines, payments).collect()}
    zero = D("0.00")
    assert rows == {
        1: ("paid", D("15.00"), D("14.99"), zero, D("14.99"), D("-0.01"), "matched"),
        2: ("refunded", D("8.00"), D("7.98"), D("-7.98"), zero, D("-0.02"), "underpaid"),
        3: ("payment_failed", zero, zero, zero, zero, zero, "matched"),
        4: (None, zero, zero, zero, zero, zero, "matched"),
        9: (None, zero, D("3.00"), zero, D("3.00"), D("3.00"), "overpaid"),
    }


def test_refund_lag(spark):
    orders = spark.createDataFrame([(k, day(3, 10, 23)) for k in range(4)], "order_id long, ordered_at timestamp_ntz")
    refunds = [(0, 1, day(3, 11), "card_visa", 1), (0, 1, day(3, 11), "card_visa", 1), (1, 2, day(3, 9), "card_amex", 1),
               (2, 3, day(3, 20), "card_visa", 1), (3, 4, day(3, 12), None, 1), (3, 5, day(3, 30), None, 0), (8, 6, day(3, 12), None, 1)]
    payments = spark.createDataFrame(
        refunds, "order_id long, txn_id long, attempted_at timestamp_ntz, payment_method string, is_refund int"
    )
    rows = {tuple(r) for r in refund_lag(payments, orders).collect()}
    assert rows == {("card", 3, 10 / 3, 1, 10), ("unknown", 1, 2.0, 2, 2)}


def test_merchant_cohorts(spark):
    merchants = spark.createDataFrame(
        [("A", dt.date(2025, 12, 5)), ("B", dt.date(2025, 12, 31)), ("C", dt.date(2026, 2, 1)), ("D", dt.date(2026, 5, 1))],
        "merchant_id string, joined_on date",
    )
    lines = spark.createDataFrame(
        [("A", day(1, 3), "k", True), ("A", day(1, 3), "k", True), ("B", day(1, 9), "k", True), ("C", day(2, 3), "k", True),
         ("C", day(3, 3), "k", True), ("A", day(2, 3), "k", False), ("A", day(6, 3), "-1", True)],
        "merchant_id string, ordered_at timestamp_ntz, date_key string, is_settled boolean",
    )
    rows = {(r[0].isoformat()[:7], r[1].isoformat()[:7]): tuple(r)[2:] for r in merchant_cohort_activity(lines, merchants).collect()}
    assert rows == {
        ("2025-12", "2026-01"): (1, 2, 2, 1.0), ("2025-12", "2026-02"): (2, 2, 0, 0.0), ("2025-12", "2026-03"): (3, 2, 0, 0.0),
        ("2026-02", "2026-03"): (1, 1, 1, 1.0),
    }


def test_sales_keep_their_merchant_version(spark):
    versions = spark.createDataFrame(
        [("v1", "A", dt.date(2026, 1, 1), dt.date(2026, 1, 31), D("0.1000")), ("v2", "A", dt.date(2026, 2, 1), dt.date(9999, 12, 31), D("0.2000"))],
        "merchant_version_sk string, merchant_id string, valid_from date, valid_to date, commission_pct decimal(5,4)",
    )
    sales = spark.createDataFrame(
        [(1, "A", day(1, 31, 23)), (2, "A", day(2, 1)), (3, "A", dt.datetime(2025, 12, 31)), (4, "B", day(2, 1))],
        "order_id long, merchant_id string, ordered_at timestamp_ntz",
    ).withColumns({"net_amount": F.lit(D("10.05")).cast("decimal(18,2)"), "is_settled": F.lit(True)})
    others = [c for c in FCT_ORDER_ITEMS_COLUMNS if c not in sales.columns]
    found = fct_order_items_versioned(sales.withColumns({c: F.lit(None) for c in others}), versions)
    rows = {r["order_id"]: (r["merchant_version_sk"], r["commission_amount"]) for r in found.collect()}
    assert rows == {1: ("v1", D("1.01")), 2: ("v2", D("2.01")), 3: ("-1", D("0.00")), 4: ("-1", D("0.00"))}


def test_revenue_by_tier(spark):
    merchants = spark.createDataFrame([("A", "gold"), ("B", "silver")], "merchant_id string, merchant_tier string")
    lines = spark.createDataFrame(
        [("A", dt.date(2026, 1, 5), "silver", D("5.00"), True), ("A", dt.date(2026, 1, 6), "gold", D("2.00"), True),
         ("B", dt.date(2026, 1, 7), None, D("1.00"), True), ("B", dt.date(2026, 1, 7), "gold", D("9.00"), False)],
        "merchant_id string, order_date date, merchant_tier_then string, net_amount decimal(18,2), is_settled boolean",
    )
    rows = {r["merchant_tier"]: (r["net_revenue_then"], r["net_revenue_now"]) for r in revenue_by_tier_at_sale(lines, merchants).collect()}
    assert rows == {"silver": (D("5.00"), D("1.00")), "gold": (D("2.00"), D("7.00")), "unknown": (D("1.00"), D("0.00"))}
