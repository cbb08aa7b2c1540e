"""The returns area against rows worked out by hand, and groups of tables published together. All rows are invented."""

import datetime as dt
from decimal import Decimal as D

import pytest
from martforge.plans.returns import fct_refunds, mart_merchant_returns


@pytest.fixture(scope="module")
def lines(spark):
    july, august = dt.datetime(2025, 7, 31, 23), dt.datetime(2025, 8, 1)
    rows = [("a", 1, july, True, "10.00"), ("a", 1, july, True, "10.00"), ("b", 1, july, True, "4.00"), ("a", 2, july, True, "1.50"),
            ("a", 3, july, False, "99.00"), ("a", 4, august, True, "7.00"), ("b", 5, august, True, "2.00")]
    return spark.createDataFrame(
        [(*row[:4], D(row[4])) for row in rows],
        "merchant_id string, order_id long, ordered_at timestamp_ntz, is_settled boolean, net_amount decimal(18,2)",
    )


def refunds_of(spark, rows):
    return fct_refunds(spark.createDataFrame(rows, "txn_id long, order_id long, is_refund int"))


def test_returned_orders_count_whole_and_once(spark, lines):
    # Two refunds for order 1, one of them sent again; order 4 only has a payment.
    once = [(11, 1, 1), (12, 1, 1), (13, 5, 1), (14, 4, 0)]
    refunds = refunds_of(spark, [*once, (11, 1, 1), (11, 1, 1)])
    assert refunds.count() == 3
    found = {tuple(row)[:2]: tuple(row)[2:] for row in mart_merchant_returns(lines, refunds).collect()}
    july, august, none = dt.date(2025, 7, 1), dt.date(2025, 8, 1), D("0.00")
    assert found == {
        ("a", july): (2, 1, D("21.50"), D("20.00")),
        ("b", july): (1, 1, D("4.00"), D("4.00")),
        ("a", august): (1, 0, D("7.00"), none),
        ("b", august): (1, 1, D("2.00"), D("2.00")),
    }
    again = mart_merchant_returns(lines, refunds_of(spark, once))
    assert {tuple(row)[:2]: tuple(row)[2:] for row in again.collect()} == found
