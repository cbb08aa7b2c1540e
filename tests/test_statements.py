"""Refund shares and builds with checks against rows worked out by hand. All rows are invented."""

import datetime as dt
from decimal import Decimal as D
from martforge.plans.statements import refund_shares
from martforge.plans.warehouse import  Warehouse


def test_refunds_are_split_to_the_cent(spark):
    sales = [(1, "a", "10.00"), (1, "b", "10.00"), (1, "c", "10.00"), (2, "a", "-3.00"), (2, "b", "9.00"), (3, "b", "0.00"), (3, "a", "0.00"), (4, "a", "1.00")]
    refunds = [(1, "-10.00"), (2, "-4.99"), (3, "-0.03"), (9, "-7.00")]
    day = dt.datetime(2026, 3, 4, 5)
    found = refund_shares(
        spark.createDataFrame([(order, day, D(amount)) for order, amount in refunds], "order_id long, attempted_at timestamp_ntz, amount decimal(12,2)"),
        spark.createDataFrame([(order, merchant, D(net)) for order, merchant, net in sales], "order_id long, merchant_id string, net decimal(18,2)"),
    )
    assert sorted((row["merchant_id"], row["refund"]) for row in found.collect()) == sorted(
        [("a", D("-3.34")), ("b", D("-3.33")), ("c", D("-3.33")), ("a", D("0.00")), ("b", D("-4.99")), ("a", D("-0.02")), ("b", D("-0.01"))]
    )


class StoredModels(Warehouse):
    """A warehouse that serves the given frames for all models."""

    def __init__(self, spark, frames):
        self.spark, self._models, self._given = spark, dict(frames), set(frames)
