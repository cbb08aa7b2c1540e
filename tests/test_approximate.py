"""Approximate distinct counts stay within 8% of the exact ones on every row."""

import os

import pytest
from pyspark.sql import functions as F

from martforge.jobs import warehouse as jobs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_orders_touched_within_bound(spark, data_root, scale):
    path = os.path.join(data_root, scale)
    approx = jobs.approx_orders_touched_hourly(spark, path)
    exact = jobs.mart_hourly_transactions(spark, path).select(
        "activity_date", "hour_24", "orders_touched", F.col("attempts").alias("exact_attempts")
    )
    joined = approx.join(exact, ["activity_date", "hour_24"], "full")
    assert joined.filter(F.col("exact_attempts").isNull() | F.col("approx_orders_touched").isNull()).count() == 0
    assert joined.filter(F.col("attempts") != F.col("exact_attempts")).count() == 0
    worst = joined.select(
        F.max(F.abs(F.col("approx_orders_touched") - F.col("orders_touched")) / F.col("orders_touched"))
    ).first()[0]
    assert worst <= 0.08


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_merchant_orders_within_bound(spark, data_root, scale):
    path = os.path.join(data_root, scale)
    approx = jobs.approx_merchant_daily_orders(spark, path)
    exact = jobs.mart_merchant_daily(spark, path).select(
        "activity_date", "merchant_id", F.col("orders"), F.col("net_revenue").alias("exact_net")
    )
    joined = approx.join(exact, ["activity_date", "merchant_id"], "full")
    assert joined.filter(F.col("orders").isNull() | F.col("approx_orders").isNull()).count() == 0
    rel = F.abs(F.col("approx_orders") - F.col("orders")) / F.col("orders")
    aov_rel = F.abs(F.col("aov_estimate") - F.col("exact_net") / F.col("orders")) / F.abs(
        F.col("exact_net") / F.col("orders")
    )
    worst, worst_aov = joined.select(F.max(rel), F.max(aov_rel)).first()
    assert worst <= 0.08 and (worst_aov is None or worst_aov <= 0.0870)
    assert joined.filter(F.col("net_revenue") != F.col("exact_net")).count() == 0
