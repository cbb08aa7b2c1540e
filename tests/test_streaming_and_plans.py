"""Streaming marts across restarts, and plan properties of the headline queries."""

import datetime as dt
import decimal
import os
import shutil

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martforge.jobs import warehouse as jobs
from martforge.plans import dimensions, facts, marts, staging
from martforge.sources.landing import SourceTables
from martforge.sources.schemas import PAYMENTS, SHOP_ORDERS, USERS
from martforge.streaming import marts as stream_marts
from martforge.streaming.daily_refresh import DailyRefresh

D = decimal.Decimal


def _payment(txn, order, ts, status="approved", amount="10.00", method="paynow"):
    return (txn, order, ts, D(amount), "SGD", method, status, None, f"psp-{txn}")


def test_hourly_stream_survives_restart_and_replays(spark, scratch):
    # Made-up orders, users and payment attempts for this test.
    tables = os.path.join(scratch, "tables")
    spark.createDataFrame([(1, "a@x", dt.datetime(2025, 1, 1), "SG", None, None, 0)], USERS) \
        .write.parquet(f"{tables}/users.parquet")
    spark.createDataFrame(
        [(10, 1, None, dt.datetime(2026, 1, 1, 9), "paid", "SG", "SGD"),
         (11, 1, None, dt.datetime(2026, 1, 1, 9), "refunded", "SG", "SGD")], SHOP_ORDERS,
    ).write.parquet(f"{tables}/shop_orders.parquet")
    first = [_payment(1, 10, dt.datetime(2026, 1, 1, 9, 5)), _payment(2, 11, dt.datetime(2026, 1, 1, 9, 7)),
             _payment(3, 99, dt.datetime(2026, 1, 1, 9, 8)),                      # no such order
             _payment(4, 10, dt.datetime(2026, 1, 1, 9, 1), "declined", "3.00")]
    second = [_payment(1, 10, dt.datetime(2026, 1, 1, 9, 5)),                      # replay across batches
              _payment(5, 11, dt.datetime(2026, 1, 20, 14, 0), "refunded", "-10.00"),
              _payment(6, 10, dt.datetime(2026, 1, 1, 9, 30), "declined", "1.00")]  # late row, old hour
    incoming, root, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp"
    spark.createDataFrame(first, PAYMENTS).coalesce(1).write.mode("append").parquet(incoming)
    static = SourceTables(spark, tables)
    query, refresh = stream_marts.hourly_payments(spark, incoming, static, root, checkpoint)
    stream_marts.run_to_end(query)
    spark.createDataFrame(second, PAYMENTS).coalesce(1).write.mode("append").parquet(incoming)
    query, refresh = stream_marts.hourly_payments(spark, incoming, static, root, checkpoint)
    stream_marts.run_to_end(query)
    got = sorted(tuple(r) for r in refresh.mart().select(*stream_marts.HOURLY_COLUMNS).collect())

    everything = spark.createDataFrame(first + second, PAYMENTS).dropDuplicates(["txn_id"])
    fct = facts.fct_transactions(
        staging.stg_transactions(everything), staging.stg_orders(static.shop_orders),
        dimensions.dim_users(staging.stg_users(static.users)),
    )
    batch = marts.mart_hourly_transactions(fct, dimensions.dim_dates(spark), dimensions.dim_time_of_day(spark))
    want = sorted(tuple(r) for r in batch.select(*stream_marts.HOURLY_COLUMNS).collect())
    assert got == want
    assert got[0][:4] == (dt.date(2026, 1, 1), 9, 4, 2)


def test_a_day_lost_in_a_stop_does_not_harm_the_others(spark, scratch):
    # Made-up rows: (day, value). The day's partition is gone, as after a stop during its write.
    shape = StructType().add("activity_date", "date").add("v", "integer")
    refresh = DailyRefresh(
        spark, scratch, lambda batch: batch, lambda rows: rows.groupBy("activity_date").agg(F.sum("v").alias("v")), shape
    )
    assert refresh.mart().collect() == [] and refresh.mart().columns == ["activity_date", "v"]
    first, second = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    refresh.process(spark.createDataFrame([(first, 1), (second, 2)], shape), 0)
    shutil.rmtree(f"{scratch}/mart/activity_date=2026-01-01")
    refresh.process(spark.createDataFrame([(first, 5)], shape), 1)
    refresh.process(spark.createDataFrame([(first, 5)], shape), 1)
    assert sorted(map(tuple, refresh.mart().collect())) == [(first, 6), (second, 2)]
    refresh.process(spark.createDataFrame([], shape), 2)
    assert refresh.mart().count() == 2


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_headline_plans_stay_in_the_jvm(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    for job in [jobs.mart_merchant_daily, jobs.mart_hourly_transactions, jobs.mart_funnel_daily,
                jobs.mart_payment_health_daily, jobs.fct_carts, jobs.v_sales_line, jobs.metrics_daily_combined]:
        plan = _plan(job(spark, path))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "Window" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.revenue_summary(spark, path))
    # The revenue summary never needs product names, emails or payment rows.
    assert "product_name" not in plan and "email" not in plan and "psp_ref" not in plan
    plan = _plan(jobs.mart_hourly_transactions(spark, path))
    assert "ship_country" not in plan and "decline_reason" not in plan


def test_totals_look_up_no_users(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    for job in [jobs.revenue_summary, jobs.which_merchant_dropped, jobs.mart_merchant_daily, jobs.mart_hourly_transactions,
                jobs.mart_funnel_daily, jobs.mart_payment_health_daily, jobs.golden_totals_reconciliation]:
        assert not any("users.parquet" in name for name in job(spark, path).inputFiles()), job.__name__


def test_settled_filter_reaches_the_order_scan(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    # Plan strings shorten long filter lists, so look for the start of the pushed filter.
    assert "In(status, [paid" in _plan(jobs.revenue_summary(spark, path))
