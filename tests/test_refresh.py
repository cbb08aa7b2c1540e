"""Refreshing the star by batches: only touched days are written, and a batch counts once."""

import os

from pyspark.sql import functions as F

from martforge.plans.refresh import ROW_KEYS, StarRefresh
from martforge.sources.landing import SourceTables


def written_days(root, name):
    return {day: sorted(os.listdir(f"{root}/{name}/{day}")) for day in os.listdir(f"{root}/{name}") if "=" in day}


def test_a_batch_writes_only_the_days_it_touches(spark, data_root, scratch):
    tables = SourceTables(spark, os.path.join(data_root, "sf0.001"))
    few = {name: tables.table(name) for name in ROW_KEYS}
    few["carts"] = few["carts"].where("created_ts < '2025-07-20'")
    few["shop_orders"] = few["shop_orders"].where("order_ts < '2025-07-20'")
    refresh = StarRefresh(tables, scratch)
    assert refresh.apply("1", few)
    before, sales = written_days(scratch, "mart_funnel_daily"), written_days(scratch, "fct_order_items")
    order = few["shop_orders"].where("status = 'paid' AND cart_id IS NOT NULL").orderBy("order_id").limit(1)
    nothing = {name: frame.limit(0) for name, frame in few.items()}
    change = nothing | {"shop_orders": order.withColumn("status", F.lit("payment_failed"))}
    funnel = {row["activity_date"]: row["paid_orders"] for row in refresh.funnel().collect()}
    assert refresh.apply("2", change) and not refresh.apply("2", change)
    after = written_days(scratch, "mart_funnel_daily")
    day = order.first()["order_ts"].date()
    changed = {name for name in after if after[name] != before.get(name)}
    assert f"activity_date={day}" in changed and len(changed) < len(after) / 2
    assert sum(files != sales[name] for name, files in written_days(scratch, "fct_order_items").items()) == 1
    now = {row["activity_date"]: row["paid_orders"] for row in refresh.funnel().collect()}
    assert {d: n for d, n in now.items() if n != funnel[d]} == {day: funnel[day] - 1}


def test_a_later_batch_shuffles_no_untouched_raw_rows(spark, data_root, scratch):
    tables = SourceTables(spark, os.path.join(data_root, "sf0.001"))
    refresh = StarRefresh(tables, scratch)
    refresh.apply("1", {name: tables.table(name) for name in ROW_KEYS})
    one = tables.shop_orders.limit(1)
    picked = refresh._newest("order_items", one, "order_id")
    lines = tables.order_items.join(one, "order_id", "left_semi").dropDuplicates(["order_id", "line_no"])
    assert sorted(map(tuple, picked.collect())) == sorted(map(tuple, lines.select(*picked.columns).collect()))
    plan = picked._jdf.queryExecution().optimizedPlan().toString()
    # The pick by hashed keys stands below the ranking, which shuffles.
    assert plan.index("Window") < plan.index("Join") and "strategy=broadcast" in plan
