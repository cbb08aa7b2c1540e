"""Fault injection against the check suite, and the jobs that write."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martforge.jobs import maintenance
from martforge.operators import checks
from martforge.plans import marts, quality
from martforge.plans.warehouse import Warehouse
from martforge.sources import mutations
from martforge.sources.landing import SourceTables


@pytest.fixture(scope="module")
def clean(spark, data_root):
    wh = Warehouse(SourceTables(spark, os.path.join(data_root, "sf0.001")))
    fact = wh.fct_order_items.cache()
    yield wh.use(fct_order_items=fact)
    fact.unpersist()


def fresh(clean):
    return Warehouse(clean.sources).use(fct_order_items=clean.fct_order_items)


def first_line(wh):
    row = wh.fct_order_items.orderBy("order_id", "line_no").first()
    return (F.col("order_id") == row["order_id"]) & (F.col("line_no") == row["line_no"])


def test_clean_build_passes_the_targeted_checks(clean):
    fact = clean.fct_order_items
    assert checks.unique(fact, "order_item_sk").count() == 0
    assert checks.not_null(fact, "net_amount").count() == 0
    assert quality.mart_agrees_with_fact(clean).count() == 0


def test_duplicated_fact_line_is_caught(clean):
    wh = fresh(clean)
    damaged = mutations.append_rows(wh.fct_order_items, wh.fct_order_items.filter(first_line(wh)))
    assert checks.unique(damaged, "order_item_sk").count() == 1
    assert checks.unique_combination(damaged, ["order_id", "line_no"]).count() == 1


def test_null_net_amount_is_caught(clean):
    wh = fresh(clean)
    damaged = mutations.update_where(wh.fct_order_items, first_line(wh), {"net_amount": F.lit(None)})
    assert checks.not_null(damaged, "net_amount").count() == 1


def test_orphaned_merchant_key_is_caught(clean):
    wh = fresh(clean)
    damaged = mutations.update_where(wh.fct_order_items, first_line(wh), {"merchant_sk": F.lit("nope")})
    assert checks.relationships(damaged, "merchant_sk", wh.dim_merchants, "merchant_sk").count() == 1


def test_renamed_price_tier_is_caught(clean):
    wh = fresh(clean)
    damaged = mutations.update_where(wh.dim_products, F.col("price_tier") == "budget", {"price_tier": F.lit("cheap")})
    found = checks.accepted_values(damaged, "price_tier", ["budget", "mid", "premium"]).collect()
    assert [r["value_field"] for r in found] == ["cheap"]


def test_mart_without_settled_filter_is_caught_only_by_reconciliation(clean):
    wh = fresh(clean)
    unfiltered = marts.mart_merchant_daily(
        wh.fct_order_items.withColumn("is_settled", F.lit(True)), wh.dim_merchants, wh.dim_dates
    )
    assert quality.mart_agrees_with_fact(wh, mart=unfiltered).count() == 1
    assert checks.unique_combination(unfiltered, ["activity_date", "merchant_id"]).count() == 0
    assert checks.not_null(unfiltered, "net_revenue").count() == 0


def test_source_rows_deleted_after_build_are_caught(clean):
    wh = fresh(clean)
    facts_before = wh.fct_order_items
    raw = wh.sources.order_items
    victim = raw.orderBy("order_id", "line_no").first()
    gone = mutations.delete_where(raw, (F.col("order_id") == victim["order_id"]))
    damaged = Warehouse(wh.sources.override(order_items=gone)).use(fct_order_items=facts_before)
    assert quality.reconciles_to_source(damaged).count() == 1
    assert quality.net_equals_parts(damaged).count() == 0


def test_delete_where_keeps_null_condition_rows(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "k int")
    kept = mutations.delete_where(df, F.col("k") > 2)
    assert sorted((r[0] is None, r[0]) for r in kept.collect()) == [(False, 1), (True, None)]


def test_purge_orphans_law(spark):
    payments = spark.createDataFrame([(1, 10), (2, 99), (3, None), (4, 10)], "txn_id long, order_id long")
    orders = spark.createDataFrame([(10,)], "order_id long")
    kept = maintenance.purge_orphans(payments, orders)
    assert sorted(r["txn_id"] for r in kept.collect()) == [1, 3, 4]


def test_normalize_tiers_is_idempotent(spark):
    merchants = spark.createDataFrame([("a", "Gold"), ("b", "silver "), ("c", "Tin "), ("d", "gold"), ("e", None)],
                                      "merchant_id string, tier string")
    once = maintenance.normalize_tiers(merchants)
    twice = maintenance.normalize_tiers(once)
    got = sorted(tuple(r) for r in once.collect() if r[1] is not None)
    assert got == [("a", "gold"), ("b", "silver"), ("c", "Tin "), ("d", "gold")]
    assert sorted(map(tuple, once.fillna("~").collect())) == sorted(map(tuple, twice.fillna("~").collect()))


def test_key_set_corrections(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c")], "k int, v string")
    keys = spark.createDataFrame([(2,), (2,), (None,)], "k int")
    updated = mutations.update_keys(df, keys, ["k"], {"v": F.lit("z")})
    assert sorted((r["k"] or 0, r["v"]) for r in updated.collect()) == [(0, "c"), (1, "a"), (2, "z"), (2, "z")]
    assert updated.columns == df.columns
    assert sorted(r["k"] or 0 for r in mutations.delete_keys(df, keys, ["k"]).collect()) == [0, 1]
    assert sorted(r["k"] for r in mutations.keep_keys(df, keys, ["k"]).collect()) == [2, 2]
