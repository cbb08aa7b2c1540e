"""Large groups of work stay dealt out over many tasks, however well their keys compress."""

from types import SimpleNamespace

from pyspark.sql import functions as F

from martforge.operators import checks
from martforge.plans import quality
from martforge.plans.intermediate import enrich_lines
from martforge.plans.warehouse import Warehouse
from martforge.sources.landing import SourceTables


def tasks(frame):
    return frame.select(F.spark_partition_id()).distinct().count()


def test_order_lines_are_spread_by_order(spark):
    ids = spark.range(400)
    lines = ids.selectExpr("id AS order_id", "1 AS product_id", "'M1' AS merchant_id", "2 AS quantity", "CAST(9 AS decimal(18,2)) AS net_amount")
    products = spark.range(1).selectExpr("1 AS product_id", "CAST(3 AS decimal(12,2)) AS unit_cost")
    merchants = spark.range(1).selectExpr("'M1' AS merchant_id", "CAST(0.1 AS decimal(5,4)) AS commission_pct")
    enriched = enrich_lines(lines, ids.selectExpr("id AS order_id", "true AS is_settled"), products, merchants)
    assert tasks(enriched) == 8 and enriched.count() == 400
    assert tasks(enriched.groupBy("order_id", "merchant_id").agg(F.sum("margin_amount"))) == 8


def test_repeated_values_are_found_in_many_tasks(spark):
    twice = spark.range(400).union(spark.range(300))
    found = checks.unique(twice, "id")
    assert tasks(found) == 8 and found.count() == 300
    assert found.schema["unique_field"].dataType.simpleString() == "string"


def test_missing_parents_are_found_in_many_tasks(spark):
    columns = ("merchant_id", "user_id", "order_id")
    children, parents = (spark.range(*ids).select(*[F.col("id").alias(c) for c in columns]) for ids in ((400,), (300, 900)))
    tables = {"merchants": parents, "users": parents, "products": children, "order_items": children, "carts": children, "payments": children}
    sources = SimpleNamespace(table=(tables | {"shop_orders": parents}).get)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        found = quality.relationship_violations(SimpleNamespace(sources=sources))
        assert found.count() == 4 * 300
        assert tasks(found) >= 4 * 8
    finally:
        spark.conf.set(threshold, before)


def test_hashed_keys_are_computed_after_the_joins(spark, data_root):
    warehouse = Warehouse(SourceTables(spark, f"{data_root}/sf0.001"))
    for fact in ("fct_carts", "fct_order_items", "fct_transactions"):
        plan = warehouse.model(fact)._jdf.queryExecution().optimizedPlan().toString()
        assert "md5" in plan and "md5" not in plan[plan.index("Join "):]
