"""The check suite against SQL, and its behaviour when a check breaks or a build changes."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from martforge.plans import suite
from martforge.plans.warehouse import Warehouse
from martforge.sources.landing import SourceTables


def tables(spark, data_root, scale):
    return SourceTables(spark, os.path.join(data_root, scale))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_counts_equal_sql(spark, data_root, scratch, scale):
    wh = Warehouse(tables(spark, data_root, scale))
    con = duckdb.connect()
    for name in {name for check in suite.suite() for name in check.reads}:
        file = os.path.join(scratch, name)
        suite.table(wh, name).write.parquet(file)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file}/*.parquet')")
    verdicts = suite.run_checks(wh, suite.suite())
    parents = {(child, column): parent for child, column, parent in suite.REFERENCES}
    values = {(name, column): found for name, column, found in suite.ACCEPTED_VALUES}
    assert len(verdicts) == 100
    for verdict in verdicts:
        check = verdict.check
        if check.kind == suite.SINGULAR:
            assert verdict.violations == check.find(wh).count()
            continue
        table, _, column = check.target.partition(".")
        statement = suite.VIOLATIONS_SQL[check.kind].format(
            table=table,
            column=column,
            columns=", ".join(suite.COMBINATIONS.get(table, [])),
            parent=parents.get((table, column)),
            values=", ".join(f"'{value}'" for value in values.get((table, column), [])),
        )
        assert (check.name, verdict.violations) == (check.name, con.execute(statement).fetchone()[0])


def test_broken_checks_fail_and_the_others_run(spark, data_root):
    raw = tables(spark, data_root, "sf0.001")
    wh = Warehouse(raw.override(users=raw.users.drop("email").withColumn("email_hash", F.lit("x"))))
    staged = wh.stg_carts.withColumn("cart_status", F.when(F.col("cart_id") > 0, F.raise_error(F.lit("unreadable"))))
    wanted = [c for c in suite.suite() if set(c.reads) <= {"users", "stg_carts", "stg_orders"}]
    found = {v.check.name: v for v in suite.run_checks(wh.use(stg_carts=staged), wanted)}
    broken = {name for name, v in found.items() if v.violations is None}
    assert broken == {"unique:users.email", "not_null:users.email", "accepted_values:stg_carts.cart_status"}
    assert all(found[name].status == "fail" and found[name].problem for name in broken)
    assert len(found) == len(wanted) and found["not_null:users.user_id"].status == "pass"


def test_a_missing_column_leaves_a_hundred_verdicts(spark, data_root):
    raw = tables(spark, data_root, "sf0.001")
    wh = Warehouse(raw.override(shop_orders=raw.shop_orders.drop("user_id")))
    wh = suite.with_saved_models(wh, ["fct_carts"])
    found = {v.check.name: v for v in suite.run_checks(wh, suite.suite())}
    assert len(found) == 100
    assert found["not_null:shop_orders.user_id"].status == found["singular:check_no_fan_out"].status == "fail"
    assert found["unique:users.user_id"].status == found["unique:dim_products.product_sk"].status == "pass"


def test_only_new_findings_are_noticed(spark, data_root):
    before = Warehouse(tables(spark, data_root, "odd"))
    users = before.stg_users
    lost = Warehouse(before.sources).use(stg_users=users.where("user_id IS NOT NULL").limit(5))
    added = Warehouse(before.sources).use(stg_users=users.union(users.orderBy("user_id").limit(1).withColumn("user_id", F.lit(None).cast("bigint"))))
    assert suite.noticing(before, lost, {"stg_users"}, [c for c in suite.suite() if c.kind == "unique"]) == []
    assert "not_null:stg_users.user_id" in {c.name for c in suite.noticing(before, added, {"stg_users"}, suite.suite())}
    assert suite.noticing(before, added, {"stg_carts"}, [c for c in suite.suite() if "stg_carts" not in c.reads]) == []
