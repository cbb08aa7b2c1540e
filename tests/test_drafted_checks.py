"""Drafted checks against a plain comparison of every two columns."""

import os

import pyarrow.parquet as pq
import pytest

from martforge.jobs.checks import draft_source_checks
from martforge.plans.drafts import drafted_checks
from martforge.sources.schemas import SHOP_TABLES


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drafts_equal_a_comparison_of_all_columns(spark, data_root, scale):
    path, columns, expected = os.path.join(data_root, scale), {}, set()
    for name in SHOP_TABLES:
        table = pq.read_table(os.path.join(path, f"{name}.parquet"))
        rows = set(zip(*(column.to_pylist() for column in table.columns)))
        for field, values in zip(table.schema, zip(*rows)):
            if any(value is not None for value in values):
                columns[name, field.name] = str(field.type), values
    parents = {}
    for place, (kind, values) in columns.items():
        filled = [value for value in values if value is not None]
        facts = {"not_null": len(filled) == len(values), "unique": len(set(filled)) == len(filled)}
        expected |= {(check, *place, None, None, None) for check, holds in facts.items() if holds}
        if all(facts.values()):
            parents[place] = kind, set(values)
    for place, (kind, values) in columns.items():
        filled = [value for value in values if value is not None]
        for parent, (parent_kind, known) in parents.items():
            found = sum(value in known for value in filled)
            if parent != place and parent_kind == kind and found * 100 >= len(filled) * 99:
                expected.add(("relationships", *place, *parent, found / len(filled)))
    assert {tuple(row) for row in draft_source_checks(spark, path).collect()} == expected


def test_exactly_ninety_nine_percent_is_a_reference(spark):
    parent = spark.range(99).withColumnRenamed("id", "k")
    child = spark.range(100).selectExpr("id AS row", "id AS k", "CAST(NULL AS BIGINT) AS nothing")
    found = {tuple(row)[:5] for row in drafted_checks({"parent": parent, "child": child}).collect()}
    assert ("relationships", "child", "k", "parent", "k") in found and ("relationships", "parent", "k", "child", "k") in found
    assert not any("nothing" in row for row in found)
    wider = spark.range(101).selectExpr("id AS k")
    assert ("relationships", "child", "k", "parent", "k") not in {
        tuple(row)[:5] for row in drafted_checks({"parent": parent, "child": wider}).collect()
    }


def test_columns_that_share_values_are_joined_not_listed(spark):
    tables = {"parent": spark.range(9).selectExpr("id AS k"), "child": spark.range(9).selectExpr("id % 3 AS k")}
    drafted = drafted_checks(tables)
    assert "collect_list" not in drafted._jdf.queryExecution().optimizedPlan().toString()
    assert ("relationships", "child", "k", "parent", "k", 1.0) in {tuple(row) for row in drafted.collect()}
