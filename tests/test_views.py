"""Flat views: only the joins a query needs, and the same rows whether the fact is stored or yet to be built."""

import os
import re

import pytest
from pyspark.sql import functions as F

from martforge.jobs import warehouse as jobs
from martforge.plans.metrics import metrics
from martforge.plans.views import VIEWS, flat_view
from martforge.plans.warehouse import Warehouse
from martforge.sources.landing import SourceTables


def optimised(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_metrics_join_only_what_they_use(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    daily = optimised(jobs.sales_metrics_daily(spark, path))
    assert len(re.findall(r"\bJoin ", daily)) <= 4
    assert "signup_ts" not in daily and "acquisition_channel" not in daily
    assert len(re.findall(r"\bJoin ", optimised(jobs.payment_metrics_by_method(spark, path)))) == 1


@pytest.mark.parametrize("name", list(VIEWS))
def test_stored_and_unbuilt_facts_give_the_same_view(spark, data_root, name):
    wh = Warehouse(SourceTables(spark, os.path.join(data_root, "odd")))
    stored = Warehouse(wh.sources).use(**{VIEWS[name].fact: wh.model(VIEWS[name].fact)})
    ours, theirs = flat_view(wh, name), flat_view(stored, name)
    assert ours.columns == theirs.columns == list(VIEWS[name].columns)
    assert ours.exceptAll(theirs).count() == theirs.exceptAll(ours).count() == 0
    some = list(VIEWS[name].columns)[2:6]
    assert flat_view(wh, name, some).exceptAll(ours.select(*some)).count() == 0


def test_metrics_with_a_condition(spark, data_root):
    wh = Warehouse(SourceTables(spark, os.path.join(data_root, "sf0.001")))
    line = flat_view(wh, "v_sales_line")
    found = metrics(wh, ["units"], where=F.col("price_tier") == "mid", where_reads=["price_tier"]).first()["units"]
    assert found == line.where("price_tier = 'mid' AND is_paid").agg(F.sum("units")).first()[0]
