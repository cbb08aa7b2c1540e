"""Data-check jobs: each returns its violations (no rows means pass) or a verdict table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.jobs.warehouse import warehouse
from martforge.operators import checks
from martforge.plans import drafts, quality, suite
from martforge.session import written_once
from martforge.sources.landing import SourceTables
from martforge.sources.schemas import SHOP_TABLES


def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    """NULL counts of source key and reference columns."""
    return quality.not_null_report(warehouse(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    """Values repeated in declared-unique columns."""
    return quality.unique_violations(warehouse(spark, path))


def check_unique_combination(spark: SparkSession, path: str) -> DataFrame:
    """Products appearing more than once in one cart."""
    return checks.unique_combination(warehouse(spark, path).stg_cart_items, ["cart_id", "product_id"])


def check_accepted_values(spark: SparkSession, path: str) -> DataFrame:
    """Undeclared values in enumerated columns."""
    return quality.accepted_value_violations(warehouse(spark, path))


def check_relationships(spark: SparkSession, path: str) -> DataFrame:
    """Child rows whose key has no parent row."""
    return quality.relationship_violations(warehouse(spark, path))


def check_positive_value(spark: SparkSession, path: str) -> DataFrame:
    """Zero, negative or missing prices and quantities."""
    return quality.positive_value_report(warehouse(spark, path))


def check_reconciles_to_source(spark: SparkSession, path: str) -> DataFrame:
    """Fact net total against the raw lines' total."""
    return quality.reconciles_to_source(warehouse(spark, path))


def check_mart_agrees_with_fact(spark: SparkSession, path: str) -> DataFrame:
    """Merchant daily mart revenue against settled fact revenue."""
    return quality.mart_agrees_with_fact(warehouse(spark, path))


def check_net_equals_parts(spark: SparkSession, path: str) -> DataFrame:
    """Fact rows whose net is not gross minus discount."""
    return quality.net_equals_parts(warehouse(spark, path))


def check_unknown_member_share(spark: SparkSession, path: str) -> DataFrame:
    """Facts with over 1% of rows on the unknown key."""
    return quality.unknown_member_share(warehouse(spark, path))


def check_no_fan_out(spark: SparkSession, path: str) -> DataFrame:
    """Revenue before and after attaching payment roll-ups."""
    return quality.no_fan_out(warehouse(spark, path))


def check_flag_matches_presence(spark: SparkSession, path: str) -> DataFrame:
    """Cart rows whose converted flag disagrees with the order id."""
    return quality.flag_matches_presence(warehouse(spark, path))


def check_constraints(spark: SparkSession, path: str) -> DataFrame:
    """Order lines breaking row-level CHECK rules."""
    return quality.order_line_constraint_violations(warehouse(spark, path))


def damage_profile(spark: SparkSession, path: str) -> DataFrame:
    """Six diagnostics of where revenue was damaged, read from a fact written once."""
    wh = warehouse(spark, path)
    return quality.damage_profile(wh.use(fct_order_items=written_once(wh.fct_order_items, "fact")))


# Models that many checks read, written once before the suite runs; the marts are built from the facts.
SHARED_FACTS = ["fct_order_items", "fct_transactions", "fct_carts"]
SHARED_MARTS = ["mart_merchant_daily", "mart_hourly_transactions", "mart_funnel_daily"]


def _verdicts(spark: SparkSession, path: str) -> list[suite.Verdict]:
    wh = suite.with_saved_models(warehouse(spark, path), SHARED_FACTS)
    return suite.run_checks(suite.with_saved_models(wh, SHARED_MARTS), suite.suite())


def check_suite_report_fixed(spark: SparkSession, path: str) -> DataFrame:
    """The verdict of every check of the suite; one that can't run has failed."""
    rows = [(v.check.name, v.check.kind, v.violations, v.status) for v in _verdicts(spark, path)]
    return spark.createDataFrame(rows, "check_name string, kind string, violations bigint, status string")


LAYERS = {"stg": "staging", "dim": "star", "fct": "star", "mart": "star"}


def check_suite_report(spark: SparkSession, path: str) -> DataFrame:
    """The full suite for whoever has to act on it: failed checks first, with the layer to look at and why one could not run."""
    rows = []
    for v in sorted(_verdicts(spark, path), key=lambda v: (v.status, v.check.name)):
        layer = suite.SINGULAR if v.check.kind == suite.SINGULAR else LAYERS.get(v.check.target.partition("_")[0], "source")
        rows.append((v.check.name, layer, v.check.kind, v.violations, v.status, v.problem))
    columns = "check_name string, layer string, kind string, violations bigint, status string, problem string"
    return spark.createDataFrame(rows, columns)


def draft_source_checks(spark: SparkSession, path: str) -> DataFrame:
    """Checks for the raw shop tables that their data passes today, as a first draft to choose from."""
    sources = SourceTables(spark, path)
    return drafts.drafted_checks({name: sources.table(name) for name in SHOP_TABLES})
