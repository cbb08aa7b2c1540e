"""History jobs: merchant type-2 history from the monthly extracts, and sales dated against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.jobs.warehouse import warehouse
from martforge.plans import snapshots, statements
from martforge.session import scratch_path
from martforge.sources.landing import SourceTables


def build_merchant_history(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Apply every monthly extract under ``path`` to the history kept at ``root``.

    Without ``root`` the history goes to a new folder under the session's
    checkpoint folder. Extracts already applied there are skipped.
    """
    store = snapshots.merchant_store(spark, root or scratch_path(spark, "merchant-history"))
    snapshots.apply_merchant_extracts(store, SourceTables(spark, path).merchant_feed)
    return snapshots.merchant_versions(store)


def snapshot_merchants(spark: SparkSession, path: str) -> DataFrame:
    """Type-2 merchant history from the monthly extracts."""
    return build_merchant_history(spark, path)


def order_lines_as_of_commission(spark: SparkSession, path: str) -> DataFrame:
    """Each line with the merchant version valid on its order date."""
    versions = build_merchant_history(spark, path)
    lines = snapshots.order_lines_as_of_commission(warehouse(spark, path).order_lines_enriched, versions)
    return lines.drop("is_settled")


def commission_at_historic_rates(spark: SparkSession, path: str) -> DataFrame:
    """Settled commission at historic against current rates per merchant and month."""
    versions = build_merchant_history(spark, path)
    lines = snapshots.order_lines_as_of_commission(warehouse(spark, path).order_lines_enriched, versions)
    return snapshots.commission_at_historic_rates(lines)


def merchant_tier_changes(spark: SparkSession, path: str) -> DataFrame:
    """Merchants moving between tiers per month, from the merchant history."""
    return snapshots.merchant_tier_changes(build_merchant_history(spark, path))


def fct_order_items_versioned(spark: SparkSession, path: str) -> DataFrame:
    """The order-line fact with each sale pointing to the merchant version valid on its date."""
    return snapshots.fct_order_items_versioned(warehouse(spark, path).order_line_fact, build_merchant_history(spark, path))


def revenue_by_tier_at_sale(spark: SparkSession, path: str) -> DataFrame:
    """Settled revenue per month and merchant tier, at the time of the sale against today."""
    wh = warehouse(spark, path)
    lines = snapshots.order_lines_as_of_commission(wh.order_lines_enriched, build_merchant_history(spark, path))
    return snapshots.revenue_by_tier_at_sale(lines, wh.stg_merchants)


def merchant_payouts(spark: SparkSession, path: str) -> DataFrame:
    """Monthly statement per merchant: settled sales less commission and refunds."""
    wh = warehouse(spark, path)
    lines = snapshots.order_lines_as_of_commission(wh.order_lines_enriched, build_merchant_history(spark, path))
    return statements.merchant_payouts(lines, wh.stg_transactions)
