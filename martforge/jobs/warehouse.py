"""Jobs over the warehouse models: staging, dimensions, facts, marts, views,
metrics and analyses, each read from the raw tables under ``path``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans import analyses, dimensions, marts, metrics, reconciliation, statements, views
from martforge.plans.warehouse import Warehouse
from martforge.sources.landing import SourceTables


def warehouse(spark: SparkSession, path: str) -> Warehouse:
    return Warehouse(SourceTables(spark, path))


# staging
def stg_users(spark: SparkSession, path: str) -> DataFrame:
    """Users renamed and typed; missing city and channel become 'unknown'."""
    return warehouse(spark, path).stg_users


def stg_merchants(spark: SparkSession, path: str) -> DataFrame:
    """Merchants with warehouse column names."""
    return warehouse(spark, path).stg_merchants


def stg_products(spark: SparkSession, path: str) -> DataFrame:
    """Products renamed and typed, banded by list price."""
    return warehouse(spark, path).stg_products


def stg_carts(spark: SparkSession, path: str) -> DataFrame:
    """Carts renamed and typed."""
    return warehouse(spark, path).stg_carts


def stg_cart_items(spark: SparkSession, path: str) -> DataFrame:
    """Cart items renamed and typed."""
    return warehouse(spark, path).stg_cart_items


def stg_orders(spark: SparkSession, path: str) -> DataFrame:
    """Order headers with a settled flag (paid or refunded)."""
    return warehouse(spark, path).stg_orders


def stg_order_items(spark: SparkSession, path: str) -> DataFrame:
    """Order lines with exact gross and net amounts."""
    return warehouse(spark, path).stg_order_items


def stg_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Payment attempts with outcome flags and amounts split by outcome."""
    return warehouse(spark, path).stg_transactions


# intermediate
def order_lines_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Lines joined to order, product and merchant, with commission, cost and margin."""
    return warehouse(spark, path).order_lines_enriched


def cart_contents(spark: SparkSession, path: str) -> DataFrame:
    """Per cart: rows, units, list value and the merchant of the most valuable line."""
    return warehouse(spark, path).cart_contents


def payments_per_order(spark: SparkSession, path: str) -> DataFrame:
    """Payment attempts rolled up per order id."""
    return warehouse(spark, path).payments_per_order


# dimensions
def dim_users(spark: SparkSession, path: str) -> DataFrame:
    """Type-1 user dimension with hashed key and tenure band."""
    return warehouse(spark, path).dim_users


def dim_merchants(spark: SparkSession, path: str) -> DataFrame:
    """Current merchant dimension with open-ended validity."""
    return warehouse(spark, path).dim_merchants


def dim_products(spark: SparkSession, path: str) -> DataFrame:
    """Products of known merchants with price band and merchant name."""
    return warehouse(spark, path).dim_products


def dim_products_versioned(spark: SparkSession, path: str) -> DataFrame:
    """Product dimension with validity from the launch date."""
    return dimensions.dim_products_versioned(warehouse(spark, path).dim_products)


def dim_payment_methods(spark: SparkSession, path: str) -> DataFrame:
    """Distinct payment methods with label, family and card flag."""
    return warehouse(spark, path).dim_payment_methods


def dim_merchants_with_unknown(spark: SparkSession, path: str) -> DataFrame:
    """Merchant dimension plus the unknown member."""
    return dimensions.dim_merchants_with_unknown(warehouse(spark, path).dim_merchants)


def dim_users_integer_keys(spark: SparkSession, path: str) -> DataFrame:
    """Users keyed by a dense integer and a yyyymmdd signup key."""
    return dimensions.dim_users_integer_keys(warehouse(spark, path).dim_users)


# facts
def fct_order_items(spark: SparkSession, path: str) -> DataFrame:
    """Revenue fact: one row per enriched order line."""
    return warehouse(spark, path).fct_order_items


def fct_order_items_keep_orphans(spark: SparkSession, path: str) -> DataFrame:
    """Revenue fact that keeps lines with a missing product or merchant."""
    return warehouse(spark, path).fct_order_items_keep_orphans.select(
        "order_item_sk",
        "date_key",
        "time_key",
        "user_sk",
        "merchant_sk",
        "product_sk",
        "order_id",
        "line_no",
        "units",
        "net_amount",
        "commission_amount",
        "cost_amount",
        "margin_amount",
        "is_settled",
    )


def fct_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Payment fact: one row per attempt of an existing order."""
    return warehouse(spark, path).fct_transactions


def fct_carts(spark: SparkSession, path: str) -> DataFrame:
    """Cart fact: one row per non-empty cart and order."""
    return warehouse(spark, path).fct_carts


# marts
def mart_merchant_daily(spark: SparkSession, path: str) -> DataFrame:
    """Settled sales per day and merchant."""
    return warehouse(spark, path).mart_merchant_daily


def mart_hourly_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Payment attempts per day and hour."""
    return warehouse(spark, path).mart_hourly_transactions


def mart_funnel_daily(spark: SparkSession, path: str) -> DataFrame:
    """Daily funnel from carts to settled sales and payments."""
    return warehouse(spark, path).mart_funnel_daily


def mart_payment_health_daily(spark: SparkSession, path: str) -> DataFrame:
    """Payment health per day and method with the top decline reason."""
    return warehouse(spark, path).mart_payment_health_daily


# flat views
def v_sales_line(spark: SparkSession, path: str) -> DataFrame:
    """Flat view of order lines with their dimension attributes."""
    return views.flat_view(warehouse(spark, path), "v_sales_line")


def v_payment_attempt(spark: SparkSession, path: str) -> DataFrame:
    """Flat view of payment attempts with their dimension attributes."""
    return views.flat_view(warehouse(spark, path), "v_payment_attempt")


def v_cart(spark: SparkSession, path: str) -> DataFrame:
    """Flat view of carts with dominant merchant and channel."""
    return views.flat_view(warehouse(spark, path), "v_cart")


def v_merchant_day(spark: SparkSession, path: str) -> DataFrame:
    """Merchant daily mart without gross revenue and discounts."""
    return views.v_merchant_day(warehouse(spark, path).mart_merchant_daily)


def v_hour_of_day(spark: SparkSession, path: str) -> DataFrame:
    """Hourly mart summed to hour and weekend flag."""
    return views.v_hour_of_day(warehouse(spark, path).mart_hourly_transactions)


# metrics
SALES_METRICS = ["net_revenue", "gross_revenue", "orders", "aov", "units", "margin", "commission"]


def sales_metrics_by_merchant(spark: SparkSession, path: str) -> DataFrame:
    """The seven sales metrics per merchant."""
    wh = warehouse(spark, path)
    return metrics.metrics(wh, SALES_METRICS, by=["merchant_id", "merchant_name"])


def sales_metrics_daily(spark: SparkSession, path: str) -> DataFrame:
    """The seven sales metrics per day."""
    wh = warehouse(spark, path)
    return metrics.metrics(wh, SALES_METRICS, by=["activity_date"])


def payment_metrics_by_method(spark: SparkSession, path: str) -> DataFrame:
    """Decline rate, approval rate and settled amount per method family."""
    wh = warehouse(spark, path)
    return metrics.metrics(
        wh, ["attempts", "decline_rate", "approval_rate", "settled_amount"], by=["method_family"]
    )


def cart_metrics_by_channel(spark: SparkSession, path: str) -> DataFrame:
    """Cart conversion and abandoned value per acquisition channel."""
    wh = warehouse(spark, path)
    out = metrics.metrics(
        wh, ["carts", "cart_conversion_rate", "abandoned_value"], by=["acquisition_channel"]
    )
    return out


def metrics_daily_combined(spark: SparkSession, path: str) -> DataFrame:
    """Sales, payment and cart metrics side by side per day."""
    wh = warehouse(spark, path)
    return metrics.metrics(
        wh,
        [
            "net_revenue",
            "orders",
            "aov",
            "decline_rate",
            "approval_rate",
            "settled_amount",
            "cart_conversion_rate",
            "abandoned_value",
        ],
        by=["activity_date"],
    )


# analyses
def revenue_summary(spark: SparkSession, path: str) -> DataFrame:
    """One-row headline of settled revenue, orders, order value and rows."""
    return analyses.revenue_summary(warehouse(spark, path).for_totals("fct_order_items"))


def merchant_drop(spark: SparkSession, path: str) -> DataFrame:
    """The five merchants whose revenue fell most between two fortnights."""
    return analyses.merchant_drop(warehouse(spark, path).mart_merchant_daily)


def which_merchant_dropped(spark: SparkSession, path: str) -> DataFrame:
    """End to end from the raw tables: stage, enrich, build the fact and mart, answer."""
    wh = warehouse(spark, path)
    return analyses.merchant_drop(wh.mart_merchant_daily)


def peak_hours(spark: SparkSession, path: str) -> DataFrame:
    """The six busiest hours of the day by payment attempts."""
    return analyses.peak_hours(warehouse(spark, path).mart_hourly_transactions)


def peak_hour(spark: SparkSession, path: str) -> DataFrame:
    """Peak hour by attempts overall, on weekdays and on weekends."""
    return analyses.peak_hour(views.v_hour_of_day(warehouse(spark, path).mart_hourly_transactions))


def sales_decomposition(spark: SparkSession, path: str) -> DataFrame:
    """Sales per fortnight as carts x conversion x order value."""
    return analyses.sales_decomposition(warehouse(spark, path).mart_funnel_daily)


def decline_triage(spark: SparkSession, path: str) -> DataFrame:
    """Decline rate per method on an incident day against other days."""
    return analyses.decline_triage(warehouse(spark, path).mart_payment_health_daily)


def incident_triage(spark: SparkSession, path: str) -> DataFrame:
    """End to end from raw payments: stage, build the payment fact and health mart, answer."""
    wh = warehouse(spark, path)
    return analyses.decline_triage(wh.mart_payment_health_daily)


def golden_totals_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """The headline figures every rebuild must reproduce, one row per metric."""
    wh = warehouse(spark, path)
    fact = wh.for_totals("fct_order_items")
    totals = fact.agg(
        F.sum(F.when(F.col("is_settled"), F.col("net_amount"))).alias("settled_net"),
        F.count_distinct(F.when(F.col("is_settled"), F.col("order_id"))).alias("settled_orders"),
        F.count_if("is_settled").alias("fact_rows_settled"),
        F.count(F.lit(1)).alias("fact_rows_all"),
        F.sum("net_amount").alias("all_net"),
    )
    carts = wh.for_totals("fct_carts").agg(
        F.count_if("is_converted").alias("converted"), F.count(F.lit(1)).alias("carts")
    )
    peak = analyses.peak_hour(views.v_hour_of_day(wh.mart_hourly_transactions)).filter(
        F.col("scope") == "all"
    )
    # Three one-row totals side by side.
    row = totals.crossJoin(carts).crossJoin(peak)
    settled_net = F.round("settled_net", 2)
    aov = F.round(F.try_divide(F.col("settled_net"), F.col("settled_orders")), 2)
    pairs = [
        ("settled_net_revenue", settled_net),
        ("settled_orders", F.col("settled_orders")),
        ("aov", aov),
        ("fact_rows_settled", F.col("fact_rows_settled")),
        ("fact_rows_all", F.col("fact_rows_all")),
        ("cart_conversion_pct", F.try_divide(F.col("converted") * 100.0, F.col("carts"))),
        ("peak_hour", F.col("peak_hour_24")),
        ("peak_hour_attempts", F.col("attempts")),
        (
            "overstatement_pct",
            F.try_divide(
                (F.col("all_net") - F.col("settled_net")).cast("double") * 100.0,
                F.col("settled_net").cast("double"),
            ),
        ),
    ]
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("metric_name"), value.cast("double").alias("value"))
                for name, value in pairs
            ]
        )
    )
    return row.select(stacked.alias("m")).select("m.metric_name", "m.value")


def approx_orders_touched_hourly(spark: SparkSession, path: str) -> DataFrame:
    """Hourly payment mart with the distinct-orders count estimated."""
    wh = warehouse(spark, path)
    return marts.approx_orders_touched_hourly(wh.for_totals("fct_transactions"), wh.dim_dates, wh.dim_time_of_day)


def approx_merchant_daily_orders(spark: SparkSession, path: str) -> DataFrame:
    """Merchant daily sales with the distinct-orders count estimated."""
    wh = warehouse(spark, path)
    return marts.approx_merchant_daily_orders(wh.for_totals("fct_order_items"), wh.dim_merchants, wh.dim_dates)


def payment_recovery_by_method(spark: SparkSession, path: str) -> DataFrame:
    """How often an order whose first payment attempt was declined is approved later."""
    wh = warehouse(spark, path)
    return analyses.payment_recovery(wh.stg_transactions, wh.stg_orders)


def cart_abandonment_by_merchant(spark: SparkSession, path: str) -> DataFrame:
    """Abandoned carts and their list value per dominant merchant."""
    return analyses.cart_abandonment_by_merchant(views.flat_view(warehouse(spark, path), "v_cart"))


def reconcile_orders_to_payments(spark: SparkSession, path: str) -> DataFrame:
    """Every order's sales against the money that moved for it."""
    wh = warehouse(spark, path)
    return reconciliation.orders_to_payments(wh.stg_orders, wh.stg_order_items, wh.stg_transactions)


def refund_lag_by_method(spark: SparkSession, path: str) -> DataFrame:
    """Days from order to refund per payment method family."""
    wh = warehouse(spark, path)
    return reconciliation.refund_lag(wh.stg_transactions, wh.stg_orders)


def merchant_cohort_activity(spark: SparkSession, path: str) -> DataFrame:
    """Share of each join month's merchants with settled sales in every later month."""
    wh = warehouse(spark, path)
    return reconciliation.merchant_cohort_activity(wh.fct_order_items_for_totals, wh.stg_merchants)


def customer_lifetime_value(spark: SparkSession, path: str) -> DataFrame:
    """Orders and money per customer, with accounts of the same email merged."""
    wh = warehouse(spark, path)
    return statements.customer_lifetime_value(wh.stg_users, wh.stg_orders, wh.stg_transactions)


def products_bought_together(spark: SparkSession, path: str) -> DataFrame:
    """For every product, the five products that most typically share an order with it."""
    wh = warehouse(spark, path)
    return analyses.products_bought_together(wh.stg_orders, wh.stg_order_items, wh.stg_products)
