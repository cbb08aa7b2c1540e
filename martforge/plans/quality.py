"""The warehouse's data checks: targets, declared values and rules.

Each query returns its violations in a fixed shape. The suite that runs all
checks is in :mod:`martforge.plans.suite`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.columns import UNKNOWN_KEY
from martforge.operators import checks
from martforge.plans.warehouse import Warehouse
from martforge.session import spread
from martforge.sources.landing import union_all

NOT_NULL_TARGETS = [
    ("users", "user_id"),
    ("users", "email"),
    ("merchants", "merchant_id"),
    ("products", "product_id"),
    ("products", "merchant_id"),
    ("carts", "cart_id"),
    ("shop_orders", "order_id"),
    ("shop_orders", "user_id"),
    ("payments", "txn_id"),
    ("shop_orders", "cart_id"),
]

UNIQUE_TARGETS = [("payments", "txn_id"), ("payments", "psp_ref"), ("users", "email")]

# Declared values of the enumerated columns.
ACCEPTED_VALUES = [
    ("stg_merchants", "merchant_tier", ["bronze", "silver", "gold", "platinum"]),
    ("stg_carts", "cart_status", ["abandoned", "converted", "active"]),
    ("stg_transactions", "txn_status", ["approved", "declined", "refunded"]),
    ("stg_products", "price_tier", ["budget", "mid", "premium"]),
    ("dim_payment_methods", "method_family", ["card", "bank", "wallet", "unknown"]),
]

RELATIONSHIP_TARGETS = [
    ("products", "merchant_id", "merchants", "merchant_id"),
    ("shop_orders", "user_id", "users", "user_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("carts", "user_id", "users", "user_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
]

POSITIVE_TARGETS = [
    ("stg_products", "list_price"),
    ("stg_cart_items", "quantity"),
    ("stg_order_items", "quantity"),
    ("fct_order_items", "units"),
]


def _status(count: Column) -> Column:
    return F.when(count == 0, "pass").otherwise("fail")


def not_null_report(wh: Warehouse) -> DataFrame:
    """(target, null_rows, status) for every not-null target; one scan per table."""
    by_table: dict[str, list[str]] = {}
    for table, column in NOT_NULL_TARGETS:
        by_table.setdefault(table, []).append(column)
    frames = []
    for table, columns in by_table.items():
        counts = checks.null_counts(wh.sources.table(table), columns)
        stacked = F.explode(
            F.array(
                *[
                    F.struct(F.lit(f"{table}.{c}").alias("target"), F.col(c).alias("null_rows"))
                    for c in columns
                ]
            )
        )
        frames.append(counts.select(stacked.alias("t")).select("t.*"))
    out = union_all(frames)
    return out.select("target", "null_rows", _status(F.col("null_rows")).alias("status"))


def unique_violations(wh: Warehouse) -> DataFrame:
    frames = [
        checks.unique(wh.sources.table(t), c).select(
            F.lit(f"{t}.{c}").alias("target"), "unique_field", "n_records"
        )
        for t, c in UNIQUE_TARGETS
    ]
    return union_all(frames)


def accepted_value_violations(wh: Warehouse) -> DataFrame:
    frames = [
        checks.accepted_values(wh.model(model), column, values).select(
            F.lit(f"{model}.{column}").alias("target"), "value_field", "n_records"
        )
        for model, column, values in ACCEPTED_VALUES
    ]
    return union_all(frames)


def relationship_violations(wh: Warehouse) -> DataFrame:
    frames = [
        checks.relationships(
            wh.sources.table(child), column, spread(wh.sources.table(parent).select(field), field), field
        ).select(F.lit(f"{child}.{column}").alias("target"), "from_field")
        for child, column, parent, field in RELATIONSHIP_TARGETS
    ]
    return union_all(frames)


def positive_value_report(wh: Warehouse) -> DataFrame:
    frames = []
    for model, column in POSITIVE_TARGETS:
        bad = F.coalesce(F.col(column) <= 0, F.lit(True))
        frames.append(
            wh.model(model).agg(F.count_if(bad).alias("violating_rows")).select(
                F.lit(f"{model}.{column}").alias("target"), "violating_rows"
            )
        )
    out = union_all(frames)
    return out.select("target", "violating_rows", _status(F.col("violating_rows")).alias("status"))


def reconciles_to_source(wh: Warehouse, tol: float = 0.01) -> DataFrame:
    """Fact net total against raw quantity x price - discount over all stored lines."""
    raw = wh.sources.order_items
    source_value = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price") - F.col("discount_amt")
    return checks.totals_differ(
        wh.fct_order_items, "net_amount", "fact_total", raw, source_value, "source_total", tol
    )


def mart_agrees_with_fact(wh: Warehouse, mart: DataFrame | None = None, tol: float = 0.01) -> DataFrame:
    mart = wh.mart_merchant_daily if mart is None else mart
    settled = wh.fct_order_items.filter(F.col("is_settled"))
    return checks.totals_differ(mart, "net_revenue", "mart_total", settled, "net_amount", "fact_total", tol)


def net_equals_parts(wh: Warehouse, tol: float = 0.01) -> DataFrame:
    fact = wh.fct_order_items
    bad = checks.measure_equals_parts(
        fact, "net_amount", F.col("gross_amount") - F.col("discount_amount"), tol
    )
    return bad.select("order_item_sk", "net_amount", "gross_amount", "discount_amount")


UNKNOWN_SHARE_KEYS = {
    "fct_order_items": ["merchant_sk", "product_sk", "user_sk"],
    "fct_transactions": ["user_sk"],
    "fct_carts": ["user_sk", "merchant_sk"],
}


def unknown_member_share(wh: Warehouse, max_share: float = 0.01) -> DataFrame:
    return union_all(
        [
            checks.unknown_member_share(wh.model(name), name, keys, max_share, UNKNOWN_KEY)
            for name, keys in UNKNOWN_SHARE_KEYS.items()
        ]
    )


def no_fan_out(wh: Warehouse, tol: float = 0.01) -> DataFrame:
    return checks.no_fan_out(wh.fct_order_items, wh.payments_per_order, "order_id", "net_amount", tol)


def flag_matches_presence(wh: Warehouse) -> DataFrame:
    return checks.flag_matches_presence(wh.fct_carts, "is_converted", "order_id").select(
        "cart_id", "is_converted", "order_id"
    )


# Row-level CHECK rules on stored order lines.
def order_line_rules() -> dict[str, Column]:
    q, price, disc = F.col("quantity"), F.col("unit_price"), F.col("discount_amt")
    return {
        "quantity_positive": q > 0,
        "unit_price_nonneg": price >= 0,
        "discount_nonneg": disc >= 0,
        "discount_within_gross": disc <= q.cast("decimal(10,0)") * price,
    }


def order_line_constraint_violations(wh: Warehouse) -> DataFrame:
    lines = wh.sources.order_items
    return lines.select(
        "order_id", "line_no", F.explode(checks.broken_rules(order_line_rules())).alias("rule_name")
    )


# Source CHECK rules: rule name -> (table, predicate); NULL passes.
def source_rules() -> dict[str, tuple[str, Column]]:
    return {
        "users_is_guest_01": ("users", F.col("is_guest").isin(0, 1)),
        "merchants_tier_allowed": ("merchants", F.col("tier").isin("bronze", "silver", "gold", "platinum")),
        "merchants_commission_0_1": ("merchants", F.col("commission_pct").between(0, 1)),
        "products_list_price_positive": ("products", F.col("list_price") > 0),
        "products_unit_cost_nonneg": ("products", F.col("unit_cost") >= 0),
        "carts_status_allowed": ("carts", F.col("status").isin("abandoned", "converted", "active")),
        "cart_items_quantity_positive": ("cart_items", F.col("quantity") > 0),
        "order_items_quantity_positive": ("order_items", F.col("quantity") > 0),
        "order_items_unit_price_nonneg": ("order_items", F.col("unit_price") >= 0),
        "order_items_discount_nonneg": ("order_items", F.col("discount_amt") >= 0),
        "payments_status_allowed": ("payments", F.col("status").isin("approved", "declined", "refunded")),
    }


def damage_profile(wh: Warehouse) -> DataFrame:
    """Six diagnostics of where revenue was damaged, as (diagnostic, detail, value).

    The totals form one row, from which the diagnostics are listed, so each is
    computed once. The fact is read several times: give the warehouse a stored one.
    """
    fact = wh.fct_order_items
    totals = fact.agg(
        F.coalesce(F.sum(F.when(F.col("is_settled"), F.col("net_amount"))), F.lit(0)).alias("settled"),
        F.count_if(F.col("net_amount").isNull()).alias("null_net"),
        F.coalesce(F.sum("net_amount"), F.lit(0)).alias("all_net"),
    )
    orphans = fact.join(wh.dim_merchants.select("merchant_sk"), "merchant_sk", "left_anti").agg(
        F.count(F.lit(1)).alias("n")
    )
    tiers = wh.dim_products.select("price_tier").distinct()
    per_product = fact.groupBy("product_sk").agg(F.count(F.lit(1)).alias("n"))
    per_tier = (
        per_product.join(wh.dim_products.select("product_sk", "price_tier"), "product_sk", "inner")
        .groupBy("price_tier")
        .agg(F.sum("n").alias("n"))
    )
    tier_rows = tiers.join(per_tier, "price_tier", "left").select(
        "price_tier", F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )
    mart_total = wh.mart_merchant_daily.agg(F.coalesce(F.sum("net_revenue"), F.lit(0)).alias("mart"))
    raw = wh.sources.order_items
    source_total = raw.agg(
        F.coalesce(
            F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price") - F.col("discount_amt")),
            F.lit(0),
        ).alias("source")
    )
    # One-row totals side by side.
    scalars = totals.crossJoin(orphans).crossJoin(mart_total).crossJoin(source_total)
    values = {
        "total_revenue": F.col("settled"),
        "null_net_amount": F.col("null_net"),
        "orphan_merchant_rows": F.col("n"),
        "mart_minus_fact": F.col("mart") - F.col("settled"),
        "fact_minus_source": F.col("all_net") - F.col("source"),
    }
    money = "decimal(18,2)"
    listed = F.array(*[F.struct(F.lit(name).alias("diagnostic"), value.cast(money).alias("value")) for name, value in values.items()])
    whole = scalars.select(F.explode(listed).alias("found")).select(
        "found.diagnostic", F.lit(None).cast("string").alias("detail"), "found.value"
    )
    tiered = tier_rows.select(F.lit("rows_per_price_tier").alias("diagnostic"), F.col("price_tier").alias("detail"), F.col("n").cast(money).alias("value"))
    return whole.unionByName(tiered)
