"""The full data-check suite: a hundred checks as definitions, each run on its own.

A check is planned only when it runs, so one that can't be planned, or breaks
while it runs, gives a failed verdict and leaves the others alone. Checks that
count rows of one table share a scan of it; should that scan fail, they are run
one by one. Several checks run at once, as most of them are small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.operators import checks
from martforge.plans import quality
from martforge.plans.warehouse import Warehouse
from martforge.session import checkpoint_root
from martforge.sources.schemas import RAW_TABLES

CHECKS_AT_ONCE = 8

# Columns that must be unique and filled, by table.
KEYS = {
    "users": ["user_id", "email"],
    "merchants": ["merchant_id"],
    "products": ["product_id"],
    "carts": ["cart_id"],
    "shop_orders": ["order_id"],
    "payments": ["txn_id"],
    "stg_users": ["user_id"],
    "stg_merchants": ["merchant_id"],
    "stg_products": ["product_id"],
    "stg_carts": ["cart_id"],
    "stg_orders": ["order_id"],
    "stg_transactions": ["txn_id"],
    "dim_dates": ["date_key", "date_day"],
    "dim_time_of_day": ["time_key"],
    "dim_users": ["user_sk", "user_id"],
    "dim_merchants": ["merchant_sk", "merchant_id"],
    "dim_products": ["product_sk", "product_id"],
    "dim_payment_methods": ["payment_method_sk"],
    "fct_order_items": ["order_item_sk"],
    "fct_transactions": ["txn_sk", "txn_id"],
    "fct_carts": ["cart_sk", "cart_id"],
    "mart_funnel_daily": ["activity_date"],
}
UNIQUE_ONLY = {"payments": ["psp_ref"]}
FILLED_ONLY = {
    "products": ["merchant_id"],
    "shop_orders": ["user_id"],
    "stg_users": ["user_country"],
    "stg_merchants": ["merchant_tier"],
    "stg_orders": ["ordered_at"],
    "dim_merchants": ["commission_pct"],
    "fct_order_items": ["date_key", "net_amount"],
    "fct_transactions": ["decline_reason"],
    "mart_merchant_daily": ["net_revenue"],
}
# (table, column, parent table); the parent's column has the same name.
REFERENCES = [
    ("products", "merchant_id", "merchants"),
    ("shop_orders", "user_id", "users"),
    ("stg_order_items", "order_id", "stg_orders"),
    ("fct_order_items", "date_key", "dim_dates"),
    ("fct_order_items", "merchant_sk", "dim_merchants"),
    ("fct_order_items", "product_sk", "dim_products"),
    ("fct_order_items", "user_sk", "dim_users"),
    ("fct_transactions", "payment_method_sk", "dim_payment_methods"),
    ("fct_carts", "merchant_sk", "dim_merchants"),
]
ACCEPTED_VALUES = [
    *quality.ACCEPTED_VALUES,
    ("dim_products", "price_tier", ["budget", "mid", "premium"]),
    ("dim_time_of_day", "daypart", ["overnight", "morning", "lunch", "afternoon", "evening", "late"]),
    ("dim_users", "tenure_bucket", ["new", "3-12m", "1y+"]),
]
COMBINATIONS = {
    "stg_cart_items": ["cart_id", "product_id"],
    "stg_order_items": ["order_id", "line_no"],
    "fct_order_items": ["order_id", "line_no"],
    "mart_merchant_daily": ["activity_date", "merchant_id"],
    "mart_hourly_transactions": ["activity_date", "hour_24"],
}
# Checks across models, with the tables they read.
ACROSS_MODELS = {
    "check_reconciles_to_source": (quality.reconciles_to_source, ("fct_order_items", "order_items")),
    "check_mart_agrees_with_fact": (quality.mart_agrees_with_fact, ("mart_merchant_daily", "fct_order_items")),
    "check_net_equals_parts": (quality.net_equals_parts, ("fct_order_items",)),
    "check_unknown_member_share": (quality.unknown_member_share, tuple(quality.UNKNOWN_SHARE_KEYS)),
    "check_no_fan_out": (quality.no_fan_out, ("fct_order_items", "stg_transactions")),
}
SINGULAR = "singular"

# What each kind of check counts, as SQL over the tables and models.
VIOLATIONS_SQL = {
    "unique": "SELECT count(*) FROM (SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)",
    "not_null": "SELECT count(*) FROM {table} WHERE {column} IS NULL",
    "relationships": (
        "SELECT count(*) FROM {table} WHERE {column} IS NOT NULL"
        " AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{column} = {table}.{column})"
    ),
    "accepted_values": "SELECT count(DISTINCT {column}) FROM {table} WHERE {column} NOT IN ({values})",
    "positive_value": "SELECT count(*) FROM {table} WHERE {column} IS NULL OR {column} <= 0",
    "unique_combination": "SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {columns} HAVING count(*) > 1)",
}


@dataclass(frozen=True)
class Check:
    """A check's kind and target, the tables it reads, and how to find its violations.

    ``counted`` marks the rows to count for checks that report a count only.
    """

    kind: str
    target: str
    reads: tuple[str, ...]
    find: Callable[[Warehouse], DataFrame]
    counted: Callable[[], Column] | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.target}"


@dataclass(frozen=True)
class Verdict:
    """How many violations a check found; None and the reason if it could not run."""

    check: Check
    violations: int | None
    problem: str | None = None

    @property
    def status(self) -> str:
        return "pass" if self.violations == 0 else "fail"


def table(wh: Warehouse, name: str) -> DataFrame:
    """A raw table or a model, by name."""
    return wh.sources.table(name) if name in RAW_TABLES else wh.model(name)


def _on_table(kind: str, name: str, column: str, operator: Callable[..., DataFrame], *args: object) -> Check:
    return Check(kind, f"{name}.{column}", (name,), lambda wh: operator(table(wh, name), column, *args))


def _counting(kind: str, name: str, column: str, bad: Callable[[Column], Column]) -> Check:
    def find(wh: Warehouse) -> DataFrame:
        return table(wh, name).agg(F.count_if(bad(F.col(column))).alias("n_rows")).where("n_rows > 0")

    return Check(kind, f"{name}.{column}", (name,), find, lambda: bad(F.col(column)))


def _reference(child: str, column: str, parent: str) -> Check:
    def find(wh: Warehouse) -> DataFrame:
        return checks.relationships(table(wh, child), column, table(wh, parent), column)

    return Check("relationships", f"{child}.{column}", (child, parent), find)


def _combination(name: str, columns: list[str]) -> Check:
    return Check("unique_combination", name, (name,), lambda wh: checks.unique_combination(table(wh, name), columns))


def _columns(*by_table: dict[str, list[str]]) -> Iterable[tuple[str, str]]:
    return ((name, column) for columns in by_table for name, found in columns.items() for column in found)


def suite() -> list[Check]:
    """Every check of the warehouse, from raw tables to marts."""
    return [
        *(_on_table("unique", name, column, checks.unique) for name, column in _columns(KEYS, UNIQUE_ONLY)),
        *(_counting("not_null", name, column, Column.isNull) for name, column in _columns(KEYS, FILLED_ONLY)),
        *(_reference(*reference) for reference in REFERENCES),
        *(_on_table("accepted_values", name, column, checks.accepted_values, values) for name, column, values in ACCEPTED_VALUES),
        *(
            _counting("positive_value", name, column, lambda value: F.coalesce(value <= 0, F.lit(True)))
            for name, column in quality.POSITIVE_TARGETS
        ),
        *(_combination(name, columns) for name, columns in COMBINATIONS.items()),
        *(Check(SINGULAR, name, reads, find) for name, (find, reads) in ACROSS_MODELS.items()),
    ]


def _run(wh: Warehouse, together: list[Check]) -> list[Verdict]:
    """Verdicts of one check, or of several that count rows of the same table."""
    try:
        if together[0].counted is None:
            return [Verdict(together[0], together[0].find(wh).count())]
        counts = [F.count_if(check.counted()).alias(f"n{k}") for k, check in enumerate(together)]
        return [Verdict(*found) for found in zip(together, table(wh, together[0].reads[0]).agg(*counts).first(), strict=True)]
    except Exception as error:  # whatever breaks one check must not stop the others
        if len(together) > 1:
            return [verdict for check in together for verdict in _run(wh, [check])]
        return [Verdict(together[0], None, str(error).partition("\n")[0])]


def run_checks(wh: Warehouse, found: list[Check]) -> list[Verdict]:
    """One verdict per check, in the order given."""
    groups: dict[object, list[Check]] = {}
    for check in found:
        groups.setdefault(check.reads if check.counted else check.name, []).append(check)
    with ThreadPoolExecutor(CHECKS_AT_ONCE) as pool:
        verdicts = {v.check.name: v for group in pool.map(partial(_run, wh), groups.values()) for v in group}
    return [verdicts[check.name] for check in found]


def with_saved_models(wh: Warehouse, names: Iterable[str]) -> Warehouse:
    """Write models that many checks read to the shared checkpoint folder once, all at the same time.

    A model that can't be built is left out: the checks on it then report that themselves.
    """
    checkpoint_root(wh.spark)

    def save(name: str) -> None:
        try:
            wh.use(**{name: wh.model(name).checkpoint(eager=True)})
        except Exception:
            return

    with ThreadPoolExecutor(CHECKS_AT_ONCE) as pool:
        list(pool.map(save, names))
    return wh


def notices(check: Check, before: Warehouse, after: Warehouse) -> bool:
    """Whether a check finds a violation after a change, or a total or count in one, that it didn't find before."""
    return not check.find(after).exceptAll(check.find(before)).isEmpty()


def noticing(before: Warehouse, after: Warehouse, changed: set[str], found: list[Check]) -> list[Check]:
    """The checks that notice what was done to the changed tables; the others read none of these."""
    concerned = [check for check in found if changed & set(check.reads)]
    with ThreadPoolExecutor(CHECKS_AT_ONCE) as pool:
        seen = pool.map(lambda check: notices(check, before, after), concerned)
        return [check for check, noticed in zip(concerned, seen, strict=True) if noticed]
