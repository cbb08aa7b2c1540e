"""The warehouse as one object: every model, built lazily from the raw tables.

``Warehouse(SourceTables(spark, path))`` exposes each model as an attribute
(``wh.fct_order_items``, ``wh.mart_merchant_daily``, ...). Models are built on
first use and cached as lazy DataFrames, so asking for a mart plans the whole
chain once and Catalyst prunes and pushes down across it. A model can be
replaced by a materialized copy with :meth:`Warehouse.use`, which is how the
full build makes later models read the tables it has just written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from martforge.plans import dimensions, facts, intermediate, marts, staging
from martforge.plans.dimensions import DEFAULT_CALENDAR, TENURE_REFERENCE_DATE, Calendar
from martforge.sources.landing import SourceTables

# Models of the nightly build, in dependency order.
BUILD_ORDER = [
    "stg_users",
    "stg_merchants",
    "stg_products",
    "stg_carts",
    "stg_cart_items",
    "stg_orders",
    "stg_order_items",
    "stg_transactions",
    "dim_dates",
    "dim_time_of_day",
    "dim_users",
    "dim_merchants",
    "dim_products",
    "dim_payment_methods",
    "fct_order_items",
    "fct_transactions",
    "fct_carts",
    "mart_merchant_daily",
    "mart_hourly_transactions",
    "mart_funnel_daily",
    "mart_payment_health_daily",
]
# How facts are built: from which models, with which dimensions to look keys up in.
FACT_BUILDERS = {"fct_order_items": "order_line_fact", "fct_transactions": "fct_transactions", "fct_carts": "fct_carts"}
FACT_INPUTS = {
    "fct_order_items": ["stg_order_items", "stg_orders", "stg_products", "stg_merchants"],
    "fct_transactions": ["stg_transactions", "stg_orders"],
    "fct_carts": ["stg_carts", "cart_contents", "stg_orders"],
}
KEY_DIMENSIONS = {
    "fct_order_items": {"user_sk": "dim_users", "product_sk": "dim_products"},
    "fct_transactions": {"user_sk": "dim_users"},
    "fct_carts": {"user_sk": "dim_users", "merchant_sk": "dim_merchants"},
}
# The built models each one reads, and the columns that identify its rows.
READS_MODELS = {
    "dim_users": ["stg_users"],
    "dim_merchants": ["stg_merchants"],
    "dim_products": ["stg_products", "stg_merchants"],
    "dim_payment_methods": ["stg_transactions"],
    "fct_order_items": [*FACT_INPUTS["fct_order_items"], "dim_users", "dim_merchants", "dim_products", "dim_dates", "dim_time_of_day"],
    "fct_transactions": [*FACT_INPUTS["fct_transactions"], "dim_users", "dim_payment_methods", "dim_dates", "dim_time_of_day"],
    "fct_carts": ["stg_carts", "stg_cart_items", "stg_products", "stg_orders", "dim_users", "dim_merchants", "dim_dates", "dim_time_of_day"],
    "mart_merchant_daily": ["fct_order_items", "dim_merchants", "dim_dates"],
    "mart_hourly_transactions": ["fct_transactions", "dim_dates", "dim_time_of_day"],
    "mart_funnel_daily": ["fct_carts", "fct_order_items", "fct_transactions", "dim_dates"],
    "mart_payment_health_daily": ["fct_transactions", "dim_payment_methods", "dim_dates"],
}
MODEL_KEYS = {
    "stg_users": ["user_id"],
    "stg_merchants": ["merchant_id"],
    "stg_products": ["product_id"],
    "stg_carts": ["cart_id"],
    "stg_orders": ["order_id"],
    "stg_order_items": ["order_id", "line_no"],
    "stg_transactions": ["txn_id"],
    "dim_dates": ["date_key"],
    "dim_time_of_day": ["time_key"],
    "dim_users": ["user_id"],
    "dim_merchants": ["merchant_id"],
    "dim_products": ["product_id"],
    "dim_payment_methods": ["payment_method"],
    "fct_order_items": ["order_item_sk"],
    "fct_transactions": ["txn_sk"],
    "fct_carts": ["cart_sk"],
    "mart_merchant_daily": ["activity_date", "merchant_id"],
    "mart_hourly_transactions": ["activity_date", "hour_24"],
    "mart_funnel_daily": ["activity_date"],
    "mart_payment_health_daily": ["activity_date", "payment_method_sk"],
}
STAGING_MODELS = [m for m in BUILD_ORDER if m.startswith("stg_")]


class Warehouse:
    def __init__(
        self,
        sources: SourceTables,
        calendar: Calendar = DEFAULT_CALENDAR,
        reference_date: dt.date = TENURE_REFERENCE_DATE,
        price_bands: tuple[float, float] = (25, 80),
        facts_by_day: bool = False,
    ):
        self.sources = sources
        self.spark = sources.spark
        self.calendar = calendar
        self.reference_date = reference_date
        self.price_bands = price_bands
        self.facts_by_day = facts_by_day
        self._models: dict[str, DataFrame] = {}
        self._given: set[str] = set()

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        builder = getattr(type(self), f"_build_{name}", None)
        if builder is None:
            raise AttributeError(name)
        if name not in self._models:
            self._models[name] = builder(self)
        return self._models[name]

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    def use(self, **models: DataFrame) -> "Warehouse":
        """Serve the given DataFrames for these models from now on."""
        self._models.update(models)
        self._given.update(models)
        return self

    def for_totals(self, fact: str) -> DataFrame:
        """A fact for totals that read no user, product or cart-merchant key.

        These keys are then not looked up. A fact given by :meth:`use` has them
        already and is read as it is.
        """
        return self.model(fact if fact in self._given else f"{fact}_for_totals")

    def with_attributes(self, fact: str, attributes: dict[str, tuple[str, ...]]) -> tuple[DataFrame, bool]:
        """A fact with dimension columns, by key, and whether it is a stored one that has only the keys.

        A fact yet to be built looks up these keys alone, and brings the columns along.
        """
        if fact in self._given:
            return self.model(fact), True
        needed = {dim: self.model(dim) if key in attributes else None for key, dim in KEY_DIMENSIONS[fact].items()}
        stagings = [self.model(name) for name in FACT_INPUTS[fact]]
        return getattr(facts, FACT_BUILDERS[fact])(*stagings, *needed.values(), self.calendar, attributes=attributes), False

    # staging
    def _build_stg_users(self):
        return staging.stg_users(self.sources.users)

    def _build_stg_merchants(self):
        return staging.stg_merchants(self.sources.merchants)

    def _build_stg_products(self):
        return staging.stg_products(self.sources.products, self.price_bands)

    def _build_stg_carts(self):
        return staging.stg_carts(self.sources.carts)

    def _build_stg_cart_items(self):
        return staging.stg_cart_items(self.sources.cart_items)

    def _build_stg_orders(self):
        return staging.stg_orders(self.sources.shop_orders)

    def _build_stg_order_items(self):
        return staging.stg_order_items(self.sources.order_items)

    def _build_stg_transactions(self):
        return staging.stg_transactions(self.sources.payments)

    # intermediate
    def _build_order_lines_enriched(self):
        return intermediate.order_lines_enriched(
            self.stg_order_items, self.stg_orders, self.stg_products, self.stg_merchants
        )

    def _build_cart_contents(self):
        return intermediate.cart_contents(self.stg_cart_items, self.stg_products)

    def _build_payments_per_order(self):
        return intermediate.payments_per_order(self.stg_transactions)

    # dimensions
    def _build_dim_dates(self):
        return dimensions.dim_dates(self.spark, self.calendar)

    def _build_dim_time_of_day(self):
        return dimensions.dim_time_of_day(self.spark)

    def _build_dim_users(self):
        return dimensions.dim_users(self.stg_users, self.reference_date)

    def _build_dim_merchants(self):
        return dimensions.dim_merchants(self.stg_merchants)

    def _build_dim_products(self):
        return dimensions.dim_products(self.stg_products, self.stg_merchants)

    def _build_dim_payment_methods(self):
        return dimensions.dim_payment_methods(self.stg_transactions)

    # facts
    def _build_order_line_fact(self):
        return facts.order_line_fact(
            self.stg_order_items,
            self.stg_orders,
            self.stg_products,
            self.stg_merchants,
            self.dim_users,
            self.dim_products,
            self.calendar,
            by_day=self.facts_by_day,
        )

    def _build_fct_order_items(self):
        return self.order_line_fact.select(*facts.FCT_ORDER_ITEMS_COLUMNS)

    def _build_fct_order_items_keep_orphans(self):
        return facts.order_line_fact(
            self.stg_order_items,
            self.stg_orders,
            self.stg_products,
            self.stg_merchants,
            self.dim_users,
            self.dim_products,
            self.calendar,
            keep_orphans=True,
        )

    def _build_fct_transactions(self):
        return facts.fct_transactions(
            self.stg_transactions, self.stg_orders, self.dim_users, self.calendar, by_day=self.facts_by_day
        )

    def _build_fct_carts(self):
        return facts.fct_carts(
            self.stg_carts,
            self.cart_contents,
            self.stg_orders,
            self.dim_users,
            self.dim_merchants,
            self.calendar,
            by_day=self.facts_by_day,
        )

    # facts without the keys that marts never read
    def _build_fct_order_items_for_totals(self):
        return facts.order_line_fact(
            self.stg_order_items, self.stg_orders, self.stg_products, self.stg_merchants, None, None, self.calendar
        )

    def _build_fct_transactions_for_totals(self):
        return facts.fct_transactions(self.stg_transactions, self.stg_orders, None, self.calendar)

    def _build_fct_carts_for_totals(self):
        return facts.fct_carts(self.stg_carts, self.cart_contents, self.stg_orders, None, None, self.calendar)

    # marts
    def _build_mart_merchant_daily(self):
        return marts.mart_merchant_daily(
            self.for_totals("fct_order_items"), self.dim_merchants, self.dim_dates
        )

    def _build_mart_hourly_transactions(self):
        return marts.mart_hourly_transactions(
            self.for_totals("fct_transactions"), self.dim_dates, self.dim_time_of_day
        )

    def _build_mart_funnel_daily(self):
        return marts.mart_funnel_daily(
            self.for_totals("fct_carts"),
            self.for_totals("fct_order_items"),
            self.for_totals("fct_transactions"),
            self.dim_dates,
        )

    def _build_mart_payment_health_daily(self):
        return marts.mart_payment_health_daily(
            self.for_totals("fct_transactions"), self.dim_payment_methods, self.dim_dates
        )
