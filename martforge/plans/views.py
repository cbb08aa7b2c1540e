"""Flat views for ad-hoc analysis: one fact each, never two, and no stored ratio.

Every fact row appears exactly once. A '-1' key meets the dimension's unknown
member, whose text is 'unknown', text ids 'UNK', and other attributes NULL.

A view knows which dimension supplies which column, and joins only those that a
query asks for. A fact that is still to be built brings the attributes along
from the joins that resolve its keys, so no dimension is joined twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.columns import UNKNOWN_KEY, round_money
from martforge.operators.lookups import with_unknown_member
from martforge.plans.warehouse import Warehouse


class Attributes(NamedTuple):
    """What a view takes from one dimension, by the fact's key."""

    key: str
    dim: str
    columns: tuple[str, ...]
    bounded: bool = False  # calendar days and the 24 hours, small enough to broadcast at any scale


class View(NamedTuple):
    fact: str
    attributes: tuple[Attributes, ...]
    columns: dict[str, str]  # name in the view: name in the fact or dimension


TEXT_IDS = ("merchant_id",)
DAYS = Attributes("date_key", "dim_dates", ("date_day",), bounded=True)
HOURS = Attributes("time_key", "dim_time_of_day", ("hour_24", "daypart"), bounded=True)


def _named(*names: str, **renamed: str) -> dict[str, str]:
    return {name: name for name in names} | renamed


VIEWS = {
    "v_sales_line": View(
        "fct_order_items",
        (
            DAYS,
            HOURS,
            Attributes("merchant_sk", "dim_merchants", ("merchant_id", "merchant_name", "merchant_tier")),
            Attributes("product_sk", "dim_products", ("product_id", "product_category", "price_tier")),
            Attributes("user_sk", "dim_users", ("user_country", "acquisition_channel")),
        ),
        _named("order_id", "line_no", activity_date="date_day")
        | _named("hour_24", "daypart", "merchant_id", "merchant_name", "merchant_tier")
        | _named("product_id", "product_category", "price_tier", "user_country", "acquisition_channel", "units")
        | _named(gross_revenue="gross_amount", discount="discount_amount", net_revenue="net_amount")
        | _named(commission="commission_amount", margin="margin_amount", is_paid="is_settled"),
    ),
    "v_payment_attempt": View(
        "fct_transactions",
        (
            DAYS,
            HOURS,
            Attributes("payment_method_sk", "dim_payment_methods", ("payment_method", "method_label", "method_family")),
            Attributes("user_sk", "dim_users", ("user_country", "acquisition_channel")),
        ),
        _named("txn_id", "order_id", activity_date="date_day")
        | _named("hour_24", "daypart", "payment_method", "method_label", "method_family")
        | _named("user_country", "acquisition_channel", "attempt_amount", "approved_amount", "declined_amount")
        | _named("is_approved", "is_declined", "is_refund", "decline_reason"),
    ),
    "v_cart": View(
        "fct_carts",
        (
            DAYS,
            HOURS,
            Attributes("merchant_sk", "dim_merchants", ("merchant_id", "merchant_name")),
            Attributes("user_sk", "dim_users", ("acquisition_channel",)),
        ),
        _named("cart_id", "order_id", activity_date="date_day")
        | _named("hour_24", "merchant_id", "merchant_name", "acquisition_channel", "distinct_products", "units")
        | _named("cart_value", "is_converted", "abandoned_value", "minutes_to_order"),
    ),
}


def _unknown_text(fact: DataFrame, key: str, column: str) -> F.Column:
    """An attribute that came with the fact, with the unknown member's text where the key is unknown."""
    unknown = None
    if isinstance(fact.schema[column].dataType, T.StringType):
        unknown = "UNK" if column in TEXT_IDS else "unknown"
    return F.when(F.col(key) == UNKNOWN_KEY, F.lit(unknown)).otherwise(F.col(column))


def flat_view(wh: Warehouse, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A flat view with all its columns, or only those asked for."""
    view = VIEWS[name]
    wanted = {alias: view.columns[alias] for alias in columns or view.columns}
    taken = []
    for found in view.attributes:
        asked = tuple(c for c in found.columns if c in wanted.values())
        if asked:
            taken.append(found._replace(columns=asked))
    brought = {found.key: found.columns for found in taken if not found.bounded}
    rows, stored = wh.with_attributes(view.fact, brought)
    for found in taken:
        if found.bounded or stored:
            dim = wh.model(found.dim).select(found.key, *found.columns)
            if found.key != HOURS.key:  # every hour has a row
                dim = with_unknown_member(dim, found.key, text_ids=TEXT_IDS, policy="null")
            rows = rows.join(F.broadcast(dim) if found.bounded else dim, found.key, "left")
        else:
            rows = rows.withColumns({c: _unknown_text(rows, found.key, c) for c in found.columns})
    return rows.select(*[F.col(source).alias(alias) for alias, source in wanted.items()])


def v_merchant_day(mart_merchant_daily: DataFrame) -> DataFrame:
    return mart_merchant_daily.drop("gross_revenue", "discounts")


def v_hour_of_day(mart_hourly_transactions: DataFrame) -> DataFrame:
    """The hourly mart summed over days to hour and weekend flag.

    Label and daypart are functions of the hour, so grouping by them adds no groups.
    """
    grouped = mart_hourly_transactions.groupBy("hour_24", "is_weekend", "hour_label", "daypart")
    return grouped.agg(
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum("approvals").cast("bigint").alias("approvals"),
        F.sum("declines").cast("bigint").alias("declines"),
        round_money(F.sum("approved_amount")).alias("approved_amount"),
    )
