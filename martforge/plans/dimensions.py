"""Dimensions: calendar, hour of day, users, merchants, products, payment methods.

Keys are md5 hashes of the business key, so the same entity gets the same key
in every rebuild and facts can compute a key without a lookup when existence is
already known. The calendar and hour tables are generated from their
parameters, so their size is bounded by construction and safe to broadcast.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.columns import (
    OPEN_END,
    UNKNOWN_KEY,
    col_of,
    daypart,
    hour_label,
    is_card,
    method_family,
    method_label,
    surrogate_key,
    tenure_bucket,
    yyyymmdd,
)
from martforge.operators.lookups import with_integer_key, with_unknown_member


@dataclass(frozen=True)
class Calendar:
    """Days from ``start`` up to and including ``last``."""

    start: dt.date = dt.date(2025, 7, 1)
    last: dt.date = dt.date(2026, 8, 31)

    @property
    def days(self) -> int:
        return (self.last - self.start).days + 1

    def contains(self, day: str | Column) -> Column:
        d = col_of(day)
        return d.between(F.lit(self.start), F.lit(self.last))

    def key(self, day: str | Column) -> Column:
        """dim_dates.date_key of a date, '-1' outside the calendar.

        date_key is the hash of the day, so this equals a lookup in dim_dates
        without a join.
        """
        d = col_of(day)
        return F.when(self.contains(d), surrogate_key(d)).otherwise(F.lit(UNKNOWN_KEY))


DEFAULT_CALENDAR = Calendar()
TENURE_REFERENCE_DATE = dt.date(2026, 6, 29)


def dim_dates(spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR, week: str = "iso") -> DataFrame:
    """One row per calendar day with the usual date attributes.

    ``day_of_week`` counts from Sunday = 0. ``week='iso'`` gives ISO weeks;
    ``week='monday'`` counts Monday-started weeks from 0 (days before the
    year's first Monday are week 0).
    """
    day = F.date_add(F.lit(calendar.start), F.col("id").cast("int"))
    days = spark.range(calendar.days).select(day.alias("date_day"))
    dow = F.dayofweek("date_day") - 1
    if week == "iso":
        week_no = F.weekofyear("date_day")
    else:
        monday_based = (F.dayofweek("date_day") + 5) % 7
        week_no = F.floor((F.dayofyear("date_day") + 6 - monday_based) / 7).cast("int")
    return days.select(
        surrogate_key("date_day").alias("date_key"),
        "date_day",
        F.year("date_day").alias("year_number"),
        F.quarter("date_day").alias("quarter_number"),
        F.month("date_day").alias("month_number"),
        F.date_format("date_day", "MMMM").alias("month_name"),
        F.dayofmonth("date_day").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format("date_day", "EEEE").alias("day_name"),
        week_no.alias("week_of_year"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def dim_time_of_day(spark: SparkSession) -> DataFrame:
    """24 rows, one per hour, with label, daypart and business-hour flag."""
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour_24"))
    return hours.select(
        F.col("hour_24").alias("time_key"),
        "hour_24",
        hour_label("hour_24").alias("hour_label"),
        daypart("hour_24").alias("daypart"),
        F.col("hour_24").between(9, 18).alias("is_business_hour"),
    )


def dim_users(stg_users: DataFrame, reference_date: dt.date = TENURE_REFERENCE_DATE) -> DataFrame:
    """Type-1 users; email is dropped, tenure banded in whole days."""
    signed_up_on = F.to_date("signed_up_at")
    days = F.datediff(F.lit(reference_date), signed_up_on)
    return stg_users.select(
        surrogate_key("user_id").alias("user_sk"),
        "user_id",
        "user_country",
        "user_city",
        "acquisition_channel",
        signed_up_on.alias("signed_up_on"),
        tenure_bucket(days).alias("tenure_bucket"),
        "is_guest",
    )


def dim_users_integer_keys(dim_users_df: DataFrame) -> DataFrame:
    """Users keyed the compact way: a dense integer by user_id and a yyyymmdd date key."""
    numbered = with_integer_key(dim_users_df, ["user_id"], "user_key")
    return numbered.select(
        "user_key",
        "user_id",
        yyyymmdd("signed_up_on").alias("signup_date_key"),
        "user_country",
        "tenure_bucket",
    )


def dim_merchants(stg_merchants: DataFrame) -> DataFrame:
    """Current merchants with open-ended validity from their join date."""
    return stg_merchants.select(
        surrogate_key("merchant_id").alias("merchant_sk"),
        "merchant_id",
        "merchant_name",
        "merchant_category",
        "merchant_country",
        "merchant_tier",
        "commission_pct",
        "joined_on",
        F.col("joined_on").alias("valid_from"),
        F.lit(OPEN_END).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def dim_merchants_with_unknown(dim_merchants_df: DataFrame) -> DataFrame:
    return with_unknown_member(
        dim_merchants_df,
        "merchant_sk",
        text_ids=("merchant_id",),
        overrides={
            "joined_on": dt.date(1900, 1, 1),
            "valid_from": dt.date(1900, 1, 1),
            "valid_to": dt.date(9999, 12, 31),
            "is_current": True,
        },
    )


def dim_products(stg_products: DataFrame, stg_merchants: DataFrame) -> DataFrame:
    """Products of known merchants, with the owning merchant's name."""
    names = stg_merchants.select("merchant_id", "merchant_name")
    return stg_products.join(names, "merchant_id", "inner").select(
        surrogate_key("product_id").alias("product_sk"),
        "product_id",
        "sku",
        "product_name",
        "product_category",
        "merchant_id",
        "merchant_name",
        "list_price",
        "unit_cost",
        "price_tier",
        "product_status",
        "launched_on",
    )


def dim_products_versioned(dim_products_df: DataFrame) -> DataFrame:
    """dim_products with validity starting at the launch date."""
    return dim_products_df.select(
        "product_sk",
        "product_id",
        "merchant_id",
        "merchant_name",
        "list_price",
        "price_tier",
        "product_status",
        F.col("launched_on").alias("valid_from"),
        F.lit(OPEN_END).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def payment_method_key(method: str | Column) -> Column:
    """dim_payment_methods key of a method; the fact uses '-1' for a NULL method."""
    m = col_of(method)
    return F.when(m.isNull(), F.lit(UNKNOWN_KEY)).otherwise(surrogate_key(m))


def dim_payment_methods(stg_transactions: DataFrame) -> DataFrame:
    """Distinct raw methods (NULL included) with label, family and card flag."""
    methods = stg_transactions.select("payment_method").distinct()
    return methods.select(
        surrogate_key("payment_method").alias("payment_method_sk"),
        "payment_method",
        method_label("payment_method").alias("method_label"),
        method_family("payment_method").alias("method_family"),
        is_card("payment_method").alias("is_card"),
    )
