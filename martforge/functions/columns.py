"""Column expressions shared by the warehouse models.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written in place of a NULL field when hashing a key.
NULL_TOKEN = "_null_"
# Key of the unknown member that failed lookups point to.
UNKNOWN_KEY = "-1"
# Open end of a validity interval.
OPEN_END = "9999-12-31"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex md5 of the fields as text joined by '|'; NULL becomes '_null_'.

    Integers hash as their decimal digits and dates as YYYY-MM-DD, which is
    what casting them to string gives.
    """
    parts = [F.coalesce(col_of(c).cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def round_money(c: str | Column, places: int = 2, precision: int = 18) -> Column:
    """Round half away from zero and fix the decimal type."""
    return F.round(col_of(c), places).cast(f"decimal({precision},{places})")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, NULL on a zero or NULL denominator."""
    return F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))


def yyyymmdd(c: str | Column) -> Column:
    """Integer date key: year x 10000 + month x 100 + day."""
    d = col_of(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def price_tier(price: str | Column, low: float = 25, high: float = 80) -> Column:
    """'budget' below ``low``, 'mid' below ``high``, else 'premium' (also for NULL)."""
    p = col_of(price)
    return (
        F.when(p < F.lit(low), F.lit("budget"))
        .when(p < F.lit(high), F.lit("mid"))
        .otherwise(F.lit("premium"))
    )


def daypart(hour: str | Column) -> Column:
    """Part of the day an hour (0-23) falls in."""
    h = col_of(hour)
    return (
        F.when(h < 6, "overnight")
        .when(h < 11, "morning")
        .when(h < 14, "lunch")
        .when(h < 18, "afternoon")
        .when(h < 23, "evening")
        .otherwise("late")
    )


def hour_label(hour: str | Column) -> Column:
    """'09:00-09:59' for hour 9."""
    hh = F.lpad(col_of(hour).cast("string"), 2, "0")
    return F.concat(hh, F.lit(":00-"), hh, F.lit(":59"))


# Display labels of the known payment methods, by raw method code.
METHOD_LABELS = {
    "card_visa": "Visa",
    "card_mastercard": "Mastercard",
    "card_amex": "Amex",
    "paynow": "PayNow",
    "grabpay": "GrabPay",
    "bank_transfer": "Bank transfer",
}


def method_label(method: str | Column) -> Column:
    m = col_of(method)
    expr = None
    for code, label in METHOD_LABELS.items():
        expr = (F.when(m == code, label) if expr is None else expr.when(m == code, label))
    return expr.otherwise("unknown")


def is_card(method: str | Column) -> Column:
    """'card' followed by any one character and anything; case-sensitive."""
    return col_of(method).like("card_%")


def method_family(method: str | Column) -> Column:
    m = col_of(method)
    return (
        F.when(is_card(m), "card")
        .when(m.isin("paynow", "bank_transfer"), "bank")
        .when(m == "grabpay", "wallet")
        .otherwise("unknown")
    )


def tenure_bucket(days: str | Column) -> Column:
    """'new' under 90 days (also negative), '3-12m' under 365, else '1y+'."""
    d = col_of(days)
    return F.when(d < 90, "new").when(d < 365, "3-12m").otherwise("1y+")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when ``end`` is earlier."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))
