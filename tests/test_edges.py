"""Boundary cases the stored tables never reach, on small rows built here."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from martforge.functions.columns import surrogate_key
from martforge.operators import checks
from martforge.operators.lookups import lookup_as_of, lookup_key, with_integer_key
from martforge.plans import analyses, dimensions, intermediate, marts, staging

D = decimal.Decimal


def rows(df, order=None):
    df = df.orderBy(*order) if order else df
    return [tuple(r) for r in df.collect()]


def test_price_bands(spark):
    products = spark.createDataFrame(
        [(1, D("24.99")), (2, D("25.00")), (3, D("79.99")), (4, D("80.00")), (5, None)],
        "product_id long, list_price decimal(12,2)",
    )
    from martforge.functions.columns import price_tier

    got = rows(products.select("product_id", price_tier("list_price").alias("t")), ["product_id"])
    assert [t for _, t in got] == ["budget", "mid", "mid", "premium", "premium"]


def test_tenure_edges(spark):
    ref = dt.date(2026, 6, 29)
    days = [89, 90, 364, 365, -3]
    users = spark.createDataFrame(
        [(i, dt.datetime.combine(ref - dt.timedelta(days=d), dt.time(12))) for i, d in enumerate(days)],
        "user_id long, signed_up_at timestamp_ntz",
    ).select("user_id", "signed_up_at", *[F.lit(None).cast("string").alias(c) for c in
                                          ["user_country", "user_city", "acquisition_channel"]],
             F.lit(True).alias("is_guest"))
    got = rows(dimensions.dim_users(users, ref).select("user_id", "tenure_bucket"), ["user_id"])
    assert [t for _, t in got] == ["new", "3-12m", "3-12m", "1y+", "new"]


def test_dayparts_and_labels(spark):
    hours = rows(dimensions.dim_time_of_day(spark).select("hour_24", "hour_label", "daypart", "is_business_hour"),
                 ["hour_24"])
    parts = {h: p for h, _, p, _ in hours}
    assert (parts[5], parts[6], parts[10], parts[11], parts[13], parts[14], parts[17], parts[18],
            parts[22], parts[23]) == ("overnight", "morning", "morning", "lunch", "lunch", "afternoon",
                                      "afternoon", "evening", "evening", "late")
    assert hours[9][1] == "09:00-09:59"
    assert [h for h, _, _, b in hours if b] == list(range(9, 19))


def test_calendar_days(spark):
    cal = dimensions.Calendar(dt.date(2026, 3, 1), dt.date(2026, 9, 30))
    dates = dimensions.dim_dates(spark, cal)
    assert dates.count() == 214
    first = dates.filter(F.col("date_day") == dt.date(2026, 3, 1)).first()
    assert first["day_of_week"] == 0 and first["day_name"] == "Sunday" and first["is_weekend"]
    assert first["week_of_year"] == 9 and first["month_name"] == "March"
    monday = dimensions.dim_dates(spark, cal, week="monday").filter(F.col("date_day") == dt.date(2026, 3, 1))
    assert monday.first()["week_of_year"] == 8
    across = dimensions.dim_dates(spark, dimensions.Calendar(dt.date(2026, 12, 28), dt.date(2027, 1, 4)))
    weeks = {r["date_day"]: r["week_of_year"] for r in across.collect()}
    assert weeks[dt.date(2027, 1, 1)] == 53 and weeks[dt.date(2027, 1, 4)] == 1


def test_surrogate_key_null_and_order(spark):
    df = spark.createDataFrame([(None, "a"), ("", "a"), ("a", None)], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert len(set(keys)) == 3
    import hashlib

    assert keys[0] == hashlib.md5(b"_null_|a").hexdigest()
    assert keys[1] == hashlib.md5(b"|a").hexdigest()
    swapped = df.select(surrogate_key("y", "x")).collect()[2][0]
    assert swapped == hashlib.md5(b"_null_|a").hexdigest()


def test_payment_methods(spark):
    txns = spark.createDataFrame(
        [("card_visa",), ("cardX1",), ("card",), ("Card_visa",), ("paynow",), ("grabpay",), (None,), ("crypto",)],
        "payment_method string",
    )
    got = {r[0]: (r[1], r[2], r[3]) for r in dimensions.dim_payment_methods(txns)
           .select("payment_method", "method_label", "method_family", "is_card").collect()}
    assert got["card_visa"] == ("Visa", "card", True)
    assert got["cardX1"] == ("unknown", "card", True)
    assert got["card"] == ("unknown", "unknown", False)
    assert got["Card_visa"] == ("unknown", "unknown", False)
    assert got["paynow"] == ("PayNow", "bank", False)
    assert got["grabpay"] == ("GrabPay", "wallet", False)
    assert got[None] == ("unknown", "unknown", None)


def test_staging_flags_and_money(spark):
    payments = spark.createDataFrame(
        [(1, D("10.00"), "approved", None), (2, D("5.00"), "Declined", "x"), (3, D("-4.00"), "refunded", None),
         (4, D("7.00"), "declined", None)],
        "txn_id long, amount decimal(12,2), status string, decline_reason string",
    ).select("txn_id", F.lit(1).cast("long").alias("order_id"), F.lit(None).cast("timestamp_ntz").alias("txn_ts"),
             "amount", F.lit("SGD").alias("currency"), F.lit("paynow").alias("payment_method"), "status",
             "decline_reason", F.lit("p").alias("psp_ref"))
    got = rows(staging.stg_transactions(payments).select(
        "txn_id", "is_approved", "is_declined", "is_refund", "approved_amount", "declined_amount", "decline_reason"
    ), ["txn_id"])
    assert got[0] == (1, 1, 0, 0, D("10.00"), D("0.00"), "none")
    assert got[1] == (2, 0, 0, 0, D("0.00"), D("0.00"), "x")
    assert got[2] == (3, 0, 0, 1, D("0.00"), D("0.00"), "none")
    assert got[3] == (4, 0, 1, 0, D("0.00"), D("7.00"), "none")


def test_half_cent_commission_and_missing_cost(spark):
    lines = spark.createDataFrame(
        [(1, 1, 10, "M1", 1, D("32.90"), D("0.00")), (1, 2, 11, "M1", 2, D("5.00"), D("20.00"))],
        "order_id long, line_no int, product_id long, merchant_id string, quantity int, "
        "unit_price decimal(12,2), discount_amt decimal(12,2)",
    )
    orders = spark.createDataFrame([(1, 7, dt.datetime(2026, 1, 1, 10), True)],
                                   "order_id long, user_id long, ordered_at timestamp_ntz, is_settled boolean")
    products = spark.createDataFrame([(10, D("1.00")), (11, None)], "product_id long, unit_cost decimal(12,2)")
    merchants = spark.createDataFrame([("M1", D("0.1500"))], "merchant_id string, commission_pct decimal(5,4)")
    out = intermediate.enrich_lines(staging.stg_order_items(lines), orders, products, merchants)
    got = rows(out.select("line_no", "net_amount", "commission_amount", "cost_amount", "margin_amount"), ["line_no"])
    assert got[0] == (1, D("32.90"), D("4.94"), D("1.00"), D("31.90"))
    assert got[1] == (2, D("-10.00"), D("-1.50"), None, None)
    kept = intermediate.enrich_lines(staging.stg_order_items(lines), orders, products.filter("product_id = 10"),
                                     merchants.filter("false"), keep_orphans=True)
    got = rows(kept.select("line_no", "commission_amount", "cost_amount", "margin_amount"), ["line_no"])
    assert got == [(1, D("0.00"), D("1.00"), D("31.90")), (2, D("0.00"), D("0.00"), D("-10.00"))]


def test_dominant_merchant_ties_and_totals(spark):
    items = spark.createDataFrame(
        [(1, 100, 1), (1, 101, 1), (2, 200, 1), (2, 201, 1), (2, 202, 1), (3, 300, 1), (3, 301, 1)],
        "cart_id long, product_id long, quantity int",
    ).withColumn("added_at", F.lit(None).cast("timestamp_ntz"))
    products = spark.createDataFrame(
        [(100, "M2", D("10.00")), (101, "M1", D("10.00")),
         (200, "MA", D("50.00")), (201, "MB", D("30.00")), (202, "MB", D("30.00")),
         (300, "MX", None), (301, "MZ", D("1.00"))],
        "product_id long, merchant_id string, list_price decimal(12,2)",
    )
    got = rows(intermediate.cart_contents(items, products), ["cart_id"])
    assert got[0] == (1, 2, 2, D("20.00"), "M1")
    assert got[1] == (2, 3, 3, D("110.00"), "MA")
    assert got[2] == (3, 2, 2, D("1.00"), "MZ")


def test_top_decline_reason_ties(spark):
    fact = spark.createDataFrame(
        [("k", "m", 1, "b"), ("k", "m", 1, "a"), ("k", "m", 0, "z"), ("k", "n", 0, "none"),
         ("k", "o", 1, "none"), ("k", "o", 1, "card"), ("k", "o", 1, "none")],
        "date_key string, payment_method_sk string, is_declined int, decline_reason string",
    ).select("*", F.lit(0).alias("is_approved"), F.lit(0).alias("is_refund"),
             F.lit(D("0.00")).cast("decimal(12,2)").alias("approved_amount"),
             F.lit(D("0.00")).cast("decimal(12,2)").alias("declined_amount"))
    dates = spark.createDataFrame([("k", dt.date(2026, 1, 1))], "date_key string, date_day date")
    methods = spark.createDataFrame([], "payment_method_sk string, payment_method string, method_label string, "
                                        "method_family string")
    got = {r["payment_method_sk"]: r["top_decline_reason"]
           for r in marts.mart_payment_health_daily(fact, methods, dates).collect()}
    assert got == {"m": "a", "n": "none", "o": "none"}


def test_lookup_key_and_as_of(spark):
    fact = spark.createDataFrame([(1, "A", dt.date(2026, 1, 31)), (2, "A", dt.date(2026, 2, 1)),
                                  (3, "B", dt.date(2026, 1, 1)), (4, "Z", dt.date(2026, 1, 1))],
                                 "id int, k string, d date")
    versions = spark.createDataFrame(
        [("A", dt.date(2025, 1, 1), dt.date(2026, 1, 31), "old"), ("A", dt.date(2026, 2, 1), dt.date(9999, 12, 31), "new"),
         ("B", dt.date(2026, 2, 1), dt.date(9999, 12, 31), "late")],
        "k string, valid_from date, valid_to date, v string",
    )
    got = rows(lookup_as_of(fact, versions, "k", "d", ["v"]).select("id", "v"), ["id"])
    assert got == [(1, "old"), (2, "new"), (3, None), (4, None)]
    dim = spark.createDataFrame([("A", "sk-a")], "k string, sk string")
    got = rows(lookup_key(fact, dim, "k", "sk").select("id", "sk"), ["id"])
    assert got == [(1, "sk-a"), (2, "sk-a"), (3, "-1"), (4, "-1")]


def test_integer_keys_match_row_number(spark):
    from pyspark.sql import Window

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 10007).alias("user_id")).repartition(7)
    numbered = with_integer_key(df, ["user_id"], "user_key", num_partitions=5)
    expected = df.select("user_id", F.row_number().over(Window.orderBy("user_id")).alias("want"))
    bad = numbered.join(expected, "user_id").filter(F.col("user_key") != F.col("want"))
    assert numbered.count() == 5000 and bad.count() == 0


def test_checks_boundaries(spark):
    a = spark.createDataFrame([(D("10.00"),)], "v decimal(18,2)")
    b = spark.createDataFrame([(D("10.01"),)], "v decimal(18,2)")
    c = spark.createDataFrame([(D("10.02"),)], "v decimal(18,2)")
    empty = spark.createDataFrame([], "v decimal(18,2)")
    assert checks.totals_differ(a, "v", "x", b, "v", "y").count() == 0
    assert checks.totals_differ(a, "v", "x", c, "v", "y").count() == 1
    assert rows(checks.totals_differ(a, "v", "x", empty, "v", "y")) == [(D("10.00"), D("0.00"))]
    fact = spark.createDataFrame([("-1",)] + [("k",)] * 99, "user_sk string")
    assert checks.unknown_member_share(fact, "f", ["user_sk"]).count() == 0
    fact2 = spark.createDataFrame([("-1",), ("-1",)] + [("k",)] * 98, "user_sk string")
    assert checks.unknown_member_share(fact2, "f", ["user_sk"]).count() == 1
    assert checks.unknown_member_share(spark.createDataFrame([], "user_sk string"), "f", ["user_sk"]).count() == 0
    vals = spark.createDataFrame([(1,), (None,), (0,), (-1,)], "q int")
    assert checks.positive_value(vals, "q").count() == 3
    assert checks.check_constraint(vals, F.col("q") > 0).count() == 2
    dup = spark.createDataFrame([(1,), (1,), (None,), (None,)], "k int")
    assert rows(checks.unique(dup, "k")) == [("1", 2)]
    assert rows(checks.unique_combination(dup, ["k"]), ["k"]) == [(None, 2), (1, 2)]
    tiers = spark.createDataFrame([("gold",), ("Gold",), (None,), ("gold ",)], "t string")
    assert sorted(rows(checks.accepted_values(tiers, "t", ["gold"]))) == [("Gold", 1), ("gold ", 1)]
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "p int")
    parent = spark.createDataFrame([(1,), (None,)], "p int")
    assert rows(checks.relationships(child, "p", parent, "p")) == [("2",), ("2",)]


def test_merchant_drop_ties_and_empty(spark):
    mart = spark.createDataFrame(
        [(dt.date(2026, 6, 3), "M2", "b", D("100.40")), (dt.date(2026, 6, 17), "M2", "b", D("0.60")),
         (dt.date(2026, 6, 3), "M1", "a", D("100.00")), (dt.date(2026, 6, 20), "M1", "a", D("1.00")),
         (dt.date(2026, 5, 1), "M3", "c", D("5.00"))],
        "activity_date date, merchant_id string, merchant_name string, net_revenue decimal(18,2)",
    )
    got = rows(analyses.merchant_drop(mart, k=5))
    assert got == [("M1", "a", D("1"), D("100")), ("M2", "b", D("1"), D("100")), ("M3", "c", D("0"), D("0"))]


def test_peak_hour_ties_and_empty_scope(spark):
    hours = spark.createDataFrame([(13, False, 89), (20, False, 89), (21, False, 10)],
                                  "hour_24 int, is_weekend boolean, attempts bigint")
    got = {r[0]: (r[1], r[2]) for r in analyses.peak_hour(hours).collect()}
    assert got == {"all": (13, 89), "weekday": (13, 89), "weekend": (None, 0)}


def test_decline_triage_zero_attempts(spark):
    health = spark.createDataFrame(
        [(dt.date(2026, 6, 10), "Visa", 0, 0), (dt.date(2026, 6, 11), "Visa", 10, 5), (dt.date(2026, 6, 10), "Amex", 40, 4)],
        "activity_date date, method_label string, attempts bigint, declines bigint",
    )
    got = {r[0]: tuple(r[1:]) for r in analyses.decline_triage(health).collect()}
    assert got["Visa"] == (0, 0, None, 10, 5, 0.5, True)
    assert got["Amex"] == (40, 4, 0.1, 0, 0, None, False)


@pytest.mark.parametrize("denominator", [0, 4])
def test_sales_decomposition_identity(spark, denominator):
    funnel = spark.createDataFrame(
        [(dt.date(2026, 6, 2), denominator, 2, D("30.00")), (dt.date(2026, 6, 16), 10, 5, D("100.00"))],
        "activity_date date, carts_created bigint, paid_orders bigint, net_revenue decimal(18,2)",
    )
    got = {r["period"]: r for r in analyses.sales_decomposition(funnel).collect()}
    recent = got["recent"]
    assert recent["carts_created"] * recent["conversion"] * recent["aov"] == pytest.approx(100.0)
    if denominator == 0:
        assert got["prior"]["conversion"] is None


def test_lookup_current_versions_and_typed_unknown_member(spark):
    from martforge.operators.lookups import unknown_member_row

    dim = spark.createDataFrame(
        [("A", "sk-old", False, D("1.00"), dt.date(2020, 1, 1)), ("A", "sk-new", True, D("2.00"), dt.date(2021, 1, 1))],
        "k string, sk string, is_current boolean, amount decimal(12,2), since date",
    )
    fact = spark.createDataFrame([(1, "A"), (2, "B")], "id int, k string")
    got = rows(lookup_key(fact, dim, "k", "sk", current_only=True).select("id", "sk"), ["id"])
    assert got == [(1, "sk-new"), (2, "-1")]
    unknown = unknown_member_row(dim, "sk", text_ids=("k",), overrides={"is_current": True}).first()
    assert (unknown["k"], unknown["sk"], unknown["is_current"], unknown["amount"], unknown["since"]) == (
        "UNK", "-1", True, D("0.00"), dt.date(1900, 1, 1))
    nulls = unknown_member_row(dim, "sk", policy="null").first()
    assert nulls["amount"] is None and nulls["since"] is None and nulls["k"] == "unknown"
