"""Generated inputs checked against a plain-Python computation of the same rules."""

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martforge.plans import intermediate, staging

D = decimal.Decimal
CENTS = st.integers(min_value=0, max_value=99_999_99).map(lambda c: D(c) / 100)
RATES = st.integers(min_value=0, max_value=10000).map(lambda r: D(r) / 10000)


def half_away(value: D, places: str = "0.01") -> D:
    return value.quantize(D(places), rounding=decimal.ROUND_HALF_UP)


lines_strategy = st.lists(
    st.tuples(st.integers(-3, 50), CENTS, CENTS, RATES, st.one_of(st.none(), CENTS)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=lines_strategy)
def test_line_money_matches_decimal_rules(spark, rows):
    lines = spark.createDataFrame(
        [(1, i, 10 + i, f"M{i}", q, price, disc) for i, (q, price, disc, _, _) in enumerate(rows)],
        "order_id long, line_no int, product_id long, merchant_id string, quantity int, "
        "unit_price decimal(12,2), discount_amt decimal(12,2)",
    )
    orders = spark.createDataFrame([(1, 1, dt.datetime(2026, 1, 1), True)],
                                   "order_id long, user_id long, ordered_at timestamp_ntz, is_settled boolean")
    products = spark.createDataFrame([(10 + i, cost) for i, (*_, cost) in enumerate(rows)],
                                     "product_id long, unit_cost decimal(12,2)")
    merchants = spark.createDataFrame([(f"M{i}", rate) for i, (_, _, _, rate, _) in enumerate(rows)],
                                      "merchant_id string, commission_pct decimal(5,4)")
    out = intermediate.enrich_lines(staging.stg_order_items(lines), orders, products, merchants)
    got = {r["line_no"]: r for r in out.collect()}
    for i, (q, price, disc, rate, cost) in enumerate(rows):
        r = got[i]
        gross = D(q) * price
        net = half_away(gross - disc)
        assert r["gross_amount"] == half_away(gross)
        assert r["net_amount"] == net
        assert r["commission_amount"] == half_away(net * rate)
        if cost is None:
            assert r["cost_amount"] is None and r["margin_amount"] is None
        else:
            assert r["cost_amount"] == half_away(D(q) * cost)
            assert r["margin_amount"] == half_away(net - D(q) * cost)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(st.integers(0, 1000), st.integers(0, 1000)), min_size=1, max_size=20))
def test_ratio_is_null_on_zero_denominator(spark, pairs):
    from martforge.functions.columns import ratio

    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a long, b long")
    got = {row["i"]: row["r"] for row in df.select("i", ratio("a", "b").alias("r")).collect()}
    for i, (a, b) in enumerate(pairs):
        assert got[i] == (None if b == 0 else a / b)
