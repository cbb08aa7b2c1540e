"""Named metrics computed at any grain over the flat views.

Each metric belongs to one view. ``metrics()`` aggregates every view on the
requested grain separately and full-joins the results null-safely on the grain
columns, so no fact is ever joined to another fact and ratios are recomputed
from their parts at the grain, never averaged.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.columns import ratio, round_money
from martforge.plans.views import flat_view
from martforge.plans.warehouse import Warehouse


@dataclass(frozen=True)
class Metric:
    name: str
    view: str
    reads: tuple[str, ...]
    definition: str
    filter: object
    build: object
    expression: str = ""
    grain: str = "any grain of the view"
    caveat: str = ""


def _settled() -> Column:
    return F.col("is_paid")


def _m_sum(col: str):
    return lambda: round_money(F.sum(col))


# The metric catalog: name, source view, definition, aggregate, SQL form and caveat.
METRICS: dict[str, Metric] = {
    m.name: m
    for m in [
        Metric("net_revenue", "v_sales_line", ("net_revenue", "is_paid"), "Settled net line amount", _settled, _m_sum("net_revenue"),
               "sum(net_revenue) where is_paid", caveat="Refunds are not subtracted"),
        Metric("gross_revenue", "v_sales_line", ("gross_revenue", "is_paid"), "Settled line amount before discounts", _settled,
               _m_sum("gross_revenue"), "sum(gross_revenue) where is_paid"),
        Metric("orders", "v_sales_line", ("order_id", "is_paid"), "Distinct settled orders", _settled,
               lambda: F.count_distinct("order_id"), "count(distinct order_id) where is_paid",
               caveat="Counts orders, not lines; does not add up across merchants"),
        Metric("aov", "v_sales_line", ("net_revenue", "order_id", "is_paid"), "Average settled order value", _settled,
               lambda: ratio(F.sum("net_revenue"), F.count_distinct("order_id")),
               "sum(net_revenue) / count(distinct order_id) where is_paid",
               caveat="Recomputed from its parts at each grain, never averaged"),
        Metric("units", "v_sales_line", ("units", "is_paid"), "Settled quantity", _settled,
               lambda: F.sum("units").cast("bigint"), "sum(units) where is_paid"),
        Metric("margin", "v_sales_line", ("margin", "is_paid"), "Settled net revenue minus standard cost", _settled,
               _m_sum("margin"), "sum(margin) where is_paid", caveat="Lines without a unit cost are left out"),
        Metric("commission", "v_sales_line", ("commission", "is_paid"), "Settled marketplace take", _settled,
               _m_sum("commission"), "sum(commission) where is_paid",
               caveat="Uses the merchant's current rate"),
        Metric("attempts", "v_payment_attempt", (), "Payment attempts, refunds included", None,
               lambda: F.count(F.lit(1)), "count(*)"),
        Metric("decline_rate", "v_payment_attempt", ("is_declined",), "Declined attempts over all attempts", None,
               lambda: ratio(F.sum("is_declined"), F.count(F.lit(1))), "sum(is_declined) / count(*)",
               caveat="Refund rows are in the denominator"),
        Metric("approval_rate", "v_payment_attempt", ("is_approved",), "Approved attempts over all attempts", None,
               lambda: ratio(F.sum("is_approved"), F.count(F.lit(1))), "sum(is_approved) / count(*)",
               caveat="With refunds present, approval and decline rates sum to less than 1"),
        Metric("settled_amount", "v_payment_attempt", ("is_approved", "is_refund", "attempt_amount"), "Signed amount of approved and refund rows", None,
               lambda: F.coalesce(
                   round_money(F.sum(F.when((F.col("is_approved") == 1) | (F.col("is_refund") == 1),
                                            F.col("attempt_amount")))),
                   F.lit(0).cast("decimal(18,2)")),
               "sum(attempt_amount) where is_approved = 1 or is_refund = 1",
               caveat="Refunds are negative"),
        Metric("carts", "v_cart", (), "Carts with at least one item", None, lambda: F.count(F.lit(1)), "count(*)"),
        Metric("cart_conversion_rate", "v_cart", ("is_converted",), "Converted carts over carts", None,
               lambda: ratio(F.count_if("is_converted"), F.count(F.lit(1))),
               "count(*) where is_converted / count(*)", caveat="An order of any status converts its cart"),
        Metric("abandoned_value", "v_cart", ("abandoned_value",), "List value of unconverted carts", None,
               _m_sum("abandoned_value"), "sum(abandoned_value)"),
    ]
}

# Computed in two steps (sum per hour, then the top hour), by analyses.peak_hour.
PEAK_HOUR_DEFINITION = (
    "peak_hour",
    "Hour of day with the most payment attempts, ties to the lowest hour",
    "hour_24 with max(sum(attempts)) over v_hour_of_day",
    "v_hour_of_day",
    "all days, weekdays or weekends",
    "Summed over days before the top hour is picked",
)


def full_join_null_safe(frames: list[DataFrame], by: list[str]) -> DataFrame:
    """Full outer join on ``by`` where NULL matches NULL; grain columns coalesced."""
    if not by:
        return reduce(lambda a, b: a.crossJoin(b), frames)

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        renamed = right.select(
            *[F.col(c).alias(f"_r_{c}") for c in by], *[c for c in right.columns if c not in by]
        )
        cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in by])
        joined = left.join(renamed, cond, "full")
        for c in by:
            joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(f"_r_{c}"))).drop(f"_r_{c}")
        return joined

    return reduce(join, frames)


def metrics(
    wh: Warehouse,
    names: list[str],
    by: list[str] | tuple[str, ...] = (),
    where: Column | None = None,
    where_reads: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Compute the named metrics grouped by ``by``.

    Metrics of one view share one aggregation; different views are aggregated
    separately and combined null-safely on ``by``. Without ``by`` the result
    is one row (a total over no rows still gives a row). A condition ``where``
    names the view columns it reads, as a view joins only what is asked for.
    """
    by = list(by)
    per_view: dict[tuple[str, bool], list[Metric]] = {}
    for name in names:
        metric = METRICS[name]
        per_view.setdefault((metric.view, metric.filter is not None), []).append(metric)
    frames = []
    for (view_name, filtered), group in per_view.items():
        columns = dict.fromkeys([*by, *where_reads, *(c for m in group for c in m.reads)])
        df = flat_view(wh, view_name, list(columns) or ["activity_date"])
        if where is not None:
            df = df.filter(where)
        if filtered:
            df = df.filter(group[0].filter())
        aggs = [m.build().alias(m.name) for m in group]
        frames.append(df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs))
    combined = full_join_null_safe(frames, by)
    return combined.select(*by, *names)


def metric_definitions(spark: SparkSession) -> DataFrame:
    """The metric catalog as a table, one row per metric."""
    rows = [(m.name, m.definition, m.expression, m.view, m.grain, m.caveat or None) for m in METRICS.values()]
    rows.append(PEAK_HOUR_DEFINITION)
    return spark.createDataFrame(
        rows,
        "metric_name string, definition string, sql_expression string, source_view string, "
        "grain string, caveat string",
    )
