"""Jobs that write: landing, the nightly build, checked publishing, quarantine,
corrections and partitioned facts.

Each job writes under a folder it is given (``target``); the query form, which
takes only the source folder, writes under a new folder in the session's
shared checkpoint folder and returns what it wrote, read back from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.jobs.warehouse import warehouse
from martforge.operators import checks
from martforge.plans import quality, returns, views
from martforge.plans.warehouse import BUILD_ORDER, MODEL_KEYS, READS_MODELS, STAGING_MODELS, Warehouse
from martforge.session import scratch_path
from martforge.sources import landing, mutations
from martforge.sources.landing import SourceTables, table_path, union_all
from martforge.sources.publish import VersionedTables


def land_sources(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Land all eleven raw tables under their declared schemas and profile them.

    Every run is a full refresh: it lands a new version, which readers get once it is complete.
    ``SourceTables(spark, VersionedTables(spark, target).published_path("sources"))`` reads it.
    """
    tables = VersionedTables(spark, target or scratch_path(spark, "landed"))
    version = tables.new_version_id()
    profile = landing.land_sources(spark, path, tables.version_path("sources", version))
    tables.publish("sources", version)
    return profile


def build_star_schema(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Nightly full refresh: build every model over the landed tables, write it, count it.

    ``path`` holds the landed shop tables (see :func:`land_sources`). Staging
    models are views over them; dimensions, facts and marts are written as
    versioned tables (readers switch only to complete ones) and each later
    model reads the tables written before it. A rerun, also after a stop
    part-way, starts from the sources and writes new versions, so it gives the
    same tables. The flat views are registered for ad-hoc SQL. Returns
    (model_name, row_count) per model.
    """
    target = (target or scratch_path(spark, "warehouse")).rstrip("/")
    wh = Warehouse(SourceTables(spark, path))
    tables = VersionedTables(spark, f"{target}/models")
    counts = []
    for model in BUILD_ORDER:
        frame = wh.model(model)
        if model in STAGING_MODELS:
            frame.createOrReplaceTempView(model)
            stored = spark.table(model)
        else:
            tables.write(frame, model)
            stored = tables.read(model)
            stored.createOrReplaceTempView(model)
            wh.use(**{model: stored})
        counts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(model).alias("model_name"), "row_count"
        ))
    flat = {name: views.flat_view(wh, name) for name in views.VIEWS} | {
        "v_merchant_day": views.v_merchant_day(wh.mart_merchant_daily),
        "v_hour_of_day": views.v_hour_of_day(wh.mart_hourly_transactions),
    }
    landing.register_views(flat)
    return union_all(counts)


def build_with_checks(wh: Warehouse, tables: VersionedTables) -> DataFrame:
    """Build every model, check its key as it lands, and leave out whatever depends on a failed one.

    A model whose key repeats is 'failed': readers get its new rows, so that the fault can be seen,
    but everything built from it is 'skipped' and keeps the rows of the build before. Returns
    (model_name, status, violations, row_count), with the rows that readers now see.
    """
    rows, broken = [], set()
    for model in BUILD_ORDER:
        violations = None
        if broken & set(READS_MODELS.get(model, ())):
            status = "skipped"
        else:
            tables.write(wh.model(model), model)
            stored = tables.read(model)
            wh.use(**{model: stored})
            key = MODEL_KEYS.get(model)
            violations = checks.unique_combination(stored, key).count() if key else 0
            status = "failed" if violations else "built"
        if status != "built":
            broken.add(model)
        seen = tables.read(model).count() if tables.published_version(model) else 0
        rows.append((model, status, violations, seen))
    return wh.spark.createDataFrame(rows, "model_name string, status string, violations bigint, row_count bigint")


def publish_checked(
    tables: VersionedTables,
    name: str,
    candidate: DataFrame,
    check_builders: dict,
) -> DataFrame:
    """Write ``candidate`` unpublished, check the written copy, publish only if all pass.

    ``check_builders`` maps check names to functions from the written
    candidate to its violations. Returns (check_name, violations, status) per
    check plus a 'published' row; on failure the previous version stays the
    published one.
    """
    version = tables.write_candidate(candidate, name)
    return _publish_if_sound(tables, name, version, tables.read_version(name, version), check_builders)


def publish_group_checked(tables: VersionedTables, group: str, builders: dict, check_builders: dict) -> DataFrame:
    """Like :func:`publish_checked` for several tables that readers must see together.

    ``builders`` maps each table to a function from those written before it to its rows. The checks
    get all written tables by name, and one failure keeps all of them from readers.
    """
    version = tables.write_group(builders, group)
    return _publish_if_sound(tables, group, version, tables.read_group_version(group, version), check_builders)


def _publish_if_sound(tables: VersionedTables, name: str, version: str, written: object, check_builders: dict) -> DataFrame:
    rows = [
        checks_count(build(written), check_name) for check_name, build in check_builders.items()
    ]
    report = reduce(lambda a, b: a.unionByName(b), rows).collect()
    passed = all(r["violations"] == 0 for r in report)
    if passed:
        tables.publish(name, version)
    out = [(r["check_name"], r["violations"], "pass" if r["violations"] == 0 else "fail") for r in report]
    out.append(("published", 0, "pass" if passed else "fail"))
    return tables.spark.createDataFrame(out, "check_name string, violations bigint, status string")


def checks_count(violations: DataFrame, name: str) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations"
    )


def merchant_daily_checks(wh: Warehouse) -> dict:
    return {
        "mart_key_unique": lambda m: checks.unique_combination(m, ["activity_date", "merchant_id"]),
        "net_revenue_not_null": lambda m: checks.not_null(m, "net_revenue"),
        "mart_agrees_with_fact": lambda m: quality.mart_agrees_with_fact(wh, mart=m),
    }


def publish_merchant_daily_checked(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Rebuild the merchant daily mart and publish it only if its three checks pass."""
    wh = warehouse(spark, path)
    tables = VersionedTables(spark, target or scratch_path(spark, "published"))
    return publish_checked(tables, "mart_merchant_daily", wh.mart_merchant_daily, merchant_daily_checks(wh))


def returns_checks(wh: Warehouse) -> dict:
    """Keys of the refund fact and the returns mart, and what they refer to."""
    return {
        "refund_key_unique": lambda t: checks.unique(t["fct_refunds"], "txn_id"),
        "refund_has_order": lambda t: checks.relationships(t["fct_refunds"], "order_id", wh.stg_orders, "order_id"),
        "mart_key_unique": lambda t: checks.unique_combination(t["mart_merchant_returns"], ["merchant_id", "order_month"]),
        "mart_has_merchant": lambda t: checks.relationships(
            t["mart_merchant_returns"], "merchant_id", wh.stg_merchants, "merchant_id"
        ),
    }


def build_returns_area(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Returned orders and revenue per merchant and order month, from a refund fact published with it.

    Both tables are written and checked before readers see either. If a check fails, readers keep
    the version before, and the job stops with the checks that failed.
    """
    wh = warehouse(spark, path)
    tables = VersionedTables(spark, target or scratch_path(spark, "returns"))
    builders = {
        "fct_refunds": lambda _: returns.fct_refunds(wh.fct_transactions_for_totals),
        "mart_merchant_returns": lambda t: returns.mart_merchant_returns(wh.order_lines_enriched, t["fct_refunds"]),
    }
    report = publish_group_checked(tables, "returns", builders, returns_checks(wh))
    failed = [row["check_name"] for row in report.where("status = 'fail'").collect()]
    if failed:
        raise ValueError(f"returns are not published: {', '.join(failed)}")
    return tables.read_group("returns")["mart_merchant_returns"]


def validate_and_quarantine_sources(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Split each checked source table into clean and quarantined rows; count breaches per rule.

    Every run writes a new version of the folders ``clean`` and ``quarantine``, published when
    complete. The clean copies are raw tables like those they come from; quarantined rows carry
    the names of the rules they break. Clean plus quarantined rows equal the input rows.
    """
    tables = VersionedTables(spark, target or scratch_path(spark, "validated"))
    version = tables.new_version_id()
    location = tables.version_path("validated", version)
    src = SourceTables(spark, path)
    rules = quality.source_rules()
    by_table: dict[str, dict] = {}
    for rule_name, (table, predicate) in rules.items():
        by_table.setdefault(table, {})[rule_name] = predicate
    counts = []
    for table, table_rules in by_table.items():
        rows = src.table(table).withColumn("broken_rules", checks.broken_rules(table_rules))
        landing.write_table(rows.where(F.size("broken_rules") == 0).drop("broken_rules"), table_path(f"{location}/clean", table))
        quarantine = table_path(f"{location}/quarantine", table)
        landing.write_table(rows.where(F.size("broken_rules") > 0), quarantine)
        per_rule = (
            spark.read.parquet(quarantine)
            .select(F.explode("broken_rules").alias("rule_name"))
            .groupBy("rule_name")
            .agg(F.count(F.lit(1)).alias("violating_rows"))
        )
        names = spark.createDataFrame([(r,) for r in table_rules], "rule_name string")
        counts.append(
            names.join(per_rule, "rule_name", "left").select(
                "rule_name",
                F.lit(table).alias("table_name"),
                F.coalesce("violating_rows", F.lit(0)).cast("bigint").alias("violating_rows"),
            )
        )
    tables.publish("validated", version)
    return union_all(counts)


# Tier values merchants may carry.
MERCHANT_TIERS = ["bronze", "silver", "gold", "platinum"]


def normalize_tiers(merchants: DataFrame) -> DataFrame:
    """Tiers in the wrong case or with stray spaces, corrected; everything else as it was."""
    clean = F.lower(F.trim(F.col("tier")))
    fixable = (F.col("tier") != clean) & clean.isin(*MERCHANT_TIERS)
    return mutations.update_where(merchants, fixable, {"tier": clean})


def normalize_merchant_tiers(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Merchants with mis-cased or padded tiers corrected."""
    target = target or scratch_path(spark, "merchants-normalized")
    corrected = normalize_tiers(SourceTables(spark, path).merchants)
    landing.write_table(corrected, target)
    return spark.read.parquet(target)


def purge_orphans(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments minus those whose order id matches no order; NULL order ids are kept."""
    known = orders.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    marked = payments.join(known.withColumn("_known", F.lit(True)), "order_id", "left")
    orphan = F.col("order_id").isNotNull() & F.col("_known").isNull()
    return mutations.delete_where(marked, orphan).select(*payments.columns)


def purge_orphan_payments(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Payments minus those pointing to no order."""
    target = target or scratch_path(spark, "payments-purged")
    src = SourceTables(spark, path)
    landing.write_table(purge_orphans(src.payments, src.shop_orders), target)
    return spark.read.parquet(target)


def write_fact_partitioned(fact_with_time: DataFrame, tables: VersionedTables, name: str) -> DataFrame:
    """Write the order-line fact partitioned by order month; report rows and net per month."""
    fact = fact_with_time.withColumn("order_month", F.trunc(F.to_date("ordered_at"), "month")).drop(
        "ordered_at", "merchant_id"
    )
    # Few files per month, and a busy month split into pieces of the advisory size.
    tables.write(fact.hint("rebalance", "order_month"), name, partition_by=["order_month"])
    return tables.read(name).groupBy("order_month").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("net_amount").cast("decimal(18,2)").alias("net_amount"),
    )


def write_marts_partitioned(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Order-line fact written by order month, with rows and net per month; every run is a full refresh."""
    tables = VersionedTables(spark, target or scratch_path(spark, "fct-order-items-by-month"))
    return write_fact_partitioned(warehouse(spark, path).order_line_fact, tables, "fct_order_items")
