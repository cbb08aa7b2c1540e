"""Type-2 history runs and lineage graph searches on small hand-built inputs."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from martforge.jobs import lineage
from martforge.operators import graph
from martforge.operators.history import HistoryStore, apply_extract
from martforge.plans import snapshots
from martforge.session import written_once

D = decimal.Decimal
FEED = ("merchant_id string, feed_date date, merchant_name string, category string, country string, "
        "tier string, commission_pct decimal(5,4), joined_date date")


def feed_row(mid, day, name="n", tier="gold", pct="0.1000", category="c", country="SG", joined=dt.date(2025, 1, 5)):
    return (mid, day, name, category, country, tier, D(pct) if pct is not None else None, joined)


def versions(store):
    return sorted(
        (r["merchant_id"], r["valid_from"], r["valid_to"], r["is_current"], r["merchant_tier"],
         r["merchant_name"], r["merchant_category"])
        for r in snapshots.merchant_versions(store).collect()
    )


def test_history_rules(spark, scratch):
    jul, aug, sep = dt.date(2025, 7, 1), dt.date(2025, 8, 1), dt.date(2025, 9, 1)
    rows = [
        feed_row("A", jul), feed_row("A", jul),                      # sent twice, identically
        feed_row("A", aug, category="other"),                        # unchecked change only
        feed_row("A", sep, tier="silver", category="third"),         # checked change
        feed_row("B", jul, name=None), feed_row("B", aug, name="b"),  # NULL to value is a change
        feed_row("C", jul),                                          # missing from later extracts
        feed_row("D", sep, joined=dt.date(2025, 8, 20)),             # new key
    ]
    feed = spark.createDataFrame(rows, FEED)
    store = snapshots.merchant_store(spark, os.path.join(scratch, "history"))
    applied = snapshots.apply_merchant_extracts(store, feed)
    assert applied == [jul, aug, sep]
    open_end = dt.date(9999, 12, 31)
    assert versions(store) == [
        ("A", dt.date(2025, 1, 5), dt.date(2025, 8, 31), False, "gold", "n", "other"),
        ("A", sep, open_end, True, "silver", "n", "third"),
        ("B", dt.date(2025, 1, 5), dt.date(2025, 7, 31), False, "gold", None, "c"),
        ("B", aug, open_end, True, "gold", "b", "c"),
        ("C", dt.date(2025, 1, 5), open_end, True, "gold", "n", "c"),
        ("D", dt.date(2025, 8, 20), open_end, True, "gold", "n", "c"),
    ]
    before = versions(store)
    assert snapshots.apply_merchant_extracts(store, feed) == []
    assert versions(store) == before
    assert not store.apply(feed.filter("false").drop("feed_date"), ["merchant_tier"], aug)
    with pytest.raises(ValueError):
        store.apply(feed.filter("false").drop("feed_date"), ["merchant_tier"], dt.date(2025, 8, 15))


def test_history_versions_never_overlap(spark, data_root, scratch):
    src = spark.read.parquet(os.path.join(data_root, "odd", "merchant_feed.parquet"))
    store = snapshots.merchant_store(spark, os.path.join(scratch, "history"))
    snapshots.apply_merchant_extracts(store, src)
    v = snapshots.merchant_versions(store).alias("a")
    w = snapshots.merchant_versions(store).alias("b")
    overlaps = v.join(w, (F.col("a.merchant_id") == F.col("b.merchant_id"))
                      & (F.col("a.valid_from") < F.col("b.valid_from"))
                      & (F.col("a.valid_to") >= F.col("b.valid_from")))
    assert overlaps.count() == 0
    assert v.filter("valid_to < valid_from").count() == 0
    assert v.groupBy("merchant_id").agg(F.count_if("is_current").alias("n")).filter("n != 1").count() == 0


def test_same_day_change_replaces_version(spark):
    schema = "k string, v string, valid_from date, valid_to date, is_current boolean"
    day = dt.date(2026, 1, 1)
    history = spark.createDataFrame([("a", "x", day, dt.date(9999, 12, 31), True)], schema)
    extract = spark.createDataFrame([("a", "y")], "k string, v string")
    out = [tuple(r) for r in apply_extract(history, extract, "k", ["v"], day).collect()]
    assert out == [("a", "y", day, dt.date(9999, 12, 31), True)]


def test_store_reads_only_committed_runs(spark, scratch):
    schema = spark.createDataFrame([], "k string, v string").schema
    store = HistoryStore(spark, os.path.join(scratch, "h"), schema, "k")
    assert store.applied_dates() == [] and store.snapshot().count() == 0
    store.apply(spark.createDataFrame([("a", "x")], "k string, v string"), ["v"], dt.date(2026, 1, 1))
    store.apply(spark.createDataFrame([("a", "y")], "k string, v string"), ["v"], dt.date(2026, 2, 1))
    got = sorted(tuple(r) for r in store.snapshot().collect())
    assert got == [("a", "x", dt.date(2026, 1, 1), dt.date(2026, 1, 31), False),
                   ("a", "y", dt.date(2026, 2, 1), dt.date(9999, 12, 31), True)]


def test_runs_store_only_changes_and_are_merged_now_and_then(spark, scratch):
    # Made-up extracts: (key, checked value, other value) per month.
    months = [[("a", "x", 1), ("b", "x", 1)], [("a", "x", 1), ("b", "x", 1)], [("a", "y", 1), ("b", "x", 2)], [("b", "x", 2)],
              [("a", "y", 3), ("b", "z", 2), ("c", "x", 0)], [("c", "x", 0)], [("a", "w", 3), ("c", "v", 1)]]
    schema = "k string, v string, w int"
    store = HistoryStore(spark, f"{scratch}/h", spark.createDataFrame([], schema).schema, "k", runs_merged=3)
    whole = spark.createDataFrame([], store.schema)
    for n, rows in enumerate(months):
        extract, day = spark.createDataFrame(rows, schema), dt.date(2026, n + 1, 1)
        whole = spark.createDataFrame(apply_extract(whole, extract, "k", ["v"], day).collect(), store.schema)
        assert store.apply(extract, ["v"], day) and not store.apply(extract, ["v"], day)
        assert sorted(map(tuple, store.snapshot().collect())) == sorted(map(tuple, whole.collect()))
        assert sorted(map(tuple, store.current().collect())) == sorted(map(tuple, whole.where("is_current").collect()))
    stored = {run: spark.read.parquet(f"{scratch}/h/runs/{run}").count() for run in os.listdir(f"{scratch}/h/runs")}
    assert [stored[run] for run in sorted(stored)] == [2, 0, 3, 0, 4, 5, 4]
    assert [".whole." in run for run in sorted(stored)] == [False, False, True, False, False, True, False]


def brute_force_reach(edges, roots):
    out = {}
    for root in roots:
        seen, frontier, depth = {}, {root}, 0
        while frontier:
            depth += 1
            nxt = set()
            for node in frontier:
                for s, d in edges:
                    if s == node and d not in seen:
                        seen[d] = depth
                        nxt.add(d)
            frontier = nxt
        for node, d in seen.items():
            out[(root, node)] = d
    return out


def graph_frames(spark):
    nodes = spark.createDataFrame(
        [("s", "source", "raw", None, 1), ("a", "model", "staging", "view", 2), ("b", "model", "staging", "view", 0),
         ("c", "model", "marts", "table", 1), ("x", "model", "marts", "table", 0), ("y", "model", "marts", "table", 0),
         ("z", "model", "marts", "table", 0), ("lonely", "model", "marts", "table", 3)],
        "node_id string, node_type string, layer string, materialized string, tests int",
    )
    edge_list = [("s", "a"), ("s", "b"), ("a", "c"), ("b", "c"), ("s", "a"),   # diamond, repeated edge
                 ("c", "x"), ("x", "y"), ("y", "x"), ("y", "z"),                # cycle below c
                 ("ghost", "a")]                                                 # endpoint not listed
    edges = spark.createDataFrame(edge_list, "from_node string, to_node string")
    return nodes, edges, sorted(set(edge_list))


def test_impact_sets_match_brute_force(spark):
    nodes, edges, edge_list = graph_frames(spark)
    got = {(r[0], r[1]): r[2] for r in lineage.downstream_sets(nodes, edges).collect()}
    assert got == brute_force_reach(edge_list, ["s"])
    everything = graph.graph_nodes(nodes, graph.distinct_edges(edges))
    roots = [r[0] for r in everything.collect()]
    closure = graph.reachable(graph.distinct_edges(edges), everything.select(F.col("node").alias("root")))
    assert {(r[0], r[1]): r[2] for r in closure.collect()} == brute_force_reach(edge_list, roots)


def test_node_profile(spark):
    nodes, edges, _ = graph_frames(spark)
    got = {r[0]: tuple(r[3:]) for r in lineage.node_profile(nodes, edges).collect()}
    # (upstream, downstream, is_leaf, tests, depth)
    assert got["s"] == (0, 6, False, 1, 1)
    assert got["a"] == (2, 4, False, 2, 2)
    assert got["c"] == (4, 3, False, 1, 3)
    assert got["x"] == (6, 2, False, 0, None)
    assert got["y"] == (6, 2, False, 0, None)
    assert got["z"] == (7, 0, True, 0, None)
    assert got["lonely"] == (0, 0, True, 3, 1)


def test_each_pair_of_a_closure_is_written_once(spark, monkeypatch):
    written = []

    def counted(frame, label):
        kept = written_once(frame, label)
        written.append(kept.count())
        return kept

    monkeypatch.setattr(graph, "written_once", counted)
    # A chain with a shortcut, and a cycle that leads into it.
    pairs = [(k, k + 1) for k in range(10)] + [(2, 5), (20, 21), (21, 22), (22, 20), (22, 0)]
    onward = {a: {d for s, d in pairs if s == a} for a, _ in pairs}
    expected = {}
    for start in onward:
        reached, length = onward[start], 1
        while reached:
            expected |= {(start, node): length for node in reached}
            length += 1
            reached = {d for node in reached for d in onward.get(node, ()) if (start, d) not in expected}
    found = graph.path_closure(spark.createDataFrame(pairs, "src int, dst int")).collect()
    assert {(row["src"], row["dst"]): row["length"] for row in found} == expected
    assert sum(written) == len(found) == len(expected)
