"""Reachability and path lengths over an edge table of any size.

Both are iterative joins. The breadth-first search joins the current frontier
with the edges and drops what is already known, so the work per round follows
the frontier. The closure doubles the length of the known paths each round, so
the number of rounds follows the logarithm of the longest path. Each round's result is
written to the shared checkpoint folder, which keeps query plans short
however many rounds run and lets a lost executor recompute only one round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import written_once


def distinct_edges(edges: DataFrame, src: str = "from_node", dst: str = "to_node") -> DataFrame:
    """Edges as (src, dst) with repeats removed."""
    return edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()


def graph_nodes(nodes: DataFrame, edges: DataFrame, node_col: str = "node_id") -> DataFrame:
    """Every node: the listed ones and every edge endpoint."""
    return (
        nodes.select(F.col(node_col).alias("node"))
        .unionByName(edges.select(F.col("src").alias("node")))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
    )


def reachable(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """(root, node, depth) for every node reachable from a root by one or more edges.

    ``edges`` has distinct (src, dst); ``roots`` has one column ``root``.
    Rounds go breadth-first, so the first round that reaches a node gives
    its shortest distance. A root appears as its own node only when it lies
    on a cycle. Cycles end the search because known pairs are dropped.
    """
    out_edges = edges.select(F.col("src").alias("node"), "dst")
    first = (
        roots.join(out_edges, roots["root"] == out_edges["node"])
        .select("root", F.col("dst").alias("node"))
        .distinct()
        .withColumn("depth", F.lit(1))
    )
    frontier = written_once(first, "frontier")
    levels = [frontier]
    rounds = 1
    while not frontier.isEmpty():
        known = reduce(lambda a, b: a.unionByName(b), levels).select("root", "node")
        step = (
            frontier.join(out_edges, "node")
            .select("root", F.col("dst").alias("node"))
            .distinct()
            .join(known, ["root", "node"], "left_anti")
            .withColumn("depth", F.lit(rounds + 1))
        )
        frontier = written_once(step, "frontier")
        levels.append(frontier)
        rounds += 1
    return reduce(lambda a, b: a.unionByName(b), levels).withColumn("depth", F.col("depth").cast("int"))


def path_closure(edges: DataFrame) -> DataFrame:
    """(src, dst, length) for every pair joined by a path, with the length of the shortest.

    A shortest path of more than ``reach`` edges passes a node after exactly ``reach`` of them. So
    with all pairs up to that length known, only the pairs of just that length are joined with the
    known ones, which gives all pairs up to twice the length. Every pair is found at its final
    length and written once, and the number of rounds grows with the logarithm of the longest path.
    """
    found = [written_once(edges.select("src", "dst").distinct().withColumn("length", F.lit(1)), "closure")]
    reach = 1
    while True:
        known = reduce(lambda a, b: a.unionByName(b), found)
        farthest = found[-1].where(F.col("length") == reach)
        if farthest.isEmpty():
            return known
        onward = known.select(F.col("src").alias("mid"), "dst", (F.col("length") + reach).alias("length"))
        through = farthest.select("src", F.col("dst").alias("mid")).join(onward, "mid").select("src", "dst", "length")
        both = known.withColumn("is_known", F.lit(True)).unionByName(through.withColumn("is_known", F.lit(False)))
        pairs = both.groupBy("src", "dst").agg(F.min("length").alias("length"), F.max("is_known").alias("is_known"))
        found.append(written_once(pairs.where("not is_known").drop("is_known"), "closure"))
        reach *= 2


def topological_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, level) for every node that no cycle leads to: 1 plus the longest path that ends there.

    ``nodes`` has one column ``node``, ``edges`` distinct (src, dst). Each round takes the nodes
    whose parents are all taken, so one count per node is carried, however many paths there are.
    Nodes on or below a cycle keep waiting and get no level.
    """
    parents = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("waiting"))
    left = nodes.join(parents, "node", "left").select("node", F.coalesce("waiting", F.lit(0)).alias("waiting"))
    left, taken = written_once(left, "levels"), []
    while True:
        ready = left.where("waiting = 0").select("node")
        if ready.isEmpty():
            break
        taken.append(ready.withColumn("level", F.lit(len(taken) + 1)))
        freed = edges.join(ready.withColumnRenamed("node", "src"), "src", "left_semi").groupBy(F.col("dst").alias("node")).agg(
            F.count(F.lit(1)).alias("freed")
        )
        rest = left.where("waiting > 0").join(freed, "node", "left")
        left = written_once(rest.select("node", (F.col("waiting") - F.coalesce("freed", F.lit(0))).alias("waiting")), "levels")
    return reduce(lambda a, b: a.unionByName(b), taken, nodes.limit(0).withColumn("level", F.lit(0)))
