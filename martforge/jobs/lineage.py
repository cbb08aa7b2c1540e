"""Lineage jobs over the transformation project's model graph.

Edges lead from ``from_node`` to the ``to_node`` that reads it; repeated edges
count once and endpoints missing from the node table are still nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import graph
from martforge.sources.landing import SourceTables


def downstream_sets(nodes: DataFrame, edges: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """(root_id, node_id, depth): everything downstream of each root, at its shortest distance.

    Roots default to the nodes of type 'source'.
    """
    e = graph.distinct_edges(edges)
    if roots is None:
        roots = nodes.filter(F.col("node_type") == "source").select(F.col("node_id").alias("root"))
    pairs = graph.reachable(e, roots.distinct())
    return pairs.select(F.col("root").alias("root_id"), F.col("node").alias("node_id"), "depth")


def node_profile(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per listed node: upstream and downstream counts, leaf flag, checks and depth.

    Counts come from the closure of the graph, depth from its topological levels:
    1 plus the longest path from any ancestor. Nodes on a cycle and every node
    below one have none.
    """
    e = graph.distinct_edges(edges)
    others = graph.path_closure(e).filter(F.col("src") != F.col("dst"))
    downstream = others.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("downstream_count"))
    upstream = others.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("upstream_count"))
    levels = graph.topological_levels(graph.graph_nodes(nodes, e), e).withColumnRenamed("level", "depth")
    has_out = e.select(F.col("src").alias("node")).distinct().withColumn("has_out", F.lit(True))
    listed = nodes.select(F.col("node_id").alias("node"), "node_type", "layer", "tests")
    profile = (
        listed.join(upstream, "node", "left")
        .join(downstream, "node", "left")
        .join(has_out, "node", "left")
        .join(levels, "node", "left")
    )
    zero = F.lit(0).cast("bigint")
    return profile.select(
        F.col("node").alias("node_id"),
        "node_type",
        "layer",
        F.coalesce("upstream_count", zero).alias("upstream_count"),
        F.coalesce("downstream_count", zero).alias("downstream_count"),
        F.col("has_out").isNull().alias("is_leaf"),
        "tests",
        F.col("depth").cast("int").alias("depth"),
    )


def lineage_impact_sets(spark: SparkSession, path: str) -> DataFrame:
    """Everything downstream of each source node, at shortest distance."""
    src = SourceTables(spark, path)
    return downstream_sets(src.lineage_nodes, src.lineage_edges)


def lineage_profile(spark: SparkSession, path: str) -> DataFrame:
    """Per lineage node: dependency counts, leaf flag, checks and depth."""
    src = SourceTables(spark, path)
    return node_profile(src.lineage_nodes, src.lineage_edges)
