"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.text import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (node, component) for every node of the edges (a, b).

    A component is named after its smallest node. Each round hangs the larger
    neighbours of a node, and then the node itself, on its smallest neighbour,
    until every node hangs on its root. This takes about as many rounds as the
    logarithm of the longest path, only ever aggregates minima, and never holds
    a node's neighbours together. Every round is written to the shared
    checkpoint folder, so a lost executor costs one round at most.
    """
    stars = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        # A changed edge changes the sum; decimal sums of 64-bit hashes cannot overflow.
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        before = state
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.col("n")).alias("root"))
        large = both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a <> b")
        least = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("root"))
        small = large.join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("root").alias("b"))
        small = small.union(least.select("n", "root")).where("a <> b").distinct()
        stars = saved(small, "edges")
