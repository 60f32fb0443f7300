"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import materialize


def _ends(edges: DataFrame) -> DataFrame:
    """Every edge from both of its ends."""
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); nodes of a component share a root.

    Every node looks for a lower neighbour's root, then for the root of that, which
    joins trees and halves their height, so long chains take few passes.
    """
    edges = materialize(_ends(edges.select("a", "b")).distinct())
    roots = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("root")))
    while True:
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        jumped = roots.join(above, "root").select("node", "root", "top")
        near = edges.join(jumped.select(F.col("node").alias("b"), F.col("top").alias("near")), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("near").alias("near"))
        found = jumped.join(near, "node").withColumn("best", F.least("top", "near"))
        # A node's old root follows it to the better one.
        better = found.select("node", "best").unionByName(found.select(F.col("root").alias("node"), "best"))
        better = better.groupBy("node").agg(F.min("best").alias("best"))
        moved = materialize(roots.join(better, "node").select("node", "best", "root"))
        roots = moved.select("node", F.col("best").alias("root"))
        if moved.filter("best != root").isEmpty():
            return roots
