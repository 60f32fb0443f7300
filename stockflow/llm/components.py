"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tables import stored


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge to a root, or is a root."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("low"), F.lit(0).alias("high")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("low"), F.lit(1).alias("high")))
    uses = ends.groupBy("node").agg(F.sum("low").alias("low"), F.max("high").alias("high"))
    return uses.filter("low > 1 OR (low = 1 AND high = 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns (node, root) for every node of the edges (a, b); root is the component's least node.

    Each pass links nodes to the least neighbour, first from the larger side of
    every edge and then from the smaller, which keeps components connected
    while they shrink to stars. Only minima per node are gathered, so a node
    with very many edges needs no more memory than others.
    """
    edges = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        edges = (both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .filter("a != b").distinct())
        low = edges.groupBy("a").agg(F.min("b").alias("least"))
        met = edges.join(low, "a")
        edges = stored(
            met.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(low.select("a", F.col("least").alias("b")))
            .filter("a != b").distinct())
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
