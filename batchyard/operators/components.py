"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchyard.operators.partitioning import materialize


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Link every neighbour that is larger than a node to the node's smallest neighbour."""
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _among_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (edges have a > b)."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(least.select("a", F.col("least").alias("b"))).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether each node either has one edge to a smaller node, or only edges from larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionAll(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where(
        "down > 1 or down = 1 and up = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (a, b) of long node ids, return (node, component) where component is
    the smallest node id that the node reaches.  Nodes without edges do not appear.

    Alternates two star-making steps until every component is a star; the number of
    rounds grows with the logarithm of the longest path.  A node with very many neighbours
    is never gathered: its smallest neighbour comes from partial minima, and joins can
    split its rows.  Every round is written to the shared checkpoint folder.
    """
    now = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), "edges")
    while not _settled(now):
        now = materialize(_among_smaller(_toward_smallest(now)), "edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
