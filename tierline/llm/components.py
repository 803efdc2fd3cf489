"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.session import checkpointed


def _large_stars(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the least node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _small_stars(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of each node, and the node, to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
    return linked.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least node, for every node of ``edges`` (``a``, ``b``).

    Alternates the two star operations until nothing changes; the number of
    rounds grows with the logarithm of the graph's size.  Each round is written
    to the shared checkpoint folder.  A component's least node has no row, and
    edges from a node to itself do not count.

    A node may have most others as neighbours.  Its least neighbour is found by
    partial sums, and the joins leave such a node's rows to Spark's splitting of
    skewed partitions: every row is just a pair of names.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = checkpointed(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        edges = _small_stars(_large_stars(edges))
