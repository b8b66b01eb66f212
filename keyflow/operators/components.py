"""Connected components of a large undirected graph, by alternating star contractions.

Every node links to the smallest node it knows of; two kinds of star steps alternate
until nothing changes (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014). No step gathers a component in one place, and the number of
steps grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (``a``, ``b``, numbers or strings): the smallest node reachable.

    Self-links, repeated links and either direction are fine; without links the result
    is empty. Each round is cut off from the last by a checkpoint, and one row per round
    reaches the caller to see whether anything changed.
    """
    shared_dir(links.sparkSession)
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or now[0] == 0:
            break
        edges, before = _small_star(_large_star(edges)).checkpoint(), now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
