"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import materialize


def _rewired(edges: DataFrame, to: DataFrame) -> DataFrame:
    """Each ``a - b`` as ``b - low``, where ``low`` is the lowest neighbour of ``a``."""
    return edges.join(to, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every end of ``edges`` (long columns ``a, b``).

    ``component`` is the smallest id reachable. Each round links all larger
    neighbours of a node to its smallest one, then all smaller ones, until only
    stars around the smallest ids are left; rounds grow with the logarithm of
    the longest path. Minima are combined before the shuffle, and a node with
    very many edges is split by adaptive execution. Loops and repeated edges
    are harmless; no edges give no rows.
    """
    edges = edges.where("a is not null and b is not null and a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, seen = materialize(edges.distinct()), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = materialize(_rewired(large, low).unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
