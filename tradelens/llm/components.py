"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.corpus import stored


def _with_least(pairs: DataFrame) -> DataFrame:
    """pairs (a, b) with least: the smallest of a and everything that a is paired with."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    return pairs.join(least.select(F.col("a").alias("_a"), F.least("a", "least").alias("least")),
                      F.col("a") == F.col("_a")).drop("_a")


def _contracted(links: DataFrame) -> DataFrame:
    """One round: larger partners move to each node's least partner, then so do smaller ones."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    small = _with_least(large.distinct())
    moved = small.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
    return small.select("a", F.col("least").alias("b")).union(moved).distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of each linked node, as rows (node, root) with root its smallest node.

    links has two comparable columns of one type, one row per link, in any direction and with
    any repeats.  Roots are among the nodes.  Every round keeps the links' number at most and
    writes them, so work goes on from files after a loss; it ends when every node points to
    its root, after a number of rounds that grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b")
    now, seen = stored(pairs.distinct(), "links"), None
    while True:
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select("b", "b").distinct())
        now, seen = stored(_contracted(now), "links"), mark
