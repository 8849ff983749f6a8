"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.storage import materialize


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or linked to one centre alone."""
    roles = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1))
    )
    return roles.groupBy("node").agg((F.sum("up") + F.max("down")).alias("n")).where("n > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of `edges` (`a`, `b`: long, in any order) `node` and `component_id`, the smallest node it reaches.

    Alternates two steps until only stars are left: every node links its larger
    neighbours, then itself and its smaller ones, to the smallest node around it.
    Minima are combined before they are shuffled.  The joins that follow still deal
    edges by node, so those of one node meet in one task.  No edges give no rows.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges)
    while not _only_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialize(large.distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        edges = materialize(small.distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(edges.select("b", "b").distinct())
