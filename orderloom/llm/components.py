"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.stored import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(
        F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
        F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("e")).select("e.*")


def _attach(pairs: DataFrame, keep) -> DataFrame:
    """Links the neighbours v of each u to the smallest node among u and its neighbours.

    The minimum is a pre-aggregated group, and the join lets Spark split a node with
    very many neighbours over several tasks.
    """
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (pairs.join(least, "u").where(keep)
            .select(F.greatest("v", "m").alias("a"), F.least("v", "m").alias("b"))
            .where("a != b"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Alternates two steps until nothing changes: larger neighbours move to a node's
    smallest neighbour, then smaller ones do.  Every step keeps the components whole and
    at least halves long chains, so the number of passes grows with the logarithm of the
    longest chain.  Null ends and links of a node to itself are ignored.
    """
    now = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(now.select("b", "b").distinct()))
        before = state
        large = _attach(_both_ways(now), F.col("v") > F.col("u")).distinct()
        small = large.select(F.col("a").alias("u"), F.col("b").alias("v"))
        least = small.groupBy("u").agg(F.min("v").alias("m"))
        moved = (small.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("v").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*"))
        now = stored(moved.where("a != b").distinct(), "links")
