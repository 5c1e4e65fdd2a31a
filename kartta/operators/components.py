"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartta.session import work_root


def _lowest(edges: DataFrame) -> DataFrame:
    """Joins every edge (u, v) with the lowest node among u and its neighbours, as ``m``.

    The lookup is keyed by an expression of u, so it gets a shuffle of its own and adaptive execution may
    split a node with very many edges.
    """
    low = edges.groupBy("u").agg(F.min("v").alias("m")).select(
        F.bitwise_not("u").alias("k"), F.least("u", "m").alias("m"))
    return edges.withColumn("k", F.bitwise_not("u")).join(low, "k").drop("k")


def connected_components(edges: DataFrame) -> DataFrame:
    """Lowest node reachable from every node of ``edges`` (a, b: long): columns node, component.

    Alternates large-star and small-star steps, which need a number of rounds in the logarithm of the graph's
    size; edges stay distributed and each round's edges are checkpointed. Nodes that are their component's
    lowest one are left out.
    """
    work_root(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _lowest(large)
        links = (small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u <> v")
                 .distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
