"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.store import stored


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def large_star(links: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node it can see."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_lowest(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def small_star(links: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = _lowest(down)
    moved = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return (moved.unionByName(low.select("a", F.col("low").alias("b")))
            .where("a <> b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; the component is
    the smallest node reachable.

    Neighbour lists are never gathered: each step is a minimum per node joined
    back to the links, so a node with very many links is an ordinary skewed
    join.  Each round's links are written to the shared folder.  Links with a
    null end and links from a node to itself say nothing and are dropped.
    """
    spark = links.sparkSession
    links = links.select("a", "b").where("a <> b").distinct()
    last = None
    while True:
        links = stored(spark, small_star(large_star(links)), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == last:
            break
        last = tuple(state)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
