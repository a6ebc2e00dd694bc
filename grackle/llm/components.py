"""Stored intermediate tables, and connected components of a graph of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grackle.session import scratch_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back, so that later reads are cheap and safe."""
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (one of its nodes) for every node in ``links`` (a, b).

    Nodes are 64-bit hashes, so their order is random.  In each round every
    node points to the least of its neighbours and itself, and the links are
    redrawn between the nodes pointed to, until none is left.  The number of
    rounds grows with the logarithm of a component's size.
    """
    links = links.where("a <> b")
    links = stored(links.union(links.select("b", "a")).distinct(), "links")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        least = links.groupBy("a").agg(F.min("b").alias("b"))
        points = stored(least.select(F.col("a").alias("node"), F.least("a", "b").alias("to")), "pointers")
        rounds.append(points)
        ends = points.select(F.col("node").alias("a"), F.col("to").alias("a_to"))
        others = points.select(F.col("node").alias("b"), F.col("to").alias("b_to"))
        moved = links.join(ends, "a").select("a_to", "b").distinct().join(others, "b")
        links = stored(moved.where("a_to <> b_to").select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(), "links")

    def follow(found: DataFrame, points: DataFrame) -> DataFrame:
        further = points.select(F.col("node").alias("to"), F.col("to").alias("further"))
        return found.join(further, "to", "left").select("node", F.coalesce("further", "to").alias("to"))

    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stored(reduce(follow, rounds).withColumnRenamed("to", "component"), "components")
