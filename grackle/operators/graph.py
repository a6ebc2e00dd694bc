"""Graph tables derived from pages and edges.

Every function here is a declarative DataFrame plan.  Grouping by a node
uses Spark's partial aggregation, so hub pages that receive links from
everywhere are pre-aggregated on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grackle.session import cut_lineage


def graph_nodes(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Accepted pages (with or without links) plus every link target."""
    return (
        pages.select(F.col("page").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
    )


def build_adjacency(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, outlinks): each node's distinct targets in UTF-8 byte order."""
    lists = edges.groupBy("src").agg(F.sort_array(F.collect_set("dst")).alias("outlinks"))
    return nodes.join(lists, nodes["node"] == lists["src"], "left").select(
        "node", F.coalesce(F.col("outlinks"), F.array().cast("array<string>")).alias("outlinks")
    )


def nodes_without_inlinks(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes that are the target of no edge (a kept self-loop is an in-link).

    Targets are made distinct first, so a hub's links shrink to a row for each task.
    """
    targets = edges.select(F.col("dst").alias("node")).distinct()
    return nodes.select("node").join(targets, "node", "left_anti")


def assign_node_ids(nodes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Number nodes 1..N in UTF-8 byte order of their names, distributed.

    A global ``row_number`` would pull every node into one task.  Instead
    the names are range-partitioned and sorted, each row is tagged with its
    partition and position, and the per-partition counts (one row per
    partition, a size bounded by the partition count) give each partition's
    offset.  The tagged rows are checkpointed first, because range bounds
    are sampled and must not change between the count and the numbering.
    """
    spark = nodes.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        nodes.select("node")
        .repartitionByRange(partitions, "node")
        .sortWithinPartitions("node")
        .select(
            "node",
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("seq"),
        )
    )
    tagged = cut_lineage(tagged)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("part")
        .agg(F.count("*").alias("n"), F.min("seq").alias("first_seq"))
        .select(
            "part",
            "first_seq",
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
        )
    )
    return tagged.join(F.broadcast(offsets), "part").select(
        "node", (F.col("offset") + F.col("seq") - F.col("first_seq") + 1).alias("id")
    )


def transition_cells(edges: DataFrame, ids: DataFrame, degrees: DataFrame) -> DataFrame:
    """Sparse transition matrix, one cell per edge u->v: (i=id(v), j=id(u), w).

    Both joins sit right above the shuffle of their links, so Spark can
    split the partition of a hub page (adaptive skew joins).
    """
    sources = degrees.join(ids, "node").select(F.col("node").alias("src"), F.col("id").alias("j"), "outdeg")
    targets = ids.select(F.col("node").alias("dst"), F.col("id").alias("i"))
    return edges.join(sources, "src").join(targets, "dst").select("i", "j", (F.lit(1.0) / F.col("outdeg")).alias("w"))


def transition_rows(cells: DataFrame, ids: DataFrame) -> DataFrame:
    """(i, cells): each target row's (j, w) structs sorted by j; empty rows kept."""
    rows = cells.groupBy("i").agg(F.sort_array(F.collect_list(F.struct("j", "w"))).alias("cells"))
    return ids.select(F.col("id").alias("i")).join(rows, "i", "left").select(
        "i",
        F.coalesce(F.col("cells"), F.array().cast("array<struct<j:bigint,w:double>>")).alias("cells"),
    )


def transition_column_sums(cells: DataFrame, ids: DataFrame) -> DataFrame:
    """(j, node, cells, column_sum) per source column with at least one cell."""
    sums = cells.groupBy("j").agg(F.count("*").alias("cells"), F.sum("w").alias("column_sum"))
    return sums.join(ids.select(F.col("id").alias("j"), "node"), "j").select(
        "j", "node", "cells", "column_sum"
    )


def in_degrees(edges: DataFrame) -> DataFrame:
    """(node, indegree) for nodes with at least one in-link."""
    return edges.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("indegree"))


def top_inlinked(edges: DataFrame, k: int = 100) -> DataFrame:
    """The k nodes with most in-links, then by name: (position, node, indegree).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    global merge of at most k rows per partition.
    """
    top = in_degrees(edges).orderBy(F.desc("indegree"), F.asc("node")).limit(k)
    return _positions(top, [F.desc("indegree"), F.asc("node")]).select("position", "node", "indegree")


def out_degree_histogram(degrees: DataFrame) -> DataFrame:
    """(outdeg, nodes): how many nodes have each out-degree."""
    return degrees.groupBy("outdeg").agg(F.count("*").alias("nodes"))


def repeated_pages(accepted: DataFrame, edges: DataFrame) -> DataFrame:
    """Pages on two or more accepted lines, with crawl range and merged outdeg."""
    counts = (
        accepted.groupBy("page")
        .agg(
            F.count("*").alias("lines"),
            F.min("crawled_at").alias("first_crawl"),
            F.max("crawled_at").alias("last_crawl"),
        )
        .filter(F.col("lines") >= 2)
    )
    degs = edges.groupBy(F.col("src").alias("page")).agg(F.count("*").alias("outdeg"))
    return counts.join(degs, "page", "left").select(
        "page", "lines", "first_crawl", "last_crawl", F.coalesce("outdeg", F.lit(0)).cast("long").alias("outdeg")
    )


def _positions(top: DataFrame, order) -> DataFrame:
    """Add a 1-based position to an already limited (small) result."""
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
