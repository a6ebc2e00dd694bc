"""End-to-end ranking jobs: a page dump in, a ranking file out.

``rank_corpus(spark, input, output, method)`` reads the dump (Parquet
lines or raw text/bz2 files), parses it once, stores the graph tables under
``<output>_graph`` so that later runs can skip the parse, ranks the pages
and writes one ranking file under ``output``:

* ``adjacency``: ten updates; the 100 best rows as ``(node,rank)`` lines;
* ``lagged``: eleven updates with the lagged dangling term; the 100 best
  distinct scores as ``nodes:rank`` lines, tied names joined by a space;
* ``rows`` / ``cells``: the matrix forms by node id; names are attached to
  the winning ids, then written as ``nodes:rank`` lines.

``rank_stored(spark, store, output, method)`` does the same from such a
stored graph, by any method, and reads no dump.
"""

from __future__ import annotations

import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grackle.operators import pagerank as PR
from grackle.operators import ranking as R
from grackle.plans.graph_store import MergedGraph, StoredGraph, merge_lines_into_store, save_graph
from grackle.plans.linkgraph import DumpGraph
from grackle.sources.pages import read_dump
from grackle.session import cut_lineage
from grackle.sources.sinks import write_ranking

METHODS = ("adjacency", "lagged", "rows", "cells")

# Graph tables each method stores for later runs.
STORED_TABLES = {
    "adjacency": ("adjacency", "initial_ranks"),
    "lagged": ("adjacency", "initial_ranks"),
    "rows": ("ids", "rows", "initial_ranks"),
    "cells": ("ids", "cells", "initial_ranks"),
}


def all_ranks(g: DumpGraph, method: str) -> DataFrame:
    """Every node's rank by ``method``; the matrix forms give node ids."""
    if method == "adjacency":
        return g.pagerank().ranks
    if method == "lagged":
        return g.pagerank_lagged().ranks
    if method == "rows":
        return g.pagerank_rows().ranks
    if method == "cells":
        return g.pagerank_cells().ranks
    raise ValueError(f"unknown method {method!r}; use one of {METHODS}")


def top_rows(g: DumpGraph, ranks: DataFrame, method: str, k: int = 100) -> DataFrame:
    """The rows of ``method``'s ranking file, from every node's rank."""
    if method == "adjacency":
        return R.top_k(ranks, k).select("node", "rank")
    if method == "lagged":
        return R.top_k_with_ties(ranks, k)
    return R.named_ties(ranks, g.ids, k)


def rank_graph(g: DumpGraph, method: str, k: int = 100) -> DataFrame:
    """The top of the ranking of ``g`` by ``method`` (not written)."""
    return top_rows(g, all_ranks(g, method), method, k)


def rank_edge_table(edges: DataFrame, k: int = 100, iterations: int = PR.ITERATIONS) -> DataFrame:
    """Top k of a plain (src, dst) edge table by PageRank: (node, rank).

    Nodes are every src and dst; edges are de-duplicated first.
    """
    edges = edges.select("src", "dst").distinct()
    nodes = (
        edges.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
    )
    edges = cut_lineage(edges)
    table = cut_lineage(PR.node_table(nodes, edges))
    links = PR.prepare_links(edges, table)
    try:
        result = PR.run_pagerank(table, links, iterations=iterations)
    finally:
        links.release()
    return R.top_k(result.ranks, k).select("node", "rank")


def rank_corpus(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    method: str = "adjacency",
    k: int = 100,
    store: bool = True,
) -> DataFrame:
    """Dump in, ranking file out; returns the written top rows."""
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}; use one of {METHODS}")
    g = DumpGraph(read_dump(spark, input_path))
    if store:
        save_graph(g, f"{output_path.rstrip('/')}_graph", STORED_TABLES[method])
    return write_top(g, output_path, method, k)


def rank_stored(spark: SparkSession, store: str, output_path: str, method: str = "adjacency", k: int = 100) -> DataFrame:
    """Stored graph in, ranking file out; returns the written top rows."""
    return write_top(StoredGraph(spark, store), output_path, method, k)


def write_top(g: DumpGraph, output_path: str, method: str, k: int, ranks: DataFrame | None = None) -> DataFrame:
    """Write the top rows in the method's line format; ``g`` is ranked unless its ranks are given."""
    top = top_rows(g, all_ranks(g, method) if ranks is None else ranks, method, k)
    write_ranking(top, output_path, "paren" if method == "adjacency" else "colon")
    return top


def rank_stored_all(spark: SparkSession, store: str, output_path: str, k: int = 100) -> DataFrame:
    """(method, node, rank) of every stored node by each method.

    Each method's ranking file goes to a folder of its name under ``output_path``.
    """
    g, found = StoredGraph(spark, store), []
    for method in METHODS:
        ranks = all_ranks(g, method)
        write_top(g, f"{output_path.rstrip('/')}/{method}", method, k, ranks)
        if method in ("rows", "cells"):
            ranks = ranks.withColumnRenamed("node", "id").join(g.ids, "id")
        found.append(ranks.select(F.lit(method).alias("method"), "node", "rank"))
    return reduce(DataFrame.union, found)


def rank_text_dump(spark: SparkSession, input_path: str, output_path: str, k: int = 100) -> DataFrame:
    """(node, rank, dump_file, line_no) of the k best pages of raw dump files; writes their ranking file.

    A page's place is its first accepted line, by file name and line number.
    Pages that are only linked to have none.
    """
    g = DumpGraph(read_dump(spark, input_path))
    top = cut_lineage(write_top(g, output_path, "adjacency", k))
    accepted = g.classified.where("reason is null").join(F.broadcast(top.select(F.col("node").alias("name"))), "name")
    places = accepted.groupBy(F.col("name").alias("node")).agg(F.min(F.struct("dump_file", "line_id")).alias("place"))
    return top.join(places, "node", "left").select(
        "node", "rank", F.col("place.dump_file").alias("dump_file"), F.col("place.line_id").alias("line_no")
    )


def refresh_ranking(spark: SparkSession, lines: DataFrame, store: str, output_path: str, k: int = 100) -> DataFrame:
    """Merge new dump lines into a stored graph, rank it again and report how the top k changed.

    Returns (node, old_position, new_position, old_rank, new_rank) for every
    node of either top k, and writes the new ranking file.
    """
    before = MergedGraph(spark, store)
    merge_lines_into_store(spark, lines, store)
    after = MergedGraph(spark, store)
    tops, ranks = [], []
    for graph, name in ((before, "old"), (after, "new")):
        every = all_ranks(graph, "adjacency").select("node", F.col("rank"))
        top = cut_lineage(R.top_k(every, k))
        if graph is after:
            write_ranking(top.select("node", "rank"), output_path, "paren")
        tops.append(top.select("node", F.col("position").alias(f"{name}_position")))
        ranks.append(every.withColumnRenamed("rank", f"{name}_rank"))
    either = tops[0].join(tops[1], "node", "full")
    return either.join(ranks[0], "node", "left").join(ranks[1], "node", "left").select(
        "node", "old_position", "new_position", "old_rank", "new_rank"
    )


def main(argv: list[str]) -> None:
    """``spark-submit --py-files grackle.zip grackle/plans/rank_jobs.py [--stored] <input> <output> [method]``.

    With ``--stored`` the input is the folder of a stored graph.
    """
    job = rank_corpus
    if argv and argv[0] == "--stored":
        job, argv = rank_stored, argv[1:]
    if len(argv) < 2:
        raise SystemExit("usage: rank_jobs [--stored] <input> <output> [adjacency|lagged|rows|cells]")
    spark = SparkSession.builder.appName("rank-corpus").getOrCreate()
    method = argv[2] if len(argv) > 2 else "adjacency"
    job(spark, argv[0], argv[1], method)


if __name__ == "__main__":
    main(sys.argv[1:])
