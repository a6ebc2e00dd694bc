"""Stored link graphs: parse a dump once, rank it many times.

A store is a folder of Parquet tables plus small marker files:

* ``adjacency``: node, id, outlinks (sorted), is_dangling
* ``ids``: node, id
* ``cells``: i, j, w (the transition matrix, one cell per link)
* ``rows``: i, part, cells (each target row, cut into ranges of source ids)
* ``initial_ranks``: node, rank, is_dangling
* a ``nodes`` marker: the node count

Merging new dump files appends a delta layer published by a marker, so
readers always see complete layers.  Nothing in a store is overwritten or
deleted.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grackle.operators import graph as G
from grackle.operators import links as L
from grackle.operators import pagerank as PR
from grackle.plans.linkgraph import DumpGraph
from grackle.session import append_marker, cut_lineage, latest_marker, markers, path_exists


def adjacency_with_ids(g: DumpGraph) -> DataFrame:
    """(node, id, outlinks, is_dangling) for every node of the graph."""
    adj = G.build_adjacency(g.table.select("node"), g.edges)
    return adj.join(g.ids, "node").select(
        "node", "id", "outlinks", (F.size("outlinks") == 0).alias("is_dangling")
    )


#: Source ids that one stored part of a matrix row spans, and so its most cells.
PART_COLUMNS = 4096


def row_parts(cells: DataFrame, ids: DataFrame) -> DataFrame:
    """(i, part, cells): the matrix by target row, a row's cells in bounded parts; an empty row is one empty part."""
    part = F.floor(F.col("j") / PART_COLUMNS).alias("part")
    parts = cells.groupBy("i", part).agg(F.sort_array(F.collect_list(F.struct("j", "w"))).alias("cells"))
    no_cells = F.array().cast("array<struct<j:bigint,w:double>>")
    return ids.select(F.col("id").alias("i")).join(parts, "i", "left").select(
        "i", F.coalesce("part", F.lit(0)).cast("long").alias("part"), F.coalesce("cells", no_cells).alias("cells")
    )


ALL_TABLES = ("adjacency", "ids", "cells", "rows", "initial_ranks")


def save_graph(g: DumpGraph, store: str, tables: tuple[str, ...] = ALL_TABLES) -> int:
    """Write the chosen graph tables of ``g`` under ``store``; returns N.

    The adjacency carries node ids only when the dictionary is stored too,
    since numbering the nodes needs a global sort.
    """
    spark = g.lines.sparkSession
    if "adjacency" in tables:
        if "ids" in tables:
            adjacency = adjacency_with_ids(g)
        else:
            adjacency = G.build_adjacency(g.table.select("node"), g.edges).select(
                "node", "outlinks", (F.size("outlinks") == 0).alias("is_dangling")
            )
        adjacency.write.parquet(f"{store}/adjacency")
    if "ids" in tables:
        g.ids.write.parquet(f"{store}/ids")
    if "cells" in tables:
        g.cells.write.parquet(f"{store}/cells")
    if "rows" in tables:
        row_parts(g.cells, g.ids).write.parquet(f"{store}/rows")
    if "initial_ranks" in tables:
        PR.initial_ranks(g.table, g.n).write.parquet(f"{store}/initial_ranks")
    append_marker(spark, store, "nodes", str(g.n))
    return g.n


def load_graph(spark: SparkSession, store: str) -> dict:
    """Reload a stored graph without parsing again (the tables it holds)."""
    n_text = latest_marker(spark, store, "nodes")
    if n_text is None:
        raise FileNotFoundError(f"no stored graph at {store}")
    graph: dict = {"n": int(n_text)}
    for name in ALL_TABLES:
        if path_exists(spark, f"{store}/{name}"):
            graph[name] = spark.read.parquet(f"{store}/{name}")
    return graph


def stored_edges(adjacency: DataFrame) -> DataFrame:
    """(src, dst) edges of a stored adjacency."""
    return adjacency.select(F.col("node").alias("src"), F.explode("outlinks").alias("dst"))


def stored_table(adjacency: DataFrame) -> DataFrame:
    """(node, outdeg, is_dangling) of a stored adjacency."""
    return adjacency.select(
        "node", F.size("outlinks").cast("long").alias("outdeg"), "is_dangling"
    )


class StoredGraph(DumpGraph):
    """A stored graph that ranks like the dump it came from, without a parse.

    What the store lacks is derived from the tables that it holds: it needs
    the adjacency, or the ids with the cells or rows of the matrix.
    """

    def __init__(self, spark: SparkSession, store: str, *, links_per_key: int = PR.LINKS_PER_KEY):
        self.stored = load_graph(spark, store)
        self.links_per_key = links_per_key

    @cached_property
    def n(self) -> int:
        return self.stored["n"]

    @cached_property
    def edges(self) -> DataFrame:
        if "adjacency" in self.stored:
            return stored_edges(self.stored["adjacency"])
        sources = self.ids.select(F.col("id").alias("j"), F.col("node").alias("src"))
        targets = self.ids.select(F.col("id").alias("i"), F.col("node").alias("dst"))
        return cut_lineage(self.cells.join(sources, "j").join(targets, "i").select("src", "dst"))

    @cached_property
    def table(self) -> DataFrame:
        if "adjacency" in self.stored:
            return cut_lineage(stored_table(self.stored["adjacency"]))
        degrees = self.cells.groupBy(F.col("j").alias("id")).agg(F.count("*").alias("outdeg"))
        return cut_lineage(
            self.ids.join(degrees, "id", "left").select(
                "node", F.coalesce("outdeg", F.lit(0)).alias("outdeg"), F.col("outdeg").isNull().alias("is_dangling")
            )
        )

    @cached_property
    def ids(self) -> DataFrame:
        return self.stored["ids"] if "ids" in self.stored else super().ids

    @cached_property
    def cells(self) -> DataFrame:
        if "cells" in self.stored:
            return self.stored["cells"]
        if "rows" in self.stored:
            return self.stored["rows"].select("i", F.explode("cells").alias("cell")).select("i", "cell.j", "cell.w")
        return super().cells


# ---------------------------------------------------------------- resuming


def resumable_pagerank(
    spark: SparkSession,
    store: str,
    state: str,
    *,
    iterations: int = PR.ITERATIONS,
    alpha: float = PR.ALPHA,
    budget: int | None = None,
) -> tuple[DataFrame, int]:
    """Run (or continue) PageRank on a stored graph, saving every update.

    After update t the ranks are written to a new folder
    ``state/round-<t>-<id>`` and only then is a ``completed`` marker naming
    t and that folder added.  On start the job continues from the newest
    marker (the stored initial ranks when there is none); a round folder
    written by an update that did not complete is never named by a marker,
    so it is never read.  ``budget`` limits how many
    updates this call runs.  Returns the ranks of the last completed update
    and its number.
    """
    graph = load_graph(spark, store)
    adjacency = graph["adjacency"]
    table = cut_lineage(stored_table(adjacency))
    n = graph["n"]
    done_text = latest_marker(spark, state, "completed")
    done, folder = (int(done_text.split()[0]), done_text.split()[1]) if done_text else (0, None)
    if done > 0:
        start = spark.read.parquet(f"{state}/{folder}")
    else:
        start = graph["initial_ranks"]
    target = iterations if budget is None else min(iterations, done + budget)
    if done >= target or n == 0:
        return start.select("node", "rank"), done

    def save(t: int, ranks: DataFrame, _stats) -> None:
        name = f"round-{t}-{uuid.uuid4().hex[:12]}"
        ranks.select("node", "rank").write.parquet(f"{state}/{name}")
        append_marker(spark, state, "completed", f"{t} {name}")
        saved[t] = name

    saved: dict[int, str] = {}
    links = PR.prepare_links(stored_edges(adjacency), table)
    try:
        result = PR.run_pagerank(
            table,
            links,
            alpha=alpha,
            iterations=target,
            start=start,
            start_round=done,
            on_round=save,
            n=n,
        )
    finally:
        links.release()
    return spark.read.parquet(f"{state}/{saved[result.rounds]}").select("node", "rank"), result.rounds


# ----------------------------------------------------------------- merging


COMPACT_EVERY = 16


def _merge_layers(spark: SparkSession, store: str) -> list[str]:
    """Folders whose union is the merged graph: the newest compaction plus
    every delta published after it, oldest first."""
    deltas = markers(spark, store, "delta")
    compacted = latest_marker(spark, store, "compacted")
    if compacted is None:
        return [f"{store}/{d}" for d in deltas]
    name, covered = compacted.split()
    return [f"{store}/{name}"] + [f"{store}/{d}" for d in deltas[int(covered):]]


def _union(spark: SparkSession, layers: list[str], part: str, schema: str) -> DataFrame:
    if not layers:
        return _empty(spark, schema)
    return spark.read.schema(schema).parquet(*[f"{layer}/{part}" for layer in layers])


def stored_merge(spark: SparkSession, store: str) -> DataFrame:
    """The adjacency (node, outlinks, is_dangling) of everything merged so far."""
    layers = _merge_layers(spark, store)
    if not layers:
        return _empty_adjacency(spark)
    edges = _union(spark, layers, "edges", "src string, dst string").distinct()
    nodes = _union(spark, layers, "nodes", "node string").distinct()
    return G.build_adjacency(nodes, edges).select(
        "node", "outlinks", (F.size("outlinks") == 0).alias("is_dangling")
    )


def merge_dump_into_store(
    spark: SparkSession, lines: DataFrame, store: str, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Upsert dump lines of files not yet merged into a stored link graph.

    Each merge appends one delta: the new files' edges, nodes (accepted pages
    and link targets) and file names, published by a ``delta`` marker.  The
    cost of a merge is proportional to the new files, not to the whole graph.
    The adjacency is the union of all deltas: link sets only grow, new
    pages and targets become nodes, repeated pages merge their links, and
    the result does not depend on merge order.  Lines of files already
    merged are skipped, so merging a file again changes nothing.  Every
    ``compact_every`` deltas the layers are folded into one compacted layer
    (a new folder plus a ``compacted`` marker), which keeps reads short.
    Returns the current adjacency.
    """
    layers = _merge_layers(spark, store)
    if layers:
        # One short row for each file; without the hint Spark may shuffle all lines by file.
        merged = _union(spark, layers, "files", "dump_file string").distinct()
        lines = lines.join(F.broadcast(merged), "dump_file", "left_anti")
    merge_lines_into_store(spark, lines, store, compact_every)
    return stored_merge(spark, store)


def merge_lines_into_store(
    spark: SparkSession, lines: DataFrame, store: str, compact_every: int = COMPACT_EVERY
) -> None:
    """Add the links and nodes of dump lines to a stored link graph, whatever file they come from.

    The lines are parsed once.  Lines that are merged again add nothing,
    since the graph is the union of what its layers hold.
    """
    classified = cut_lineage(L.classify_lines(lines))
    if not classified.isEmpty():
        accepted = L.accepted_links(classified)
        name = f"delta-{uuid.uuid4().hex[:12]}"
        L.link_edges(accepted).write.parquet(f"{store}/{name}/edges")
        edges = _union(spark, [f"{store}/{name}"], "edges", "src string, dst string")
        G.graph_nodes(accepted, edges).write.parquet(f"{store}/{name}/nodes")
        classified.select("dump_file").distinct().write.parquet(f"{store}/{name}/files")
        append_marker(spark, store, "delta", name)
    layers = _merge_layers(spark, store)
    if len(layers) > compact_every:
        _compact(spark, store, layers)


class MergedGraph(DumpGraph):
    """The graph of everything merged into a store so far; it ranks like a dump, without a parse.

    It reads the layers published when it is made, so later merges do not change it.
    """

    def __init__(self, spark: SparkSession, store: str, *, links_per_key: int = PR.LINKS_PER_KEY):
        self.spark = spark
        self.layers = _merge_layers(spark, store)
        self.links_per_key = links_per_key

    @cached_property
    def edges(self) -> DataFrame:
        return cut_lineage(_union(self.spark, self.layers, "edges", "src string, dst string").distinct())

    @cached_property
    def nodes(self) -> DataFrame:
        return _union(self.spark, self.layers, "nodes", "node string").distinct()


def _compact(spark: SparkSession, store: str, layers: list[str]) -> None:
    covered = len(markers(spark, store, "delta"))
    name = f"compacted-{uuid.uuid4().hex[:12]}"
    _union(spark, layers, "edges", "src string, dst string").distinct().write.parquet(f"{store}/{name}/edges")
    _union(spark, layers, "nodes", "node string").distinct().write.parquet(f"{store}/{name}/nodes")
    _union(spark, layers, "files", "dump_file string").distinct().write.parquet(f"{store}/{name}/files")
    append_marker(spark, store, "compacted", f"{name} {covered}")


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    """No rows; made by Spark alone, without Python workers."""
    return spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")


def _empty_adjacency(spark: SparkSession) -> DataFrame:
    return _empty(spark, "node string, outlinks array<string>, is_dangling boolean")
