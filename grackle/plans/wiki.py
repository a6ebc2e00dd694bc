"""Link-graph reports over a folder holding a ``wiki_lines`` table.

Each function takes (spark, folder), reads ``<folder>/wiki_lines.parquet``
and returns one report as a DataFrame.  They share :class:`DumpGraph`, so
each report parses the dump once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grackle.operators import graph as G
from grackle.operators import links as L
from grackle.operators import pagerank as PR
from grackle.operators import ranking as R
from grackle.operators import related as RP
from grackle.plans import rank_jobs
from grackle.plans.graph_store import load_graph, save_graph
from grackle.plans.linkgraph import DumpGraph
from grackle.plans.search_index import build_index
from grackle.session import scratch_folder, table_path
from grackle.sources import pages as P


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return P.read_wiki_lines(spark, table_path(folder, "wiki_lines"))


def _graph(spark: SparkSession, folder: str) -> DumpGraph:
    return DumpGraph(_lines(spark, folder))


# -------------------------------------------------------------- parsing


def read_page_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines split at the first colon, names trimmed."""
    return P.read_page_lines(_lines(spark, folder))


def filter_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Split lines whose name is non-empty and has no tilde."""
    return L.filter_pages(read_page_lines(spark, folder))


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    """hrefs inside the bodyContent containers of well-formed pages."""
    return L.extract_links(filter_pages(spark, folder))


def link_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct page-to-page edges of the dump."""
    return _graph(spark, folder).edges


def rejected_page_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Dump lines that yield no page, with the first reason; stored as a table."""
    rejected = L.rejected_page_lines(_graph(spark, folder).classified)
    path = output or scratch_folder(spark, "rejected-page-lines")
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def nav_links_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Links inside each shared web page's <nav> element (lenient HTML)."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url", "html")
    return L.nav_links(pages)


# ---------------------------------------------------------------- graph


def graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every node: accepted pages and link targets."""
    return _graph(spark, folder).table.select("node")


def build_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Each node's sorted set of out-links."""
    g = _graph(spark, folder)
    return G.build_adjacency(g.table.select("node"), g.edges)


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Each node's out-degree and dangling flag."""
    return _graph(spark, folder).table


def nodes_without_inlinks(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes that no page links to."""
    g = _graph(spark, folder)
    return G.nodes_without_inlinks(g.table, g.edges)


def assign_node_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense ids 1..N in UTF-8 byte order of the names."""
    return _graph(spark, folder).ids


def repeated_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages on two or more accepted lines."""
    g = _graph(spark, folder)
    return G.repeated_pages(g.accepted, g.edges)


def transition_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The sparse transition matrix, one cell per link."""
    return _graph(spark, folder).cells


def transition_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The transition matrix grouped by target row."""
    g = _graph(spark, folder)
    return G.transition_rows(g.cells, g.ids)


def transition_column_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per source column: cell count and weight sum (1 for every column)."""
    g = _graph(spark, folder)
    return G.transition_column_sums(g.cells, g.ids)


def top_inlinked_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 nodes with the most in-links."""
    return G.top_inlinked(_graph(spark, folder).edges, 100)


def related_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten pages most strongly linked together with each page."""
    g = _graph(spark, folder)
    return RP.related_pages(g.edges, g.ids)


def build_search_index(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Each word of every page's body with its count and the page's rank, stored for lookups."""
    return build_index(spark, _lines(spark, folder), output or scratch_folder(spark, "search-index"))


def out_degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many nodes have each out-degree."""
    return G.out_degree_histogram(_graph(spark, folder).table)


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts by outcome and the size of the resulting graph."""
    g = _graph(spark, folder)
    lines = g.classified.agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("reason") == "no_separator").alias("no_separator"),
        F.count_if(F.col("reason") == "bad_name").alias("bad_name"),
        F.count_if(F.col("reason") == "not_well_formed").alias("not_well_formed"),
        F.count_if(F.col("reason").isNull()).alias("accepted_lines"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("name"))).alias("pages"),
    ).first()
    graph = g.table.agg(
        F.count("*").alias("nodes"), F.count_if("is_dangling").alias("dangling")
    ).first()
    edges = g.edges.count()
    without = G.nodes_without_inlinks(g.table, g.edges).count()
    values = [
        lines["lines"], lines["no_separator"], lines["bad_name"], lines["not_well_formed"],
        lines["accepted_lines"], lines["pages"], graph["nodes"], edges, graph["dangling"], without,
    ]
    names = [
        "lines", "no_separator", "bad_name", "not_well_formed", "accepted_lines",
        "pages", "nodes", "edges", "dangling", "without_inlinks",
    ]
    schema = ", ".join(f"{n} bigint" for n in names)
    return spark.createDataFrame([tuple(int(v) for v in values)], schema)


# ------------------------------------------------------------- pagerank


def initial_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank 1/N and the dangling flag for every node."""
    g = _graph(spark, folder)
    return PR.initial_ranks(g.table, g.n)


def dangling_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Rank held by dangling nodes after ten updates."""
    return PR.dangling_mass(_graph(spark, folder).pagerank().ranks)


def inlink_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """What each target receives from the initial ranks."""
    g = _graph(spark, folder)
    return PR.inlink_contributions(g.edges, g.table, PR.initial_ranks(g.table, g.n))


def pagerank_step(spark: SparkSession, folder: str) -> DataFrame:
    """One update of the initial ranks."""
    g = _graph(spark, folder)
    if g.n == 0:
        return spark.createDataFrame([], "node string, rank double")
    return PR.pagerank_step(g.edges, g.table, PR.initial_ranks(g.table, g.n), g.n)


def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Ten updates from uniform ranks: (node, rank, is_dangling)."""
    return _graph(spark, folder).pagerank().ranks


def pagerank_lagged(spark: SparkSession, folder: str) -> DataFrame:
    """Eleven updates with the dangling term one update late."""
    return _graph(spark, folder).pagerank_lagged().ranks.select("node", "rank")


def pagerank_matrix_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products of the row-grouped matrix with the vector, by id."""
    r = _graph(spark, folder).pagerank_rows().ranks
    return r.select(F.col("node").alias("id"), "rank", "is_dangling")


def pagerank_matrix_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rounds of one product per matrix cell, by id."""
    r = _graph(spark, folder).pagerank_cells().ranks
    return r.select(F.col("node").alias("id"), "rank", "is_dangling")


def pagerank_convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per update: L1 movement, total rank and dangling mass used."""
    result = _graph(spark, folder).pagerank()
    rows = [(s.round, s.l1_change, s.rank_sum, s.dangling_mass) for s in result.trace]
    return spark.createDataFrame(
        rows, "round int, l1_change double, rank_sum double, dangling_mass double"
    )


def pagerank_until_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Updates repeated until every rank is within 1e-6 of the fixed point."""
    result = _graph(spark, folder).pagerank(iterations=None, until=PR.converged(1e-6))
    return result.ranks.select("node", "rank", F.lit(result.rounds).cast("int").alias("rounds"))


def pagerank_method_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """The adjacency, row and cell forms side by side for every node."""
    g = _graph(spark, folder)
    adj = g.pagerank().ranks.select("node", F.col("rank").alias("rank_adjacency"))
    rows = g.pagerank_rows().ranks.select(F.col("node").alias("id"), F.col("rank").alias("rank_rows"))
    cells = g.pagerank_cells().ranks.select(F.col("node").alias("id"), F.col("rank").alias("rank_cells"))
    by_id = g.ids.join(rows, "id").join(cells, "id").select("node", "rank_rows", "rank_cells")
    return adj.join(by_id, "node", "full_outer").select(
        "node", "rank_adjacency", "rank_rows", "rank_cells"
    )


# -------------------------------------------------------------- ranking


def top_k_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 best nodes by rank, ties by name."""
    return R.top_k(_graph(spark, folder).pagerank().ranks, 100)


def top_k_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 best distinct scores with all tied names."""
    return R.top_k_with_ties(_graph(spark, folder).pagerank().ranks, 100)


def attach_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the 100 best ids of the row-matrix ranking."""
    g = _graph(spark, folder)
    top = R.top_ids(g.pagerank_rows().ranks, 100)
    return R.attach_names(top, g.ids)


def compare_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-update top-100 rows against lagged top-100 scores, node by node."""
    g = _graph(spark, folder)
    a = g.pagerank().ranks
    b = g.pagerank_lagged().ranks
    return R.compare_rankings(R.top_k(a, 100), a, b, 100)


# --------------------------------------------------------- whole jobs


def _rank_job(spark: SparkSession, folder: str, method: str, output: str | None) -> DataFrame:
    out = output or scratch_folder(spark, f"ranking-{method}")
    return rank_jobs.rank_corpus(spark, table_path(folder, "wiki_lines"), out, method)


def rank_pages_adjacency(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Dump to ranking file: the 100 best pages after ten updates."""
    return _rank_job(spark, folder, "adjacency", output)


def rank_pages_lagged(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Dump to ranking file: 100 best distinct lagged scores with tied names."""
    return _rank_job(spark, folder, "lagged", output)


def rank_pages_matrix_rows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Dump to ranking file by the row-grouped matrix form."""
    return _rank_job(spark, folder, "rows", output)


def rank_pages_matrix_cells(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Dump to ranking file by the cell form."""
    return _rank_job(spark, folder, "cells", output)


def build_link_graph(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Parse the dump once, store the graph tables, and reload the adjacency."""
    path = store or scratch_folder(spark, "link-graph")
    save_graph(_graph(spark, folder), path)
    return load_graph(spark, path)["adjacency"].select("node", "id", "outlinks", "is_dangling")
