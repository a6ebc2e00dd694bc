"""The link graph of one page dump, parsed once and shared by every job.

The XML read is the only Python step, so its output is materialised once
(checkpointed) and every graph table is derived from it in the JVM.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grackle.operators import graph as G
from grackle.operators import links as L
from grackle.operators import pagerank as PR
from grackle.session import cut_lineage


class DumpGraph:
    """Graph tables of a dump: lines -> pages -> edges -> nodes -> ids."""

    def __init__(self, lines: DataFrame, *, links_per_key: int = PR.LINKS_PER_KEY):
        self.lines = lines
        self.links_per_key = links_per_key

    @cached_property
    def classified(self) -> DataFrame:
        return cut_lineage(L.classify_lines(self.lines))

    @cached_property
    def accepted(self) -> DataFrame:
        return L.accepted_links(self.classified)

    @cached_property
    def edges(self) -> DataFrame:
        return cut_lineage(L.link_edges(self.accepted))

    @cached_property
    def nodes(self) -> DataFrame:
        return G.graph_nodes(self.accepted, self.edges)

    @cached_property
    def table(self) -> DataFrame:
        """(node, outdeg, is_dangling) for every node."""
        return cut_lineage(PR.node_table(self.nodes, self.edges))

    @cached_property
    def n(self) -> int:
        return self.table.count()

    @cached_property
    def ids(self) -> DataFrame:
        return G.assign_node_ids(self.table.select("node"))

    @cached_property
    def cells(self) -> DataFrame:
        return cut_lineage(G.transition_cells(self.edges, self.ids, self.table))

    @cached_property
    def id_table(self) -> DataFrame:
        """(node=id, outdeg, is_dangling): the node table keyed by id."""
        return cut_lineage(
            self.ids.join(self.table, "node").select(
                F.col("id").alias("node"), "outdeg", "is_dangling"
            )
        )

    def links(self) -> PR.StoredLinks:
        return PR.prepare_links(self.edges, self.table, links_per_key=self.links_per_key)

    def cell_links(self) -> PR.StoredLinks:
        cells = self.cells.select(F.col("j").alias("src"), F.col("i").alias("dst"), "w")
        return PR.prepare_links(cells, self.id_table, weight="multiply", links_per_key=self.links_per_key)

    def pagerank(self, iterations: int | None = PR.ITERATIONS, **kw) -> PR.PageRankResult:
        links = self.links()
        try:
            return PR.run_pagerank(
                self.table,
                links,
                iterations=iterations,
                n=self.n,
                links_per_key=self.links_per_key,
                **kw,
            )
        finally:
            links.release()

    def pagerank_lagged(self, iterations: int = PR.LAGGED_ITERATIONS) -> PR.PageRankResult:
        return self.pagerank(iterations=iterations, lagged=True)

    def pagerank_cells(self, iterations: int = PR.ITERATIONS) -> PR.PageRankResult:
        links = self.cell_links()
        try:
            return PR.run_pagerank(
                self.id_table,
                links,
                iterations=iterations,
                weight="multiply",
                n=self.n,
                links_per_key=self.links_per_key,
            )
        finally:
            links.release()

    def pagerank_rows(self, iterations: int = PR.ITERATIONS) -> PR.PageRankResult:
        parts = cut_lineage(PR.column_parts(self.id_table, self.links_per_key))
        rows = PR.store_rows(self.cells, parts)
        try:
            return PR.pagerank_matrix_rows(rows, parts, self.id_table, iterations=iterations)
        finally:
            rows.release()
