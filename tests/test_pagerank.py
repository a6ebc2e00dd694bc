import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import CORPUS, RANKS_LAGGED, RANKS_ONE_STEP, RANKS_TEN, dump_lines
from grackle.operators import pagerank as PR
from grackle.operators import ranking as R
from grackle.plans import graph_store as GS
from grackle.plans.linkgraph import DumpGraph
from grackle.plans.rank_jobs import rank_edge_table


def brute_force(nodes, edges, rounds, alpha=0.15):
    """Plain numpy PageRank with dangling mass spread evenly."""
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = {u: [v for (a, v) in edges if a == u] for u in nodes}
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        new = np.zeros(n)
        for u in nodes:
            for v in out[u]:
                new[idx[v]] += r[idx[u]] / len(out[u])
        d = sum(r[idx[u]] for u in nodes if not out[u])
        r = alpha / n + (1 - alpha) * (new + d / n)
    return {u: r[idx[u]] for u in nodes}


@pytest.fixture(scope="module")
def corpus_graph(spark):
    return DumpGraph(dump_lines(spark, CORPUS))


def test_fixture_ranks(corpus_graph):
    g = corpus_graph
    one = {r["node"]: r["rank"] for r in PR.pagerank_step(g.edges, g.table, PR.initial_ranks(g.table, g.n), g.n).collect()}
    ten = {r["node"]: r["rank"] for r in g.pagerank().ranks.collect()}
    lag = {r["node"]: r["rank"] for r in g.pagerank_lagged().ranks.collect()}
    for node in RANKS_TEN:
        assert abs(one[node] - RANKS_ONE_STEP[node]) < 1e-11
        assert abs(ten[node] - RANKS_TEN[node]) < 1e-11
        assert abs(lag[node] - RANKS_LAGGED[node]) < 1e-11
    assert abs(sum(ten.values()) - 1) < 1e-12


@pytest.mark.parametrize("links_per_key", [PR.LINKS_PER_KEY, 2])
def test_matrix_forms_agree(spark, links_per_key):
    g = DumpGraph(dump_lines(spark, CORPUS), links_per_key=links_per_key)
    adj = {r["node"]: r["rank"] for r in g.pagerank().ranks.collect()}
    names = {r["id"]: r["node"] for r in g.ids.collect()}
    rows = {names[r["node"]]: r["rank"] for r in g.pagerank_rows().ranks.collect()}
    cells = {names[r["node"]]: r["rank"] for r in g.pagerank_cells().ranks.collect()}
    for node, rank in adj.items():
        assert abs(rows[node] - rank) <= 1e-12 * rank
        assert abs(cells[node] - rank) <= 1e-12 * rank


def test_top_k_and_ties(corpus_graph):
    ranks = corpus_graph.pagerank().ranks
    top = [r["node"] for r in R.top_k(ranks, 5).orderBy("position").collect()]
    assert top == ["A", "C", "B", "E", "D"]
    ties = R.top_k_with_ties(ranks, 5).orderBy(F.desc("rank")).collect()
    assert ties[-1]["nodes"] == "D F" and len(ties) == 5


def _random_graph(seed, n_nodes, n_edges, hub=None):
    rnd = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(n_nodes)]
    edges = set()
    while len(edges) < n_edges:
        u, v = rnd.choice(nodes), rnd.choice(nodes)
        edges.add((u, v))
    if hub is not None:
        edges |= {(hub, v) for v in nodes if v != hub}
    return nodes, sorted(edges)


@pytest.mark.parametrize("links_per_key", [PR.LINKS_PER_KEY, 5])
def test_random_graph_matches_brute_force(spark, links_per_key):
    nodes, edges = _random_graph(7, 40, 90, hub="n000")
    edf = spark.createDataFrame(edges, "src string, dst string")
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    table = PR.node_table(ndf, edf)
    links = PR.prepare_links(edf, table, links_per_key=links_per_key)
    got = {r["node"]: r["rank"] for r in PR.run_pagerank(table, links, links_per_key=links_per_key).ranks.collect()}
    want = brute_force(nodes, edges, 10)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-12


def test_partitioning_does_not_change_ranks(spark):
    nodes, edges = _random_graph(3, 30, 70)
    edf = spark.createDataFrame(edges, "src string, dst string")
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    table = PR.node_table(ndf, edf)
    a = {r["node"]: r["rank"] for r in PR.run_pagerank(table, PR.prepare_links(edf, table, partitions=2)).ranks.collect()}
    links = PR.prepare_links(edf, table, partitions=7)
    b = {r["node"]: r["rank"] for r in PR.run_pagerank(table, links).ranks.collect()}
    links.release()
    assert all(abs(a[k] - b[k]) < 1e-15 for k in a)


def test_matrix_rows_over_several_column_blocks(spark):
    n = 3 * PR.BLOCK_COLUMNS + 5
    rnd = random.Random(2)
    # many nodes link to the first one, and the last one links to many
    edges = {(u, 1) for u in range(2, n + 1, 2)} | {(n, v) for v in range(1, n, 3)}
    edges |= {(rnd.randint(1, n), rnd.randint(1, n)) for _ in range(900)}
    edf = spark.createDataFrame(sorted(edges), "src long, dst long")
    table = PR.node_table(spark.range(1, n + 1).withColumnRenamed("id", "node"), edf).cache()
    cells = edf.join(table, edf["src"] == table["node"]).selectExpr("dst AS i", "src AS j", "1.0D / outdeg AS w")
    parts = PR.column_parts(table, links_per_key=100)
    rows = PR.store_rows(cells, parts)
    got = {r["node"]: r["rank"] for r in PR.pagerank_matrix_rows(rows, parts, table, iterations=3).ranks.collect()}
    rows.release()
    want = brute_force(list(range(1, n + 1)), edges, 3)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-12 * want[k] for k in want)


def test_until_converged_reaches_fixed_point(spark):
    nodes, edges = _random_graph(11, 25, 50)
    edf = spark.createDataFrame(edges, "src string, dst string")
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    table = PR.node_table(ndf, edf)
    result = PR.run_pagerank(table, PR.prepare_links(edf, table), iterations=None, until=PR.converged(1e-6))
    fixed = brute_force(nodes, edges, 400)
    got = {r["node"]: r["rank"] for r in result.ranks.collect()}
    assert all(abs(got[k] - fixed[k]) <= 1e-6 * fixed[k] for k in fixed)
    assert result.rounds < 400


def test_trace_sums_and_movement(corpus_graph):
    trace = corpus_graph.pagerank().trace
    assert [s.round for s in trace] == list(range(1, 11))
    assert all(abs(s.rank_sum - 1) < 1e-12 for s in trace)
    assert abs(trace[0].dangling_mass - 1 / 3) < 1e-15


def test_resume_equals_uninterrupted(spark, workdir, corpus_graph):
    store = f"{workdir}/store"
    GS.save_graph(corpus_graph, store)
    full = {r["node"]: r["rank"] for r in corpus_graph.pagerank().ranks.collect()}
    state = f"{workdir}/state"
    _, done = GS.resumable_pagerank(spark, store, state, budget=3)
    assert done == 3
    # A later round folder without the marker is ignored.
    spark.createDataFrame([("A", 9.0)], "node string, rank double").write.parquet(f"{state}/round-4")
    _, done = GS.resumable_pagerank(spark, store, state, budget=4)
    assert done == 7
    ranks, done = GS.resumable_pagerank(spark, store, state)
    assert done == 10
    got = {r["node"]: r["rank"] for r in ranks.collect()}
    assert all(abs(got[k] - full[k]) < 1e-15 for k in full)


def test_edge_table_ranking_matches_brute_force(spark):
    nodes, edges = _random_graph(5, 20, 40)
    edf = spark.createDataFrame(edges + edges[:5], "src string, dst string")
    used = sorted({u for u, _ in edges} | {v for _, v in edges})
    want = brute_force(used, edges, 10)
    got = {r["node"]: r["rank"] for r in rank_edge_table(edf, 100).collect()}
    assert all(abs(got[k] - want[k]) < 1e-12 for k in got)


def test_empty_graph(spark):
    ndf = spark.createDataFrame([], "node string")
    edf = spark.createDataFrame([], "src string, dst string")
    table = PR.node_table(ndf, edf)
    result = PR.run_pagerank(table, PR.prepare_links(edf, table))
    assert result.ranks.count() == 0


def test_tied_names_join_in_byte_order(spark):
    names = ["b", "", "a b", "A", "é", "aa", "a", "Z", "ab", " x", "é2", "日本"]
    rows = [(n, 0.5 if i % 3 else 0.25) for i, n in enumerate(names)]
    got = {r["rank"]: r["nodes"] for r in R.join_tied_names(spark.createDataFrame(rows, "node string, rank double")).collect()}
    for rank in (0.5, 0.25):
        want = " ".join(sorted((n for n, r in rows if r == rank), key=lambda s: s.encode("utf-8")))
        assert got[rank] == want
