import bz2
import random
from collections import Counter

import pytest

from fixtures import CORPUS, EXPECTED_EDGES, RANKS_TEN, dump_lines
from grackle.operators import graph as G
from grackle.plans import graph_store as GS
from grackle.plans import rank_jobs
from grackle.plans.linkgraph import DumpGraph
from grackle.plans.search_index import build_index, find_pages
from grackle.sources.pages import read_dump_text
from grackle.sources.sinks import read_ranking


def near(found, expected):
    assert set(found) == set(expected)
    assert all(abs(found[n] - expected[n]) < 1e-9 for n in expected)


def test_stored_rows_regroup_to_the_matrix(spark, workdir):
    g = DumpGraph(dump_lines(spark, CORPUS))
    GS.save_graph(g, f"{workdir}/store")
    rows = {}
    for r in GS.load_graph(spark, f"{workdir}/store")["rows"].collect():
        rows.setdefault(r["i"], []).extend(tuple(c) for c in r["cells"])
    assert {i: sorted(c) for i, c in rows.items()} == {
        r["i"]: [tuple(c) for c in r["cells"]] for r in G.transition_rows(g.cells, g.ids).collect()
    }
    assert any(not cells for cells in rows.values())


def test_all_methods_rank_one_store(spark, workdir):
    GS.save_graph(DumpGraph(dump_lines(spark, CORPUS)), f"{workdir}/store")
    found = {}
    for r in rank_jobs.rank_stored_all(spark, f"{workdir}/store", f"{workdir}/out").collect():
        found.setdefault(r["method"], {})[r["node"]] = r["rank"]
    assert set(found) == set(rank_jobs.METHODS)
    for method in ("adjacency", "rows", "cells"):
        near(found[method], RANKS_TEN)
    assert read_ranking(spark, f"{workdir}/out/lagged", "colon").count() > 0


def test_refresh_compares_two_rankings(spark, workdir):
    lines = dump_lines(spark, CORPUS)
    store = f"{workdir}/store"
    GS.merge_lines_into_store(spark, lines.where("line_id < 3"), store)
    old = {r["node"]: r["rank"] for r in DumpGraph(lines.where("line_id < 3")).pagerank().ranks.collect()}
    for name in ("once", "again"):
        changes = rank_jobs.refresh_ranking(spark, lines.where("line_id >= 3"), store, f"{workdir}/{name}").collect()
        near({r["node"]: r["new_rank"] for r in changes}, RANKS_TEN)
        if name == "once":
            near({r["node"]: r["old_rank"] for r in changes if r["old_rank"] is not None}, old)
            assert {r["node"] for r in changes if r["old_position"] is None} == set(RANKS_TEN) - set(old)
        else:
            assert all(r["old_position"] == r["new_position"] for r in changes)
        written = read_ranking(spark, f"{workdir}/{name}", "paren").collect()
        near({r["name"]: r["rank"] for r in written}, RANKS_TEN)


def test_refresh_of_an_empty_store(spark, workdir):
    changes = rank_jobs.refresh_ranking(spark, dump_lines(spark, CORPUS), f"{workdir}/store", f"{workdir}/out").collect()
    assert len(changes) == len(RANKS_TEN) and all(r["old_rank"] is None and r["old_position"] is None for r in changes)


@pytest.mark.parametrize("split_bytes", ["128m", "200k"])
def test_text_dump_lines_keep_their_numbers(spark, workdir, split_bytes):
    """Random filler makes several bz2 blocks; lines end in three ways."""
    rng = random.Random(1)
    filler = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=2000)) for _ in range(1500)]
    lines = [*CORPUS[3:], "no separator", "", *filler, *CORPUS[:3]]
    text = "".join(line + ("\n", "\r\n", "\r")[i % 3] for i, line in enumerate(lines))
    for name, content in (("b.bz2", text), ("a.bz2", f"{CORPUS[-1]}\n{CORPUS[0]}\n")):
        with open(f"{workdir}/{name}", "wb") as file:
            file.write(bz2.compress(content.encode()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        read = read_dump_text(spark, workdir)
        assert [r["line"] for r in read.where("dump_file = 'b.bz2'").orderBy("line_id").collect()] == lines
        found = {r["node"]: r for r in rank_jobs.rank_text_dump(spark, workdir, f"{workdir}/out").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    near({n: r["rank"] for n, r in found.items()}, RANKS_TEN)
    places = {n: (r["dump_file"], r["line_no"]) for n, r in found.items()}
    assert places == {
        "A": ("a.bz2", 2), "B": ("b.bz2", len(lines) - 1), "C": ("b.bz2", 1), "D": ("b.bz2", 2), "F": ("b.bz2", 3), "E": (None, None)
    }


def test_search_index(spark, workdir):
    """Nested and later containers, comments, literal entities and a page crawled twice."""
    body = '<html>out<div id="bodyContent">{}</div>out<div id="bodycontent">{}</div></html>'
    lines = [
        "A:" + body.format("old words", ""),
        "A:" + body.format("The<b>the</b> &copy; R&D<!-- no -->The\tx <i title='no'>&copy;</i>", "late <p>nested</p>"),
        "B:" + body.format("the x the", "") + "", "C:<html>none</html>", "D:<html><div id='bodyContent'>bad<br></div></html>",
    ]
    index = build_index(spark, dump_lines(spark, lines), f"{workdir}/index")
    found = {(r["word"], r["page"]): r["count"] for r in index.collect()}
    expected = Counter(("The the &copy; R&D The x &copy; late nested").split())
    assert found == {(w, "A"): n for w, n in expected.items()} | {("the x", "B"): 1, ("the", "B"): 1}
    ranks = {r["node"]: r["rank"] for r in DumpGraph(dump_lines(spark, lines)).pagerank().ranks.collect()}
    assert all(abs(r["rank"] - ranks[r["page"]]) < 1e-12 for r in index.collect())
    assert [r["page"] for r in find_pages(spark, f"{workdir}/index", "the").collect()] == ["A", "B"]


def test_links_match_whole_strings(spark):
    """A line feed behind the ending, here in an encoded form, is no link to a page."""
    lines = dump_lines(spark, ['A:<html><div id="bodyContent"><a href="../x/Q.html%0A"/><a href="../x/R.html"/></div></html>'])
    assert [tuple(r) for r in DumpGraph(lines).edges.collect()] == [("A", "R")]


def test_graph_reports(spark):
    g = DumpGraph(dump_lines(spark, CORPUS))
    indegree = Counter(dst for _, dst in EXPECTED_EDGES)
    top = [(r["node"], r["indegree"]) for r in G.top_inlinked(g.edges, 3).orderBy("position").collect()]
    assert top == sorted(indegree.items(), key=lambda x: (-x[1], x[0]))[:3]
    outdegree = Counter(src for src, _ in EXPECTED_EDGES)
    histogram = {r["outdeg"]: r["nodes"] for r in G.out_degree_histogram(g.table).collect()}
    assert histogram == Counter(outdegree.get(n, 0) for n in RANKS_TEN)
