import pyarrow as pa

from fixtures import CORPUS, EXPECTED_EDGES, EXPECTED_NODES, dump_lines
from grackle.functions.html import PAGES, container_hrefs, hrefs_batches
from grackle.operators import graph as G
from grackle.operators import links as L
from grackle.plans.linkgraph import DumpGraph
from grackle.sources.pages import read_page_lines


def test_container_hrefs_depth_and_case():
    html = '<html><a href="x"/><DIV ID="bodyContent"><a href="no"/></DIV><div id="BodyContent"><p><A href="y"/></p></div></html>'
    # 'ID' is not the attribute 'id', so the first div is no container.
    assert container_hrefs(html) == ["y"]
    assert container_hrefs("<html><br></html>") is None
    assert container_hrefs("") is None
    assert container_hrefs('<div id="bodyContent"><a HREF="x"/><a href="a&amp;b"/></div>') == ["a&amp;b"]


def test_split_trims_control_characters_only(spark):
    lines = dump_lines(spark, [" \tA b  :<x/>", ":<x/>", "", "no colon", "K:v:w"])
    rows = {r["line_id"]: (r["page"], r["html"]) for r in read_page_lines(lines).collect()}
    assert rows == {0: ("A b ", "<x/>"), 1: ("", "<x/>"), 4: ("K", "v:w")}


def test_corpus_edges_nodes_and_rejections(spark):
    g = DumpGraph(dump_lines(spark, CORPUS))
    edges = {(r["src"], r["dst"]) for r in g.edges.collect()}
    assert edges == EXPECTED_EDGES
    assert {r["node"] for r in g.table.collect()} == EXPECTED_NODES
    rejected = {r["line_id"]: r["reason"] for r in L.rejected_page_lines(g.classified).collect()}
    assert rejected == {6: "bad_name", 7: "not_well_formed", 8: "no_separator"}
    degrees = {r["node"]: (r["outdeg"], r["is_dangling"]) for r in g.table.collect()}
    assert degrees["E"] == (0, True) and degrees["F"] == (0, True) and degrees["A"] == (2, False)
    without = {r["node"] for r in G.nodes_without_inlinks(g.table, g.edges).collect()}
    assert without == {"D", "F"}


def test_link_rules_in_order(spark):
    # A made-up page whose links exercise decoding, matching and trimming.
    html = (
        '<html><div id="bodyContent">'
        '<a href="../x/P.html"/>'          # self-link: dropped
        '<a href="../x/P%20.html"/>'       # "P " is not the page: kept, trimmed to P
        '<a href="../a~b/Q.html"/>'        # tilde in a directory passes
        '<a href="../x/R.HTML"/>'          # upper-case suffix fails
        '<a href="../x/S%ZZ.html"/>'       # bad escape: kept raw
        '<a href="../x/T.html#frag"/>'     # fragment fails
        '<a href="../x/U%C3%A9.html"/>'    # UTF-8 escape
        '<a href="../x/V&amp;W.html"/>'    # entity stays literal
        "</div></html>"
    )
    g = DumpGraph(dump_lines(spark, ["P:" + html]))
    dst = {r["dst"] for r in g.edges.collect()}
    assert dst == {"P", "Q", "S%ZZ", "Ué", "V&amp;W"}


def test_adjacency_merges_repeated_pages(spark):
    g = DumpGraph(dump_lines(spark, CORPUS))
    adj = {r["node"]: r["outlinks"] for r in G.build_adjacency(g.table.select("node"), g.edges).collect()}
    assert adj["B"] == ["C", "E"] and adj["E"] == [] and adj["F"] == []


def test_node_ids_dense_in_byte_order(spark):
    names = ["b", "B", "a", "é", "A", "Z", "aa", "", " x"]
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    ids = {r["node"]: r["id"] for r in G.assign_node_ids(nodes, partitions=3).collect()}
    expected = sorted(names, key=lambda s: s.encode("utf-8"))
    assert [n for n, _ in sorted(ids.items(), key=lambda kv: kv[1])] == expected
    assert sorted(ids.values()) == list(range(1, len(names) + 1))


def test_transition_matrix_columns_sum_to_one(spark):
    g = DumpGraph(dump_lines(spark, CORPUS))
    sums = G.transition_column_sums(g.cells, g.ids).collect()
    assert all(abs(r["column_sum"] - 1.0) < 1e-12 for r in sums)
    degrees = {r["node"]: r["outdeg"] for r in g.table.collect()}
    assert all(r["cells"] == degrees[r["node"]] for r in sums)
    rows = {r["i"]: r["cells"] for r in G.transition_rows(g.cells, g.ids).collect()}
    assert len(rows) == 6 and all(c is not None for c in rows.values())


def test_nav_links_lenient(spark):
    # Made-up page: not well-formed, links only in <nav>.
    pages = spark.createDataFrame(
        [(1, "http://e.example/a", "<html><nav><a href='/x'>x<a href=\"/y\"></nav><a href='/z'><p></html>")],
        "page_id long, url string, html string",
    )
    rows = [(r["position"], r["href"]) for r in L.nav_links(pages).orderBy("position").collect()]
    assert rows == [(1, "/x"), (2, "/y")]


def test_repeated_pages(spark):
    g = DumpGraph(dump_lines(spark, CORPUS))
    rows = G.repeated_pages(g.accepted, g.edges).collect()
    assert [(r["page"], r["lines"], r["outdeg"]) for r in rows] == [("B", 2, 2)]
    assert rows[0]["first_crawl"] < rows[0]["last_crawl"]


def test_merging_dump_files_in_any_order(spark, workdir):
    from grackle.plans import graph_store as GS
    from helpers import spark_rows

    first = dump_lines(spark, CORPUS[:3], "pagedump-a.txt.bz2")
    second = dump_lines(spark, CORPUS[3:], "pagedump-b.txt.bz2").selectExpr(
        "line_id + 100 AS line_id", "dump_file", "line", "crawled_at"
    )
    GS.merge_dump_into_store(spark, first, f"{workdir}/ab")
    ab = spark_rows(GS.merge_dump_into_store(spark, second, f"{workdir}/ab"))
    GS.merge_dump_into_store(spark, second, f"{workdir}/ba")
    ba = spark_rows(GS.merge_dump_into_store(spark, first, f"{workdir}/ba"))
    together = spark_rows(GS.merge_dump_into_store(spark, first.unionByName(second), f"{workdir}/all"))
    again = spark_rows(GS.merge_dump_into_store(spark, first, f"{workdir}/ab"))
    # Folding the layers after every merge gives the same graph.
    GS.merge_dump_into_store(spark, second, f"{workdir}/c", compact_every=0)
    compacted = spark_rows(GS.merge_dump_into_store(spark, first, f"{workdir}/c", compact_every=0))
    assert ab == ba == together == again == compacted
    adjacency = {r[0]: list(r[1]) for r in ab}
    assert adjacency["B"] == ["C", "E"] and adjacency["F"] == [] and len(adjacency) == 6


def test_merging_does_not_shuffle_the_lines(spark, workdir, monkeypatch):
    from grackle.plans import graph_store as GS

    plans, merge = [], GS.merge_lines_into_store

    def spy(session, lines, *rest):
        plans.append(lines._jdf.queryExecution().executedPlan().toString())
        merge(session, lines, *rest)

    monkeypatch.setattr(GS, "merge_lines_into_store", spy)
    lines = dump_lines(spark, CORPUS)
    for _ in range(2):
        GS.merge_dump_into_store(spark, lines, f"{workdir}/store")
    assert len(plans) == 2 and not any("hashpartitioning(dump_file" in p and "SortMergeJoin" in p for p in plans)


def test_each_href_is_decoded_once(spark, workdir):
    spark.createDataFrame([("A", ["../x/B%20C.html", "../x/%.html"])], "page string, hrefs array<string>").write.parquet(f"{workdir}/links")
    edges = L.link_edges(spark.read.parquet(f"{workdir}/links"))
    assert edges._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract") == 1
    assert sorted(map(tuple, edges.collect())) == [("A", "%"), ("A", "B C")]


def test_pages_reach_python_in_small_batches(spark):
    from grackle.session import BATCH_ROWS, SPARK_BATCH_ROWS, small_batches

    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    session = spark.newSession()
    session.conf.set(key, SPARK_BATCH_ROWS)
    L.parse_pages(session.createDataFrame([], "page string, html string"))
    assert int(session.conf.get(key)) == BATCH_ROWS
    session.conf.set(key, 77)
    small_batches(session)
    assert session.conf.get(key) == "77"


def test_large_batches_of_pages_are_read_in_pieces():
    html = ['<div id="bodyContent"><a href="%d"/></div>' % i for i in range(1000)]
    batch = pa.RecordBatch.from_pydict({"line_id": list(range(1000)), "html": html})
    read = list(hrefs_batches(iter([batch])))
    assert max(b.num_rows for b in read) <= PAGES < 1000
    assert [x for b in read for x in b.column("hrefs").to_pylist()] == [[str(i)] for i in range(1000)]
