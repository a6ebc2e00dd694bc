import random
from fractions import Fraction

from grackle.operators import graph as G
from grackle.operators.related import related_pages, shared_sources

RNG = random.Random(8)


def brute_force(edges, k):
    sources = {}
    for src, dst in edges:
        sources.setdefault(dst, set()).add(src)
    found = []
    for a in sources:
        near = []
        for b in sources:
            shared = len(sources[a] & sources[b])
            if a != b and shared:
                near.append((-Fraction(shared, len(sources[a] | sources[b])), b.encode(), b, shared))
        found += [(a, i + 1, b, shared, float(-sim)) for i, (sim, _, b, shared) in enumerate(sorted(near)[:k])]
    return sorted(found)


def graph(spark, edges):
    links = spark.createDataFrame(edges, "src string, dst string")
    nodes = links.selectExpr("src AS node").union(links.selectExpr("dst AS node")).distinct()
    return links, G.assign_node_ids(nodes)


def test_related_pages_equal_brute_force(spark):
    """A hub page with most links, some of them its alone, among small pages; one page has too few links to fill the list."""
    edges = {("hub", f"n{i}") for i in range(120)} | {("few", f"only{i}") for i in range(4)} | {("self", "self")}
    edges |= {(f"p{RNG.randrange(40)}", f"n{RNG.randrange(60)}") for _ in range(250)}
    links, ids = graph(spark, sorted(edges))
    for k, block in ((10, 512), (3, 7)):
        found = sorted(tuple(r) for r in related_pages(links, ids, k, block).collect())
        assert found == brute_force(edges, k)


def test_pairs_of_a_large_page_are_made_in_several_tasks(spark):
    links = spark.range(100).selectExpr("'hub' AS src", "id")
    pairs = shared_sources(links, block=10)
    assert pairs.count() == 100 * 99 // 2 and pairs.where("shared <> 1 or a >= b").isEmpty()


def test_only_the_most_similar_ids_leave_a_task(spark):
    """Of the 9,900 pairs of a page with 100 links, each id keeps two: those with the fewest in-links, smaller ids first."""
    links = spark.range(100).selectExpr("'hub' AS src", "id", "if(id < 3, 2L, 5L) AS indegree")
    links = links.union(links.where("id < 3").selectExpr("concat('own', id)", "id", "indegree"))
    found = shared_sources(links, block=10, best=2).collect()
    expected = {(a, b, 1) for a in range(100) for b in [i for i in range(3) if i != a][:2]}
    assert len(found) == 200 and {tuple(r) for r in found} == expected


def test_no_links(spark):
    links, ids = graph(spark, [])
    assert related_pages(links, ids).count() == 0
