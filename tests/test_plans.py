"""Physical-plan checks: what shuffles, what is broadcast, where Python runs."""

import re

import pytest
from pyspark.sql import functions as F

from fixtures import CORPUS, dump_lines
from grackle.operators import links as L
from grackle.operators import pagerank as PR
from grackle.operators import ranking as R
from grackle.operators import words as WD
from grackle.plans.linkgraph import DumpGraph
from grackle.session import cut_lineage


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def large_tables(spark):
    """Plans as for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _files_by_bucket(stored) -> list[str]:
    """Bucket numbers in the names of the stored files, one for each file."""
    return [re.search(r"_(\d{5})\.", path).group(1) for path in stored.df.inputFiles()]


def _assert_scanned_in_place(text: str) -> None:
    """The bucketed table is read by bucket, and nothing shuffles it before the join."""
    lines = text.splitlines()
    scan = next(i for i, line in enumerate(lines) if "Bucketed: true" in line)
    above = []
    for line in reversed(lines[:scan]):
        above.append(line)
        if "Join" in line:
            break
    assert "Join" in above[-1] and not any("Exchange" in line for line in above)


def test_round_keeps_stored_links_in_place(spark, large_tables):
    g = DumpGraph(dump_lines(spark, CORPUS))
    links = g.links()
    files = _files_by_bucket(links)
    ranks = cut_lineage(PR._initial(g.table, g.n, PR.LINKS_PER_KEY))
    text = plan(PR._update(ranks, links, g.n, 0.15, 0.0, "divide"))
    links.release()
    assert len(files) == len(set(files))
    _assert_scanned_in_place(text)
    assert "ArrowEvalPython" not in text and "MapInArrow" not in text
    # Contributions are pre-aggregated before the shuffle by target.
    assert "partial_sum" in text


def test_round_keeps_stored_matrix_rows_in_place(spark, large_tables):
    g = DumpGraph(dump_lines(spark, CORPUS))
    parts = cut_lineage(PR.column_parts(g.id_table))
    rows = PR.store_rows(g.cells, parts)
    files = _files_by_bucket(rows)
    ranks = cut_lineage(PR.initial_ranks(g.id_table, g.n))
    text = plan(PR.rows_inflow(rows, parts, ranks))
    rows.release()
    assert len(files) == len(set(files))
    _assert_scanned_in_place(text)


def test_name_filter_runs_before_python(spark):
    g = DumpGraph(dump_lines(spark, CORPUS))
    text = plan(L.accepted_pages(g.lines))
    python = text.index("MapInArrow") if "MapInArrow" in text else text.index("PythonMapInArrow")
    assert "RLIKE" in text[python:]  # the filter sits below the Python stage


def test_top_k_is_bounded_per_partition(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("node"), F.rand(1).alias("rank"))
    assert "TakeOrderedAndProject" in plan(R.top_k(df, 10))


def test_word_count_combines_map_side(spark):
    lines = spark.createDataFrame([("a b",)], "line string")
    text = plan(WD.word_count(lines))
    assert "partial_count" in text


def test_node_ids_use_range_partitioning(spark):
    from grackle.operators import graph as G

    nodes = spark.range(500).select(F.col("id").cast("string").alias("node"))
    text = plan(G.assign_node_ids(nodes, partitions=4))
    # The names are numbered by a range shuffle plus a join with one offset
    # row per partition; the numbered rows come from the checkpoint.
    assert "BroadcastHashJoin" in text
    assert "Scan ExistingRDD" in text
    # The only window runs over the per-partition counts, not over the nodes.
    window_inputs = [line for line in text.splitlines() if "Window [" in line]
    assert len(window_inputs) <= 1


def test_rounds_do_not_grow_the_plan(spark):
    g = DumpGraph(dump_lines(spark, CORPUS))
    one = g.pagerank(iterations=1).ranks
    ten = g.pagerank(iterations=10).ranks
    size = lambda df: len(df._jdf.queryExecution().optimizedPlan().toString())
    assert size(ten) <= size(one) + 50
