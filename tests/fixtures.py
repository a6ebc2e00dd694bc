"""Hand-made input rows for the unit tests (all content is made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from grackle.sources.pages import WIKI_LINES_SCHEMA

# A small page dump: decoys outside the container, nested and upper-case
# containers, an encoded name, relative and absolute links, a namespace
# page, a page that is not well-formed and a line without a colon.
CORPUS = [
    'A:<html><a href="../x/Nav.html"/><div id="bodyContent"><a href="../x/B.html"/><a href="../y/B.html"/>'
    '<div><a href="../x/A.html"/></div><a href="../x/C.html"/></div><a href="../x/Foot.html"/></html>',
    'B:<html><DIV id="BODYCONTENT">R&D: <A href="../x/%43.html"/><a name="top"/></DIV></html>',
    'B:<html><div id="bodyContent"><a href="../x/E.html"/></div></html>',
    'C:<html><div id="bodyContent"><a href="./A.html"/><a href="http://example.org/B.html"/>'
    '<a href="../x/User~Z.html"/><a href="../x/B.html#s"/></div></html>',
    'D:<html><div id="bodyContent"><a href="../x/C++.html"/></div></html>',
    "F:<html><p>no container</p></html>",
    'Talk~A:<html><div id="bodyContent"><a href="../x/A.html"/></div></html>',
    'Bad:<html><div id="bodyContent"><a href="../x/A.html"/><br></div></html>',
    "line without a separator",
]

EXPECTED_EDGES = {("A", "B"), ("A", "C"), ("B", "C"), ("B", "E"), ("C", "A"), ("D", "C")}
EXPECTED_NODES = {"A", "B", "C", "D", "E", "F"}

# Ranks of the graph above (alpha 0.15), from exact fractions.
RANKS_ONE_STEP = {
    "A": 0.213888888889, "B": 0.143055555556, "C": 0.355555555556,
    "D": 0.072222222222, "E": 0.143055555556, "F": 0.072222222222,
}
RANKS_TEN = {
    "A": 0.301103736617, "B": 0.178135940488, "C": 0.295814635219,
    "D": 0.049862794250, "E": 0.125220099176, "F": 0.049862794250,
}
RANKS_LAGGED = {
    "A": 0.291249351196, "B": 0.173169628165, "C": 0.288117607118,
    "D": 0.048832557657, "E": 0.121772521957, "F": 0.048832557657,
}


def dump_lines(spark: SparkSession, lines: list[str], dump_file: str = "pagedump-t-00000.txt.bz2") -> DataFrame:
    base = dt.datetime(2017, 1, 1)
    rows = [(i, dump_file, line, base + dt.timedelta(hours=i)) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, WIKI_LINES_SCHEMA)
