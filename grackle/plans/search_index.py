"""A search index of the dumped pages: which page holds a word how often, and how highly it ranks.

``spark-submit --py-files grackle.zip grackle/plans/search_index.py <dump> <index>`` builds it.
"""

from __future__ import annotations

import sys
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grackle.functions.text import tokens
from grackle.operators import links as L
from grackle.plans.linkgraph import DumpGraph
from grackle.session import cut_lineage
from grackle.sources.pages import read_dump


class TextGraph(DumpGraph):
    """A dump's graph whose single parse also keeps the pages' text."""

    @cached_property
    def classified(self) -> DataFrame:
        return cut_lineage(L.classify_lines(self.lines, with_text=True))


def page_words(classified: DataFrame) -> DataFrame:
    """(word, page, count) of the latest accepted line of every page."""
    accepted = classified.where("reason is null").withColumnRenamed("name", "page")
    place = F.struct("crawled_at", "line_id", "dump_file")
    latest = accepted.groupBy("page").agg(F.max(place).alias("latest"))
    texts = accepted.join(latest, "page").where(place.eqNullSafe(F.col("latest")))
    return texts.select("page", F.explode(tokens("text")).alias("word")).groupBy("word", "page").agg(F.count("*").alias("count"))


def build_index(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write the index of a dump's pages under ``path``: (word, page, count, rank).

    The rows are sorted by word, then by descending rank, over all files, so a
    lookup reads few of them and meets the best pages first.
    """
    g = TextGraph(lines)
    words = page_words(g.classified)
    ranked = words.join(g.pagerank().ranks.select(F.col("node").alias("page"), "rank"), "page")
    order = ["word", F.desc("rank"), "page"]
    ranked.select("word", "page", "count", "rank").repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    return spark.read.parquet(path)


def find_pages(spark: SparkSession, path: str, word: str, k: int = 10) -> DataFrame:
    """The k highest-ranked pages that hold ``word``: (page, count, rank)."""
    hits = spark.read.parquet(path).where(F.col("word") == word)
    return hits.orderBy(F.desc("rank"), "page").limit(k).select("page", "count", "rank")


def main(argv: list[str]) -> None:
    if len(argv) != 2:
        raise SystemExit("usage: search_index <dump> <index>")
    spark = SparkSession.builder.appName("search-index").getOrCreate()
    build_index(spark, read_dump(spark, argv[0]), argv[1])


if __name__ == "__main__":
    main(sys.argv[1:])
