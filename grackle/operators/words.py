"""Word counts and their approximate summaries.

Tokens are maximal runs of characters other than space, tab, line feed,
carriage return and form feed; case, punctuation and other Unicode spaces
are kept.  Counting is a ``groupBy`` with partial aggregation, the Spark
form of a combiner: each task emits one partial count per distinct word,
so the shuffle carries distinct words per partition, not tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grackle.functions.text import tokens


def token_rows(lines: DataFrame, col: str = "line") -> DataFrame:
    """One row per token occurrence: (word)."""
    return lines.select(F.explode(tokens(col)).alias("word"))


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """(word, count) over every line; a repeated line counts each time."""
    return token_rows(lines, col).groupBy("word").agg(F.count("*").alias("count"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words, ties by word: (position, word, count)."""
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "word", "count")


def approx_distinct_words(lines: DataFrame, col: str = "line", rsd: float = 0.005) -> DataFrame:
    """(distinct_words, tokens): a HyperLogLog++ estimate and the exact total.

    The sketch is merged across partitions in fixed memory; ``rsd`` 0.005
    keeps the estimate well inside 2% relative error.
    """
    words = token_rows(lines, col)
    return words.agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"),
        F.count("*").alias("tokens"),
    )


def heavy_hitters(
    lines: DataFrame, col: str = "line", *, share: float = 0.001, counters: int = 100_000
) -> DataFrame:
    """Words above ``share`` of all tokens, with estimated counts: (word, estimate).

    The frequency sketch keeps at most ``counters`` words for each task.  A
    word is reported from three quarters of ``share`` on, which leaves room
    for the sketch's error on either side.
    """
    top = F.expr(f"approx_top_k(word, {int(2 / share)}, {counters})")
    found = token_rows(lines, col).agg(F.count("*").alias("total"), top.alias("top"))
    return found.select("total", F.inline("top").alias("word", "estimate")).filter(
        F.col("estimate") >= 0.75 * share * F.col("total")
    ).select("word", "estimate")
