"""Mix sources to target weights by repeating and sampling whole documents.

Every expression is a Spark expression; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grackle.llm.text import WORD_PATTERN
from grackle.session import cut_lineage

#: Seeds of which each source gets the one whose drawn documents come nearest its target.
DRAWS = 32


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """source, source_size and target for each source of ``sizes`` (source, size).

    Sources in code-point order, null last, get ``weights`` in turn and share
    the total size by weight.  No target exceeds ``most`` times its source;
    the excess is shared again by weight among the others.  That ends where
    every source gets the same level for each unit of weight or its limit,
    whichever is less, so the level follows from running sums over the
    sources in order of limit / weight.  Works on one row for each source.
    """
    given = F.array(*(F.lit(float(w)) for w in weights))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(given, place % len(weights)))
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("reach", F.col("limit") / F.col("weight"))
    )
    by_reach = Window.orderBy("reach", F.col("source").asc_nulls_last())
    before = F.sum("limit").over(by_reach.rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("weight").over(by_reach.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(before, F.lit(0.0))) / left
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("reach"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def _chance(doc_id: Column, size: Column, draw: Column | int) -> Column:
    """A number in [0, 1) fixed by the document and the seed ``draw``."""
    draw = F.lit(draw) if isinstance(draw, int) else draw
    return F.pmod(F.xxhash64(draw.cast("int"), doc_id, size), F.lit(1 << 32)) / float(1 << 32)


def _with_plan(rows: DataFrame, source: str, plan: DataFrame) -> DataFrame:
    """Each row with the plan of its source, whose name becomes ``of``."""
    return rows.join(plan.withColumnRenamed("source", "of"), F.col(source).eqNullSafe(F.col("of")))


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """source_targets with each source's whole and fractional repetition rate and seed.

    A document is taken floor(rate) times, and once more with a probability
    equal to the fraction, drawn from a hash of the document and the seed.
    The seed is the one of DRAWS with which the source's taken words come
    nearest the target.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = cut_lineage(source_targets(sizes, weights, most))
    plan = plan.withColumn("whole", F.floor(rate)).withColumn("part", rate - F.floor(rate))
    drawn = _with_plan(sizes, "source", plan).select(
        "of", "part", "size",
        *(F.when(_chance(F.col("doc_id"), F.col("size"), d) < F.col("part"), F.col("size")).alias(f"draw_{d}")
          for d in range(DRAWS)),
    )
    sums = drawn.groupBy("of").agg(
        F.array(*(F.coalesce(F.sum(f"draw_{d}"), F.lit(0)) for d in range(DRAWS))).alias("sums")
    )
    wanted = F.col("part") * F.col("source_size")
    nearest = F.array_min(F.transform("sums", lambda s, d: F.struct(F.abs(s - wanted).alias("off"), d.alias("draw"))))
    return (
        plan.join(sums, F.col("source").eqNullSafe(F.col("of"))).select(*plan.columns, nearest["draw"].alias("draw"))
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (in words), stored once for the passes over them."""
    return cut_lineage(docs.select("doc_id", "source", word_count(docs["text"]).alias("size")))


def copies(doc_id: Column, size: Column) -> Column:
    """How many times the mix takes a document joined with its source's plan."""
    return (F.col("whole") + (_chance(doc_id, size, F.col("draw")) < F.col("part")).cast("long")).cast("long")


def taken_words(sizes: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken: the words that the mix takes, repeats counted.

    An empty table gives an empty result.  Repeated rows are drawn alike, and
    a null doc_id is drawn by its size.
    """
    plan = cut_lineage(mixing_plan(sizes))
    return _with_plan(sizes, "source", plan).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * copies(F.col("doc_id"), F.col("size"))).alias("taken"),
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns."""
    plan = cut_lineage(mixing_plan(document_sizes(docs)))
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("row"),
        docs["source"].alias("row_source"), word_count(docs["text"]).alias("row_size"),
    )
    taken = _with_plan(rows, "row_source", plan).withColumn("times", copies(F.col("row.doc_id"), F.col("row_size")))
    return taken.where("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
