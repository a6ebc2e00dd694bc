"""Writers for the jobs' result files, and readers for them.

Result files are small (a top-k list, one line per station or word) and
are written by one task in a fixed order.  Large tables are written as
Parquet by the jobs themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_text(rank: str) -> F.Column:
    # Spark's double-to-string cast prints the shortest round-tripping form,
    # switching to E notation below 1e-3 (e.g. 9.4214557385362E-4).
    return F.col(rank).cast("string")


def write_ranking(top: DataFrame, path: str, style: str) -> None:
    """Write a ranking as one text file in descending rank order.

    ``style='paren'``: ``(node,rank)`` lines from (node, rank) rows, ties by
    name.  ``style='colon'``: ``nodes:rank`` lines from (rank, nodes) rows.
    Names are written unescaped.
    """
    if style == "paren":
        line = F.concat(F.lit("("), F.col("node"), F.lit(","), _as_text("rank"), F.lit(")"))
        order = [F.desc("rank"), F.asc("node")]
    elif style == "colon":
        line = F.concat(F.col("nodes"), F.lit(":"), _as_text("rank"))
        order = [F.desc("rank"), F.asc("nodes")]
    else:
        raise ValueError(f"unknown ranking style {style!r}")
    (
        top.select(line.alias("value"), *top.columns)
        .coalesce(1)
        .sortWithinPartitions(*order)
        .select("value")
        .write
        .text(path)
    )


def read_ranking(spark: SparkSession, path: str, style: str) -> DataFrame:
    """Read a ranking file back: (style, name, rank).

    Names are not escaped, so each line is split at its last separator: the
    last comma before the closing parenthesis, or the last colon.
    """
    lines = spark.read.schema("value string").text(path)
    if style == "paren":
        pattern = "^\\((.*),([^,]*)\\)$"
    elif style == "colon":
        pattern = "^(.*):([^:]*)$"
    else:
        raise ValueError(f"unknown ranking style {style!r}")
    return lines.select(
        F.lit(style).alias("style"),
        F.regexp_extract("value", pattern, 1).alias("name"),
        F.regexp_extract("value", pattern, 2).cast("double").alias("rank"),
    )


def write_lines(df: DataFrame, path: str, columns: list[str], sep: str, order: list[str]) -> None:
    """Write ``columns`` joined by ``sep`` as text lines, range-sorted by ``order``.

    The rows stay distributed: a range partitioning by the sort key writes
    several files whose concatenation in name order is sorted.
    """
    text = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    (
        df.select(text.alias("value"), *order)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("value")
        .write
        .text(path)
    )


def write_csv_parts(df: DataFrame, path: str, order: list[str], files: int = 8) -> None:
    """Write CSV files, each with the column names as header, whose ranges of ``order`` follow each other.

    A last key of its own for each row lets equal rows fall into different
    files, so two rows are enough for two files.  Values are not quoted and
    spaces around them are kept.
    """
    numbered = df.withColumn("row_key", F.monotonically_increasing_id())
    (
        numbered.repartitionByRange(max(files, 2), *order, "row_key")
        .sortWithinPartitions(*order)
        .drop("row_key")
        .write
        .option("header", True)
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_csv_single(df: DataFrame, path: str, order: list[str]) -> None:
    """Write one CSV file with the column names as header, sorted by ``order``.

    Used for prediction files, whose consumers expect a single file; its one
    writer task sorts the rows.  Spaces around values are kept.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*order)
        .write
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
