"""Page dumps: one ``name:html`` record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grackle.functions.text import control_trim

WIKI_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("dump_file", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("crawled_at", T.TimestampType()),
    ]
)


def read_wiki_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read dump lines stored as Parquet, with the declared schema."""
    return spark.read.schema(WIKI_LINES_SCHEMA).parquet(path)


def read_dump_text(spark: SparkSession, path: str) -> DataFrame:
    """Read raw dump files (plain or bz2; bz2 splits) as dump lines.

    ``line_id`` is the line's number in its file, from 1; LF, CR LF and CR end
    a line.  A first pass counts the lines of each split, so the numbers do
    not depend on how files are split.  ``dump_file`` is the file's name.  The
    crawl time is unknown for raw files and left null.
    """
    raw = spark.read.schema("value string").text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("_metadata.file_name").alias("dump_file"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("path", "start").agg(F.min("seq").alias("first_seq"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "path", "start", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first_seq") + 1).alias("offset")
    )
    # One row for each split, a list that the driver holds to plan the scan.
    return raw.join(F.broadcast(offsets), ["path", "start"]).select(
        (F.col("seq") + F.col("offset")).alias("line_id"),
        "dump_file",
        "line",
        F.lit(None).cast("timestamp").alias("crawled_at"),
    )


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump given either as a Parquet table or as text files."""
    if path.rstrip("/").endswith(".parquet"):
        return read_wiki_lines(spark, path)
    return read_dump_text(spark, path)


def split_page_lines(lines: DataFrame) -> DataFrame:
    """All lines with their split at the first colon; no row is dropped.

    ``has_separator`` is false for lines without a colon; for them ``page``
    and ``html`` are null.
    """
    pos = F.instr(F.col("line"), ":")
    has_sep = F.coalesce(pos > 0, F.lit(False))
    return lines.select(
        "line_id",
        has_sep.alias("has_separator"),
        F.when(has_sep, control_trim(F.substring_index(F.col("line"), ":", 1))).alias("page"),
        F.when(has_sep, F.expr("substr(line, instr(line, ':') + 1)")).alias("html"),
        "crawled_at",
        "dump_file",
    )


def read_page_lines(lines: DataFrame) -> DataFrame:
    """Split each line at its first colon and trim the name.

    Lines without a colon (empty lines included) give no row.  Names keep
    everything but characters <= U+0020 at both ends; the HTML is unchanged.
    """
    return (
        split_page_lines(lines)
        .filter(F.col("has_separator"))
        .select("line_id", "page", "html")
    )
