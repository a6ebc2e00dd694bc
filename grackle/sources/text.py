"""Text lines: raw text files or a Parquet table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a Parquet table, or from text files (one row per line)."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(TEXT_LINES_SCHEMA).parquet(path)
    raw = spark.read.schema("value string").text(path)
    return raw.select(
        F.input_file_name().alias("source"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
        F.lit(None).cast("timestamp").alias("ingested_at"),
    )
