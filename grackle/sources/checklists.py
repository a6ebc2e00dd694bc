"""Checklist CSV lines: raw CSV files or a Parquet table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

HEADER_START = "SAMPLING_EVENT_ID,"


def read_checklist_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) rows from a Parquet table or CSV files.

    Raw CSV files are read as text, one row per line, because fields are
    never quoted and the field count of each line is itself checked.  A
    file's header is its first line; in raw files it is recognised by its
    first field name and numbered 0.  Other lines get a positive number that
    depends only on the file's name and the line, however the file is split.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    raw = spark.read.schema("value string").text(path)
    return raw.select(
        F.input_file_name().alias("file_name"),
        F.when(F.col("value").startswith(HEADER_START), F.lit(0))
        .otherwise(F.pmod(F.xxhash64(F.input_file_name(), "value"), F.lit(1 << 62)) + 1)
        .cast("long")
        .alias("line_no"),
        F.col("value").alias("line"),
    )
