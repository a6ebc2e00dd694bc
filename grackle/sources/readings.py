"""Daily station readings: by-year CSV files or a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Headerless by-year CSV layout: station, yyyyMMdd, element, value, then the
# measurement, quality and source flags and the observation time.
CSV_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("ymd", T.StringType()),
        T.StructField("element", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("m_flag", T.StringType()),
        T.StructField("q_flag", T.StringType()),
        T.StructField("s_flag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
    ]
)

TABLE_SCHEMA = T.StructType(
    CSV_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless (optionally gzipped) by-year CSV files.

    Gzip files do not split, so a year per file keeps the read parallel.
    The load time is unknown for raw files and left null.
    """
    raw = spark.read.schema(CSV_SCHEMA).option("header", False).option("mode", "PERMISSIVE").csv(path)
    return raw.select(
        *CSV_SCHEMA.fieldNames(),
        F.regexp_extract(F.input_file_name(), "([^/]*)$", 1).alias("source_file"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
    )


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read readings given as a Parquet table or as CSV files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(TABLE_SCHEMA).parquet(path)
    return read_readings_csv(spark, path)
