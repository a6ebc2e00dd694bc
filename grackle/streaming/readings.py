"""Keep per-station temperature means, and the latest readings, current as readings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grackle.operators.weather import TEMPERATURES
from grackle.plans.weather import upsert_readings
from grackle.sources.readings import TABLE_SCHEMA
from grackle.streaming.common import latest_by_key, read_log, run_to_end, write_batch

_SCHEMA = "station string, mean_tmin double, mean_tmax double"


def stream_station_means(
    spark: SparkSession,
    source: str,
    means: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Fold every new readings file in ``source`` into the means, then stop.

    No watermark is set: a reading counts however late it arrives, so the
    per-station sums and counts stay in the state store (one small row per
    station).  Each micro-batch writes the stations whose means changed.
    """
    readings = (
        spark.readStream.schema(TABLE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    temps = readings.filter(F.col("element").isin(*TEMPERATURES))
    running = temps.groupBy("station").agg(
        F.avg(F.when(F.col("element") == "TMIN", F.col("value"))).alias("mean_tmin"),
        F.avg(F.when(F.col("element") == "TMAX", F.col("value"))).alias("mean_tmax"),
    )
    writer = (
        running.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, means, batch_id))
    )
    run_to_end(writer)


def current_means(spark: SparkSession, means: str) -> DataFrame:
    """(station, mean_tmin, mean_tmax): the latest means of every station."""
    return latest_by_key(read_log(spark, means, _SCHEMA), ["station"])


def stream_latest_readings(
    spark: SparkSession, source: str, store: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Merge every new readings file in ``source`` into the latest-readings table at ``store``, then stop.

    Each micro-batch is merged by key as one layer, which a marker publishes.
    A batch that is stopped within its merge and replayed changes nothing: an
    unpublished layer is never read, and a second equal one has no newer row.
    """
    readings = spark.readStream.schema(TABLE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, _batch_id: upsert_readings(df.sparkSession, df, store)
    )
    run_to_end(writer)
