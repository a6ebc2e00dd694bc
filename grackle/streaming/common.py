"""Shared pieces of the streaming jobs.

Micro-batch sinks never overwrite: each attempt at a batch writes a new
folder ``attempt-<id>`` (its rows carry the ``batch`` number), and only
after the write succeeds does a ``commit`` marker name the batch and that
folder.  Structured Streaming replays a batch that did not commit with the
same rows, so readers take one committed attempt per batch: nothing is lost
or counted twice, and the folders of failed attempts are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grackle.session import append_marker, markers


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows as a new attempt and commit it."""
    name = f"attempt-{uuid.uuid4().hex}"
    df.withColumn("batch", F.lit(batch_id).cast("bigint")).write.parquet(f"{table}/{name}")
    append_marker(spark=df.sparkSession, folder=table, kind="commit", text=f"{batch_id} {name}")


def committed_attempts(spark: SparkSession, table: str) -> list[str]:
    """One committed attempt folder per batch id, in batch order.

    The list has one entry per micro-batch, a number the driver already
    tracks for the stream itself.
    """
    chosen: dict[int, str] = {}
    for text in markers(spark, table, "commit"):
        batch, name = text.split()
        chosen.setdefault(int(batch), name)
    return [f"{table}/{chosen[b]}" for b in sorted(chosen)]


def read_log(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All committed rows written by :func:`write_batch`, with ``batch``."""
    paths = committed_attempts(spark, table)
    if not paths:
        return spark.createDataFrame([], f"{schema}, batch bigint")
    return spark.read.schema(f"{schema}, batch bigint").parquet(*paths)


def latest_by_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the newest batch per key (the current state of an upsert log)."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return log.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n", "batch")


def run_to_end(writer) -> None:
    """Start a query with an available-now trigger and wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
