"""Keep word counts current as text lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grackle.operators.words import token_rows
from grackle.sources.text import TEXT_LINES_SCHEMA
from grackle.streaming.common import latest_by_key, read_log, run_to_end, write_batch


def stream_word_count(
    spark: SparkSession,
    source: str,
    counts: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Count tokens of every new line file in ``source``, then stop.

    A streaming ``groupBy(word).count()`` keeps the running counts in the
    state store; in update mode each micro-batch emits the words whose
    count changed, and they are written to ``counts`` under the batch id.
    """
    lines = (
        spark.readStream.schema(TEXT_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    running = token_rows(lines).groupBy("word").agg(F.count("*").alias("count"))
    writer = (
        running.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, counts, batch_id))
    )
    run_to_end(writer)


def current_counts(spark: SparkSession, counts: str) -> DataFrame:
    """(word, count): the latest count of every word."""
    return latest_by_key(read_log(spark, counts, "word string, count bigint"), ["word"])
