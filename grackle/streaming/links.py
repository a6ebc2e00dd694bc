"""Keep the edge table of a page dump current as dump files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grackle.operators import links as L
from grackle.sources.pages import WIKI_LINES_SCHEMA
from grackle.streaming.common import run_to_end


def edge_stream(lines: DataFrame) -> DataFrame:
    """Streaming (src, dst) edges of streaming dump lines, each edge once.

    Lines go through the same parse as the batch jobs; ``dropDuplicates``
    keeps every edge seen so far in the state store, so a re-crawled page
    adds only its new links and earlier links stay.
    """
    return L.link_candidates(L.accepted_pages(lines)).dropDuplicates(["src", "dst"])


def stream_link_edges(
    spark: SparkSession,
    source: str,
    edges: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Process every dump file in ``source`` not yet processed, then stop.

    New edges are appended to the Parquet table ``edges``; the file sink and
    the checkpoint make the output exactly-once across restarts.
    """
    lines = (
        spark.readStream.schema(WIKI_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    writer = (
        edge_stream(lines)
        .writeStream.format("parquet")
        .option("path", edges)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    run_to_end(writer)


def read_edges(spark: SparkSession, edges: str) -> DataFrame:
    """The edge table written by :func:`stream_link_edges`."""
    return spark.read.schema("src string, dst string").parquet(edges)
