"""Score checklist files with a saved forest as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grackle.operators import checklists as C
from grackle.operators import forest as FR
from grackle.sources.checklists import LINES_SCHEMA
from grackle.streaming.common import read_log, run_to_end, write_batch

PREDICTION_SCHEMA = "SAMPLING_EVENT_ID string, SAW_AGELAIUS_PHOENICEUS int"
QUARANTINE_SCHEMA = "source string, file_name string, line_no bigint, sampling_event_id string, reason string"


def stream_checklist_scoring(
    spark: SparkSession,
    source: str,
    model_path: str,
    predictions: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int = 1,
    table: str = "bird_checklists_unlabeled",
) -> None:
    """Score every new checklist file in ``source``, then stop.

    The model is loaded once, before the stream starts.  Each micro-batch
    splits and checks its lines; valid lines are scored and appended to
    ``predictions``, the others to ``quarantine`` with their reason, both
    under the batch id so that a replayed batch replaces its own output.
    """
    model = FR.load_model(model_path)
    lines = (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    checked = C.with_checks(C.split_fields(lines, table))

    def score(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        bad = batch.filter(F.col("reason").isNotNull()).select(
            "source", "file_name", "line_no", "sampling_event_id", "reason"
        )
        valid = batch.filter(F.col("reason").isNull()).select(
            "file_name", "line_no", "sampling_event_id", "features"
        )
        scored = FR.predict(model, FR.assemble_features(valid)).select(
            F.col("sampling_event_id").alias("SAMPLING_EVENT_ID"),
            F.col("predicted").alias("SAW_AGELAIUS_PHOENICEUS"),
        )
        write_batch(scored, predictions, batch_id)
        write_batch(bad, quarantine, batch_id)
        batch.unpersist()

    writer = checked.writeStream.option("checkpointLocation", checkpoint).foreachBatch(score)
    run_to_end(writer)


def scored_rows(spark: SparkSession, predictions: str) -> DataFrame:
    """All predictions written so far."""
    return read_log(spark, predictions, PREDICTION_SCHEMA).drop("batch")


def quarantined_rows(spark: SparkSession, quarantine: str) -> DataFrame:
    """All quarantined lines written so far."""
    return read_log(spark, quarantine, QUARANTINE_SCHEMA).drop("batch")
