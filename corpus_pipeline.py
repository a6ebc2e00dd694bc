"""Turn a folder's documents into training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grackle.llm import mixing, near_duplicates, packing, passages, rules
from grackle.llm.queries import word_tokenizer
from grackle.session import scratch_folder, table_path


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return rules.keep_good(docs, spark.read.parquet(table_path(folder, "labels")))


def duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def passage_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that another document keeps."""
    return passages.drop_repeated_passages(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights."""
    return mixing.mix_documents(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences."""
    return packing.pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", duplicate_stage),
    ("repeated passages", passage_stage),
    ("source mixing", mixing_stage),
    ("sequence packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's rows are stored and read again."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = scratch_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
