"""Reports over whole tables of a folder, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grackle.llm import alignment, licenses, mixing, near_duplicates, neighbours, packing, passages, rules, similar_sets, token_shards, url_filter
from grackle.llm.tokens import read_tokenizer
from grackle.session import scratch_folder, table_path

#: Tokenizer file, in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"

#: The two tokenizers whose tokens are aligned, in the same folder.
ALIGNED = "byte_bpe_50k.json", "piece_bpe_32k.model"


def word_tokenizer() -> str:
    """Text of the word tokenizer's file."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = _read(spark, folder, "documents")
    return rules.judge(docs, rules.fit_rules(docs, _read(spark, folder, "labels")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every stretch of the documents' token ids lies in the packed training sequences."""
    return packing.packed_pieces(packing.pack_documents(_read(spark, folder, "documents"), word_tokenizer()))


def token_id_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, read back from compressed shards."""
    path = scratch_folder(spark, "token-shards")
    token_shards.write_shards(_read(spark, folder, "documents"), word_tokenizer(), path)
    return token_shards.read_documents(spark, path)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page address."""
    return url_filter.judge_urls(_read(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = neighbours.usable(_read(spark, folder, "embeddings"))
    return neighbours.search_neighbours(vectors, vectors.where("id % 100 = 0"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licenses.scan_licenses(_read(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates and number of similar documents for every document."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents")).drop("text_key")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every long passage that a document shares with another one."""
    return passages.repeated_passages(_read(spark, folder, "documents")).drop("key")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the source mix takes of every document."""
    return mixing.taken_words(mixing.document_sizes(_read(spark, folder, "documents")))


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count, group of near-equal documents and whether it is kept for every document."""
    return similar_sets.similar_documents(_read(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document, and how common their links are."""
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED)
    with open(second, "rb") as file:
        found = alignment.align_documents(_read(spark, folder, "documents"), read_tokenizer(first), file.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum",
        digest.alias("groups_sha256"),
    )
