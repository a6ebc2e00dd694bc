"""Word-count jobs and reports.

``word_count_job(spark, input, output)`` writes one ``word<TAB>count``
line per word.  Reports take (spark, folder) and read the ``text_lines``
(or ``documents``) table in that folder.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from grackle.operators import words as WD
from grackle.session import cut_lineage, scratch_folder, table_path
from grackle.sources.sinks import write_lines
from grackle.sources.text import read_text_lines


# DuckDB statements of the exact reports, over tables registered by name.
WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS position, word, count
FROM ({WORD_COUNT_SQL}) c
ORDER BY count DESC, word
LIMIT 100
"""

WORD_COUNT_DOCUMENTS_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> ''
GROUP BY word
"""


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_text_lines(spark, table_path(folder, "text_lines"))


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count tokens of every line; write ``word<TAB>count`` lines by word."""
    counts = cut_lineage(WD.word_count(read_text_lines(spark, input_path)))
    write_lines(counts, output_path, ["word", "count"], "\t", ["word"])
    return counts


def word_count(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """(word, count) over all text lines."""
    out = output or scratch_folder(spark, "word-count")
    return word_count_job(spark, table_path(folder, "text_lines"), out)


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent tokens."""
    return WD.top_words(WD.word_count(_lines(spark, folder)), 100)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tokens (within 2%) and the exact token total."""
    return WD.approx_distinct_words(_lines(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens above 0.1% of all tokens, with bounded-memory estimates."""
    return WD.heavy_hitters(_lines(spark, folder), share=0.001)


def word_count_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(word, count) over the text of every document."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("text")
    return WD.word_count(docs, "text")


def main(argv: list[str]) -> None:
    """``spark-submit --py-files grackle.zip grackle/plans/words.py <input> <output>``."""
    if len(argv) != 2:
        raise SystemExit("usage: words <input> <output>")
    spark = SparkSession.builder.appName("word-count").getOrCreate()
    word_count_job(spark, argv[0], argv[1])


if __name__ == "__main__":
    main(sys.argv[1:])
