"""Words, word hashes and Arrow helpers shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)

#: Trimmed from both ends of a word before it is compared with others.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”‘’„…–—"

#: Odd multiplier of the rolling word hashes (2**64 divided by the golden ratio).
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes by word, remembered up to ``limit`` words at a time.

    With ``fold`` the hash ignores case and punctuation around the word.
    """

    def __init__(self, fold: bool = True, limit: int = 200_000):
        super().__init__()
        self.fold = fold
        self.limit = limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        key = word.lower().strip(PUNCTUATION) or word if self.fold else word
        value = self[word] = xxh3_64_intdigest(key.encode("utf-8", "surrogatepass"))
        return value

    def of(self, words: list[str]) -> np.ndarray:
        """Hashes of ``words`` in order, as unsigned 64-bit integers."""
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def release_memory() -> None:
    """Give back what Arrow keeps for reuse after large batches.

    A worker process outlives its tasks, so memory left over from one stage would add to what the next one needs.
    """
    pa.default_memory_pool().release_unused()


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread permutation of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; a shorter text is one run."""
    n = len(hashes)
    if n == 0:
        return hashes
    size = min(size, n)
    total = np.zeros(n - size + 1, np.uint64)
    for i in range(size):
        total = total * MIX + hashes[i : n - size + 1 + i]
    return mixed(total)


def map_rows(
    df: DataFrame,
    columns: list[str],
    schema: T.StructType,
    function: Callable[..., Iterable[tuple]],
    rows: int = 500,
) -> DataFrame:
    """Apply ``function`` to lists of column values, a few hundred rows at a time.

    The function gets one list for each column and yields the output rows.
    Spark partitions the work; no task holds more than one batch.
    """
    arrow = T.StructType(schema.fields)
    names = [f.name for f in arrow.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(arrow)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                out = list(function(*(c.to_pylist() for c in part.columns)))
                if out:
                    values = zip(*out)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v, f.type) for v, f in zip(values, target)], names=names
                    )

    return df.select(*columns).mapInArrow(run, schema)


def text_or_empty(df: DataFrame, column: str = "text") -> F.Column:
    """The text column with null read as the empty text."""
    return F.coalesce(df[column].cast("string"), F.lit(""))
