"""Group spelling variants: words that differ from a far more common one by a single letter.

Letters are reduced to a few symbols.  Every word generates all reduced words
within one edit of its own, as hashes; these are joined with the reduced
vocabulary, and the words that meet are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grackle.llm.components import stored
from grackle.llm.text import MIX, mixed

LETTERS = r"[A-Za-zÀ-ÿ]+"

LEAST_LETTERS = 7
LEAST_COUNT = 2

#: How many times as common as a word its form must be.
RATIO = 10

#: Reduced forms for each word: with more of them fewer words meet by chance, but each generates more.
SPARE = 100

#: Hashes that a task generates at a time (about).
HASHES = 1 << 20

#: Bits for each word in the row that sifts generated hashes, and their bound (32 MB).
BITS = 32
MOST_BITS = 1 << 28


def letter_runs(docs: DataFrame) -> DataFrame:
    """doc_id and word for every run of letters in the texts, with A-Z in lower case."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n (rows) of the long enough words that occur often enough."""
    long_words = words.where(F.length("word") >= least_letters)
    return long_words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def symbols_for(words: int, letters: int = LEAST_LETTERS) -> int:
    """Symbols with which the shortest words have SPARE times as many reduced forms as there are words."""
    return max(4, int(np.ceil((SPARE * max(words, 1)) ** (1 / letters))))


def reduced(words: list[str], symbols: int) -> np.ndarray:
    """One row for each of these equally long words: its letters as numbers from 1 to ``symbols``."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    return letters.reshape(len(words), -1) % np.uint64(symbols) + np.uint64(1)


def powers(size: int) -> np.ndarray:
    """Powers of an odd number, from 0 on."""
    factors = np.full(size, MIX)
    factors[:1] = 1
    return np.cumprod(factors)


def polynomials(letters: np.ndarray) -> np.ndarray:
    """A number for each reduced word: the sum of its symbols, each times the power of its place."""
    return (letters * powers(letters.shape[1])).sum(axis=1)


def neighbourhood(letters: np.ndarray, symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The polynomials of the reduced words and of all that one edit makes of each, and the row of each one's word.

    Edits that give the same result are made once, so no word has a number
    twice.  ``before[:, i]`` is the polynomial of the symbols before place i;
    the symbols behind an edit stay, or move by a place.
    """
    rows, n = letters.shape
    factor, zero = powers(n + 1), np.zeros((rows, 1), np.uint64)
    before = np.concatenate([zero, np.cumsum(letters * factor[:n], axis=1)], axis=1)
    after = before[:, -1:] - before
    nearer = np.concatenate([zero, np.cumsum(letters[:, 1:] * factor[: max(n - 1, 0)], axis=1)], axis=1)
    nearer = nearer[:, -1:] - nearer
    # A symbol before an equal one is the same edit as behind it.
    ahead = np.concatenate([letters, zero], axis=1)
    yield np.arange(rows), before[:, -1]
    if n:
        at = np.nonzero(ahead[:, :-1] != ahead[:, 1:])
        yield at[0], before[at] + nearer[at]
    for symbol in np.arange(1, symbols + 1, dtype=np.uint64):
        at = np.nonzero(letters != symbol)
        yield at[0], before[at] + symbol * factor[at[1]] + after[at[0], at[1] + 1]
        at = np.nonzero(ahead != symbol)
        yield at[0], before[at] + symbol * factor[at[1]] + after[at] * MIX


def by_length(words: list[str], letters: int) -> Iterator[np.ndarray]:
    """Places of equally long words in the list, about ``letters`` letters at a time."""
    sizes = np.array([len(w) for w in words], np.int64)
    for size in np.unique(sizes):
        places, step = np.flatnonzero(sizes == size), max(1, letters // max(int(size), 1))
        for start in range(0, len(places), step):
            yield places[start : start + step]


def known_bits(hashes: DataFrame, words: int) -> np.ndarray:
    """A row of bits in which that of every hash is set; its size has a bound, beyond which it only sifts less."""
    bits = min(MOST_BITS, 1 << int(max(words, 1) * BITS).bit_length())
    place = F.col("hash").bitwiseAND(F.lit(bits - 1))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    found = hashes.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    sieve = np.zeros(max(bits // 64, 1), np.uint64)
    sieve[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return sieve


def near_words(words: DataFrame) -> DataFrame:
    """word, n, near and near_n for every two words that differ by one added, missing or replaced letter.

    Only the generated hashes that may be in the reduced vocabulary are shuffled.
    """
    total = words.count()
    symbols = symbols_for(total)

    def reduce_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            hashes = np.zeros(len(texts), np.uint64)
            for places in by_length(texts, HASHES):
                hashes[places] = mixed(polynomials(reduced([texts[i] for i in places], symbols)))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), *batch.columns], ["hash", "near", "near_n"])

    known = stored(words.select("word", "n").mapInArrow(reduce_words, "hash long, near string, near_n long"), "reduced-words")
    sieve = words.sparkSession.sparkContext.broadcast(known_bits(known, total))

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for places in by_length(texts, HASHES // (2 * symbols)):
                found = []
                for rows, numbers in neighbourhood(reduced([texts[i] for i in places], symbols), symbols):
                    hashes = mixed(numbers)
                    at = hashes & np.uint64(64 * len(sieve.value) - 1)
                    hit = (sieve.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
                    found.append((hashes[hit], places[rows[hit]]))
                hashes, rows = map(np.concatenate, zip(*found))
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), taken.column(1)], ["hash", "id"])

    words = words.withColumn("id", F.xxhash64("word"))
    met = words.select("word", "id").mapInArrow(generate, "hash long, id long").join(known, "hash")
    pairs = met.where(F.col("id") != F.xxhash64("near")).join(words, "id")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root: where the forms (word, form) lead in the end.

    Each step doubles the distance covered.  A form is ten times as common as
    its word, so chains are short and never closed.
    """
    found = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        found = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return found


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word of a vocabulary (word, n).

    A word's form is the most common word near it (of equal ones, the first
    in code-point order), if that is ``ratio`` times as common as the word;
    otherwise null.  root is reached by following forms to the last.  The
    words must be distinct and not null; an empty vocabulary gives no rows.
    """
    words = stored(words, "vocabulary")
    pairs = near_words(words)
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    near = stored(pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")), "near-words")
    found = words.join(near, "word", "left").withColumn("common", F.col("best.near_n") >= ratio * F.col("n"))
    found = found.select(
        "word", F.when(F.col("common"), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("common"), F.col("best.near_n")).alias("form_n"),
    )
    found = stored(found, "spelling-forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
