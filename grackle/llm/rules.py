"""Quality rules: an isolation forest over counts that describe a text.

A text is first held against two plain limits (too few words, too many
repeated phrases).  The rest is judged by how quickly random splits of its
rule statistics set it apart from other documents.  Labelled documents give
both thresholds: the range of each statistic among good documents, within
which values count as equal, and the score above which a document is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grackle.llm.text import MIX, WORD, WordHashes, release_memory, text_or_empty
from grackle.session import small_batches

MIN_WORDS = 50
MAX_REPEATED = 0.5
SYMBOLS = "#*$%&|<>"

#: Labelled documents that the forest and its threshold are fitted on, at most.
LABELLED_ROWS = 20_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
COUNTS_SCHEMA = ", ".join(f"{c} long" for c in COUNTS)


def text_counts(text: str, hashes: WordHashes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated-phrase words.

    A phrase is a window of three words; every word of a phrase found twice
    or more counts once, in its first occurrence too.
    """
    words = WORD.findall(text)
    n = len(words)
    symbols = sum(map(text.count, SYMBOLS))
    repeated_lines = 0
    if "\n" in text:
        seen: set[str] = set()
        for line in text.split("\n"):
            if line in seen:
                repeated_lines += WORD.search(line) is not None
            else:
                seen.add(line)
    repeated_words = 0
    if n > 3:
        h = hashes.of(words)
        windows = (h[:-2] * MIX + h[1:-1]) * MIX + h[2:]
        order = np.argsort(windows)
        ranked = windows[order]
        same = ranked[1:] == ranked[:-1]
        if same.any():
            found = np.zeros(n - 2, bool)
            found[order[1:][same]] = True
            found[order[:-1][same]] = True
            covered = np.zeros(n, bool)
            for i in range(3):
                covered[i : n - 2 + i] |= found
            repeated_words = int(covered.sum())
    return n, sum(map(len, words)), symbols, repeated_lines, repeated_words


def features(counts: np.ndarray) -> np.ndarray:
    """Rule statistics of each row of counts, free of the text's length."""
    n = np.maximum(counts[:, 0], 1).astype(float)
    return np.column_stack([
        counts[:, 1] / n,  # mean word length
        np.minimum(counts[:, 2] / n, 1.0),  # symbols for each word
        counts[:, 3] / n,  # repeated lines for each word
        counts[:, 4] / n,  # share of words in repeated phrases
    ])


def beyond(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How far each statistic lies above and below its usual range; 0 within it."""
    return np.hstack([np.maximum(x - high, 0), np.maximum(low - x, 0)])


def average_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth of an unsuccessful search in a random tree of n rows."""
    n = np.asarray(n, float)
    safe = np.maximum(n, 2)
    return np.where(n > 1, 2 * (np.log(safe - 1) + 0.5772156649) - 2 * (safe - 1) / safe, 0.0) * (n > 1)


@dataclass
class IsolationForest:
    """Random split trees, stored as arrays with one row for each tree."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    length: np.ndarray
    sample: int
    low: np.ndarray
    high: np.ndarray
    threshold: float = 1.0

    @staticmethod
    def fit(
        x: np.ndarray, good: np.ndarray, lost: float = 0.0002, trees: int = 200, sample: int = 64, seed: int = 7
    ) -> IsolationForest:
        """Build the trees on ``x``; all but the share ``lost`` of its ``good`` rows end up below the threshold."""
        low, high = np.quantile(x[good], [lost, 1 - lost], axis=0)
        x = beyond(x, low, high)
        rng = np.random.default_rng(seed)
        sample = min(sample, len(x))
        height = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        nodes = 2 ** (height + 1)
        feature = np.zeros((trees, nodes), np.int16)
        cut = np.full((trees, nodes), np.inf)
        child = np.zeros((trees, nodes), np.int32)
        length = np.zeros((trees, nodes))
        for t in range(trees):
            waiting = [(0, 0, x[rng.choice(len(x), sample, replace=False)])]
            free = 1
            while waiting:
                node, depth, rows = waiting.pop()
                least, most = rows.min(axis=0), rows.max(axis=0)
                varied = np.flatnonzero(most > least)
                if depth == height or len(rows) < 2 or not len(varied):
                    child[t, node] = node
                    length[t, node] = depth + average_path(len(rows))
                    continue
                f = rng.choice(varied)
                at = rng.uniform(least[f], most[f])
                feature[t, node], cut[t, node], child[t, node] = f, at, free
                right = rows[:, f] > at
                waiting += [(free, depth + 1, rows[~right]), (free + 1, depth + 1, rows[right])]
                free += 2
        forest = IsolationForest(feature, cut, child, length, sample, low, high)
        forest.threshold = calibrated(forest.path_scores(x), good, lost)
        return forest

    def odd(self, x: np.ndarray) -> np.ndarray:
        """Rows whose score lies above the threshold."""
        return self.path_scores(beyond(x, self.low, self.high)) > self.threshold

    def path_scores(self, x: np.ndarray) -> np.ndarray:
        """Anomaly of each row: near 1 for rows that few splits isolate, low for usual ones."""
        rows = np.arange(len(x))
        total = np.zeros(len(x))
        for feature, cut, child, length in zip(self.feature, self.cut, self.child, self.length):
            node = np.zeros(len(x), np.int32)
            while True:
                below = child[node]
                if (below == node).all():
                    break
                node = np.where(below == node, node, below + (x[rows, feature[node]] > cut[node]))
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / max(float(average_path(self.sample)), 1e-9))


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Rows that break a plain limit: too short, or mostly repeated phrases."""
    return (counts[:, 0] < MIN_WORDS) | (counts[:, 4] > MAX_REPEATED * counts[:, 0])


def calibrated(scores: np.ndarray, good: np.ndarray, lost: float) -> float:
    """The lowest threshold that drops at most the share ``lost`` of the good rows.

    It lies halfway to the next bad row's score, so that good documents like
    those of the calibration stay clear of it.
    """
    edge = np.quantile(scores[good], 1 - lost, method="higher")
    above = scores[~good & (scores > edge)]
    return float((edge + above.min()) / 2) if len(above) else 1.0


def fit_rules(
    docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS, lost: float = 0.0002
) -> IsolationForest | None:
    """Fit the forest and its threshold on at most ``rows`` labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 bad).  Returns None, which
    means that only the plain limits apply, when the labelled documents that
    pass those limits are all good, all bad or absent.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counted = with_counts(labelled, ["quality"]).groupBy("doc_id").agg(
        F.min(F.struct("quality", *COUNTS)).alias("row")
    )
    found = counted.select("row.*").orderBy(*COUNTS, "quality").toPandas()
    counts = found[COUNTS].to_numpy(np.int64).reshape(-1, len(COUNTS))
    good = found["quality"].to_numpy() == 1
    passed = ~base_failed(counts)
    counts, good = counts[passed], good[passed]
    if not good.any() or good.all():
        return None
    return IsolationForest.fit(features(counts), good, lost)


def with_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """doc_id, the columns ``keep`` and the counts of each text."""
    fields = [f.simpleString().replace(":", " ", 1) for f in docs.select("doc_id", *keep).schema]
    return _judged(docs.select("doc_id", *keep, text_or_empty(docs).alias("text")),
                   ", ".join([*fields, COUNTS_SCHEMA]), None, False)


def judge(docs: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """doc_id, counts, base_failed and kept for every document.

    A null text has no words.  Repeated rows are judged alike.
    """
    fields = docs.select("doc_id").schema[0].simpleString().replace(":", " ", 1)
    return _judged(docs.select("doc_id", text_or_empty(docs).alias("text")),
                   f"{fields}, {COUNTS_SCHEMA}, base_failed boolean, kept boolean", forest, True)


def _judged(docs: DataFrame, schema: str, forest: IsolationForest | None, verdict: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        hashes = WordHashes(fold=False)
        for batch in batches:
            if not batch.num_rows:
                continue
            counts = np.array([text_counts(t.as_py(), hashes) for t in batch.column("text")], np.int64)
            kept = {n: batch.column(n) for n in batch.schema.names if n != "text"}
            out = kept | {c: pa.array(counts[:, i]) for i, c in enumerate(COUNTS)}
            if verdict:
                failed = base_failed(counts)
                odd = forest.odd(features(counts)) if forest else np.zeros(len(counts), bool)
                out |= {"base_failed": pa.array(failed), "kept": pa.array(~failed & ~odd)}
            yield pa.RecordBatch.from_pydict(out)

    return docs.mapInArrow(run, schema)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns, unchanged.

    A null text has no words and goes.  Repeated rows are judged alike.
    Without labels of both kinds only the plain limits apply.
    """
    small_batches(docs.sparkSession)
    forest = fit_rules(docs, labels)

    @F.arrow_udf("boolean")
    def kept(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        hashes = WordHashes(fold=False)
        for texts in batches:
            counts = np.array([text_counts(t.as_py(), hashes) for t in texts], np.int64).reshape(-1, len(COUNTS))
            odd = forest.odd(features(counts)) if forest else np.zeros(len(counts), bool)
            yield pa.array(~base_failed(counts) & ~odd)

    return docs.where(kept(text_or_empty(docs)))
