"""Group documents whose sets of word shingles are nearly equal.

Each set gets a sketch by rounds of hashed placement: in a round every
shingle falls into one of BINS bins, and a bin keeps the least shingle of the
first round that reaches it.  So each coordinate is filled, whatever the
set's size, and two sets agree in one with a probability equal to their
Jaccard similarity.  Sets that agree in a band of coordinates are then
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from grackle.llm.components import connected_components, stored
from grackle.llm.near_duplicates import least_linked, similar
from grackle.llm.text import MIX, mixed, shingles, text_or_empty

SHINGLE_WORDS = 5
PERCENT = 85

#: Coordinates of a sketch; the upper 7 bits of a hash choose one of them.
BINS = 128

#: Coordinates in a band: of pairs at 85 %, all but 1 in 20,000 agree in one of the 21 bands.
BAND = 6

#: Placements that leave no bin empty in nine of ten sets.
PLACEMENTS = 900

#: Sets, and their shingles, that are compared at a time (about).
BLOCK = 2048
BLOCK_SHINGLES = 1 << 20


class Words(dict):
    """64-bit hashes by word, remembered up to ``limit`` words at a time."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value

    def shingles(self, text: bytes) -> np.ndarray:
        """Sorted distinct shingles.  Only A-Z are lower-cased, and only ASCII white space parts words, as bytes do both."""
        words = text.lower().split()
        return np.unique(shingles(np.fromiter(map(self.__getitem__, words), np.uint64, len(words)), SHINGLE_WORDS))


def sketch(found: np.ndarray) -> np.ndarray:
    """BINS coordinates of a set of at least one shingle.

    A hash's upper bits are its bin and the next 8 its round, so in sorted
    order each bin begins with its coordinate.  After BINS rounds an empty
    bin takes the least hash of a round of its own.
    """
    values, filled, start = np.zeros(BINS, np.uint64), np.zeros(BINS, bool), 0
    size = PLACEMENTS // len(found) + 1
    while start < BINS and not filled.all():
        rounds = np.arange(start, min(start + size, BINS), dtype=np.uint64)
        hashes = mixed(found + (rounds[:, None] + np.uint64(1)) * MIX)
        keys = np.sort((hashes >> np.uint64(57) << np.uint64(57) | rounds[:, None] << np.uint64(49) | hashes & np.uint64((1 << 49) - 1)).ravel())
        bins = (keys >> np.uint64(57)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
        first = first[~filled[bins[first]]]
        values[bins[first]] = keys[first]
        filled[bins[first]] = True
        start += size
    own = np.arange(BINS + 1, 2 * BINS + 1, dtype=np.uint64) * MIX
    for n in np.flatnonzero(~filled):
        values[n] = mixed(found + own[n]).min()
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """One hash for each band of a sketch."""
    bands = values[: BINS // BAND * BAND].reshape(-1, BAND)
    total = np.zeros(len(bands), np.uint64)
    for column in bands.T:
        total = mixed(total * MIX + column)
    return total.view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles, set_key and bands of every row; a text without a word has no set_key."""
    rows = docs.select("doc_id", text_or_empty(docs).alias("text")).select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in batches:
            sets = [words.shingles(t.as_py()) for t in batch.column(2)]
            keys = [xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
            bands = [band_keys(sketch(s)) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "set_key", "bands"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, text_key long, n_shingles long, set_key long, bands array<long>")


def possible_groups(sets: DataFrame) -> DataFrame:
    """node (a set_key) and component: sets linked by bands that they have in common."""
    entries = sets.select("set_key", F.posexplode("bands").alias("band", "value"))
    shared = entries.groupBy("band", "value").agg(F.min("set_key").alias("first"), F.count("*").alias("sets")).where("sets > 1")
    links = entries.join(shared, ["band", "value"]).select(F.col("set_key").alias("a"), F.col("first").alias("b"))
    return connected_components(links)


def compared(tasks: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the parts of a group whose texts a task brings together (task, set_key, part, text)."""
    rows = tasks.select("task", "set_key", "part", "text").repartition("task").sortWithinPartitions("task", "set_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, at, held = Words(), None, {}

        def links() -> pa.RecordBatch:
            parts, sets = zip(*held.values())
            parts = np.array(parts, np.int64)
            found = similar(list(sets), percent / 100) | (parts[:, None] == parts)
            joined = np.unique(np.stack([parts, least_linked(found, parts)]), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(side[joined[0] != joined[1]]) for side in joined], ["a", "b"])

        for batch in batches:
            for task, key, part, text in zip(*batch.columns):
                if task != at:
                    if len(held) > 1:
                        yield links()
                    at, held = task, {}
                held[key.as_py()] = part.as_py(), words.shingles(text.as_py())
        if len(held) > 1:
            yield links()

    return rows.mapInArrow(run, "a long, b long")


def group_texts(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """component, blocks, first, set_key, n_shingles and text of every set that shares a band with another one."""
    groups = possible_groups(sets).withColumnRenamed("node", "set_key").join(sets.drop("bands"), "set_key")
    totals = groups.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("words"), F.min("set_key").alias("first"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("words") / BLOCK_SHINGLES)).cast("int")
    groups = groups.join(totals.withColumn("blocks", blocks), "component").withColumn("rep_key", F.col("rep.text_key"))
    rows = docs.select("doc_id", text_or_empty(docs).alias("text"))
    rows = rows.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    same = (F.col("text_key") == F.col("rep_key")) & F.col("doc_id").eqNullSafe(F.col("rep.doc_id"))
    # The texts are shuffled at every size, as broadcasting the groups would only suit small inputs.
    found = rows.join(groups.hint("merge"), same)
    return stored(found.select("component", "blocks", "first", "set_key", "n_shingles", "text"), "possible-groups")


def exact_groups(docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """node and component: sets linked, directly or through others, by a similarity of ``percent`` or more.

    The sets of a possible group are compared in one block, as long as they
    fit.  A larger group is dealt to blocks, each with the group's first set.
    Most sets are then connected; only the others are compared across blocks.
    """
    groups = group_texts(docs, sets)
    own = F.pmod(F.xxhash64("set_key"), "blocks").cast("int")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    near = F.explode(F.when(F.col("set_key") == F.col("first"), everywhere).otherwise(F.array(own)))
    tasks = groups.withColumn("block", near).withColumn("task", F.struct("component", "block")).withColumn("part", F.col("set_key"))
    links = stored(compared(tasks, percent), "links-in-blocks")
    known = connected_components(links)
    large = groups.where("blocks > 1")
    if large.isEmpty():
        return known

    large = large.join(known.select(F.col("component").alias("part"), F.col("node").alias("set_key")), "set_key", "left")
    large = large.withColumn("part", F.coalesce("part", "set_key"))
    parts = large.groupBy("component", "part").agg(F.count("*").alias("members"))
    main = parts.groupBy("component").agg(F.max_by("part", F.struct("members", "part")).alias("main"))
    large = large.join(main, "component").withColumn("stray", F.col("part") != F.col("main"))
    room = F.greatest(F.count_if("stray") / BLOCK, F.sum(F.when(F.col("stray"), F.col("n_shingles"))) / BLOCK_SHINGLES)
    strays = large.groupBy("component").agg(F.ceil(room).cast("int").alias("stray_blocks")).where("stray_blocks > 0")
    large = large.join(strays, "component")
    # Each block of strays meets every block of the main part and every block of strays.
    block = F.pmod(F.xxhash64("set_key"), "stray_blocks").cast("int")
    others = F.sequence(F.lit(0), F.col("stray_blocks") - 1)
    with_main = F.transform(everywhere, lambda n: F.struct(block.alias("i"), F.lit(True).alias("main"), n.alias("j")))
    with_strays = F.transform(others, lambda n: F.struct(F.least(block, n).alias("i"), F.lit(False).alias("main"), F.greatest(block, n).alias("j")))
    of_main = F.transform(others, lambda n: F.struct(n.alias("i"), F.lit(True).alias("main"), own.alias("j")))
    place = F.explode(F.when(F.col("stray"), F.concat(with_main, with_strays)).otherwise(of_main))
    tasks = large.withColumn("place", place).withColumn("task", F.struct("component", "place"))
    return connected_components(links.union(compared(tasks, percent)))


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Documents are linked if their sets of five-word shingles have a Jaccard
    similarity of ``percent`` or more.  component_id is the least doc_id
    reached over links, the row's own included, and the row that bears it is
    kept.  A text of fewer than five words is one shingle.  Null texts and
    those without a word have no shingles and no links.  Repeated rows are
    linked like copies; a null doc_id names a component only if all its rows
    have none.
    """
    rows = stored(sketches(docs), "set-sketches")
    sets = stored(rows.where("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("rep"), F.min("doc_id").alias("least"),
        F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
    ), "sets")
    groups = exact_groups(docs, sets, percent).withColumnRenamed("node", "set_key")
    named = sets.select("set_key", "least").join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(names, "component").select("set_key", "component_id")
    found = rows.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
