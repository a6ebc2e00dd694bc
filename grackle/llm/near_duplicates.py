"""Join documents whose five-word shingles have a Jaccard similarity of 0.8 or more.

Each distinct text gets a MinHash signature, cut into one key for each of
several prefix trees (an LSH forest).  Texts that share a long enough prefix
in some tree may be similar.  Texts linked in this way, directly or through
others, are brought together in blocks and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grackle.llm.components import connected_components, stored
from grackle.llm.text import WordHashes, release_memory, shingles, text_or_empty
from grackle.session import small_batches

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: Prefix trees, and signature values that each tree's key holds (16 bits each).
TREES = 32
DEPTH = 8

#: Share of the pairs at the least similarity that some tree must match.
RECALL = 0.999

#: Texts of one block; two blocks are compared at a time.
BLOCK = 128

_MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 32, TREES * DEPTH, np.uint32) | np.uint32(1)


def matched_depth(similarity: float = SIMILARITY, recall: float = RECALL, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix with which the forest still finds the share ``recall`` of pairs this similar.

    Starting from whole keys, the prefix is shortened value by value: two
    texts agree in a value with a probability equal to their similarity.
    """
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def shingle_set(text: str, hashes: WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingles; case and punctuation around words do not count."""
    return np.unique(shingles(hashes.of(text.split()), size))


def tree_keys(found: np.ndarray) -> np.ndarray:
    """Signature of a shingle set as two signed 64-bit numbers for each tree."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_MULTIPLIERS), np.uint32(0xFFFFFFFF))
    for start in range(0, len(short), 512):
        np.minimum(least, (short[start : start + 512, None] * _MULTIPLIERS).min(axis=0), out=least)
    return (least & np.uint32(0xFFFF)).astype(">u2").view(">i8").astype(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, text_key (a hash of the text) and tree keys; a text without a word has none."""
    rows = docs.select("doc_id", text_or_empty(docs).alias("text")).select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        hashes = WordHashes()
        for batch in batches:
            keys = [tree_keys(s) if len(s := shingle_set(t.as_py(), hashes)) else None for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "tree_keys"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, text_key long, tree_keys array<long>")


def possible_links(texts: DataFrame, depth: int) -> DataFrame:
    """Links (a, b) between texts that share a prefix of ``depth`` values in some tree.

    Sorted keys are a tree's leaves in order, so the texts below one node
    are neighbours; each is linked with the first of them.
    """
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    keys = texts.select("text_key", "tree_keys", tree.alias("tree")).select(
        "tree", F.get("tree_keys", F.col("tree") * 2).alias("high"), F.get("tree_keys", F.col("tree") * 2 + 1).alias("low"),
        "text_key",
    )
    keys = keys.select(
        "tree", F.shiftright("high", 16 * max(0, 4 - depth)).alias("high"),
        F.shiftright("low", 16 * min(4, 8 - depth)).alias("low") if depth > 4 else F.lit(0).cast("long").alias("low"),
        "text_key",
    )
    leaves = keys.repartition("tree", "high").sortWithinPartitions("tree", "high", "low", "text_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, first = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            tree, high, low, text = (c.to_numpy() for c in batch.columns)
            new = np.r_[True, (tree[1:] != tree[:-1]) | (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
            firsts = text[np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))]
            if node == (tree[0], high[0], low[0]):
                firsts[: np.flatnonzero(np.r_[new[1:], True])[0] + 1] = first
            node, first = (tree[-1], high[-1], low[-1]), firsts[-1]
            linked = firsts != text
            yield pa.RecordBatch.from_arrays([pa.array(text[linked]), pa.array(firsts[linked])], ["a", "b"])

    return leaves.mapInArrow(run, "a long, b long")


def similar(sets: list[np.ndarray], least: float) -> np.ndarray:
    """Matrix of the pairs of shingle sets whose Jaccard similarity is ``least`` or more."""
    sizes = np.array([len(s) for s in sets], float)
    _, which, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    repeated = count > 1
    column = (np.cumsum(repeated) - 1)[which]
    keep = repeated[which]
    owner, column = owner[keep], column[keep]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for start in range(0, int(repeated.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    found = shared >= least * (sizes[:, None] + sizes - shared) - 1e-9
    np.fill_diagonal(found, False)
    return found


def least_linked(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The least key of each row's connected component in the matrix of links."""
    label = keys.copy()
    while True:
        near = np.where(found, label, np.iinfo(np.int64).max).min(axis=1)
        new = np.minimum(label, near)
        if (new == label).all():
            return label
        label = new


def exact_links(docs: DataFrame, texts: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """text_key, other and links for each text in ``groups`` and each pair of blocks it is part of.

    ``links`` counts the documents, copies included, that are similar to the
    text; ``other`` is a text reached from it over such links.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    wanted = groups.join(sizes, "component").withColumnRenamed("node", "text_key").join(texts, "text_key").select(
        F.col("rep").alias("doc_id"), "text_key", "copies", "component", blocks.alias("blocks")
    )
    rows = docs.select("doc_id", text_or_empty(docs).alias("text")).select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    chosen = rows.join(
        wanted.withColumnRenamed("doc_id", "rep").withColumnRenamed("text_key", "wanted_key"),
        F.col("doc_id").eqNullSafe(F.col("rep")) & (F.col("text_key") == F.col("wanted_key")),
    ).select("text_key", "copies", "component", "blocks", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(t.as_py(), hashes).view(np.int64) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sets, pa.list_(pa.int64()))], names)

    names = ["text_key", "copies", "component", "blocks", "shingles"]
    cuts = chosen.mapInArrow(cut, "text_key long, copies long, component long, blocks int, shingles array<long>")
    own = F.pmod("text_key", "blocks").cast("int")
    pairs = cuts.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "text_key", "copies", "shingles"
    )
    pairs = pairs.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j", "text_key")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, {}

        def links() -> pa.RecordBatch:
            keys = np.array(list(held), np.int64)
            own, copies, sets = zip(*held.values())
            own, copies = np.array(own), np.array(copies)
            found = similar(list(sets), least)
            if at[1] != at[2]:
                found &= own[:, None] != own
            return pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(least_linked(found, keys)), pa.array((found * copies).sum(axis=1))],
                ["text_key", "other", "links"],
            )

        for batch in batches:
            component, i, j, own, keys, copies = (c.to_pylist() for c in batch.columns[:6])
            sets = batch.column("shingles")
            for n, place in enumerate(zip(component, i, j)):
                if place != at:
                    if len(held) > 1:
                        yield links()
                    at, held = place, {}
                held[keys[n]] = own[n], copies[n], sets[n].values.to_numpy()
        if len(held) > 1:
            yield links()

    return pairs.mapInArrow(compare, "text_key long, other long, links long")


def near_duplicates(docs: DataFrame, least: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """doc_id, text_key, class_id and n_links for every row of ``docs``.

    Documents linked directly or through others form a class, named by its
    least doc_id.  n_links counts the other documents that are similar to
    this one, copies included.  Texts of fewer than five words are one
    shingle.  A null text, or one without a word, is like no other and has no
    links.
    """
    small_batches(docs.sparkSession)
    sketches = stored(sketch(docs), "sketches")
    texts = stored(
        sketches.where("tree_keys is not null").groupBy("text_key").agg(
            F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("tree_keys").alias("tree_keys")
        ), "texts",
    )
    groups = connected_components(possible_links(texts, matched_depth(least, recall)))
    found = stored(exact_links(docs, texts.drop("tree_keys"), groups, least), "similar-texts")
    classes = connected_components(found.select(F.col("text_key").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("text_key").agg(F.sum("links").alias("links"))
    named = texts.select("text_key", "rep", "copies").join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
    named = named.withColumn("component", F.coalesce("component", "text_key")).join(links, "text_key", "left")
    names = named.groupBy("component").agg(F.min("rep").alias("class_id"))
    named = named.join(names, "component").select(
        "text_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return sketches.select("doc_id", "text_key").join(named, "text_key", "left").select(
        "doc_id", "text_key", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, the one with the least doc_id; columns are unchanged."""
    stay = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("doc_id", "text_key").count()
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.xxhash64(text_or_empty(docs)).alias("row_key"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("row_key") == F.col("text_key"))
    kept = rows.join(stay, same).select("row", F.col("row.doc_id").alias("row_id"), "row_key")
    return kept.dropDuplicates(["row_id", "row_key"]).select("row.*")
