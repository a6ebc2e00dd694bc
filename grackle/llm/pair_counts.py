"""Counts of token id pairs, kept in dense vectors that a minimal perfect hash indexes.

A pair is one unsigned number below 2**32.  The pairs are dealt to SHARDS by
their hash, so a shard's table has a size bound whatever the corpus: the
number of possible pairs over the number of shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grackle.llm.components import stored
from grackle.llm.text import MIX, mixed

SHARDS = 64

#: Partial vectors of a shard that one task of the last summing step receives.
BRANCHES = 16


def shard_of(pairs: np.ndarray) -> np.ndarray:
    """The shard of each pair."""
    return (mixed(pairs.astype(np.uint64) + MIX) % np.uint64(SHARDS)).astype(np.uint8)


class PerfectHash:
    """Maps each of n known numbers to its own slot below n.

    Every level is a row of bits.  A number whose bit no other number hits
    has its place there; the others go on to the next, smaller level.  Its
    slot is the count of the set bits before its own.
    """

    def __init__(self, levels: list[bytes]):
        self.levels, offset = [], 0
        for level in levels:
            bits = np.frombuffer(level, "<u8")
            ends = offset + np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            self.levels.append((bits, np.concatenate([[offset], ends[:-1]])))
            offset = int(ends[-1])
        self.size = offset

    @staticmethod
    def _places(numbers: np.ndarray, level: int, bits: int) -> np.ndarray:
        return mixed(numbers.astype(np.uint64) * MIX + np.uint64(level)) % np.uint64(bits)

    @classmethod
    def build(cls, numbers: np.ndarray) -> list[bytes]:
        """The levels for these numbers; repeated ones count once."""
        left, levels = np.unique(numbers), []
        while len(left):
            bits = 64 * (len(left) // 32 + 1)
            places = cls._places(left, len(levels), bits)
            alone = np.bincount(places.astype(np.int64), minlength=bits) == 1
            levels.append(np.packbits(alone, bitorder="little").tobytes())
            left = left[~alone[places]]
        return levels

    def slots(self, numbers: np.ndarray) -> np.ndarray:
        """The slot of each number.  An unknown number gets -1 or the slot of another one."""
        found, left = np.full(len(numbers), -1), np.arange(len(numbers))
        for level, (bits, before) in enumerate(self.levels):
            places = self._places(numbers[left], level, 64 * len(bits))
            word, bit = places >> np.uint64(6), places & np.uint64(63)
            value = bits[word]
            hit = (value >> bit) & np.uint64(1) == 1
            below = value[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            found[left[hit]] = before[word[hit]] + np.bitwise_count(below)
            left = left[~hit]
        return found


class PairTable(NamedTuple):
    """One shard's pairs and counts, both by slot."""

    slots: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray

    def count(self, pairs: np.ndarray) -> np.ndarray:
        """The count of each pair; 0 for one that is not in the table."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64)
        slots = self.slots.slots(pairs)
        return np.where((slots >= 0) & (self.pairs[slots] == pairs), self.counts[slots], 0)


def dealt(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row (shard, pairs, counts) for each shard that has some of the pairs."""
    shards = shard_of(pairs)
    order = np.argsort(shards, kind="stable")
    ends = np.cumsum(np.bincount(shards, minlength=SHARDS))
    rows = [(n, order[a:b]) for n, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]
    kinds = pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())
    columns = [n for n, _ in rows], [pairs[at].astype(np.int64) for _, at in rows], [counts[at] for _, at in rows]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["shard", "pairs", "counts"])


def count_tables(partial: DataFrame) -> DataFrame:
    """shard, levels, pairs and counts (by slot), summed over the rows (shard, pairs, counts) of ``partial``.

    Each task adds its rows to one dense vector for a shard; these vectors
    are then summed in turn, so no task holds more than BRANCHES of them.
    """
    partial = stored(partial.withColumn("branch", F.spark_partition_id() % BRANCHES), "pair-counts")

    def index(pairs: pa.Table) -> pa.Table:
        numbers = pairs.column("pair").to_numpy()
        levels = PerfectHash.build(numbers)
        by_slot = np.empty_like(numbers)
        by_slot[PerfectHash(levels).slots(numbers)] = numbers
        row = [pairs.column("shard")[:1], pa.array([levels], pa.list_(pa.binary())), pa.array([by_slot.astype("<u4").tobytes()])]
        return pa.table(row, ["shard", "levels", "pairs"])

    distinct = partial.select("shard", F.explode("pairs").alias("pair")).distinct()
    indexes = stored(distinct.groupBy("shard").applyInArrow(index, "shard int, levels array<binary>, pairs binary"), "pair-index")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, slots, total = None, None, None
        for batch in batches:
            for shard, branch, pairs, counts, levels in zip(*batch.columns):
                if (shard, branch) != at:
                    if at:
                        yield vector(at[0], total)
                    at, slots = (shard, branch), PerfectHash(levels.as_py())
                    total = np.zeros(slots.size, np.int64)
                total[slots.slots(pairs.values.to_numpy())] += counts.values.to_numpy()
        if at:
            yield vector(at[0], total)

    def vector(shard: pa.Scalar, total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([shard.as_py()], pa.int32()), pa.array([total.tobytes()])], ["shard", "counts"])

    def summed(vectors: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_py(), np.int64) for v in vectors.column("counts"))
        return pa.table([vectors.column("shard")[:1], pa.array([total.tobytes()])], ["shard", "counts"])

    rows = partial.join(indexes.select("shard", "levels"), "shard").select("shard", "branch", "pairs", "counts", "levels")
    rows = rows.repartition("shard", "branch").sortWithinPartitions("shard", "branch")
    vectors = rows.mapInArrow(add, "shard int, counts binary").groupBy("shard").applyInArrow(summed, "shard int, counts binary")
    return stored(indexes.join(vectors, "shard").withColumn("size", F.length("pairs") / 4), "pair-tables")


def read_tables(tables: DataFrame) -> dict[int, PairTable]:
    """The tables of a few shards, by shard."""
    return {
        r["shard"]: PairTable(PerfectHash([bytes(b) for b in r["levels"]]), np.frombuffer(r["pairs"], "<u4"), np.frombuffer(r["counts"], np.int64))
        for r in tables.collect()
    }
