"""Compressed token-id shards that can be read from any position.

Documents are stored in ascending doc_id order, in blocks of about a million
ids.  Within a block, frequent pairs of ids are replaced by new symbols, then
frequent pairs of those, and so on (Re-Pair grammar compression).  A block
keeps its rules and the number of ids that each stands for, so any stretch of
ids is found by adding lengths and expanded without the rest.

The shards are Parquet files; each row is a block with these columns:
shard and block (their order is the documents' order), n_tokens, doc_ids,
doc_tokens and doc_symbols (ids and symbols of each document), terminals
(symbols below this are ids), rules (pairs of symbols), lengths (ids that each
rule stands for, in 4 bytes each), symbols, and symbol_bytes (bytes for each number in rules and symbols, little-endian).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grackle.llm.text import text_or_empty
from grackle.llm.tokens import Encoder

BLOCK_IDS = 1 << 20

#: Passes over a block, and the fewest repeats that the last of them replaces.
PASSES = 6
LEAST_REPEATS = 32

BLOCK = (
    "shard int, block int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, doc_symbols array<long>, "
    "terminals int, rules binary, lengths binary, symbols binary, symbol_bytes int"
)


def compress(
    ids: np.ndarray, sizes: list[int], terminals: int, passes: int = PASSES, least: int = LEAST_REPEATS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, their number in each document, and rules of ``ids``, all below ``terminals``.

    ``sizes`` has the ids of each document, of which none is empty.

    Every pass replaces the pairs that occur often enough, and the limit
    halves from pass to pass, so the most frequent pairs go first.  A pair
    never reaches over the end of a document.
    """
    symbols, rules = ids.astype(np.int64), [np.zeros((0, 2), np.int64)]
    last = np.zeros(len(ids), bool)
    last[np.cumsum(sizes) - 1] = True
    count = terminals
    for left in reversed(range(passes)):
        pairs = symbols[:-1] << 32 | symbols[1:]
        places = np.flatnonzero(~last[:-1])
        # pairs that share a slot with too few others cannot be frequent
        slots = (pairs[places] * 0x9E3779B1 >> 20) & 0xFFFFF
        places = places[np.bincount(slots, minlength=1 << 20)[slots] >= least << left]
        found, which, repeats = np.unique(pairs[places], return_inverse=True, return_counts=True)
        often = repeats >= least << left
        new = np.cumsum(often) - 1
        places, which = places[often[which]], new[which[often[which]]]
        if not len(places):
            continue
        # of overlapping pairs, every other one is replaced
        begins = np.r_[True, np.diff(places) > 1]
        first = np.maximum.accumulate(np.where(begins, np.arange(len(places)), 0))
        chosen = (np.arange(len(places)) - first) % 2 == 0
        places, which = places[chosen], which[chosen]
        symbols[places] = count + which
        last[places] = last[places + 1]
        keep = np.ones(len(symbols), bool)
        keep[places + 1] = False
        symbols, last = symbols[keep], last[keep]
        found = found[often]
        rules.append(np.column_stack([found >> 32, found & 0xFFFFFFFF]))
        count += len(found)
    return symbols, np.diff(np.flatnonzero(last) + 1, prepend=0), np.concatenate(rules)


def expansion_lengths(rules: np.ndarray, terminals: int) -> np.ndarray:
    """Number of ids that each rule stands for; a rule only uses symbols before its own."""
    lengths = [1] * terminals
    for a, b in rules.tolist():
        lengths.append(lengths[a] + lengths[b])
    return np.array(lengths[terminals:], "<u4")


class Expansions(dict):
    """Ids of each symbol as little-endian unsigned 32-bit integers, worked out when first read."""

    def __init__(self, terminals: int, rules: np.ndarray):
        super().__init__()
        self.terminals, self.rules = terminals, rules

    def __missing__(self, symbol: int) -> bytes:
        if symbol < self.terminals:
            found = symbol.to_bytes(4, "little")
        else:
            a, b = self.rules[symbol - self.terminals].tolist()
            found = self[a] + self[b]
        self[symbol] = found
        return found


class Block:
    """One stored block, expanded on demand."""

    def __init__(self, row: dict):
        kind = f"<u{row['symbol_bytes']}"
        self.terminals = row["terminals"]
        self.symbols = np.frombuffer(row["symbols"], kind).astype(np.int64)
        self.rules = np.frombuffer(row["rules"], kind).astype(np.int64).reshape(-1, 2)
        self.lengths = np.frombuffer(row["lengths"], "<u4")
        self.expansions = Expansions(self.terminals, self.rules)

    def expand(self, first: int, last: int) -> bytes:
        """Ids of the symbols from ``first`` up to ``last``, as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.expansions.__getitem__, self.symbols[first:last].tolist()))

    def read(self, start: int, length: int) -> np.ndarray:
        """``length`` ids from position ``start``; only symbols that cover them are expanded."""
        sizes = np.ones(len(self.symbols), np.int64)
        ruled = self.symbols >= self.terminals
        sizes[ruled] = self.lengths[self.symbols[ruled] - self.terminals]
        ends = np.cumsum(sizes)
        first, last = np.searchsorted(ends, [start, start + length - 1], side="right")
        before = int(ends[first - 1]) if first else 0
        return np.frombuffer(self.expand(first, last + 1), "<u4")[start - before :][:length]


def write_shards(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode every document and write the shards to ``path``, which must be new.

    ``tokenizer`` is the tokenizer file's text.  A null text is empty.  Rows
    with equal doc_ids are ordered by text; a null doc_id comes first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = Encoder.shared(shared.value), TaskContext.get().partitionId()
        terminals = len(encoder.closes)
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        held = number = 0

        def stored() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            sizes = [len(t) // 4 for t in texts]
            symbols, parts, rules = compress(ids, sizes, terminals)
            size = 2 if terminals + len(rules) <= 1 << 16 else 4
            row = {
                "shard": shard, "block": number, "n_tokens": len(ids), "doc_ids": doc_ids,
                "doc_tokens": sizes, "doc_symbols": parts.tolist(),
                "terminals": terminals, "rules": rules.astype(f"<u{size}").tobytes(),
                "lengths": expansion_lengths(rules, terminals).tobytes(),
                "symbols": symbols.astype(f"<u{size}").tobytes(), "symbol_bytes": size,
            }
            return pa.RecordBatch.from_pylist([row], schema=layout)

        layout = pa.schema([
            ("shard", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()),
            *((n, pa.list_(pa.int64())) for n in ("doc_ids", "doc_tokens", "doc_symbols")),
            ("terminals", pa.int32()), *((n, pa.binary()) for n in ("rules", "lengths", "symbols")), ("symbol_bytes", pa.int32()),
        ])
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text").to_pylist())):
                    doc_ids.append(doc_id)
                    texts.append(ids)
                    held += len(ids) // 4
                    if held >= BLOCK_IDS:
                        yield stored()
                        doc_ids, texts, held, number = [], [], 0, number + 1
        if texts:
            yield stored()

    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty(docs).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, BLOCK).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every stored document, from its expanded ids.

    ``start`` counts the ids of all documents before it, over all shards.
    """
    blocks = spark.read.parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("shard", "block", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("block_start"))
    starts = starts.join(shards, "shard").select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                row = batch.slice(n, 1).to_pylist()[0]
                block = Block(row)
                at = np.cumsum([0, *row["doc_symbols"]]).tolist()
                texts = [block.expand(a, b) for a, b in zip(at, at[1:])]
                sizes = [len(t) // 4 for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + np.cumsum([0, *sizes])[:-1]),
                        pa.array(sizes, pa.int64()), pa.array(map(zlib.crc32, texts), pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return blocks.join(starts, ["shard", "block"]).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
