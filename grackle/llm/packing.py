"""Pack token ids into training sequences by minimum bin slack.

Each task packs its own documents.  Full windows are cut off long documents;
what remains waits in a pool.  A window starts with the longest waiting piece,
and a subset-sum search over the other lengths fills it as far as it can.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grackle.llm.text import release_memory, text_or_empty
from grackle.llm.tokens import Encoder

CAPACITY = 2048

#: Ids that may wait in a task's pool before windows are filled from it.
WAITING_IDS = 1 << 20

PIECE = "doc_id {key}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, offset bigint"

#: A stretch of one document: doc_id, first id, ids as bytes, ids in the document.
Piece = tuple[object, int, bytes, int]


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is nearest ``room`` from below.

    ``counts`` has the pieces at hand by length.  Bit s of ``reach`` says that
    some choice among the lengths seen so far sums to s.
    """
    reach, mask, steps = 1, (1 << room + 1) - 1, []
    for length in sorted(counts, reverse=True):
        left, group = min(counts[length], room // length), 1
        while left and not reach >> room:
            take = min(group, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & mask
            left -= take
            group *= 2
    total, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


class Packer:
    """Turns one task's documents into sequences of at most ``capacity`` ids."""

    def __init__(self, capacity: int = CAPACITY, waiting: int = WAITING_IDS):
        self.capacity, self.most = capacity, waiting
        self.pool: dict[int, list[Piece]] = {}
        self.waiting = 0

    def _put(self, piece: Piece) -> None:
        length = len(piece[2]) // 4
        if length:
            self.pool.setdefault(length, []).append(piece)
            self.waiting += length

    def _take(self, length: int) -> Piece:
        found = self.pool[length]
        piece = found.pop()
        if not found:
            del self.pool[length]
        self.waiting -= length
        return piece

    def _cut(self, piece: Piece, length: int) -> Piece:
        """The piece's first ``length`` ids; the rest goes back to the pool."""
        doc_id, start, ids, total = piece
        self._put((doc_id, start + length, ids[4 * length :], total))
        return doc_id, start, ids[: 4 * length], total

    def _fill(self, size: int) -> list[Piece]:
        """``size`` waiting ids: the closest fill, and a piece cut to close what gap is left."""
        longest = max(self.pool)
        if longest >= size:
            return [self._cut(self._take(longest), size)]
        window = [self._take(longest)]
        room = size - longest
        for length, take in closest_fill({n: len(p) for n, p in self.pool.items()}, room).items():
            window += [self._take(length) for _ in range(take)]
            room -= length * take
        while room:
            longest = max(self.pool)
            window.append(self._cut(self._take(longest), min(room, longest)))
            room -= len(window[-1][2]) // 4
        return window

    def add(self, doc_id: object, ids: bytes) -> Iterator[list[Piece]]:
        """Take in a document; gives the sequences that are full by then."""
        total, whole = len(ids) // 4, len(ids) // 4 // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            yield [(doc_id, start, ids[4 * start : 4 * (start + self.capacity)], total)]
        self._put((doc_id, whole, ids[4 * whole :], total))
        if self.waiting > self.most:
            while self.waiting > max(self.most // 2, self.capacity):
                yield self._fill(self.capacity)

    def finish(self) -> Iterator[list[Piece]]:
        """The remaining sequences; the last ids form sequences of a power of two, which need no padding."""
        while self.waiting >= self.capacity:
            yield self._fill(self.capacity)
        while self.waiting:
            yield self._fill(1 << self.waiting.bit_length() - 1)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row for each training sequence: sequence_id, its token ids and its pieces.

    ``tokenizer`` is the tokenizer file's text.  A piece names its document,
    its first id there, its length, the ids' checksum, the document's ids in
    all, and its offset in the sequence.  A null or empty text is its closing
    id alone.  Repeated rows are packed again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    key = docs.schema["doc_id"].dataType.simpleString()
    piece = PIECE.format(key=key).replace(" ", ":").replace(",:", ",")
    schema = f"sequence_id long, ids array<int>, pieces array<struct<{piece}>>"

    def table(first: int, windows: list[list[Piece]], kind: pa.DataType) -> pa.RecordBatch:
        pieces = [
            [
                {"doc_id": p[0], "start": p[1], "length": len(p[2]) // 4, "ids_crc32": zlib.crc32(p[2]),
                 "doc_tokens": p[3], "offset": at}
                for p, at in zip(window, np.cumsum([0] + [len(p[2]) // 4 for p in window]).tolist())
            ]
            for window in windows
        ]
        ids = np.frombuffer(b"".join(p[2] for window in windows for p in window), "<i4")
        ends = np.cumsum([0] + [sum(p["length"] for p in window) for window in pieces])
        return pa.RecordBatch.from_arrays(
            [
                pa.array(range(first, first + len(windows)), pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                pa.array(pieces, kind),
            ],
            ["sequence_id", "ids", "pieces"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encoder = Packer(capacity), Encoder.shared(shared.value)
        number = TaskContext.get().partitionId() << 36
        kind = None

        def windows() -> Iterator[list[Piece]]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("doc_id").type
                for at in range(0, batch.num_rows, 1000):
                    part = batch.slice(at, 1000)
                    texts = encoder.encode(part.column("text").to_pylist())
                    for doc_id, ids in zip(part.column("doc_id").to_pylist(), texts):
                        yield from packer.add(doc_id, ids)
            yield from packer.finish()

        ready: list[list[Piece]] = []

        def flush() -> pa.RecordBatch:
            fields = [("doc_id", kind)] + [(n, pa.int64()) for n in ("start", "length", "ids_crc32", "doc_tokens", "offset")]
            return table(number, ready, pa.list_(pa.struct(fields)))

        for window in windows():
            ready.append(window)
            if len(ready) == 200:
                yield flush()
                number += len(ready)
                ready = []
        if ready:
            yield flush()
        # The worker process lives on, beside whatever runs next.
        encoder.forget()
        release_memory()

    return docs.select("doc_id", text_or_empty(docs).alias("text")).mapInArrow(run, schema)


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """One row for each piece of the packed sequences, without the ids."""
    return sequences.select("sequence_id", F.explode("pieces").alias("piece")).select(
        "piece.doc_id", "piece.start", "piece.length", "piece.ids_crc32", "piece.doc_tokens", "sequence_id", "piece.offset"
    )
