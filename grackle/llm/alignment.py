"""Align the tokens of two tokenizers by the bytes they cover, and rate each link by how common it is.

Texts are encoded once, word by word, and their ids stored.  A first pass
aligns them and counts in how many documents each pair of ids is linked.  A
second pass aligns them again and looks the counts up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from grackle.llm import pair_counts
from grackle.llm.components import stored
from grackle.llm.text import text_or_empty

#: Neither tokenizer joins characters across these places.
UNIT_STARTS = re.compile(r"(?<=\S)(?=[ \n])")

#: Documents aligned at a time, and words that are encoded as one text.
ROWS = 256
WORDS = 2000

#: Distinct pairs that a task holds before it hands them on, and pairs of the tables that one lookup pass holds.
HELD_PAIRS = 1 << 21
PASS_PAIRS = 1 << 23


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: a visible character itself, others from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(others)}


_encoders: dict[tuple[str, bytes], Encoders] = {}


class Encoders:
    """Ids of a byte-level tokenizer and of a SentencePiece model for the same bytes, remembered by word."""

    def __init__(self, first: str, second: bytes, most: int = 250_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.first = Tokenizer.from_str(first)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=second)
        letters = byte_letters()
        tokens = {i: bytes(letters[c] for c in token) for token, i in self.first.get_vocab().items()}
        self.first_bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        if max(len(self.first_bytes), len(self.second_bytes)) > 1 << 16:
            raise ValueError("ids must be below 65536")
        self.sizes = [np.array([len(b) for b in table]) for table in (self.first_bytes, self.second_bytes)]
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        self.most = most

    @staticmethod
    def shared(first: str, second: bytes) -> Encoders:
        """The worker process's encoders for these tokenizers, with what they remember."""
        if (first, second) not in _encoders:
            _encoders.clear()
            _encoders[first, second] = Encoders(first, second)
        return _encoders[first, second]

    def _ids(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both tokenizers' ids, or None if the bytes of either differ from the text's."""
        first = self.first.encode(text, add_special_tokens=False).ids
        # The model puts a blank before every text.
        second = self.second.encode(text[1:]) if text[0] == " " and len(text) > 1 else self.second.encode(text)[1:]
        if text == " ":
            second = self.second.encode("a ")[-1:]
        whole = text.encode()
        same = b"".join([self.first_bytes[i] for i in first]) == whole == b"".join([self.second_bytes[i] for i in second])
        return (np.array(first, "<u2"), np.array(second, "<u2")) if same else None

    def _learn(self, words: list[str]) -> None:
        """Encode words as one text and cut its ids at the words' ends, or each alone where that fails."""
        joined = self._ids("".join(words)) if words else None
        if joined:
            ends = np.cumsum([len(w.encode()) for w in words])
            cuts = [np.searchsorted(np.cumsum(size[ids]), ends) + 1 for ids, size in zip(joined, self.sizes)]
            parts = [[p.tobytes() for p in np.split(ids, cut[:-1])] for ids, cut in zip(joined, cuts)]
            self.known.update(zip(words, zip(*parts)))
        else:
            for word in words:
                ids = self._ids(word)
                self.known[word] = (ids[0].tobytes(), ids[1].tobytes()) if ids else None

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Both tokenizers' ids (16 bits each) for a blank and the text; none for an empty text or where the bytes differ."""
        units = [UNIT_STARTS.split(" " + text) if text else [] for text in texts]
        if len(self.known) > self.most:
            self.known.clear()
        new = list({unit for found in units for unit in found} - self.known.keys())
        closed = [unit for unit in new if not unit[-1].isspace()]
        for start in range(0, len(closed), WORDS):
            self._learn(closed[start : start + WORDS])
        for unit in new:
            if unit[-1].isspace():
                ids = self._ids(unit)
                self.known[unit] = (ids[0].tobytes(), ids[1].tobytes()) if ids else None
        encoded = []
        for found in units:
            parts = [self.known[unit] for unit in found]
            if not parts or None in parts:
                encoded.append((b"", b""))
            else:
                first, second = zip(*parts)
                encoded.append((b"".join(first), b"".join(second)))
        return encoded


class Alignment(NamedTuple):
    """The tokens of several documents, one after the other, and their links."""

    first: np.ndarray
    second: np.ndarray
    counts: tuple[np.ndarray, np.ndarray]  # tokens of each document
    closes: tuple[np.ndarray, np.ndarray]  # whether a token ends a group
    pairs: np.ndarray  # first id * 65536 + second id of each link
    owners: np.ndarray  # document of each link


def align(first: list[bytes], second: list[bytes], sizes: list[np.ndarray]) -> Alignment:
    """Link the tokens whose bytes overlap.

    Between two places where any token ends lies part of one token of each
    kind.  Two tokens that overlap share exactly one such stretch, so the
    stretches are the links.
    """
    ids = [np.frombuffer(b"".join(part), "<u2") for part in (first, second)]
    counts = tuple(np.array([len(p) // 2 for p in part], np.int64) for part in (first, second))
    ends = [np.cumsum(size[i]) - 1 for i, size in zip(ids, sizes)]
    marks = np.zeros(ends[0][-1] + 1 if len(ids[0]) else 0, np.uint8)  # 1 and 2 where a token of the first and second kind ends
    marks[ends[0]] = 1
    marks[ends[1]] |= 2
    closes = tuple(marks[e] == 3 for e in ends)
    cuts = marks[marks > 0]
    ended = [cuts & 1 > 0, cuts & 2 > 0]
    at = [np.cumsum(e) - e for e in ended]
    pairs = ids[0][at[0]].astype(np.int64) << 16 | ids[1][at[1]]
    return Alignment(*ids, counts, closes, pairs, np.repeat(np.arange(len(first)), counts[0])[at[0]])


def group_texts(found: Alignment, names: list[np.ndarray]) -> list[bytes]:
    """Each document's groups as text: ids of one kind, a bar, ids of the other; groups are parted by semicolons.

    ``names`` holds each id's text with the mark inside a group, then with the one at its end.
    """
    closed = [np.concatenate([[0], np.flatnonzero(c) + 1]) for c in found.closes]
    group = [np.cumsum(c) - c for c in found.closes]
    texts = np.empty(len(found.first) + len(found.second), "S6")
    texts[np.arange(len(found.first)) + closed[1][group[0]]] = names[0][found.first * np.int64(2) + found.closes[0]]
    texts[np.arange(len(found.second)) + closed[0][group[1] + 1]] = names[1][found.second * np.int64(2) + found.closes[1]]
    ends = np.cumsum(found.counts[0] + found.counts[1])
    return [texts[a:b].tobytes().translate(None, b"\0")[:-1] for a, b in zip([0, *ends], ends)]


def encode_documents(docs: DataFrame, first: str, second: bytes) -> DataFrame:
    """doc_id, first and second (16-bit ids) of every row."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = Encoders.shared(first, second)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ids = zip(*encoders.encode(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(i, pa.binary()) for i in ids)], ["doc_id", "first", "second"])

    return docs.select("doc_id", text_or_empty(docs)).mapInArrow(run, f"doc_id {kind}, first binary, second binary")


def linked_pairs(encoded: DataFrame, sizes: list[np.ndarray]) -> DataFrame:
    """shard, pairs and counts: in how many documents of a task each pair of ids is linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        waiting: list[np.ndarray] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            new, times = np.unique(np.concatenate([np.empty(0, np.int64), *waiting]), return_counts=True)
            every, where = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            return every, np.bincount(where, np.concatenate([counts, times]), len(every)).astype(np.int64)

        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                found = align(part.column(0).to_pylist(), part.column(1).to_pylist(), sizes)
                waiting.append(np.unique(found.owners << 32 | found.pairs) & 0xFFFFFFFF)
                if sum(map(len, waiting)) > HELD_PAIRS:
                    pairs, counts = merged()
                    waiting.clear()
                    if len(pairs) > HELD_PAIRS:
                        yield pair_counts.dealt(pairs, counts)
                        pairs, counts = pairs[:0], counts[:0]
        pairs, counts = merged()
        if len(pairs):
            yield pair_counts.dealt(pairs, counts)

    return encoded.select("first", "second").mapInArrow(run, "shard int, pairs array<long>, counts array<long>")


def highest_counts(tables: DataFrame) -> np.ndarray:
    """The highest count among the pairs of each first id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        highest = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for pairs, counts in zip(*batch.columns):
                np.maximum.at(highest, np.frombuffer(pairs.as_py(), "<u4") >> 16, np.frombuffer(counts.as_py(), np.int64))
        found = np.flatnonzero(highest)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(highest[found])], ["id", "count"])

    highest = np.zeros(1 << 16, np.int64)
    for row in tables.select("pairs", "counts").mapInArrow(run, "id long, count long").groupBy("id").agg(F.max("count")).collect():
        highest[row[0]] = row[1]
    return highest


def shard_groups(tables: DataFrame, most: int) -> list[list[int]]:
    """The shards dealt to lookup passes, so that each pass holds about ``most`` pairs."""
    groups, total = [[]], 0
    for shard, size in sorted(tables.select("shard", "size").collect()):
        if groups[-1] and total + size > most:
            groups.append([])
            total = 0
        groups[-1].append(shard)
        total += size
    return groups


def align_documents(docs: DataFrame, first: str, second: bytes, pass_pairs: int = PASS_PAIRS) -> DataFrame:
    """doc_id, n_first, n_second, n_groups, n_links, n_best, count_sum and groups for every row of ``docs``.

    ``first`` is the text of a byte-level tokenizer's file and ``second`` a
    SentencePiece model that puts a blank before each text; so the first one
    gets that blank too.  Groups are cut wherever tokens of both end.  A
    link's count is the number of rows in which its two ids are linked;
    n_best counts the links whose count is the highest of their first id.

    Null and empty texts, and those that either tokenizer does not give back
    byte for byte, have no tokens: zeros and an empty text.  Repeated rows count each.
    """
    encoders = Encoders(first, second)
    sizes, lengths = encoders.sizes, [len(encoders.first_bytes), len(encoders.second_bytes)]
    row = F.monotonically_increasing_id()
    encoded = stored(encode_documents(docs, first, second).withColumn("row", row), "encoded")
    tables = pair_counts.count_tables(linked_pairs(encoded, sizes))
    context = encoded.sparkSession.sparkContext
    highest = context.broadcast(highest_counts(tables))
    kind = docs.schema["doc_id"].dataType.simpleString()
    numbers = ["n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum"]

    def rated(shards: list[int], whole: bool) -> DataFrame:
        """One pass over all documents with the tables of some shards; ``whole`` adds what needs no table."""
        held = context.broadcast(pair_counts.read_tables(tables.where(F.col("shard").isin(shards))))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = [
                np.array([f"{i}{mark}" for i in range(size) for mark in marks], "S6") for size, marks in zip(lengths, (",|", ",;"))
            ]
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS):
                    part = batch.slice(start, ROWS)
                    n = part.num_rows
                    found = align(part.column(2).to_pylist(), part.column(3).to_pylist(), sizes)
                    pairs = np.unique(found.pairs)
                    which = np.searchsorted(pairs, found.pairs)
                    counts, own = np.zeros(len(pairs), np.int64), pair_counts.shard_of(pairs)
                    for shard, table in held.value.items():
                        mine = np.flatnonzero(own == shard)
                        counts[mine] = table.count(pairs[mine])
                    best = (counts > 0) & (counts == highest.value[pairs >> 16])
                    rows = np.repeat(np.arange(n), found.counts[0])
                    sums = [
                        *found.counts, np.bincount(rows[found.closes[0]], minlength=n), np.bincount(found.owners, minlength=n),
                        np.bincount(found.owners[best[which]], minlength=n), np.bincount(found.owners, counts[which], n),
                    ]
                    sums = [s.astype(np.int64) * (whole or i > 3) for i, s in enumerate(sums)]
                    groups = group_texts(found, names) if whole else [b""] * n
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), part.column(1), *map(pa.array, sums), pa.array(groups, pa.string())],
                        ["row", "doc_id", *numbers, "groups"],
                    )

        columns = ", ".join(f"{name} long" for name in numbers)
        return encoded.select("row", "doc_id", "first", "second").mapInArrow(run, f"row long, doc_id {kind}, {columns}, groups string")

    passes = [rated(shards, n == 0) for n, shards in enumerate(shard_groups(tables, pass_pairs))]
    if len(passes) == 1:
        return passes[0].drop("row")
    joined = reduce(DataFrame.union, passes).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *(F.sum(name).alias(name) for name in numbers), F.max("groups").alias("groups")
    )
    return joined.drop("row")
