import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from grackle.llm.packing import Packer, closest_fill, pack_documents, packed_pieces
from grackle.llm.token_shards import Block, read_documents, write_shards
from grackle.llm.tokens import Encoder, read_tokenizer

# Made-up fragments that stress normalisation, contractions and special tokens.
PARTS = [
    "a", "B", "é", "É", "é", "J̌", "Σ", "ΑΣ", " ", "\n", "\t", "'s", "'", "it's", "!'s", "<|endoftext|>",
    "<|ENDOFTEXT|>", "<|", "|>", "…", ".", "...", "12", "²", " ", " ", "\x1c", "\x85", "İ", "ß", "中", "ᄀ", "ᅡ",
    "Å", "_", "😀", "‍", "ﬁ", "\r", "ก", "ำ",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def direct(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_encoder_equals_direct_encoding(path, direct):
    rng = random.Random(1)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12))) for _ in range(5000)]
    encoder = Encoder(read_tokenizer(path), most=500)
    for i in range(0, len(texts), 250):
        for text, ids in zip(texts[i : i + 250], encoder.encode(texts[i : i + 250])):
            assert np.frombuffer(ids, "<u4").tolist() == direct(text), repr(text)


def test_encoder_forgets_rare_words_after_a_task(path, direct):
    encoder = Encoder(read_tokenizer(path))
    encoder.encode(["the common words"])
    encoder.encode([" ".join(f"rare{i}" for i in range(1000))])
    encoder.forget(100)
    assert len(encoder.known) == 100 and {"the", "common", "words"} <= encoder.known.keys()
    text = "the common rare7 words rare999"
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == direct(text)


def test_closest_fill_equals_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        counts = Counter(rng.randint(1, 30) for _ in range(rng.randint(1, 7)))
        room = rng.randint(1, 60)
        sums = {0}
        for length in counts.elements():
            sums |= {s + length for s in sums}
        chosen = closest_fill(counts, room)
        assert all(0 < n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)


def test_packer_fills_every_sequence():
    rng = random.Random(5)
    packer, windows, total = Packer(64, waiting=500), [], 0
    for doc in range(300):
        size = rng.choice([1, 3, 17, 40, 64, 65, 200])
        total += size
        windows += packer.add(doc, np.arange(size, dtype="<u4").tobytes())
    windows += packer.finish()
    sizes = [sum(len(p[2]) // 4 for p in w) for w in windows]
    assert sum(sizes) == total
    assert all(s == 64 or s & (s - 1) == 0 for s in sizes)


DOCS = [(3, "the cat sat on the mat. " * 400), (1, None), (2, ""), (2, "same id"), (None, "no id"), (5, "x"), (5, "x")]


def test_packed_pieces_hold_every_id_once(spark, path, direct):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS ids")
    rows = packed_pieces(pack_documents(docs, read_tokenizer(path), 256)).collect()
    assert sum(r["length"] for r in rows) == sum(len(direct(t)) for _, t in DOCS)
    ids = np.array(direct(DOCS[0][1]), "<u4")
    for r in rows:
        if r["doc_id"] == 3:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
            assert r["doc_tokens"] == len(ids)
    assert pack_documents(docs.where("false"), read_tokenizer(path)).count() == 0


def test_shards_round_trip_and_random_access(spark, workdir, path, direct):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    write_shards(docs, read_tokenizer(path), f"{workdir}/shards")
    rows = sorted(read_documents(spark, f"{workdir}/shards").collect(), key=lambda r: r["start"])
    start = 0
    for row, (doc_id, text) in zip(rows, sorted(DOCS, key=lambda d: (d[0] or 0, d[1] or "")), strict=True):
        ids = np.array(direct(text), "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    blocks = [r.asDict() for r in spark.read.parquet(f"{workdir}/shards").collect()]
    largest = max(blocks, key=lambda b: b["n_tokens"])
    assert len(largest["rules"]) > 0
    block = Block(largest)
    whole = block.read(0, largest["n_tokens"])
    for at in range(0, largest["n_tokens"] - 50, 97):
        assert (block.read(at, 50) == whole[at : at + 50]).all()
    # A short stretch is read without expanding the rest.
    few = Block(largest)
    few.read(largest["n_tokens"] // 2, 3)
    assert set(few.expansions) < set(block.expansions)
