import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from grackle.llm import alignment, pair_counts
from grackle.llm.tokens import read_tokenizer

TEXTS = [  # made up, with special tokens, odd blanks and letters, bytes that no piece covers, and repeated texts
    "The quick brown fox", "The quick brown fox", "", None, " ", "\n", "a  b\n\n c \n", "<s> <|endoftext|> </s>", "tab\t x\r\n y\x1c z  w ",
    "naïve Größe 漢字 🙂 é", "a ▁ mark", "x" * 3000, "it's 12,345.67!?", "quick " * 1000, "  wide", "no\x00thing",
]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return read_tokenizer(os.path.join(folder, "byte_bpe_50k.json")), file.read()


def brute_force(texts, first, second):
    """Numbers and groups of each text, token by token."""
    one, two = Tokenizer.from_str(first), SentencePieceProcessor(model_proto=second)
    one.encode_special_tokens = True
    letters = alignment.byte_letters()
    found = []
    for text in texts:
        tokens = one.encode(" " + text, add_special_tokens=False).ids if text else []
        spans = [[(i, bytes(letters[c] for c in one.id_to_token(i))) for i in tokens], []]
        for i in two.encode(text) if text else []:
            piece = two.id_to_piece(i)
            spans[1].append((i, bytes([int(piece[3:5], 16)]) if two.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or {b"".join(b for _, b in s) for s in spans} != {(" " + text).encode()}:
            found.append(([], [], [], []))
            continue
        places = [[], []]
        for side, part in enumerate(spans):
            at = 0
            for i, data in part:
                places[side].append((i, at, at + len(data)))
                at += len(data)
        starts = {a for _, a, _ in places[1]}
        groups, links = [], []
        for i, a, b in places[0]:
            if a in starts:
                groups.append(([], []))
            groups[-1][0].append(i)
            links += [(i, j) for j, c, d in places[1] if c < b and a < d]
        cuts = sorted(starts & {a for _, a, _ in places[0]})
        for i, a, _ in places[1]:
            groups[int(np.searchsorted(cuts, a, "right")) - 1][1].append(i)
        found.append((*places, groups, links))
    counts = Counter(pair for *_, links in found for pair in set(links))
    best = Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [
        (len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
         ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups))
        for a, b, groups, links in found
    ]


@pytest.mark.parametrize("pass_pairs", [alignment.PASS_PAIRS, 20])
def test_alignment_equals_brute_force(spark, tokenizers, pass_pairs):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, row int").repartition(3)
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_documents(docs, *tokenizers, pass_pairs).collect()}
    for i, expected in enumerate(brute_force(TEXTS, *tokenizers)):
        assert found[i] == expected, TEXTS[i]


def test_no_rows_and_no_tokens(spark, tokenizers):
    docs = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert alignment.align_documents(docs.where("false"), *tokenizers).count() == 0
    assert {tuple(r)[1:] for r in alignment.align_documents(docs, *tokenizers).collect()} == {(0, 0, 0, 0, 0, 0, "")}


def test_perfect_hash_gives_each_number_its_own_slot():
    numbers = np.random.default_rng(3).choice(1 << 32, 50_000, replace=False)
    slots = pair_counts.PerfectHash(pair_counts.PerfectHash.build(np.concatenate([numbers, numbers[:99]]))).slots(numbers)
    assert sorted(slots) == list(range(len(numbers)))
