import random

import numpy as np
import pytest

from grackle.llm import similar_sets

RNG = random.Random(9)
WORDS = ["w%d" % i for i in range(2000)]


def prose(words):
    return " ".join(RNG.choice(WORDS) for _ in range(words))


def edited(text, changes):
    words = text.split()
    for at in RNG.sample(range(len(words)), changes):
        words[at] = "x%d" % RNG.randrange(10**9)
    return " ".join(words)


def brute_force(rows, percent=85):
    """doc_id -> (shingles, least linked doc_id), from all pairs; repeated rows are linked like copies."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for x, (doc, _) in zip(label, rows):
        least[x] = min(least.get(x, doc), doc)
    return sorted((doc, len(s), least[x], doc == least[x]) for (doc, _), s, x in zip(rows, sets, label))


def rows_of(spark, rows):
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component int")
    return sorted(tuple(r) for r in similar_sets.similar_documents(docs).collect())


def test_groups_equal_brute_force(spark):
    """Chains of edits, copies, repeated rows and odd texts, all made up."""
    rows = [(900, None), (901, ""), (902, " \n\t"), (903, "two words"), (904, "TWO words"), (905, "two words"), (906, prose(20000))]
    for n in range(20):
        text = prose(RNG.choice([6, 60, 300]))
        for i in range(6):
            rows.append((10 * n + 9 - i, text))
            text = edited(text, len(text.split()) // 80 + (i % 2))
    rows += rows[10:14]
    assert rows_of(spark, rows) == brute_force(rows)


def test_groups_larger_than_a_block(spark, monkeypatch):
    """Made-up copies of one text in small blocks: near ones, ones that only chains link, and ones that are too far off."""
    monkeypatch.setattr(similar_sets, "BLOCK", 5)
    base = prose(200)
    rows = [(i, edited(base, i % 7)) for i in range(60)]
    chain = base
    for i in range(60, 90):
        chain = edited(chain, 2)
        rows.append((i, chain))
    assert rows_of(spark, rows) == brute_force(rows)


def test_empty_table(spark):
    assert rows_of(spark, []) == []


@pytest.mark.parametrize("size", [1, 3, 40, 1000, 20000])
def test_sketches_agree_as_often_as_the_sets_do(size):
    """Every coordinate is filled, and the share of equal ones comes near the similarity."""
    rng, shares = np.random.default_rng(size), []
    for _ in range(60):
        both, a, b = (rng.integers(1 << 63, size=n).astype(np.uint64) for n in (8 * size, size, size))
        left, right = similar_sets.sketch(np.concatenate([both, a])), similar_sets.sketch(np.concatenate([both, b]))
        assert left.all() and right.all()
        shares.append((left == right).mean())
    assert abs(np.mean(shares) - 0.8) < 0.03
