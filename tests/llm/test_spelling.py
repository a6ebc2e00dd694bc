import random

import pytest
from pyspark.sql import functions as F

from grackle.llm import spelling

RNG = random.Random(2)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def brute_force(counts, ratio=10):
    forms, found = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = form if form and counts[form] >= ratio * n else None
        found[word] = n, len(near), counts[form] if forms[word] else None
    roots = {}
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        roots[word] = root
    return sorted((w, forms[w], roots[w], *found[w]) for w in counts)


def test_forms_equal_brute_force(spark):
    """Made-up words of few letters, so that many are near each other, with ties and chains of forms."""
    counts = {"".join(RNG.choice("abé") for _ in range(RNG.randint(7, 9))): 2 * 10 ** RNG.randint(0, 4) for _ in range(400)}
    counts |= {"k" * 5000: 2, "k" * 5001: 20, "k" * 4999 + "m": 200, "": 3}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted((tuple(r) for r in spelling.spelling_variants(words).collect()), key=lambda r: r[0]) == brute_force(counts)
    assert any(root != form for _, form, root, *_ in brute_force(counts) if form)


@pytest.mark.parametrize("symbols", [1, 4])
def test_neighbourhood_holds_every_word_one_edit_away(symbols):
    for _ in range(100):
        a = "".join(RNG.choice("abcdefg") for _ in range(RNG.randint(1, 6)))
        at, letter = RNG.randrange(len(a)), RNG.choice("abcdefg")
        found = [int(n) for _, numbers in spelling.neighbourhood(spelling.reduced([a], symbols), symbols) for n in numbers]
        assert len(found) == len(set(found))
        for b in (a[:at] + a[at + 1 :], a[:at] + letter + a[at:], a + letter, a[:at] + letter + a[at + 1 :], a):
            assert int(spelling.polynomials(spelling.reduced([b], symbols))[0]) in found


def test_vocabulary_of_odd_texts(spark):
    """Made-up texts: only A-Z are lower-cased, and only runs of Latin letters count."""
    texts = ["ÉCLAIRS Éclairs éclairs", "eclairs-Eclairs ECLAIRS9eclairs", None, "", "short", "lonelyword", "straßen straßen_strassen"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["word"]: r["n"] for r in spelling.vocabulary(spelling.letter_runs(docs)).collect()}
    assert found == {"eclairs": 4, "Éclairs": 2, "straßen": 2}
    empty = spelling.vocabulary(spelling.letter_runs(docs.where(F.lit(False))))
    assert spelling.spelling_variants(empty).count() == 0
