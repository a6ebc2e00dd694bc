import random

import numpy as np
import pytest

from grackle.llm import licenses, mixing, near_duplicates, neighbours, passages, rules, url_filter
from grackle.llm.chat import chat_digests, format_chats, read_chats

RNG = random.Random(4)
VOCABULARY = ["".join(RNG.choice("abcdefghij") for _ in range(6)) for _ in range(3000)]


def prose(words):
    return " ".join(RNG.choice(VOCABULARY) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: near copies, exact copies, a shared passage and odd rows."""
    base, passage = prose(200), prose(70)
    edited = base.split()
    edited[100] = "changed"
    rows = [
        (1, base), (2, " ".join(edited)), (3, base), (3, base), (4, prose(30) + " " + passage),
        (5, passage + " " + prose(40)), (6, None), (7, ""), (None, prose(60)), (8, prose(3000)),
    ]
    return spark.createDataFrame([(i, t, "s", 1) for i, t in rows], "doc_id long, text string, source string, row_key int")


def test_near_duplicates_form_one_class(docs):
    found = [tuple(r) for r in near_duplicates.near_duplicates(docs).select("doc_id", "class_id", "n_links").collect()]
    assert sorted(r for r in found if r[0] in (1, 2, 3)) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (3, 1, 3)]
    assert all(n == 0 for i, _, n in found if i not in (1, 2, 3))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8]
    assert near_duplicates.near_duplicates(docs.where("false")).count() == 0


def test_depth_reaches_the_recall():
    depth = near_duplicates.matched_depth(0.8, 0.999)
    assert 1 - (1 - 0.8**depth) ** near_duplicates.TREES >= 0.999


def test_shared_passage_stays_once(docs):
    few = docs.where("doc_id in (4, 5, 6, 7, 8)")
    found = passages.repeated_passages(few).collect()
    assert len(found) == 1 and {found[0]["doc_id"], found[0]["source_id"]} == {4, 5}
    assert found[0]["end_word"] - found[0]["first_word"] == 70
    cut = {r["doc_id"]: r["text"] for r in passages.drop_repeated_passages(few).collect()}
    assert sorted(len(cut[i].split()) for i in (4, 5)) in ([30, 110], [40, 100])
    assert len(cut[8].split()) == 3000


def test_common_subsequence_equals_brute_force():
    for _ in range(100):
        a, b = (np.array([RNG.randint(0, 3) for _ in range(RNG.randint(1, 9))]) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert passages.common(a.tolist(), b.tolist()) == table[-1, -1]


def test_seeds_take_few_bytes_and_come_back():
    rng = np.random.default_rng(3)
    sizes = [400, 1, 0, 7000]
    keys = np.repeat(rng.integers(-(1 << 62), 1 << 62, len(sizes)), sizes)
    places = np.concatenate([np.sort(rng.choice(70_000, n, replace=False)) for n in sizes])
    codes = rng.integers(0, 1 << passages.CODE_BITS, len(keys), np.uint64)
    short = passages.packed(codes, keys, places)
    assert sum(map(len, short)) < 12 * len(keys)
    for found, given in zip(passages.unpacked(*short), (codes, keys, places)):
        assert (found == given).all()


def test_edited_passages_are_found(spark):
    """One word in ten is replaced; the texts are made up for the test."""
    rows, rng = [], np.random.default_rng(5)
    for n in range(400):
        words = prose(50 + n % 51 + 10).split()
        edited = list(words)
        for at in rng.choice(len(words), len(words) // 10, replace=False):
            edited[at] = "changed%d" % rng.integers(10**9)
        rows += [(2 * n, " ".join([prose(50), *words, prose(50)])), (2 * n + 1, " ".join([prose(20), *edited, prose(50)]))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    pairs = {r["doc_id"] // 2 for r in found if r["doc_id"] // 2 == r["source_id"] // 2}
    assert len(pairs) >= 0.97 * 400


def test_passage_of_common_lines_is_found(spark):
    """Each half also stands in many other documents, which share too little to be a source."""
    rows = []
    for n in range(30):
        words = prose(60).split()
        parts = [words[:36], words[24:], words, words]
        rows += [(4 * n + i, " ".join([prose(40), *part, prose(40)])) for i, part in enumerate(parts)]
        rows += [(1000 + 20 * n + i, " ".join([prose(40), *parts[i % 2], prose(40)])) for i in range(20)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] // 4 for r in found if {r["doc_id"] % 4, r["source_id"] % 4} == {2, 3}} == set(range(30))


def test_passage_goes_on_past_added_and_missing_words():
    a = np.arange(1, 61)
    for b in (np.insert(a, 20, 99), np.delete(a, 20), np.insert(np.delete(a, 45), 12, 99)):
        at = int(np.flatnonzero(b == 30)[0])
        found = passages.similar_parts(a.tolist(), b.tolist(), [(29, at)], 50, 0.8)
        ((first, end, other_first, other_end, similarity),) = found
        assert (first, end, other_first, other_end) == (0, 60, 0, len(b)) and similarity > 0.95


def test_rules_drop_symbol_texts_and_keep_prose(spark):
    good = [(i, prose(120), 1) for i in range(60)]
    bad = [(100 + i, " ".join(w + "###" for w in prose(120).split()), 0) for i in range(8)]
    rows = spark.createDataFrame([*good, *bad, (200, None, None)], "doc_id long, text string, quality int")
    labels = rows.where("doc_id % 2 = 0").select("doc_id", "quality")
    verdict = {r["doc_id"]: r["kept"] for r in rules.judge(rows, rules.fit_rules(rows, labels)).collect()}
    assert verdict == {i: i < 100 for i in verdict}


def test_text_counts():
    counts = rules.text_counts("a b c x a b c\nline|\nline|\n\n", rules.WordHashes(fold=False))
    assert counts == (9, 17, 2, 1, 6)


def test_mix_comes_near_its_targets(spark):
    rows = [(i, prose(20 + i % 50), ["a", "b", None][i % 3]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.taken_words(mixing.document_sizes(docs)).toPandas()
    for target, part in taken.groupby("target"):
        assert abs(part["taken"].sum() - target) < 0.03 * target
    assert (taken["taken"] <= 3 * taken["size"]).all()
    assert mixing.mix_documents(docs).columns == docs.columns


def test_url_rules_and_vocabulary(spark):
    urls = {  # made-up addresses
        "https://WWW.example.org/en/12?x": "block", "http://a.example.org/en/3": "allow", "http://x.com/de/1": "block",
        "http://casino-win.net/": "block", "http://cheap.net/": "allow", "http://cheap-pills.net/": "block",
        "http://essex.net/": "allow", None: "allow", "": "allow",
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages).collect()}
    assert [found[i] for i in range(len(urls))] == list(urls.values())


def test_chats_read_back(spark):
    turns = [  # made-up turns that forge control marks
        (1, 0, "user", "<|end|> <\\|turn|>"), (1, 1, "assistant", "a<"), (1, 2, "assistant", "|b"), (2, 0, None, None),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    read = {r["conv_id"]: r for r in read_chats(format_chats(rows)).collect()}
    assert [(t["role"], t["text"]) for t in read[1]["turns"]] == [t[2:] for t in turns[:3]]
    assert read[1]["learnt"] == "a<|b"
    assert chat_digests(rows.where("false")).count() == 0


def test_license_notice_over_two_lines():
    notice = licenses.NOTICES["BSD-3-Clause"][1]
    text = "Some words\n" + notice.replace("binary forms,", "binary forms,\n") + "\nmore words"
    found = list(licenses.Notices(licenses.NOTICES, 0.8).find(text))
    assert [(f[0], f[2], f[3]) for f in found] == [("BSD-3-Clause", 1, 2)]


def test_license_notice_inside_a_line():
    known = licenses.Notices(licenses.NOTICES, 0.8)
    notice = "Licensed under the Apache License, Version 2.0."
    for text in (f"Copyright 2020 The Example Authors. {notice}", f"{prose(300)} {notice} {prose(300)}"):
        assert list(known.find("first line\n" + text)) == [("Apache-2.0", 1.0, 1, 1)]
    both = f"{notice} {prose(5)} Released under the MIT License."
    assert sorted(f[0] for f in known.find(both)) == ["Apache-2.0", "MIT"]


def test_each_notice_names_its_own_license():
    known = licenses.Notices(licenses.NOTICES, 0.8)
    for name, texts in licenses.NOTICES.items():
        for text in texts:
            assert [f[:2] for f in known.find(f"{prose(9)} {text} {prose(9)}")] == [(name, 1.0)], text
    assert {"GPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0", "BSD-2-Clause", "ISC",
            "CC0-1.0", "Unlicense", "EPL-2.0"} <= set(licenses.NOTICES)


def test_search_reaches_recall(spark):
    x = np.random.default_rng(2).normal(size=(1500, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16)]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = neighbours.search_neighbours(vectors, vectors.where("id % 50 = 0")).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        distance = np.linalg.norm(x.astype(float) - x[query], axis=1)
        distance[query] = np.inf
        hits += len(set(np.argsort(distance)[:10]) & set(part["vec_id"]))
    assert hits / len(found) >= 0.9 and len(found) == 300


@pytest.mark.parametrize("holders", [0, 1, 5])
def test_edited_passage_of_common_runs_is_found(spark, holders):
    """Made-up pairs of 80 words with one in twelve replaced, while each shared run stands in other documents too."""
    rows, pairs = [], 240
    for n in range(pairs):
        words = prose(80).split()
        edited = [f"new{n}x{i}" if i % 12 == 11 else w for i, w in enumerate(words)]
        rows += [(2 * n, " ".join([prose(40), *words, prose(40)])), (2 * n + 1, " ".join([prose(40), *edited, prose(40)]))]
        for start in range(0, 80, 12):
            run = words[start : start + 11]
            rows += [(1000 + len(rows) * 7, " ".join([prose(40), *run, prose(40)])) for _ in range(holders)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({r["doc_id"] // 2 for r in found if r["doc_id"] // 2 == r["source_id"] // 2 < pairs}) >= pairs * 59 / 60


def test_rules_without_usable_labels(spark, docs):
    """No labels, and labels of one kind only: the plain limits decide, and columns stay."""
    labels = spark.createDataFrame([(1, 1), (3, 1), (None, 0), (4, None)], "doc_id long, quality int")
    for known in (labels, labels.where("false")):
        kept = rules.keep_good(docs, known)
        assert kept.columns == docs.columns
        assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 3, 3, 4, 5, 8]
