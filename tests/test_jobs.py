"""End-to-end jobs over raw files: dumps, text, checklist CSVs, ranking files."""

import bz2
import os

import pytest
from fixtures import CORPUS, RANKS_LAGGED, RANKS_TEN, dump_lines
from grackle.operators import forest as FR
from grackle.plans import birds as B
from grackle.plans import rank_jobs
from grackle.plans import words as PW
from grackle.plans.graph_store import save_graph
from grackle.plans.linkgraph import DumpGraph
from grackle.sources.sinks import read_ranking, write_ranking
from test_checklists import _line


def _text_lines(spark, path):
    return [r["value"] for r in spark.read.text(path).collect()]


def test_rank_corpus_from_bz2_dump(spark, workdir):
    dump = os.path.join(workdir, "dump", "pages-00000.txt.bz2")
    os.makedirs(os.path.dirname(dump))
    with bz2.open(dump, "wt", encoding="utf-8") as fh:
        fh.write("\n".join(CORPUS) + "\n")
    out = os.path.join(workdir, "ranking")
    top = rank_jobs.rank_corpus(spark, os.path.dirname(dump), out, "adjacency", k=3)
    lines = _text_lines(spark, out)
    assert [line.split(",")[0] for line in lines] == ["(A", "(C", "(B"]
    back = {r["name"]: r["rank"] for r in read_ranking(spark, out, "paren").collect()}
    assert abs(back["A"] - RANKS_TEN["A"]) < 1e-11
    assert {r["node"] for r in top.collect()} == {"A", "B", "C"}
    assert os.path.isdir(out + "_graph/adjacency")


@pytest.mark.parametrize(
    ("method", "store", "ranks"),
    [("adjacency", "rows", RANKS_TEN), ("lagged", "lagged", RANKS_LAGGED), ("rows", "rows", RANKS_TEN), ("cells", "lagged", RANKS_TEN)],
)
def test_stored_graph_ranks_without_its_dump(spark, workdir, method, store, ranks):
    graph = f"{workdir}/graph"
    save_graph(DumpGraph(dump_lines(spark, CORPUS)), graph, rank_jobs.STORED_TABLES[store])
    rank_jobs.rank_stored(spark, graph, f"{workdir}/out", method)
    form = "paren" if method == "adjacency" else "colon"
    found = {r["name"]: r["rank"] for r in read_ranking(spark, f"{workdir}/out", form).collect()}
    if method != "adjacency":  # D and F have no in-link and tie
        ranks = {name: rank for name, rank in ranks.items() if name not in "DF"} | {"D F": ranks["D"]}
    assert found.keys() == ranks.keys()
    assert all(abs(found[name] - rank) < 1e-11 for name, rank in ranks.items())


def test_ranking_files_round_trip_odd_names(spark, workdir):
    rows = [("a,b", 0.5), ("(x):y", 9.4214557385362e-4), ("s p", 1e-9)]
    top = spark.createDataFrame(rows, "node string, rank double")
    write_ranking(top, f"{workdir}/paren", "paren")
    back = sorted((r["name"], r["rank"]) for r in read_ranking(spark, f"{workdir}/paren", "paren").collect())
    assert back == sorted(rows)
    ties = spark.createDataFrame([(0.25, "a:b c,d"), (0.125, "e")], "rank double, nodes string")
    write_ranking(ties, f"{workdir}/colon", "colon")
    back = sorted((r["name"], r["rank"]) for r in read_ranking(spark, f"{workdir}/colon", "colon").collect())
    assert back == [("a:b c,d", 0.25), ("e", 0.125)]
    assert _text_lines(spark, f"{workdir}/colon") == ["a:b c,d:0.25", "e:0.125"]


def test_word_count_job_writes_tab_lines(spark, workdir):
    src = os.path.join(workdir, "text.txt")
    with open(src, "w") as fh:
        fh.write("b a b\n\nc\tb\n")
    counts = PW.word_count_job(spark, src, f"{workdir}/out")
    assert sorted(tuple(r) for r in counts.collect()) == [("a", 1), ("b", 3), ("c", 1)]
    assert _text_lines(spark, f"{workdir}/out") == ["a\t1", "b\t3", "c\t1"]


def test_classifier_job_from_csv_files(spark, workdir):
    # Made-up checklists: presence follows one categorical covariate.
    header = ",".join(["SAMPLING_EVENT_ID"] + [f"F{i}" for i in range(1, 1102)])
    labeled = [header] + [
        _line(f"S{i:04d}", "X" if i % 10 in (1, 4) else "0", {963: str(i % 10)}) for i in range(200)
    ]
    unlabeled = [header] + [_line(f"U{i:03d}", "?", {963: str(i % 10)}) for i in range(30, 0, -1)]
    unlabeled.append(_line("U999", "?", {963: "12"}))  # out-of-range category: quarantined
    os.makedirs(f"{workdir}/lab")
    os.makedirs(f"{workdir}/unl")
    with open(f"{workdir}/lab/train.csv", "w") as fh:
        fh.write("\n".join(labeled) + "\n")
    with open(f"{workdir}/unl/score.csv", "w") as fh:
        fh.write("\n".join(unlabeled) + "\n")
    out = f"{workdir}/pred"
    preds = B.classify_presence_job(spark, f"{workdir}/lab", out, f"{workdir}/unl", numTrees=3, maxDepth=4)
    assert preds.count() == 30
    lines = _text_lines(spark, out)
    assert lines[0] == "SAMPLING_EVENT_ID,SAW_AGELAIUS_PHOENICEUS"
    ids = [line.split(",")[0] for line in lines[1:]]
    assert ids == sorted(ids) and len(ids) == 30
    assert os.path.isdir(FR.model_path(out))
    quarantined = spark.read.parquet(f"{out}_quarantine").collect()
    assert [(r["sampling_event_id"], r["reason"]) for r in quarantined] == [("U999", "bad_feature")]
