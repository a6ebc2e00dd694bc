import pytest
from pyspark.sql import functions as F

from helpers import duck, spark_rows, sql_rows
from grackle.sources.checklists import read_checklist_lines
from grackle.operators import checklists as C
from grackle.operators import forest as FR
from grackle.plans import birds as B


def _line(eid, count="0", overrides=None, n=C.N_FIELDS):
    fields = ["0"] * n
    fields[0] = eid
    if n > 26:
        fields[26] = count
    for pos, value in (overrides or {}).items():
        if pos < n:
            fields[pos] = value
    return ",".join(fields)


def _table(spark, lines, name="checklists/t.csv"):
    header = ",".join(["SAMPLING_EVENT_ID"] + [f"F{i}" for i in range(1, C.N_FIELDS)])
    rows = [(name, 0, header)] + [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.mark.parametrize(
    "raw,label",
    [("X", 1), ("3", 1), ("+2", 1), ("0", 0), ("-4", 0), ("00", 0), ("x", None), ("2.5", None), ("?", None), ("", None)],
)
def test_presence_label_values(spark, raw, label):
    rows = C.split_fields(_table(spark, [_line("S1", raw)]), "bird_checklists")
    got = [r["label"] for r in C.presence_label(rows).collect()]
    assert got == ([] if label is None else [label])


def test_feature_cleaning_and_quarantine(spark):
    lines = [
        _line("S1", "1", {955: "?", 956: "-4", 957: "2.5", 959: "1e2", 963: "9"}),
        _line("S2", "0", {963: "10"}),          # category out of range
        _line("S3", "?"),                        # no label
        _line("S4", "1", {956: "NA"}),          # not a number
        _line("S5", "1", n=900),                 # cut short
        _line("S6", "1", {1101: ""}),           # empty field
        _line("S7", "0", {1090: "3.0"}),        # whole-number category
    ]
    rows = C.split_fields(_table(spark, lines), "bird_checklists")
    reasons = {r["sampling_event_id"]: r["reason"] for r in C.checklist_quarantine(rows).collect()}
    assert reasons == {"S2": "bad_feature", "S3": "bad_label", "S4": "bad_feature", "S5": "short_row", "S6": "bad_feature"}
    feats = {r["sampling_event_id"]: r["features"] for r in C.clean_features(rows).collect()}
    assert set(feats) == {"S1", "S3", "S7"}
    assert feats["S1"][:6] == [0.0, 0.0, 2.5, 100.0, 0.0, 0.0] and feats["S1"][6] == 9.0
    assert feats["S7"][59] == 3.0 and len(feats["S1"]) == 71


def test_split_is_keyed_and_repeatable(spark):
    df = spark.range(2000).select(F.lit("f").alias("file_name"), F.col("id").alias("line_no"))
    a = {r["line_no"]: r["side"] for r in FR.train_test_split(df.repartition(3)).collect()}
    b = {r["line_no"]: r["side"] for r in FR.train_test_split(df.repartition(7).orderBy(F.rand(1))).collect()}
    assert a == b
    test_share = sum(1 for s in a.values() if s == "test") / len(a)
    assert abs(test_share - 0.2) <= 3 / len(a) ** 0.5


def test_forest_learns_planted_rule_and_reloads(spark, workdir):
    # Made-up checklists: presence follows one categorical covariate.
    lines = []
    for i in range(300):
        cls = i % 10
        count = "X" if cls in (1, 4, 7) else "0"
        lines.append(_line(f"S{i:04d}", count, {963: str(cls), 955: str(i % 13)}))
    pm = B.PresenceModel(_table(spark, lines), numTrees=5, maxDepth=5)
    acc = FR.accuracy(pm.scored_test()).first()
    test = pm.test.toPandas()
    majority = max((test["label"] == 0).mean(), (test["label"] == 1).mean())
    assert acc["accuracy"] > majority
    path = FR.model_path(f"{workdir}/out")
    FR.save_model(pm.model, path)
    again = FR.load_model(path)
    a = spark_rows(FR.predict(pm.model, pm.test).select("line_no", "predicted"))
    b = spark_rows(FR.predict(again, pm.test).select("line_no", "predicted"))
    assert a == b
    conf = FR.confusion_counts(pm.scored_test()).collect()
    assert sum(r["rows"] for r in conf) == acc["total"]


def test_reports_match_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    con = duck(folder, ["bird_checklists", "bird_checklists_unlabeled"])
    checks = [
        (B.presence_label, B.PRESENCE_LABEL_SQL),
        (B.checklist_quarantine, B.CHECKLIST_QUARANTINE_SQL),
        (B.clean_features, B.CLEAN_FEATURES_SQL),
        (B.repeated_checklists, B.REPEATED_CHECKLISTS_SQL),
    ]
    for query, sql in checks:
        assert spark_rows(query(spark, folder)) == sql_rows(con, sql), query.__name__


def test_feature_summary_counts(spark):
    lines = [_line("S1", "1", {955: "?", 956: "-3"}), _line("S2", "0", {955: "4"})]
    rows = C.split_fields(_table(spark, lines), "bird_checklists")
    summary = {r["slot"]: r for r in C.feature_summary(C.valid_rows(rows), C.feature_names(_table(spark, []))).collect()}
    assert summary[0]["missing"] == 1 and summary[0]["max"] == 4.0 and summary[0]["name"] == "F955"
    assert summary[1]["clipped"] == 1 and summary[1]["min"] == 0.0
    assert len(summary) == 71


def test_raw_line_numbers_do_not_depend_on_file_splits(spark, workdir):
    lines = ["SAMPLING_EVENT_ID,X"] + [f"S{i},{i}" for i in range(3000)]
    with open(f"{workdir}/checklists.csv", "w") as file:
        file.write("\n".join(lines))
    seen = []
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("128m", "4k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        rows = read_checklist_lines(spark, f"{workdir}/checklists.csv").collect()
        seen.append({r["line"]: r["line_no"] for r in rows})
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert seen[0] == seen[1] and len(set(seen[0].values())) == len(lines)


def test_predictions_in_many_files_equal_the_single_file(spark, workdir):
    """Ids with blanks, quotes and copies; every file has its header."""
    import glob

    rows = [(" S1", 1), ('S"2', 0), ("S3 ", 1), ("S3 ", 1), ("É4", 0)] * 3
    df = spark.createDataFrame(rows, "SAMPLING_EVENT_ID string, SAW_AGELAIUS_PHOENICEUS int")
    for part, name in ((df, "all"), (spark.createDataFrame([("S", 1), ("S", 1)], df.schema), "two")):
        B.write_predictions(part, f"{workdir}/{name}", single_file=False)
        assert spark_rows(B.read_predictions(spark, f"{workdir}/{name}")) == spark_rows(part)
        files = [open(f, encoding="utf-8").read() for f in glob.glob(f"{workdir}/{name}/part-*")]
        assert len(files) >= 2 and all(f.startswith("SAMPLING_EVENT_ID,SAW_AGELAIUS_PHOENICEUS\n") for f in files if f)


def test_cross_validation_predicts_every_row_once(spark):
    """Labels that follow one feature; copies of a checklist share a fold."""
    lines = [_line(f"S{i % 70}", str(i % 70 % 2), {957: str(i % 70 % 2 * 5)}) for i in range(90)]
    examples = B.PresenceModel(_table(spark, lines)).examples
    folds = examples.select("sampling_event_id", FR.fold().alias("fold")).distinct()
    assert folds.count() == 70 and folds.select("fold").distinct().count() == FR.FOLDS
    found = [tuple(r) for r in FR.compare_settings(examples, numTrees=3, maxDepth=2).collect()]
    assert [r[:3] for r in found] == [(s, i, 90) for s in ("all", "sqrt") for i in ("gini", "entropy")]
    assert found[0][3:] == (90, 1.0, True) and sum(r[5] for r in found) == 1
    none = FR.compare_settings(examples.where("false")).collect()
    assert [tuple(r)[2:] for r in none] == [(0, 0, None, True)] + [(0, 0, None, False)] * 3


def test_training_rows_are_gathered_for_the_cores_at_hand(spark):
    rows = spark.range(1000).repartition(100)
    cores = spark.sparkContext.defaultParallelism
    for forests in (1, 2, 1000):
        gathered = FR.gather(rows, forests)
        assert gathered.rdd.getNumPartitions() == max(1, min(100, cores // forests))
        assert gathered.count() == 1000


def test_numbers_match_whole_strings(spark):
    """A carriage return behind the last field makes the line invalid."""
    rows = C.split_fields(_table(spark, [_line("S1", "1", {1101: "3\r"}), _line("S2", "1", {1101: "3"})]), "bird_checklists")
    assert [r["sampling_event_id"] for r in C.clean_features(rows).collect()] == ["S2"]


def test_categorical_slots_have_ten_levels(spark):
    examples = B.PresenceModel(_table(spark, [_line("S1", "1")])).examples
    attributes = examples.schema["features"].metadata["ml_attr"]["attrs"]
    nominal = {a["idx"]: a["num_vals"] for a in attributes["nominal"]}
    assert nominal == {i: 10 for i in [6, 7, 8, *range(59, 71)]}


def test_species_calendar(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = spark_rows(B.species_calendar(spark, folder))
    assert found and found == sql_rows(duck(folder, ["bird_checklists"]), B.SPECIES_CALENDAR_SQL)


def test_species_calendar_counts_checklists_once(spark):
    place = {5: "4", 9: "Ontario"}
    lines = [
        _line("a", overrides=place | {19: "X", 954: "2"}), _line("a", overrides=place | {19: "3"}), _line("b", overrides=place),
        _line("c", overrides=place | {5: "13", 19: "1"}), _line("d", overrides=place | {9: "?", 19: "1"}),
        _line("e", overrides=place | {19: "1"}, n=1000), _line("f", overrides=place | {20: "x", 21: "-1", 955: "7"}),
    ]
    table = _table(spark, lines)
    headless = table.where("line_no > 0").withColumn("file_name", F.lit("other.csv"))
    found = C.species_calendar(table.union(table).union(headless)).collect()
    assert sorted(map(tuple, found)) == [("Ontario", 4, "F19", 1, 3, 1 / 3), ("Ontario", 4, "F954", 1, 3, 1 / 3)]


def test_each_line_is_split_once(spark):
    lines = spark.createDataFrame([("a.csv", 1, "S1,2")], "file_name string, line_no long, line string")
    plan = C.valid_rows(C.split_fields(lines, "bird_checklists"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(line") == 1
