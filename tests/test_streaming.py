from helpers import spark_rows
from fixtures import CORPUS, dump_lines
from grackle.operators import weather as W
from grackle.operators import words as WD
from grackle.plans.linkgraph import DumpGraph
from grackle.sources.text import TEXT_LINES_SCHEMA
from grackle.streaming import links as SL
from grackle.streaming import readings as SR
from grackle.streaming import words as SW


def test_stream_edges_equal_batch_after_restart(spark, workdir):
    lines = dump_lines(spark, CORPUS)
    source, edges, ckpt = f"{workdir}/src", f"{workdir}/edges", f"{workdir}/ckpt"
    lines.filter("line_id < 3").repartition(2).write.mode("append").parquet(source)
    SL.stream_link_edges(spark, source, edges, ckpt)
    lines.filter("line_id >= 3").repartition(2).write.mode("append").parquet(source)
    SL.stream_link_edges(spark, source, edges, ckpt)
    # A third run with nothing new must not repeat anything.
    SL.stream_link_edges(spark, source, edges, ckpt)
    got = spark_rows(SL.read_edges(spark, edges))
    assert got == spark_rows(DumpGraph(lines).edges)
    assert len(got) == len(set(got))


def test_stream_word_count_equals_batch(spark, workdir):
    import datetime as dt

    rows = [("f", i, line, dt.datetime(2020, 1, 1, 0, 0, i)) for i, line in
            enumerate(["a b a", "b c", "", "a", "a b a"])]
    df = spark.createDataFrame(rows, TEXT_LINES_SCHEMA)
    source, counts, ckpt = f"{workdir}/src", f"{workdir}/counts", f"{workdir}/ckpt"
    df.filter("line_no < 2").write.mode("append").parquet(source)
    SW.stream_word_count(spark, source, counts, ckpt)
    df.filter("line_no >= 2").write.mode("append").parquet(source)
    SW.stream_word_count(spark, source, counts, ckpt)
    assert spark_rows(SW.current_counts(spark, counts)) == spark_rows(WD.word_count(df))


def test_stream_station_means_equal_batch(spark, workdir):
    from test_weather import BASIC, _readings

    df = _readings(spark, BASIC + [("ST2", "19000101", "TMIN", 30, -100000)])
    source, means, ckpt = f"{workdir}/src", f"{workdir}/means", f"{workdir}/ckpt"
    df.limit(3).write.mode("append").parquet(source)
    SR.stream_station_means(spark, source, means, ckpt)
    df.subtract(df.limit(3)).write.mode("append").parquet(source)
    SR.stream_station_means(spark, source, means, ckpt)
    assert spark_rows(SR.current_means(spark, means)) == spark_rows(W.station_mean_temps(df))


def test_stream_scoring_equals_batch(spark, workdir):
    from grackle.operators import forest as FR
    from grackle.plans import birds as B
    from grackle.streaming import checklists as SC
    from test_checklists import _line, _table

    # Made-up checklists: presence follows one categorical covariate.
    labeled = _table(spark, [_line(f"S{i:03d}", "X" if i % 3 == 0 else "0", {963: str(i % 10)}) for i in range(120)])
    model = B.PresenceModel(labeled, numTrees=3, maxDepth=4).model
    path = FR.model_path(f"{workdir}/out")
    FR.save_model(model, path)
    lines = [_line(f"U{i:03d}", "?", {963: str(i % 10)}) for i in range(20)] + [_line("BAD", "?", n=10)]
    table = _table(spark, lines, "checklists/u.csv")
    source = f"{workdir}/src"
    preds, quarantine, ckpt = f"{workdir}/preds", f"{workdir}/quar", f"{workdir}/ckpt"
    table.filter("line_no <= 10").write.mode("append").parquet(source)
    SC.stream_checklist_scoring(spark, source, path, preds, quarantine, ckpt)
    table.filter("line_no > 10").write.mode("append").parquet(source)
    SC.stream_checklist_scoring(spark, source, path, preds, quarantine, ckpt)
    SC.stream_checklist_scoring(spark, source, path, preds, quarantine, ckpt)
    batch = B.score_lines(FR.load_model(path), table)
    assert spark_rows(SC.scored_rows(spark, preds)) == spark_rows(batch)
    assert [(r["sampling_event_id"], r["reason"]) for r in SC.quarantined_rows(spark, quarantine).collect()] == [
        ("BAD", "short_row")
    ]


def test_stream_latest_readings_is_safe_under_replay(spark, workdir):
    """A merge that stops before it is published, and one that is applied twice, leave the table as one run gives it."""
    import datetime as dt

    from grackle.plans.weather import current_readings, upsert_readings
    from grackle.sources.readings import TABLE_SCHEMA

    rows = [("S%d" % (i % 5), "19120101", "TMAX", i, None, None, None, None, "f", dt.datetime(2020, 1, 1 + i * 7 % 20)) for i in range(20)]
    df = spark.createDataFrame(rows, TABLE_SCHEMA)
    source, store, ckpt = f"{workdir}/src", f"{workdir}/store", f"{workdir}/ckpt"
    df.where("value < 12").repartition(3).write.mode("append").parquet(source)
    SR.stream_latest_readings(spark, source, store, ckpt)
    W.latest_readings(df.where("value >= 12")).write.parquet(f"{store}/delta-unpublished")
    upsert_readings(spark, df.where("value < 12"), store)
    df.where("value >= 12").write.mode("append").parquet(source)
    SR.stream_latest_readings(spark, source, store, ckpt)
    assert spark_rows(current_readings(spark, store)) == spark_rows(W.latest_readings(df))
