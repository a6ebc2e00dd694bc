import collections


from helpers import duck, spark_rows, sql_rows
from grackle.operators import words as WD
from grackle.plans import words as PW


def _lines(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def test_token_rules(spark):
    lines = ["The zones  the zones.", "the $1,500", "", " \t\f ", "a b\r", "x\ty\nz"]
    got = {r["word"]: r["count"] for r in WD.word_count(_lines(spark, lines)).collect()}
    assert got == {
        "The": 1, "zones": 1, "the": 2, "zones.": 1, "$1,500": 1,
        "a b": 1, "x": 1, "y": 1, "z": 1,
    }


def test_repeated_lines_count_twice(spark):
    got = {r["word"]: r["count"] for r in WD.word_count(_lines(spark, ["a b", "a b"])).collect()}
    assert got == {"a": 2, "b": 2}


def test_word_count_matches_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duck(folder, ["text_lines"])
    assert spark_rows(PW.word_count(spark, folder)) == sql_rows(con, PW.WORD_COUNT_SQL)
    assert spark_rows(PW.top_words(spark, folder)) == sql_rows(con, PW.TOP_WORDS_SQL)


def test_word_count_documents_matches_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duck(folder, ["documents"])
    assert spark_rows(PW.word_count_documents(spark, folder)) == sql_rows(con, PW.WORD_COUNT_DOCUMENTS_SQL)


def test_approx_distinct_within_two_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = PW.word_count(spark, folder)
    distinct = exact.count()
    tokens = exact.groupBy().sum("count").first()[0]
    row = PW.approx_distinct_words(spark, folder).first()
    assert abs(row["distinct_words"] - distinct) <= 0.02 * distinct
    assert row["tokens"] == tokens


def test_heavy_hitters_against_exact_counts(spark):
    # A made-up skewed stream: few frequent words, a long tail of rare ones.
    words = []
    for i in range(1, 3000):
        words += [f"w{i}"] * max(1, 4000 // i)
    lines = [" ".join(words[k:k + 25]) for k in range(0, len(words), 25)]
    df = _lines(spark, lines).repartition(6)
    total = len(words)
    truth = collections.Counter(words)
    got = {r["word"]: r["estimate"] for r in WD.heavy_hitters(df, share=0.01).collect()}
    for w, c in truth.items():
        if c >= 0.01 * total:
            assert w in got
        if c < 0.005 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - truth[w]) <= total / 301 + 1e-9
