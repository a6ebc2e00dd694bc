import datetime as dt
from datetime import date, timedelta

from helpers import duck, spark_rows, sql_rows
from grackle.operators import weather as W
from grackle.plans import weather as PWt
from grackle.sources.readings import TABLE_SCHEMA

T0 = dt.datetime(2020, 1, 1)


def _readings(spark, rows):
    full = [
        (s, ymd, el, v, None, None, None, None, "1912.csv.gz", T0 + dt.timedelta(hours=h))
        for (s, ymd, el, v, h) in rows
    ]
    return spark.createDataFrame(full, TABLE_SCHEMA)


BASIC = [
    ("ST1", "19130101", "TMAX", 60, 0),
    ("ST1", "19120101", "TMAX", 100, 0),
    ("ST1", "19120102", "TMAX", 200, 0),
    ("ST1", "19120101", "TMIN", -50, 0),
    ("ST2", "19120101", "TMIN", 10, 0),
    ("ST3", "19120101", "PRCP", 5, 0),
    ("st1", "19120101", "TMAX", None, 0),
]


def test_station_means(spark):
    df = _readings(spark, BASIC)
    tmax = {r["station"]: r["mean_tmax"] for r in W.station_mean_tmax(df).collect()}
    assert tmax == {"ST1": 120.0, "st1": None}
    temps = {r["station"]: (r["mean_tmin"], r["mean_tmax"]) for r in W.station_mean_temps(df).collect()}
    assert temps == {"ST1": (-50.0, 120.0), "ST2": (10.0, None), "st1": (None, None)}


def test_yearly_series_in_order(spark):
    series = {r["station"]: [tuple(x) for x in r["series"]] for r in W.station_yearly_temps(_readings(spark, BASIC)).collect()}
    assert series["ST1"] == [(1912, -50.0, 150.0), (1913, None, 60.0)]
    assert series["ST2"] == [(1912, 10.0, None)]


def test_quarantine_reasons(spark):
    rows = [
        ("A", "19120230", "TMAX", 1, 0),   # no such day
        ("A", "1912011", "TMAX", 1, 0),    # seven digits
        ("A", "19120101", "TMAX", None, 0),
        ("A", "19120102", "TMAX", 5, 0),
        ("A", "19120102", "TMAX", 5, 0),
        ("A", "19120102", "TMAX", 5, 0),
        ("A", "19120102", "TMAX", 6, 1),   # a correction, not a copy
    ]
    got = sorted((r["ymd"], r["reason"]) for r in W.readings_quarantine(_readings(spark, rows)).collect())
    assert got == sorted([("1912011", "bad_date"), ("19120101", "null_value"), ("19120102", "duplicate"),
                          ("19120102", "duplicate"), ("19120230", "bad_date")])


def test_upsert_is_idempotent_and_order_free(spark, workdir):
    rows = [
        ("A", "19120101", "TMAX", 5, 0),
        ("A", "19120101", "TMAX", 7, 2),
        ("A", "19120101", "TMAX", None, 2),
        ("B", "19120101", "TMIN", 1, 1),
    ]
    a, b = _readings(spark, rows[:2]), _readings(spark, rows[2:])
    s1, s2 = f"{workdir}/one", f"{workdir}/two"
    PWt.upsert_readings(spark, a, s1)
    PWt.upsert_readings(spark, b, s1)
    first = spark_rows(PWt.upsert_readings(spark, b, s1))
    PWt.upsert_readings(spark, b, s2)
    second = spark_rows(PWt.upsert_readings(spark, a, s2))
    s3 = f"{workdir}/three"
    PWt.upsert_readings(spark, a, s3, compact_every=0)
    PWt.upsert_readings(spark, b, s3, compact_every=0)
    third = spark_rows(PWt.upsert_readings(spark, a, s3, compact_every=0))
    assert first == second == third
    values = {r[0]: r[3] for r in first}
    assert values == {"A": 7, "B": 1}


def test_reports_match_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duck(folder, ["station_readings"])
    checks = [
        (PWt.station_mean_tmax, PWt.STATION_MEAN_TMAX_SQL),
        (PWt.station_mean_temps, PWt.STATION_MEAN_TEMPS_SQL),
        (PWt.station_yearly_temps, PWt.STATION_YEARLY_TEMPS_SQL),
        (PWt.reading_conflicts, PWt.READING_CONFLICTS_SQL),
        (PWt.upsert_latest_readings, PWt.UPSERT_LATEST_READINGS_SQL),
        (PWt.readings_quarantine, PWt.READINGS_QUARANTINE_SQL),
        (PWt.station_monthly_anomalies, PWt.STATION_MONTHLY_ANOMALIES_SQL),
        (PWt.heat_waves, PWt.HEAT_WAVES_SQL),
        (PWt.warming_trends, PWt.WARMING_TRENDS_SQL),
    ]
    for query, sql in checks:
        assert spark_rows(query(spark, folder)) == sql_rows(con, sql), query.__name__


def test_csv_job_reads_headerless_files(spark, workdir):
    path = f"{workdir}/1912.csv"
    with open(path, "w") as fh:
        fh.write("ST1,19120101,TMAX,100,,,,\nST1,19120102,TMAX,200,,,,\nST1,19120101,TMIN,-50,,,,\n")
    out = PWt.mean_temps_job(spark, path, f"{workdir}/out")
    assert [tuple(r) for r in out.collect()] == [("ST1", -50.0, 150.0)]
    text = spark.read.text(f"{workdir}/out").collect()
    assert [r["value"] for r in text] == ["ST1,-50.0,150.0"]


def test_monthly_anomalies(spark):
    """Late corrections apply, flagged and undated readings do not count, and a lone year is usual."""
    rows = [
        ("A", "19120101", "TMAX", 10, 0), ("A", "19120102", "TMAX", 30, 0), ("A", "19130105", "TMAX", 40, 0),
        ("A", "19130105", "TMAX", 50, 1), ("A", "19130205", "TMAX", 7, 0), ("A", "19120230", "TMAX", 99, 0),
        ("A", "1912013", "TMAX", 99, 0), ("A", "19140101", "TMAX", 8, 0), ("A", "19140101", "TMAX", None, 1), ("A", "19120101", "TAVG", 1, 0),
    ]
    found = W.monthly_anomalies(W.latest_readings(_readings(spark, rows + rows))).collect()
    assert sorted(tuple(r) for r in found) == [
        ("A", "TMAX", 1912, 1, 2, 20.0, 35.0, -15.0), ("A", "TMAX", 1913, 1, 1, 50.0, 35.0, 15.0), ("A", "TMAX", 1913, 2, 1, 7.0, 7.0, 0.0),
    ]


def test_null_flag_is_below_an_empty_one(spark):
    rows = [("A", "19120101", "TMAX", 5, flag, None, None, None, "f", T0) for flag in (None, "")]
    for order in (rows, rows[::-1]):
        df = spark.createDataFrame(order, TABLE_SCHEMA).coalesce(1)
        assert [r["m_flag"] for r in W.latest_readings(df).collect()] == [""]


def test_heat_waves(spark):
    """A wave goes on over the new year and ends at a day without a reading."""
    days = [date(1990 + n, 1, 1) + timedelta(d) for n in range(30) for d in (*range(15), *range(350, 365))]
    hot = [date(2000, 12, 30) + timedelta(d) for d in (0, 1, 2, 3, 5, 6)]
    rows = [("A", d.strftime("%Y%m%d"), "TMAX", 100 if d in hot else 10, 0) for d in {*days, *hot} - {date(2001, 1, 3)}]
    found = W.heat_waves(W.latest_readings(_readings(spark, rows + rows))).collect()
    assert [tuple(r) for r in found] == [("A", date(2000, 12, 30), date(2001, 1, 2), 4, 100, 360)]
    assert not W.heat_waves(W.latest_readings(_readings(spark, []))).collect()


def test_warming_trends(spark):
    """Only the same month of different years is compared, and one odd year does not move the trend."""
    values = {1950: 10, 1951: 11, 1952: 12, 1953: 900, 1954: 14, 1955: 14}
    rows = [("A", f"{y}0301", "TMIN", v, 0) for y, v in values.items()] + [("A", "19500401", "TMIN", 500, 0), ("B", "19500401", "TMIN", 5, 0)]
    found = W.warming_trends(W.monthly_anomalies(W.latest_readings(_readings(spark, rows)))).collect()
    slopes = sorted((values[b] - values[a]) / (b - a) for a in values for b in values if a < b)
    assert [tuple(r)[:7] for r in found] == [("A", "TMIN", 1950, 1955, 15, 12, 2)]
    assert abs(found[0]["trend"] - 10 * slopes[7]) < 1e-6
