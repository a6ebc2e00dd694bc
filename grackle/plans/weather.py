"""Station temperature jobs and reports.

Jobs take an input path (headerless CSV files or a Parquet table) and an
output path and write text lines; reports take (spark, folder) and read
``<folder>/station_readings.parquet``.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grackle.operators import weather as W
from grackle.session import append_marker, cut_lineage, latest_marker, markers, scratch_folder, table_path
from grackle.sources.readings import read_readings
from grackle.sources.sinks import write_lines


# DuckDB statements of the exact reports, over tables registered by name.
STATION_MEAN_TMAX_SQL = """
SELECT station, avg(value) AS mean_tmax FROM station_readings WHERE element = 'TMAX' GROUP BY station
"""

STATION_MEAN_TEMPS_SQL = """
SELECT station,
       avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
       avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax
FROM station_readings WHERE element IN ('TMIN', 'TMAX') GROUP BY station
"""

STATION_YEARLY_TEMPS_SQL = """
WITH y AS (
  SELECT station, TRY_CAST(substr(ymd, 1, 4) AS INTEGER) AS year,
         avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
         avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax
  FROM station_readings WHERE element IN ('TMIN', 'TMAX') GROUP BY ALL
)
SELECT station, list({'year': year, 'mean_tmin': mean_tmin, 'mean_tmax': mean_tmax} ORDER BY year) AS series
FROM y GROUP BY station
"""

READING_CONFLICTS_SQL = """
SELECT station, ymd, element,
       list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)) AS values,
       count(*) AS rows, max(loaded_at) AS last_loaded
FROM station_readings GROUP BY station, ymd, element
HAVING count(DISTINCT value) >= 2
"""

UPSERT_LATEST_READINGS_SQL = """
SELECT station, ymd, element, value, m_flag, q_flag, s_flag, obs_time, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY station, ymd, element
    ORDER BY loaded_at DESC, value DESC NULLS LAST, m_flag DESC NULLS LAST, q_flag DESC NULLS LAST,
             s_flag DESC NULLS LAST, obs_time DESC NULLS LAST) AS pick
  FROM station_readings)
WHERE pick = 1
"""

READINGS_QUARANTINE_SQL = """
WITH r AS (
  SELECT *,
    CASE WHEN NOT coalesce(regexp_full_match(ymd, '[0-9]{8}')
                  AND strftime(try_strptime(ymd, '%Y%m%d'), '%Y%m%d') = ymd, false) THEN 'bad_date'
         WHEN value IS NULL THEN 'null_value' END AS first_reason
  FROM station_readings
), d AS (
  SELECT *, row_number() OVER (
    PARTITION BY station, ymd, element, value, m_flag, q_flag, s_flag, obs_time, source_file, loaded_at) AS copy
  FROM r WHERE first_reason IS NULL
)
SELECT station, ymd, element, value, loaded_at, first_reason AS reason FROM r WHERE first_reason IS NOT NULL
UNION ALL
SELECT station, ymd, element, value, loaded_at, 'duplicate' AS reason FROM d WHERE copy > 1
"""


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_readings(spark, table_path(folder, "station_readings"))


# ------------------------------------------------------------------ jobs


def mean_tmax_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write one ``station,mean_tmax`` line per station, sorted by station."""
    result = cut_lineage(W.station_mean_tmax(read_readings(spark, input_path)))
    write_lines(result, output_path, ["station", "mean_tmax"], ",", ["station"])
    return result


def mean_temps_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write one ``station,mean_tmin,mean_tmax`` line per station."""
    result = cut_lineage(W.station_mean_temps(read_readings(spark, input_path)))
    write_lines(result, output_path, ["station", "mean_tmin", "mean_tmax"], ",", ["station"])
    return result


def yearly_temps_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write one line per station with its years in order.

    Line format: ``station`` then ``, (year, mean_tmin, mean_tmax)`` per
    year; a missing mean is written as ``null``.
    """
    result = cut_lineage(W.station_yearly_temps(read_readings(spark, input_path)))
    item = F.transform(
        "series",
        lambda s: F.concat(
            F.lit("("),
            s["year"].cast("string"),
            F.lit(", "),
            F.coalesce(s["mean_tmin"].cast("string"), F.lit("null")),
            F.lit(", "),
            F.coalesce(s["mean_tmax"].cast("string"), F.lit("null")),
            F.lit(")"),
        ),
    )
    text = result.select("station", F.array_join(item, ", ").alias("years"))
    write_lines(text, output_path, ["station", "years"], ", ", ["station"])
    return result


# --------------------------------------------------------------- reports


def station_mean_tmax(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Mean TMAX per station over all readings as given."""
    out = output or scratch_folder(spark, "mean-tmax")
    return mean_tmax_job(spark, table_path(folder, "station_readings"), out)


def station_mean_temps(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Mean TMIN and TMAX per station in one pass."""
    out = output or scratch_folder(spark, "mean-temps")
    return mean_temps_job(spark, table_path(folder, "station_readings"), out)


def station_yearly_temps(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Yearly mean TMIN/TMAX series per station, in year order."""
    out = output or scratch_folder(spark, "yearly-temps")
    return yearly_temps_job(spark, table_path(folder, "station_readings"), out)


def reading_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Station days with two or more distinct values for one element."""
    return W.reading_conflicts(_readings(spark, folder))


def readings_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Readings set aside with their first reason; written to their own table."""
    out = output or scratch_folder(spark, "readings-quarantine")
    W.readings_quarantine(_readings(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- upsert


COMPACT_EVERY = 16

_LATEST_SCHEMA = (
    "station string, ymd string, element string, value int, m_flag string, q_flag string, "
    "s_flag string, obs_time string, loaded_at timestamp"
)


def _reading_layers(spark: SparkSession, store: str) -> list[str]:
    deltas = markers(spark, store, "delta")
    compacted = latest_marker(spark, store, "compacted")
    if compacted is None:
        return [f"{store}/{d}" for d in deltas]
    name, covered = compacted.split()
    return [f"{store}/{name}"] + [f"{store}/{d}" for d in deltas[int(covered):]]


def current_readings(spark: SparkSession, store: str) -> DataFrame:
    """One row per (station, ymd, element): the latest loaded over all layers."""
    layers = _reading_layers(spark, store)
    if not layers:
        return spark.createDataFrame([], _LATEST_SCHEMA)
    return W.latest_readings(spark.read.schema(_LATEST_SCHEMA).parquet(*layers))


def upsert_readings(
    spark: SparkSession, batch: DataFrame, store: str, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Merge a batch of readings into the current-readings table at ``store``.

    The table keeps one row per (station, ymd, element): the latest loaded.
    Each batch appends one layer holding its own latest row per key, so a
    merge costs in proportion to the batch; the current table picks the
    latest row per key over all layers.  The pick is a maximum over a total
    order, so batches may arrive in any order and a batch applied twice
    changes nothing.  Every ``compact_every`` layers are folded into one.
    Nothing is overwritten or deleted.
    """
    name = f"delta-{uuid.uuid4().hex[:12]}"
    W.latest_readings(batch.select(*W.LATEST_COLUMNS)).write.parquet(f"{store}/{name}")
    append_marker(spark, store, "delta", name)
    layers = _reading_layers(spark, store)
    if len(layers) > compact_every:
        covered = len(markers(spark, store, "delta"))
        folded = f"compacted-{uuid.uuid4().hex[:12]}"
        current_readings(spark, store).write.parquet(f"{store}/{folded}")
        append_marker(spark, store, "compacted", f"{folded} {covered}")
    return current_readings(spark, store)


def upsert_latest_readings(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge every reading into a fresh current-readings table."""
    path = store or scratch_folder(spark, "latest-readings")
    return upsert_readings(spark, _readings(spark, folder), path)


def station_monthly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """How much warmer or colder each station's months were than usual, late corrections applied."""
    return W.monthly_anomalies(W.latest_readings(_readings(spark, folder)))


def heat_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's heat waves, late corrections applied."""
    return W.heat_waves(cut_lineage(W.latest_readings(_readings(spark, folder))))


def warming_trends(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each station has become warmer or colder over the years."""
    return W.warming_trends(station_monthly_anomalies(spark, folder))


_DAYS_SQL = """
WITH latest AS (
  SELECT * FROM station_readings
  QUALIFY row_number() OVER (PARTITION BY station, ymd, element
    ORDER BY loaded_at DESC, value DESC NULLS LAST, m_flag DESC NULLS LAST, q_flag DESC NULLS LAST,
      s_flag DESC NULLS LAST, obs_time DESC NULLS LAST) = 1
), days AS (
  SELECT station, element, value,
    CASE WHEN regexp_full_match(ymd, '[0-9]{8}') THEN CAST(try_strptime(ymd, '%Y%m%d') AS DATE) END AS day
  FROM latest
  WHERE element IN ('TMAX', 'TMIN') AND value IS NOT NULL AND trim(coalesce(q_flag, '')) = ''
)"""

_MONTHS_SQL = _DAYS_SQL + """, months AS (
  SELECT station, element, CAST(year(day) AS INT) AS year, CAST(month(day) AS INT) AS month,
    count(*) AS readings, avg(value) AS mean_value, sum(value) AS total
  FROM days WHERE day IS NOT NULL GROUP BY ALL
)
"""

STATION_MONTHLY_ANOMALIES_SQL = _MONTHS_SQL + """
SELECT * EXCLUDE (total), avg(mean_value) OVER w AS normal, mean_value - avg(mean_value) OVER w AS anomaly
FROM months WINDOW w AS (PARTITION BY station, element, month)
"""

WARMING_TRENDS_SQL = _MONTHS_SQL + """
SELECT a.station, a.element, min(a.year) AS first_year, max(b.year) AS last_year, count(*) AS pairs,
  count(*) FILTER (WHERE b.total * a.readings > a.total * b.readings) AS rising,
  count(*) FILTER (WHERE b.total * a.readings < a.total * b.readings) AS falling,
  10 * median((b.mean_value - a.mean_value) / (b.year - a.year)) AS trend
FROM months a JOIN months b ON a.station = b.station AND a.element = b.element AND a.month = b.month AND a.year < b.year
GROUP BY a.station, a.element
"""

HEAT_WAVES_SQL = _DAYS_SQL + """, highs AS (
  SELECT station, day, value, dayofyear(make_date(2000, month(day), day(day))) AS calendar_day
  FROM days WHERE element = 'TMAX' AND day IS NOT NULL
), limits AS (
  SELECT t.station, t.calendar_day, list_sort(list(h.value))[(9 * count(*) + 9) // 10] AS usual
  FROM (SELECT DISTINCT station, calendar_day FROM highs) t JOIN highs h ON t.station = h.station
    AND least(abs(t.calendar_day - h.calendar_day), 366 - abs(t.calendar_day - h.calendar_day)) <= 7
  GROUP BY ALL
), hot AS (
  SELECT station, day, value, usual, day - CAST(row_number() OVER (PARTITION BY station ORDER BY day) AS INT) AS start
  FROM highs JOIN limits USING (station, calendar_day) WHERE value > usual
)
SELECT station, min(day) AS first_date, max(day) AS last_date, CAST(count(*) AS INT) AS days,
  max(value) AS peak, CAST(sum(value - usual) AS BIGINT) AS excess
FROM hot GROUP BY station, start HAVING count(*) >= 3
"""


def main(argv: list[str]) -> None:
    """``spark-submit --py-files grackle.zip grackle/plans/weather.py <tmax|temps|yearly> <input> <output>``."""
    if len(argv) != 3:
        raise SystemExit("usage: weather <tmax|temps|yearly> <input> <output>")
    spark = SparkSession.builder.appName("station-temperatures").getOrCreate()
    jobs = {"tmax": mean_tmax_job, "temps": mean_temps_job, "yearly": yearly_temps_job}
    jobs[argv[0]](spark, argv[1], argv[2])


if __name__ == "__main__":
    main(sys.argv[1:])
