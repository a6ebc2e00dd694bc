"""Per-station temperature summaries over daily readings.

Readings are (station, ymd, element, value, ..., loaded_at).  Values are
in tenths of a degree and are averaged as given: no unit conversion, no
quality filter, repeated rows counted each time.  Every summary is one
``groupBy`` with partial aggregation; a station holding a third of all rows
costs one partial (sum, count) per task, not a third of the rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEMPERATURES = ("TMIN", "TMAX")


def station_mean_tmax(readings: DataFrame) -> DataFrame:
    """(station, mean_tmax) for stations with at least one TMAX row."""
    return (
        readings.filter(F.col("element") == "TMAX")
        .groupBy("station")
        .agg(F.avg("value").alias("mean_tmax"))
    )


def station_mean_temps(readings: DataFrame) -> DataFrame:
    """(station, mean_tmin, mean_tmax) in one pass over TMIN and TMAX rows."""
    temps = readings.filter(F.col("element").isin(*TEMPERATURES))
    return temps.groupBy("station").agg(
        F.avg(F.when(F.col("element") == "TMIN", F.col("value"))).alias("mean_tmin"),
        F.avg(F.when(F.col("element") == "TMAX", F.col("value"))).alias("mean_tmax"),
    )


SERIES_TYPE = "array<struct<year:int,mean_tmin:double,mean_tmax:double>>"


def station_yearly_temps(readings: DataFrame, year: F.Column | None = None) -> DataFrame:
    """(station, series): yearly (year, mean_tmin, mean_tmax) in year order.

    The per-year means are aggregated first; only one small struct per
    station and year is then gathered and sorted per station.
    """
    if year is None:
        year = F.substring("ymd", 1, 4).try_cast("int")
    temps = readings.filter(F.col("element").isin(*TEMPERATURES)).withColumn("year", year)
    yearly = temps.groupBy("station", "year").agg(
        F.avg(F.when(F.col("element") == "TMIN", F.col("value"))).alias("mean_tmin"),
        F.avg(F.when(F.col("element") == "TMAX", F.col("value"))).alias("mean_tmax"),
    )
    return yearly.groupBy("station").agg(
        F.sort_array(F.collect_list(F.struct("year", "mean_tmin", "mean_tmax")))
        .cast(SERIES_TYPE)
        .alias("series")
    )


def reading_conflicts(readings: DataFrame) -> DataFrame:
    """Station days whose element has two or more distinct non-null values."""
    grouped = readings.groupBy("station", "ymd", "element").agg(
        F.sort_array(F.collect_set("value")).alias("values"),
        F.count("*").alias("rows"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return grouped.filter(F.size("values") >= 2)


def valid_ymd(col: str = "ymd") -> F.Column:
    """True when the text is eight digits forming a real calendar date."""
    parsed = F.try_to_timestamp(F.col(col), F.lit("yyyyMMdd"))
    return F.col(col).rlike("^[0-9]{8}$") & parsed.isNotNull() & (
        F.date_format(parsed, "yyyyMMdd") == F.col(col)
    )


def readings_quarantine(readings: DataFrame) -> DataFrame:
    """Rows the temperature jobs cannot use or would count twice, with a reason.

    Reasons in order: 'bad_date', 'null_value', 'duplicate' (every copy
    beyond the first of a row identical in all columns).  Copies are
    counted per group of identical rows, with no row ordering needed.
    """
    cols = readings.columns
    reason = (
        F.when(~F.coalesce(valid_ymd("ymd"), F.lit(False)), F.lit("bad_date"))
        .when(F.col("value").isNull(), F.lit("null_value"))
    )
    flagged = readings.withColumn("reason", reason)
    bad = flagged.filter(F.col("reason").isNotNull())
    copies = (
        flagged.filter(F.col("reason").isNull())
        .groupBy(*cols)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    dups = copies.select(
        *cols,
        F.explode(F.sequence(F.lit(2), F.col("copies"))).alias("copy"),
    ).withColumn("reason", F.lit("duplicate"))
    out = ["station", "ymd", "element", "value", "loaded_at", "reason"]
    return bad.select(*out).unionByName(dups.select(*out))


LATEST_COLUMNS = [
    "station", "ymd", "element", "value", "m_flag", "q_flag", "s_flag", "obs_time", "loaded_at",
]


def latest_readings(readings: DataFrame) -> DataFrame:
    """One row per (station, ymd, element): the most recently loaded one.

    Among rows loaded at the same time, the greatest value wins, then the
    greatest flags and observation time; null is below everything, so the
    choice never depends on input order.  ``max_by`` over a struct key picks the row in
    one partial aggregate per group, without sorting the group.
    """
    key = F.struct(
        F.col("loaded_at"),
        F.col("value").isNotNull().alias("has_value"),
        F.col("value"),
        "m_flag",
        "q_flag",
        "s_flag",
        "obs_time",
    )
    payload = F.struct("value", "m_flag", "q_flag", "s_flag", "obs_time", "loaded_at")
    picked = readings.groupBy("station", "ymd", "element").agg(F.max_by(payload, key).alias("p"))
    return picked.select("station", "ymd", "element", "p.*").select(*LATEST_COLUMNS)


def daily_temperatures(latest: DataFrame) -> DataFrame:
    """The TMAX and TMIN readings that have a value, no quality flag and a valid date, which is added as ``day``.

    ``latest`` holds one reading per station, day and element.
    """
    eight_digits = F.when(F.col("ymd").rlike("\\A[0-9]{8}\\z"), F.col("ymd"))
    return latest.where(
        F.col("element").isin(*TEMPERATURES) & F.col("value").isNotNull() & (F.trim(F.coalesce("q_flag", F.lit(""))) == "")
    ).withColumn("day", F.try_to_date(eight_digits, "yyyyMMdd")).where("day is not null")


def monthly_anomalies(latest: DataFrame) -> DataFrame:
    """How far each station's months lie from what is usual there in that month of the year.

    Counts the readings of ``daily_temperatures``.  ``normal`` is the mean over
    all years of the monthly means, so each year weighs the same.  Returns
    (station, element, year, month, readings, mean_value, normal, anomaly) in
    the readings' own unit.
    """
    place = ["station", "element", F.month("day").alias("month")]
    months = daily_temperatures(latest).groupBy(*place, F.year("day").alias("year")).agg(
        F.count("*").alias("readings"), F.avg("value").alias("mean_value")
    )
    usual = F.avg("mean_value").over(Window.partitionBy("station", "element", "month"))
    return months.withColumn("normal", usual).select(
        "station", "element", "year", "month", "readings", "mean_value", "normal", (F.col("mean_value") - F.col("normal")).alias("anomaly")
    )


#: Calendar days, 29 February included, and how many on either side of a day count as its time of year.
CALENDAR_DAYS = 366
SEASON_DAYS = 7

#: Successive hot days that make a heat wave.
WAVE_DAYS = 3


def usual_limits(days: DataFrame) -> DataFrame:
    """(station, calendar_day, usual): the least value that nine tenths of the readings near that calendar day don't exceed.

    ``days`` has station, calendar_day and value.  Equal values are counted
    before they are copied to the days around them, so the work depends on a
    station's distinct values, not on its years.
    """
    counted = days.groupBy("station", "calendar_day", "value").agg(F.count("*").alias("readings"))
    near = F.explode(F.sequence(F.lit(-SEASON_DAYS), F.lit(SEASON_DAYS)))
    target = F.pmod(F.col("calendar_day") - 1 + F.col("shift"), F.lit(CALENDAR_DAYS)) + 1
    spread = counted.withColumn("shift", near).groupBy("station", target.alias("calendar_day"), "value").agg(
        F.sum("readings").alias("readings")
    )
    season = Window.partitionBy("station", "calendar_day")
    up_to = season.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = spread.withColumn("reached", F.sum("readings").over(up_to)).withColumn("total", F.sum("readings").over(season))
    return shares.where("10 * reached >= 9 * total").groupBy("station", "calendar_day").agg(F.min("value").alias("usual"))


def heat_waves(latest: DataFrame) -> DataFrame:
    """Runs of three or more successive days that were unusually hot for the station and the time of year.

    A day is hot if its TMAX lies above the limit of ``usual_limits``.  A day
    without a reading ends a run; a new year doesn't.  Returns (station,
    first_date, last_date, days, peak, excess), the last two in the readings' own unit.
    """
    in_leap_year = F.make_date(F.lit(2000), F.month("day"), F.dayofmonth("day"))
    days = daily_temperatures(latest).where("element = 'TMAX'").select(
        "station", "day", "value", F.dayofyear(in_leap_year).alias("calendar_day")
    )
    hot = days.join(usual_limits(days), ["station", "calendar_day"]).where("value > usual")
    place = F.row_number().over(Window.partitionBy("station").orderBy("day"))
    # Successive days have the same difference between date and place.
    runs = hot.withColumn("start", F.date_sub("day", place)).groupBy("station", "start").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.count("*").cast("int").alias("days"),
        F.max("value").alias("peak"), F.sum(F.col("value") - F.col("usual")).alias("excess"),
    )
    return runs.where(F.col("days") >= WAVE_DAYS).drop("start")


def warming_trends(months: DataFrame) -> DataFrame:
    """How fast each station becomes warmer: the median slope between the same month of any two years.

    ``months`` comes from ``monthly_anomalies``.  Returns (station, element,
    first_year, last_year, pairs, rising, falling, trend); ``trend`` is for ten
    years.  A station has one row for each year and calendar month, so its
    pairs are bounded by the years on record, however many readings there are.
    """
    total = F.round(F.col("mean_value") * F.col("readings")).cast("long")
    rows = months.select("station", "element", "month", "year", "mean_value", "readings", total.alias("total"))
    years = rows.groupBy("station", "element", "month").agg(
        F.sort_array(F.collect_list(F.struct("year", "mean_value", "readings", "total"))).alias("years")
    )
    earlier = years.select("station", "element", "years", F.posexplode("years").alias("at", "a"))
    pairs = earlier.select(
        "station", "element", "a", F.explode(F.slice("years", F.col("at") + 2, F.size("years"))).alias("b")
    )
    # Means are compared as fractions, as equal ones may differ in their last digit.
    change = F.col("b.total") * F.col("a.readings") - F.col("a.total") * F.col("b.readings")
    slope = F.when(change == 0, 0.0).otherwise(
        (F.col("b.mean_value") - F.col("a.mean_value")) / (F.col("b.year") - F.col("a.year"))
    )
    return pairs.groupBy("station", "element").agg(
        F.min("a.year").alias("first_year"), F.max("b.year").alias("last_year"), F.count("*").alias("pairs"),
        F.count_if(change > 0).alias("rising"), F.count_if(change < 0).alias("falling"), (10 * F.median(slope)).alias("trend"),
    )
