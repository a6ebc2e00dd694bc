"""Wide checklist lines to labels and features.

A checklist line is a CSV record of 1,102 comma-separated fields with no
quoting.  Field 0 is the sampling event id, field 26 the count of the
target species (an integer or ``X``) and 71 fields are site covariates used
as model features.  Everything here is one narrow ``select`` per line: the
line is split once and the 71 fields are checked and cast by JVM
expressions, so a table of any width stays in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grackle.functions.text import DECIMAL_PATTERN

N_FIELDS = 1102
ID_POSITION = 0
COUNT_POSITION = 26

# CSV positions of the 71 features, in vector-slot order: population and
# housing (955-957), elevation (959), the two region codes (960, 962),
# temperature classes, precipitation, snow and land-cover shares
# (963-1015) and the distance classes (1090-1101).
FEATURE_POSITIONS = (
    [955, 956, 957, 959, 960]
    + list(range(962, 1016))
    + list(range(1090, 1102))
)

# Vector slots that are categorical, each with ten levels 0-9: the three
# temperature classes and the twelve distance classes.
CATEGORICAL_SLOTS = [6, 7, 8] + list(range(59, 71))
LEVELS = 10

# A label is 'X' or an integer; it is positive when above 0.
POSITIVE_COUNT = "^\\+?0*[1-9][0-9]*$"
INTEGER_COUNT = "^[+-]?[0-9]+$"


def split_fields(lines: DataFrame, source: str | None = None) -> DataFrame:
    """read_checklists rows from (file_name, line_no, line) rows.

    The header (line 0 of each file) gives no row.  Fields are split at
    every comma; a field beyond the end of a short line is null.
    """
    # Spark moves later filters below a plain column and then splits the line anew for each field they test; not below explode.
    fields = F.explode(F.array(F.split(F.col("line"), ",", -1)))
    body = lines.filter(F.col("line_no") != 0).select(
        "file_name", "line_no", "line", fields.alias("f")
    )

    def at(p: int) -> F.Column:
        return F.try_element_at(F.col("f"), F.lit(p + 1))

    return body.select(
        F.lit(source).cast("string").alias("source"),
        "file_name",
        "line_no",
        F.size("f").cast("int").alias("n_fields"),
        at(ID_POSITION).alias("sampling_event_id"),
        at(COUNT_POSITION).alias("count_raw"),
        F.array(*[at(p) for p in FEATURE_POSITIONS]).alias("raw_features"),
        "line",
    )


def read_checklists(labeled: DataFrame, unlabeled: DataFrame) -> DataFrame:
    """read_checklists rows of both tables, tagged with the table name."""
    return split_fields(labeled, "bird_checklists").unionByName(
        split_fields(unlabeled, "bird_checklists_unlabeled")
    )


def label_expr(raw: str = "count_raw") -> F.Column:
    """1, 0 or null (not a label) for a raw count."""
    c = F.col(raw)
    return (
        F.when(c == "X", F.lit(1))
        .when(c.rlike(POSITIVE_COUNT), F.lit(1))
        .when(c.rlike(INTEGER_COUNT), F.lit(0))
    )


def presence_label(rows: DataFrame) -> DataFrame:
    """(file_name, line_no, sampling_event_id, label) for lines with a label."""
    return (
        rows.select("file_name", "line_no", "sampling_event_id", label_expr().alias("label"))
        .filter(F.col("label").isNotNull())
    )


def _clean(raw: F.Column) -> F.Column:
    """'?' -> 0.0; a decimal -> max(value, 0.0); anything else -> null."""
    value = raw.try_cast("double")
    return F.when(raw == "?", F.lit(0.0)).when(
        raw.rlike(DECIMAL_PATTERN), F.when(value > 0, value).otherwise(F.lit(0.0))
    )


def cleaned_array(raw: str = "raw_features") -> F.Column:
    """The 71 cleaned values (null where a value is invalid)."""
    return F.transform(F.col(raw), _clean)


def features_valid(features: str = "features") -> F.Column:
    """True when every value is present and every categorical slot is 0-9.

    One pass over the array, so the (wide) feature expression is referenced
    once.
    """
    cats = F.array(*[F.lit(s) for s in CATEGORICAL_SLOTS])

    def bad(x: F.Column, i: F.Column) -> F.Column:
        whole_level = (x >= 0) & (x <= LEVELS - 1) & (x == F.floor(x))
        return x.isNull() | (F.array_contains(cats, i) & ~whole_level)

    return ~F.array_contains(F.transform(F.col(features), bad), True)


def with_checks(rows: DataFrame) -> DataFrame:
    """Adds features (cleaned), label and the first failure reason."""
    checked = rows.select("*", cleaned_array().alias("features"), label_expr().alias("label"))
    checked = checked.select("*", features_valid().alias("features_ok"))
    labeled = F.col("source") == "bird_checklists"
    reason = (
        F.when(F.col("n_fields") < N_FIELDS, F.lit("short_row"))
        .when(labeled & F.col("label").isNull(), F.lit("bad_label"))
        .when(~F.col("features_ok"), F.lit("bad_feature"))
    )
    return checked.withColumn("reason", reason).drop("features_ok")


def rows_with_features(rows: DataFrame) -> DataFrame:
    """Lines that have all 1,102 fields and 71 valid features, with these added."""
    checked = rows.select("*", cleaned_array().alias("features"))
    return checked.filter((F.col("n_fields") >= N_FIELDS) & features_valid())


def clean_features(rows: DataFrame) -> DataFrame:
    """(source, file_name, line_no, sampling_event_id, features) of valid lines.

    A line is valid for features when it has all 1,102 fields and every
    feature value is valid.
    """
    return rows_with_features(rows).select(
        "source", "file_name", "line_no", "sampling_event_id", "features"
    )


def checklist_quarantine(rows: DataFrame) -> DataFrame:
    """Lines that cannot be used, with the first reason they fail."""
    return (
        with_checks(rows)
        .filter(F.col("reason").isNotNull())
        .select("source", "file_name", "line_no", "sampling_event_id", "reason")
    )


def valid_rows(rows: DataFrame) -> DataFrame:
    """Lines usable for training or scoring, with features and label."""
    return with_checks(rows).filter(F.col("reason").isNull())


def repeated_checklists(rows: DataFrame) -> DataFrame:
    """Sampling events on two or more lines of one table, and whether they agree."""
    return (
        rows.groupBy("source", "sampling_event_id")
        .agg(F.count("*").alias("lines"), F.count_distinct("line").alias("distinct_lines"))
        .filter(F.col("lines") >= 2)
    )


def feature_names(header_lines: DataFrame) -> DataFrame:
    """(slot, position, name) from the header line of the first file."""
    header = header_lines.filter(F.col("line_no") == 0).orderBy("file_name").limit(1)
    fields = F.split(F.col("line"), ",", -1)
    slots = F.array(
        *[
            F.struct(
                F.lit(slot).alias("slot"),
                F.lit(pos).alias("position"),
                F.try_element_at(fields, F.lit(pos + 1)).alias("name"),
            )
            for slot, pos in enumerate(FEATURE_POSITIONS)
        ]
    )
    return header.select(F.explode(slots).alias("s")).select("s.*")


def feature_summary(valid_labeled: DataFrame, names: DataFrame) -> DataFrame:
    """Per slot: missing and clipped counts, mean, min and max after cleaning.

    Each valid line contributes 71 (slot, raw, cleaned) rows; the grouping
    by slot pre-aggregates per task, so the shuffle carries at most 71 rows
    per task.
    """
    pairs = valid_labeled.select(
        F.posexplode(F.arrays_zip(F.col("raw_features").alias("raw"), F.col("features").alias("clean"))).alias(
            "slot", "v"
        )
    )
    stats = pairs.groupBy("slot").agg(
        F.count_if(F.col("v.raw") == "?").alias("missing"),
        F.count_if(F.col("v.raw").rlike(DECIMAL_PATTERN) & (F.col("v.raw").try_cast("double") < 0)).alias(
            "clipped"
        ),
        F.avg("v.clean").alias("mean"),
        F.min("v.clean").alias("min"),
        F.max("v.clean").alias("max"),
    )
    spark = valid_labeled.sparkSession
    slots = spark.createDataFrame(
        [(s, p) for s, p in enumerate(FEATURE_POSITIONS)], "slot int, position int"
    )
    named = slots.join(names.select("slot", "name"), "slot", "left")
    return named.join(stats, "slot", "left").select(
        "slot",
        "position",
        "name",
        F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
        F.coalesce("clipped", F.lit(0)).cast("long").alias("clipped"),
        "mean",
        "min",
        "max",
    )


MONTH_POSITION = 5
PROVINCE_POSITION = 9

#: First species column and their number.
SPECIES_POSITION = 19
N_SPECIES = 936

MONTH_NUMBER = "\\A\\+?0*([1-9]|1[0-2])\\z"


def species_calendar(lines: DataFrame) -> DataFrame:
    """Share of the checklists of each province and month that report a species.

    ``lines`` has file_name, line_no and line; line 0 of a file names its
    species.  Lines that are short, have no month from 1 to 12 or no province,
    or whose file has no header do not count.  Lines with the same id, province
    and month are one checklist.  Returns (province, month, species, reports,
    checklists, frequency).
    """
    fields = F.split("line", ",", -1)
    names = lines.where("line_no = 0").groupBy("file_name").agg(F.min("line").alias("line")).select(
        "file_name", F.slice(fields, SPECIES_POSITION + 1, N_SPECIES).alias("names")
    )
    rows = lines.where("line_no <> 0").select("file_name", fields.alias("f")).where(F.size("f") >= N_FIELDS).select(
        "file_name", F.col("f")[ID_POSITION].alias("id"), F.col("f")[PROVINCE_POSITION].alias("province"),
        F.col("f")[MONTH_POSITION].alias("month"), F.slice("f", SPECIES_POSITION + 1, N_SPECIES).alias("counts"),
    )
    usable = rows.where(F.col("month").rlike(MONTH_NUMBER) & ~F.col("province").isin("", "?")).withColumn(
        "month", F.col("month").cast("int")
    ).join(names, "file_name")
    reported = F.filter(F.arrays_zip("names", "counts"), lambda s: (s["counts"] == "X") | s["counts"].rlike(POSITIVE_COUNT))
    seen = usable.select("id", "province", "month", F.explode(reported["names"]).alias("species")).where("species is not null")
    reports = seen.distinct().groupBy("province", "month", "species").agg(F.count("*").alias("reports"))
    totals = usable.select("id", "province", "month").distinct().groupBy("province", "month").agg(F.count("*").alias("checklists"))
    return reports.join(totals, ["province", "month"]).withColumn("frequency", F.col("reports") / F.col("checklists"))
