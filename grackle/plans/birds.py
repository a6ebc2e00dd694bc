"""The presence classifier end to end, and its reports.

``classify_presence_job(spark, labeled, output, unlabeled)`` is the whole
job: read both checklist sources, quarantine unusable lines, split the
labeled lines 80/20, train the forest, print the held-out accuracy, save
the model under ``<output>_model/RandomForest``, reload it, score the
unlabeled lines and write one CSV sorted by id.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grackle.operators import checklists as C
from grackle.operators import forest as FR
from grackle.session import cut_lineage, scratch_folder, table_path
from grackle.sources.checklists import read_checklist_lines
from grackle.sources.sinks import write_csv_parts, write_csv_single

PREDICTION_HEADER = ["SAMPLING_EVENT_ID", "SAW_AGELAIUS_PHOENICEUS"]


def _positions_sql() -> str:
    return "[" + ", ".join(str(p) for p in C.FEATURE_POSITIONS) + "]"


def _checked_sql() -> str:
    """DuckDB rows of both checklist tables with label, features and reason."""
    cats = "[" + ", ".join(str(s) for s in C.CATEGORICAL_SLOTS) + "]"
    return f"""
WITH raw AS (
  SELECT 'bird_checklists' AS source, file_name, line_no, string_split(line, ',') AS f
  FROM bird_checklists WHERE line_no <> 0
  UNION ALL
  SELECT 'bird_checklists_unlabeled', file_name, line_no, string_split(line, ',')
  FROM bird_checklists_unlabeled WHERE line_no <> 0
), rows AS (
  SELECT source, file_name, line_no, len(f) AS n_fields, f[1] AS sampling_event_id, f[27] AS count_raw,
         list_transform({_positions_sql()}, lambda p: f[p + 1]) AS raw_features
  FROM raw
), cleaned AS (
  SELECT *,
    list_transform(raw_features, lambda x: CASE WHEN x = '?' THEN 0.0
        WHEN regexp_full_match(x, '{C.DECIMAL_PATTERN}') THEN greatest(CAST(x AS DOUBLE), 0.0) END) AS features,
    CASE WHEN count_raw = 'X' THEN 1 WHEN regexp_full_match(count_raw, '{C.POSITIVE_COUNT[1:-1]}') THEN 1
         WHEN regexp_full_match(count_raw, '{C.INTEGER_COUNT[1:-1]}') THEN 0 END AS label
  FROM rows
), checked AS (
  SELECT *,
    CASE WHEN n_fields < {C.N_FIELDS} THEN 'short_row'
         WHEN source = 'bird_checklists' AND label IS NULL THEN 'bad_label'
         WHEN len(list_filter(features, lambda x: x IS NULL)) > 0
           OR len(list_filter({cats}, lambda s: NOT (features[s + 1] BETWEEN 0 AND 9
                                             AND features[s + 1] = floor(features[s + 1])))) > 0
         THEN 'bad_feature' END AS reason
  FROM cleaned
)
SELECT * FROM checked
"""


# DuckDB statements of the exact reports, over tables registered by name.
PRESENCE_LABEL_SQL = f"""
SELECT file_name, line_no, sampling_event_id, label
FROM ({_checked_sql()}) c
WHERE source = 'bird_checklists' AND label IS NOT NULL
"""

CHECKLIST_QUARANTINE_SQL = f"""
SELECT source, file_name, line_no, sampling_event_id, reason
FROM ({_checked_sql()}) c
WHERE reason IS NOT NULL
"""

CLEAN_FEATURES_SQL = f"""
SELECT source, file_name, line_no, sampling_event_id, features
FROM ({_checked_sql()}) c
WHERE n_fields >= {C.N_FIELDS} AND len(list_filter(features, lambda x: x IS NULL)) = 0
  AND len(list_filter([{", ".join(str(s) for s in C.CATEGORICAL_SLOTS)}],
      lambda s: NOT (features[s + 1] BETWEEN 0 AND 9 AND features[s + 1] = floor(features[s + 1])))) = 0
"""

REPEATED_CHECKLISTS_SQL = """
WITH r AS (
  SELECT 'bird_checklists' AS source, split_part(line, ',', 1) AS sampling_event_id, line
  FROM bird_checklists WHERE line_no <> 0
  UNION ALL
  SELECT 'bird_checklists_unlabeled', split_part(line, ',', 1), line
  FROM bird_checklists_unlabeled WHERE line_no <> 0
)
SELECT source, sampling_event_id, count(*) AS lines, count(DISTINCT line) AS distinct_lines
FROM r GROUP BY source, sampling_event_id HAVING count(*) >= 2
"""


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    labeled = read_checklist_lines(spark, table_path(folder, "bird_checklists"))
    unlabeled = read_checklist_lines(spark, table_path(folder, "bird_checklists_unlabeled"))
    return labeled, unlabeled


class PresenceModel:
    """Training data, split and forest of one labeled source."""

    def __init__(self, labeled_lines: DataFrame, seed: int = FR.SEED, **forest_params):
        rows = C.split_fields(labeled_lines, "bird_checklists")
        valid = C.valid_rows(rows).select(
            "file_name",
            "line_no",
            "sampling_event_id",
            F.col("label").cast("double").alias("label"),
            "features",
        )
        examples = FR.assemble_features(valid)
        self.examples = cut_lineage(FR.train_test_split(examples, seed))
        self.seed = seed
        self.forest_params = forest_params
        self._model = None

    @property
    def train(self) -> DataFrame:
        return self.examples.filter(F.col("side") == "train")

    @property
    def test(self) -> DataFrame:
        return self.examples.filter(F.col("side") == "test")

    @property
    def model(self):
        if self._model is None:
            self._model = FR.train_forest(self.train, self.seed, **self.forest_params)
        return self._model

    def scored_test(self) -> DataFrame:
        return FR.predict(self.model, self.test)


def score_lines(model, lines: DataFrame, source: str = "bird_checklists_unlabeled") -> DataFrame:
    """(SAMPLING_EVENT_ID, SAW_AGELAIUS_PHOENICEUS) for every valid line."""
    rows = C.split_fields(lines, source)
    valid = C.valid_rows(rows).select("file_name", "line_no", "sampling_event_id", "features")
    scored = FR.predict(model, FR.assemble_features(valid))
    return scored.select(
        F.col("sampling_event_id").alias(PREDICTION_HEADER[0]),
        F.col("predicted").alias(PREDICTION_HEADER[1]),
    )


def write_predictions(predictions: DataFrame, path: str, single_file: bool = True) -> None:
    """CSV with the header line, then id,prediction lines sorted by id.

    By default one file, written by one task; otherwise several, each with the header.
    """
    write = write_csv_single if single_file else write_csv_parts
    write(predictions.select(*PREDICTION_HEADER), path, PREDICTION_HEADER)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """The prediction lines of all files under ``path``."""
    schema = f"{PREDICTION_HEADER[0]} string, {PREDICTION_HEADER[1]} int"
    return spark.read.schema(schema).option("header", True).option("quote", "").csv(path)


def classify_presence_job(
    spark: SparkSession, labeled_path: str, output_path: str, unlabeled_path: str, **forest_params
) -> DataFrame:
    """Train, evaluate, save, reload and score; returns the predictions."""
    labeled = read_checklist_lines(spark, labeled_path)
    unlabeled = read_checklist_lines(spark, unlabeled_path)
    quarantine = C.checklist_quarantine(C.read_checklists(labeled, unlabeled))
    quarantine.write.parquet(f"{output_path.rstrip('/')}_quarantine")
    pm = PresenceModel(labeled, **forest_params)
    acc = FR.accuracy(pm.scored_test()).first()
    print(f"held-out accuracy: {acc['accuracy']} ({acc['correct']} of {acc['total']})")
    path = FR.model_path(output_path)
    FR.save_model(pm.model, path)
    model = FR.load_model(path)
    predictions = cut_lineage(score_lines(model, unlabeled))
    write_predictions(predictions, output_path)
    return predictions


# ---------------------------------------------------------------- reports


def read_checklists(spark: SparkSession, folder: str) -> DataFrame:
    """read_checklists rows of both tables."""
    labeled, unlabeled = _tables(spark, folder)
    return C.read_checklists(labeled, unlabeled).drop("line")


def presence_label(spark: SparkSession, folder: str) -> DataFrame:
    """Presence labels of the labeled lines."""
    labeled, _ = _tables(spark, folder)
    return C.presence_label(C.split_fields(labeled, "bird_checklists"))


def clean_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned 71-value feature arrays of valid lines of both tables."""
    labeled, unlabeled = _tables(spark, folder)
    return C.clean_features(C.read_checklists(labeled, unlabeled))


def checklist_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Unusable lines with their first reason; written to their own table."""
    labeled, unlabeled = _tables(spark, folder)
    out = output or scratch_folder(spark, "checklist-quarantine")
    C.checklist_quarantine(C.read_checklists(labeled, unlabeled)).write.parquet(out)
    return spark.read.parquet(out)


def repeated_checklists(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling events found on two or more lines of one table."""
    labeled, unlabeled = _tables(spark, folder)
    return C.repeated_checklists(C.read_checklists(labeled, unlabeled))


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the 71 features over labeled lines with valid features, whatever their label."""
    labeled, _ = _tables(spark, folder)
    rows = C.rows_with_features(C.split_fields(labeled, "bird_checklists"))
    return C.feature_summary(rows, C.feature_names(labeled))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training examples: label and a 71-slot vector with categorical metadata."""
    labeled, _ = _tables(spark, folder)
    rows = C.split_fields(labeled, "bird_checklists")
    labels = C.presence_label(rows)
    feats = C.clean_features(rows).select("file_name", "line_no", "features")
    joined = labels.join(feats, ["file_name", "line_no"]).select(
        "file_name", "line_no", "sampling_event_id", F.col("label").cast("double").alias("label"), "features"
    )
    return FR.assemble_features(joined)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each training example's side, 'train' or 'test'."""
    return FR.train_test_split(assemble_features(spark, folder)).select("file_name", "line_no", "side")


def _trained(spark: SparkSession, folder: str, output: str | None) -> tuple[PresenceModel, str]:
    labeled, _ = _tables(spark, folder)
    pm = PresenceModel(labeled)
    out = output or scratch_folder(spark, "presence")
    path = FR.model_path(out)
    FR.save_model(pm.model, path)
    return pm, path


def train_presence_forest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Train and save the forest; describe the reloaded model."""
    pm, path = _trained(spark, folder, output)
    model = FR.load_model(path)
    summary = FR.model_summary(model, pm.train.count())
    return spark.createDataFrame(
        [summary], "num_trees int, num_features int, num_classes int, max_depth int, train_rows bigint"
    )


def forest_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Correct predictions, rows and accuracy on the held-out side."""
    labeled, _ = _tables(spark, folder)
    pm = PresenceModel(labeled)
    result = FR.accuracy(pm.scored_test())
    row = result.first()
    print(f"held-out accuracy: {row['accuracy']} ({row['correct']} of {row['total']})")
    return result


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows by true label and predicted class."""
    labeled, _ = _tables(spark, folder)
    return FR.confusion_counts(PresenceModel(labeled).scored_test())


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The 71 features ranked by their importance in the trained forest."""
    labeled, _ = _tables(spark, folder)
    model = PresenceModel(labeled).model
    rows = FR.feature_importance(model)
    ranked = spark.createDataFrame(rows, "rank int, slot int, position int, importance double")
    names = C.feature_names(labeled).select("slot", "name")
    return ranked.join(names, "slot", "left").select("rank", "slot", "position", "name", "importance")


def predict_presence(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Score the unlabeled lines with a saved forest and write the CSV."""
    _, unlabeled = _tables(spark, folder)
    out = output or scratch_folder(spark, "presence")
    _, path = _trained(spark, folder, out)
    model = FR.load_model(path)
    predictions = cut_lineage(score_lines(model, unlabeled))
    write_predictions(predictions, out)
    return predictions


def score_checklists_to_many_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Score the unlabeled lines with a saved forest, write several CSV files and read them back."""
    _, unlabeled = _tables(spark, folder)
    out = output or scratch_folder(spark, "presence-parts")
    _, path = _trained(spark, folder, out)
    write_predictions(cut_lineage(score_lines(FR.load_model(path), unlabeled)), out, single_file=False)
    return read_predictions(spark, out)


def tune_presence_forest(spark: SparkSession, folder: str, **forest_params) -> DataFrame:
    """Held-out accuracy of each forest setting over all labeled checklists, and which one to train with."""
    labeled, _ = _tables(spark, folder)
    return FR.compare_settings(PresenceModel(labeled).examples, **forest_params)


def classify_presence(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The whole classifier job over the two checklist tables."""
    out = output or scratch_folder(spark, "presence")
    return classify_presence_job(
        spark,
        table_path(folder, "bird_checklists"),
        out,
        table_path(folder, "bird_checklists_unlabeled"),
    )


def species_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """When and where each species is about, as the share of checklists that report it."""
    return C.species_calendar(read_checklist_lines(spark, table_path(folder, "bird_checklists")))


SPECIES_CALENDAR_SQL = r"""
WITH headers AS (
  SELECT file_name, string_split(min(line), ',')[20:955] AS names FROM bird_checklists WHERE line_no = 0 GROUP BY file_name
), usable AS (
  SELECT f[1] AS id, f[10] AS province, CAST(f[6] AS INT) AS month, names, f[20:955] AS counts
  FROM (SELECT file_name, string_split(line, ',') AS f FROM bird_checklists WHERE line_no <> 0) JOIN headers USING (file_name)
  WHERE len(f) >= 1102 AND regexp_full_match(f[6], '\+?0*([1-9]|1[0-2])') AND f[10] NOT IN ('', '?')
), seen AS (
  SELECT DISTINCT id, province, month, species
  FROM (SELECT id, province, month, unnest(names) AS species, unnest(counts) AS number FROM usable)
  WHERE number = 'X' OR regexp_full_match(number, '\+?0*[1-9][0-9]*')
), totals AS (
  SELECT province, month, count(DISTINCT id) AS checklists FROM usable GROUP BY province, month
)
SELECT province, month, species, count(*) AS reports, checklists, count(*) / checklists AS frequency
FROM seen JOIN totals USING (province, month) GROUP BY province, month, species, checklists
"""


def main(argv: list[str]) -> None:
    """``spark-submit --py-files grackle.zip grackle/plans/birds.py <labeled> <output> <unlabeled>``."""
    if len(argv) != 3:
        raise SystemExit("usage: birds <labeled> <output> <unlabeled>")
    spark = SparkSession.builder.appName("presence-forest").getOrCreate()
    classify_presence_job(spark, argv[0], argv[1], argv[2])


if __name__ == "__main__":
    main(sys.argv[1:])
