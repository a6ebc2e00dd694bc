"""The presence classifier: a random forest over the 71 checklist features.

Training runs in Spark ML: the trees are grown level by level from split
statistics aggregated on the executors; only the statistics and the model
reach the driver.  The held-out split is a hash of each line's key and the
seed, so it never depends on partitioning or input order.
"""

from __future__ import annotations

import math
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grackle.operators.checklists import CATEGORICAL_SLOTS, FEATURE_POSITIONS, LEVELS
from grackle.session import cut_lineage

# Forest settings: two classes, 30 trees, every feature at each split,
# Gini impurity, depth 15, 32 bins.
NUM_TREES = 30
FEATURE_SUBSET = "all"
IMPURITY = "gini"
MAX_DEPTH = 15
MAX_BINS = 32
SEED = 11
SPLIT_WEIGHTS = (0.8, 0.2)

N_SLOTS = len(FEATURE_POSITIONS)


def _slot(i: int) -> str:
    return f"f{i:02d}"


def assemble_features(examples: DataFrame, array_col: str = "features") -> DataFrame:
    """Replace the feature array by a 71-slot vector with categorical metadata.

    Slots 6-8 and 59-70 are marked nominal with ten levels, so the trees
    split them as categories; all other slots, the region codes included,
    stay continuous.
    """
    cats = set(CATEGORICAL_SLOTS)
    cols = []
    for i in range(N_SLOTS):
        c = F.col(array_col)[i]
        if i in cats:
            meta = {"ml_attr": {"type": "nominal", "num_vals": LEVELS, "name": _slot(i)}}
        else:
            meta = {"ml_attr": {"type": "numeric", "name": _slot(i)}}
        cols.append(c.alias(_slot(i), metadata=meta))
    keep = [c for c in examples.columns if c != array_col]
    wide = examples.select(*keep, *cols)
    assembler = VectorAssembler(inputCols=[_slot(i) for i in range(N_SLOTS)], outputCol=array_col)
    return assembler.transform(wide).select(*keep, array_col)


def split_side(seed: int = SEED, weights=SPLIT_WEIGHTS) -> F.Column:
    """'train' or 'test' from a hash of (file_name, line_no) and the seed."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("file_name"), F.col("line_no")), F.lit(1 << 30)) / float(1 << 30)
    return F.when(u < F.lit(weights[0] / sum(weights)), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(examples: DataFrame, seed: int = SEED) -> DataFrame:
    """Adds ``side``: a repeatable, unstratified 80/20 split."""
    return examples.withColumn("side", split_side(seed))


def forest(seed: int = SEED, **overrides) -> RandomForestClassifier:
    """The classifier with the job's fixed settings (overridable)."""
    params = dict(
        numTrees=NUM_TREES,
        featureSubsetStrategy=FEATURE_SUBSET,
        impurity=IMPURITY,
        maxDepth=MAX_DEPTH,
        maxBins=MAX_BINS,
        seed=seed,
        labelCol="label",
        featuresCol="features",
    )
    params.update(overrides)
    return RandomForestClassifier(**params)


#: Rows that one partition of training data may hold.
ROWS_PER_PART = 500_000


def gather(train: DataFrame, forests: int = 1) -> DataFrame:
    """The training rows in no more partitions than run at once while ``forests`` are trained side by side.

    At each level every partition sends its statistics of every tree node,
    however few of the node's rows it holds.  So more partitions than that
    add to the shuffle and save no time.
    """
    slots = train.sparkSession.sparkContext.defaultParallelism // forests
    return train.coalesce(max(1, slots, math.ceil(train.count() / ROWS_PER_PART)))


def train_forest(train: DataFrame, seed: int = SEED, forests: int = 1, **overrides) -> RandomForestClassificationModel:
    """Fit the forest on (label double, features vector) rows, one of ``forests`` that are trained side by side.

    The returned model is a copy without the training summary: the summary
    holds the session, which must not travel with the model to executors.
    """
    return forest(seed, **overrides).fit(gather(train, forests)).copy()


def save_model(model: RandomForestClassificationModel, path: str) -> None:
    model.write().save(path)


def load_model(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(path)


def model_path(output: str) -> str:
    """Where a model trained for ``output`` is kept."""
    return f"{output.rstrip('/')}_model/RandomForest"


def predict(model: RandomForestClassificationModel, df: DataFrame) -> DataFrame:
    """Adds ``predicted`` (int 0 or 1) for each row's features."""
    scored = model.transform(df)
    return scored.withColumn("predicted", F.col("prediction").cast("int")).drop(
        "rawPrediction", "probability", "prediction"
    )


#: Settings that are compared: features tried at each split, and impurity; the first of equally good ones wins.
SETTINGS = [(subset, impurity) for subset in ("all", "sqrt") for impurity in ("gini", "entropy")]
FOLDS = 5

#: Forests that are trained side by side when settings are compared.
SIDE_BY_SIDE = 4


def fold(folds: int = FOLDS, seed: int = SEED) -> F.Column:
    """The fold of a checklist, by its sampling event alone, so that copies share one."""
    return F.pmod(F.xxhash64(F.lit(seed), "sampling_event_id"), folds)


def compare_settings(examples: DataFrame, folds: int = FOLDS, seed: int = SEED, **overrides) -> DataFrame:
    """Cross-validate SETTINGS: (feature_subset, impurity, total, correct, accuracy, chosen).

    Each fold is predicted by a forest trained on the other folds.  Where
    these hold no row, nothing can be predicted and the fold's rows count as
    wrong.
    """
    spark = examples.sparkSession
    dealt = cut_lineage(examples.withColumn("fold", fold(folds, seed)))
    sizes = {r["fold"]: r["count"] for r in dealt.groupBy("fold").count().collect()}
    total = sum(sizes.values())

    def correct(subset: str, impurity: str, n: int) -> int:
        others = dealt.where(F.col("fold") != n)
        model = train_forest(others, seed, SIDE_BY_SIDE, featureSubsetStrategy=subset, impurity=impurity, **overrides)
        return accuracy(predict(model, dealt.where(F.col("fold") == n))).first()["correct"]

    tested = [n for n, size in sizes.items() if size < total]
    jobs = [inheritable_thread_target(spark)(partial(correct, *setting, n)) for setting in SETTINGS for n in tested]
    with ThreadPool(SIDE_BY_SIDE) as pool:
        found = list(pool.imap(lambda job: job(), jobs))
    rows = []
    for i, (subset, impurity) in enumerate(SETTINGS):
        right = sum(found[i * len(tested) : (i + 1) * len(tested)])
        rows.append((subset, impurity, total, right, right / total if total else None))
    best = max(range(len(rows)), key=lambda i: (rows[i][3], -i))
    return spark.createDataFrame(
        [(*row, i == best) for i, row in enumerate(rows)],
        "feature_subset string, impurity string, total bigint, correct bigint, accuracy double, chosen boolean",
    )


def accuracy(scored: DataFrame) -> DataFrame:
    """(correct, total, accuracy) over scored rows with labels."""
    return scored.agg(
        F.count_if(F.col("label").cast("int") == F.col("predicted")).alias("correct"),
        F.count("*").alias("total"),
    ).select(
        "correct",
        "total",
        F.try_divide(F.col("correct").cast("double"), F.col("total")).alias("accuracy"),
    )


def confusion_counts(scored: DataFrame) -> DataFrame:
    """(label, prediction, rows) for each pair that occurs."""
    return scored.groupBy(
        F.col("label").cast("int").alias("label"), F.col("predicted").alias("prediction")
    ).agg(F.count("*").alias("rows"))


def model_summary(model: RandomForestClassificationModel, train_rows: int) -> tuple:
    """(num_trees, num_features, num_classes, max_depth, train_rows)."""
    depth = max((t.depth for t in model.trees), default=0)
    return (len(model.trees), model.numFeatures, model.numClasses, depth, train_rows)


def feature_importance(model: RandomForestClassificationModel) -> list[tuple]:
    """(rank, slot, position, importance) for the 71 features, most important first."""
    values = model.featureImportances.toArray().tolist()
    order = sorted(range(len(values)), key=lambda i: (-values[i], i))
    return [(r + 1, i, FEATURE_POSITIONS[i], float(values[i])) for r, i in enumerate(order)]
