"""Model jobs: feature table, category encoding, splits, the three classifiers and scoring.

The merged rows are written to the checkpoint folder before the feature
pipeline is fitted and the table split: the seeded random split then draws
from one fixed copy of the rows, so the training and test sides stay
disjoint and complete even when a lost task has to be recomputed, and the
three models train on exactly the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import features as feat
from crashlens.operators import metrics, models
from crashlens.plans import inputs
from crashlens.plans.sqlparts import MERGED_CTES
from crashlens.session import materialize
from crashlens.functions.codes import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from crashlens.sources.schemas import EXTRACT_COLUMNS


@dataclass
class PreparedSplit:
    """A fitted feature pipeline, its materialized feature table and one train/test split."""

    pipeline: PipelineModel
    features: DataFrame
    train: DataFrame
    test: DataFrame


# Merged columns the feature pipeline and later steps read: the model inputs, the time
# slot, and the extract's reporting columns.
MODEL_INPUT_COLUMNS: tuple[str, ...] = tuple(dict.fromkeys(
    EXTRACT_COLUMNS + NUMERIC_FEATURES + CATEGORICAL_FEATURES))
# Columns of the feature table that later steps read: the extract, the label and the vector.
KEPT_COLUMNS: tuple[str, ...] = EXTRACT_COLUMNS + (feat.FEATURES,)


def prepare(merged: DataFrame, method: str = "random", seed: int = models.SEED,
            materialized: bool = False) -> PreparedSplit:
    """Fit the feature pipeline on the merged rows and split the feature table.

    The merged rows (only the columns the models and exports read) are
    written to the checkpoint folder first, unless `materialized` says the
    caller already did; the pipeline is fitted on that copy and applied to
    it. The feature table is thus a deterministic projection of a fixed
    copy, so the seeded split is the same however often it is recomputed.
    """
    narrow = merged.select(*[F.col(f"`{c}`") for c in MODEL_INPUT_COLUMNS])
    if not materialized:
        narrow = materialize(narrow)
    pipeline, table = feat.feature_pipeline(narrow)
    table = table.select(*[F.col(f"`{c}`") for c in KEPT_COLUMNS])
    train, test = feat.train_test_split(feat.training_table(table), method=method, seed=seed)
    return PreparedSplit(pipeline, table, train, test)


def _prepared(spark: SparkSession, data_dir: str, method: str = "random") -> PreparedSplit:
    return prepare(inputs.merged(spark, data_dir), method=method)


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model feature table: key, label, time slot, slot index and the feature vector."""
    _, table = feat.feature_pipeline(inputs.merged(spark, data_dir))
    return table.select(
        "Num_Acc", F.col("accident_grave").alias("label"), "tranche_horaire",
        F.col("tranche_horaire_index").alias("slot_index"),
        vector_to_array("features").alias("features"))


def index_time_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each time slot by falling frequency among merged rows."""
    return feat.index_time_slots(inputs.merged(spark, data_dir))


_SLOT_INDEX = (
    "idx AS (SELECT tranche_horaire, \"rows\", CAST(row_number() OVER (ORDER BY \"rows\" DESC, "
    "tranche_horaire COLLATE \"C\") - 1 AS DOUBLE) AS slot_index FROM (SELECT tranche_horaire, "
    "count(*) AS \"rows\" FROM merged GROUP BY tranche_horaire))")

INDEX_TIME_SLOTS_SQL = (
    f"WITH {MERGED_CTES}, {_SLOT_INDEX}\n"
    "SELECT tranche_horaire, \"rows\", slot_index FROM idx ORDER BY slot_index")


def one_hot_time_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merged row's time slot as a one-hot list with a slot for unseen values."""
    return feat.one_hot_time_slots(inputs.merged(spark, data_dir))


ONE_HOT_TIME_SLOTS_SQL = (
    f"WITH {MERGED_CTES}, {_SLOT_INDEX}\n"
    "SELECT m.Num_Acc, m.tranche_horaire, i.slot_index, list_transform(range(CAST((SELECT count(*) "
    "FROM idx) + 1 AS BIGINT)), lambda x: CASE WHEN x = i.slot_index THEN 1.0 ELSE 0.0 END) AS one_hot "
    "FROM merged m JOIN idx i ON m.tranche_horaire = i.tranche_horaire")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assembled feature vector of each complete merged row, as a list of doubles."""
    _, table = feat.feature_pipeline(inputs.merged(spark, data_dir))
    return feat.assembled_features(table)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, feature vector (as a list) and label of each complete merged row."""
    _, table = feat.feature_pipeline(inputs.merged(spark, data_dir))
    return feat.training_table(table).select(
        "Num_Acc", vector_to_array("features").alias("features"), "label")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the seeded random 80/20 split of the feature table."""
    p = _prepared(spark, data_dir)
    return feat.split_sizes(p.train, p.test)


def train_test_split_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the 80/20 split by a hash of the accident number."""
    p = _prepared(spark, data_dir, method="key")
    return feat.split_sizes(p.train, p.test, with_accidents=True)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's test-side predictions and class-1 probabilities."""
    p = _prepared(spark, data_dir)
    model = models.train("RandomForest", p.train)
    scored = models.class_one_probability(model.transform(p.test))
    return scored.select("Num_Acc", F.col("label").cast("int").alias("label"), "prediction",
                         "proba_accident_grave")


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the elastic-net regression per vector slot, intercept as slot -1."""
    p = _prepared(spark, data_dir)
    return models.logistic_coefficients(models.train("LogisticRegression", p.train))


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree's test-side predictions and raw scores (class-1 count of the leaf)."""
    p = _prepared(spark, data_dir)
    model = models.train("DecisionTree", p.train)
    scored = models.tree_raw_score(model.transform(p.test))
    return scored.select("Num_Acc", F.col("label").cast("int").alias("label"), "prediction",
                         "raw_score")


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most important inputs of the forest, named by their vector slot."""
    p = _prepared(spark, data_dir)
    model = models.train("RandomForest", p.train)
    names = feat.feature_names(slot_labels=feat.slot_labels(p.pipeline))
    return models.feature_importances(model, names)


def forest_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's predicted probability against the observed severe share, in ten bands."""
    p = _prepared(spark, data_dir)
    model = models.train("RandomForest", p.train)
    scored = models.class_one_probability(model.transform(p.test))
    return metrics.calibration_table(scored)


def compare(p: PreparedSplit) -> tuple[dict, DataFrame, DataFrame]:
    """Train the three models and count their test errors; also count the training side per class.

    Both sides are kept in memory (spilling to disk) while the models read them;
    a lost block is recomputed from the written input, which gives the same rows.
    """
    train = p.train.persist(StorageLevel.MEMORY_AND_DISK)
    test = p.test.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted, errors = models.compare_models(train, test)
        # One row per class (two), read back so the table outlives the cached split.
        counts = train.groupBy(F.col("label").cast("int").alias("label")).agg(
            F.count(F.lit(1)).alias("rows")).collect()
    finally:
        train.unpersist()
        test.unpersist()
    class_counts = p.train.sparkSession.createDataFrame(
        [(r["label"], r["rows"]) for r in counts], "label int, rows bigint")
    return fitted, errors, class_counts


def train_class_weighted_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model trained with and without equal weight of both classes, compared on one test side."""
    p = _prepared(spark, data_dir)
    train = p.train.persist(StorageLevel.MEMORY_AND_DISK)
    test = p.test.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = dict(train.groupBy("label").count().collect())
        weight = F.lit(1.0)
        for label, rows in counts.items():
            weight = F.when(F.col("label") == label, sum(counts.values()) / (2 * rows)).otherwise(weight)
        _, plain = models.compare_models(train, test)
        _, weighted = models.compare_models(train.withColumn("weight", weight), test, weight="weight")
    finally:
        train.unpersist()
        test.unpersist()
    errors = plain.withColumn("weighted", F.lit(False)).union(weighted.withColumn("weighted", F.lit(True)))
    accuracy = F.expr("try_divide(tp + tn, tp + fp + fn + tn)").alias("accuracy")
    return metrics.severe_class_from_counts(errors, "model", "weighted", accuracy, "auc").select(
        "model", "weighted", "accuracy", "precision", "recall", "f1", "auc")
