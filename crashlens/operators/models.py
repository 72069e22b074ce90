"""Severity classifiers: training, evaluation, importances and scoring.

The three classifiers are Spark ML estimators trained on the distributed
training table; only fitted models (trees, coefficients) and metric values
reach the driver. Evaluation counts the confusion matrix in one pass over
the scored test rows and takes the area under the ROC curve from Spark's
evaluator on the raw score.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.codes import NUMERIC_FEATURES
from crashlens.operators.features import FEATURES, LABEL, training_partitions
from crashlens.operators.metrics import confusion_counts, weighted_metrics_from_counts
from crashlens.sources.schemas import PREDICTION_COLUMNS

SEED = 42
# Inputs by which training rows are sorted for a forest: those that tell accidents apart most come first.
ROW_ORDER: tuple[int, ...] = tuple(NUMERIC_FEATURES.index(name) for name in (
    "nb_usagers", "nb_vehicules", "agg", "nb_vl", "catr", "lum", "nb_2rm", "nb_velo", "has_pl", "nb_pl", "vma",
    "heure", "col", "int", "atm", "mois", "jour"))


def random_forest(seed: int = SEED) -> RandomForestClassifier:
    """100 trees, depth 10, 32 bins, at least 5 rows per node (Gini, bootstrap).

    Node ids are cached between levels (and checkpointed every ten levels to
    the checkpoint folder), so deep trees are not re-traversed for every row
    at every level; the fitted trees are the same.
    """
    return RandomForestClassifier(labelCol="label", featuresCol=FEATURES, numTrees=100,
                                  maxDepth=10, maxBins=32, minInstancesPerNode=5, seed=seed,
                                  cacheNodeIds=True)


def logistic_regression() -> LogisticRegression:
    """Elastic-net logistic regression: 100 iterations, regularisation 0.01, mix 0.5."""
    return LogisticRegression(labelCol="label", featuresCol=FEATURES, maxIter=100,
                              regParam=0.01, elasticNetParam=0.5, threshold=0.5)


def decision_tree(seed: int = SEED) -> DecisionTreeClassifier:
    """One tree: depth 10, 32 bins, at least 5 rows per node, Gini; node ids cached."""
    return DecisionTreeClassifier(labelCol="label", featuresCol=FEATURES, maxDepth=10,
                                  maxBins=32, minInstancesPerNode=5, seed=seed,
                                  cacheNodeIds=True)


# The compared models, in report order.
MODELS: dict[str, Callable[[], object]] = {
    "RandomForest": random_forest,
    "LogisticRegression": logistic_regression,
    "DecisionTree": decision_tree,
}


def alike_together(rows: DataFrame, slots: tuple[int, ...] = ROW_ORDER) -> DataFrame:
    """Sort the rows of each partition by these slots of their vector, then by the whole vector and the label.

    Rows that are alike reach the same nodes of most trees, so a forest finds the
    counts of these nodes still in the processor's cache, which saves much of the
    time of the deep levels. Rows that tie are equal to a forest, so its trees
    do not depend on the order in which rows arrive.
    """
    keyed = rows.withColumn("_values", vector_to_array(FEATURES))  # a column of its own, or each comparison converts vectors
    return keyed.sortWithinPartitions(*[F.col("_values")[slot] for slot in slots], "_values", "label").drop("_values")


def forest_partitions(rows: DataFrame) -> int:
    """How many partitions to train a forest on: a quarter of the split's, but not below 16 unless the split has fewer.

    Every task counts for all nodes of a level, and more rows in a partition are more alike.
    """
    dealt = training_partitions(rows)
    return min(dealt, max(16, dealt // 4))


def train(name: str, train_df: DataFrame, weight: str | None = None):
    """Fit the named model on a training table (`features`, `label`, and a `weight` column if named)."""
    estimator = MODELS[name]()
    if name == "RandomForest":
        train_df = alike_together(train_df.coalesce(forest_partitions(train_df)))
    return (estimator.setWeightCol(weight) if weight else estimator).fit(train_df)


def class_one_probability(df: DataFrame) -> DataFrame:
    """Add `proba_accident_grave`, the probability of class 1, from the probability vector."""
    return df.withColumn("proba_accident_grave", vector_to_array("probability")[1])


def evaluate(scored: DataFrame) -> tuple[int, int, int, int, float]:
    """Confusion cells tp, fp, fn and tn of scored test rows, and the exact area under the ROC curve."""
    scored = scored.select("label", "prediction", "rawPrediction").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cells = confusion_counts(scored).first()
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC", numBins=0).evaluate(scored)
    finally:
        scored.unpersist()
    return (*cells, float(auc))


def compare_models(train_df: DataFrame, test_df: DataFrame, names: tuple[str, ...] = tuple(MODELS),
                   weight: str | None = None) -> tuple[dict, DataFrame]:
    """Train each model on one split and count its test errors.

    Returns the fitted models by name and one row per model: `model, tp, fp, fn,
    tn, auc`. `weight` names a column with the weight of each training row.
    """
    fitted, rows = {}, []
    for name in names:
        fitted[name] = train(name, train_df, weight)
        rows.append((name, *evaluate(fitted[name].transform(test_df))))
    return fitted, train_df.sparkSession.createDataFrame(
        rows, "model string, tp bigint, fp bigint, fn bigint, tn bigint, auc double")


def comparison_metrics(errors: DataFrame) -> DataFrame:
    """`model, accuracy, precision, recall, f1, auc` of compared models, averaged over both classes."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    accuracy = F.coalesce(F.try_divide(tp + tn, tp + fp + fn + tn), F.lit(0.0))
    averages = weighted_metrics_from_counts(errors, "model", accuracy.alias("accuracy"), "auc")
    return averages.select("model", "accuracy", F.col("weighted_precision").alias("precision"),
                           F.col("weighted_recall").alias("recall"), F.col("weighted_f1").alias("f1"), "auc")


def feature_importances(model: RandomForestClassificationModel, names: list[str],
                        k: int = 10) -> DataFrame:
    """The `k` largest importances of a forest, named by their vector slot."""
    values = model.featureImportances.toArray().tolist()
    spark = SparkSession.getActiveSession()
    rows = [(names[i] if i < len(names) else f"slot_{i}", float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("feature", T.StringType()),
                                                   T.StructField("importance", T.DoubleType())]))
    return df.orderBy(F.desc("importance"), F.asc("feature")).limit(k)


def logistic_coefficients(model: LogisticRegressionModel) -> DataFrame:
    """Coefficient of each vector slot on the original scale, and the intercept as slot -1."""
    coefs = model.coefficients.toArray().tolist()
    rows = [(-1, float(model.intercept))] + [(i, float(v)) for i, v in enumerate(coefs)]
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(rows, T.StructType([T.StructField("slot", T.IntegerType()),
                                                     T.StructField("coefficient", T.DoubleType())]))


def tree_raw_score(scored: DataFrame) -> DataFrame:
    """Add `raw_score`, the class-1 entry of the raw prediction (a tree's leaf count)."""
    return scored.withColumn("raw_score", vector_to_array("rawPrediction")[1])


def scoring_input(features: DataFrame) -> DataFrame:
    """The rows to score from a feature table: key, label, vector and reported columns.

    Rows with a NULL in any of them (such as an unknown department) are left
    out, as the predictions export expects.
    """
    return features.select(
        "Num_Acc", F.col(LABEL).alias("label"), FEATURES, "heure", "lum", "atm", "dep", "agg",
        "nb_vehicules").dropna()


def score_accidents(model, scoring_rows: DataFrame) -> DataFrame:
    """Apply a fitted model; keep the export columns, with the class-1 probability."""
    scored = class_one_probability(model.transform(scoring_rows))
    return scored.select(*[F.col(f"`{c}`") for c in PREDICTION_COLUMNS])

