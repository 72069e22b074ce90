"""Model and batch jobs: invariants, since fitted models have no reference SQL."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from crashlens.operators import features as feat
from crashlens.operators import models
from crashlens.plans import inputs, modeling
from crashlens.sources.readers import load_raw_tables


@pytest.fixture(scope="module")
def prepared(spark, mid_dir):
    return modeling.prepare(inputs.merged(spark, mid_dir))


@pytest.fixture(scope="module")
def compared(prepared):
    return modeling.compare(prepared)


def test_random_split_is_disjoint_complete_and_near_a_fifth(prepared):
    def rows(df):
        return df.select("Num_Acc", vector_to_array("features").alias("x"), "label")
    full = rows(feat.training_table(prepared.features))
    both = rows(prepared.train).unionByName(rows(prepared.test))
    # As multisets: every row lands on exactly one side (a row on both would be an extra copy).
    assert both.exceptAll(full).count() == 0 and full.exceptAll(both).count() == 0
    n = full.count()
    assert abs(prepared.test.count() - 0.2 * n) <= 5 * math.sqrt(0.16 * n)


def test_key_split_keeps_accidents_whole(spark, prepared):
    train, test = feat.train_test_split(feat.training_table(prepared.features), method="key")
    keys = train.select("Num_Acc").distinct().intersect(test.select("Num_Acc").distinct())
    assert keys.count() == 0
    again_train, _ = feat.train_test_split(feat.training_table(prepared.features), method="key")
    assert again_train.exceptAll(train).count() == 0
    accidents = feat.training_table(prepared.features).select("Num_Acc").distinct().count()
    test_acc = test.select("Num_Acc").distinct().count()
    assert abs(test_acc - 0.2 * accidents) <= 5 * math.sqrt(0.16 * accidents)


def test_feature_vector_is_35_wide_with_slot_names(prepared):
    width = prepared.features.select(F.size(vector_to_array("features")).alias("w")).first()["w"]
    labels = feat.slot_labels(prepared.pipeline)
    names = feat.feature_names(slot_labels=labels)
    assert width == len(names) == 26 + len(labels) + 1
    assert names[:3] == ["heure", "minute", "jour"]


def test_metrics_are_valid_and_models_find_the_signal(compared):
    _, errors, class_counts = compared
    rows = {r["model"]: r for r in models.comparison_metrics(errors).collect()}
    assert list(rows) == ["RandomForest", "LogisticRegression", "DecisionTree"]
    for r in rows.values():
        for k in ("accuracy", "precision", "recall", "f1", "auc"):
            assert 0.0 <= r[k] <= 1.0
        assert r["recall"] == pytest.approx(r["accuracy"], abs=1e-9)
    assert rows["RandomForest"]["auc"] > 0.55
    assert rows["LogisticRegression"]["auc"] > 0.55
    assert {r["label"] for r in class_counts.collect()} <= {0, 1}


def test_forest_probabilities_and_importances(compared, prepared):
    fitted, _, _ = compared
    forest = fitted["RandomForest"]
    scored = models.class_one_probability(forest.transform(prepared.test))
    bad = scored.filter((F.col("proba_accident_grave") < 0) | (F.col("proba_accident_grave") > 1)
                        | ((F.col("proba_accident_grave") > 0.5) != (F.col("prediction") == 1.0)))
    assert bad.count() == 0
    names = feat.feature_names(slot_labels=feat.slot_labels(prepared.pipeline))
    imp = models.feature_importances(forest, names).collect()
    assert len(imp) == 10
    values = [r["importance"] for r in imp]
    assert values == sorted(values, reverse=True)
    assert all(0 <= v <= 1 for v in values) and sum(values) <= 1 + 1e-9


def test_logistic_probability_is_the_logistic_of_the_coefficients(compared, prepared):
    fitted, _, _ = compared
    lr = fitted["LogisticRegression"]
    coefs = {r["slot"]: r["coefficient"] for r in models.logistic_coefficients(lr).collect()}
    row = models.class_one_probability(lr.transform(prepared.test)).select(
        vector_to_array("features").alias("x"), "proba_accident_grave").first()
    z = coefs[-1] + sum(coefs[i] * v for i, v in enumerate(row["x"]))
    assert row["proba_accident_grave"] == pytest.approx(1 / (1 + math.exp(-z)), abs=1e-9)


def test_tree_raw_score_is_a_leaf_count(compared, prepared):
    fitted, _, _ = compared
    scored = models.tree_raw_score(fitted["DecisionTree"].transform(prepared.test))
    leaf_total = F.aggregate(vector_to_array("rawPrediction"), F.lit(0.0), lambda a, x: a + x)
    bad = scored.filter((F.col("raw_score") < 0) | (F.col("raw_score") > leaf_total))
    assert bad.count() == 0


def test_models_on_odd_rows(spark, odd_dir):
    p = modeling.prepare(inputs.merged(spark, odd_dir))
    fitted, errors, class_counts = modeling.compare(p)
    rows = models.comparison_metrics(errors).collect()
    assert [r["model"] for r in rows] == ["RandomForest", "LogisticRegression", "DecisionTree"]
    for r in rows:
        assert all(0.0 <= r[k] <= 1.0 for k in ("accuracy", "precision", "recall", "f1", "auc"))
    total = sum(r["rows"] for r in class_counts.collect())
    assert total == p.train.count()
    for row in errors.collect():
        scored = fitted[row["model"]].transform(p.test)
        assert row["tp"] == scored.filter("label = 1 AND prediction = 1").count()
        assert row["fn"] == scored.filter("label = 1 AND prediction = 0").count()
        assert row["tp"] + row["fp"] + row["fn"] + row["tn"] == p.test.count()


def test_random_split_does_not_depend_on_the_layout(prepared):
    table = feat.training_table(prepared.features)
    sides = [feat.train_test_split(table.repartition(n))[1].select("Num_Acc") for n in (3, 9)]
    assert sides[0].exceptAll(sides[1]).count() == 0 == sides[1].exceptAll(sides[0]).count()


def test_area_under_the_curve_is_exact_for_many_scores(spark):
    from crashlens.operators.metrics import roc_auc
    from pyspark.ml.linalg import Vectors
    rng = random.Random(4)  # invented scores
    rows = [(float(rng.random() < 0.3), rng.random()) for _ in range(5000)]
    scored = spark.createDataFrame([(label, 0.0, Vectors.dense(-x - label / 5, x + label / 5), x + label / 5)
                                    for label, x in rows], ["label", "prediction", "rawPrediction", "score"])
    assert models.evaluate(scored)[-1] == pytest.approx(roc_auc(scored, score="score").first()["auc"], abs=1e-12)


def test_forest_does_not_depend_on_the_order_of_its_rows(spark):
    slots = F.transform(F.sequence(F.lit(0), F.lit(29)), lambda i: F.pmod(F.xxhash64("id", i), F.lit(5)).cast("double"))
    rows = spark.range(300).select(  # made up for the test
        "id", array_to_vector(slots).alias("features"), (F.col("id") % 3 == 0).cast("int").alias("label")).repartition(1)
    rising, falling = (models.train("RandomForest", rows.sortWithinPartitions(order)).toDebugString.split("\n", 1)[1]
                       for order in (F.asc("id"), F.desc("id")))  # without the first line, which names the model
    assert rising == falling
