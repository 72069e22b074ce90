"""Evaluation of scored rows: confusion matrix, accuracy, weighted and severe-class metrics, AUC.

Every metric is a reduction over the scored rows. The threshold metrics come
from the four cells of the binary confusion matrix, counted in one pass; the
area under the ROC curve is exact and fully distributed (see `roc_auc`).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of score ranges used to spread the cumulative counts behind the AUC.
AUC_RANGES = 256


def confusion_matrix(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per (true label, predicted label) pair that occurs."""
    return (scored.groupBy(F.col(label).cast("int").alias("label"),
                           F.col(prediction).cast("int").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("label", "prediction"))


def confusion_counts(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """The four cells of the binary confusion matrix (class 1 positive), in one row."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def _harmonic(a: Column, b: Column) -> Column:
    return _div(2 * a * b, a + b)


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows, correct predictions and their share (NULL without rows)."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
    ).withColumn("accuracy", _div(F.col("correct"), F.col("rows")))


def weighted_metrics_from_counts(counts: DataFrame, *keep: str | Column) -> DataFrame:
    """Precision, recall and F1 averaged over both classes, weighted by true class shares.

    A class never predicted has precision 0, and F1 0 when precision and
    recall are both 0, so the weighted recall equals the accuracy. Columns in
    `keep` come first.
    """
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    # Per class: (true count, predicted count, correct count).
    classes = [(tp + fn, tp + fp, tp), (tn + fp, tn + fn, tn)]
    wp = wr = wf = F.lit(0.0)
    for true_n, pred_n, correct in classes:
        share = F.coalesce(_div(true_n, n), F.lit(0.0))
        prec = F.coalesce(_div(correct, pred_n), F.lit(0.0))
        rec = F.coalesce(_div(correct, true_n), F.lit(0.0))
        f1 = F.coalesce(_harmonic(prec, rec), F.lit(0.0))
        wp, wr, wf = wp + share * prec, wr + share * rec, wf + share * f1
    return counts.select(*keep, wp.alias("weighted_precision"), wr.alias("weighted_recall"),
                         wf.alias("weighted_f1"))


def weighted_metrics(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Class-share weighted precision, recall and F1 of scored rows."""
    return weighted_metrics_from_counts(confusion_counts(scored, label, prediction))


def severe_class_from_counts(counts: DataFrame, *keep: str | Column) -> DataFrame:
    """Severe-class precision, recall, F1, false-alarm and miss rates, shares, majority accuracy.

    A zero denominator gives NULL. Columns in `keep` come first.
    """
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    precision = _div(tp, tp + fp)
    recall = _div(tp, tp + fn)
    share_severe = _div(tp + fn, n)
    share_not = _div(tn + fp, n)
    return counts.select(
        *keep,
        precision.alias("precision"),
        recall.alias("recall"),
        _harmonic(precision, recall).alias("f1"),
        _div(fp, fp + tn).alias("false_alarm_rate"),
        _div(fn, tp + fn).alias("miss_rate"),
        share_severe.alias("share_severe"),
        share_not.alias("share_not_severe"),
        F.greatest(share_severe, share_not).alias("majority_accuracy"),
    )


def severe_class_diagnostics(scored: DataFrame, label: str = "label",
                             prediction: str = "prediction") -> DataFrame:
    """Severe-class diagnostics of scored rows (see `severe_class_from_counts`)."""
    return severe_class_from_counts(confusion_counts(scored, label, prediction))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label",
            ranges: int = AUC_RANGES) -> DataFrame:
    """Exact area under the ROC curve: positives, negatives and `auc` in one row.

    `auc` is the share of (positive, negative) pairs in which the positive
    row scores higher, ties counting one half; NULL without positives or
    negatives. Rows are first counted per distinct score. To accumulate the
    negatives below each score without sending every score to one task, the
    distinct scores are cut into at most `ranges` ranges at approximate
    quantiles (a bounded list of cut points); each range is accumulated on
    its own and offset by the negatives of the ranges below it, a table of
    at most `ranges` rows.
    """
    s = F.col(score).cast("double")
    y = F.col(label)
    per_score = (scored.filter(s.isNotNull() & y.isin(0, 1))
                 .groupBy(s.alias("s"))
                 .agg(F.count_if(y == 1).alias("p"), F.count_if(y == 0).alias("n")))
    fractions = [i / ranges for i in range(1, ranges)]
    cut_row = per_score.agg(F.percentile_approx("s", fractions, 10 * ranges).alias("c")).first()
    cuts = sorted({float(c) for c in (cut_row["c"] or [])})
    splits = [float("-inf")] + cuts + [float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="s", outputCol="r").transform(per_score)
    totals = ranged.groupBy("r").agg(F.sum("n").alias("rn"))
    # One row per range (at most `ranges`), so one ordering over all of them is cheap.
    before = Window.orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("r", F.coalesce(F.sum("rn").over(before), F.lit(0)).alias("n_before"))
    within = Window.partitionBy("r").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    acc = (ranged.join(F.broadcast(offsets), "r")
           .withColumn("n_below", F.col("n_before") + F.coalesce(F.sum("n").over(within), F.lit(0))))
    wins = F.col("p") * (F.col("n_below") + F.col("n") / 2.0)
    return acc.agg(
        F.coalesce(F.sum("p"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("negatives"),
        F.sum(wins).alias("_wins"),
    ).select("positives", "negatives",
             F.try_divide(F.col("_wins"),
                          F.col("positives").cast("double") * F.col("negatives")).alias("auc"))


def calibration_table(scored: DataFrame, probability: str = "proba_accident_grave",
                      label: str = "label", bins: int = 10) -> DataFrame:
    """Predicted probability against observed severe share, per probability band.

    The bands are `bins` quantile bands of the probability (cut points from
    an approximate quantile, a bounded list); per band: rows, mean predicted
    probability and observed share of label 1. A well-calibrated model has
    the two close in every band.
    """
    p = F.col(probability).cast("double")
    fractions = [i / bins for i in range(1, bins)]
    row = scored.agg(F.percentile_approx(p, fractions, 10000).alias("c")).first()
    cuts = sorted({float(c) for c in (row["c"] or [])})
    splits = [float("-inf")] + cuts + [float("inf")]
    banded = Bucketizer(splits=splits, inputCol="_p", outputCol="band").transform(
        scored.select(p.alias("_p"), F.col(label).alias("_y")))
    return (banded.groupBy(F.col("band").cast("int").alias("band"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg("_p").alias("mean_probability"),
                 F.avg(F.col("_y").cast("double")).alias("observed_share"))
            .orderBy("band"))
