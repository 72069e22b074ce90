"""Odds, intervals, fair ranking and code changes against SQL, Spark's own regression and known answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from crashlens.operators import inference
from crashlens.plans import effects
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["condition_pair_odds", "yearly_code_changes"])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(effects, name)(spark, data_dir), getattr(effects, f"{name.upper()}_SQL"), data_dir)


def test_odds_equal_those_of_a_row_by_row_regression(spark):
    rng = np.random.default_rng(4)
    x = (rng.random((3000, 3)) < [0.3, 0.5, 0.1]).astype(int)
    y = (rng.random(3000) < 1 / (1 + np.exp(0.5 - x @ [1.0, -0.7, 0.2]))).astype(int)
    rows = spark.createDataFrame([(*map(int, a), int(b)) for a, b in zip(x, y)], "a int, b int, c int, y int")
    model = GeneralizedLinearRegression(family="binomial", labelCol="y").fit(
        VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(rows))
    for (name, n, odds, low, high), weight, error in zip(
            inference.odds_of_inputs(rows, ["a", "b", "c"], "y"), model.coefficients, model.summary.coefficientStandardErrors):
        assert n == x[:, "abc".index(name)].sum()
        assert np.allclose(np.log([odds, low, high]), [weight, weight - 1.96 * error, weight + 1.96 * error], atol=1e-6)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_vehicle_odds_cover_their_estimate(spark, request, folder):
    rows = effects.vehicle_type_odds(spark, request.getfixturevalue(folder)).collect()
    assert [row.term for row in rows] == ["vl", "pl", "2rm", "velo", "open_road", "night", "weekend"]
    assert all(row.low < row.odds_ratio < row.high for row in rows)
    assert inference.odds_of_inputs(spark.createDataFrame([], "a int, y int"), ["a"], "y")[0][1] == 0


def test_intervals_follow_the_spread_of_clusters(spark, mid_dir):
    rng = np.random.default_rng(2)
    table = [(group, int(n), int(rng.binomial(n, 0.3))) for group in ("a", None) for n in rng.integers(1, 9, 900)]
    clusters = spark.createDataFrame(table + [("one", 3, 0)], "group string, members int, cases int")
    found = {row.group: row for row in inference.share_intervals(clusters).collect()}
    assert (found["one"].low, found["one"].share, found["one"].high) == (0, 0, 0)
    for group in ("a", None):
        x, y = np.array([row[1:] for row in table if row[0] == group]).T
        share = y.sum() / x.sum()
        error = math.sqrt(((y - share * x) ** 2).sum()) / x.sum()
        row = found[group]
        assert (row.clusters, row.members, row.cases, row.share) == (900, x.sum(), y.sum(), share)
        assert abs(row.low - share + 1.96 * error) < 0.3 * error and abs(row.high - share - 1.96 * error) < 0.3 * error
    jobs = [sorted(map(str, effects.department_casualty_intervals(spark, mid_dir).repartition(n).collect())) for n in (1, 5)]
    assert jobs[0] == jobs[1] and len(jobs[0]) > 50


def test_beta_fit_finds_the_best_and_the_true_parameters():
    rng = np.random.default_rng(8)
    totals = rng.integers(5, 4000, 500)
    counts = [(int(rng.binomial(n, p)), int(n)) for n, p in zip(totals, rng.beta(12, 28, 500))]
    a, b = inference.fit_beta(counts)
    assert abs(a / (a + b) - 0.3) < 0.01 and 30 < a + b < 50

    def likelihood(a: float, b: float) -> float:
        def log_beta(a, b):
            return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
        return sum(log_beta(y + a, n - y + b) - log_beta(a, b) for y, n in counts)
    best = likelihood(a, b)
    assert all(likelihood(a * f, b * g) <= best + 1e-7 for f in (0.99, 1, 1.01) for g in (0.99, 1, 1.01))
    same = inference.fit_beta([(30, 100)] * 50)  # no spread between groups: drawn all the way
    assert sum(same) > 0.9e6 and abs(same[0] / sum(same) - 0.3) < 1e-4


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_fair_ranking_keeps_every_department(spark, request, folder):
    rows = effects.fair_department_ranking(spark, request.getfixturevalue(folder)).collect()
    rows.sort(key=lambda row: row.position)
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda row: (-row.fair_share, row.dep))
    a_plus = {round(row.fair_share, 12) for row in rows}
    assert all(0 < row.fair_share < 1 and row.raw_share == row.severe / row.total for row in rows) and a_plus
