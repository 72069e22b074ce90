"""Estimates that allow for chance: resampled intervals, shrunken shares, stratified odds."""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def share_intervals(clusters: DataFrame, draws: int = 1000, level: float = 0.95) -> DataFrame:
    """Interval of each group's share of cases, when whole clusters are redrawn with replacement.

    `clusters` has one row per cluster: group, members (at least 1) and cases. Clusters of
    equal members and cases are counted first and redrawn by their numbers, so a task holds
    a few counts for a group however many clusters that has. The same input gives the same result.
    """
    kinds = clusters.groupBy("group", "members", "cases").agg(F.count("*").alias("clusters"))
    tail = (1 - level) / 2

    def redraw(kinds: pd.DataFrame) -> pd.DataFrame:
        kinds = kinds.sort_values(["members", "cases"])
        group, n = kinds["group"].iloc[0], kinds["clusters"].to_numpy()
        members, cases = kinds["members"].to_numpy(), kinds["cases"].to_numpy()
        drawn = np.random.default_rng(zlib.crc32(repr(group).encode())).multinomial(n.sum(), n / n.sum(), draws)
        low, high = np.quantile(drawn @ cases / (drawn @ members), [tail, 1 - tail])
        return pd.DataFrame({"group": [group], "clusters": [n.sum()], "members": [n @ members], "cases": [n @ cases],
                             "share": [n @ cases / (n @ members)], "low": [low], "high": [high]})

    schema = "group string, clusters long, members long, cases long, share double, low double, high double"
    return kinds.groupBy("group").applyInPandas(redraw, schema)


def highest(value: Callable[[float], float], low: float, high: float, points: int = 24, steps: int = 60) -> float:
    """Where `value` is highest between two bounds: the best of evenly spaced points, then a golden-section search."""
    width = (high - low) / points
    best = max((low + i * width for i in range(points + 1)), key=value)
    low, high, ratio = max(low, best - width), min(high, best + width), (math.sqrt(5) - 1) / 2
    left, right = high - ratio * (high - low), low + ratio * (high - low)
    at_left, at_right = value(left), value(right)
    for _ in range(steps):
        if at_left > at_right:
            high, right, at_right = right, left, at_left
            left = high - ratio * (high - low)
            at_left = value(left)
        else:
            low, left, at_left = left, right, at_right
            right = low + ratio * (high - low)
            at_right = value(right)
    return max((low, high, (low + high) / 2), key=value)


def fit_beta(counts: list[tuple[int, int]], most: float = 1e6) -> tuple[float, float]:
    """Parameters a and b of the beta distribution that makes (cases, total) counts most likely; a + b is at most `most`."""
    def likelihood(mean: float, size: float) -> float:
        a, b = mean * size, (1 - mean) * size
        start = math.lgamma(size) - math.lgamma(a) - math.lgamma(b)
        return sum(start + math.lgamma(cases + a) + math.lgamma(total - cases + b) - math.lgamma(total + size)
                   for cases, total in counts)

    def best_mean(log_size: float) -> float:
        return highest(lambda mean: likelihood(mean, math.exp(log_size)), 1e-9, 1 - 1e-9, steps=45)

    log_size = highest(lambda s: likelihood(best_mean(s), math.exp(s)), math.log(1e-3), math.log(most), steps=35)
    mean, size = best_mean(log_size), math.exp(log_size)
    return mean * size, (1 - mean) * size


def shrunken_shares(counts: DataFrame) -> DataFrame:
    """Add `fair_share` to (group, total, severe) rows: the share drawn towards the average of all groups.

    The true shares are taken to follow one beta distribution, fitted to the counts of all
    groups. Groups with few rows move most. The fit sees one row per group.
    """
    a, b = fit_beta([tuple(row) for row in counts.select("severe", "total").collect()] or [(0, 0)])
    return counts.withColumn("fair_share", (F.col("severe") + a) / (F.col("total") + a + b))


def pair_odds(rows: DataFrame, factors: list[str], stratum: str) -> DataFrame:
    """Compare rows with two conditions at once with all others, within each stratum (Mantel-Haenszel).

    `rows` has the factors, the stratum and `severe` (0 or 1). Returns, for each pair of factors and
    of their values that occur together, the rows, the severe ones, and the odds ratio, which
    is NULL where its denominator is 0.
    """
    cells = rows.groupBy(*factors, stratum).agg(F.count("*").alias("n"), F.sum("severe").alias("s"))
    pairs = F.explode(F.array(*[F.struct(
        F.lit(a).alias("factor_a"), F.col(a).cast("string").alias("value_a"),
        F.lit(b).alias("factor_b"), F.col(b).cast("string").alias("value_b")) for a, b in combinations(factors, 2)]))
    names = ["factor_a", "value_a", "factor_b", "value_b"]
    both = cells.select(F.col(stratum).alias("stratum"), "n", "s", pairs.alias("p")).groupBy(
        "stratum", *[f"p.{name}" for name in names]).agg(F.sum("n").alias("n"), F.sum("s").alias("a"))
    whole = cells.groupBy(F.col(stratum).alias("of")).agg(F.sum("n").alias("all"), F.sum("s").alias("severe"))
    a, b = F.col("a"), F.col("n") - F.col("a")
    c, d = F.col("severe") - a, F.col("all") - F.col("severe") - b
    return both.join(whole, F.col("stratum").eqNullSafe(F.col("of"))).groupBy(*names).agg(
        F.sum("n").alias("accidents"), F.sum("a").alias("severe_accidents"),
        (F.sum("a") / F.sum("n")).alias("severe_share"),
        F.try_divide(F.sum(a * d / F.col("all")), F.sum(b * c / F.col("all"))).alias("odds_ratio"))


def shifted_codes(counts: DataFrame) -> DataFrame:
    """How the shares of values change between consecutive periods of each series.

    `counts` has series, period, value and n, one row per value. Every period but a series' first is
    compared with the one before: new and lost values, and the Jensen-Shannon divergence in bits.
    """
    periods = counts.groupBy("series", "period").agg(F.sum("n").alias("rows"))
    later = periods.withColumn("before", F.lag(F.struct("period", "rows")).over(
        Window.partitionBy("series").orderBy("period"))).where("before IS NOT NULL")
    now = later.join(counts, ["series", "period"]).select(
        "series", "period", "value", (F.col("n") / F.col("rows")).alias("p"), F.lit(0.0).alias("q"))
    past = counts.withColumnRenamed("period", "past")
    then = later.withColumn("past", F.col("before.period")).join(past, ["series", "past"]).select(
        "series", "period", "value", F.lit(0.0), F.col("n") / F.col("before.rows"))

    def part(share: str) -> str:
        return f"CASE WHEN {share} > 0 THEN {share} * log2(2 * {share} / (p + q)) / 2 ELSE 0 END"

    shares = now.union(then).groupBy("series", "period", "value").agg(F.sum("p").alias("p"), F.sum("q").alias("q"))

    def part(share: str) -> str:
        return f"CASE WHEN {share} > 0 THEN {share} * log2(2 * {share} / (p + q)) / 2 ELSE 0 END"

    return shares.groupBy("series", "period").agg(
        F.count_if(F.col("q") == 0).alias("new_values"), F.count_if(F.col("p") == 0).alias("lost_values"),
        F.least(F.greatest(F.sum(F.expr(f"{part('p')} + {part('q')}")), F.lit(0.0)), F.lit(1.0)).alias("divergence")).join(
        later.select("series", "period", "rows"), ["series", "period"])


def odds_of_inputs(rows: DataFrame, inputs: list[str], outcome: str) -> list[tuple[str, int, float, float, float]]:
    """Odds ratio of each 0/1 input for a 0/1 outcome, allowing for the others, with a 95% interval.

    A logistic regression at its maximum likelihood. Rows with equal inputs are counted first, so
    the fit sees at most one count for each combination. Returns each input's name, its number of
    rows, odds ratio, low and high; where no finite maximum exists, the last three are
    what the search has reached.
    """
    counts = np.array(rows.groupBy(*inputs).agg(F.count("*"), F.sum(outcome)).collect(), dtype=float).reshape(-1, len(inputs) + 2)
    x = np.column_stack([np.ones(len(counts)), counts[:, :-2]])
    n, cases = counts[:, -2], counts[:, -1]
    weights, spread = np.zeros(x.shape[1]), np.eye(x.shape[1])
    for _ in range(30):  # Newton's steps
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        spread = np.linalg.pinv(x.T @ (x * (n * chance * (1 - chance))[:, None]), hermitian=True)
        weights = np.clip(weights + spread @ (x.T @ (cases - n * chance)), -30, 30)
    error = 1.96 * np.sqrt(np.maximum(np.diag(spread), 0))
    return [(name, int(n @ x[:, i]), *(float(v) for v in np.exp([weights[i], weights[i] - error[i], weights[i] + error[i]])))
            for i, name in enumerate(inputs, 1)]
