"""Approximate aggregates: distinct persons per department, speed-limit quantiles.

Both use mergeable sketches, so the work is combined inside each map task
and only sketches travel through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.merge import join_tables

# HyperLogLog precision: 2^14 registers, a relative standard error near 0.8%.
HLL_LG_CONFIG_K = 14


def approx_distinct_persons_by_department(accidents: DataFrame, persons: DataFrame,
                                          lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated number of distinct persons (`id_usager`) in the accidents of each department.

    Persons are first sketched per accident number: partial aggregation
    folds even a pile-up with a large share of all persons into one small
    sketch per task before the shuffle. The per-accident sketches are then
    joined to the accidents (one row each) and merged per department as
    written, NULL being a department of its own.
    """
    per_accident = persons.groupBy("Num_Acc").agg(
        F.hll_sketch_agg(F.col("id_usager"), lg_config_k).alias("sk"))
    joined = join_tables(accidents.select("Num_Acc", "dep"), per_accident)
    return (joined.groupBy("dep")
            .agg(F.hll_union_agg(F.col("sk")).alias("sk"))
            .select("dep", F.hll_sketch_estimate(F.col("sk")).alias("persons")))


def approx_quantiles_by_group(df: DataFrame, group: str, value: str,
                              percentages: tuple[float, ...] = (0.5, 0.9),
                              names: tuple[str, ...] = ("p50", "p90"),
                              accuracy: int = 10000) -> DataFrame:
    """Rows and approximate percentiles of `value` per group, skipping NULL values.

    The rank error is at most 1/`accuracy` of the group's rows.
    """
    v = F.col(value)
    q = F.percentile_approx(v, list(percentages), accuracy)
    out = (df.filter(v.isNotNull()).groupBy(group)
           .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")))
    return out.select(group, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]) \
        .orderBy(group)
