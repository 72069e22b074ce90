"""Aggregates over the merged table: counts, totals, rate tables and profiles.

Every aggregate here reduces to a group-by whose key domain is a code (light,
weather, slot, department...), so partial aggregation shrinks each map
task's output to one row per key before the shuffle; a key holding a large
share of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.codes import RATE_FACTORS, VEHICLE_CLASSES, severity_rate

LABEL = "accident_grave"


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table: `table_name`, `rows`, in the mapping's order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def severity_totals(df: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: rows, severe rows and the unrounded severe percentage (NULL without rows)."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(label) == 1).alias("severe_rows"),
    ).withColumn("severe_pct", F.try_divide(F.col("severe_rows"), F.col("total_rows")) * 100)


def class_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per class of the label column."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))


def describe_columns(df: DataFrame, cols: tuple[str, ...] | list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of each column.

    One pass computes every statistic of every column; the result has one
    row per column, in the given order, with numeric (not text) values.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`").cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"),
                 F.col(f"mean{i}").alias("mean"), F.col(f"sd{i}").alias("stddev"),
                 F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
        for i, c in enumerate(cols)
    ])
    return (wide.select(F.inline(rows)).orderBy("pos")
            .select("column_name", "n", "mean", "stddev", "min", "max"))


def severity_rate_table(df: DataFrame, factor: str, label: str = LABEL) -> DataFrame:
    """Rate table of one factor: `total`, `graves` and `taux_gravite`, highest rate first.

    A NULL value of the factor is a group of its own. Ties in the rounded
    rate are broken by the factor value, ascending with NULL last.
    """
    f = F.col(f"`{factor}`")
    return (
        df.groupBy(f)
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(label) == 1).alias("graves"))
        .withColumn("taux_gravite", severity_rate(F.col("graves"), F.col("total")))
        .orderBy(F.desc("taux_gravite"), f.asc_nulls_last())
    )


def severity_rates_long(df: DataFrame, factors: tuple[str, ...] | list[str] = RATE_FACTORS,
                        label: str = LABEL, drop_nulls: bool = False) -> DataFrame:
    """All factor rate tables in one pass: `factor, value, total, graves, taux_gravite`.

    The factors are unpivoted into (factor, value-as-text) pairs and counted
    by one group-by, so the table is scanned once rather than once per
    factor. With `drop_nulls`, NULL factor values are left out.
    """
    cols = [F.col(f"`{f}`").cast("string").alias(f) for f in factors]
    narrow = df.select(F.col(label), *cols)
    long = narrow.unpivot([label], list(factors), "factor", "value")
    if drop_nulls:
        long = long.filter(F.col("value").isNotNull())
    return (
        long.groupBy("factor", "value")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(label) == 1).alias("graves"))
        .withColumn("taux_gravite", severity_rate(F.col("graves"), F.col("total")))
    )


def severity_rate_by_vehicle_class(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rate of rows whose accident involves each vehicle class; always one row per class.

    A row counts in every class its accident has a vehicle of (car, heavy
    goods, motorised two-wheeler, bicycle), so the classes overlap. The rate
    is NULL for a class without rows.
    """
    severe = F.col(label) == 1
    aggs = []
    for name in VEHICLE_CLASSES:
        has = F.col(f"nb_{name}") > 0
        aggs += [F.count_if(has).alias(f"t_{name}"), F.count_if(has & severe).alias(f"g_{name}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(name).alias("vehicle_class"),
                 F.col(f"t_{name}").alias("total"), F.col(f"g_{name}").alias("graves"))
        for i, name in enumerate(VEHICLE_CLASSES)
    ])
    return (wide.select(F.inline(rows))
            .withColumn("taux_gravite", severity_rate(F.col("graves"), F.col("total")))
            .orderBy("pos").drop("pos"))
