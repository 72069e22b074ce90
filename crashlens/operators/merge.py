"""The merge of the four tables into the analysis table, and label decoding.

All joins are equi-joins on the accident number. Persons and vehicles are
rolled up before they are joined, which keeps the join one-to-one on their
side (no persons x vehicles fan-out) and leaves each rollup hash-partitioned
on the accident number, so the joins after it need no further shuffle of
those sides. No side of the merge is ever broadcast: all four inputs grow
together, and Spark's guess of a side's size rests on its compressed file,
which can hold a hundred times as much in memory (`join_tables`). The label
dictionaries are left to Spark's choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.cleaning import clean_accidents, clean_locations
from crashlens.operators.rollups import (
    VEHICLE_COUNT_COLUMNS,
    label_severity,
    person_rollup,
    vehicle_rollup,
)

ROWS_PER_TASK = 500_000


def join_tables(left: DataFrame, right: DataFrame, on: str | list[str] = "Num_Acc",
                how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the accidents, by sorting and merging them.

    Left to itself, Spark broadcasts a side whose few columns take little room in a
    Parquet file, though ten million accident numbers fill over a GB on the driver.
    """
    return left.join(right.hint("merge"), on, how)


def task_count(rows: DataFrame) -> int:
    """How many tasks to deal rows out to so that each gets about `ROWS_PER_TASK`, however many there are."""
    return rows.count() // ROWS_PER_TASK + 1


def join_locations(accidents: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach each accident's locations: one row per location, NULLs when there is none.

    An accident with n location rows appears n times, so later totals count
    accident-location rows, not accidents.
    """
    return join_tables(accidents, locations, how="left")


def join_vehicles(df: DataFrame, rollup: DataFrame) -> DataFrame:
    """Attach the vehicle rollup, zero-filling the counts of accidents without vehicles.

    `catv_max` (and the category list, when present) stay NULL for them.
    """
    joined = join_tables(df, rollup, how="left")
    return joined.fillna(0, subset=list(VEHICLE_COUNT_COLUMNS))


def join_severity(df: DataFrame, labelled: DataFrame) -> DataFrame:
    """Attach the labelled person rollup; accidents without any person row are dropped."""
    return join_tables(df, labelled)


def merge_accidents(tables: dict[str, DataFrame], rule: str = "max_code",
                    include_types: bool = False) -> DataFrame:
    """The analysis table: one row per accident and location, 50 columns (51 with types).

    Cleans accidents and locations, rolls up vehicles and persons, labels
    severity and joins: accidents left-join locations, left-join vehicles,
    inner-join persons. `include_types` adds the sorted vehicle category list
    (`types_vehicules`), which the exports never carry.
    """
    accidents = clean_accidents(tables["caracteristiques"])
    locations = clean_locations(tables["lieux"])
    vehicles = vehicle_rollup(tables["vehicules"], with_types=include_types)
    persons = label_severity(person_rollup(tables["usagers"]), rule)
    merged = join_locations(accidents, locations)
    merged = join_vehicles(merged, vehicles)
    return join_severity(merged, persons)


def decode_labels(df: DataFrame, factor: str, labels: DataFrame, value_col: str | None = None,
                  label_col: str | None = None) -> DataFrame:
    """Add the display label of a coded column from a (factor, code, label) table.

    The code matches the value written as plain decimal text, exactly (case
    and white space of the label table are kept); a value without an entry
    gets a NULL label. Repeated label rows do not multiply rows.
    """
    value_col = value_col or factor
    label_col = label_col or f"{factor}_label"
    entries = (
        labels.filter(F.col("factor") == factor)
        .select(F.col("code").alias("_code"), F.col("label").alias(label_col))
        .dropDuplicates(["_code"])
    )
    keyed = df.withColumn("_code", F.col(f"`{value_col}`").cast("string"))
    return keyed.join(entries, "_code", "left").drop("_code")


def decode_factor_values(df: DataFrame, labels: DataFrame, factor_col: str = "factor",
                         value_col: str = "value", label_col: str = "label") -> DataFrame:
    """Add labels to a long (factor, value) table, matching both factor and code text."""
    entries = (
        labels.select(F.col("factor").alias("_f"), F.col("code").alias("_c"),
                      F.col("label").alias(label_col))
        .dropDuplicates(["_f", "_c"])
    )
    cond = (F.col(factor_col) == F.col("_f")) & (F.col(value_col) == F.col("_c"))
    return df.join(entries, cond, "left").drop("_f", "_c")
