"""Per-accident rollups of the person and vehicle tables, and the severity label.

Both rollups are plain group-bys on the accident number. Spark aggregates
each map task's rows before the shuffle, so an accident holding a large share
of all persons or vehicles (a pile-up) reaches the reducer as a handful of
partial rows instead of a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.codes import (
    GRAV_HOSPITALISED,
    GRAV_KILLED,
    GRAV_LIGHT,
    SEVERE_MAX_CODE,
    VEHICLE_CLASSES,
    in_class,
)
from crashlens.functions.parsing import lenient_int

PERSON_ROLLUP_COLUMNS: tuple[str, ...] = (
    "Num_Acc", "gravite_max", "nb_usagers", "nb_tues", "nb_hospitalises", "nb_blesses_legers",
)
VEHICLE_ROLLUP_COLUMNS: tuple[str, ...] = (
    "Num_Acc", "nb_vehicules", "types_vehicules", "catv_max", "nb_vl", "nb_pl", "nb_2rm",
    "nb_velo", "has_pl",
)
# Vehicle counts that are zero for an accident without any vehicle row.
VEHICLE_COUNT_COLUMNS: tuple[str, ...] = ("nb_vehicules", "nb_vl", "nb_pl", "nb_2rm", "nb_velo",
                                          "has_pl")


def person_rollup(persons: DataFrame) -> DataFrame:
    """Per accident number: worst injury code and the number of persons by injury.

    `gravite_max` is the largest code (codes are compared as numbers, so 1
    and 4 give 4); `nb_usagers` counts every row, NULL injury included;
    repeated rows count each time.
    """
    grav = lenient_int("grav")
    typed = persons.select("Num_Acc", grav.alias("grav"))
    g = F.col("grav")
    return typed.groupBy("Num_Acc").agg(
        F.max(g).alias("gravite_max"),
        F.count(F.lit(1)).alias("nb_usagers"),
        F.count_if(g == GRAV_KILLED).alias("nb_tues"),
        F.count_if(g == GRAV_HOSPITALISED).alias("nb_hospitalises"),
        F.count_if(g == GRAV_LIGHT).alias("nb_blesses_legers"),
    )


def label_severity(rollup: DataFrame, rule: str = "max_code") -> DataFrame:
    """Add `accident_grave` (0 or 1) to a person rollup.

    `max_code` is the default rule: severe when the largest injury code is at
    most 3. Because codes are not ordered by severity, one light injury (4)
    hides a death (2), and an accident with only unhurt persons is severe.
    `any_severe` is the corrected rule: severe when anyone was killed or
    hospitalised.
    """
    if rule == "max_code":
        severe = F.col("gravite_max") <= SEVERE_MAX_CODE
    elif rule == "any_severe":
        severe = (F.col("nb_tues") + F.col("nb_hospitalises")) > 0
    else:
        raise ValueError(f"unknown severity rule: {rule!r}")
    return rollup.withColumn("accident_grave", F.when(severe, F.lit(1)).otherwise(F.lit(0)))


def _class_counts(catv, weight) -> dict:
    return {
        f"nb_{name}": F.sum(F.when(in_class(catv, name), weight).otherwise(F.lit(0))).cast("long")
        for name in VEHICLE_CLASSES
    }


def vehicle_rollup(vehicles: DataFrame, with_types: bool = True) -> DataFrame:
    """Per accident number: vehicle count, category list, largest category and class counts.

    `nb_vehicules` counts every row, NULL category included; `nb_vl`,
    `nb_pl`, `nb_2rm` and `nb_velo` count cars, heavy goods vehicles,
    motorised two-wheelers and bicycles; `has_pl` flags a heavy goods vehicle.

    With `with_types`, `types_vehicules` lists the non-NULL categories in
    ascending order with duplicates kept. It is built from per-category
    counts rather than by collecting raw rows, so even an accident with a
    very large number of vehicles is gathered as at most one entry per
    category code before the list is expanded.
    """
    catv = lenient_int("catv")
    typed = vehicles.select("Num_Acc", catv.alias("catv"))
    if not with_types:
        c = F.col("catv")
        counts = {
            "nb_vehicules": F.count(F.lit(1)),
            "catv_max": F.max(c),
            **_class_counts(c, F.lit(1)),
        }
        out = typed.groupBy("Num_Acc").agg(*[v.alias(k) for k, v in counts.items()])
    else:
        per_code = typed.groupBy("Num_Acc", "catv").agg(F.count(F.lit(1)).alias("n"))
        c, n = F.col("catv"), F.col("n")
        pairs = F.sort_array(F.collect_list(F.when(c.isNotNull(), F.struct(c.alias("catv"),
                                                                            n.alias("n")))))
        out = per_code.groupBy("Num_Acc").agg(
            F.sum(n).alias("nb_vehicules"),
            pairs.alias("pairs"),
            F.max(c).alias("catv_max"),
            *[v.alias(k) for k, v in _class_counts(c, n).items()],
        ).withColumn(
            "types_vehicules",
            F.flatten(F.transform("pairs", lambda p: F.array_repeat(p["catv"], p["n"].cast("int")))),
        )
    out = out.withColumn("has_pl", F.when(F.col("nb_pl") > 0, F.lit(1)).otherwise(F.lit(0)))
    cols = [c for c in VEHICLE_ROLLUP_COLUMNS if with_types or c != "types_vehicules"]
    return out.select(*cols)
