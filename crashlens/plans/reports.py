"""Severity reports over the merged table: rates by factor, totals, departments.

The merged table has one row per accident and location (an accident with
two location rows counts twice), and `accident_grave` is the severity label:
1 when the accident's largest injury code is at most 3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.codes import severity_rate
from crashlens.operators import aggregates, approx, rankings
from crashlens.plans import inputs
from crashlens.plans.sqlparts import rate_table_sql, sql_rate, with_merged


def _rate(spark: SparkSession, data_dir: str, factor: str) -> DataFrame:
    return aggregates.severity_rate_table(inputs.merged(spark, data_dir), factor)


def severity_rate_by_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity rate by light condition, highest first."""
    return _rate(spark, data_dir, "lum")


def severity_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity rate by weather condition, highest first."""
    return _rate(spark, data_dir, "atm")


def severity_rate_by_time_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity rate by time slot, highest first."""
    return _rate(spark, data_dir, "tranche_horaire")


def severity_rate_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity rate by area type (open road or built-up), highest first."""
    return _rate(spark, data_dir, "agg")


def severity_rate_by_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity rate by road class, highest first; accidents without a location form a NULL group."""
    return _rate(spark, data_dir, "catr")


def severity_rate_by_vehicle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity rate by number of vehicles involved, highest first."""
    return _rate(spark, data_dir, "nb_vehicules")


def severity_rate_by_heavy_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity rate with and without a heavy goods vehicle, highest first."""
    return _rate(spark, data_dir, "has_pl")


def severity_rate_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity rate on weekends and weekdays, highest first."""
    return _rate(spark, data_dir, "weekend")


def severity_rate_by_speed_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity rate by the speed limit of the location (NULL for accidents without one)."""
    return _rate(spark, data_dir, "vma")


def severity_rate_by_collision_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity rate by collision type (`col`, with missing and -1 read as 7)."""
    return _rate(spark, data_dir, "col")


SEVERITY_RATE_BY_SPEED_LIMIT_SQL = rate_table_sql("vma")
SEVERITY_RATE_BY_COLLISION_TYPE_SQL = rate_table_sql("col")
SEVERITY_RATE_BY_LIGHT_SQL = rate_table_sql("lum")
SEVERITY_RATE_BY_WEATHER_SQL = rate_table_sql("atm")
SEVERITY_RATE_BY_TIME_SLOT_SQL = rate_table_sql("tranche_horaire")
SEVERITY_RATE_BY_AREA_SQL = rate_table_sql("agg")
SEVERITY_RATE_BY_ROAD_SQL = rate_table_sql("catr")
SEVERITY_RATE_BY_VEHICLE_COUNT_SQL = rate_table_sql("nb_vehicules")
SEVERITY_RATE_BY_HEAVY_VEHICLE_SQL = rate_table_sql("has_pl")
SEVERITY_RATE_BY_WEEKEND_SQL = rate_table_sql("weekend")


def severity_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity rate of merged rows per accident year, in year order (NULL year last)."""
    table = aggregates.severity_rate_table(inputs.merged(spark, data_dir), "an")
    return table.orderBy(F.col("an").asc_nulls_last())


SEVERITY_RATE_BY_YEAR_SQL = with_merged(
    "SELECT an, count(*) AS total, count(*) FILTER (WHERE accident_grave = 1) AS graves, "
    f"{sql_rate('count(*) FILTER (WHERE accident_grave = 1)', 'count(*)')} AS taux_gravite "
    "FROM merged GROUP BY an ORDER BY an ASC NULLS LAST")


def severity_rate_by_department_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity rate of merged rows per department (as written) and accident year.

    Ordered by department then year, NULLs last, so each department's years
    read as a series.
    """
    merged = inputs.merged(spark, data_dir)
    return (merged.groupBy("dep", "an")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("accident_grave") == 1).alias("graves"))
            .withColumn("taux_gravite", severity_rate(F.col("graves"), F.col("total")))
            .orderBy(F.col("dep").asc_nulls_last(), F.col("an").asc_nulls_last()))


SEVERITY_RATE_BY_DEPARTMENT_AND_YEAR_SQL = with_merged(
    "SELECT dep, an, count(*) AS total, count(*) FILTER (WHERE accident_grave = 1) AS graves, "
    f"{sql_rate('count(*) FILTER (WHERE accident_grave = 1)', 'count(*)')} AS taux_gravite "
    "FROM merged GROUP BY dep, an ORDER BY dep ASC NULLS LAST, an ASC NULLS LAST")


def severity_rate_any_severe_by_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity rate by light condition under the corrected label: anyone killed or hospitalised."""
    merged = inputs.merged(spark, data_dir, rule="any_severe")
    return aggregates.severity_rate_table(merged, "lum")


SEVERITY_RATE_ANY_SEVERE_BY_LIGHT_SQL = with_merged(
    "SELECT lum, count(*) AS total, count(*) FILTER (WHERE nb_tues + nb_hospitalises > 0) AS graves, "
    f"{sql_rate('count(*) FILTER (WHERE nb_tues + nb_hospitalises > 0)', 'count(*)')} AS taux_gravite "
    "FROM merged GROUP BY lum ORDER BY taux_gravite DESC, lum ASC NULLS LAST")


def severity_factor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight rate tables in one long table (`factor, value, total, graves, taux_gravite`).

    One scan and one shuffle serve the eight factors; each factor's rows
    come highest rate first.
    """
    long = aggregates.severity_rates_long(inputs.merged(spark, data_dir))
    return rankings.rank_long_rates(long)


def severity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows, severe rows and the unrounded severe percentage."""
    return aggregates.severity_totals(inputs.merged(spark, data_dir))


SEVERITY_TOTALS_SQL = with_merged(
    "SELECT count(*) AS total_rows, count(*) FILTER (WHERE accident_grave = 1) AS severe_rows, "
    "CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE accident_grave = 1) AS DOUBLE) "
    "/ count(*) * 100 END AS severe_pct FROM merged")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows per severity class."""
    return aggregates.class_distribution(inputs.merged(spark, data_dir)).orderBy("accident_grave")


CLASS_DISTRIBUTION_SQL = with_merged(
    "SELECT accident_grave, count(*) AS \"rows\" FROM merged GROUP BY accident_grave "
    "ORDER BY accident_grave")

KEY_COLUMNS = ("heure", "lum", "atm", "agg", "nb_vehicules", "accident_grave")


def describe_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of six key columns."""
    return aggregates.describe_columns(inputs.merged(spark, data_dir), KEY_COLUMNS)


_DESCRIBE_PARTS = " UNION ALL ".join(
    f"SELECT {i} AS pos, '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max "
    "FROM merged" for i, c in enumerate(KEY_COLUMNS))
DESCRIBE_KEY_COLUMNS_SQL = with_merged(
    f"SELECT column_name, n, mean, stddev, min, max FROM ({_DESCRIBE_PARTS}) ORDER BY pos")


def top_departments_by_severe_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 departments with the most severe rows, with mean killed and hospitalised."""
    return rankings.top_departments_by_severe_count(inputs.merged(spark, data_dir))


TOP_DEPARTMENTS_BY_SEVERE_COUNT_SQL = with_merged(
    "SELECT dep, count(*) AS nb_accidents_graves, avg(nb_tues) AS moy_tues, "
    "avg(nb_hospitalises) AS moy_hospitalises FROM merged WHERE accident_grave = 1 GROUP BY dep "
    "ORDER BY nb_accidents_graves DESC, dep ASC NULLS LAST LIMIT 20")


def top_departments_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 departments with at least 50 rows and the highest severe share."""
    return rankings.top_departments_by_rate(inputs.merged(spark, data_dir))


TOP_DEPARTMENTS_BY_RATE_SQL = with_merged(
    "SELECT dep, count(*) AS total_accidents, count(*) FILTER (WHERE accident_grave = 1) "
    f"AS accidents_graves, {sql_rate('count(*) FILTER (WHERE accident_grave = 1)', 'count(*)')} "
    "AS taux_gravite FROM merged GROUP BY dep HAVING count(*) >= 50 "
    "ORDER BY taux_gravite DESC, dep ASC NULLS LAST LIMIT 20")


def severity_rate_by_vehicle_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity rate of rows whose accident involves a car, heavy goods, two-wheeler, bicycle."""
    return aggregates.severity_rate_by_vehicle_class(inputs.merged(spark, data_dir))


_CLASS_PARTS = " UNION ALL ".join(
    f"SELECT {i} AS pos, '{name}' AS vehicle_class, count(*) FILTER (WHERE nb_{name} > 0) AS total, "
    f"count(*) FILTER (WHERE nb_{name} > 0 AND accident_grave = 1) AS graves FROM merged"
    for i, name in enumerate(("vl", "pl", "2rm", "velo")))
SEVERITY_RATE_BY_VEHICLE_CATEGORY_SQL = with_merged(
    f"SELECT vehicle_class, total, graves, CASE WHEN total > 0 THEN {sql_rate('graves', 'total')} "
    f"END AS taux_gravite FROM ({_CLASS_PARTS}) ORDER BY pos")


def approx_speed_limit_quantiles_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the speed limit, severe versus other rows.

    Rows without a location carry no speed limit and are skipped.
    """
    return approx.approx_quantiles_by_group(inputs.merged(spark, data_dir), "accident_grave",
                                            "vma")


def approx_distinct_persons_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct persons involved in each department's accidents."""
    tables = inputs.raw(spark, data_dir)
    return approx.approx_distinct_persons_by_department(tables["caracteristiques"],
                                                        tables["usagers"])
