"""Data-quality jobs: unreadable codes, orphans, copies, location fan-out, merge coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import quality
from crashlens.plans import inputs
from crashlens.plans.sqlparts import sql_int
from crashlens.sources.schemas import CHILD_TABLES, RAW_COLUMNS, RAW_TABLES


def raw_code_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per integer code column: rows, NULLs, blanks and unreadable values."""
    return quality.raw_code_validation(inputs.raw(spark, data_dir))


def _validation_sql(table: str, col: str) -> str:
    c = f'"{col}"'
    blank = f"(regexp_matches({c}, '^\\s*$') OR {c} = '.')"
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS \"rows\", "
            f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) FILTER (WHERE {blank}) AS blanks, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {blank} AND {sql_int(c)} IS NULL) "
            f"AS unreadable FROM {table}")


RAW_CODE_VALIDATION_SQL = " UNION ALL ".join(
    _validation_sql(t, c) for t, cols in quality.INT_CODE_COLUMNS.items() for c in cols)


def orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per child table: rows, rows of unknown accidents and those accident numbers."""
    return quality.orphan_child_rows(inputs.raw(spark, data_dir))


ORPHAN_CHILD_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS \"rows\", "
    f"count(*) FILTER (WHERE Num_Acc NOT IN (SELECT Num_Acc FROM caracteristiques) OR Num_Acc IS NULL) "
    f"AS orphan_rows, count(DISTINCT Num_Acc) FILTER (WHERE Num_Acc NOT IN "
    f"(SELECT Num_Acc FROM caracteristiques)) AS orphan_accidents FROM {t}" for t in CHILD_TABLES)


def duplicate_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: rows, distinct rows and repeated copies."""
    return quality.duplicate_child_rows(inputs.raw(spark, data_dir))


DUPLICATE_CHILD_ROWS_SQL = " UNION ALL ".join(
    f"SELECT table_name, \"rows\", distinct_rows, \"rows\" - distinct_rows AS repeated_copies FROM "
    f"(SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS \"rows\", "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(chr(34) + c + chr(34) for c in RAW_COLUMNS[t])} "
    f"FROM {t})) AS distinct_rows)" for t in RAW_TABLES)


def location_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents by their number of location rows, and the merged rows each group gives."""
    tables = inputs.raw(spark, data_dir)
    return quality.location_multiplicity(tables["caracteristiques"], tables["lieux"])


LOCATION_MULTIPLICITY_SQL = (
    "SELECT n_locations, count(*) AS accidents, count(*) * greatest(n_locations, 1) AS merged_rows "
    "FROM (SELECT a.Num_Acc, COALESCE(l.n, 0) AS n_locations FROM caracteristiques a LEFT JOIN "
    "(SELECT Num_Acc, count(*) AS n FROM lieux GROUP BY Num_Acc) l ON a.Num_Acc = l.Num_Acc) "
    "GROUP BY n_locations ORDER BY n_locations")


def merge_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the merge keeps and loses, in one row."""
    return quality.merge_coverage(inputs.raw(spark, data_dir))


MERGE_COVERAGE_REPORT_SQL = (
    "WITH p AS (SELECT Num_Acc, count(*) AS n FROM usagers GROUP BY Num_Acc), "
    "l AS (SELECT Num_Acc, count(*) AS n FROM lieux GROUP BY Num_Acc), "
    "v AS (SELECT DISTINCT Num_Acc FROM vehicules), "
    "m AS (SELECT a.Num_Acc, l.Num_Acc IS NULL AS no_loc, v.Num_Acc IS NULL AS no_veh "
    "FROM caracteristiques a LEFT JOIN lieux l ON a.Num_Acc = l.Num_Acc "
    "LEFT JOIN v ON a.Num_Acc = v.Num_Acc WHERE a.Num_Acc IN (SELECT Num_Acc FROM p)) "
    "SELECT (SELECT count(*) FROM caracteristiques) AS accidents, "
    "(SELECT count(*) FROM caracteristiques WHERE Num_Acc NOT IN (SELECT Num_Acc FROM p)) "
    "AS accidents_without_persons, (SELECT count(*) FROM m) AS merged_rows, "
    "(SELECT count(DISTINCT Num_Acc) FROM m) AS merged_accidents, "
    "(SELECT count(*) FROM m WHERE no_loc) AS rows_without_location, "
    "(SELECT count(*) FROM m WHERE no_veh) AS rows_without_vehicle")


def filing_year_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per filing year: accidents of that year, of the year before, of another year, unknown."""
    return quality.filing_year_check(inputs.raw(spark, data_dir)["caracteristiques"])


FILING_YEAR_CHECK_SQL = (
    "SELECT filing_year, count(*) AS accidents, count(*) FILTER (WHERE y = f) AS same_year, "
    "count(*) FILTER (WHERE y = f - 1) AS previous_year, "
    "count(*) FILTER (WHERE y IS NOT NULL AND (f IS NULL OR (y <> f AND y <> f - 1))) AS other_year, "
    "count(*) FILTER (WHERE y IS NULL) AS unknown_year FROM (SELECT substr(Num_Acc, 1, 4) AS filing_year, "
    f"TRY_CAST(substr(Num_Acc, 1, 4) AS INTEGER) AS f, {sql_int('an')} AS y FROM caracteristiques) "
    "GROUP BY filing_year ORDER BY filing_year")


def merged_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULL count and NULL share of every column of the merged table."""
    return quality.null_profile(inputs.merged(spark, data_dir))
