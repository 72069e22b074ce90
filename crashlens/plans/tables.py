"""Jobs that load, clean, roll up and join the raw tables.

Each job takes a Spark session and a data folder holding the raw tables
(`caracteristiques`, `lieux`, `vehicules`, `usagers`, `code_labels`) and
returns a DataFrame; nothing runs until the caller acts on it. The
`*_SQL` constants state the same results in DuckDB SQL over views named
like the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.codes import ACCIDENT_DEFAULTS, ACCIDENT_INT_COLUMNS
from crashlens.operators import aggregates, cleaning, merge, rankings, rollups
from crashlens.plans import inputs
from crashlens.plans.sqlparts import (
    sql_double,
    sql_hour,
    sql_int,
    sql_minute,
    sql_slot,
    sql_weekday,
)
from crashlens.sources.schemas import RAW_COLUMNS, RAW_TABLES


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the four raw tables, read as text with fixed schemas."""
    return aggregates.table_row_counts(inputs.raw(spark, data_dir))


LOAD_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS \"rows\" FROM {t}" for t in RAW_TABLES)


def preview_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows of each raw table in a repeatable order, as `;`-joined text."""
    tables = inputs.raw(spark, data_dir)
    out = None
    for t in RAW_TABLES:
        part = rankings.preview_rows(tables[t], t)
        out = part if out is None else out.unionByName(part)
    return out


def _preview_sql(t: str) -> str:
    text = " || ';' || ".join(f"COALESCE(\"{c}\", '')" for c in RAW_COLUMNS[t])
    return (f"SELECT '{t}' AS table_name, CAST(row_number() OVER (ORDER BY Num_Acc COLLATE \"C\" "
            f"NULLS LAST, row_text COLLATE \"C\") AS INTEGER) AS position, Num_Acc, row_text FROM "
            f"(SELECT Num_Acc, {text} AS row_text FROM {t} ORDER BY Num_Acc COLLATE \"C\" NULLS LAST, "
            f"row_text COLLATE \"C\" LIMIT 5)")


PREVIEW_RAW_TABLES_SQL = " UNION ALL ".join(_preview_sql(t) for t in RAW_TABLES)


def clean_code_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight integer code columns of the accident table, typed leniently, no defaults."""
    acc = inputs.raw(spark, data_dir)["caracteristiques"]
    return cleaning.clean_code_columns(acc, ACCIDENT_INT_COLUMNS).select(
        "Num_Acc", *[F.col(f"`{c}`") for c in ACCIDENT_INT_COLUMNS])


CLEAN_CODE_COLUMNS_SQL = "SELECT Num_Acc, " + ", ".join(
    f"{sql_int(chr(34) + c + chr(34))} AS \"{c}\"" for c in ACCIDENT_INT_COLUMNS
) + " FROM caracteristiques"


def clean_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude and longitude of each accident as doubles, decimal comma read."""
    acc = inputs.raw(spark, data_dir)["caracteristiques"]
    return cleaning.clean_coordinates(acc).select("Num_Acc", "lat", "long")


CLEAN_COORDINATES_SQL = (f"SELECT Num_Acc, {sql_double('lat')} AS lat, {sql_double('long')} AS long "
                         "FROM caracteristiques")


def derive_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour and minute of each accident from its `HH:MM` text."""
    acc = inputs.raw(spark, data_dir)["caracteristiques"]
    return cleaning.derive_time_of_day(acc).select("Num_Acc", "hrmn", "heure", "minute")


DERIVE_TIME_OF_DAY_SQL = (f"SELECT Num_Acc, hrmn, {sql_hour('hrmn')} AS heure, "
                          f"{sql_minute('hrmn')} AS minute FROM caracteristiques")


def derive_time_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The named time slot of each accident."""
    acc = inputs.raw(spark, data_dir)["caracteristiques"]
    return cleaning.derive_time_slot(cleaning.derive_time_of_day(acc)).select(
        "Num_Acc", "heure", "tranche_horaire")


DERIVE_TIME_SLOT_SQL = (f"SELECT Num_Acc, heure, {sql_slot('heure')} AS tranche_horaire FROM "
                        f"(SELECT Num_Acc, {sql_hour('hrmn')} AS heure FROM caracteristiques)")


def derive_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of week and weekend flag of each accident."""
    acc = inputs.raw(spark, data_dir)["caracteristiques"]
    typed = cleaning.clean_code_columns(acc, ("jour", "mois", "an"))
    return cleaning.derive_calendar(typed).select("Num_Acc", "jour_semaine", "weekend")


DERIVE_CALENDAR_SQL = (
    "SELECT Num_Acc, CAST(d AS INTEGER) AS jour_semaine, CASE WHEN d IN (1, 7) THEN 1 ELSE 0 END "
    f"AS weekend FROM (SELECT Num_Acc, {sql_weekday(sql_int('an'), sql_int('mois'), sql_int('jour'))} "
    "AS d FROM caracteristiques)")


def impute_accident_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five accident codes with NULL and sentinels replaced by their defaults."""
    acc = inputs.raw(spark, data_dir)["caracteristiques"]
    cols = tuple(ACCIDENT_DEFAULTS)
    typed = cleaning.clean_code_columns(acc, cols)
    return cleaning.impute_codes(typed, ACCIDENT_DEFAULTS).select(
        "Num_Acc", *[F.col(f"`{c}`") for c in ("lum", "atm", "col", "int", "agg")])


IMPUTE_ACCIDENT_CODES_SQL = (
    f"SELECT Num_Acc, CASE WHEN lum IS NULL OR lum IN (-1, 0) THEN 1 ELSE lum END AS lum, "
    f"CASE WHEN atm IS NULL OR atm = -1 THEN 1 ELSE atm END AS atm, "
    f"CASE WHEN col IS NULL OR col = -1 THEN 7 ELSE col END AS col, "
    f"CASE WHEN i IS NULL OR i = 0 THEN 1 ELSE i END AS \"int\", "
    f"CASE WHEN agg IS NULL OR agg = 0 THEN 2 ELSE agg END AS agg FROM (SELECT Num_Acc, "
    f"{sql_int('lum')} AS lum, {sql_int('atm')} AS atm, {sql_int('col')} AS col, "
    f"{sql_int(chr(34) + 'int' + chr(34))} AS i, {sql_int('agg')} AS agg FROM caracteristiques)")


def clean_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accident table cleaned into 20 typed columns."""
    return cleaning.clean_accidents(inputs.raw(spark, data_dir)["caracteristiques"])


def clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location table with nine code columns typed and defaulted."""
    return cleaning.clean_locations(inputs.raw(spark, data_dir)["lieux"])


def _loc_code(c: str, sentinel: str | None, default: int) -> str:
    v = sql_int(c)
    if sentinel is None:
        return f"COALESCE({v}, {default}) AS {c}"
    return f"CASE WHEN {v} IS NULL OR {v} = {sentinel} THEN {default} ELSE {v} END AS {c}"


CLEAN_LOCATIONS_SQL = (
    f"SELECT Num_Acc, {_loc_code('catr', None, 0)}, voie, v1, v2, {_loc_code('circ', '-1', 0)}, "
    f"{_loc_code('nbv', None, 2)}, vosp, {_loc_code('prof', '-1', 1)}, pr, pr1, "
    f"{_loc_code('plan', '-1', 1)}, lartpc, larrout, {_loc_code('surf', '-1', 1)}, "
    f"{_loc_code('infra', '-1', 0)}, {_loc_code('situ', '-1', 1)}, {_loc_code('vma', '0', 50)} "
    "FROM lieux")


def person_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accident number of the person table: worst injury code and counts by injury."""
    return rollups.person_rollup(inputs.raw(spark, data_dir)["usagers"])


_PERSONS = f"(SELECT Num_Acc, {sql_int('grav')} AS g FROM usagers)"

PERSON_ROLLUP_SQL = (
    "SELECT Num_Acc, max(g) AS gravite_max, count(*) AS nb_usagers, "
    "count(*) FILTER (WHERE g = 2) AS nb_tues, count(*) FILTER (WHERE g = 3) AS nb_hospitalises, "
    f"count(*) FILTER (WHERE g = 4) AS nb_blesses_legers FROM {_PERSONS} GROUP BY Num_Acc")


def vehicle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accident number of the vehicle table: counts, sorted category list and classes."""
    return rollups.vehicle_rollup(inputs.raw(spark, data_dir)["vehicules"], with_types=True)


VEHICLE_ROLLUP_SQL = (
    "SELECT Num_Acc, count(*) AS nb_vehicules, "
    "COALESCE(list_sort(list(c) FILTER (WHERE c IS NOT NULL)), []::INTEGER[]) AS types_vehicules, "
    "max(c) AS catv_max, count(*) FILTER (WHERE c = 7) AS nb_vl, "
    "count(*) FILTER (WHERE c BETWEEN 13 AND 17) AS nb_pl, "
    "count(*) FILTER (WHERE c BETWEEN 30 AND 34) AS nb_2rm, count(*) FILTER (WHERE c = 1) AS nb_velo, "
    "CASE WHEN count(*) FILTER (WHERE c BETWEEN 13 AND 17) > 0 THEN 1 ELSE 0 END AS has_pl "
    f"FROM (SELECT Num_Acc, {sql_int('catv')} AS c FROM vehicules) GROUP BY Num_Acc")


def label_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity label of each accident number by the largest-injury-code rule."""
    rolled = rollups.person_rollup(inputs.raw(spark, data_dir)["usagers"])
    return rollups.label_severity(rolled, "max_code").select("Num_Acc", "gravite_max",
                                                             "accident_grave")


LABEL_SEVERITY_SQL = (
    "SELECT Num_Acc, max(g) AS gravite_max, CASE WHEN max(g) <= 3 THEN 1 ELSE 0 END AS accident_grave "
    f"FROM {_PERSONS} GROUP BY Num_Acc")


def label_severity_any_severe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity label of each accident number: anyone killed or hospitalised."""
    rolled = rollups.person_rollup(inputs.raw(spark, data_dir)["usagers"])
    return rollups.label_severity(rolled, "any_severe").select(
        "Num_Acc", "nb_tues", "nb_hospitalises", "accident_grave")


LABEL_SEVERITY_ANY_SEVERE_SQL = (
    "SELECT Num_Acc, count(*) FILTER (WHERE g = 2) AS nb_tues, "
    "count(*) FILTER (WHERE g = 3) AS nb_hospitalises, "
    "CASE WHEN count(*) FILTER (WHERE g IN (2, 3)) > 0 THEN 1 ELSE 0 END AS accident_grave "
    f"FROM {_PERSONS} GROUP BY Num_Acc")


def join_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accident with its locations (one row per location), defaults from the location rows."""
    tables = inputs.raw(spark, data_dir)
    locations = cleaning.clean_locations(tables["lieux"]).select(
        "Num_Acc", "catr", "vma", F.lit(1).alias("_matched"))
    joined = merge.join_locations(tables["caracteristiques"].select("Num_Acc"), locations)
    return joined.select("Num_Acc", F.coalesce(F.col("_matched"), F.lit(0)).alias("has_location"),
                         "catr", "vma")


JOIN_LOCATIONS_SQL = (
    "SELECT a.Num_Acc, CASE WHEN l.k IS NULL THEN 0 ELSE 1 END AS has_location, l.catr, l.vma "
    f"FROM caracteristiques a LEFT JOIN (SELECT Num_Acc AS k, {_loc_code('catr', None, 0)}, "
    f"{_loc_code('vma', '0', 50)} FROM lieux) l ON a.Num_Acc = l.k")


def join_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accident with its vehicle counts, zero-filled when it has no vehicle."""
    tables = inputs.raw(spark, data_dir)
    rolled = rollups.vehicle_rollup(tables["vehicules"], with_types=False)
    joined = merge.join_vehicles(tables["caracteristiques"].select("Num_Acc"), rolled)
    return joined.select("Num_Acc", "nb_vehicules", "nb_vl", "nb_pl", "nb_2rm", "nb_velo",
                         "has_pl", "catv_max")


JOIN_VEHICLES_SQL = (
    "SELECT a.Num_Acc, COALESCE(v.n, 0) AS nb_vehicules, COALESCE(v.vl, 0) AS nb_vl, "
    "COALESCE(v.pl, 0) AS nb_pl, COALESCE(v.r2, 0) AS nb_2rm, COALESCE(v.velo, 0) AS nb_velo, "
    "CASE WHEN COALESCE(v.pl, 0) > 0 THEN 1 ELSE 0 END AS has_pl, v.mx AS catv_max "
    "FROM caracteristiques a LEFT JOIN (SELECT Num_Acc AS k, count(*) AS n, max(c) AS mx, "
    "count(*) FILTER (WHERE c = 7) AS vl, count(*) FILTER (WHERE c BETWEEN 13 AND 17) AS pl, "
    "count(*) FILTER (WHERE c BETWEEN 30 AND 34) AS r2, count(*) FILTER (WHERE c = 1) AS velo "
    f"FROM (SELECT Num_Acc, {sql_int('catv')} AS c FROM vehicules) GROUP BY Num_Acc) v "
    "ON a.Num_Acc = v.k")


def join_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents with at least one person, with person count, worst code and severity label."""
    tables = inputs.raw(spark, data_dir)
    labelled = rollups.label_severity(rollups.person_rollup(tables["usagers"]))
    joined = merge.join_severity(tables["caracteristiques"].select("Num_Acc"), labelled)
    return joined.select("Num_Acc", "nb_usagers", "gravite_max", "accident_grave")


JOIN_SEVERITY_SQL = (
    "SELECT a.Num_Acc, p.nb_usagers, p.gravite_max, p.accident_grave FROM caracteristiques a "
    "JOIN (SELECT Num_Acc AS k, count(*) AS nb_usagers, max(g) AS gravite_max, "
    f"CASE WHEN max(g) <= 3 THEN 1 ELSE 0 END AS accident_grave FROM {_PERSONS} GROUP BY Num_Acc) p "
    "ON a.Num_Acc = p.k")


def decode_factor_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accident's cleaned light, weather and area codes with their display labels."""
    acc = inputs.raw(spark, data_dir)["caracteristiques"]
    labels = inputs.labels(spark, data_dir)
    rules = {c: ACCIDENT_DEFAULTS[c] for c in ("lum", "atm", "agg")}
    typed = cleaning.impute_codes(cleaning.clean_code_columns(acc, tuple(rules)), rules)
    out = typed.select("Num_Acc", "lum", "atm", "agg")
    for factor in ("lum", "atm", "agg"):
        out = merge.decode_labels(out, factor, labels)
    return out.select("Num_Acc", "lum", "lum_label", "atm", "atm_label", "agg", "agg_label")


DECODE_FACTOR_LABELS_SQL = (
    "WITH a AS (SELECT Num_Acc, "
    f"CASE WHEN {sql_int('lum')} IS NULL OR {sql_int('lum')} IN (-1, 0) THEN 1 ELSE {sql_int('lum')} END AS lum, "
    f"CASE WHEN {sql_int('atm')} IS NULL OR {sql_int('atm')} = -1 THEN 1 ELSE {sql_int('atm')} END AS atm, "
    f"CASE WHEN {sql_int('agg')} IS NULL OR {sql_int('agg')} = 0 THEN 2 ELSE {sql_int('agg')} END AS agg "
    "FROM caracteristiques) "
    "SELECT a.Num_Acc, a.lum, l1.label AS lum_label, a.atm, l2.label AS atm_label, a.agg, "
    "l3.label AS agg_label FROM a "
    "LEFT JOIN (SELECT DISTINCT code, label FROM code_labels WHERE factor = 'lum') l1 ON CAST(a.lum AS VARCHAR) = l1.code "
    "LEFT JOIN (SELECT DISTINCT code, label FROM code_labels WHERE factor = 'atm') l2 ON CAST(a.atm AS VARCHAR) = l2.code "
    "LEFT JOIN (SELECT DISTINCT code, label FROM code_labels WHERE factor = 'agg') l3 ON CAST(a.agg AS VARCHAR) = l3.code")
