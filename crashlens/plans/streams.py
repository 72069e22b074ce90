"""Streaming jobs over a data folder's person and accident files.

The person table is read as a file stream (every `usagers*` Parquet file of
the folder) and processed to the end of the files present, then the
current result is read back. Progress and outputs go to fresh folders in
the checkpoint area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.parsing import hour_sql
from crashlens.plans import inputs
from crashlens.plans.alerts import severe_accidents
from crashlens.plans.casualties import DATED_ACCIDENTS_SQL, dated_accidents
from crashlens.plans.sqlparts import sql_hour, sql_int
from crashlens.session import scratch_path
from crashlens.sources.schemas import RAW_COLUMNS, raw_schema
from crashlens.streaming import persons, warnings


def person_files(data_dir: str) -> str:
    """The glob of a data folder's person files."""
    return f"{data_dir.rstrip('/')}/usagers*.parquet"


def stream_person_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-accident person counts and severity label, maintained from the person stream."""
    root = scratch_path(spark, "stream-person-rollup")
    query = persons.start_person_rollup(persons.person_stream(spark, person_files(data_dir)),
                                        f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return persons.latest_rows(spark, f"{root}/table")


def stream_light_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity rate per light condition, each accident counted once, from the person stream."""
    root = scratch_path(spark, "stream-light-severity")
    accidents = inputs.raw(spark, data_dir)["caracteristiques"]
    query = persons.start_light_severity(persons.person_stream(spark, person_files(data_dir)),
                                         accidents, f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return persons.current_rates(spark, f"{root}/out")


def accident_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accident files of a data folder as a stream of all-text rows."""
    return spark.readStream.schema(raw_schema("caracteristiques")).parquet(
        f"{data_dir.rstrip('/')}/caracteristiques*.parquet").select(*RAW_COLUMNS["caracteristiques"])


def stream_casualty_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """A notice for every killed or hospitalised person, with the accident's place and time."""
    root = scratch_path(spark, "stream-casualty-notices")
    accidents = accident_stream(spark, data_dir)
    placed = dated_accidents(accidents, F.expr(hour_sql("hrmn")).alias("heure"), F.col("dep").alias("given")).select(
        "Num_Acc", "accident_date", "heure", F.col("given").alias("dep"))
    for query in warnings.start_casualty_notices(persons.person_stream(spark, person_files(data_dir)), placed,
                                                 f"{root}/out", f"{root}/checkpoint"):
        query.awaitTermination()
    return warnings.current_notices(spark, f"{root}/out")


def stream_department_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a department had suddenly more severe accidents than usual."""
    root = scratch_path(spark, "stream-department-alarm")
    severe = severe_accidents(inputs.raw(spark, data_dir)["usagers"]).where("label = 1").select("Num_Acc")
    warnings.start_department_alarm(dated_accidents(accident_stream(spark, data_dir)), severe,
                                    f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return warnings.current_alarms(spark, f"{root}/out")


STREAM_CASUALTY_NOTICES_SQL = f"""
SELECT DISTINCT id_usager, p.Num_Acc, {sql_int('grav')} AS grav, accident_date, {sql_hour('a.hrmn')} AS heure, c.dep AS dep,
    a.Num_Acc IS NOT NULL AS matched
FROM usagers p LEFT JOIN ({DATED_ACCIDENTS_SQL}) a ON a.Num_Acc = p.Num_Acc LEFT JOIN caracteristiques c ON c.Num_Acc = p.Num_Acc
WHERE {sql_int('grav')} IN (2, 3)"""

STREAM_DEPARTMENT_ALARM_SQL = f"""
WITH d AS (SELECT dep, accident_date AS day, count(*) AS n FROM ({DATED_ACCIDENTS_SQL}) WHERE accident_date IS NOT NULL
    AND dep IS NOT NULL AND Num_Acc IN (SELECT Num_Acc FROM usagers WHERE {sql_int('grav')} IN (2, 3)) GROUP BY ALL),
s AS (SELECT a.dep, a.day, a.n, CAST(sum(b.n) FILTER (WHERE b.day > a.day - 7) AS BIGINT) AS recent,
    CASE WHEN a.day - 370 >= (SELECT min(day) FROM d) THEN coalesce(sum(b.n) FILTER (WHERE b.day <= a.day - 7), 0) / 52 END AS usual
    FROM d a JOIN d b ON a.dep = b.dep AND b.day BETWEEN a.day - 370 AND a.day GROUP BY a.dep, a.day, a.n)
SELECT dep, day, n AS severe_accidents, recent, usual,
    CASE WHEN usual IS NOT NULL THEN recent >= 3 AND recent > usual + 3 * sqrt(usual) END AS alarm FROM s"""
