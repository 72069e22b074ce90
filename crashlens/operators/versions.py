"""A stored accident table that takes late and corrected person records and keeps earlier versions.

The store is a folder. Its tables are divided by filing year. Every load writes the
years that it changes to new folders and then publishes a list of the folders that now
make up the tables. Readers follow the latest finished list, so they see a load whole or
not at all, and a load that fails half-way changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.codes import GRAV_HOSPITALISED, GRAV_KILLED
from crashlens.functions.parsing import lenient_int
from crashlens.session import materialize
from crashlens.streaming.persons import complete_batches

COUNTS = ("persons", "killed", "hospitalised")
SCHEMAS = {
    "persons": "id_usager string, Num_Acc string, grav int, filing_year string",
    "versions": "Num_Acc string, version int, persons long, killed long, hospitalised long, is_current boolean, filing_year string",
}
LIST = "name string, filing_year string, load int"


def published(spark: SparkSession, store: str) -> tuple[int, DataFrame]:
    """Number of the next load, and the list of folders in force: one row per table and filing year."""
    loads = complete_batches(spark, f"{store}/published")
    rows = spark.read.schema(LIST).parquet(f"{store}/published/batch_id={loads[-1]}") if loads \
        else spark.createDataFrame([], LIST)
    return (loads[-1] + 1 if loads else 0), rows


def read_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The table `persons` or `versions` as last published; empty before the first load."""
    folders = [f"{store}/{name}/load={row.load}/filing_year={row.filing_year}"
               for row in published(spark, store)[1].where(F.col("name") == name).collect()]  # one per year
    if not folders:
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(f"{SCHEMAS[name]}, load int").option("basePath", f"{store}/{name}").parquet(*folders).drop("load")


def load_records(store: str, accidents: DataFrame, persons: DataFrame) -> list[str]:
    """Add person records to the store and replace those with the same id_usager; returns the filing years rewritten.

    An accident gets a new version where its persons, killed or hospitalised change. The first load
    gives every one of `accidents` a version, also without persons; later loads do so for new
    accidents of the years that they change. Records of unknown accidents are ignored.
    Loading the same records again changes nothing.
    """
    spark = accidents.sparkSession
    number, folders = published(spark, store)
    year = F.substring("Num_Acc", 1, 4).alias("filing_year")
    known = accidents.select("Num_Acc", year)
    stored = read_table(spark, store, "persons")
    given = persons.select("id_usager", "Num_Acc", lenient_int("grav").alias("grav")).groupBy("id_usager").agg(
        F.min(F.struct("Num_Acc", "grav")).alias("p")).select("id_usager", "p.*").join(known, "Num_Acc")
    before = stored.select("id_usager", F.struct("Num_Acc", "grav").alias("before"))
    changed = materialize(given.join(before, "id_usager", "left").where(
        "NOT (before <=> struct(Num_Acc, grav))").select("id_usager", "Num_Acc", "grav", "filing_year"))
    years = sorted(row.filing_year for row in (changed if number else known).select("filing_year").distinct().collect())
    if not years:
        return []
    persons = materialize(stored.where(F.col("filing_year").isin(years)).join(changed, "id_usager", "left_anti").select(
        changed.columns).union(changed))
    counts = persons.groupBy("Num_Acc").agg(
        F.count("*").alias("persons"), F.count_if(F.col("grav") == GRAV_KILLED).alias("killed"),
        F.count_if(F.col("grav") == GRAV_HOSPITALISED).alias("hospitalised"))
    now = known.where(F.col("filing_year").isin(years)).join(counts, "Num_Acc", "left").fillna(0, COUNTS)
    versions = read_table(spark, store, "versions").where(F.col("filing_year").isin(years))
    latest = versions.where("is_current").select("Num_Acc", "version", F.struct(*COUNTS).alias("before"))
    newer = materialize(now.join(latest, "Num_Acc", "left").where(~F.col("before").eqNullSafe(F.struct(*COUNTS))).select(
        "Num_Acc", (F.coalesce("version", F.lit(0)) + 1).alias("version"), *COUNTS, F.lit(True).alias("is_current"), "filing_year"))
    replaced = newer.select("Num_Acc", F.lit(True).alias("replaced"))
    versions = versions.join(replaced, "Num_Acc", "left").withColumn(
        "is_current", F.col("is_current") & F.col("replaced").isNull()).select(newer.columns).union(newer)
    added = []
    for name, rows in (("persons", persons), ("versions", versions)):
        rows = materialize(rows)
        rows.repartition("filing_year", F.pmod(F.xxhash64("Num_Acc"), F.lit(64))).write.mode("overwrite").partitionBy(
            "filing_year").parquet(f"{store}/{name}/load={number}")
        added.append(rows.select(F.lit(name).alias("name"), "filing_year", F.lit(number).alias("load")).distinct())
    folders.where(~F.col("filing_year").isin(years)).union(added[0]).union(added[1]).coalesce(1).write.mode(
        "overwrite").parquet(f"{store}/published/batch_id={number}")
    return years
