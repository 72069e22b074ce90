"""Warnings while accidents are still being reported: notices of casualties, and alarms of departments.

Both jobs keep their progress in a checkpoint folder and write every micro-batch to a
folder named after its id, so a restart repeats no notice and counts no accident twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions.codes import GRAV_HOSPITALISED, GRAV_KILLED
from crashlens.functions.parsing import lenient_int
from crashlens.streaming.persons import complete_batches

PERSON = "id_usager string, Num_Acc string, grav int"
PLACE = "accident_date date, heure int, dep string"
ALARM = "dep string, day date, severe_accidents bigint, recent bigint, usual double, alarm boolean"


def start_writer(rows: DataFrame, folder: str, checkpoint: str, mode: str, available_now: bool, change=None) -> StreamingQuery:
    """Write every micro-batch, after `change`, to its own folder; returns the running query."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (change(batch) if change else batch).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    writer = rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def finished_rows(spark: SparkSession, folder: str, schema: str, latest: bool = False) -> DataFrame:
    """Rows of all finished micro-batches under `folder`, or of the `latest` alone."""
    batches = complete_batches(spark, folder)[-1 if latest else 0:]
    return spark.read.schema(schema).parquet(*[f"{folder}/batch_id={batch}" for batch in batches]) if batches \
        else spark.createDataFrame([], schema)


def start_casualty_notices(persons: DataFrame, accidents: DataFrame, out_dir: str, checkpoint: str,
                           wait: str = "7 days", available_now: bool = True) -> list[StreamingQuery]:
    """Start reporting killed and hospitalised persons, and the place and time of their accidents.

    `accidents` is a stream of Num_Acc and the columns of `PLACE`. One query reports each person
    at once, the other joins persons with accidents, whichever come first. Rows wait for
    their partner, and copies of a person are recognised, for `wait` after their arrival;
    then the state forgets them. Returns both queries.
    """
    severe = persons.select("id_usager", "Num_Acc", lenient_int("grav").alias("grav"), F.current_timestamp().alias("arrived")).where(
        F.col("grav").isin(GRAV_KILLED, GRAV_HOSPITALISED)).withWatermark("arrived", wait).dropDuplicatesWithinWatermark(["id_usager"])
    known = accidents.withColumnRenamed("Num_Acc", "accident").withColumn(
        "seen", F.current_timestamp()).withWatermark("seen", wait)
    met = severe.join(known, F.expr(f"Num_Acc = accident AND seen BETWEEN arrived - INTERVAL {wait} AND arrived + INTERVAL {wait}"))
    places = met.select("id_usager", "accident_date", "heure", "dep")
    return [start_writer(severe.drop("arrived"), f"{out_dir}/persons", f"{checkpoint}/persons", "append", available_now),
            start_writer(places, f"{out_dir}/places", f"{checkpoint}/places", "append", available_now)]


def current_notices(spark: SparkSession, out_dir: str) -> DataFrame:
    """All notices so far: one row per person, `matched` when the accident has arrived too."""
    persons = finished_rows(spark, f"{out_dir}/persons", PERSON).dropDuplicates(["id_usager"])
    places = finished_rows(spark, f"{out_dir}/places", f"id_usager string, {PLACE}").dropDuplicates(["id_usager"])
    return persons.join(places.withColumn("matched", F.lit(True)), "id_usager", "left").fillna(False, ["matched"])


def department_alarms(daily: DataFrame) -> DataFrame:
    """Compare each department's last seven days with its usual week.

    `daily` has dep, day and severe_accidents. The usual week is that of the 364 days before the
    seven; where records do not reach back that far it is NULL, and so is the alarm.
    """
    days = Window.partitionBy("dep").orderBy(F.datediff("day", F.lit("1970-01-01").cast("date")))
    first = F.lit(daily.agg(F.min("day")).first()[0]).cast("date")
    usual = F.coalesce(F.sum("severe_accidents").over(days.rangeBetween(-370, -7)), F.lit(0)) / 52
    return daily.withColumn("recent", F.sum("severe_accidents").over(days.rangeBetween(-6, 0))).withColumn(
        "usual", F.when(F.date_sub("day", 370) >= first, usual)).select(
        "dep", "day", "severe_accidents", "recent", "usual",
        F.expr("recent >= 3 AND recent > usual + 3 * sqrt(usual)").alias("alarm")).withColumn(
        "alarm", F.when(F.col("usual").isNotNull(), F.col("alarm")))


def start_department_alarm(accidents: DataFrame, severe: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start the alarm of departments with suddenly more severe accidents; returns the running query.

    `accidents` is a stream of Num_Acc, accident_date and dep; `severe` is a fixed table of the
    numbers of severe accidents. State holds one count per department and day, and the
    number of every severe accident so that repeated rows count once. Every micro-batch
    writes the whole table of alarms anew, so late rows correct the days they concern.
    """
    counted = accidents.where("accident_date IS NOT NULL AND dep IS NOT NULL").join(
        severe, "Num_Acc", "left_semi").dropDuplicates(["Num_Acc"]).groupBy(
        "dep", F.col("accident_date").alias("day")).agg(F.count("*").alias("severe_accidents"))
    return start_writer(counted, f"{out_dir}/alarms", checkpoint, "complete", available_now, department_alarms)


def current_alarms(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table of alarms after the latest finished micro-batch."""
    return finished_rows(spark, f"{out_dir}/alarms", ALARM, latest=True)
