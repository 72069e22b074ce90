"""Incremental person rollup and light-condition severity while person files arrive.

Both jobs read person files as a file stream with the fixed all-text
schema and keep their progress in a checkpoint folder: a restart after a
stop resumes from the last committed micro-batch, so no file is lost or
counted twice.

Outputs are idempotent and can be read at any time: each micro-batch writes to
a folder named after its batch id, a batch replayed after a failure writes the
same rows again, and readers use only folders that were written to their end.
The light rate table is small and written whole by every micro-batch. The
person rollup writes the accidents that changed and, every few batches, a
snapshot of the whole table, so that reading it does not take its whole history.

State lives in Spark's state store in the JVM (one aggregate per accident
for the rollup, at most three deduplication keys per accident for the light
rates), spread over the shuffle partitions; on a large cluster a RocksDB
state store provider keeps it off the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.codes import ACCIDENT_DEFAULTS, SEVERE_MAX_CODE, severity_rate
from crashlens.functions.parsing import lenient_int
from crashlens.operators.cleaning import clean_code_columns, impute_codes
from crashlens.operators.rollups import label_severity, person_rollup
from crashlens.sources.schemas import RAW_COLUMNS, raw_schema


def person_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Person files under `source` (a folder or a glob) as a stream of all-text rows.

    CSV files bind columns by position (`;`-separated, with a header);
    Parquet files bind them by name.
    """
    reader = spark.readStream.schema(raw_schema("usagers"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.option("sep", ";").option("header", True).csv(source)
    if fmt == "parquet":
        return reader.parquet(source).select(*RAW_COLUMNS["usagers"])
    raise ValueError(f"unsupported format: {fmt!r}")


def complete_batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the micro-batches whose output under `folder` was written to its end, in order."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch_id=*/_SUCCESS")
    files = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(int(file.getPath().getParent().getName().split("=")[1]) for file in files or ())


def start_person_rollup(persons: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True, snapshot_every: int = 20):
    """Start the incremental per-accident person rollup; returns the running query.

    The rollup is Spark's stateful streaming aggregation in update mode: each
    micro-batch emits the accidents whose counts changed, with their new
    totals, and the sink writes them under `out_dir/changes`. Every
    `snapshot_every` batches it also writes the table as it was before the
    batch under `out_dir/snapshots`.
    """
    root = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")
        if batch_id and batch_id % snapshot_every == 0:
            latest_rows(batch.sparkSession, root, before=batch_id).write.mode("overwrite").parquet(
                f"{root}/snapshots/batch_id={batch_id}")

    rollup = label_severity(person_rollup(persons))
    writer = (rollup.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# Columns of the per-accident person rollup the stream maintains.
ROLLUP_SCHEMA = ("Num_Acc string, gravite_max int, nb_usagers bigint, nb_tues bigint, "
                 "nb_hospitalises bigint, nb_blesses_legers bigint, accident_grave int")
# Columns of the light-condition rate table.
RATES_SCHEMA = "lum int, accidents bigint, severe bigint, taux_gravite double"


def latest_rows(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The current person rollup: per accident, the row of the latest micro-batch that changed it.

    Reads the newest snapshot and the changes since. `before` gives the table as
    it was before that micro-batch. Without any finished batch it is empty.
    """
    root = out_dir.rstrip("/")
    snapshots, changes = (
        [batch for batch in complete_batches(spark, f"{root}/{kind}") if before is None or batch < before]
        for kind in ("snapshots", "changes"))
    rows = spark.createDataFrame([], f"{ROLLUP_SCHEMA}, batch_id int")
    if snapshots:
        changes = [batch for batch in changes if batch >= snapshots[-1]]
        rows = spark.read.parquet(f"{root}/snapshots/batch_id={snapshots[-1]}").withColumn("batch_id", F.lit(-1))
    if changes:
        rows = rows.unionByName(spark.read.option("basePath", f"{root}/changes").parquet(
            *[f"{root}/changes/batch_id={batch}" for batch in changes]))
    values = [name for name in rows.columns if name not in ("Num_Acc", "batch_id")]
    return rows.groupBy("Num_Acc").agg(F.max_by(F.struct(*values), "batch_id").alias("row")).select(
        "Num_Acc", "row.*")


# Person rows folded per accident inside one map task: whether any row has a readable
# injury code, and whether any code is above the severity threshold.
FOLDED_SCHEMA = "Num_Acc string, has_grav boolean, above boolean"


def person_folder(threshold: int = SEVERE_MAX_CODE):
    """The per-task fold of person rows, as a function for `mapInPandas`.

    Each Arrow batch of (`Num_Acc`, `grav`) rows becomes one row per
    accident: whether any code is readable and whether any is above
    `threshold`. It is a stateless, map-side step: an accident with a very
    large number of rows in a micro-batch leaves each task as a single row,
    so the shuffle to the deduplication state moves at most one row per
    accident and task. The function is a closure, which Spark ships to the
    executors by value, so they need pandas but not this package.
    """
    def fold(batches):
        import pandas

        for pdf in batches:
            if pdf.empty:
                continue
            grav = pdf.groupby("Num_Acc", sort=False)["grav"]
            yield pandas.DataFrame({
                "has_grav": grav.count() > 0,
                "above": grav.max().fillna(threshold).astype("int64") > threshold,
            }).reset_index()

    return fold


def accident_lum(accidents: DataFrame) -> DataFrame:
    """Accident number and cleaned light condition (NULL, -1 and 0 read as 1)."""
    rules = {"lum": ACCIDENT_DEFAULTS["lum"]}
    return impute_codes(clean_code_columns(accidents.select("Num_Acc", "lum"), ("lum",)), rules)


def start_light_severity(persons: DataFrame, accidents: DataFrame, out_dir: str,
                         checkpoint: str, available_now: bool = True):
    """Start the incremental severity rate per light condition; returns the running query.

    An accident is severe when it has a readable injury code and none above
    3, so per light condition

        severe = accidents with a readable code - accidents with a code above 3,

    and each term counts distinct accidents. Person rows are folded per
    accident within each task (`person_folder`), turned into at most three
    (accident, kind) facts (`any`, `grav`, `above`), deduplicated by Spark's
    streaming deduplication (state: at most three keys per accident, in the
    JVM), joined to the fixed accident table for the light condition (rows of
    unknown accidents drop out) and counted per light condition. Each
    micro-batch writes the whole rate table, one row per light condition, to
    its own folder under `out_dir/rates`. Every accident is counted once, however many
    person rows it gains and in whatever order they arrive.
    """
    typed = persons.select("Num_Acc", lenient_int("grav").alias("grav"))
    folded = typed.mapInPandas(person_folder(), FOLDED_SCHEMA)
    kinds = F.array_compact(F.array(F.lit("any"), F.when(F.col("has_grav"), F.lit("grav")),
                                     F.when(F.col("above"), F.lit("above"))))
    facts = folded.select("Num_Acc", F.explode(kinds).alias("kind")).dropDuplicates(
        ["Num_Acc", "kind"])
    joined = facts.join(accident_lum(accidents), "Num_Acc", "inner")
    counts = joined.groupBy("lum").agg(
        F.count_if(F.col("kind") == "any").alias("accidents"),
        F.count_if(F.col("kind") == "grav").alias("with_grav"),
        F.count_if(F.col("kind") == "above").alias("above"))
    rates = counts.select(
        "lum", "accidents", (F.col("with_grav") - F.col("above")).alias("severe")
    ).withColumn("taux_gravite", severity_rate(F.col("severe"), F.col("accidents")))
    root = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/rates/batch_id={batch_id}")

    writer = (rates.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rate table of the latest finished micro-batch, highest rate first; empty before the first."""
    root = f"{out_dir.rstrip('/')}/rates"
    batches = complete_batches(spark, root)
    rates = spark.read.parquet(f"{root}/batch_id={batches[-1]}") if batches else spark.createDataFrame(
        [], RATES_SCHEMA)
    return rates.select("lum", "accidents", "severe", "taux_gravite").orderBy(
        F.desc("taux_gravite"), "lum")
