"""Streaming jobs: final results equal the batch results, across restarts and file order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crashlens.operators.rollups import label_severity, person_rollup
from crashlens.plans import streams
from crashlens.sources.readers import load_raw_tables
from crashlens.streaming import persons
from tests.oracle import duckdb_frame, rows_of

LIGHT_SQL = """
WITH p AS (SELECT Num_Acc, max(CASE WHEN regexp_matches(grav, '^\\s*[+-]?\\d+(\\.\\d*)?\\s*$')
             THEN TRY_CAST(regexp_extract(grav, '^\\s*([+-]?\\d+)', 1) AS INTEGER)
             WHEN regexp_matches(grav, '^\\s*([+-]\\.\\d*|\\.\\d+)\\s*$') THEN 0 END) AS g
           FROM usagers GROUP BY Num_Acc),
a AS (SELECT Num_Acc, CASE WHEN l IS NULL OR l IN (-1, 0) THEN 1 ELSE l END AS lum FROM
      (SELECT Num_Acc, CASE WHEN regexp_matches(lum, '^\\s*[+-]?\\d+(\\.\\d*)?\\s*$')
              THEN TRY_CAST(regexp_extract(lum, '^\\s*([+-]?\\d+)', 1) AS INTEGER)
              WHEN regexp_matches(lum, '^\\s*([+-]\\.\\d*|\\.\\d+)\\s*$') THEN 0 END AS l
       FROM caracteristiques))
SELECT lum, count(*) AS accidents, count(*) FILTER (WHERE g <= 3) AS severe,
       round(CAST(count(*) FILTER (WHERE g <= 3) AS DOUBLE) / count(*) * 100, 2) AS taux_gravite
FROM a JOIN p ON a.Num_Acc = p.Num_Acc GROUP BY lum ORDER BY taux_gravite DESC, lum
"""


def _split_person_files(spark, data_dir, folder, parts=3):
    """Write the person table as several files, split by a hash so accidents straddle files."""
    usagers = load_raw_tables(spark, data_dir)["usagers"]
    bucket = F.pmod(F.xxhash64("id_usager"), F.lit(parts))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        usagers.filter(bucket == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_person_rollup_equals_batch(spark, mid_dir):
    got = streams.stream_person_rollup(spark, mid_dir)
    want = label_severity(person_rollup(load_raw_tables(spark, mid_dir)["usagers"]))
    cols = got.columns
    assert cols == ["Num_Acc", "gravite_max", "nb_usagers", "nb_tues", "nb_hospitalises",
                    "nb_blesses_legers", "accident_grave"]
    assert got.exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got).count() == 0


def test_stream_person_rollup_survives_restart(spark, small_dir, scratch):
    staged = os.path.join(scratch, "staged")
    _split_person_files(spark, small_dir, staged)
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for i in range(3):
        os.rename(os.path.join(staged, f"part{i}"), os.path.join(source, f"part{i}"))
        stream = persons.person_stream(spark, os.path.join(source, "*"))
        persons.start_person_rollup(stream, out, ck).awaitTermination()
    got = persons.latest_rows(spark, out)
    want = label_severity(person_rollup(load_raw_tables(spark, small_dir)["usagers"]))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0


def test_stream_light_severity_matches_sql(spark, mid_dir):
    got = rows_of(streams.stream_light_severity(spark, mid_dir).toPandas(),
                  ["lum", "accidents", "severe", "taux_gravite"])
    want = rows_of(duckdb_frame(LIGHT_SQL, mid_dir), ["lum", "accidents", "severe", "taux_gravite"])
    assert got == want


def test_stream_light_severity_counts_each_accident_once_across_restarts(spark, small_dir,
                                                                         scratch):
    staged = os.path.join(scratch, "staged")
    _split_person_files(spark, small_dir, staged)
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    accidents = load_raw_tables(spark, small_dir)["caracteristiques"]
    for i in (2, 0, 1):
        os.rename(os.path.join(staged, f"part{i}"), os.path.join(source, f"part{i}"))
        stream = persons.person_stream(spark, os.path.join(source, "*"))
        persons.start_light_severity(stream, accidents, out, ck).awaitTermination()
    got = rows_of(persons.current_rates(spark, out).toPandas(),
                  ["lum", "accidents", "severe", "taux_gravite"])
    want = rows_of(duckdb_frame(LIGHT_SQL, small_dir), ["lum", "accidents", "severe", "taux_gravite"])
    assert got == want


def test_person_stream_reads_csv_files_by_position(spark, small_dir, scratch):
    usagers = load_raw_tables(spark, small_dir)["usagers"]
    source = os.path.join(scratch, "csv")
    # Header names differ from the fixed schema on purpose: CSV columns bind by position.
    usagers.toDF(*[f"c{i}" for i in range(len(usagers.columns))]).repartition(3).write.csv(
        source, sep=";", header=True)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    stream = persons.person_stream(spark, source, fmt="csv")
    persons.start_person_rollup(stream, out, ck).awaitTermination()
    got = persons.latest_rows(spark, out)
    want = label_severity(person_rollup(usagers))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0


def test_streams_over_several_micro_batches_in_one_run(spark, small_dir, scratch):
    staged = os.path.join(scratch, "staged")
    _split_person_files(spark, small_dir, staged, parts=4)
    source = os.path.join(staged, "*")
    accidents = load_raw_tables(spark, small_dir)["caracteristiques"]
    out, ck = os.path.join(scratch, "rates"), os.path.join(scratch, "ck-rates")
    stream = persons.person_stream(spark, source, max_files_per_trigger=1)
    query = persons.start_light_severity(stream, accidents, out, ck)
    query.awaitTermination()
    assert len(query.recentProgress) >= 4
    got = rows_of(persons.current_rates(spark, out).toPandas(),
                  ["lum", "accidents", "severe", "taux_gravite"])
    want = rows_of(duckdb_frame(LIGHT_SQL, small_dir), ["lum", "accidents", "severe", "taux_gravite"])
    assert got == want
    table, ck2 = os.path.join(scratch, "rollup"), os.path.join(scratch, "ck-rollup")
    stream = persons.person_stream(spark, source, max_files_per_trigger=1)
    persons.start_person_rollup(stream, table, ck2, snapshot_every=2).awaitTermination()
    assert persons.complete_batches(spark, f"{table}/snapshots") == [2]
    got = persons.latest_rows(spark, table)
    want = label_severity(person_rollup(load_raw_tables(spark, small_dir)["usagers"]))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0


def test_a_half_written_batch_leaves_the_last_good_result(spark, small_dir, scratch):
    source = os.path.join(scratch, "incoming")
    _split_person_files(spark, small_dir, source, parts=1)
    accidents = load_raw_tables(spark, small_dir)["caracteristiques"]
    rates, table = os.path.join(scratch, "rates"), os.path.join(scratch, "table")
    stream = persons.person_stream(spark, os.path.join(source, "*"))
    persons.start_light_severity(stream, accidents, rates, f"{scratch}/ck-rates").awaitTermination()
    persons.start_person_rollup(stream, table, f"{scratch}/ck-table").awaitTermination()
    before = persons.current_rates(spark, rates).collect(), persons.latest_rows(spark, table).count()
    for folder in (f"{rates}/rates", f"{table}/changes", f"{table}/snapshots"):
        os.makedirs(f"{folder}/batch_id=7")
        with open(f"{folder}/batch_id=7/part-0.parquet", "wb") as file:
            file.write(b"cut off")  # made up: a file whose writer stopped
    assert (persons.current_rates(spark, rates).collect(), persons.latest_rows(spark, table).count()) == before


def test_readers_before_any_micro_batch_give_empty_tables(spark, scratch):
    rollup = persons.latest_rows(spark, os.path.join(scratch, "never-written"))
    assert rollup.count() == 0 and rollup.columns[0] == "Num_Acc"
    rates = persons.current_rates(spark, os.path.join(scratch, "never-written"))
    assert rates.count() == 0 and rates.columns == ["lum", "accidents", "severe", "taux_gravite"]
