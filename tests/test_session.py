"""Checkpoint folder and written intermediate tables."""

from __future__ import annotations

from crashlens.session import checkpoint_dir, materialize, scratch_path


def test_checkpoint_folder_comes_from_the_session(spark):
    folder = checkpoint_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir()
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(folder.rstrip("/"))


def test_materialize_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "rand() AS x")
    saved = materialize(df)
    assert saved.dtypes == df.dtypes
    assert saved.orderBy("id").collect() == saved.orderBy("id").collect()
    assert [r["id"] for r in saved.orderBy("id").collect()] == list(range(100))


def test_intermediate_tables_are_packed_tightly(spark):
    from crashlens.session import materialize
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)
