"""Session-level helpers: where durable intermediate data goes.

Jobs that must cut lineage (so that a lost executor does not replay the
whole plan, and so that a random split is taken from one fixed copy of its
input) write to the checkpoint folder the cluster configures in
`spark.checkpoint.dir`. That folder must be on shared storage. Only a local
session may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROW_GROUP_BYTES = 32 << 20  # of intermediate tables: each writing task holds one in memory


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, configuring it from `spark.checkpoint.dir` if needed.

    Raises when no folder is configured on a cluster; a local session gets a
    fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder of the cluster")
        configured = tempfile.mkdtemp(prefix="crashlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the checkpoint folder, for a job's own outputs."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet under the checkpoint folder and return a DataFrame reading it.

    Later uses read only the columns they need, see exactly the same rows, and
    recover from a lost executor by reading the files again instead of replaying
    the plan. The files are packed with zstd, since they stay until the session ends.
    The folder is removed when the session's JVM ends.
    """
    spark = df.sparkSession
    folder = scratch_path(spark, "rows")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)
