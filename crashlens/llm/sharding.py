"""Sharding by jump consistent hashing.

A document's shard follows from its key and the number of shards alone: no
table of ring positions is kept, and appending a shard moves only the documents
that belong into the new one (Lamping and Veach, 2014).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.inputs import documents, number_rows

STEP = 2862933555777941757  # multiplier of the published 64-bit linear congruential generator


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard from 0 to `shards` - 1 of each 64-bit key."""
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), dtype=np.int64)
    active = np.arange(len(state))
    while len(active):
        state[active] = state[active] * np.uint64(STEP) + np.uint64(1)
        draw = (state[active] >> np.uint64(33)).astype(np.float64) + 1
        jump = ((shard[active] + 1) * (2.0 ** 31 / draw)).astype(np.int64)
        active, jump = active[jump < shards], jump[jump < shards]
        shard[active] = jump
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a key column of any type; NULL is a key like any other."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards))

    return shard(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Key, shard, place in the shard (`slot`, from 0) and shard after one more is appended.

    Repeated keys share a shard and take one slot each. An empty table gives none.
    """
    placed = docs.select(F.col(key), shard_of(F.col(key), shards).alias("shard"),
                         shard_of(F.col(key), shards + 1).alias("grown_shard"))
    return number_rows(placed, "shard", [key], "slot")


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write `docs` as Parquet with one folder `shard=N` for each shard that has rows."""
    docs.withColumn("shard", shard_of(F.col(key), shards)).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 24 shards, with its size and a checksum of its text.

    `size` is the text's UTF-8 bytes plus 8 for the key; a NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), shard_of(F.col("doc_id"), 24).alias("shard"),
        shard_of(F.col("doc_id"), 25).alias("grown_shard"))
    return number_rows(docs, "shard", ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
