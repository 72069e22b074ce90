"""What the jobs of this package share: reading tables, task batches, gapless numbering."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The `documents` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_chunks(columns: Iterable[pa.Array], max_chars: int = 200_000) -> Iterator[list[str]]:
    """The texts of a task's batches in order, in lists of about `max_chars` characters.

    Keeps the working memory of vectorised code bounded whatever the rows of a
    batch weigh. A text longer than the bound comes alone; NULL texts come as ''.
    """
    for column in columns:
        chunk, size = [], 0
        for value in column:
            text = value.as_py() or ""
            if chunk and size + len(text) > max_chars:
                yield chunk
                chunk, size = [], 0
            chunk.append(text)
            size += len(text)
        if chunk:
            yield chunk


def number_rows(rows: DataFrame, group: str, order: list[str], name: str,
                slices: int = 256) -> DataFrame:
    """Number the rows of each `group` from 0 without gaps, in the new column `name`.

    No task sorts a whole group: rows are dealt into hash slices of the `order`
    columns, numbered inside each slice, and shifted by the sizes of the slices
    before it. `rows` is read twice, so it should be cheap to read again.
    """
    dealt = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = dealt.groupBy(group, "_slice").count().select(
        group, "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order)) - 1
    return (dealt.withColumn("_inside", inside).join(starts, [group, "_slice"])
            .withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_slice", "_start", "_inside"))


def join_groups(rows: DataFrame, groups: DataFrame, by: list[str], key: str = "doc_id",
                copies: int = 64) -> DataFrame:
    """Add to each row the columns of its group's only row in `groups`; NULL is a group too.

    The groups' rows are few but may be unlimited in number, so they are not
    broadcast by force; each is copied, so that the rows of a very large group
    are dealt over several tasks.
    """
    spread = groups.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    spread = spread.withColumnsRenamed({name: f"_{name}" for name in by})
    condition = F.pmod(F.xxhash64(key), F.lit(copies)) == F.col("_copy")
    for name in by:
        condition &= F.col(name).eqNullSafe(F.col(f"_{name}"))
    return rows.join(spread, condition).drop("_copy", *[f"_{name}" for name in by])


def word_count(text: Column) -> Column:
    """Number of words of a text: runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
