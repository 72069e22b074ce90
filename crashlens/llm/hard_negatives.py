"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors are kept by dimension, in blocks. For each anchor a block is read one group of
dimensions at a time, those first where the anchor is largest. What the dimensions not
yet read can add lies between bounds from their least and greatest values, which rules
out most candidates early (BOND: de Vries and others, 2002).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.inputs import join_groups
from crashlens.llm.vector_search import matrix
from crashlens.session import materialize

BLOCK = 4096  # vectors, and anchors, that are compared at a time
STEP = 8  # dimensions that are read at a time

Choice = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Columns:
    """A block of vectors by dimension, in the order of their ids."""

    def __init__(self, block: pa.Table):
        order = np.argsort(block["vec_id"].to_numpy())
        self.ids, self.labels = block["vec_id"].to_numpy()[order], block["label"].to_numpy()[order]
        self.values = np.ascontiguousarray(matrix(block["vector"])[order].T)
        self.lowest, self.highest = self.values.min(axis=1), self.values.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep: Choice) -> tuple[np.ndarray, np.ndarray]:
        """The `rows` that `keep` leaves when all dimensions are read, with their exact scores.

        `keep` is asked after every step with the lowest and highest score that each row
        can still reach.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.lowest, anchor * self.highest])[:, order]
        rest = np.zeros((2, len(anchor) + 1))
        rest[:, :-1] = np.stack([ends.min(axis=0), ends.max(axis=0)])[:, ::-1].cumsum(axis=1)[:, ::-1]
        scores = np.zeros(len(rows))
        for start in range(0, len(anchor), STEP):
            read = order[start:start + STEP]
            scores = scores + anchor[read] @ self.values[np.ix_(read, rows)]
            low, high = rest[:, min(start + STEP, len(anchor))]
            stay = keep(scores + low, scores + high)
            rows, scores = rows[stay], scores[stay]
        return rows, scores


def among_best(count: int) -> Choice:
    """Keeps rows that may be among the `count` best."""
    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= (np.partition(low, -count)[-count] if len(low) > count else -np.inf)
    return keep


def best_in_windows(least: np.ndarray, most: np.ndarray, count: int) -> Choice:
    """Keeps rows that may be among the `count` best between `least` and `most` of any window."""
    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        possible = np.zeros(len(low), dtype=bool)
        for start, end in zip(least, most):
            sure = low[(low >= start) & (high <= end)]
            bound = np.partition(sure, -count)[-count] if len(sure) >= count else start
            possible |= (high >= bound) & (low <= end)
        return possible
    return keep


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` highest scores, ties by the smaller id."""
    return np.lexsort((ids, -scores))[:count]


def columns_table(rows: list[tuple], names: list[str]) -> pa.Table:
    """Rows of integers as a table of longs."""
    columns = np.array(rows, dtype=np.int64).reshape(len(rows), len(names)).T
    return pa.table([pa.array(column) for column in columns], names)


def deal(rows: DataFrame, blocks: Column, name: str) -> DataFrame:
    """Deal rows by vec_id into blocks numbered from 0, in the new column `name`."""
    return rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), blocks))


def copies(blocks: Column) -> Column:
    """One copy of a row for each block."""
    return F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))


def find_positives(vectors: DataFrame, anchors: DataFrame, count: int) -> DataFrame:
    """The `count` best other rows of each anchor's label: vec_id, positive_id, score.

    Labels are dealt into blocks too, so one that holds most rows is searched by many tasks.
    """
    sizes = vectors.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).join(
        anchors.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).alias("parts")), "label")
    sizes = materialize(sizes)

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(candidates) and len(asked):
            block = Columns(candidates)
            for own, anchor in zip(asked["vec_id"].to_numpy(), matrix(asked["vector"])):
                rows, scores = block.scan(anchor, np.flatnonzero(block.ids != own), among_best(count))
                found += [(own, block.ids[rows[i]], scores[i]) for i in best(block.ids[rows], scores, count)]
        return columns_table(found, ["vec_id", "positive_id", "score"])

    keys = ["label", "block", "part"]
    dealt = deal(join_groups(vectors, sizes, ["label"], "vec_id"), F.col("blocks"), "block").withColumn(
        "part", copies(F.col("parts"))).select("vec_id", "vector", *keys)
    asking = deal(join_groups(anchors, sizes, ["label"], "vec_id"), F.col("parts"), "part").withColumn(
        "block", copies(F.col("blocks"))).select("vec_id", "vector", *keys)
    by_score = Window.partitionBy("vec_id").orderBy(F.desc("score"), "positive_id")
    return dealt.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(
        search, "vec_id long, positive_id long, score long").withColumn(
        "place", F.row_number().over(by_score)).where(F.col("place") <= count).drop("place")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within a window of scores.

    `vectors` has vec_id, label and an integer `vector` of one length for all rows; scores are
    inner products, exact up to 2^53. The positives are the best other rows of the anchor's
    label. A negative scores between `least` and `most` percent of the positive. Equal scores go
    by the smaller vec_id. Rows without vec_id or label take no part; of rows that repeat a
    vec_id the smallest counts. Anchors without positives or negatives have no rows.
    """
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").groupBy("vec_id").agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row"))
    vectors = materialize(usable.select("vec_id", "row.*"))
    anchors = materialize(vectors.where(is_anchor))
    chosen = find_positives(vectors, anchors, positives).groupBy("vec_id").agg(
        F.collect_list(F.struct("positive_id", "score")).alias("positives"))  # at most `positives` of each
    asked = materialize(anchors.join(chosen, "vec_id"))
    blocks, parts = (F.lit(max(1, -(-rows.count() // BLOCK))).cast("long") for rows in (vectors, asked))

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(candidates) and len(asked):
            block = Columns(candidates)
            for own, label, anchor, pairs in zip(asked["vec_id"].to_numpy(), asked["label"].to_numpy(),
                                                 matrix(asked["vector"]), asked["positives"].to_pylist()):
                score = np.array([pair["score"] for pair in pairs])
                low, high = -(-least * score // 100), most * score // 100
                rows, scores = block.scan(anchor, np.flatnonzero(block.labels != label),
                                          best_in_windows(low, high, negatives))
                for pair, start, end in zip(pairs, low, high):
                    inside = np.flatnonzero((scores >= start) & (scores <= end))
                    found += [(own, pair["positive_id"], block.ids[rows[i]], pair["score"], scores[i])
                              for i in inside[best(block.ids[rows[inside]], scores[inside], negatives)]]
        return columns_table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    keys = ["block", "part"]
    dealt = deal(vectors, blocks, "block").withColumn("part", copies(parts))
    asking = deal(asked, parts, "part").withColumn("block", copies(blocks))
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return dealt.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(
        search, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    ).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mine_embeddings(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth row of (vec_id, embedding, label), by rounded vectors.

    A component x counts as floor(256 x). Vectors that are NULL or hold a NULL or
    non-finite component take no part.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rounded = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")
    return mine_hard_negatives(embeddings.where(usable).select("vec_id", "label", rounded), F.col("vec_id") % 50 == 0)
