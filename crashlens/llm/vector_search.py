"""Exact search for the vectors with the highest inner products, by a pivot-distance index.

One added component gives all indexed vectors the same length, so that a higher
inner product means a smaller distance. Vectors are keyed by their nearest pivot
and their distance from it, in rings around each pivot (Jagadish and others, 2005).
A query first searches the ring it lies in. By the triangle inequality, the
distance of its k-th best result then rules out all rings that lie too far from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.inputs import number_rows
from crashlens.session import materialize

PIVOTS = 16
RINGS = 8  # around each pivot, of equal width
BLOCK = 1024  # vectors, and queries, that are compared at a time


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of integer vectors as rows of doubles; sums of their products stay exact."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Distance of each vector from each pivot, with the component that evens out lengths.

    Queries have 0 there. Indexed vectors, pivots included, have what they lack to
    the `longest` squared length.
    """
    def lacking(rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(longest - (rows ** 2).sum(axis=1), 0))

    own = np.zeros(len(vectors)) if query else lacking(vectors)
    squares = (vectors ** 2).sum(axis=1) + own ** 2
    inner = vectors @ pivots.T + np.outer(own, lacking(pivots))
    return np.sqrt(np.maximum(squares[:, None] + longest - 2 * inner, 0))


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each query the `k` rows with the highest inner products: query_id, rank, vec_id, score.

    `vectors` has vec_id and an integer `vector` of one length for all rows; rows
    where `is_query` holds are queries, and every other row is a candidate. Equal
    scores go by the smaller vec_id. Without other rows a query has no result.
    """
    spark = vectors.sparkSession
    vectors = materialize(vectors.select("vec_id", "vector"))
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    longest = vectors.agg(F.max(square)).first()[0]
    nearest = "query_id long, rank int, vec_id long, score long"
    if longest is None:
        return spark.createDataFrame([], nearest)
    pivots = np.array([row.vector for row in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(
        PIVOTS).collect()], dtype=np.float64)
    width = 2 * np.sqrt(longest) / RINGS + 1e-9  # no two points lie farther apart than the diameter

    @F.arrow_udf("struct<ring: int, distance: double>")
    def place(column: pa.Array) -> pa.Array:
        distances = pivot_distances(matrix(column), pivots, longest, query=False)
        pivot, distance = distances.argmin(axis=1), distances.min(axis=1)
        ring = pivot * RINGS + np.minimum(distance // width, RINGS - 1).astype(int)
        return pa.StructArray.from_arrays(
            [pa.array(ring.astype(np.int32)), pa.array(distance)], ["ring", "distance"])

    index = materialize(vectors.select("vec_id", "vector", place("vector").alias("p")).select(
        "vec_id", "vector", "p.*"))
    rings = index.groupBy("ring").agg(
        F.min("distance"), F.max("distance"), F.count("*")).orderBy("ring").collect()
    ring, inner, outer, sizes = (np.array(column) for column in zip(*rings))
    blocks = -(-sizes // BLOCK)
    index = materialize(number_rows(index, "ring", ["vec_id"], "number").select(
        "vec_id", "vector", "ring", F.expr(f"int(number div {BLOCK})").alias("block")))
    queries = vectors.where(is_query)
    parts = max(1, -(-queries.count() // BLOCK))
    queries = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))

    @F.arrow_udf("array<struct<ring: int, block: int>>")
    def reached(column: pa.Array, least: pa.Array) -> pa.Array:
        """Blocks of the rings that can hold a score of `least`; without one, of the nearest ring."""
        rows = matrix(column)
        least = least.to_numpy(zero_copy_only=False).astype(float)
        distances = pivot_distances(rows, pivots, longest, query=True)[:, ring // RINGS]
        gap = np.maximum(np.maximum(inner - distances, distances - outer), 0)
        farthest = np.sqrt(np.maximum((rows ** 2).sum(axis=1) + longest - 2 * least, 0)) * (1 + 1e-9) + 1e-6
        near = gap <= farthest[:, None]
        home = np.lexsort((distances, gap), axis=1)[:, 0] if len(rows) else []
        near[np.isnan(least)] = False
        near[np.isnan(least), np.asarray(home, dtype=int)[np.isnan(least)]] = True
        found = [[{"ring": int(ring[i]), "block": b} for i in np.flatnonzero(row) for b in range(blocks[i])]
                 for row in near]
        return pa.array(found, pa.list_(pa.struct([("ring", pa.int32()), ("block", pa.int32())])))

    def compare(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        """The k best of a block for each query that asks for it, if not below its `least`."""
        columns = [[], [], []]
        if len(candidates) and len(asked):
            ids, own = candidates["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            order = np.argsort(ids)
            ids, scores = ids[order], matrix(asked["vector"]) @ matrix(candidates["vector"])[order].T
            scores[own[:, None] == ids] = -np.inf
            least = asked["least"].to_numpy().astype(float)
            scores[scores < np.where(np.isnan(least), -np.inf, least)[:, None]] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            query, place = np.nonzero(np.isfinite(np.take_along_axis(scores, best, axis=1)))
            found = best[query, place]
            columns = [own[query], ids[found], scores[query, found].astype(np.int64)]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    def search(asking: DataFrame) -> DataFrame:
        asked = asking.withColumn("at", F.explode(reached("vector", "least"))).select(
            "vec_id", "vector", "least", "part", "at.*")
        copied = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        keys = ["ring", "block", "part"]
        return copied.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
            compare, "query_id long, vec_id long, score long")

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = search(queries.withColumn("least", F.lit(None).cast("long"))).withColumn(
        "rank", F.row_number().over(by_score)).where(F.col("rank") == k)
    least = materialize(first.select(F.col("query_id").alias("q"), F.col("score").alias("least")))
    lowest = -int(longest) - 1  # no inner product is lower
    bounded = queries.join(least, F.col("vec_id") == F.col("q"), "left").withColumn(
        "least", F.coalesce("least", F.lit(lowest)))
    return search(bounded).withColumn("rank", F.row_number().over(by_score)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest of all embeddings to every fiftieth, by inner product of rounded vectors.

    A component x counts as floor(256 x). Vectors that are NULL or hold a NULL or
    non-finite component take no part.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_products(vectors, F.col("vec_id") % 50 == 0, 5)
