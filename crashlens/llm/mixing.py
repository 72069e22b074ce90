"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words. Where a target exceeds its source, all
documents are first taken whole as often as they fit. The rest is a sample of
fixed size without replacement: documents are ranked by random odds divided by
their inclusion odds, and the lowest ranks are taken (Rosén, 1997).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.inputs import documents, join_groups, word_count
from crashlens.session import materialize

LONG_SHARE = 0.01  # documents above this share of their source's size are sampled first
SLICES = 1024  # of each source's ranking


def source_targets(sources: DataFrame, weights: list[float], share: float,
                   most_copies: float) -> DataFrame:
    """Target of each (source, source_size): its weight's part of `share` times all sizes.

    Weights repeat over the sources in code-point order, NULL last. A target stops
    at `most_copies` times its source; the others share the excess by weight. With
    sources in order of how soon they fill up, the level that the open ones share
    follows from what the full ones before them hold.
    """
    whole = Window.partitionBy()
    named = sources.withColumn("place", F.row_number().over(
        whole.orderBy(F.col("source").isNull(), "source")) - 1)
    weight = F.element_at(F.lit(weights), F.col("place") % len(weights) + 1)
    capped = named.withColumn("weight", weight.cast("double")).withColumn(
        "cap", F.col("source_size") * most_copies).withColumn("full_at", F.col("cap") / F.col("weight"))
    soonest = whole.orderBy("full_at", "place")
    held = F.coalesce(F.sum("cap").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) * share - held) / open_weight
    levels = capped.withColumn("level", level)
    shared = F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "place", "level"))).over(whole)
    return levels.withColumn("target", F.least("cap", F.coalesce(
        F.col("weight") * shared["level"], F.col("cap")))).select("source", "source_size", "target")


def pareto_rank(key: Column, inclusion: Column, seed: int) -> Column:
    """Rank of a document in the sample: its random odds divided by its inclusion odds."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    return draw / (1 - draw) * (1 - inclusion) / inclusion


def take_lowest(rows: DataFrame, quota: str) -> DataFrame:
    """Mark as `picked` the lowest ranks of each source, up to the `quota` nearest in words.

    `rows` has source, doc_id, size, rank and the source's own inclusion `odds`. A large source is dealt into
    slices of its ranking, so that no task sorts all of it.
    """
    even = F.col("rank") * F.col("odds")  # spreads the ranks of a source evenly
    sliced = rows.withColumn("slice", F.floor(even / (1 + even) * SLICES))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("source", "slice").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("s"), F.col("slice").alias("n"),
        F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source", "slice").orderBy("rank", "doc_id").rowsBetween(
        Window.unboundedPreceding, -1)
    return (sliced.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("n")))
            .withColumn("picked", F.col("start") + F.col("inside") + F.col("size") / 2 <= F.col(quota)))


def sample_source_words(rows: DataFrame, quota: Column, words: Column, squares: Column, seed: int) -> DataFrame:
    """Add `picked`: a Pareto sample of about `quota` of each source's `words`.

    A document's inclusion grows with its size, so that the expected words meet the quota;
    `squares` is the sum of its source's squared sizes. One that would be included more than
    once is certain to be taken.
    """
    def chance(value: Column) -> Column:
        return F.least(F.greatest(value, F.lit(1e-9)), F.lit(1 - 1e-9))

    overall = chance(quota / F.greatest(words, F.lit(1)))
    inclusion = chance(quota * F.col("size") / F.greatest(squares, F.lit(1)))
    ranked = rows.withColumn("quota", quota).withColumn("odds", overall / (1 - overall)).withColumn("inclusion", inclusion)
    return take_lowest(ranked.withColumn(
        "rank", pareto_rank(F.col("doc_id"), F.col("inclusion"), seed)), "quota")


def mix_sources(sized: DataFrame, weights: list[float], share: float, most_copies: float = 2,
                seed: int = 42) -> DataFrame:
    """Choose how often a mix takes each (doc_id, source, size) row.

    Returns these with source_size, target and copies. The copies' sizes come to
    within half a document of each target, where the source has documents below
    `LONG_SHARE` of its size; longer ones are sampled first and the others fill up
    what is then open. The same input gives the same mix. Rows without size take
    no part in any target; an empty table gives an empty mix.
    """
    sized = materialize(sized.select("doc_id", "source", F.col("size").cast("long")))
    square = F.col("size").cast("double") * F.col("size")
    targets = materialize(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_copies))
    rate = F.col("target") / F.greatest("source_size", F.lit(1))
    rows = materialize(join_groups(sized, targets, ["source"]).withColumn(
        "whole", F.floor(rate)).withColumn("part", rate - F.floor(rate)).withColumn(
        "long", F.col("size") > F.col("source_size") * LONG_SHARE))
    few = Window.partitionBy("source")  # 1 / LONG_SHARE documents at most
    long = materialize(sample_source_words(
        rows.where("long").withColumn("words", F.sum("size").over(few)).withColumn("squares", F.sum(square).over(few)),
        F.col("part") * F.col("words"), F.col("words"), F.col("squares"), seed))
    taken = targets.select("source").join(long.groupBy(F.col("source").alias("s")).agg(
        F.sum("size").alias("long_words"), F.sum(F.when(F.col("picked"), F.col("size"))).alias("long_taken")),
        F.col("source").eqNullSafe(F.col("s")), "left").drop("s").fillna(0, ["long_words", "long_taken"]).join(
        rows.where("not long").groupBy(F.col("source").alias("s")).agg(F.sum(square).alias("squares")),
        F.col("source").eqNullSafe(F.col("s")), "left").drop("s").fillna(0.0, ["squares"])
    rest = join_groups(rows.where("not long"), materialize(taken), ["source"])
    rest = sample_source_words(rest, F.col("part") * F.col("source_size") - F.col("long_taken"),
                               F.col("source_size") - F.col("long_words"), F.col("squares"), seed)
    result = ["doc_id", "source", "size", "source_size", "target",
              (F.col("whole") + F.col("picked").cast("int")).alias("copies")]
    return long.select(*result).union(rest.select(*result))


def mix_documents(docs: DataFrame, weights: list[float] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """The rows of `docs`, each as often as a mix of its sources takes it.

    Sizes are words. Rows that repeat a doc_id are taken alike.
    """
    copies = mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")),
                         list(weights), share).groupBy(F.col("doc_id").alias("_id")).agg(
                             F.max("copies").alias("_copies")).where("_copies > 0")
    return docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(docs.columns)


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from each document, by source weights 3, 1, 2."""
    docs = documents(spark, data_dir)
    mixed = mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")),
                        [3, 1, 2], 1.5)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))
