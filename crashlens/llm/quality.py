"""Quality rules whose thresholds adapt to each language and source.

Documents are measured with built-in functions only. Mergeable quantile sketches
of the measures, one for each language and source, give the range that is usual
there; a document far outside it is dropped. The fewer documents a source has, the
closer its range lies to that of its whole language, from the merged sketches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.inputs import documents, join_groups
from crashlens.session import materialize

WINDOW = 8  # words of a window that counts as repeated
# The least spread that a measure is taken to have, so that groups of much alike
# documents do not drop every slightly different one.
LEAST_SPREAD = {"word_length": 0.25, "symbol_share": 0.05, "repeated_share": 0.08, "line_share": 0.15}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words in windows of `WINDOW` words that the text has more than once."""

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda start, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - start, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, part: total + part)

    def starts(windows: Column) -> Column:
        """Places of equal windows, found as neighbours in sorted order."""
        placed = F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("w"), i.alias("i"))))
        return let(placed, lambda p: F.sort_array(F.transform(F.filter(
            p, lambda x, i: F.coalesce(F.get(p, i - 1)["w"] == x["w"], F.lit(False))
            | F.coalesce(F.get(p, i + 1)["w"] == x["w"], F.lit(False))), lambda x: x["i"])))

    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            let(starts(windows), covered))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    windows = let(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - WINDOW + 1), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(windows, count))


def measure(docs: DataFrame) -> DataFrame:
    """Counts of each (doc_id, text, lang, source) row that the rules look at."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    line_counts = let(lines, lambda ls: F.struct(
        F.size(ls).alias("n_lines"), (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines")))
    return docs.select("doc_id", "lang", "source", counts.alias("w"), line_counts.alias("l"),
                       F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                       ).select("doc_id", "lang", "source", "w.*", "l.*", "n_symbols")


def usual_ranges(measured: DataFrame, width: float, prior_documents: int) -> DataFrame:
    """Lowest and highest usual value of each measure, by language and source.

    The range reaches `width` times the distance of the quartiles beyond them. Quartiles
    are those of the source and, at the weight of `prior_documents`, of its language.
    """
    groups = materialize(measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in LEAST_SPREAD]))
    by_language = groups.groupBy(F.col("lang").alias("l")).agg(
        *[F.kll_merge_agg_double(name).alias(f"all_{name}") for name in LEAST_SPREAD])
    joined = groups.join(by_language, F.col("lang").eqNullSafe(F.col("l")))
    ranges = []
    for name, least in LEAST_SPREAD.items():
        low, high = ((F.col("n") * F.kll_sketch_get_quantile_double(F.col(name), F.lit(q)) + prior_documents
                      * F.kll_sketch_get_quantile_double(F.col(f"all_{name}"), F.lit(q))) / (F.col("n") + prior_documents)
                     for q in (0.25, 0.75))
        spread = F.greatest(high - low, F.lit(least)) * width
        ranges += [(low - spread).alias(f"{name}_from"), (high + spread).alias(f"{name}_to")]
    return joined.select("lang", "source", *ranges)


def judge_quality(docs: DataFrame, width: float = 3.0, prior_documents: int = 100) -> DataFrame:
    """Measure (doc_id, text, lang, source) rows and decide which to keep.

    `base_failed` marks texts below 20 words or with over 30 % repeated words. Of
    the others, those inside all usual ranges of their language and source are
    `kept`; failed texts do not shape the ranges. NULL texts have no words and
    fail; NULL languages and sources are groups like any others.
    """
    words = F.greatest("n_words", F.lit(1))
    measured = materialize(measure(docs).withColumn("base_failed", F.expr(
        "n_words < 20 or 100 * n_repeat_words > 30 * n_words")).withColumns({
            "word_length": F.col("word_chars") / words,
            "symbol_share": F.col("n_symbols") / words,
            "repeated_share": F.col("n_repeat_words") / words,
            "line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))}))
    ranges = usual_ranges(measured.where("not base_failed"), width, prior_documents)
    usual = F.lit(True)
    for name in LEAST_SPREAD:
        usual &= F.col(name).between(F.col(f"{name}_from"), F.col(f"{name}_to"))
    failed = measured.where("base_failed").withColumn("kept", F.lit(False))
    passed = join_groups(measured.where("not base_failed"), materialize(ranges), ["lang", "source"])
    return passed.withColumn("kept", usual).select(failed.columns).union(failed)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
