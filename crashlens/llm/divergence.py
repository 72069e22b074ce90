"""How much the sources of a language differ in their words.

Texts become term counts of each (language, source) group. Groups are compared by a
three-dimensional partitioning: a task owns one cell of (block of groups, block of
groups, block of terms), gets copies of both blocks' counts for its terms, and computes
their part of every divergence. Summing along the terms gives the divergences (after
the 3D matrix multiplication of Agarwal and others, 1995).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.inputs import documents, join_groups
from crashlens.session import materialize

SCALE = 1_000_000_000  # parts that a group's probabilities are counted in
GROUPS = 64  # groups of a block, on average
TERMS = 4096  # terms of a block, on average
HELD = 600_000  # counts that a task holds before it hands them on
# Letters of A-Z in lower case; every other ASCII character ends a term.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """Count each (text, lang, source) row's terms: lang, source, term, occurrences, documents.

    A term is a run of ASCII letters and non-ASCII characters. Counts of one group and
    term may be spread over several rows; one row without a term marks every group.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, tuple[Counter, Counter]] = {}
        held = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                total, within = groups.setdefault((lang, source), (Counter(), Counter()))
                words = (text.as_py() or "").encode().translate(LETTERS).split()
                before = len(total)
                total.update(words)
                within.update(set(words))
                held += len(total) - before
                if held > HELD:
                    yield from flush(groups)
                    held = 0
        yield from flush(groups)

    def flush(groups: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (total, within) in groups.items():
            total[b""] = within[b""] = 0
            yield pa.record_batch([
                pa.array([lang] * len(total), pa.string()), pa.array([source] * len(total), pa.string()),
                pa.array([term.decode() or None for term in total], pa.string()),
                pa.array(total.values(), pa.int64()), pa.array([within[term] for term in total], pa.int64()),
            ], ["lang", "source", "term", "occurrences", "documents"])
        groups.clear()

    filled = [F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")]
    return docs.select(*filled, "text").mapInArrow(
        counted, "lang string, source string, term string, occurrences long, documents long").groupBy(
        "lang", "source", "term").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))


def probability(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term's `count` in `total`, in parts of `SCALE`."""
    return F.lit(1) + F.call_function("div", F.lit(SCALE) * (count + 1), total + terms)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Chi-squared contributions of probabilities `p` against `q`, rounded down."""
    return (p - q) ** 2 // q


def compare_blocks(key: tuple, cell: pa.Table) -> pa.Table:
    """One cell's part of the divergence of each ordered pair of its groups.

    The cell's rows without a term name its groups, their totals and the language's number
    of terms. Terms that none of the groups has add the same to every pair, so the
    cells of the first term block add it for all terms, and each cell takes it back for
    the terms that it compares.
    """
    _, low, high, term_block = (part.as_py() for part in key)
    named = cell.filter(pc.is_null(cell["term"]))
    counts = cell.filter(pc.is_valid(cell["term"]))
    sources = named["source"].to_pylist()
    place = {source: i for i, source in enumerate(sources)}
    rows = np.array([place[source] for source in counts["source"].to_pylist()], dtype=np.int64)
    terms = counts["term"].combine_chunks().dictionary_encode()
    size = named["total"].to_numpy() + named["terms"].to_numpy()
    absent = 1 + SCALE // np.maximum(size, 1)
    shares = np.repeat(absent[:, None], len(terms.dictionary), axis=1)
    shares[rows, terms.indices.to_numpy()] = 1 + SCALE * (counts["occurrences"].to_numpy() + 1) // size[rows]
    everywhere = named["terms"].to_numpy() if term_block == 0 else np.zeros(len(sources), dtype=np.int64)
    block = named["group_block"].to_numpy()
    found = {"source": [], "item": [], "value": []}
    for i, source in enumerate(sources):
        others = np.flatnonzero((block == (high if block[i] == low else low)) & (np.arange(len(sources)) != i))
        value = divergence(shares[i], shares[others]).sum(axis=1) + divergence(absent[i], absent[others]) * (
            everywhere[i] - shares.shape[1])
        found["source"] += [source] * len(others)
        found["item"] += [sources[j] for j in others]
        found["value"] += value.tolist()
    return pa.table({"lang": pa.array([key[0].as_py()] * len(found["source"]), pa.string()),
                     "source": pa.array(found["source"], pa.string()), "item": pa.array(found["item"], pa.string()),
                     "value": pa.array(found["value"], pa.int64())})


def audit_sources(docs: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the sources of each language in (text, lang, source) rows by their terms.

    Only terms in at least `least_documents` documents of the language count. Part `pair`
    has each source's divergence from each other source of its language; part `term` its
    `top_terms` terms that are the most over-represented against the whole language. Ranks
    go by falling value, then by item. NULL columns are read as ''; groups without terms
    are compared like others; a language without counted terms has divergence 0. An empty
    table gives no rows.
    """
    counts = materialize(count_terms(docs))
    terms = materialize(counts.where("term IS NOT NULL").groupBy("lang", "term").agg(
        F.sum("occurrences").alias("in_language"), F.sum("documents").alias("documents"),
    ).where(F.col("documents") >= least_documents))
    kept = materialize(counts.drop("documents").join(terms.drop("documents"), ["lang", "term"]))
    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_language").alias("language_total"))
    groups = counts.where("term IS NULL").select("lang", "source").join(
        kept.groupBy("lang", "source").agg(F.sum("occurrences").alias("total")), ["lang", "source"], "left").join(
        languages, "lang", "left").fillna(0)
    many = Window.partitionBy("lang")
    groups = materialize(groups.withColumn("group_blocks", F.ceil(F.count("*").over(many) / GROUPS)).withColumn(
        "group_block", F.pmod(F.xxhash64("source"), F.col("group_blocks"))).withColumn(
        "term_blocks", F.greatest(F.ceil(F.col("terms") / TERMS), F.lit(1))))
    joined = materialize(join_groups(kept, groups, ["lang", "source"], key="term"))

    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1))
    slices = joined.withColumn("term_block", F.pmod(F.xxhash64("term"), F.col("term_blocks"))).unionByName(
        groups.withColumn("term_block", every), allowMissingColumns=True)
    cells = slices.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("group_blocks") - 1))).select(
        "lang", F.least("group_block", "other").alias("low"), F.greatest("group_block", "other").alias("high"),
        "term_block", "source", "term", "occurrences", "total", "terms", "group_block")
    pairs = cells.groupBy("lang", "low", "high", "term_block").applyInArrow(
        compare_blocks, "lang string, source string, item string, value long").groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))

    p = probability(F.col("occurrences"), F.col("total"), F.col("terms"))
    q = probability(F.col("in_language"), F.col("language_total"), F.col("terms"))
    marked = joined.withColumn("p", p).withColumn("q", q).where("p > q").select(
        "lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(by_value)).withColumn("part", F.lit(part))
              for part, rows in (("pair", pairs), ("term", marked))]
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked[0].select(columns).union(ranked[1].where(F.col("rank") <= top_terms).select(columns))


def audit_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of all sources of `documents` within their language, with the terms behind it."""
    return audit_sources(documents(spark, data_dir))
