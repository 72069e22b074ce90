"""Near-duplicate documents by SimHash, with pigeonring filtering of the candidates.

A document's 64-bit fingerprint holds, for each bit, the majority of its shingles'
hashes. Two fingerprints of `m` segments that differ in at most `d` bits have a
segment from which, going round the ring, every chain of `l` segments differs in
at most `l * d / m` bits (Qin and Xiao, 2018). With `m` above `d` the chain starts
with an equal segment and a next one that differs in one bit at most. These two
make the keys under which candidates meet; longer chains prune them before the
whole fingerprints are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.inputs import documents, text_chunks
from crashlens.operators.components import connected_components
from crashlens.session import materialize

SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_runs(text: bytes, overlap: int, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in runs from about `size` bytes, each starting with the last
    `overlap` words of the run before."""
    start, words = 0, []
    while start < len(text):
        space = SPACE.search(text, start + size)
        end = space.start() if space else len(text)
        words = words[max(0, len(words) - overlap):] + text[start:end].split()
        yield words
        start = end


def simhash(text: str, shingle_words: int) -> int:
    """Fingerprint of a text: the majority bits of its lower-cased word shingles' XXH64.

    A text with fewer words than a shingle is one shingle; one without words gives 0.
    """
    from xxhash import xxh64_intdigest

    ones, total, words = np.zeros(64, dtype=np.int64), 0, []
    for words in word_runs(text.encode().lower(), shingle_words - 1):
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return xxh64_intdigest(b" ".join(words), 42) if words else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash fingerprint of a text column, as a long with the same 64 bits."""

    @F.arrow_udf("long")
    def hashed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(columns):
            prints = np.array([simhash(text, shingle_words) for text in texts], dtype=np.uint64)
            yield pa.array(prints.view(np.int64))

    return hashed(text)


def signed(bits: int) -> Column:
    """A 64-bit mask as a long."""
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def similar_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all of (node, fingerprint, copies) within `max_bits` bits.

    Fingerprints are different. Of a key's fingerprints, those near the one with
    the most copies are linked to it alone; only pairs with a farther one are
    compared. So a dense group gives one link for each member, not all pairs.
    """
    segments = 1 << max_bits.bit_length()
    width = 64 // segments
    parts = 4 if 2 * max_bits >= segments else 1
    bits = F.col("fingerprint")
    keys = []
    for turn in range(0, 64, width):
        ring = F.shiftleft(bits, turn).bitwiseOR(F.shiftrightunsigned(bits, 64 - turn)) if turn else bits
        for part in range(parts):
            # The top segment whole, and the next one without a quarter that may differ.
            mask = ((1 << 2 * width) - 1) << 64 - 2 * width
            if parts > 1:
                gap = [width * (part + i) // parts for i in (0, 1)]
                mask &= ~(((1 << gap[1] - gap[0]) - 1) << 64 - 2 * width + gap[0])
            keys.append(F.struct(F.lit(turn * parts + part).alias("turn"),
                                 ring.bitwiseAND(signed(mask)).alias("key"), ring.alias("ring")))
    keyed = prints.select("node", "copies", F.explode(F.array(*keys)).alias("k")).select(
        "node", "copies", "k.*")
    centres = materialize(keyed.groupBy("turn", "key").agg(
        F.max_by(F.struct("node", "ring"), F.struct("copies", "node")).alias("centre"),
        F.count("*").alias("members")).where("members > 1").select(
            "turn", "key", F.col("centre.node").alias("centre"), F.col("centre.ring").alias("middle")))
    members = materialize(keyed.join(centres, ["turn", "key"]).withColumn(
        "near", F.bit_count(F.col("ring").bitwiseXOR(F.col("middle"))) <= max_bits))
    a, b = members.alias("a"), members.alias("b")
    differing = F.col("a.ring").bitwiseXOR(F.col("b.ring"))
    chains = [F.bit_count(differing.bitwiseAND(signed(((1 << n * width) - 1) << 64 - n * width)))
              <= n * max_bits // segments for n in range(2, segments)]
    together = (F.col("a.turn") == F.col("b.turn")) & (F.col("a.key") == F.col("b.key"))
    condition = together & (F.col("a.node") < F.col("b.node")) & ~(F.col("a.near") & F.col("b.near"))
    for chain in [*chains, F.bit_count(differing) <= max_bits]:
        condition &= chain
    pairs = a.join(b, condition).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    return members.where("near").select(F.col("node").alias("a"), F.col("centre").alias("b")).union(pairs)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group (doc_id, text) rows whose fingerprints differ in at most `max_bits` bits.

    Returns doc_id, fingerprint (a long) and component_id, the smallest doc_id
    that can be reached over such links. NULL and wordless texts have fingerprint
    0 and are linked like any others. Rows that repeat a doc_id are one document
    with several texts. An empty table gives an empty table.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    nodes = materialize(prints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")))
    roots = connected_components(similar_links(nodes, max_bits))
    components = materialize(nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")))
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """`docs` without near duplicates: of each group one row stays, of the smallest doc_id.

    Every row counts for itself, also one that repeats another whole, has no doc_id
    or shares it with a different text.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    prints = rows.select("_row", "doc_id", fingerprint(F.col("text"), shingle_words).alias("node"))
    nodes = materialize(prints.groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first"),
        F.count("*").alias("copies")).withColumn("fingerprint", F.col("node")))
    roots = connected_components(similar_links(nodes, max_bits))
    kept = nodes.join(roots, "node", "left").groupBy(F.coalesce("root", "node")).agg(
        F.min("first").alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three bits apart."""
    return near_duplicates(documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
