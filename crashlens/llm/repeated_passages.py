"""Removal of passages that repeat anywhere in a corpus, by prefix-free parsing.

Every string of `length` bytes has a trigger: the place with the lowest rolling hash
near its start. The strings with the same trigger make up a phrase, so texts are
parsed into overlapping phrases that depend on nothing but their own bytes, and
each string lies whole in exactly one phrase. What repeats in the corpus then
follows from its different phrases, the dictionary, and from the parse, which
tells how often each occurs:

- all strings of a phrase that occurs more than once are repeated;
- strings that two different phrases share are neighbours in the suffix array of
  the dictionary. Both phrases have the same bytes after the trigger, so the
  dictionary is sorted in independent parts, each holding all phrases of its keys.

The order of the suffixes is needed to a depth of `length` bytes only, which is
what lets phrases, instead of the whole corpus, be sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.inputs import documents, text_chunks
from crashlens.session import materialize

REACH = 128  # a string's trigger starts in its first REACH bytes
PART = 4_000  # phrases that are sorted together
SLICE = 1 << 19  # bytes of a text that are parsed at a time
COMMON = 1_000  # a phrase is common if it makes up more than one in so many; there are fewer than that


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring strings from theirs."""
    mixed = (left * np.uint64(0x9E3779B97F4A7C15)) ^ (right + (left >> np.uint64(29)))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def rolling_hashes(data: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """Hash of the string of each length that starts at each byte, by doubling."""
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    size, now, found = 8, mix(np.ascontiguousarray(words).view("<u8").ravel(), np.uint64(8)), {}
    for length in sorted(lengths):
        while 2 * size <= length:
            now = mix(now[:-size], now[size:])
            size *= 2
        rest = length - size
        found[length] = mix(now[:len(now) - rest], now[rest:]) if rest else now
    return found


def parse(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of several texts laid end to end: key, phrase hash, first string, strings.

    `ends` has the end of each text. No string reaches beyond its own text.
    """
    place_bits = np.uint64(len(data).bit_length())
    hashes = rolling_hashes(data, [16, length - REACH + 1, length])
    starts = len(hashes[length])
    lowest = (hashes[16] >> place_bits << place_bits) | np.arange(len(hashes[16]), dtype=np.uint64)
    size = 1
    while size < REACH:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    trigger = (lowest[:starts] & np.uint64((1 << int(place_bits)) - 1)).astype(np.int64)
    text = np.searchsorted(ends, np.arange(starts), side="right")
    whole = np.arange(starts) + length <= ends[np.minimum(text, len(ends) - 1)]
    new = np.append(True, (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(new & whole)
    phrase = np.cumsum(new)[whole]
    strings = np.diff(np.append(np.flatnonzero(np.append(True, phrase[1:] != phrase[:-1])), len(phrase)))
    last = first + strings - 1
    strings_hash = mix(mix(hashes[length][first], hashes[length][last]), strings.astype(np.uint64))
    return hashes[length - REACH + 1][trigger[first]], strings_hash, first, strings


def parse_texts(docs: DataFrame, length: int) -> DataFrame:
    """The phrases of (row, text) rows: key, phrase, row, start in the text, strings."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parsed(slices: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
            data = np.frombuffer(b"".join(part for _, _, part in slices), dtype=np.uint8)
            ends = np.cumsum([len(part) for _, _, part in slices])
            key, phrase, first, strings = parse(data, ends, length)
            owner = np.searchsorted(ends, first, side="right")
            rows = np.array([row for row, _, _ in slices], dtype=np.int64)
            shift = np.array([at for _, at, _ in slices]) - np.append(0, ends[:-1])
            return pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(phrase.view(np.int64)), pa.array(rows[owner]),
                 pa.array(first + shift[owner]), pa.array(strings)],
                ["key", "phrase", "row", "start", "strings"])

        for batch in batches:
            slices, size = [], 0
            for row, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py().encode()
                for at in range(0, len(text) - length + 1, SLICE):
                    slices.append((row.as_py(), at, text[at:at + SLICE + length - 1]))
                    size += len(slices[-1][2])
                    if size >= SLICE:
                        yield parsed(slices)
                        slices, size = [], 0
            if slices:
                yield parsed(slices)

    return docs.where(F.octet_length("text") >= length).select("row", "text").mapInArrow(
        phrases, "key long, phrase long, row long, start long, strings long")


def sort_repeated(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The `starts` in suffix order whose next `length` bytes equal those of another start.

    Suffixes are sorted eight bytes at a time; one that differs from all others
    has its place and is left out of further steps.
    """
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    rank = np.zeros(len(starts), dtype=np.int64)
    for depth in [*range(0, length - 8, 8), length - 8]:
        word = words[starts + depth].view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((word, rank))
        starts, rank, word = starts[order], rank[order], word[order]
        new = np.append(True, (rank[1:] != rank[:-1]) | (word[1:] != word[:-1]))[:len(starts)]
        rank = np.cumsum(new)
        shared = np.bincount(rank)[rank] > 1
        starts, rank = starts[shared], rank[shared]
    return starts


def shared_strings(dictionary: DataFrame, length: int) -> DataFrame:
    """Strings that a phrase shares with another of its part: row, start and strings of each run."""

    def compare(part: pa.Table) -> pa.Table:
        contents = part["content"].to_pylist()
        data = np.frombuffer(b"".join(contents), dtype=np.uint8)
        begin = np.cumsum([0, *map(len, contents)])[:-1]
        strings = part["strings"].to_numpy()
        inside = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
        found = np.sort(sort_repeated(data, np.repeat(begin, strings) + inside, length))
        owner = np.searchsorted(begin, found, side="right") - 1
        new = np.flatnonzero(np.append(True, (np.diff(found) != 1) | (np.diff(owner) != 0))[:len(found)])
        owner = owner[new]
        return pa.table({"row": part["row"].to_numpy()[owner],
                         "start": part["start"].to_numpy()[owner] + found[new] - begin[owner],
                         "strings": np.diff(np.append(new, len(found)))})

    return dictionary.groupBy("part").applyInArrow(compare, "row long, start long, strings long")


def contents(docs: DataFrame, phrases: DataFrame, length: int) -> DataFrame:
    """Add the bytes of each phrase from the text of its row."""
    listed = phrases.groupBy("row").agg(F.collect_list(F.struct(*phrases.columns)).alias("p"))
    text = F.col("text").cast("binary")
    return docs.select("row", "text").dropDuplicates(["row"]).join(listed, "row").select(
        text.alias("bytes"), F.explode("p").alias("p")).select("p.*", F.substring(
            F.col("bytes"), F.col("p.start").cast("int") + 1,
            (F.col("p.strings") + length - 1).cast("int")).alias("content"))


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """Runs of places in (row, text) rows where a repeated string starts: row, start, strings."""
    parsed = materialize(parse_texts(docs, length))
    keys = materialize(parsed.groupBy("key").count().where("count > 1").select("key"))
    parsed = materialize(parsed.join(keys, "key"))
    dictionary = materialize(parsed.groupBy("key", "phrase").agg(
        F.count("*").alias("times"), F.min(F.struct("row", "start", "strings")).alias("first")))
    several = materialize(dictionary.where("times > 1").select("key", "phrase", "times"))
    common = F.broadcast(several.where(F.col("times") > parsed.count() / COMMON))
    whole = parsed.join(common, ["key", "phrase"]).union(
        parsed.join(common, ["key", "phrase"], "left_anti").join(several, ["key", "phrase"])).select(
            "row", "start", "strings")
    crowds = materialize(dictionary.groupBy("key").agg(F.count("*").alias("phrases")).where("phrases > 1"))
    rivals = materialize(contents(docs, dictionary.join(crowds, "key").select(
        "key", "phrases", "times", "first.*"), length))
    parts = max(1, rivals.count() // PART)
    sorted_parts = shared_strings(rivals.where(F.col("phrases") <= PART).withColumn(
        "part", F.pmod(F.xxhash64("key"), F.lit(parts))), length)
    return whole.union(sorted_parts).union(crowded_strings(rivals.where(F.col("phrases") > PART), length))


def crowded_strings(phrases: DataFrame, length: int) -> DataFrame:
    """What `shared_strings` finds, for keys with too many phrases to sort in one task.

    Their strings are dealt out one by one and meet under their own bytes' hashes.
    """
    strings = materialize(phrases.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("strings").cast("int") - 1))).select(
        "row", (F.col("start") + F.col("i")).alias("start"),
        F.xxhash64(F.substring(F.col("content"), F.col("i") + 1, F.lit(length))).alias("a"),
        F.xxhash64(F.lit(1), F.substring(F.col("content"), F.col("i") + 1, F.lit(length))).alias("b")))
    repeated = materialize(strings.groupBy("a", "b").count().where("count > 1").select("a", "b"))
    return strings.join(repeated, ["a", "b"]).select("row", "start", F.lit(1).cast("long").alias("strings"))


def merge_spans(found: list[dict], length: int) -> list[tuple[int, int]]:
    """Bytes that runs of strings cover, as separate (from, to) spans in order."""
    spans: list[tuple[int, int]] = []
    for start, strings in sorted((run["start"], run["strings"]) for run in found or ()):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], start + strings - 1 + length))
        else:
            spans.append((start, start + strings - 1 + length))
    return spans


def with_spans(docs: DataFrame, length: int) -> DataFrame:
    """`docs` with `_runs`: where repeated strings start in each row's text, or NULL.

    Rows are told apart by doc_id and text, so repeated rows are copies of each other.
    """
    docs = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    runs = materialize(repeated_strings(docs.select(F.col("_row").alias("row"), "text"), length))
    listed = runs.groupBy(F.col("row").alias("_row")).agg(
        F.collect_set(F.struct("start", "strings")).alias("_runs"))
    return docs.join(listed, "_row", "left").drop("_row")


def remove_repeated(docs: DataFrame, length: int = 200) -> DataFrame:
    """`docs` with each text's repeated passages cut out.

    Every byte goes that lies in a string of `length` bytes that also starts anywhere
    else in the input, in the same text or another. A character that would be cut in
    half goes whole. NULL and shorter texts stay as they are.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kept = []
        for text, found in zip(texts, runs):
            data, at, parts = (text.as_py() or "").encode(), 0, []
            for start, end in merge_spans(found.as_py(), length):
                parts.append(data[at:start])
                at = end
            kept.append(b"".join(part.decode("utf-8", "ignore").encode() for part in [*parts, data[at:]]).decode())
        return pa.array(kept, pa.string())

    # Or a filter on the new text would cut every text a second time.
    cut = cut.asNondeterministic()
    names = docs.columns
    return with_spans(docs, length).withColumn("text", F.when(
        F.col("_runs").isNotNull(), cut("text", "_runs")).otherwise(F.col("text"))).select(names)


def find_repeated_passages(spark: SparkSession, data_dir: str, length: int = 200) -> DataFrame:
    """What is cut from every document when passages of 200 repeated bytes go, and a checksum of the rest."""

    @F.arrow_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept_sha256: string>")
    def digest(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, runs):
            data, kept, at = (text.as_py() or "").encode(), hashlib.sha256(), 0
            spans = merge_spans(found.as_py(), length)
            for start, end in spans:
                kept.update(data[at:start])
                at = end
            kept.update(data[at:])
            rows.append((len(data), sum(end - start for start, end in spans), len(spans), kept.hexdigest()))
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in zip(*rows)], ["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = documents(spark, data_dir).select("doc_id", "text")
    return with_spans(docs, length).select("doc_id", digest("text", "_runs").alias("d")).select("doc_id", "d.*")
