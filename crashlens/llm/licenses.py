"""Licence notices in texts, found by MinHash and verified by exact containment.

A text is read in overlapping windows, for each template as long as that needs.
A window that holds at least `LEAST` of a template's shingles shares one of the
`BANDS` smallest hashes with it in all but about one of 25,000 cases. Only for
such windows are the shingles themselves compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.inputs import documents, text_chunks
from crashlens.llm.license_notices import NOTICES

SHINGLE = 5  # words
LEAST = 0.8  # of a template's shingles
BANDS = 16  # of one smallest hash each
WORD = re.compile(r"[^\W_]+")
ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str) -> np.ndarray:
    """Hash of each run of `SHINGLE` lower-cased words; punctuation does not count."""
    from xxhash import xxh3_64_intdigest

    words = np.array([xxh3_64_intdigest(word) for word in WORD.findall(text.lower())], dtype=np.uint64)
    count = max(0, len(words) - SHINGLE + 1)
    mixed = np.zeros(count, dtype=np.uint64)
    for i in range(SHINGLE):
        mixed = (mixed ^ words[i:i + count]) * ODD
        mixed ^= mixed >> np.uint64(31)
    return mixed


def candidate_windows(hashes: np.ndarray, templates: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
    """Windows that share a smallest hash with a template: its number, first shingle and width.

    Windows are half as long again as the template and overlap by its length. The
    smallest hashes of runs of 1, 2, 4 ... shingles serve all lengths.
    """
    lengths = sorted({len(template) for template in templates})
    found: set[tuple[int, int, int]] = set()
    # Room at the end, so that the last windows are as wide as all others.
    padded = np.append(hashes, np.full(2 * lengths[-1], np.iinfo(np.uint64).max))
    for turn in np.arange(1, 2 * BANDS, 2, dtype=np.uint64) * ODD:
        lows, size = padded * turn ^ (padded * turn >> np.uint64(33)), 1
        for length in lengths:
            step = max(1, length // 2)
            width = length + step - 1
            while 2 * size <= width:
                lows = np.minimum(lows[:-size], lows[size:])
                size *= 2
            starts = np.arange(0, len(hashes), step)
            window = np.minimum(lows[starts], lows[starts + width - size])
            for number, template in enumerate(templates):
                if len(template) == length:
                    low = (template * turn ^ (template * turn >> np.uint64(33))).min()
                    found.update((number, start, width) for start in starts[window == low].tolist())
    yield from sorted(found)


def shortest_run(places: np.ndarray, hashes: np.ndarray) -> tuple[int, int]:
    """First and last of the fewest neighbouring places that hold all the different hashes."""
    kinds, latest, runs = len(np.unique(hashes)), {}, []
    for place, kind in zip(places.tolist(), hashes.tolist()):
        latest.pop(kind, None)
        latest[kind] = place  # the one seen longest ago stays first
        if len(latest) == kinds:
            first = next(iter(latest.values()))
            runs.append((place - first, first, place))
    return min(runs)[1:]


def best_in_place(matches: set[tuple]) -> list[tuple]:
    """Best match of each licence, of (-containment, length, first, last word, licence) ones.

    Licences of a family share most of their wording, so of overlapping matches only
    the one with the highest containment counts, or several that are equally good.
    """
    best: dict[str, tuple] = {}
    taken = bytearray(max((match[3] for match in matches), default=0) + 1)
    for (share, _, first, last), equal in groupby(sorted(matches), key=lambda match: match[:4]):
        if taken.find(1, first, last + 1) < 0:
            taken[first:last + 1] = b"\1" * (last + 1 - first)
            for *_, name in equal:
                best.setdefault(name, (name, -share, first, last))
    return sorted(best.values())


def find_notices(texts: list[str], templates: list[tuple[str, np.ndarray]]) -> list[list[tuple]]:
    """Best match of each licence in each text: licence, containment, first and last word."""
    parts = [shingles(text) for text in texts]
    hashes, ends = np.concatenate(parts), np.cumsum([len(part) for part in parts])
    matches: list[set[tuple]] = [set() for _ in texts]
    for number, start, width in candidate_windows(hashes, [template for _, template in templates]):
        name, template = templates[number]
        places = start + np.flatnonzero(np.isin(hashes[start:start + width], template))
        owners = np.searchsorted(ends, places, side="right")
        for owner in np.unique(owners).tolist():  # a window may reach into the next texts
            own = places[owners == owner]
            share = len(np.unique(hashes[own])) / len(template)
            if share >= LEAST:
                before = int(ends[owner]) - len(parts[owner])
                first, last = shortest_run(own, hashes[own])
                matches[owner].add((-share, last - first, first - before, last - before + SHINGLE - 1, name))
    return [best_in_place(found) for found in matches]


def license_notices(text: Column, notices: dict[str, list[str]]) -> Column:
    """Licences that a text column names: an array of license, containment, first_word, last_word.

    Each licence comes once, with its best match; where several match the same words,
    the one with the highest containment. NULL, empty and very short texts
    have none. Templates must have at least `SHINGLE` words.
    """

    @F.arrow_udf("array<struct<license: string, containment: double, first_word: long, last_word: long>>")
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        templates = [(name, np.unique(shingles(form))) for name, forms in notices.items() for form in forms]
        kind = pa.list_(pa.struct([("license", pa.string()), ("containment", pa.float64()),
                                   ("first_word", pa.int64()), ("last_word", pa.int64())]))
        names = [field.name for field in kind.value_type]
        for texts in text_chunks(columns):
            yield pa.array([[dict(zip(names, match)) for match in matches]
                            for matches in find_notices(texts, templates)], kind)

    return scan(text)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each licence that a document names, with how much of the notice it holds and where."""
    return documents(spark, data_dir).select(
        "doc_id", F.explode(license_notices(F.col("text"), NOTICES)).alias("found")).select(
        "doc_id", "found.*")
