"""Source divergence and hard negatives against brute-force versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import divergence, hard_negatives
from tests.llm.conftest import prose

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def audited(rows: list[tuple], least: int, top: int) -> set[tuple]:
    """Every row that the audit of (text, lang, source) rows should give."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [term.translate(LOWER) for term in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()
    for lang, seen in documents.items():
        kept = [term for term, n in seen.items() if n >= least]
        groups = {source: count for (of, source), count in counts.items() if of == lang}
        groups[None] = sum(groups.values(), Counter())  # the whole language
        shares = {}
        for source, count in groups.items():
            size = sum(count[term] for term in kept) + len(kept)
            shares[source] = {term: 1 + 10 ** 9 * (count[term] + 1) // size for term in kept}
        for source in set(groups) - {None}:
            def value(term, other):
                p, q = shares[source][term], shares[other][term]
                return (p - q) * (p - q) // q
            pairs = [(sum(value(term, other) for term in kept), other) for other in set(groups) - {None, source}]
            terms = [(value(term, None), term) for term in kept
                     if groups[source][term] and shares[source][term] > shares[None][term]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda item: (-item[0], item[1].encode()))
                found |= {(lang, source, part, item, v, rank) for rank, (v, item) in enumerate(items, 1)
                          if part == "pair" or rank <= top}
    return found


@pytest.mark.parametrize("blocks", [(64, 4096), (2, 5)])
def test_audit_equals_brute_force(spark, odd_docs, odd_rows, monkeypatch, blocks):
    monkeypatch.setattr(divergence, "GROUPS", blocks[0])
    monkeypatch.setattr(divergence, "TERMS", blocks[1])
    found = list(map(tuple, divergence.audit_sources(odd_docs, top_terms=20).collect()))
    want = audited([row[1:] for row in odd_rows], 3, 20)
    assert len(found) == len(want) and set(found) == want


def test_audit_over_many_groups(spark, monkeypatch):
    # Made-up prose under many sources, one of which holds most documents.
    monkeypatch.setattr(divergence, "GROUPS", 3)
    monkeypatch.setattr(divergence, "HELD", 10)
    rows = [(prose(i, "de", i % 9), "de", f"s{i % 17 if i % 3 else 0}") for i in range(120)] + [("ß", "x", "a"), (None, "x", "b")]
    found = divergence.audit_sources(spark.createDataFrame(rows, "text string, lang string, source string").repartition(4))
    assert set(map(tuple, found.collect())) == audited(rows, 3, 200)


def test_audit_of_no_documents(no_docs):
    assert divergence.audit_sources(no_docs).count() == 0


def mined(rows: dict[int, tuple[int, np.ndarray]], anchors: list[int]) -> set[tuple]:
    """Hard negatives of each anchor by comparing it with every row."""
    found = set()
    for anchor in anchors:
        label, vector = rows[anchor]
        ranked = sorted((-int(vector @ other), i) for i, (_, other) in rows.items() if i != anchor)
        for positive, i in [pair for pair in ranked if rows[pair[1]][0] == label][:5]:
            hard = [(n, j) for n, j in ranked if rows[j][0] != label and -50 * positive <= -100 * n <= -95 * positive]
            found |= {(anchor, i, rank, j, -positive, -n) for rank, (n, j) in enumerate(hard[:3], 1)}
    return found


@pytest.mark.parametrize("block", [4096, 40])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.integers(-40, 40, (6, 20))
    rows = {i: (int(rng.integers(0, 3)), centres[rng.integers(0, 6)] + rng.integers(-9, 9, 20)) for i in range(300)}
    rows |= {300 + i: rows[i] for i in range(0, 60, 2)}  # ties
    rows[400] = (7, rows[0][1])  # the only row of its label
    table = [(i, label, [int(x) for x in vector]) for i, (label, vector) in rows.items()]
    table += [(500, None, table[0][2]), (501, 1, None), (None, 1, table[0][2]), (10, 2, [99] * 20), table[20]]
    rows[10] = min(rows[10], (2, np.array([99] * 20)), key=lambda row: (row[0], row[1].tolist()))
    vectors = spark.createDataFrame(table, "vec_id long, label int, vector array<int>").repartition(3)
    found = list(map(tuple, hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()))
    want = mined(rows, [i for i in rows if i % 10 == 0])
    assert len(want) > 100 and len(found) == len(want) and set(found) == want


def test_hard_negatives_of_no_rows(spark):
    nothing = spark.createDataFrame([], "vec_id long, label int, vector array<int>")
    assert hard_negatives.mine_hard_negatives(nothing, F.col("vec_id") % 10 == 0).count() == 0
    one = spark.createDataFrame([(0, 1, [1, 2])], nothing.schema)
    assert hard_negatives.mine_hard_negatives(one, F.col("vec_id") % 10 == 0).count() == 0
