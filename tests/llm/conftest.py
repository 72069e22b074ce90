"""Rows that the tests of the document operators share. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string"
WORDS = {"en": ["the", "house", "and", "water", "there", "with", "shining", "thought"],
         "de": ["der", "und", "nicht", "straße", "schön", "ich", "über", "zwischen"]}


def prose(seed: int, lang: str, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "er", "en", ","]) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Plain prose in two languages, copies, near copies, a long text, and rows with gaps."""
    rows = [(i, prose(i, lang, 60 + i), lang, f"s{i % 3}")
            for i in range(1, 41) for lang in ["en" if i % 2 else "de"]]
    copied = rows[4][1]
    rows += [(100, copied, "en", "s1"), (101, copied + " end", "en", "s1"), (101, copied + " end", "en", "s1"),
             (102, None, "en", "s0"), (103, "", None, None), (104, " \n\t ", "de", None), (105, "123 + 4 = ?", None, "s0"),
             (106, "one", "en", ""), (107, prose(7, "en", 9000), "en", "s2"), (108, "日本語の文章。" * 40, None, "s2"),
             (109, "a" * 3000, "en", "s0"), (110, "same line here\n" * 30, "en", "s1"), (None, prose(8, "de", 50), None, "s1")]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows with extra columns named like results of the operators."""
    return spark.createDataFrame(odd_rows, SCHEMA).selectExpr(
        "*", "1 as size", "'x' as shard", "2 as length", "3 as score", "4 as key", "5 as row").repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
