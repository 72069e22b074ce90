"""Parsing rules against plain-Python versions of the same rules, on generated text."""

from __future__ import annotations

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.parsing import decimal_comma_double, hour_of, lenient_int, weekday_sql

PIECES = ["0", "1", "7", "9", "05", "12", "2147483647", "2147483648", "-", "+", ".", ",",
          " ", "\t", "e", "a", "n/a", ":", "3.9", "-1"]
texts = st.lists(st.sampled_from(PIECES), min_size=0, max_size=4).map("".join)
WS = " \t\n\r\f\x0b"


def python_int(text, dot_is_null=True):
    if text is None:
        return None
    t = text.strip(WS)
    if t == "." and dot_is_null:
        return None
    m = re.fullmatch(r"([+-]?)(\d+)(\.\d*)?", t)
    if m:
        value = int(m.group(1) + m.group(2))
        return value if -2**31 <= value < 2**31 else None
    if re.fullmatch(r"[+-]?\.\d*", t):
        return 0
    return None


def python_double(text):
    if text is None:
        return None
    t = text.replace(",", ".").strip(WS)
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return float(t)
    return None


def _frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)],
                                 T.StructType([T.StructField("i", T.IntegerType()),
                                               T.StructField("v", T.StringType())]))


@settings(max_examples=4, deadline=None)
@given(st.lists(texts, min_size=200, max_size=200))
def test_lenient_int_matches_python(spark, values):
    rows = _frame(spark, values).select("i", "v", lenient_int("v").alias("x"),
                                        hour_of("v").alias("h")).collect()
    for r in rows:
        assert r["x"] == python_int(r["v"]), r["v"]
        has_colon = r["v"] is not None and ":" in r["v"]
        want_h = python_int(r["v"].split(":")[0], dot_is_null=False) if has_colon else None
        assert r["h"] == want_h, r["v"]


@settings(max_examples=4, deadline=None)
@given(st.lists(texts, min_size=200, max_size=200))
def test_decimal_comma_matches_python(spark, values):
    rows = _frame(spark, values).select("v", decimal_comma_double("v").alias("x")).collect()
    for r in rows:
        want = python_double(r["v"])
        assert (r["x"] is None and want is None) or r["x"] == want, r["v"]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.integers(-1, 32), st.integers(-1, 13),
                          st.sampled_from([23, 999, 1000, 2019, 2020, 2023, 2024, 9999, 10000])),
                min_size=200, max_size=200))
def test_weekday_matches_python(spark, dates):
    df = spark.createDataFrame(dates, "jour int, mois int, an int")
    rows = df.select("jour", "mois", "an", F.expr(weekday_sql("an", "mois", "jour")).alias("d")
                     ).collect()
    for r in rows:
        try:
            d = datetime.date(r["an"], r["mois"], r["jour"]) if 1000 <= r["an"] <= 9999 else None
        except ValueError:
            d = None
        want = None if d is None else d.isoweekday() % 7 + 1
        assert r["d"] == want, (r["jour"], r["mois"], r["an"])
