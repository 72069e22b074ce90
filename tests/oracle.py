"""Compare a Spark result with the reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("caracteristiques", "lieux", "vehicules", "usagers", "code_labels")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in cols) for _, r in df.iterrows()]


def assert_same(spark_df, sql: str, data_dir: str, ordered: bool = False):
    """The Spark result equals the SQL result: same columns, same rows (and order if asked)."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    if ordered:
        assert g == w
    else:
        gs, ws = sorted(g, key=_sort_key), sorted(w, key=_sort_key)
        diffs = [(a, b) for a, b in zip(gs, ws) if a != b]
        assert not diffs, diffs[:5]
