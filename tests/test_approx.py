"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from crashlens.plans import reports
from crashlens.plans.sqlparts import with_merged
from tests.oracle import duckdb_frame

EXACT_DISTINCT = (
    "SELECT a.dep, count(DISTINCT u.id_usager) AS persons FROM caracteristiques a "
    "JOIN usagers u ON a.Num_Acc = u.Num_Acc GROUP BY a.dep")

SPEEDS = with_merged(
    "SELECT accident_grave, vma FROM merged WHERE has_loc = 1 AND vma IS NOT NULL")


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_distinct_persons_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r["dep"]: r["persons"] for r in
           reports.approx_distinct_persons_by_department(spark, data_dir).collect()}
    exact = duckdb_frame(EXACT_DISTINCT, data_dir)
    want = {(None if d is None or d != d else d): int(n)
            for d, n in zip(exact["dep"], exact["persons"])}
    assert set(got) == set(want)
    errors = [abs(got[d] - want[d]) / want[d] for d in want]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_speed_limit_quantiles_within_rank_error(spark, mid_dir):
    got = {r["accident_grave"]: r for r in
           reports.approx_speed_limit_quantiles_by_severity(spark, mid_dir).collect()}
    speeds = duckdb_frame(SPEEDS, mid_dir)
    for grave, group in speeds.groupby("accident_grave"):
        values = sorted(int(v) for v in group["vma"])
        n = len(values)
        r = got[int(grave)]
        assert r["rows"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            v = r[name]
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
