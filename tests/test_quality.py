"""Data-quality jobs against their reference SQL."""

from __future__ import annotations

import pytest

from crashlens.operators import merge
from crashlens.operators.quality import duplicate_rows
from crashlens.plans import quality
from tests.oracle import assert_same

CASES = [
    ("raw_code_validation", quality.RAW_CODE_VALIDATION_SQL, True),
    ("orphan_child_rows", quality.ORPHAN_CHILD_ROWS_SQL, True),
    ("duplicate_child_rows", quality.DUPLICATE_CHILD_ROWS_SQL, True),
    ("location_multiplicity", quality.LOCATION_MULTIPLICITY_SQL, True),
    ("merge_coverage_report", quality.MERGE_COVERAGE_REPORT_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES)
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_quality_job_matches_sql(spark, request, folder, name, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(quality, name)(spark, data_dir), sql, data_dir, ordered=ordered)


def test_merge_coverage_laws(spark, odd_dir):
    r = quality.merge_coverage_report(spark, odd_dir).first()
    assert r["merged_accidents"] == r["accidents"] - r["accidents_without_persons"]
    assert r["merged_rows"] >= r["merged_accidents"]


def test_filing_year_check_matches_sql(spark, odd_dir):
    assert_same(quality.filing_year_check(spark, odd_dir), quality.FILING_YEAR_CHECK_SQL, odd_dir,
                ordered=True)


def test_merged_table_profile_counts_nulls(spark, mid_dir):
    from crashlens.plans import inputs
    merged = inputs.merged(spark, mid_dir)
    prof = {r["column_name"]: r for r in quality.merged_table_profile(spark, mid_dir).collect()}
    assert list(prof) == merged.columns
    n = merged.count()
    assert all(r["rows"] == n for r in prof.values())
    assert prof["catr"]["nulls"] == merged.filter("catr IS NULL").count()
    assert prof["lum"]["nulls"] == 0


def test_repeated_rows_are_counted_in_tasks_of_one_size(spark, monkeypatch):
    monkeypatch.setattr(merge, "ROWS_PER_TASK", 10)
    counted = duplicate_rows(spark.range(45).selectExpr("string(id % 40) AS a", "nullif(id % 2, 0) AS b"), "t")
    assert counted.first()[1:] == (45, 40, 5)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index(", 5), REPARTITION_BY_NUM"):]  # nothing is grouped before it is dealt out
