"""Physical plans: shuffles, pruning and code generation of the main jobs."""

from __future__ import annotations

import pytest

import contextlib

import pandas as pd

from crashlens.operators import aggregates
from crashlens.plans import inputs, reports, tables
from crashlens.streaming.persons import person_folder


@contextlib.contextmanager
def large_table_planning(spark):
    """Plan as for large inputs: no broadcast, no adaptive re-planning."""
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_shuffles_each_input_once(spark, mid_dir):
    with large_table_planning(spark):
        plan = _plan(aggregates.severity_rates_long(inputs.merged(spark, mid_dir)))
    # One hash exchange per input on the accident number, one for the factor rates.
    assert plan.count("Exchange hashpartitioning(Num_Acc") == 4
    assert plan.count("Exchange hashpartitioning") == 5
    assert plan.count("Exchange") == 5
    assert plan.count("SortMergeJoin") == 3
    assert "Expand" in plan


def test_report_reads_only_the_columns_it_needs(spark, mid_dir):
    plan = _plan(reports.severity_rate_by_light(spark, mid_dir))
    assert "ReadSchema: struct<Num_Acc:string,lum:string>" in plan or \
        "struct<Num_Acc:string,lum:string>" in plan
    assert "adr" not in plan and "catv" not in plan


def test_batch_plans_have_no_python(spark, mid_dir):
    for df in (reports.severity_factor_report(spark, mid_dir),
               tables.vehicle_rollup(spark, mid_dir),
               reports.top_departments_by_rate(spark, mid_dir)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_rollups_aggregate_before_the_shuffle(spark, mid_dir):
    with large_table_planning(spark):
        plan = _plan(tables.person_rollup(spark, mid_dir))
    assert "partial_max" in plan and "partial_count" in plan


def test_fold_persons_flags_codes_per_accident():
    # Made-up person rows: a large accident, one with only unreadable codes, one with a -1.
    rows = pd.DataFrame({"Num_Acc": ["big"] * 1000 + ["empty", "empty", "minus"],
                         "grav": [3.0] * 999 + [4.0] + [float("nan")] * 2 + [-1.0]})
    out = next(person_folder()(iter([rows]))).set_index("Num_Acc")
    assert len(out) == 3
    assert bool(out.loc["big", "has_grav"]) and bool(out.loc["big", "above"])
    assert not bool(out.loc["empty", "has_grav"]) and not bool(out.loc["empty", "above"])
    assert bool(out.loc["minus", "has_grav"]) and not bool(out.loc["minus", "above"])


@pytest.mark.parametrize("factor", ["atm", "catr", "tranche_horaire", "lum"])
def test_extract_rates_of_one_factor_skip_the_vehicle_table(spark, mid_dir, factor):
    rates = aggregates.severity_rate_table(inputs.extract(spark, mid_dir), factor)
    assert "vehicules.parquet" not in _plan(rates)
