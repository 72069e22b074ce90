"""Jobs that count each accident, vehicle and person once, against their reference SQL."""

from __future__ import annotations

import pytest

from crashlens.operators import merge
from crashlens.plans import casualties, inputs
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["monthly_casualty_trend", "casualty_hotspots", "casualties_by_vehicle_pair",
                                  "build_accident_table"])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(casualties, name)(spark, data_dir), getattr(casualties, f"{name.upper()}_SQL"), data_dir)


def test_rows_of_unknown_accidents_are_set_aside(spark, odd_dir, scratch):
    tables = inputs.raw(spark, odd_dir)
    casualties.write_accident_table(tables, f"{scratch}/t")
    aside = spark.read.parquet(f"{scratch}/t/quarantine")
    for name in ("lieux", "vehicules", "usagers"):
        want = tables[name].join(tables["caracteristiques"], "Num_Acc", "left_anti").count()
        assert aside.where(aside.source_table == name).count() == want > 0


def test_rows_of_unknown_accidents_are_found_in_tasks_of_one_size(spark, monkeypatch):
    monkeypatch.setattr(merge, "ROWS_PER_TASK", 10)
    rows = spark.range(45).selectExpr("string(id) AS Num_Acc", "id")
    unknown = casualties.of_unknown_accidents(rows, rows.where("id < 40"))
    assert sorted(row.id for row in unknown.collect()) == [40, 41, 42, 43, 44]
    assert unknown._jdf.queryExecution().executedPlan().toString().count(", 5), REPARTITION_BY_NUM") == 2
