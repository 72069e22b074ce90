"""Notices and alarms of streams, calibrated scores and the versioned store."""

from __future__ import annotations

import os

import numpy as np
import pytest

from crashlens.operators import versions
from crashlens.plans import streams
from crashlens.streaming import warnings
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["stream_casualty_notices", "stream_department_alarm"])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(streams, name)(spark, data_dir), getattr(streams, f"{name.upper()}_SQL"), data_dir)


def test_notices_find_accidents_that_arrive_later_or_earlier(spark, scratch):
    # Made-up rows: persons 1 and 2 come first, then their accidents, then person 3 and a copy of 1.
    persons, places = "id_usager string, Num_Acc string, grav string", f"Num_Acc string, {warnings.PLACE}"

    def arrive(people, accidents):
        spark.createDataFrame(people, persons).write.mode("append").parquet(f"{scratch}/p")
        spark.createDataFrame(accidents, places).write.mode("append").parquet(f"{scratch}/a")
        for query in warnings.start_casualty_notices(spark.readStream.schema(persons).parquet(f"{scratch}/p"),
                                                     spark.readStream.schema(places).parquet(f"{scratch}/a"),
                                                     f"{scratch}/out", f"{scratch}/checkpoint"):
            query.awaitTermination()
        return {(row.id_usager, row.dep, row.matched) for row in warnings.current_notices(spark, f"{scratch}/out").collect()}

    assert arrive([("1", "a", "2"), ("2", "b", "3"), ("9", "a", "1")], []) == {("1", None, False), ("2", None, False)}
    assert arrive([], [("a", None, 5, "75")]) == {("1", "75", True), ("2", None, False)}
    assert arrive([("1", "a", "2"), ("3", "a", "3")], [("b", None, 1, None)]) == {
        ("1", "75", True), ("2", None, True), ("3", "75", True)}


def test_store_keeps_versions_and_rewrites_changed_years_only(spark, scratch):
    # Made-up accidents and persons.
    accidents = spark.createDataFrame([("2022a",), ("2022b",), ("2023a",)], "Num_Acc string")
    schema = "id_usager string, Num_Acc string, grav string"

    def load(*rows):
        return versions.load_records(scratch, accidents, spark.createDataFrame(rows, schema))

    def table():
        return {(r.Num_Acc, r.version, r.persons, r.killed, r.hospitalised, r.is_current)
                for r in versions.read_table(spark, scratch, "versions").collect()}

    assert load(("1", "2022a", "3"), ("1", "2022a", "3"), ("2", "2023a", "1"), ("3", "unknown", "2")) == ["2022", "2023"]
    first = {("2022a", 1, 1, 0, 1, True), ("2022b", 1, 0, 0, 0, True), ("2023a", 1, 1, 0, 0, True)}
    assert table() == first
    untouched = set(os.listdir(f"{scratch}/versions/load=0/filing_year=2023"))
    assert load(("1", "2022a", "2"), ("4", "2022b", "1")) == ["2022"]
    second = {("2022a", 1, 1, 0, 1, False), ("2022a", 2, 1, 1, 0, True), ("2022b", 1, 0, 0, 0, False),
              ("2022b", 2, 1, 0, 0, True), ("2023a", 1, 1, 0, 0, True)}
    assert table() == second and load(("1", "2022a", "2"), ("4", "2022b", "1")) == [] and table() == second
    assert set(os.listdir(f"{scratch}/versions/load=0/filing_year=2023")) == untouched
    os.remove(f"{scratch}/published/batch_id=1/_SUCCESS")  # as if the second load had failed while publishing
    assert table() == first
