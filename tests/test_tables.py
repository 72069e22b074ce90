"""Loading, cleaning, rollup and join jobs against their reference SQL."""

from __future__ import annotations

import pytest

from crashlens.plans import tables
from tests.oracle import assert_same

CASES = [
    ("load_raw_tables", tables.LOAD_RAW_TABLES_SQL, True),
    ("preview_raw_tables", tables.PREVIEW_RAW_TABLES_SQL, True),
    ("clean_code_columns", tables.CLEAN_CODE_COLUMNS_SQL, False),
    ("clean_coordinates", tables.CLEAN_COORDINATES_SQL, False),
    ("derive_time_of_day", tables.DERIVE_TIME_OF_DAY_SQL, False),
    ("derive_time_slot", tables.DERIVE_TIME_SLOT_SQL, False),
    ("derive_calendar", tables.DERIVE_CALENDAR_SQL, False),
    ("impute_accident_codes", tables.IMPUTE_ACCIDENT_CODES_SQL, False),
    ("clean_locations", tables.CLEAN_LOCATIONS_SQL, False),
    ("person_rollup", tables.PERSON_ROLLUP_SQL, False),
    ("vehicle_rollup", tables.VEHICLE_ROLLUP_SQL, False),
    ("label_severity", tables.LABEL_SEVERITY_SQL, False),
    ("label_severity_any_severe", tables.LABEL_SEVERITY_ANY_SEVERE_SQL, False),
    ("join_locations", tables.JOIN_LOCATIONS_SQL, False),
    ("join_vehicles", tables.JOIN_VEHICLES_SQL, False),
    ("join_severity", tables.JOIN_SEVERITY_SQL, False),
    ("decode_factor_labels", tables.DECODE_FACTOR_LABELS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES)
def test_table_job_matches_sql(spark, mid_dir, name, sql, ordered):
    assert_same(getattr(tables, name)(spark, mid_dir), sql, mid_dir, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES)
def test_table_job_matches_sql_on_odd_rows(spark, odd_dir, name, sql, ordered):
    assert_same(getattr(tables, name)(spark, odd_dir), sql, odd_dir, ordered=ordered)


def test_clean_accidents_has_twenty_typed_columns(spark, small_dir):
    df = tables.clean_accidents(spark, small_dir)
    assert df.columns == [
        "Num_Acc", "jour", "mois", "an", "hrmn", "lum", "dep", "com", "agg", "int", "atm", "col",
        "adr", "lat", "long", "heure", "minute", "tranche_horaire", "jour_semaine", "weekend"]
    types = dict(df.dtypes)
    assert types["lum"] == "int" and types["lat"] == "double" and types["dep"] == "string"
    assert df.filter("lum IS NULL OR atm IS NULL OR col IS NULL OR `int` IS NULL OR agg IS NULL"
                     ).count() == 0
