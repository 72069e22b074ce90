"""Merged-table reports against their reference SQL."""

from __future__ import annotations

import pytest

from crashlens.plans import reports
from tests.oracle import assert_same

ORDERED = [
    ("severity_rate_by_light", reports.SEVERITY_RATE_BY_LIGHT_SQL),
    ("severity_rate_by_weather", reports.SEVERITY_RATE_BY_WEATHER_SQL),
    ("severity_rate_by_time_slot", reports.SEVERITY_RATE_BY_TIME_SLOT_SQL),
    ("severity_rate_by_area", reports.SEVERITY_RATE_BY_AREA_SQL),
    ("severity_rate_by_road", reports.SEVERITY_RATE_BY_ROAD_SQL),
    ("severity_rate_by_vehicle_count", reports.SEVERITY_RATE_BY_VEHICLE_COUNT_SQL),
    ("severity_rate_by_heavy_vehicle", reports.SEVERITY_RATE_BY_HEAVY_VEHICLE_SQL),
    ("severity_rate_by_weekend", reports.SEVERITY_RATE_BY_WEEKEND_SQL),
    ("severity_rate_by_speed_limit", reports.SEVERITY_RATE_BY_SPEED_LIMIT_SQL),
    ("severity_rate_by_collision_type", reports.SEVERITY_RATE_BY_COLLISION_TYPE_SQL),
    ("top_departments_by_severe_count", reports.TOP_DEPARTMENTS_BY_SEVERE_COUNT_SQL),
    ("top_departments_by_rate", reports.TOP_DEPARTMENTS_BY_RATE_SQL),
    ("describe_key_columns", reports.DESCRIBE_KEY_COLUMNS_SQL),
    ("severity_rate_by_vehicle_category", reports.SEVERITY_RATE_BY_VEHICLE_CATEGORY_SQL),
    ("class_distribution", reports.CLASS_DISTRIBUTION_SQL),
]
UNORDERED = [
    ("severity_totals", reports.SEVERITY_TOTALS_SQL),
]


@pytest.mark.parametrize("name,sql", ORDERED)
def test_ordered_report_matches_sql(spark, mid_dir, name, sql):
    assert_same(getattr(reports, name)(spark, mid_dir), sql, mid_dir, ordered=True)


@pytest.mark.parametrize("name,sql", UNORDERED)
def test_report_matches_sql(spark, mid_dir, name, sql):
    assert_same(getattr(reports, name)(spark, mid_dir), sql, mid_dir)


@pytest.mark.parametrize("name,sql", ORDERED + UNORDERED)
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(reports, name)(spark, odd_dir), sql, odd_dir,
                ordered=(name, sql) in ORDERED)


def test_severity_rate_by_year_matches_sql(spark, odd_dir):
    assert_same(reports.severity_rate_by_year(spark, odd_dir), reports.SEVERITY_RATE_BY_YEAR_SQL,
                odd_dir, ordered=True)


@pytest.mark.parametrize("name,sql", [
    ("severity_rate_by_department_and_year", reports.SEVERITY_RATE_BY_DEPARTMENT_AND_YEAR_SQL),
    ("severity_rate_any_severe_by_light", reports.SEVERITY_RATE_ANY_SEVERE_BY_LIGHT_SQL),
])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_added_reports_match_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(reports, name)(spark, data_dir), sql, data_dir, ordered=True)
