"""Dashboard jobs over the visualisation extract against their reference SQL."""

from __future__ import annotations

import math

import pytest

from crashlens.plans import  inputs, reports


def rate_by(rows, factor):
    """Severity rate of each value of a pandas column, rounded halves up."""
    return {str(value): math.floor(share * 10000 + 0.5) / 100
            for value, share in (rows.groupby(factor)["accident_grave"].mean()).items()}


def test_severity_factor_report_values(spark, mid_dir):
    merged = inputs.merged(spark, mid_dir).select("lum", "agg", "weekend", "accident_grave").toPandas()
    report = reports.severity_factor_report(spark, mid_dir).collect()
    for factor in ("lum", "agg", "weekend"):
        found = {row.value: row.taux_gravite for row in report if row.factor == factor}
        assert found == pytest.approx(rate_by(merged, factor), abs=0.011)
