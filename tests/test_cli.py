"""The command line: job listing, one job to CSV, and the batch."""

from __future__ import annotations

import os

from crashlens.__main__ import main
from crashlens.sources.readers import scan_results


def test_job_writes_csv(spark, small_dir, scratch):
    out = os.path.join(scratch, "rates")
    assert main(["job", "severity_rate_by_light", small_dir, "--out", out]) == 0
    back = scan_results(spark, out)
    assert back.columns == ["lum", "total", "graves", "taux_gravite"]
    assert back.count() > 0


def test_unknown_job_is_refused(small_dir):
    assert main(["job", "no_such_job", small_dir]) == 2
