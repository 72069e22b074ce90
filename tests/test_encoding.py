"""Category encoding of the time slot against its reference SQL."""

from __future__ import annotations

import pytest

from crashlens.plans import modeling
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_index_time_slots_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(modeling.index_time_slots(spark, data_dir), modeling.INDEX_TIME_SLOTS_SQL, data_dir,
                ordered=True)


def test_one_hot_time_slots_matches_sql(spark, mid_dir):
    assert_same(modeling.one_hot_time_slots(spark, mid_dir), modeling.ONE_HOT_TIME_SLOTS_SQL,
                mid_dir)
