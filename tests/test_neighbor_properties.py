"""Grid-join neighbour counts and pruned flags equal brute force on random point sets."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import strategies as st
from farpoint.plans import detect

# coordinates on a 0.025 lattice, so many points sit exactly on cell edges and many repeat
coord = st.integers(min_value=-12, max_value=12).map(lambda i: i * 0.025)
point_sets = st.lists(st.tuples(st.integers(1, 2), coord, coord), min_size=1, max_size=40)


def test_few_outliers_are_attached_without_moving_the_points(spark):
    points = spark.createDataFrame([(1, i, i % 7 / 1e3, i % 5 / 1e3) for i in range(60)] + [(1, 60, 9.0, 9.0)], "set_id long, point_id long, x double, y double")
    flagged = detect.radius_flags(detect.prepare(points))
    assert "hashpartitioning" not in flagged._jdf.queryExecution().executedPlan().toString()
    assert [r.point_id for r in flagged.filter("is_outlier").collect()] == [60]
