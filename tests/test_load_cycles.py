"""Rainflow counting against a plain count over the whole series."""

from __future__ import annotations

import pandas as pd
import pytest
from fleet_tables import assert_same_rows, oracle, scale_dir
from hypothesis import given, settings
from hypothesis import strategies as st

from bladewear.operators.rainflow import Cycles
from bladewear.plans.common_sql import SNAPSHOT_CTES
from bladewear.plans.load_cycles import load_cycles_before_inspection_query


def plain_count(loads: list[float], exponent: float = 10.0) -> tuple[float, float, float]:
    """(count, damage, largest range) from all turning points, searched anew after every cycle taken out."""
    points = [x for i, x in enumerate(loads) if i == 0 or x != loads[i - 1]]
    points = [x for i, x in enumerate(points) if i in (0, len(points) - 1) or (x > points[i - 1]) != (points[i + 1] > x)]
    found = []
    while True:
        ranges = [abs(b - a) for a, b in zip(points, points[1:])]
        inner = next((i for i in range(1, len(ranges) - 1) if ranges[i] <= min(ranges[i - 1], ranges[i + 1])), None)
        if inner is None:
            found += [(0.5, r) for r in ranges]
            return sum(c for c, _ in found), sum(c * r ** exponent for c, r in found), max([r for _, r in found], default=0.0)
        found.append((1.0, ranges[inner]))
        del points[inner:inner + 2]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.integers(0, 6), max_size=12), max_size=6))
def test_parts_joined_in_order_equal_the_whole_series(parts):
    whole, joined = Cycles(3), Cycles(3)
    whole.add(x for part in parts for x in part)
    for part in parts:
        day = Cycles(3)
        day.add(part)
        joined.count, joined.damage, joined.largest = joined.count + day.count, joined.damage + day.damage, max(joined.largest, day.largest)
        joined.add(day.open)
    assert joined.total() == whole.total() == plain_count([x for part in parts for x in part], 3)


def test_one_full_swing_damages_by_one():
    cycles = Cycles(10)
    cycles.add([0.0, 1.0, 0.0])
    assert cycles.total() == (1.0, 1.0, 1.0)


READINGS_BEFORE = SNAPSHOT_CTES + """
SELECT s.site, s.farm_id, s.turbine_id, s.inspected_on, a.rated_kw, list(r.power_kw ORDER BY r.ts) FILTER (r.power_kw IS NOT NULL) AS power
FROM snap s JOIN readings r ON r.site = s.site AND r.turbine_id = s.turbine_id AND r.ts < CAST(s.inspected_on AS TIMESTAMP)
LEFT JOIN assets a ON a.turbine_id = s.turbine_id GROUP BY ALL
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_matches_a_plain_count(spark, scale):
    root = scale_dir(scale)
    rows = []
    for r in oracle(root, READINGS_BEFORE).itertuples():
        listed = not pd.isna(r.rated_kw)
        count, damage, largest = plain_count([p / r.rated_kw for p in r.power] if listed and r.power is not None else [])
        rows.append((r.site, r.farm_id, r.turbine_id, r.inspected_on, *((count, largest, damage) if listed else (None,) * 3)))
    want = pd.DataFrame(rows, columns=["site", "farm_id", "turbine_id", "inspected_on", "cycles", "max_range", "damage"])
    assert (want.cycles > 10).any()
    assert_same_rows(load_cycles_before_inspection_query(spark, root).toPandas(), want, list(want.columns[:4]), rel=1e-7)
