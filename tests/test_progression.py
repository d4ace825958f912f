"""Defects followed over inspections, against a plain search for the closest pair left."""

from __future__ import annotations

import math
from types import SimpleNamespace

import pytest
from fleet_tables import duck, scale_dir
from pyspark.sql import functions as F

from bladewear.plans.common_sql import DEFECTS, with_ctes
from bladewear.plans.progression import defect_progression, defect_progression_query


def followed(defects: list[tuple], reach_cm: int = 100) -> dict[int, tuple]:
    """defect_id -> (previous inspection, previous defect, severity change, first seen); defects are (id, turbine, day, blade, edge, severity, distance)."""
    known: dict[int, tuple] = {}
    for turbine in {d[1] for d in defects}:
        mine, last = [d for d in defects if d[1] == turbine], None
        for day in sorted({d[2] for d in mine}):
            now, before = [d for d in mine if d[2] == day], [d for d in mine if d[2] == last]
            known |= {d[0]: (last, None, None, day) for d in now}
            place = lambda d: None if d[6] is None else math.floor(d[6] * 100 + 0.5)
            while True:
                pairs = [(abs(place(a) - place(b)), a[0], b[0], a, b) for a in now for b in before
                         if a[3:5] == b[3:5] and place(a) is not None and place(b) is not None and abs(place(a) - place(b)) <= reach_cm]
                if not pairs:
                    break
                *_, a, b = min(pairs)
                change = None if a[5] is None or b[5] is None else a[5] - b[5]
                known[a[0]] = last, b[0], change, known[b[0]][3]
                now.remove(a)
                before.remove(b)
            last = day
    return known


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_matches_plain_search(spark, scale):
    sql = with_ctes(DEFECTS) + """SELECT defect_id, turbine_id, inspected_on, lower(trim(blade)), edge, severity, defect_distance
        FROM hdef WHERE inspected_on IS NOT NULL"""
    want = followed(duck(scale_dir(scale)).execute(sql).fetchall())
    rows = defect_progression_query(spark, scale_dir(scale)).collect()
    assert {r.defect_id: tuple(r)[3:] for r in rows} == want and len(rows) == len(want)
    assert any(r.previous_defect_id for r in rows)


def test_ties_chains_and_unknown_places(spark):
    rows = [
        (1, "2023-01-01", "A", "leading", 2, 30.0), (2, "2023-01-01", " a", "Leading ", 1, 31.0),
        (3, "2023-06-01", "A", "leading", 3, 30.5),   # as near to 1 as to 2
        (4, "2023-06-01", "A", "leading", 3, None), (5, "2023-06-01", "B", "leading", 3, 30.0),
        (6, "2024-01-01", "A", "LEADING", None, 30.6), (7, "2024-06-01", "C", "root", 2, 1.0),
        (8, "2024-09-01", "A", "leading", 4, 30.6),   # an inspection lies between it and 6
    ]
    defects = spark.createDataFrame([(i, 9, d, b, e, s, "a", 99, m, "XYZ") for i, d, b, e, s, m in rows], """defect_id long, turbine_id long,
        inspected_on string, blade string, edge string, severity int, vendor string, vendor_score int, defect_distance double, site string""")
    scales = spark.createDataFrame([("a", 1, 1)], "vendor string, vendor_score int, severity int")
    tables = SimpleNamespace(defects=defects.withColumn("inspected_on", F.to_date("inspected_on")), score_scales=scales)
    got = {r.defect_id: (r.previous_defect_id, r.severity_change, str(r.first_seen_on)) for r in defect_progression(tables).collect()}
    assert got == {1: (None, None, "2023-01-01"), 2: (None, None, "2023-01-01"), 3: (1, 1, "2023-01-01"), 4: (None, None, "2023-06-01"),
                   5: (None, None, "2023-06-01"), 6: (3, None, "2023-01-01"), 7: (None, None, "2024-06-01"), 8: (None, None, "2024-09-01")}
    assert not defect_progression(SimpleNamespace(defects=tables.defects.where("false"), score_scales=scales)).collect()
