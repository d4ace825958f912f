"""A hand-worked snapshot on rows built here, the site-by-site union, and running totals against
a brute-force sum on generated inputs."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bladewear.operators.accumulate import accumulate_before, daily_totals
from bladewear.plans import snapshot as sn
from bladewear.plans.profiling import standardize
from bladewear.sources import schemas
from bladewear.sources.tables import FleetTables


def _write(spark, root, name, rows):
    spark.createDataFrame(rows, schemas.LANDED[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))


def golden_tables(spark) -> str:
    """One site, one farm; turbines 1 and 3 of model 1 (100 m rotor), turbine 2 of an unknown model.

    Every row is made up for this test.
    """
    root = tempfile.mkdtemp(prefix="golden-")
    _write(spark, root, "farms", [(1, "ABC", "Abc Hill", 1000.0, 50.0, 1.0, "a", True)])
    _write(spark, root, "turbine_models", [(1, "M-100", 100.0, 90.0, 2000.0)])
    _write(spark, root, "score_scales", [("a", s, s) for s in range(1, 6)])
    _write(spark, root, "turbines", [
        (1, 1, "T1", 1, 7, "2020-01-01", "S1"), (1, 1, "T1", 1, 7, "2020-01-01", "S1"),
        (2, 1, "T2", 42, 8, "TBC", "S2"), (3, 1, "T3", 1, 7, " 2020-01-01 ", "S3")])
    t = dt.datetime
    ingest = t(2024, 2, 1)
    tel = [
        (1, "ABC", 1, t(2024, 1, 1), 15.0, 10.0, 1.0, 10.0, 900.0, 0.0),
        (1, "ABC", 1, t(2024, 1, 2, 12), 15.0, 0.0, 1.0, 10.0, 900.0, 2.0),
        (1, "ABC", 1, t(2024, 1, 3), 15.0, 5.0, 1.0, 12.0, 900.0, None),
        (1, "ABC", 1, None, 15.0, 10.0, 9.0, 10.0, 900.0, 9.0),
        (2, "ABC", 1, t(2024, 1, 1), 15.0, 0.0, 0.0, 10.0, 900.0, 1.0),
        (3, "ABC", 1, t(2024, 1, 5), 15.0, 8.0, 2.0, 10.0, 900.0, 0.0),
    ]
    rows = [(*r, 0.0, 0.0, 0.0, 0.0, 50.0, 180.0, 500.0, None, ingest) for r in tel]
    rows.append((*tel[0], 0.0, 0.0, 0.0, 0.0, 50.0, 180.0, 500.0, None, t(2024, 3, 1)))
    _write(spark, root, "telemetry", rows)
    d = dt.date
    reported = t(2024, 2, 1)
    defects = [
        (10, "ABC", 1, 3, d(2024, 1, 3), "A", "leading", "erosion", 2, "a", 2, 30.0, None, reported),
        (11, "abc ", 1, 1, d(2024, 1, 3), "A", "leading", "erosion", 2, "a", 2, 30.0, None, reported),
        (12, "ABC", 1, 1, d(2024, 1, 3), "B", "leading", "erosion", 4, "a", 4, 21.0, None, reported),
        (13, "ABC", 1, 1, d(2024, 1, 3), "C", "leading", "erosion", 1, "a", 1, 40.0, None, reported),
        (14, "ABC", 1, 1, d(2024, 1, 3), "C", "leading", "erosion", 5, "a", 5, 20.0, None, reported),
        (15, "ABC", 1, 1, d(2024, 1, 4), "A", "leading", "erosion", 5, "a", 5, 25.0, None, reported),
        (16, "ABC", 1, 2, d(2024, 1, 3), "A", "leading", "erosion", 3, "a", 3, 30.0, None, reported),
        (16, "ABC", 1, 2, d(2024, 1, 3), "A", "leading", "erosion", 3, "a", 3, 30.0, None, reported),
    ]
    _write(spark, root, "defects", defects)
    _write(spark, root, "met", [])
    _write(spark, root, "storms", [])
    return root


def test_hand_worked_snapshot(spark):
    root = golden_tables(spark)
    rows = {(r.turbine_id, r.inspected_on): r for r in sn.fleet_snapshot_query(spark, root).collect()}
    assert set(rows) == {(1, dt.date(2024, 1, 3)), (1, dt.date(2024, 1, 4)), (2, dt.date(2024, 1, 3))}
    a = rows[(1, dt.date(2024, 1, 3))]
    assert math.isclose(a.turbulence_sum, 0.1) and math.isclose(a.rain_wind_sum, 6283.1853, rel_tol=1e-8)
    assert a.severity == 3.0 and a.age_days == 1463 and a.site == "ABC"
    b = rows[(1, dt.date(2024, 1, 4))]
    assert math.isclose(b.turbulence_sum, 0.3) and math.isclose(b.rain_wind_sum, 8168.1409, rel_tol=1e-8)
    assert b.severity == 5.0 and b.age_days == 1464
    c = rows[(2, dt.date(2024, 1, 3))]
    assert c.turbulence_sum is None and c.rain_wind_sum == 0.0 and c.age_days is None and c.model_id == 42
    skipped = sn.inspections_without_history_query(spark, root).collect()
    assert [(r.turbine_id, r.first_reading_ts) for r in skipped] == [(3, dt.datetime(2024, 1, 5))]


def test_site_snapshots_union_to_the_fleet(spark, sf001):
    t = FleetTables(spark, sf001)
    fleet = sn.fleet_snapshot(t)
    sites = sorted(r.site for r in fleet.select("site").distinct().collect())
    parts = sn.union_snapshots([sn.fleet_snapshot(t, sites=[s]) for s in sites])
    key = ["site", "farm_id", "turbine_id", "inspected_on"]
    got = sorted(tuple(r) for r in parts.select(*key, "rain_wind_sum").collect())
    want = sorted(tuple(r) for r in fleet.select(*key, "rain_wind_sum").collect())
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert all(math.isclose(g[4], w[4], rel_tol=1e-12) for g, w in zip(got, want))


def test_standardize_centres_and_scales(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, None)], "x double, k double")
    rows = standardize(df, ["x", "k"]).collect()
    xs = [r.x for r in rows if r.x is not None]
    assert math.isclose(sum(xs), 0.0, abs_tol=1e-12) and math.isclose(sum(v * v for v in xs) / 3, 1.0)
    assert [r.k for r in rows] == [0.0, 0.0, 0.0, None]


events = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.one_of(st.none(), st.floats(0, 100))), max_size=40)
cuts = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 22)), min_size=1, max_size=10)


@settings(max_examples=15, deadline=None)
@given(events, cuts)
def test_running_totals_equal_brute_force(spark, evs, cs):
    base = dt.date(2024, 1, 1)
    ev = spark.createDataFrame([(k, base + dt.timedelta(days=d), v) for k, d, v in evs], "k int, day date, v double")
    cut = spark.createDataFrame([(k, base + dt.timedelta(days=d)) for k, d in cs], "k int, on date")
    daily = daily_totals(ev, ["k"], "day", {"n": F.count(F.lit(1)), "s": F.sum("v")})
    got = sorted((r.k, r.on, r.n, r.s) for r in accumulate_before(daily, cut, ["k"], "on", ["n", "s"]).collect())
    want = []
    for k, d in cs:
        before = [v for kk, dd, v in evs if kk == k and dd < d]
        vals = [v for v in before if v is not None]
        want.append((k, base + dt.timedelta(days=d), len(before) or None, sum(vals) if vals else None))
    assert [g[:3] for g in got] == sorted(w[:3] for w in want)
    for g, w in zip(got, sorted(want, key=lambda x: x[:3])):
        assert (g[3] is None and w[3] is None) or math.isclose(g[3], w[3], rel_tol=1e-9, abs_tol=1e-9)


def test_hand_worked_snapshot_in_physical_units(spark):
    root = golden_tables(spark)
    rows = {(r.turbine_id, r.inspected_on): r for r in sn.fleet_snapshot_physical_units_query(spark, root).collect()}
    a = rows[(1, dt.date(2024, 1, 3))]
    # Only the 2 mm reading at 10 rpm on a 100 m rotor counts: 2 * 10 * pi * 100 / 60.
    assert math.isclose(a.rain_wind_sum, 2 * 10 * math.pi * 100 / 60, rel_tol=1e-12)
    assert math.isclose(a.turbulence_sum, 0.1)
    assert rows[(2, dt.date(2024, 1, 3))].rain_wind_sum == 0.0
