"""The fleet snapshot and its direct variants against brute-force reference SQL."""

from __future__ import annotations

import pytest
from fleet_tables import check_against_sql

from bladewear.plans import snapshot as snap
from bladewear.plans import snapshot_sql as sql

KEY = ["site", "farm_id", "turbine_id", "inspected_on"]

CASES = [
    (snap.fleet_snapshot_query, sql.FLEET_SNAPSHOT_SQL, KEY),
    (snap.fleet_snapshot_physical_units_query, sql.FLEET_SNAPSHOT_PHYSICAL_UNITS_SQL, KEY),
    (snap.inspections_without_history_query, sql.INSPECTIONS_WITHOUT_HISTORY_SQL, KEY),
    (snap.daily_exposure_query, sql.DAILY_EXPOSURE_SQL, ["site", "farm_id", "turbine_id", "day"]),
    (snap.service_interval_snapshot_query, sql.SERVICE_INTERVAL_SNAPSHOT_SQL, KEY),
]


@pytest.mark.parametrize("query,reference,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, reference, key, scale):
    from fleet_tables import scale_dir
    root = scale_dir(scale)
    check_against_sql(query(spark, root), root, reference, key)


def test_snapshot_and_skipped_inspections_partition_all_inspections(spark, sf001):
    from bladewear.operators.inspections import inspection_severity
    from bladewear.sources.tables import FleetTables

    t = FleetTables(spark, sf001)
    s = [tuple(r) for r in snap.fleet_snapshot(t).select(*KEY).collect()]
    w = [tuple(r) for r in snap.inspections_without_history(t).select(*KEY).collect()]
    allk = [tuple(r) for r in inspection_severity(t.defects, t.score_scales).select(*KEY).collect()]
    assert not set(s) & set(w)
    assert sorted(s + w, key=str) == sorted(allk, key=str)


def test_later_readings_never_change_a_row(spark, sf001):
    from pyspark.sql import functions as F

    from bladewear.sources.tables import FleetTables

    t = FleetTables(spark, sf001)
    base = snap.fleet_snapshot(t)

    class Trimmed(FleetTables):
        @property
        def telemetry(self):
            # Drop every reading on or after the last inspection date of the fleet.
            last = self.read("defects").agg(F.max("inspected_on")).first()[0]
            return self.read("telemetry").where(F.col("ts") < F.lit(last))

    from fleet_tables import assert_same_rows

    trimmed = snap.fleet_snapshot(Trimmed(spark, sf001))
    assert_same_rows(trimmed.toPandas(), base.toPandas(), KEY)
