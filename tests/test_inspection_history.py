"""Per-inspection history tables against brute-force reference SQL."""

from __future__ import annotations

import pytest
from fleet_tables import check_against_sql, scale_dir

from bladewear.plans import inspection_history as ih
from bladewear.plans import inspection_history_sql as sql

KEY = ["site", "farm_id", "turbine_id", "inspected_on"]

CASES = [
    (ih.time_in_stress_query, sql.TIME_IN_STRESS_SQL, KEY),
    (ih.high_wind_rain_exposure_query, sql.HIGH_WIND_RAIN_EXPOSURE_SQL, KEY),
    (ih.fault_counts_before_inspection_query, sql.FAULT_COUNTS_BEFORE_INSPECTION_SQL, KEY),
    (ih.storm_exposure_query, sql.STORM_EXPOSURE_SQL, KEY),
    (ih.inspection_feature_table_query, sql.INSPECTION_FEATURE_TABLE_SQL, KEY),
    (ih.exposure_between_inspections_query, sql.EXPOSURE_BETWEEN_INSPECTIONS_SQL, KEY),
    (ih.latest_inspection_per_turbine_query, sql.LATEST_INSPECTION_PER_TURBINE_SQL, ["turbine_id"]),
    (ih.preview_snapshot_query, sql.PREVIEW_SNAPSHOT_SQL, KEY),
    (ih.wear_rate_query, sql.WEAR_RATE_SQL, ["turbine_id"]),
    (ih.fatigue_as_of_query, sql.FATIGUE_AS_OF_SQL, ["turbine_id"]),
]


@pytest.mark.parametrize("query,reference,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, reference, key, scale):
    root = scale_dir(scale)
    check_against_sql(query(spark, root), root, reference, key, rel=1e-7, abs_tol=1e-6)
