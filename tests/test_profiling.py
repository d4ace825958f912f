"""The modelling table and its profile against reference SQL, and histogram laws."""

from __future__ import annotations

import pytest
from fleet_tables import check_against_sql, scale_dir

from bladewear.plans import profiling as pf
from bladewear.plans import profiling_sql as sql

KEY = ["site", "farm_id", "turbine_id", "inspected_on"]

CASES = [
    (pf.model_frame_query, sql.MODEL_FRAME_SQL, KEY),
    (pf.describe_columns_query, sql.DESCRIBE_COLUMNS_SQL, ["column_name"]),
    (pf.center_markers_query, sql.CENTER_MARKERS_SQL, ["feature"]),
    (pf.feature_histogram_query, sql.FEATURE_HISTOGRAM_SQL, ["feature", "bin"]),
    (pf.feature_density_query, sql.FEATURE_DENSITY_SQL, ["feature", "point"]),
    (pf.missing_value_treatment_query, sql.MISSING_VALUE_TREATMENT_SQL, KEY),
    (pf.ordinal_encode_models_query, sql.ORDINAL_ENCODE_MODELS_SQL, KEY),
    (pf.exposure_severity_correlation_query, sql.EXPOSURE_SEVERITY_CORRELATION_SQL, ["farm_id"]),
]


@pytest.mark.parametrize("query,reference,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, reference, key, scale):
    root = scale_dir(scale)
    check_against_sql(query(spark, root), root, reference, key, rel=1e-7, abs_tol=1e-9)


def test_histogram_counts_sum_to_n(spark, sf001):
    from bladewear.sources.tables import FleetTables

    frame = pf.model_frame(FleetTables(spark, sf001))
    n = frame.count()
    for c in pf.LOG_FEATURES:
        rows = pf.histogram_of(frame, c).collect()
        assert sum(r["count"] for r in rows) == n
        assert 1 <= len(rows) <= 50


def test_histogram_of_constant_and_tiny_columns(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,)], "v double")
    rows = pf.histogram_of(df, "v").collect()
    assert sum(r["count"] for r in rows) == 3
    one = pf.histogram_of(spark.createDataFrame([(2.5,), (None,)], "v double"), "v").collect()
    assert len(one) == 1 and one[0]["count"] == 1
