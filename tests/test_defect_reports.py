"""Inspection-report tables against reference SQL, and their laws."""

from __future__ import annotations

import pytest
from fleet_tables import check_against_sql, scale_dir

from bladewear.operators.inspections import erosion_defects
from bladewear.plans import defect_reports as dr
from bladewear.plans import defect_reports_sql as sql
from bladewear.sources.tables import FleetTables

KEY = ["site", "farm_id", "turbine_id", "inspected_on"]

CASES = [
    (dr.erosion_defects_query, sql.EROSION_DEFECTS_SQL, ["defect_id"]),
    (dr.inspection_severity_query, sql.INSPECTION_SEVERITY_SQL, KEY),
    (dr.inspected_sites_query, sql.INSPECTED_SITES_SQL, ["site"]),
    (dr.severity_distribution_query, sql.SEVERITY_DISTRIBUTION_SQL, ["severity"]),
    (dr.fleet_coverage_query, sql.FLEET_COVERAGE_SQL, ["farm_id"]),
    (dr.defect_location_histogram_query, sql.DEFECT_LOCATION_HISTOGRAM_SQL, ["band"]),
    (dr.turbine_severity_mix_query, sql.TURBINE_SEVERITY_MIX_SQL, ["turbine_id"]),
    (dr.leading_edge_defects_query, sql.LEADING_EDGE_DEFECTS_SQL, ["defect_id"]),
    (dr.harmonize_scores_query, sql.HARMONIZE_SCORES_SQL, ["defect_id"]),
    (dr.defect_severity_classes_query, sql.DEFECT_SEVERITY_CLASSES_SQL, ["defect_id"]),
    (dr.human_review_queue_query, sql.HUMAN_REVIEW_QUEUE_SQL, KEY),
    (dr.vendor_severity_comparison_query, sql.VENDOR_SEVERITY_COMPARISON_SQL, ["vendor", "severity"]),
    (dr.farm_severity_summary_query, sql.FARM_SEVERITY_SUMMARY_SQL, ["farm_id"]),
]


@pytest.mark.parametrize("query,reference,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, reference, key, scale):
    root = scale_dir(scale)
    check_against_sql(query(spark, root), root, reference, key)


def test_raising_a_bound_never_adds_rows(spark, sf001):
    t = FleetTables(spark, sf001)
    base = {r.defect_id for r in erosion_defects(t.defects, t.score_scales).collect()}
    stricter = {r.defect_id for r in erosion_defects(t.defects, t.score_scales, severity_above=2, distance_above=30).collect()}
    assert stricter <= base


def test_site_filter_ignores_case_and_blanks(spark, sf001):
    t = FleetTables(spark, sf001)
    site = erosion_defects(t.defects, t.score_scales).select("site").first().site
    a = erosion_defects(t.defects, t.score_scales, site=f"  {site.lower()} ").count()
    b = erosion_defects(t.defects, t.score_scales).where(f"site = '{site}'").count()
    assert a == b > 0


def test_severity_shares_sum_to_one(spark, odd):
    rows = dr.severity_distribution_query(spark, odd).collect()
    assert [r.severity for r in sorted(rows)] == [1, 2, 3, 4, 5]
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-12
