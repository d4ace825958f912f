"""Gap-filled exposure and energy loss against reference SQL, and exports whose columns differ."""

from __future__ import annotations

import tempfile

import pytest
from fleet_tables import check_against_sql, scale_dir
from pyspark.sql import functions as F

from bladewear.plans import energy, energy_sql, gaps, gaps_sql
from bladewear.sources.site_exports import load_site_exports
from bladewear.sources.tables import FleetTables

CASES = [
    (gaps.exposure_gap_fill_query, gaps_sql.EXPOSURE_GAP_FILL_SQL, ["turbine_id", "day"]),
    (energy.erosion_energy_loss_query, energy_sql.EROSION_ENERGY_LOSS_SQL, ["turbine_id"]),
]


@pytest.mark.parametrize("query,reference,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, reference, key, scale):
    root = scale_dir(scale)
    check_against_sql(query(spark, root), root, reference, key, rel=1e-7, abs_tol=1e-6)


def test_an_export_without_rainfall_gets_zero_and_others_keep_their_gaps(spark, sf0001):
    rows = FleetTables(spark, sf0001).telemetry.limit(20).drop("site")
    folder = tempfile.mkdtemp(prefix="exports-")
    rows.withColumn("rainfall", F.lit(None).cast("double")).write.parquet(f"{folder}/site=WET")
    rows.drop("rainfall").write.parquet(f"{folder}/site=DRY")
    found = {(r.site, r.rainfall): r.n for r in load_site_exports(spark, folder).groupBy("site", "rainfall").agg(F.count("*").alias("n")).collect()}
    assert found == {("WET", None): 20, ("DRY", 0.0): 20}
