"""Ingest, asset, met and data-quality tables against reference SQL, plus ingest laws and sinks."""

from __future__ import annotations

import os
import tempfile

import pytest
from fleet_tables import assert_same_rows, check_against_sql, scale_dir
from pyspark.sql import functions as F

from bladewear.plans import ingest as ig
from bladewear.plans import ingest_sql as isql
from bladewear.plans import met as mt
from bladewear.plans import met_sql as msql
from bladewear.plans import quality as qa
from bladewear.sources import schemas
from bladewear.sources.tables import FleetTables

CASES = [
    (ig.telemetry_ingest_query, isql.TELEMETRY_INGEST_SQL, ["turbine_id", "ts"]),
    (ig.defects_ingest_query, isql.DEFECTS_INGEST_SQL, ["defect_id"]),
    (qa.null_profile_query, isql.NULL_PROFILE_SQL, ["table_name", "column_name"]),
    (qa.referential_integrity_report_query, isql.REFERENTIAL_INTEGRITY_REPORT_SQL, ["check_name"]),
    (qa.cleaning_row_counts_query, isql.CLEANING_ROW_COUNTS_SQL, ["stage"]),
    (mt.mast_icing_daily_query, msql.MAST_ICING_DAILY_SQL, ["mast_id", "day"]),
    (mt.met_turbulence_shear_query, msql.MET_TURBULENCE_SHEAR_SQL, ["mast_id", "ts"]),
]


@pytest.mark.parametrize("query,reference,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, reference, key, scale):
    root = scale_dir(scale)
    check_against_sql(query(spark, root), root, reference, key)


def test_every_landed_row_is_kept_quarantined_or_a_later_copy(spark, odd):
    t = FleetTables(spark, odd)
    landed = t.telemetry.count()
    kept = ig.clean_telemetry(t.telemetry, t.turbines).count()
    quarantined = ig.telemetry_quarantine(t.telemetry, t.turbines).count()
    usable = t.telemetry.where(F.col("ts").isNotNull()).join(t.turbines.select("turbine_id").distinct(), "turbine_id", "left_semi")
    copies = usable.count() - usable.select("turbine_id", "ts").distinct().count()
    assert landed == kept + quarantined + copies


def test_ingest_rerun_gives_the_same_table(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ingest-")
    ig.run_telemetry_ingest(spark, f"{sf0001}/telemetry.parquet", f"{sf0001}/turbines.parquet", out)
    first = spark.read.parquet(f"{out}/readings").toPandas()
    ig.run_telemetry_ingest(spark, f"{sf0001}/telemetry.parquet", f"{sf0001}/turbines.parquet", out)
    second = spark.read.parquet(f"{out}/readings").toPandas()
    assert_same_rows(second, first, ["turbine_id", "ts"])
    reasons = {r.reason for r in spark.read.parquet(f"{out}/quarantine").select("reason").distinct().collect()}
    assert reasons <= {ig.REASON_MISSING_TIME, ig.REASON_UNKNOWN_TURBINE}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_asset_load_from_csv_sheets(spark, scale):
    t = FleetTables(spark, scale_dir(scale))
    work = tempfile.mkdtemp(prefix="sheets-")
    paths = {}
    for name in ["turbines", "turbine_models", "farms"]:
        paths[name] = os.path.join(work, name)
        t.read(name).coalesce(1).write.option("header", True).csv(paths[name])
    assets = ig.run_asset_register_load(spark, paths["turbines"], paths["turbine_models"], paths["farms"], os.path.join(work, "assets"))
    check_against_sql(assets, scale_dir(scale), isql.ASSET_REGISTER_LOAD_SQL, ["turbine_id"])


def test_site_csv_replaces_only_present_sites(spark, sf001):
    from bladewear.plans.snapshot import fleet_snapshot
    from bladewear.sources import sinks

    snap = fleet_snapshot(FleetTables(spark, sf001))
    out = tempfile.mkdtemp(prefix="sites-")
    sinks.write_site_csv(snap, out)
    sites = sorted(r.site for r in snap.select("site").distinct().collect())
    one = sites[0]
    sinks.write_site_csv(snap.where(F.col("site") == one).limit(1), out)
    back = sinks.read_csv_export(spark, out, schemas.SNAPSHOT)
    assert back.where(F.col("site") == one).count() == 1
    assert back.where(F.col("site") != one).count() == snap.where(F.col("site") != one).count()


def test_sql_table_round_trip_with_embedded_database(spark, sf0001):
    from bladewear.plans.snapshot import fleet_snapshot
    from bladewear.sources import sinks

    snap = fleet_snapshot(FleetTables(spark, sf0001))
    db = os.path.join(tempfile.mkdtemp(prefix="derby-"), "fleet")
    url = f"jdbc:derby:{db};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    sinks.write_sql_table(snap, url, "SNAPSHOT", "overwrite", props)
    back = sinks.read_sql_table(spark, url, table="SNAPSHOT", properties=props)
    back = back.toDF(*[c.lower() for c in back.columns])
    assert_same_rows(back.toPandas(), snap.toPandas(), ["site", "farm_id", "turbine_id", "inspected_on"])
