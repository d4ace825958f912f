"""Jobs with sinks: the snapshot exports, the modelling table loaded back from them, publishing."""

from __future__ import annotations

import os
import tempfile

from fleet_tables import assert_same_rows
from pyspark.sql import functions as F

from bladewear.plans import modelling as md
from bladewear.plans import profiling as pf
from bladewear.plans import snapshot as sn
from bladewear.sources.tables import FleetTables

KEY = ["site", "farm_id", "turbine_id", "inspected_on"]
DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_snapshot_job_exports_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="snapshot-job-")
    url = f"jdbc:derby:{os.path.join(out, 'db')};create=true"
    snap = sn.run_fleet_snapshot(spark, sf001, out, url=url, properties=DERBY).toPandas()
    want = sn.fleet_snapshot_query(spark, sf001).toPandas()
    assert_same_rows(snap, want, KEY)
    from_csv = pf.snapshot_from_csv(spark, f"{out}/fleet").toPandas()
    assert_same_rows(from_csv, want, KEY)
    by_site = pf.snapshot_from_csv(spark, f"{out}/by_site")
    assert by_site.count() == len(want)
    from_sql = pf.snapshot_from_sql(spark, url, "SNAPSHOT", DERBY)
    assert_same_rows(pf.model_frame_of(from_sql).toPandas(), pf.model_frame_query(spark, sf001).toPandas(), KEY)
    skipped = spark.read.parquet(f"{out}/without_history").toPandas()
    assert_same_rows(skipped, sn.inspections_without_history_query(spark, sf001).select(*KEY, "severity").toPandas(), KEY)


def test_model_frame_job_starts_from_an_export_and_reports(spark, sf001, tmp_path):
    sn.run_fleet_snapshot(spark, sf001, f"{tmp_path}/export")
    frame = pf.run_model_frame(spark, f"{tmp_path}/export/fleet", f"{tmp_path}/model")
    assert_same_rows(frame.toPandas(), pf.model_frame(FleetTables(spark, sf001)).toPandas(), KEY)
    counts = {r.stage: r.row_count for r in spark.read.parquet(f"{tmp_path}/model/row_counts").collect()}
    assert counts["model_frame"] == frame.count() <= counts["snapshot"]
    missing = {r.column_name: r.null_count for r in spark.read.parquet(f"{tmp_path}/model/missing_values").collect()}
    assert missing["severity"] == 0 and missing["age_days"] > 0


def test_model_frame_report(spark, sf001):
    snap = sn.fleet_snapshot_query(spark, sf001)
    counts, nulls = pf.model_frame_report(snap)
    c = {r.stage: r.row_count for r in counts.collect()}
    assert c["snapshot"] == snap.count() and c["model_frame"] == pf.model_frame_query(spark, sf001).count()
    assert nulls.where(F.col("column_name") == "age_days").first().null_count == snap.where("age_days is null").count()


def test_publish_writes_predictions_importances_and_errors(spark, sf001):
    out = tempfile.mkdtemp(prefix="publish-")
    errors = md.run_train_and_publish(spark, sf001, out, settings=md.TrainingSettings(max_iter=10))
    subsets = {r.subset for r in errors.collect()}
    assert subsets == {"train", "test", "all"}
    preds = spark.read.parquet(f"{out}/predictions")
    assert preds.count() == pf.model_frame_query(spark, sf001).count()
    imps = spark.read.parquet(f"{out}/importances").collect()
    assert {r.feature for r in imps} == {"rain_wind_log", "age_days", "turbulence_log", "model_id"}
