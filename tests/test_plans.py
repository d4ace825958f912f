"""Physical plans: no Python evaluation, Cartesian product or nested-loop join in the snapshot, a
job count that does not grow with the data, pushed filters, and partition pruning by site."""

from __future__ import annotations

import os
import tempfile

from bladewear.plans import snapshot as sn
from bladewear.sources import sinks
from bladewear.sources.tables import FleetTables, scan_telemetry

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_plan_is_native(spark, sf001):
    plan = _plan(sn.fleet_snapshot(FleetTables(spark, sf001)))
    assert not [w for w in FORBIDDEN if w in plan]
    assert "PushedFilters: [IsNotNull(ts)" in plan or "isnotnull(ts" in plan


def _jobs(spark, df, group: str) -> int:
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    df.write.format("noop").mode("overwrite").save()
    sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_snapshot_jobs_do_not_grow_with_inspections(spark, sf0001, sf01):
    small = _jobs(spark, sn.fleet_snapshot(FleetTables(spark, sf0001)), "snap-small")
    large = _jobs(spark, sn.fleet_snapshot(FleetTables(spark, sf01)), "snap-large")
    assert large <= small + 2


def test_site_filter_prunes_partitions(spark, sf001):
    out = tempfile.mkdtemp(prefix="by-site-")
    sinks.write_partitioned_parquet(FleetTables(spark, sf001).telemetry, os.path.join(out, "t"), "site")
    df = scan_telemetry(spark, os.path.join(out, "t"), sites=[" mul "])
    assert "PartitionFilters: [isnotnull(site" in df._jdf.queryExecution().executedPlan().toString()
    assert {r.site for r in df.select("site").distinct().collect()} == {"MUL"}
