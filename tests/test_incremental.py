"""The maintained snapshot: equal to a full run at every mark, and a run touches only what changed."""

from __future__ import annotations

import datetime

import pytest
from fleet_tables import assert_same_rows
from pyspark.sql import functions as F

from bladewear.plans import incremental as inc
from bladewear.plans.snapshot import fleet_snapshot
from bladewear.sources import schemas
from bladewear.sources.tables import FleetTables
from bladewear.streaming import storage as st

KEY = ["site", "farm_id", "turbine_id", "inspected_on"]
SPRING = datetime.datetime(2024, 4, 1)


class LandedUntil(FleetTables):
    """The tables as they were at a time, by when their rows landed."""

    def __init__(self, spark, root, until: datetime.datetime):
        super().__init__(spark, root)
        self.until = F.lit(until.isoformat(" ")).cast("timestamp_ntz")

    @property
    def defects(self):
        return self.read("defects").where(F.col("reported_at") <= self.until)

    @property
    def telemetry(self):
        return self.read("telemetry").where(F.col("ingested_at") <= self.until)


def same(got, want):
    assert_same_rows(got.toPandas(), want.toPandas(), KEY)


def test_later_data_is_picked_up_and_unchanged_rows_stay(spark, sf001):
    early, full = LandedUntil(spark, sf001, SPRING), FleetTables(spark, sf001)
    state = inc.SnapshotState(inc.state_folder(spark, "merge-later"))
    same(inc.run_incremental(early, state), fleet_snapshot(early))
    before = {tuple(r[c] for c in KEY): r for r in inc.current_snapshot(spark, state).collect()}
    same(inc.run_incremental(full, state), fleet_snapshot(full))

    landed = full.telemetry.where(F.col("ingested_at") > early.until)
    first_day = {r.turbine_id: r.day for r in landed.groupBy("turbine_id").agg(F.to_date(F.min("ts")).alias("day")).collect()}
    reported = {(r.turbine_id, r.inspected_on) for r in full.defects.where(F.col("reported_at") > early.until).collect()}
    written = state.table(spark, "snapshot", schemas.SNAPSHOT).where("run = 1").collect()
    assert 0 < len(written) < len(before) + len(reported)
    for row in written:
        new_reading = row.turbine_id in first_day and first_day[row.turbine_id] < row.inspected_on
        assert new_reading or (row.turbine_id, row.inspected_on) in reported

    inc.run_incremental(full, state)
    assert state.table(spark, "snapshot", schemas.SNAPSHOT).where("run = 2").count() == 0
    same(inc.current_snapshot(spark, state), fleet_snapshot(full))


def test_a_run_stopped_before_its_commit_is_done_again(spark, sf001, monkeypatch):
    tables = FleetTables(spark, sf001)
    state = inc.SnapshotState(inc.state_folder(spark, "merge-stop"))
    inc.run_incremental(tables, state, SPRING)

    def stopped(*_):
        raise RuntimeError("stopped before commit")

    with monkeypatch.context() as patched:
        patched.setattr(st, "commit", stopped)
        with pytest.raises(RuntimeError):
            inc.run_incremental(tables, state)
    assert state.last_committed(spark) == 0
    same(inc.run_incremental(tables, state), fleet_snapshot(tables))


def test_a_task_gets_few_readings_however_long_the_slice(spark, tmp_path, monkeypatch):
    """Readings made up for the test: 2000 of four turbines, each delivered twice."""
    monkeypatch.setattr(inc, "READINGS_A_TASK", 200)
    fields = [f.name for f in schemas.TELEMETRY.fields]
    made = {"turbine_id": "id % 4", "site": "'AAA'", "farm_id": "1", "ts": "timestampadd(MINUTE, id % 2000 * 10, timestamp_ntz'2024-01-01 00:00:00')",
            "ingested_at": "timestamp_ntz'2024-03-01 00:00:00'", "wind_speed": "8D", "wind_speed_std": "1D", "rotor_rpm": "10D", "rainfall": "0.5D"}
    telemetry = spark.range(4000).selectExpr(*[f"CAST({made.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
                                               for f in schemas.TELEMETRY.fields]).select(*fields)
    new = inc._new_readings(inc.SnapshotState(str(tmp_path)), telemetry, 0)
    tasks = [r["count"] for r in new.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(tasks) == 2000 and max(tasks) < 400
