"""Incremental maintenance of the fleet snapshot as defect reports and late telemetry land.

A run takes the newly landed defects and readings, records them in run-partitioned ledgers
(first arrivals only), and recomputes the snapshot rows whose inputs changed: a new defect of the
inspection, a new reading before it, or a changed register entry. Recomputation reads only those
turbines' ledger rows (daily exposure totals, not raw readings) and reuses the snapshot's
point-in-time accumulation, so a run's cost follows what landed, not the size of history.

Snapshot rows are versioned by run: the current table holds, for each inspection, the row written
by the latest committed run that recomputed it. Each run commits its mark last; a run stopped
half-way is simply run again and overwrites its own partitions (see
:mod:`bladewear.streaming.storage`), so the table never double counts.
"""

from __future__ import annotations

import datetime
import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bladewear.operators.accumulate import DAY, accumulate_before
from bladewear.operators.assets import turbine_dims
from bladewear.operators.cleaning import distinct_defects, valid_readings
from bladewear.operators.features import exposure_terms
from bladewear.operators.inspections import INSPECTION_KEY, inspection_severity
from bladewear.operators.materialize import shared_folder
from bladewear.plans.snapshot import EXPOSURE_INPUTS, READING_KEY, SNAPSHOT_COLUMNS, with_assets
from bladewear.sources import schemas
from bladewear.sources.tables import FleetTables
from bladewear.streaming import storage as st

DAILY = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("turbine_id", T.LongType()),
    T.StructField(DAY, T.DateType()),
    T.StructField("readings", T.LongType()),
    T.StructField("turbulence_sum", T.DoubleType()),
    T.StructField("rain_rpm_sum", T.DoubleType()),
])
LEDGER = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("turbine_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
    T.StructField("turbulence", T.DoubleType()),
    T.StructField("rain_rpm", T.DoubleType()),
])
INSPECTIONS = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("farm_id", T.IntegerType()),
    T.StructField("turbine_id", T.LongType()),
    T.StructField("inspected_on", T.DateType()),
    T.StructField("severity", T.DoubleType()),
])
REGISTER = T.StructType([T.StructField("turbine_id", T.LongType()), T.StructField("dims_hash", T.LongType())])
READINGS_A_TASK = 400_000
HALF_YEARS = [datetime.datetime(2023, 7, 1), datetime.datetime(2024, 1, 1), datetime.datetime(2024, 7, 1)]


@dataclass
class SnapshotState:
    """Folders of one maintained snapshot. ``root`` should be a shared, durable location."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def last_committed(self, spark: SparkSession) -> int | None:
        return st.last_committed(spark, self.path("marks"))

    def table(self, spark: SparkSession, name: str, schema: T.StructType, *partitions: T.StructField) -> DataFrame:
        return st.read_or_empty(spark, self.path(name), st.with_run(schema, *partitions))


def _new_readings(state: SnapshotState, telemetry: DataFrame, run: int) -> DataFrame:
    """Readings of a slice whose (turbine_id, ts) no earlier run recorded, with exposure terms.

    The ledger is partitioned by month of ts and read only for the months the slice touches. A longer
    slice is dealt to more tasks, by reading, so the memory of a task does not follow its length.
    """
    spark = telemetry.sparkSession
    timed = telemetry.where(F.col("ts").isNotNull())
    months = timed.groupBy(F.trunc(F.to_date("ts"), "month").alias("kmonth")).agg(F.count(F.lit(1)).alias("readings")).collect()
    tasks = math.ceil(sum(m["readings"] for m in months) / READINGS_A_TASK) or 1
    batch = exposure_terms(valid_readings(timed.repartition(tasks, "turbine_id", "ts"), EXPOSURE_INPUTS, with_day=True)).withColumn(
        "kmonth", F.trunc("day", "month"))
    ledger = state.table(spark, "readings", LEDGER, T.StructField("kmonth", T.DateType()))
    seen = st.before(ledger, run).where(F.col("kmonth").isin([m["kmonth"] for m in months]))
    fresh = batch.join(seen.select("turbine_id", "ts"), ["turbine_id", "ts"], "left_anti")
    return fresh.select(*[f.name for f in LEDGER.fields], "kmonth")


def apply_run(state: SnapshotState, run: int, defects: DataFrame, telemetry: DataFrame, turbines: DataFrame,
              turbine_models: DataFrame, score_scales: DataFrame, defects_mark=None, readings_mark=None) -> None:
    """Fold one slice of newly landed defects and readings into the maintained snapshot.

    Each step writes its run's partitions and the next step reads them back, so nothing is held
    in memory between steps and a cached plan never reads a folder that the run then rewrites.
    """
    spark = defects.sparkSession

    def this_run(name: str, schema: T.StructType, *partitions: T.StructField) -> DataFrame:
        return state.table(spark, name, schema, *partitions).where(F.col(st.RUN) == F.lit(int(run)))

    def upto(df: DataFrame) -> DataFrame:
        return df.where(F.col(st.RUN) <= F.lit(int(run)))

    st.write_run(_new_readings(state, telemetry, run), state.path("readings"), run, ["kmonth"])
    fresh = this_run("readings", LEDGER, T.StructField("kmonth", T.DateType()))
    daily = fresh.groupBy("site", "turbine_id", F.col("day").alias(DAY)).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("turbulence").alias("turbulence_sum"),
        F.sum("rain_rpm").alias("rain_rpm_sum"))
    st.write_run(daily, state.path("daily"), run)

    known = st.before(state.table(spark, "defects", schemas.DEFECTS), run).select("defect_id")
    st.write_run(distinct_defects(defects).join(known, "defect_id", "left_anti"), state.path("defects"), run)
    new_defects = this_run("defects", schemas.DEFECTS)

    dims = turbine_dims(turbines, turbine_models)
    hashed = dims.select("turbine_id", F.xxhash64("model_id", "oem_id", "commissioned_on", "rotor_diameter_m").alias("dims_hash"))
    reg_prev = st.before(state.table(spark, "register", REGISTER), run)
    latest = reg_prev.groupBy("turbine_id").agg(F.max_by("dims_hash", st.RUN).alias("prev_hash"))
    changed = hashed.join(latest, "turbine_id", "left").where(
        F.col("prev_hash").isNull() | (F.col("prev_hash") != F.col("dims_hash"))).select("turbine_id", "dims_hash")
    st.write_run(changed, state.path("register"), run)

    moved = this_run("register", REGISTER).select("turbine_id", F.lit(True).alias("moved"))
    touched = (fresh.select("turbine_id").unionByName(new_defects.select("turbine_id"))
               .unionByName(moved.select("turbine_id")).distinct())
    all_defects = upto(state.table(spark, "defects", schemas.DEFECTS)).drop(st.RUN).join(touched, "turbine_id", "left_semi")
    reported = inspection_severity(new_defects, score_scales).select(*INSPECTION_KEY, F.lit(True).alias("reported"))
    earliest = fresh.groupBy(*READING_KEY).agg(F.min("day").alias("earliest"))
    changed_rows = (inspection_severity(all_defects, score_scales)
                    .join(reported, INSPECTION_KEY, "left").join(earliest, READING_KEY, "left").join(moved, "turbine_id", "left")
                    .where("reported OR moved OR earliest < inspected_on").select(*INSPECTION_KEY, "severity"))
    st.write_run(changed_rows, state.path("inspections"), run)
    insp = this_run("inspections", INSPECTIONS).drop(st.RUN)

    all_daily = (upto(state.table(spark, "daily", DAILY)).join(insp.select("turbine_id"), "turbine_id", "left_semi")
                 .groupBy(*READING_KEY, DAY).agg(F.sum("readings").alias("readings"),
                                                 F.sum("turbulence_sum").alias("turbulence_sum"),
                                                 F.sum("rain_rpm_sum").alias("rain_rpm_sum")))
    acc = accumulate_before(all_daily, insp, READING_KEY, "inspected_on", ["readings", "turbulence_sum", "rain_rpm_sum"])
    rows = with_assets(acc.where(F.col("readings") > 0), turbines, turbine_models).select(*SNAPSHOT_COLUMNS)
    st.write_run(rows, state.path("snapshot"), run)
    st.commit(spark, state.path("marks"), run, defects_mark, readings_mark)


def current_snapshot(spark: SparkSession, state: SnapshotState, upto: int | None = None) -> DataFrame:
    """The maintained snapshot: of each inspection, the row that the latest committed run wrote.

    An inspection never leaves the snapshot, since defects and readings are only added.
    """
    last = state.last_committed(spark) if upto is None else upto
    rows = st.committed(state.table(spark, "snapshot", schemas.SNAPSHOT), last)
    values = F.struct(*[c for c in SNAPSHOT_COLUMNS if c not in INSPECTION_KEY])
    latest = rows.groupBy(*INSPECTION_KEY).agg(F.max_by(values, st.RUN).alias("latest"))
    return latest.select(*INSPECTION_KEY, "latest.*").select(*SNAPSHOT_COLUMNS)


def run_incremental(tables: FleetTables, state: SnapshotState, upto: datetime.datetime | None = None) -> DataFrame:
    """One run over what landed since the last committed run; returns the snapshot after it.

    It takes defects by ``reported_at`` and readings by ``ingested_at``, after the marks of the last
    run and up to ``upto`` (``None``: all that has landed), and commits the latest arrival of each as
    the new marks. A run that was stopped has no marks yet, so the next call does its work again.
    """
    spark = tables.spark
    done = state.last_committed(spark)
    slices, marks = [], []
    for landed, arrival, mark in zip((tables.defects, tables.telemetry), ("reported_at", "ingested_at"),
                                     st.read_mark(spark, state.path("marks"), done)):
        if mark is not None:
            landed = landed.where(F.col(arrival) > _time(mark))
        if upto is not None:
            landed = landed.where(F.col(arrival) <= _time(upto))
        latest = landed.agg(F.max(arrival)).first()[0]
        slices.append(landed if latest is None else landed.where(F.col(arrival) <= _time(latest)))
        marks.append(latest or mark)
    apply_run(state, 0 if done is None else done + 1, *slices, tables.turbines, tables.turbine_models,
              tables.score_scales, *marks)
    return current_snapshot(spark, state)


def _time(value: datetime.datetime) -> Column:
    """A zone-less timestamp, whatever the session's time zone."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def state_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for job state under the session's checkpoint folder (a shared location)."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def snapshot_incremental_merge_query(spark: SparkSession, root: str) -> DataFrame:
    """The maintained snapshot after half-yearly runs and one that takes the rest."""
    tables, state = FleetTables(spark, root), SnapshotState(state_folder(spark, "snapshot-merge"))
    for half_year in HALF_YEARS:
        run_incremental(tables, state, half_year)
    return run_incremental(tables, state)
