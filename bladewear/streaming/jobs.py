"""Structured Streaming jobs over landing folders of telemetry and defect reports.

Every job reads its landing folder as a file stream with a declared schema and keeps its
progress in a checkpoint folder, so it resumes after a stop. Outputs are exactly-once:

* ``ten_minute_rollup_stream`` is a native event-time aggregation in two steps: a reading keeps its
  earliest copy until the watermark makes it final, and final readings are averaged per window. The
  watermark of ``lateness`` bounds the state of both, and each window is appended once, when the
  watermark passes its end. A producer closes the stream with
  :func:`end_of_stream_marker`, a row without a turbine that only advances the watermark.
* The other jobs need "first arrival wins, however late", which a watermark cannot bound. They
  use ``foreachBatch`` against run-partitioned tables (:mod:`bladewear.streaming.storage`): a
  batch keeps the rows whose key no earlier batch wrote, and writes them into its own
  partitions. A replayed batch rewrites the same partitions, so nothing is written twice, and
  the state is the output table itself rather than an ever-growing state store.

A table read lists its files when the DataFrame is created, so a batch that reads what it has
just written reads the folder again after the write. Frames that read an output folder are never
cached: writing to that folder would re-plan the cached frame against a changed listing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bladewear.functions import physics as ph
from bladewear.operators.assets import registered_ids, turbine_dims
from bladewear.operators.cleaning import first_arrival_order, nans_to_nulls
from bladewear.plans import incremental as inc
from bladewear.plans.ingest import (DEFECT_COLUMNS, TELEMETRY_COLUMNS, clean_telemetry, defects_quarantine,
                                    normalised_defects, telemetry_quarantine)
from bladewear.plans.snapshot import exposure_readings
from bladewear.sources import schemas
from bladewear.streaming import storage as st

_EPOCH = datetime.datetime(1970, 1, 1)


def landing_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a landing folder of Parquet files, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _instant(ts: Column) -> Column:
    """A zone-less timestamp as the UTC instant with the same wall time (event-time columns need one)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts))


def _wall(instant: Column) -> Column:
    """Back from a UTC instant to the zone-less wall time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(_EPOCH).cast("timestamp_ntz"))


def end_of_stream_marker(spark: SparkSession, last_ts: datetime.datetime, lateness: datetime.timedelta) -> DataFrame:
    """A telemetry row without a turbine whose time closes every window up to ``last_ts``."""
    fields = {f.name: None for f in schemas.TELEMETRY.fields}
    fields["ts"] = last_ts + lateness + datetime.timedelta(days=1)
    fields["ingested_at"] = fields["ts"]
    return spark.createDataFrame([tuple(fields[f.name] for f in schemas.TELEMETRY.fields)], schemas.TELEMETRY)


ROLLED_UP = ["temp_c", "wind_speed", "rotor_rpm", "rainfall", "power_kw"]


def ten_minute_rollup_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, lateness: str = "14 days",
                             minutes: int = 10, available_now: bool = True,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each turbine's ten-minute window to ``out`` once the watermark makes it final.

    Of the copies of a reading the earliest counts, chosen as in the batch table, so both give the same rows.
    """
    s = landing_stream(spark, landing, schemas.TELEMETRY, max_files_per_trigger)
    s = nans_to_nulls(s.where(F.col("ts").isNotNull()))
    s = s.withColumn("event_time", _instant(F.col("ts"))).withWatermark("event_time", lateness)
    # The smallest structure wins, so what decides between copies comes first. It is kept for every reading, so it holds each
    # value once: a missing one as NaN, which sorts last as NULLs do in the batch table.
    arrival, missing, *_ = first_arrival_order(ROLLED_UP)
    values = [F.coalesce(c, F.lit(float("nan"))).alias(c) for c in ROLLED_UP]
    copy = F.struct(arrival.isNull().alias("undated"), arrival.alias("arrival"), missing.alias("missing"), *values)
    first = s.groupBy("turbine_id", "event_time").agg(F.min(copy).alias("first"))
    agg = nans_to_nulls(first.select("turbine_id", "event_time", *[f"first.{c}" for c in ROLLED_UP])).groupBy(
        "turbine_id", F.window("event_time", f"{int(minutes)} minutes").alias("w")).agg(
        F.count("turbine_id").alias("readings"),
        F.avg("wind_speed").alias("wind_speed_mean"),
        F.stddev_samp("wind_speed").alias("wind_speed_sd"),
        F.avg("rotor_rpm").alias("rotor_rpm_mean"),
        F.avg("temp_c").alias("temp_c_mean"),
        F.avg("power_kw").alias("power_kw_mean"),
        F.sum("rainfall").alias("rainfall_sum"))
    # A closing row has no turbine. It is left out by its count: a filter on the turbine would be moved
    # before the watermark, which would then miss the row.
    rows = agg.where(F.col("readings") > 0).select(
        "turbine_id", _wall(F.col("w.start")).alias("window_start"), "readings", "wind_speed_mean",
        "wind_speed_sd", "rotor_rpm_mean", "temp_c_mean", "power_kw_mean", "rainfall_sum")
    writer = rows.writeStream.format("parquet").option("path", out).outputMode("append")
    return _start(writer, checkpoint, available_now)


def telemetry_ingest_stream(spark: SparkSession, landing: str, turbines: DataFrame, out: str, checkpoint: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Validate telemetry as it lands: clean rows by site, quarantine with a reason, each reading once.

    Which readings were written before is kept in a key ledger partitioned by month of ``ts``;
    a batch reads only the months it touches, so late copies are found without scanning the
    whole history.
    """
    clean_path, quarantine_path, keys_path = f"{out}/readings", f"{out}/quarantine", f"{out}/keys"
    keys_schema = st.with_run(T.StructType([T.StructField("turbine_id", T.LongType()),
                                            T.StructField("ts", T.TimestampNTZType())]),
                              T.StructField("kmonth", T.DateType()))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        st.write_run(telemetry_quarantine(batch, turbines), quarantine_path, batch_id)
        month = F.trunc(F.to_date("ts"), "month").alias("kmonth")
        ledger = st.read_or_empty(batch.sparkSession, keys_path, keys_schema)
        seen = st.only_values(st.before(ledger, batch_id), "kmonth", batch.select(month))
        fresh = clean_telemetry(batch, turbines).join(seen.select("turbine_id", "ts"), ["turbine_id", "ts"], "left_anti")
        st.write_run(fresh.select(*TELEMETRY_COLUMNS), clean_path, batch_id, ["site"])
        written = st.read_or_empty(batch.sparkSession, clean_path, st.with_run(schemas.TELEMETRY)).where(F.col(st.RUN) == F.lit(int(batch_id)))
        st.write_run(written.select("turbine_id", "ts", month), keys_path, batch_id, ["kmonth"])
        batch.unpersist()

    writer = landing_stream(spark, landing, schemas.TELEMETRY, max_files_per_trigger).writeStream.foreachBatch(process)
    return _start(writer, checkpoint, available_now)


def read_ingested_telemetry(spark: SparkSession, out: str) -> DataFrame:
    """The clean readings written by :func:`telemetry_ingest_stream`."""
    return st.read_or_empty(spark, f"{out}/readings", st.with_run(schemas.TELEMETRY)).select(*TELEMETRY_COLUMNS)


DAILY_TABLE = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("farm_id", T.IntegerType()),
    T.StructField("turbine_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("readings", T.LongType()),
    T.StructField("turbulence_sum", T.DoubleType()),
    T.StructField("rain_wind_sum", T.DoubleType()),
])
_LEDGER = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("farm_id", T.IntegerType()),
    T.StructField("turbine_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("turbulence", T.DoubleType()),
    T.StructField("rain_rpm", T.DoubleType()),
    T.StructField("day", T.DateType()),
])


def daily_exposure_stream(spark: SparkSession, landing: str, turbines: DataFrame, turbine_models: DataFrame,
                          out: str, checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the daily exposure table current; a late reading updates its day whatever its lateness.

    A batch records its first-arrival readings in a ledger partitioned by day, then recomputes
    the touched (site, farm, turbine, day) rows from the ledger and writes them as that batch's
    version. Recomputing instead of adding deltas makes a replayed batch harmless.
    """
    ledger_path, table_path = f"{out}/ledger", f"{out}/daily"
    dims = turbine_dims(turbines, turbine_models).select("turbine_id", "rotor_diameter_m")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        ledger_schema = st.with_run(T.StructType(_LEDGER.fields[:-1]), _LEDGER.fields[-1])
        fresh = exposure_readings(batch)
        ledger = st.read_or_empty(spark_, ledger_path, ledger_schema)
        seen = st.only_values(st.before(ledger, batch_id), "day", batch.select(F.to_date("ts").alias("day")))
        new = fresh.join(seen.select("turbine_id", "ts", "day"), ["turbine_id", "ts", "day"],
                         "left_anti").select(*[f.name for f in _LEDGER.fields])
        # A day's readings gather in few tasks, or each task would write a small file for every day.
        st.write_run(new.hint("rebalance", "day"), ledger_path, batch_id, ["day"])
        written = st.read_or_empty(spark_, ledger_path, ledger_schema)
        touched = (written.where(F.col(st.RUN) == F.lit(int(batch_id)))
                   .select("site", "farm_id", "turbine_id", "day").distinct())
        upto = st.only_values(written.where(F.col(st.RUN) <= F.lit(int(batch_id))), "day", touched)
        days = upto.join(touched, ["site", "farm_id", "turbine_id", "day"], "left_semi")
        rows = (days.groupBy("site", "farm_id", "turbine_id", "day")
                .agg(F.count(F.lit(1)).alias("readings"), F.sum("turbulence").alias("turbulence_sum"),
                     F.sum("rain_rpm").alias("rain_rpm_sum"))
                .join(dims, "turbine_id", "left")
                .withColumn("rain_wind_sum", F.col("rain_rpm_sum") * ph.tip_speed_factor(F.coalesce("rotor_diameter_m", F.lit(0.0))))
                .select(*[f.name for f in DAILY_TABLE.fields]))
        st.write_run(rows, table_path, batch_id)

    writer = landing_stream(spark, landing, schemas.TELEMETRY, max_files_per_trigger).writeStream.foreachBatch(process)
    return _start(writer, checkpoint, available_now)


def read_daily_exposure(spark: SparkSession, out: str) -> DataFrame:
    """The current daily table: per key, the row of the latest batch that wrote it."""
    versions = st.read_or_empty(spark, f"{out}/daily", st.with_run(DAILY_TABLE))
    key = ["site", "farm_id", "turbine_id", "day"]
    latest = versions.groupBy(*key).agg(F.max(st.RUN).alias(st.RUN))
    return versions.join(latest, [*key, st.RUN]).select(*[f.name for f in DAILY_TABLE.fields])


def defect_ingest_stream(spark: SparkSession, landing: str, turbines: DataFrame, score_scales: DataFrame, out: str,
                         checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Validate defect reports as they are delivered; a defect id is written once, at first arrival."""
    clean_path, quarantine_path = f"{out}/defects", f"{out}/quarantine"
    reasons = T.StructType(list(schemas.DEFECTS.fields) + [T.StructField("reason", T.StringType())])
    known_ids = registered_ids(turbines)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        seen = (st.before(st.read_or_empty(spark_, clean_path, st.with_run(schemas.DEFECTS)), batch_id).select("defect_id")
                .unionByName(st.before(st.read_or_empty(spark_, quarantine_path, st.with_run(reasons)), batch_id)
                             .select("defect_id")))
        first = batch.join(seen, "defect_id", "left_anti")
        st.write_run(defects_quarantine(first, turbines, score_scales), quarantine_path, batch_id)
        good = (normalised_defects(first, score_scales)
                .where(F.col("inspected_on").isNotNull() & F.col("severity").isNotNull())
                .join(known_ids, "turbine_id", "left_semi").select(*DEFECT_COLUMNS))
        st.write_run(good, clean_path, batch_id)

    writer = landing_stream(spark, landing, schemas.DEFECTS, max_files_per_trigger).writeStream.foreachBatch(process)
    return _start(writer, checkpoint, available_now)


def read_ingested_defects(spark: SparkSession, out: str) -> DataFrame:
    return st.read_or_empty(spark, f"{out}/defects", st.with_run(schemas.DEFECTS)).select(*DEFECT_COLUMNS)


def snapshot_refresh_stream(spark: SparkSession, defects_landing: str, telemetry_landing: str, turbines: DataFrame,
                            turbine_models: DataFrame, score_scales: DataFrame, state: str, checkpoint: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the fleet snapshot current from both streams.

    The two landing streams are merged into one (a shared envelope of their columns), so every
    micro-batch is one run of the incremental snapshot maintenance: defects and readings of the
    batch are folded in, and the rows of every affected turbine are recomputed and versioned.
    """
    snap_state = inc.SnapshotState(state)
    defects = landing_stream(spark, defects_landing, schemas.DEFECTS, max_files_per_trigger).withColumn("_source", F.lit("defects"))
    readings = landing_stream(spark, telemetry_landing, schemas.TELEMETRY, max_files_per_trigger).withColumn("_source", F.lit("telemetry"))
    merged = defects.unionByName(readings, allowMissingColumns=True)
    defect_cols = [f.name for f in schemas.DEFECTS.fields]
    telemetry_cols = [f.name for f in schemas.TELEMETRY.fields]

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        d = batch.where(F.col("_source") == "defects").select(*defect_cols)
        t = batch.where(F.col("_source") == "telemetry").select(*telemetry_cols)
        inc.apply_run(snap_state, batch_id, d, t, turbines, turbine_models, score_scales)
        batch.unpersist()

    return _start(merged.writeStream.foreachBatch(process), checkpoint, available_now)


def read_refreshed_snapshot(spark: SparkSession, state: str) -> DataFrame:
    return inc.current_snapshot(spark, inc.SnapshotState(state))
