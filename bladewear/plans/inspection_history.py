"""Per-inspection history beyond the two snapshot sums: stress time, high-wind rain, faults, storms,
and how exposure and severity changed between a turbine's inspections.

All figures come from one pass of running totals over daily aggregates (see
:mod:`bladewear.operators.accumulate`), so none of them pairs an inspection with its raw readings.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bladewear.functions import physics as ph
from bladewear.operators.accumulate import DAY, accumulate_before, daily_totals
from bladewear.operators.assets import turbine_dims
from bladewear.operators.cleaning import normalise_code
from bladewear.operators.inspections import INSPECTION_KEY, inspection_severity
from bladewear.operators.materialize import new_folder
from bladewear.plans.snapshot import READING_KEY, exposure_readings, fleet_snapshot
from bladewear.sources import sinks
from bladewear.sources.tables import FleetTables

# Defaults of the stress and high-wind thresholds: wind in m/s, turbulence intensity as a ratio.
STRESS_WIND_MIN = 15.0
STRESS_TURBULENCE_MIN = 0.25
HIGH_WIND_MIN = 12.0

_HISTORY_METRICS = ["readings", "turbulence_sum", "turbulence_n", "rain_rpm_sum", "stress_readings",
                    "high_wind_readings", "rain_rpm_high_sum", "fault_readings"]


def inspection_history(tables: FleetTables, stress_wind_min: float = STRESS_WIND_MIN,
                       stress_turbulence_min: float = STRESS_TURBULENCE_MIN,
                       high_wind_min: float = HIGH_WIND_MIN, fault_codes: bool = False) -> DataFrame:
    """Snapshot rows with every history metric accumulated before the inspection date.

    Counts are 0 when nothing qualifies. With ``fault_codes`` the distinct codes are counted too
    (``new_fault_codes``). They are made additive by counting each code once, on the first day the
    turbine reports it; the codes of a day are collected in the same daily aggregation (a set
    bounded by the fault-code list), so readings are read once.
    """
    insp = inspection_severity(tables.defects, tables.score_scales).drop("defects")
    readings = exposure_readings(tables.telemetry, extra=["fault_code"])
    stressed = (F.col("wind_speed") >= F.lit(stress_wind_min)) | (F.col("turbulence") >= F.lit(stress_turbulence_min))
    high = F.col("wind_speed") >= F.lit(high_wind_min)
    totals = {
        "readings": F.count(F.lit(1)),
        "turbulence_sum": F.sum("turbulence"),
        "turbulence_n": F.count("turbulence"),
        "rain_rpm_sum": F.sum("rain_rpm"),
        "stress_readings": F.count_if(F.coalesce(stressed, F.lit(False))),
        "high_wind_readings": F.count_if(high),
        "rain_rpm_high_sum": F.sum(F.when(high, F.col("rain_rpm"))),
        "fault_readings": F.count("fault_code"),
    }
    counts = ["stress_readings", "high_wind_readings", "fault_readings", "turbulence_n"]
    metrics = list(_HISTORY_METRICS)
    if fault_codes:
        daily = daily_totals(readings, READING_KEY, "day", totals | {"codes": F.collect_set("fault_code")})
        first_seen = (daily.select(*READING_KEY, DAY, F.explode("codes").alias("fault_code"))
                      .groupBy(*READING_KEY, "fault_code").agg(F.min(DAY).alias("first_day")))
        new_codes = daily_totals(first_seen, READING_KEY, "first_day", {"new_fault_codes": F.count(F.lit(1))})
        events = daily.drop("codes").unionByName(new_codes, allowMissingColumns=True)
        counts.append("new_fault_codes")
        metrics.append("new_fault_codes")
    else:
        events = daily_totals(readings, READING_KEY, "day", totals)
    acc = accumulate_before(events, insp, READING_KEY, "inspected_on", metrics)
    kept = acc.where(F.col("readings") > 0)
    dims = turbine_dims(tables.turbines, tables.turbine_models).select(
        "turbine_id", "oem_id", "model_id", "commissioned_on", "rotor_diameter_m")
    factor = ph.tip_speed_factor(F.coalesce(F.col("rotor_diameter_m"), F.lit(0.0)))
    return (kept.join(dims, "turbine_id", "left")
            .withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in counts})
            .withColumn("rain_wind_sum", F.col("rain_rpm_sum") * factor)
            .withColumn("rain_wind_high_sum", F.coalesce(F.col("rain_rpm_high_sum"), F.lit(0.0)) * factor)
            .withColumn("age_days", ph.turbine_age("inspected_on", "commissioned_on")))


def time_in_stress(tables: FleetTables, wind_min: float = STRESS_WIND_MIN,
                   turbulence_min: float = STRESS_TURBULENCE_MIN) -> DataFrame:
    """Hours each turbine spent in high wind or high turbulence before each inspection."""
    h = inspection_history(tables, stress_wind_min=wind_min, stress_turbulence_min=turbulence_min)
    return h.select(*INSPECTION_KEY, F.col("readings").cast("bigint").alias("readings"), "stress_readings",
                    (F.col("stress_readings") / F.lit(6.0)).alias("stress_hours"))


def high_wind_rain_exposure(tables: FleetTables, wind_min: float = HIGH_WIND_MIN) -> DataFrame:
    """Rain-wind exposure counted only while the wind blew at or above ``wind_min``."""
    h = inspection_history(tables, high_wind_min=wind_min)
    return h.select(*INSPECTION_KEY, "high_wind_readings", "rain_wind_high_sum")


def fault_counts_before_inspection(tables: FleetTables) -> DataFrame:
    """Fault readings and distinct fault codes logged before each inspection."""
    h = inspection_history(tables, fault_codes=True)
    return h.select(*INSPECTION_KEY, "fault_readings", F.col("new_fault_codes").alias("fault_codes"),
                    (F.col("fault_readings") / F.lit(6.0)).alias("fault_hours"))


def storm_kind(kind: str) -> Column:
    """Storm kind trimmed and lower-cased, with sand counted as dust."""
    k = normalise_code(kind)
    return F.when(k == F.lit("sand"), F.lit("dust")).otherwise(k)


def _micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, exact, as DECIMAL(38,0)."""
    epoch = F.lit(datetime.datetime(1970, 1, 1)).cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts).cast("decimal(38,0)")


def storm_exposure_of(snapshot: DataFrame, storms: DataFrame) -> DataFrame:
    """Hail and dust storms at the inspection's farm before it, and storm hours of any kind.

    A storm counts if it started before the midnight starting the inspection date; its hours run
    to the earlier of its end and that midnight (an open storm runs to the midnight). With ``c``
    that midnight, a counting storm adds ``(c - start) - max(0, c - end)``. Both terms are sums of
    per-storm events before ``c``: starts on the start day, and ends on the later of start and end
    day. So storm hours come from four running totals per farm and day (exact in decimals), and
    the window partitions of one farm hold one row per storm day and per distinct inspection date.
    """
    s = storms.select("farm_id", storm_kind("kind").alias("kind"), "started_at", "ended_at").where(
        F.col("started_at").isNotNull())
    starts = daily_totals(s, ["farm_id"], F.to_date("started_at"), {
        "hail_storms": F.count_if(F.col("kind") == F.lit("hail")),
        "dust_storms": F.count_if(F.col("kind") == F.lit("dust")),
        "n_start": F.count(F.lit(1)),
        "sum_start": F.sum(_micros(F.col("started_at"))),
    })
    closed = s.where(F.col("ended_at").isNotNull())
    ends = daily_totals(closed, ["farm_id"], F.to_date(F.greatest("started_at", "ended_at")), {
        "n_end": F.count(F.lit(1)),
        "sum_end": F.sum(_micros(F.col("ended_at"))),
    })
    events = starts.unionByName(ends, allowMissingColumns=True)
    metrics = ["hail_storms", "dust_storms", "n_start", "sum_start", "n_end", "sum_end"]
    cut = snapshot.select(*INSPECTION_KEY)
    acc = accumulate_before(events, cut, ["farm_id"], "inspected_on", metrics)
    c = _micros(F.col("inspected_on").cast("timestamp_ntz"))
    zero = F.lit(0).cast("decimal(38,0)")
    n_start = F.coalesce(F.col("n_start").cast("decimal(38,0)"), zero)
    n_end = F.coalesce(F.col("n_end").cast("decimal(38,0)"), zero)
    num = (c * n_start - F.coalesce(F.col("sum_start"), zero)) - (c * n_end - F.coalesce(F.col("sum_end"), zero))
    return acc.select(
        *INSPECTION_KEY,
        F.coalesce(F.col("hail_storms"), F.lit(0)).cast("bigint").alias("hail_storms"),
        F.coalesce(F.col("dust_storms"), F.lit(0)).cast("bigint").alias("dust_storms"),
        (num.cast("double") / F.lit(3.6e9)).alias("storm_hours"))


def storm_exposure(tables: FleetTables) -> DataFrame:
    """Storm counts and hours for every snapshot row.

    Storm figures depend only on the farm and the inspection date, so they are computed for the
    inspections themselves (defect reports only) and joined to the snapshot rows.
    """
    insp = inspection_severity(tables.defects, tables.score_scales).select(*INSPECTION_KEY)
    storms = storm_exposure_of(insp, tables.storms)
    return fleet_snapshot(tables).select(*INSPECTION_KEY).join(storms, INSPECTION_KEY, "left")


def inspection_feature_table(tables: FleetTables) -> DataFrame:
    """One wide row per snapshot inspection: exposure, stress, high-wind rain, faults and storms."""
    h = inspection_history(tables)
    insp = inspection_severity(tables.defects, tables.score_scales).select(*INSPECTION_KEY)
    storms = storm_exposure_of(insp, tables.storms)
    return h.join(storms, INSPECTION_KEY, "left").select(
        *INSPECTION_KEY, "severity", "turbulence_sum", "rain_wind_sum", "age_days", "model_id",
        (F.col("stress_readings") / F.lit(6.0)).alias("stress_hours"), "rain_wind_high_sum", "fault_readings",
        "hail_storms", "dust_storms", "storm_hours")


def exposure_between_inspections(tables: FleetTables) -> DataFrame:
    """Exposure since the turbine's previous snapshot inspection, and the change in severity.

    Differences of running totals: the totals at an inspection minus those at the previous
    inspection date of the same site and turbine. A sum is NULL when the interval holds no
    non-NULL value.
    """
    h = inspection_history(tables)
    day = F.datediff(F.col("inspected_on"), F.lit(datetime.date(1970, 1, 1)))
    w = Window.partitionBy(*READING_KEY).orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    order = F.struct(F.col("inspected_on"), F.col("farm_id"))
    prev = h.select(
        *INSPECTION_KEY, "severity", "readings", "turbulence_sum", "turbulence_n", "rain_wind_sum",
        F.max("inspected_on").over(w).alias("previous_inspected_on"),
        F.max_by("severity", order).over(w).alias("prev_severity"),
        F.max_by("readings", order).over(w).alias("prev_readings"),
        F.max_by("turbulence_sum", order).over(w).alias("prev_turbulence_sum"),
        F.max_by("turbulence_n", order).over(w).alias("prev_turbulence_n"),
        F.max_by("rain_wind_sum", order).over(w).alias("prev_rain_wind_sum"))
    zero = F.lit(0.0)
    n_turb = F.col("turbulence_n") - F.coalesce(F.col("prev_turbulence_n"), F.lit(0))
    n_read = F.col("readings") - F.coalesce(F.col("prev_readings"), F.lit(0))
    return prev.select(
        *INSPECTION_KEY, "previous_inspected_on",
        (F.col("severity") - F.col("prev_severity")).alias("severity_change"),
        F.when(n_turb > 0, F.col("turbulence_sum") - F.coalesce(F.col("prev_turbulence_sum"), zero)).alias("turbulence_interval"),
        F.when(n_read > 0, F.col("rain_wind_sum") - F.coalesce(F.col("prev_rain_wind_sum"), zero)).alias("rain_wind_interval"))


def latest_inspection_per_turbine(tables: FleetTables) -> DataFrame:
    """Each turbine's most recent snapshot row, with its number of snapshot rows."""
    snap = fleet_snapshot(tables)
    w = Window.partitionBy("turbine_id").orderBy(F.col("inspected_on").desc(), F.col("site"), F.col("farm_id"))
    wc = Window.partitionBy("turbine_id")
    ranked = snap.withColumn("_rn", F.row_number().over(w)).withColumn("inspections", F.count(F.lit(1)).over(wc))
    return ranked.where(F.col("_rn") == 1).select(
        "turbine_id", "site", "farm_id", "inspected_on", "severity", "turbulence_sum", "rain_wind_sum", "oem_id",
        "model_id", "commissioned_on", "age_days", "inspections")


def preview_snapshot(tables: FleetTables, n: int = 5) -> DataFrame:
    """The first ``n`` snapshot rows in key order (a distributed top-n, not a sort of everything)."""
    return fleet_snapshot(tables).orderBy(*INSPECTION_KEY).limit(n)


def wear_rate(tables: FleetTables, limit: float = 4.0) -> DataFrame:
    """Severity trend per turbine and the days left until it reaches ``limit``."""
    snap = fleet_snapshot(tables)
    x = F.datediff(F.col("inspected_on"), F.lit(datetime.date(1970, 1, 1))).cast("double")
    per_day = snap.groupBy("turbine_id", "inspected_on").agg(F.avg("severity").alias("day_severity"))
    last = per_day.groupBy("turbine_id").agg(
        F.max_by("day_severity", "inspected_on").alias("last_severity"),
        F.max("inspected_on").alias("last_inspected_on"),
        F.count(F.lit(1)).alias("dates"))
    fit = snap.groupBy("turbine_id").agg(
        F.count(F.lit(1)).alias("inspections"),
        F.regr_slope(F.col("severity"), x).alias("slope_per_day"),
        F.regr_intercept(F.col("severity"), x).alias("intercept"))
    out = fit.join(last, "turbine_id").where(F.col("dates") >= 2)
    days = (F.when(F.col("last_severity") >= F.lit(limit), F.lit(0.0))
            .when(F.col("slope_per_day") > 0, (F.lit(limit) - F.col("last_severity")) / F.col("slope_per_day")))
    return out.select("turbine_id", "inspections", "slope_per_day", "intercept", "last_inspected_on",
                      "last_severity", days.alias("days_to_limit"))


def fatigue_as_of(tables: FleetTables, as_of: datetime.date = datetime.date(2025, 1, 1)) -> DataFrame:
    """Exposure of every registered turbine up to ``as_of``, inspected or not."""
    readings = exposure_readings(tables.telemetry).where(F.col("ts") < F.lit(as_of).cast("timestamp_ntz"))
    per_turbine = readings.groupBy("turbine_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("turbulence").alias("turbulence_sum"),
        F.sum("rain_rpm").alias("rain_rpm_sum"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))
    dims = turbine_dims(tables.turbines, tables.turbine_models).select("turbine_id", "farm_id", "rotor_diameter_m")
    factor = ph.tip_speed_factor(F.coalesce(F.col("rotor_diameter_m"), F.lit(0.0)))
    return per_turbine.join(dims, "turbine_id").select(
        "turbine_id", F.lit(as_of).alias("as_of"), "farm_id", "readings", "turbulence_sum",
        (F.col("rain_rpm_sum") * factor).alias("rain_wind_sum"), "first_ts", "last_ts")


def time_in_stress_query(spark: SparkSession, root: str) -> DataFrame:
    return time_in_stress(FleetTables(spark, root))


def high_wind_rain_exposure_query(spark: SparkSession, root: str) -> DataFrame:
    return high_wind_rain_exposure(FleetTables(spark, root))


def fault_counts_before_inspection_query(spark: SparkSession, root: str) -> DataFrame:
    return fault_counts_before_inspection(FleetTables(spark, root))


def storm_exposure_query(spark: SparkSession, root: str) -> DataFrame:
    return storm_exposure(FleetTables(spark, root))


def inspection_feature_table_query(spark: SparkSession, root: str) -> DataFrame:
    return run_inspection_feature_table(spark, root, new_folder(spark, "inspection-features"))


def exposure_between_inspections_query(spark: SparkSession, root: str) -> DataFrame:
    return exposure_between_inspections(FleetTables(spark, root))


def latest_inspection_per_turbine_query(spark: SparkSession, root: str) -> DataFrame:
    return latest_inspection_per_turbine(FleetTables(spark, root))


def preview_snapshot_query(spark: SparkSession, root: str) -> DataFrame:
    return preview_snapshot(FleetTables(spark, root))


def wear_rate_query(spark: SparkSession, root: str) -> DataFrame:
    return wear_rate(FleetTables(spark, root))


def fatigue_as_of_query(spark: SparkSession, root: str) -> DataFrame:
    return fatigue_as_of(FleetTables(spark, root))


def run_inspection_feature_table(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the wide per-inspection feature table, overwritten; returns it as written."""
    table = inspection_feature_table(FleetTables(spark, root))
    sinks.write_parquet(table, out)
    return spark.read.schema(table.schema).parquet(out)
