"""The fleet snapshot: for every inspection, the exposure its turbine took before it.

One plan for the whole fleet, whatever the number of inspections:

1. readings: telemetry with a time, first-arrived copy per (turbine_id, ts)  (one shuffle)
2. per reading, turbulence intensity and ``(rain + 1) * rpm``; totalled per site, turbine and
   day with map-side partial aggregation (a ten-minute series shrinks about 144-fold)
3. inspections: distinct defects on the common scale, filtered, mean severity per inspection
4. running totals before each inspection date (:mod:`bladewear.operators.accumulate`)
5. register attributes joined once per inspection; rain-wind is the accumulated ``rain * rpm``
   times the turbine's tip-speed factor, so no dimension is ever joined to raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bladewear.functions import physics as ph
from bladewear.operators.accumulate import DAY, accumulate_before, daily_totals
from bladewear.operators.assets import turbine_dims
from bladewear.operators.cleaning import valid_readings
from bladewear.operators.features import exposure_terms
from bladewear.operators.inspections import INSPECTION_KEY, inspection_severity
from bladewear.operators.materialize import materialize, new_folder
from bladewear.sources import schemas, sinks
from bladewear.sources.tables import FleetTables

READING_KEY = ["site", "turbine_id"]
EXPOSURE_INPUTS = ["site", "farm_id", "wind_speed", "wind_speed_std", "rotor_rpm", "rainfall"]
SNAPSHOT_COLUMNS = ["site", "farm_id", "turbine_id", "inspected_on", "severity", "turbulence_sum",
                    "rain_wind_sum", "oem_id", "model_id", "commissioned_on", "age_days"]


def exposure_readings(telemetry: DataFrame, extra: list[str] | None = None, physical: bool = False) -> DataFrame:
    """Valid readings with their exposure terms (``turbulence``, ``rain_rpm``) and their ``day``."""
    cols = EXPOSURE_INPUTS + [c for c in (extra or []) if c not in EXPOSURE_INPUTS]
    return exposure_terms(valid_readings(telemetry, cols, with_day=True), physical=physical)


def exposure_daily(readings: DataFrame, keys: list[str] | None = None, extra: dict | None = None) -> DataFrame:
    """Daily readings, turbulence and ``rain * rpm`` totals per site and turbine."""
    metrics = {
        "readings": F.count(F.lit(1)),
        "turbulence_sum": F.sum("turbulence"),
        "rain_rpm_sum": F.sum("rain_rpm"),
    }
    metrics.update(extra or {})
    return daily_totals(readings, keys or READING_KEY, "day", metrics)


def with_assets(df: DataFrame, turbines: DataFrame, turbine_models: DataFrame, physical: bool = False) -> DataFrame:
    """Attach register attributes and turn accumulated ``rain * rpm`` into rain-wind exposure."""
    dims = turbine_dims(turbines, turbine_models).select(
        "turbine_id", "oem_id", "model_id", "commissioned_on", "rotor_diameter_m")
    factor = ph.tip_speed_factor(F.coalesce(F.col("rotor_diameter_m"), F.lit(0.0)), physical=physical)
    return (df.join(dims, "turbine_id", "left")
            .withColumn("rain_wind_sum", F.col("rain_rpm_sum") * factor)
            .withColumn("age_days", ph.turbine_age("inspected_on", "commissioned_on")))


def inspection_exposure(inspections: DataFrame, daily: DataFrame, metrics: list[str]) -> DataFrame:
    """Totals of the daily metrics before each inspection of the same site and turbine."""
    return accumulate_before(daily, inspections, READING_KEY, "inspected_on", metrics)


def inspection_totals(tables: FleetTables, physical: bool = False, sites: list[str] | None = None) -> DataFrame:
    """Every inspection with its mean severity, its earlier readings (0 or NULL if there are none) and their totals.

    ``sites`` restricts the run to some sites; the site filter reaches both scans.
    """
    insp = inspection_severity(tables.defects, tables.score_scales).drop("defects")
    telemetry = tables.telemetry
    if sites:
        wanted = [s.strip().upper() for s in sites]
        insp = insp.where(F.col("site").isin(wanted))
        telemetry = telemetry.where(F.col("site").isin(wanted))
    daily = exposure_daily(exposure_readings(telemetry, physical=physical))
    return inspection_exposure(insp, daily, ["readings", "turbulence_sum", "rain_rpm_sum"])


def snapshot_of(totals: DataFrame, tables: FleetTables, physical: bool = False) -> DataFrame:
    """The snapshot rows of :func:`inspection_totals`: inspections with earlier readings, and their turbine's attributes."""
    kept = totals.where(F.col("readings") > 0)
    return with_assets(kept, tables.turbines, tables.turbine_models, physical=physical).select(*SNAPSHOT_COLUMNS)


def fleet_snapshot(tables: FleetTables, physical: bool = False, sites: list[str] | None = None) -> DataFrame:
    """One row per inspection with earlier readings: severity label, exposure, maker, model, age."""
    return snapshot_of(inspection_totals(tables, physical, sites), tables, physical)


def union_snapshots(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name, for snapshots computed per site or per batch."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def inspections_without_history(tables: FleetTables) -> DataFrame:
    """Inspections with no reading of their site and turbine before the inspection date.

    These are skipped by the snapshot and reported here; ``first_reading_ts`` tells how far the
    turbine's telemetry is from covering them.
    """
    insp = inspection_severity(tables.defects, tables.score_scales).drop("defects")
    readings = valid_readings(tables.telemetry, ["site"], with_day=True)
    daily = daily_totals(readings, READING_KEY, "day", {"readings": F.count(F.lit(1)), "first_ts": F.min("ts")})
    acc = inspection_exposure(insp, daily, ["readings"])
    firsts = daily.groupBy(*READING_KEY).agg(F.min("first_ts").alias("first_reading_ts"))
    missing = acc.where(F.col("readings").isNull() | (F.col("readings") == 0))
    return missing.join(firsts, READING_KEY, "left").select(
        *INSPECTION_KEY, "severity", "first_reading_ts")


def daily_exposure(tables: FleetTables) -> DataFrame:
    """Daily turbulence and rain-wind totals per site, farm and turbine.

    Summing the rows of a site and turbine before a date gives that date's snapshot exposure.
    """
    daily = exposure_daily(exposure_readings(tables.telemetry), keys=["site", "farm_id", "turbine_id"])
    dims = turbine_dims(tables.turbines, tables.turbine_models).select("turbine_id", "rotor_diameter_m")
    factor = ph.tip_speed_factor(F.coalesce(F.col("rotor_diameter_m"), F.lit(0.0)))
    return (daily.join(dims, "turbine_id", "left")
            .select("site", "farm_id", "turbine_id", F.col(DAY).alias("day"), "readings", "turbulence_sum",
                    (F.col("rain_rpm_sum") * factor).alias("rain_wind_sum")))


def service_interval_snapshot(tables: FleetTables) -> DataFrame:
    """The snapshot with exposure counted only from the commissioning date onward.

    A missing commissioning date, or a turbine missing from the register, sets no lower bound.
    Inspections left without a counting reading get no row.
    """
    insp = inspection_severity(tables.defects, tables.score_scales).drop("defects")
    readings = exposure_readings(tables.telemetry)
    commissioned = turbine_dims(tables.turbines, tables.turbine_models).select("turbine_id", "commissioned_on")
    daily = exposure_daily(readings)
    in_service = (daily.join(commissioned, "turbine_id", "left")
                  .where(F.col("commissioned_on").isNull() | (F.col(DAY) >= F.col("commissioned_on")))
                  .drop("commissioned_on"))
    acc = inspection_exposure(insp, in_service, ["readings", "turbulence_sum", "rain_rpm_sum"])
    kept = acc.where(F.col("readings") > 0)
    return with_assets(kept, tables.turbines, tables.turbine_models).select(*SNAPSHOT_COLUMNS)


def fleet_snapshot_query(spark: SparkSession, root: str) -> DataFrame:
    """The fleet snapshot over the tables under ``root``, exported by :func:`run_fleet_snapshot` to a new folder."""
    return run_fleet_snapshot(spark, root, new_folder(spark, "fleet-snapshot"))


def fleet_snapshot_physical_units_query(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot with tip speed in m/s and rain-wind as rain times tip speed."""
    return fleet_snapshot(FleetTables(spark, root), physical=True)


def inspections_without_history_query(spark: SparkSession, root: str) -> DataFrame:
    return inspections_without_history(FleetTables(spark, root))


def daily_exposure_query(spark: SparkSession, root: str) -> DataFrame:
    return daily_exposure(FleetTables(spark, root))


def service_interval_snapshot_query(spark: SparkSession, root: str) -> DataFrame:
    return service_interval_snapshot(FleetTables(spark, root))


def run_fleet_snapshot(spark: SparkSession, root: str, out: str, url: str | None = None, table: str = "SNAPSHOT",
                       properties: dict[str, str] | None = None) -> DataFrame:
    """The snapshot job: compute once, then export it per site, for the fleet and to SQL.

    ``<out>/snapshot`` holds the computed table (Parquet), which every export then reads, so the
    plan runs once however many sinks there are. ``<out>/by_site`` is CSV with a header, one
    folder per site, replacing only the sites in this run; ``<out>/fleet`` is one CSV dataset,
    overwritten; ``<out>/without_history`` lists the inspections skipped for lack of readings, found by
    the same pass over telemetry.
    With ``url`` the snapshot is also written to the SQL table ``table``.
    """
    tables = FleetTables(spark, root)
    totals = materialize(inspection_totals(tables))
    sinks.write_parquet(snapshot_of(totals, tables), f"{out}/snapshot")
    snap = spark.read.schema(schemas.SNAPSHOT).parquet(f"{out}/snapshot")
    sinks.write_site_csv(snap, f"{out}/by_site")
    sinks.write_fleet_csv(snap, f"{out}/fleet")
    skipped = totals.where(F.coalesce("readings", F.lit(0)) == 0).select(*INSPECTION_KEY, "severity")
    sinks.write_parquet(skipped, f"{out}/without_history")
    if url is not None:
        sinks.write_sql_table(snap, url, table, "overwrite", properties)
    return snap
