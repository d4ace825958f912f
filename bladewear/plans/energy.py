"""Energy lost since a turbine's first year of readings, beside its blade damage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bladewear.operators.inspections import inspection_severity
from bladewear.operators.materialize import materialize
from bladewear.plans.telemetry import binned_power, listed_models
from bladewear.sources.tables import FleetTables

BASELINE_DAYS = 365


def erosion_energy_loss(tables: FleetTables) -> DataFrame:
    """Per inspected turbine, the share of expected energy lost since its baseline, with its latest severity.

    The baseline is the turbine's first ``BASELINE_DAYS`` days of producing, fault-free readings. The
    expected power is its model's mean baseline power at the same wind speed; how far the turbine already
    was from it in its baseline is taken off. A negative share is a gain.
    """
    producing = (binned_power(tables, ["fault_code"]).where("power_kw > 0 AND fault_code IS NULL")
                 .join(listed_models(tables).select("turbine_id", "model_id"), "turbine_id")
                 .select("turbine_id", "model_id", "ts", "wind_speed_bin", "power_kw"))
    producing = materialize(producing)  # read for the first times and for the totals
    first = producing.groupBy("turbine_id").agg(F.min("ts").alias("first_ts"))
    later = F.col("ts") >= F.col("first_ts") + F.expr(f"INTERVAL {BASELINE_DAYS} DAYS")
    totals = (producing.join(first, "turbine_id").groupBy("turbine_id", "model_id", "wind_speed_bin", later.alias("later"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("power_kw").alias("power")))
    curve = totals.where("NOT later").groupBy("model_id", "wind_speed_bin").agg((F.sum("power") / F.sum("n")).alias("curve_kw"))
    part = lambda when, value: F.sum(F.when(when, value))
    of_later, expected = F.col("later"), F.col("n") * F.col("curve_kw")
    per_turbine = totals.join(curve, ["model_id", "wind_speed_bin"]).groupBy("turbine_id", "model_id").agg(
        part(of_later, F.col("n")).alias("readings"),
        (part(of_later, expected) / part(of_later, F.col("n"))).alias("expected_kw"),
        (part(of_later, expected - F.col("power")) / part(of_later, F.col("n"))
         - part(~of_later, expected - F.col("power")) / part(~of_later, F.col("n"))).alias("drop_kw"))
    latest = (inspection_severity(tables.defects, tables.score_scales).groupBy("turbine_id", "inspected_on").agg(F.avg("severity").alias("severity"))
              .groupBy("turbine_id").agg(F.max(F.struct("inspected_on", "severity")).alias("latest")))
    return (per_turbine.where("readings > 0").join(latest, "turbine_id")
            .select("turbine_id", "model_id", "latest.inspected_on", "latest.severity", "readings", "expected_kw", "drop_kw",
                    (F.col("drop_kw") / F.col("expected_kw")).alias("loss_share")))


def erosion_energy_loss_query(spark: SparkSession, root: str) -> DataFrame:
    return erosion_energy_loss(FleetTables(spark, root))
