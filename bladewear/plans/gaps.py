"""Rain-wind exposure with telemetry gaps filled, so that turbines with incomplete data can be compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bladewear.functions import physics as ph
from bladewear.operators.features import rotor_diameters
from bladewear.plans.snapshot import exposure_readings
from bladewear.sources.tables import FleetTables

SLOTS_PER_DAY = 144


def exposure_gap_fill(tables: FleetTables) -> DataFrame:
    """Daily rain-wind exposure per turbine, from its first to its last day with readings, and its running total.

    A day has 144 ten-minute slots, each worth the mean exposure of its readings, so that a fast logger
    weighs no more than others. A missing slot takes the turbine's mean slot of that month or, in a month
    without readings, its mean slot overall. Readings are averaged per slot and summed per day before any
    window, whose partitions then hold one row per day of a turbine.
    """
    slot = F.floor((F.hour("ts") * 60 + F.minute("ts")) / 10)
    slots = exposure_readings(tables.telemetry).groupBy("turbine_id", "day", slot.alias("slot")).agg(F.avg("rain_rpm").alias("value"))
    seen = slots.groupBy("turbine_id", "day").agg(F.count(F.lit(1)).alias("slots"), F.sum("value").alias("observed"))
    # Every day with readings also stands for the empty days up to the next one.
    following = F.date_sub(F.lead("day").over(Window.partitionBy("turbine_id").orderBy("day")), 1)
    days = (seen.withColumn("until", F.coalesce(following, F.col("day"))).withColumn("date", F.explode(F.sequence("day", "until")))
            .select("turbine_id", F.col("date").alias("day"),
                    F.when(F.col("date") == F.col("day"), F.col("slots")).otherwise(F.lit(0)).alias("slots"),
                    F.when(F.col("date") == F.col("day"), F.col("observed")).otherwise(F.lit(0.0)).alias("observed")))
    mean_slot = lambda w: F.try_divide(F.sum("observed").over(w), F.sum("slots").over(w))
    usual = F.coalesce(mean_slot(Window.partitionBy("turbine_id", F.trunc("day", "month"))), mean_slot(Window.partitionBy("turbine_id")))
    filled = days.withColumn("filled", F.col("observed") + (SLOTS_PER_DAY - F.col("slots")) * usual)
    so_far = Window.partitionBy("turbine_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dims = rotor_diameters(tables.turbines, tables.turbine_models).select("turbine_id", "rotor_diameter_m")
    factor = ph.tip_speed_factor(F.coalesce(F.col("rotor_diameter_m"), F.lit(0.0)))
    return (filled.withColumn("total", F.sum("filled").over(so_far)).join(dims, "turbine_id", "left")
            .select("turbine_id", "day", F.col("slots").cast("long").alias("observed_slots"),
                    (F.col("observed") * factor).alias("rain_wind_observed"), (F.col("filled") * factor).alias("rain_wind_filled"),
                    (F.col("total") * factor).alias("rain_wind_total")))


def exposure_gap_fill_query(spark: SparkSession, root: str) -> DataFrame:
    return exposure_gap_fill(FleetTables(spark, root))
