"""Load cycles and fatigue damage before each inspection, which plain exposure totals miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bladewear.operators.assets import turbine_dims
from bladewear.operators.cleaning import valid_readings
from bladewear.operators.inspections import INSPECTION_KEY, inspection_severity
from bladewear.operators.rainflow import closed_cycles, cycles_before
from bladewear.plans.snapshot import READING_KEY
from bladewear.sources.tables import FleetTables


def load_cycles_before_inspection(tables: FleetTables, exponent: float = 10.0) -> DataFrame:
    """Per snapshot inspection: cycles of power output before it, the largest range and the damage.

    A range is a share of the rated power; a swing from nothing to full power and back damages by 1. Cycles
    are counted per turbine and day in kilowatts, so no reading is joined to the register; a turbine then
    brings together one short list a day. Figures are 0 without a range, and NULL without a listed model.
    """
    readings = valid_readings(tables.telemetry, ["site", "power_kw"], with_day=True)
    measured = F.when(F.col("power_kw").isNotNull(), F.struct("ts", "power_kw"))
    loads = F.transform(F.array_sort(F.collect_list(measured)), lambda reading: reading["power_kw"])
    days = readings.groupBy(*READING_KEY, "day").agg(loads.alias("loads")).withColumn("cycles", closed_cycles(exponent)("loads"))
    history = days.groupBy(*READING_KEY).agg(F.array_sort(F.collect_list(F.struct(F.unix_date("day").alias("day"), "cycles"))).alias("days"))

    inspections = inspection_severity(tables.defects, tables.score_scales).select(*INSPECTION_KEY)
    dates = inspections.groupBy(*READING_KEY).agg(F.sort_array(F.collect_set("inspected_on")).alias("dates"))
    of_days = lambda name: F.transform("days", lambda day: day["cycles"][name])
    figures = cycles_before(exponent)(F.transform("days", lambda day: day["day"]), *map(of_days, ("count", "damage", "largest", "open")),
                                      F.transform("dates", F.unix_date))
    # The dates without an earlier reading are those up to the first day with readings.
    known = (history.join(dates, READING_KEY).withColumn("figures", figures)
             .select(*READING_KEY, F.col("days")[0]["day"].alias("first_day"), F.explode(F.arrays_zip("dates", "figures")).alias("at"))
             .select(*READING_KEY, F.col("at.dates").alias("inspected_on"), F.col("at.figures").alias("figures"), "first_day")
             .where(F.unix_date("inspected_on") > F.col("first_day")).drop("first_day"))
    rated = turbine_dims(tables.turbines, tables.turbine_models).select("turbine_id", "rated_kw")
    rows = inspections.join(known, [*READING_KEY, "inspected_on"]).join(rated, "turbine_id", "left")
    listed = F.col("rated_kw").isNotNull()
    return rows.select(*INSPECTION_KEY, F.when(listed, F.col("figures")[0]).alias("cycles"),
                       F.try_divide(F.col("figures")[2], F.col("rated_kw")).alias("max_range"),
                       F.try_divide(F.col("figures")[1], F.pow("rated_kw", F.lit(exponent))).alias("damage"))


def load_cycles_before_inspection_query(spark: SparkSession, root: str) -> DataFrame:
    return load_cycles_before_inspection(FleetTables(spark, root))
