"""What stopping turbines in heavy rain would save in erosion exposure and cost in energy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bladewear.functions import physics as ph
from bladewear.operators.cleaning import valid_readings
from bladewear.operators.materialize import materialize
from bladewear.plans.telemetry import listed_models
from bladewear.sources.tables import FleetTables

# Rain bands per doubling of the rainfall, and the band of dry readings, below all others.
BANDS_PER_DOUBLING = 32
DRY = -(2**31)


def rain_curtailment_tradeoff(tables: FleetTables) -> DataFrame:
    """Per farm and rainfall that occurs there: what stopping at that much rain and more avoids and costs.

    ``readings`` counts the farm's readings with at least that rainfall, ``exposure_avoided`` is their
    share of the farm's rain times tip speed and ``energy_lost`` their share of its energy. All readings
    with a known rainfall of turbines with a known model count, dry ones towards the energy only. A share
    of a total of 0 is NULL.

    Readings are first totalled per farm and rainfall. Running totals from the heaviest rain down are
    taken inside narrow bands of rain, and over the totals of the bands, so no task sorts a whole farm.
    """
    readings = (valid_readings(tables.telemetry, ["farm_id", "rotor_rpm", "rainfall", "power_kw"]).where("rainfall >= 0")
                .join(listed_models(tables).select("turbine_id", "rotor_diameter_m"), "turbine_id"))
    tip = ph.tip_speed(F.coalesce("rotor_rpm", F.lit(0.0)), F.coalesce("rotor_diameter_m", F.lit(0.0)), physical=True)
    sums = ("readings", "exposure", "energy")
    # Adding 0 makes one value of 0 and -0.
    levels = materialize(readings.groupBy("farm_id", (F.col("rainfall") + F.lit(0.0)).alias("rainfall")).agg(
        F.count("*").alias("readings"), F.sum(ph.rain_wind("rainfall", tip, 0.0)).alias("exposure"),
        F.sum(F.greatest(F.coalesce("power_kw", F.lit(0.0)), F.lit(0.0))).alias("energy"))
        .withColumn("band", F.coalesce(F.floor(F.log2("rainfall") * BANDS_PER_DOUBLING), F.lit(DRY))))

    heaviest_first = Window.partitionBy("farm_id", "band").orderBy(F.desc("rainfall")).rowsBetween(Window.unboundedPreceding, 0)
    within = levels.select("farm_id", "band", "rainfall", *[F.sum(c).over(heaviest_first).alias(c) for c in sums])
    # A band's total is its last running total, so that shares never fall from one band to the next by rounding.
    farm = Window.partitionBy("farm_id")
    above = farm.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = within.groupBy("farm_id", "band").agg(*[F.max(c).alias(c) for c in sums])
    bands = bands.select("farm_id", "band", *[c for s in sums for c in (F.coalesce(F.sum(s).over(above), F.lit(0)).alias(f"{s}_above"), F.col(s))])
    bands = bands.select("farm_id", "band", *[f"{s}_above" for s in sums],
                         *[F.max(F.col(f"{s}_above") + F.col(s)).over(farm).alias(f"{s}_total") for s in sums])
    reached = {s: F.col(f"{s}_above") + F.col(s) for s in sums}
    return within.where("rainfall > 0").join(bands, ["farm_id", "band"]).select(
        "farm_id", "rainfall", reached["readings"].alias("readings"),
        F.try_divide(reached["exposure"], F.col("exposure_total")).alias("exposure_avoided"),
        F.try_divide(reached["energy"], F.col("energy_total")).alias("energy_lost"))


def rain_curtailment_tradeoff_query(spark: SparkSession, root: str) -> DataFrame:
    return rain_curtailment_tradeoff(FleetTables(spark, root))
