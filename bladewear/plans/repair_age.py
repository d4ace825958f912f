"""At what age a turbine's blades need repair, learned from damaged blades and from those still sound."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bladewear.functions import physics as ph
from bladewear.operators.assets import turbine_dims
from bladewear.operators.cleaning import distinct_defects, normalise_code
from bladewear.operators.inspections import erosion_defects
from bladewear.operators.materialize import materialize
from bladewear.plans.lifetime import REPAIR_SEVERITY
from bladewear.plans.snapshot import exposure_readings
from bladewear.plans.telemetry import listed_models
from bladewear.sources.tables import FleetTables


def turbine_stress(tables: FleetTables) -> DataFrame:
    """(turbine_id, commissioned_on, rain_wind_level, turbulence_level) of registered turbines with a date, a listed model and turbulence readings."""
    means = exposure_readings(tables.telemetry).groupBy("turbine_id").agg(F.avg("rain_rpm").alias("rain_rpm"), F.avg("turbulence").alias("turbulence_level"))
    dims = turbine_dims(tables.turbines, tables.turbine_models).select("turbine_id", "commissioned_on", "rotor_diameter_m")
    known = dims.where("commissioned_on IS NOT NULL").join(listed_models(tables).select("turbine_id"), "turbine_id", "left_semi")
    factor = ph.tip_speed_factor(F.coalesce(F.col("rotor_diameter_m"), F.lit(0.0)))
    return (known.join(means.where("turbulence_level IS NOT NULL"), "turbine_id")
            .select("turbine_id", "commissioned_on", F.log1p(F.col("rain_rpm") * factor).alias("rain_wind_level"), "turbulence_level"))


def blade_fates(tables: FleetTables, limit: float = REPAIR_SEVERITY) -> DataFrame:
    """(turbine_id, blade, seen_on, damaged): each inspected blade's first inspection with damage of ``limit`` or more, else its turbine's last."""
    defects = distinct_defects(tables.defects, ["turbine_id", "blade", "inspected_on"]).where("inspected_on IS NOT NULL")
    named = defects.withColumn("blade", normalise_code("blade", upper=True))
    severe = erosion_defects(tables.defects, tables.score_scales).where(F.col("severity") >= limit).select("defect_id", F.lit(True).alias("severe"))
    blades = named.join(severe, "defect_id", "left").groupBy("turbine_id", "blade").agg(F.min(F.when(F.col("severe"), F.col("inspected_on"))).alias("damaged_on"))
    last = named.groupBy("turbine_id").agg(F.max("inspected_on").alias("last_on"))
    return blades.join(last, "turbine_id").select("turbine_id", "blade", F.coalesce("damaged_on", "last_on").alias("seen_on"), F.col("damaged_on").isNotNull().alias("damaged"))


def with_median_life(turbines: DataFrame, lives: DataFrame) -> DataFrame:
    """``turbines`` with the median life that a Weibull model fitted on ``lives`` (life_days, damaged) gives each; NULL if no life ended.

    The logarithm of life's scale is linear in both stress levels. A sound blade counts by the chance of
    outliving its last inspection, so young fleets without damage aren't taken for long-lived ones.
    """
    if not lives.where("damaged").take(1):
        return turbines.withColumn("median_life_days", F.lit(None).cast("double"))
    assembler = VectorAssembler(inputCols=["rain_wind_level", "turbulence_level"], outputCol="features")
    data = assembler.transform(lives.withColumns({"life": F.col("life_days").cast("double"), "ended": F.col("damaged").cast("double")}))
    model = AFTSurvivalRegression(featuresCol="features", labelCol="life", censorCol="ended", maxIter=1000, tol=1e-12).fit(data)
    rain_wind, turbulence = model.coefficients
    scale = F.exp(F.lit(model.intercept) + rain_wind * F.col("rain_wind_level") + turbulence * F.col("turbulence_level"))
    return turbines.withColumn("median_life_days", scale * math.log(2) ** model.scale)


def repair_age_model(tables: FleetTables, limit: float = REPAIR_SEVERITY) -> DataFrame:
    """Per turbine: blades and damaged blades used, and the age at which half of such blades need repair."""
    turbines = materialize(turbine_stress(tables))
    lives = materialize(turbines.join(blade_fates(tables, limit), "turbine_id")
                        .withColumn("life_days", F.datediff("seen_on", "commissioned_on")).where("life_days > 0"))
    used = lives.groupBy("turbine_id").agg(F.count(F.lit(1)).alias("blades"), F.count_if("damaged").alias("damaged_blades"))
    none = F.lit(0).cast("long")
    return (with_median_life(turbines, lives).join(used, "turbine_id", "left")
            .select("turbine_id", F.coalesce("blades", none).alias("blades"), F.coalesce("damaged_blades", none).alias("damaged_blades"), "median_life_days"))


def repair_age_model_query(spark: SparkSession, root: str) -> DataFrame:
    return repair_age_model(FleetTables(spark, root))
