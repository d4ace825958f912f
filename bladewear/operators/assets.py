"""The typed asset table: one row per registered turbine with its model and farm attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bladewear.operators.cleaning import iso_date, register

ASSET_COLUMNS = ["turbine_id", "farm_id", "site", "elevation_m", "model_id", "oem_id", "commissioned_on",
                 "rotor_diameter_m", "hub_height_m", "rated_kw"]


def turbine_dims(turbines: DataFrame, turbine_models: DataFrame) -> DataFrame:
    """Register attributes used by the snapshot: model, maker, commissioning date, rotor diameter."""
    models = turbine_models.dropDuplicates(["model_id"]).select("model_id", "rotor_diameter_m", "hub_height_m", "rated_kw")
    reg = register(turbines, ["farm_id", "model_id", "oem_id", "cod_date"]).select(
        "turbine_id", "farm_id", "model_id", "oem_id", iso_date("cod_date").alias("commissioned_on"))
    return reg.join(models, "model_id", "left")


def asset_register(turbines: DataFrame, turbine_models: DataFrame, farms: DataFrame) -> DataFrame:
    """Conform the register, the model sheet and the farm sheet into one asset table."""
    farm = farms.dropDuplicates(["farm_id"]).select("farm_id", "site", "elevation_m")
    return turbine_dims(turbines, turbine_models).join(farm, "farm_id", "left").select(*ASSET_COLUMNS)


def registered_ids(turbines: DataFrame) -> DataFrame:
    """Distinct registered turbine ids, for semi and anti joins."""
    return turbines.select("turbine_id").where(F.col("turbine_id").isNotNull()).distinct()
