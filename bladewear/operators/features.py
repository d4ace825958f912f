"""Per-reading physics features and the dimension lookups they need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bladewear.functions import physics as ph
from bladewear.operators.cleaning import fill_zero, register

# Measurements that become 0 when missing before features are derived.
ZERO_FILLED = ["temp_c", "wind_speed", "wind_speed_std", "rotor_rpm", "generator_rpm", "rainfall",
               "elevation_m", "rotor_diameter_m"]


def rotor_diameters(turbines: DataFrame, turbine_models: DataFrame) -> DataFrame:
    """turbine_id -> model_id, rotor_diameter_m through the register (copies counted once)."""
    models = turbine_models.dropDuplicates(["model_id"]).select("model_id", "rotor_diameter_m")
    return register(turbines, ["model_id"]).join(models, "model_id", "left")


def with_rotor_diameter(df: DataFrame, turbines: DataFrame, turbine_models: DataFrame) -> DataFrame:
    """Attach rotor_diameter_m by turbine_id; NULL for unregistered turbines or unlisted models."""
    dims = rotor_diameters(turbines, turbine_models).select("turbine_id", "rotor_diameter_m")
    return df.join(dims, "turbine_id", "left")


def with_elevation(df: DataFrame, farms: DataFrame) -> DataFrame:
    """Attach elevation_m by farm_id."""
    return df.join(farms.dropDuplicates(["farm_id"]).select("farm_id", "elevation_m"), "farm_id", "left")


def derive_features(df: DataFrame, physical: bool = False) -> DataFrame:
    """Zero-fill the measurements and derive the physics columns.

    Input needs the measurement columns of :data:`ZERO_FILLED`. Output adds kelvin, air_density,
    wind_speed_adj, wind_speed_bin, turbulence, gear_ratio, tip_speed and rain_wind.
    """
    filled = fill_zero(df, ZERO_FILLED)
    return (filled
            .withColumn("kelvin", ph.kelvin("temp_c"))
            .withColumn("air_density", ph.air_density("kelvin", "elevation_m", physical=physical))
            .withColumn("wind_speed_adj", ph.adjusted_wind_speed("wind_speed", "air_density"))
            .withColumn("wind_speed_bin", ph.wind_speed_bin("wind_speed_adj"))
            .withColumn("turbulence", ph.turbulence_intensity("wind_speed_std", "wind_speed"))
            .withColumn("gear_ratio", ph.gear_ratio("generator_rpm", "rotor_rpm"))
            .withColumn("tip_speed", ph.tip_speed("rotor_rpm", "rotor_diameter_m", physical=physical))
            .withColumn("rain_wind", ph.rain_wind("rainfall", "tip_speed", offset=0.0 if physical else 1.0)))


FEATURE_COLUMNS = [
    "turbine_id", "site", "farm_id", "ts", "temp_c", "wind_speed", "wind_speed_std", "rotor_rpm",
    "generator_rpm", "rainfall", "elevation_m", "rotor_diameter_m", "kelvin", "air_density",
    "wind_speed_adj", "wind_speed_bin", "turbulence", "gear_ratio", "tip_speed", "rain_wind",
]


def telemetry_features(readings: DataFrame, turbines: DataFrame, turbine_models: DataFrame,
                       farms: DataFrame) -> DataFrame:
    """Physics features of every reading, with rotor diameter and farm elevation attached."""
    joined = with_elevation(with_rotor_diameter(readings, turbines, turbine_models), farms)
    return derive_features(joined).select(*FEATURE_COLUMNS)


def exposure_terms(readings: DataFrame, physical: bool = False) -> DataFrame:
    """Per-reading exposure terms that need no dimension table.

    ``turbulence`` is the turbulence intensity. ``rain_rpm`` is ``(rain + offset) * rpm``: a
    reading's rain-wind exposure is that times the turbine's tip-speed factor ``pi * d / 2``,
    which is constant per turbine. Summing ``rain_rpm`` first and multiplying once per turbine
    keeps the rotor-diameter join off the reading-level data entirely.
    """
    filled = fill_zero(readings, [c for c in ("wind_speed", "wind_speed_std", "rotor_rpm", "rainfall")
                                  if c in readings.columns])
    offset = 0.0 if physical else 1.0
    return filled.withColumns({
        "turbulence": ph.turbulence_intensity("wind_speed_std", "wind_speed"),
        "rain_rpm": (F.col("rainfall") + F.lit(offset)) * F.col("rotor_rpm"),
    })
