"""Declared schemas of the landed tables.

Every reader passes one of these to Spark, so a file whose columns drift fails loudly at the
scan instead of surfacing as a wrong type several joins later. Timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

FARMS = T.StructType([
    T.StructField("farm_id", T.IntegerType()),
    T.StructField("site", T.StringType()),
    T.StructField("farm_name", T.StringType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("inspection_vendor", T.StringType()),
    T.StructField("has_rain_gauge", T.BooleanType()),
])

TURBINE_MODELS = T.StructType([
    T.StructField("model_id", T.IntegerType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("rotor_diameter_m", T.DoubleType()),
    T.StructField("hub_height_m", T.DoubleType()),
    T.StructField("rated_kw", T.DoubleType()),
])

SCORE_SCALES = T.StructType([
    T.StructField("vendor", T.StringType()),
    T.StructField("vendor_score", T.IntegerType()),
    T.StructField("severity", T.IntegerType()),
])

TURBINES = T.StructType([
    T.StructField("turbine_id", T.LongType()),
    T.StructField("farm_id", T.IntegerType()),
    T.StructField("turbine_name", T.StringType()),
    T.StructField("model_id", T.IntegerType()),
    T.StructField("oem_id", T.IntegerType()),
    T.StructField("cod_date", T.StringType()),
    T.StructField("serial_no", T.StringType()),
])

TELEMETRY = T.StructType([
    T.StructField("turbine_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("farm_id", T.IntegerType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("wind_speed_std", T.DoubleType()),
    T.StructField("rotor_rpm", T.DoubleType()),
    T.StructField("generator_rpm", T.DoubleType()),
    T.StructField("rainfall", T.DoubleType()),
    T.StructField("pitch_target", T.DoubleType()),
    T.StructField("pitch_1", T.DoubleType()),
    T.StructField("pitch_2", T.DoubleType()),
    T.StructField("pitch_3", T.DoubleType()),
    T.StructField("gear_oil_c", T.DoubleType()),
    T.StructField("wind_direction", T.DoubleType()),
    T.StructField("power_kw", T.DoubleType()),
    T.StructField("fault_code", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

DEFECTS = T.StructType([
    T.StructField("defect_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("farm_id", T.IntegerType()),
    T.StructField("turbine_id", T.LongType()),
    T.StructField("inspected_on", T.DateType()),
    T.StructField("blade", T.StringType()),
    T.StructField("edge", T.StringType()),
    T.StructField("cause", T.StringType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("vendor_score", T.IntegerType()),
    T.StructField("defect_distance", T.DoubleType()),
    T.StructField("notes", T.StringType()),
    T.StructField("reported_at", T.TimestampNTZType()),
])

MET = T.StructType([
    T.StructField("mast_id", T.LongType()),
    T.StructField("farm_id", T.IntegerType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("air_temp_c", T.DoubleType()),
    T.StructField("wind_80m", T.DoubleType()),
    T.StructField("wind_80m_std", T.DoubleType()),
    T.StructField("wind_40m", T.DoubleType()),
    T.StructField("wind_icefree", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("humidity_pct", T.DoubleType()),
])

STORMS = T.StructType([
    T.StructField("storm_id", T.LongType()),
    T.StructField("farm_id", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("intensity", T.DoubleType()),
    T.StructField("source", T.StringType()),
])

LANDED = {
    "farms": FARMS,
    "turbine_models": TURBINE_MODELS,
    "score_scales": SCORE_SCALES,
    "turbines": TURBINES,
    "telemetry": TELEMETRY,
    "defects": DEFECTS,
    "met": MET,
    "storms": STORMS,
}

SNAPSHOT = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("farm_id", T.IntegerType()),
    T.StructField("turbine_id", T.LongType()),
    T.StructField("inspected_on", T.DateType()),
    T.StructField("severity", T.DoubleType()),
    T.StructField("turbulence_sum", T.DoubleType()),
    T.StructField("rain_wind_sum", T.DoubleType()),
    T.StructField("oem_id", T.IntegerType()),
    T.StructField("model_id", T.IntegerType()),
    T.StructField("commissioned_on", T.DateType()),
    T.StructField("age_days", T.IntegerType()),
])

SNAPSHOT_KEY = ["site", "farm_id", "turbine_id", "inspected_on"]
