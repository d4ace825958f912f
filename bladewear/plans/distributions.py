"""Monthly distribution summaries of every sensor, kept so that lifetime ranges need no old readings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bladewear.operators.cleaning import GEAR_OIL_SENTINEL, TELEMETRY_MEASURES, sentinel_to_null, valid_readings
from bladewear.operators.materialize import shared_folder
from bladewear.sources.tables import FleetTables

# Size of a sketch: its ranks are off by about a third of a percent, also after months are merged.
SKETCH_SIZE = 1000
STORED = "site string, column_name string, readings long, min_value double, max_value double, sketch binary, month date"


def monthly_summaries(telemetry: DataFrame) -> DataFrame:
    """Per site, month and sensor: readings, extremes and a quantile sketch.

    All sensors are summed up side by side in one aggregation, partly before the shuffle, and unfolded after it.
    """
    readings = valid_readings(telemetry, ["site", *TELEMETRY_MEASURES]).withColumn("gear_oil_c", sentinel_to_null("gear_oil_c", GEAR_OIL_SENTINEL))
    summary = lambda c: F.struct(F.lit(c).alias("column_name"), F.count(c).alias("readings"), F.min(c).alias("min_value"), F.max(c).alias("max_value"),
                                 F.kll_sketch_agg_double(c, SKETCH_SIZE).alias("sketch")).alias(c)
    wide = readings.groupBy("site", F.trunc(F.to_date("ts"), "month").alias("month")).agg(*map(summary, TELEMETRY_MEASURES))
    return wide.select("site", "month", F.explode(F.array(*TELEMETRY_MEASURES)).alias("s")).select("site", "s.*", "month")


def store_months(telemetry: DataFrame, store: str) -> None:
    """Adds the months of ``telemetry`` to the folder ``store``, or replaces them; other months' files are left alone."""
    (monthly_summaries(telemetry).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(store))


def lifetime_ranges(spark: SparkSession, store: str) -> DataFrame:
    """Per site and sensor over all stored months: readings, exact extremes, and approximate 5%, 50% and 95% quantiles."""
    months = spark.read.schema(STORED).parquet(store)
    merged = months.groupBy("site", "column_name").agg(
        F.sum("readings").alias("readings"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double(F.when(F.col("readings") > 0, F.col("sketch")), SKETCH_SIZE).alias("sketch"))
    quantile = lambda q: F.when(F.col("readings") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q)))
    return merged.select("site", "column_name", "readings", "min_value", "max_value", *[quantile(q).alias(name) for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))])


def sensor_distribution_store_query(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime ranges read back from a new store of all landed months."""
    store = f"{shared_folder(spark)}/sensor-distributions-{uuid.uuid4().hex}"
    store_months(FleetTables(spark, root).telemetry, store)
    return lifetime_ranges(spark, store)
