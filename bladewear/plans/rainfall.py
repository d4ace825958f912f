"""Rainfall for readings without it, taken from their own farm or the nearest farm with a value that day.

Farms without a rain gauge would otherwise count as dry, which understates their rain-wind exposure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bladewear.operators.cleaning import nans_to_nulls, valid_readings
from bladewear.operators.materialize import materialize
from bladewear.sources.tables import FleetTables

EARTH_RADIUS_KM = 6371.0


def great_circle_km(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Distance over the earth's surface between two points in degrees, to the millimetre."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(latitude, to_latitude) + F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude)) * half(longitude, to_longitude)
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))), 6)


def neighbours(farms: DataFrame) -> DataFrame:
    """(farm_id, nearest): the other farms of the sheet from the nearest on, ties by smaller farm_id.

    The sheet is folded into one array, which every farm sorts by its own distances. A farm without
    coordinates has no neighbour and is none.
    """
    sheet = (farms.where("farm_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
             .dropDuplicates(["farm_id"]).select("farm_id", "latitude", "longitude"))
    everyone = sheet.agg(F.collect_list(F.struct("farm_id", "latitude", "longitude")).alias("everyone")).scalar()
    others = F.filter("everyone", lambda other: other["farm_id"] != F.col("farm_id"))
    km = lambda other: great_circle_km(F.col("latitude"), F.col("longitude"), other["latitude"], other["longitude"])
    ranked = F.array_sort(F.transform(others, lambda other: F.struct(km(other).alias("km"), other["farm_id"].alias("farm_id"))))
    return sheet.withColumn("everyone", everyone).select("farm_id", F.transform(ranked, lambda other: other["farm_id"]).alias("nearest"))


def daily_rain(readings: DataFrame, met: DataFrame) -> DataFrame:
    """(farm_id, day, rain, read): each farm's rain on a date, and whether it has readings then.

    Rain is the mean rainfall of the farm's readings or, without any, the mean precipitation of its
    masts' records, each counted once. NULLs are skipped.
    """
    gauged = readings.groupBy("farm_id", "day").agg(F.avg("rainfall").alias("gauge"), F.lit(True).alias("read"))
    records = nans_to_nulls(met.select("farm_id", "mast_id", "ts", "precipitation"), ["precipitation"]).dropDuplicates(["mast_id", "ts"])
    masts = records.groupBy("farm_id", F.to_date("ts").alias("day")).agg(F.avg("precipitation").alias("mast"))
    return gauged.join(masts, ["farm_id", "day"], "full").select(
        "farm_id", "day", F.coalesce("gauge", "mast").alias("rain"), F.coalesce("read", F.lit(False)).alias("read"))


def rain_sources(daily: DataFrame, farms: DataFrame) -> DataFrame:
    """(farm_id, day, filled_rain, source_farm_id) for every farm and date with readings: where missing rainfall comes from.

    Each date's values are folded into one map, no longer than the list of farms; a farm without a value
    takes the first of its neighbours that the map holds. Only listed farms have or are neighbours.
    """
    ranked = neighbours(farms)
    values = (daily.where(F.col("rain").isNotNull()).join(ranked.select("farm_id"), "farm_id", "left_semi")
              .groupBy("day").agg(F.map_from_entries(F.collect_list(F.struct("farm_id", "rain"))).alias("rain_of")))
    asked = daily.where("read").join(ranked, "farm_id", "left").join(values, "day", "left")
    other = F.get(F.filter("nearest", lambda farm: F.map_contains_key("rain_of", farm)), F.lit(0))
    source = F.when(F.col("rain").isNotNull(), F.col("farm_id")).otherwise(other)
    return (asked.withColumn("source_farm_id", source)
            .select("farm_id", "day", F.coalesce("rain", F.element_at("rain_of", F.col("source_farm_id"))).alias("filled_rain"), "source_farm_id"))


def rainfall_gap_fill(tables: FleetTables) -> DataFrame:
    """Every reading with its rainfall or, where it has none, that of its own or the nearest farm that day.

    The table of farms and dates is stored first. It is small, so readings are joined to it where they
    are, without another shuffle.
    """
    readings = valid_readings(tables.telemetry, ["farm_id", "rainfall"], with_day=True)
    sources = materialize(rain_sources(daily_rain(readings, tables.met), tables.farms))
    filled = readings.join(sources, ["farm_id", "day"], "left")
    landed = F.col("rainfall").isNotNull()
    return filled.select("turbine_id", "ts", "farm_id", F.coalesce("rainfall", "filled_rain").alias("rainfall"),
                         F.when(~landed, F.col("source_farm_id")).alias("source_farm_id"))


def rainfall_gap_fill_query(spark: SparkSession, root: str) -> DataFrame:
    return rainfall_gap_fill(FleetTables(spark, root))
