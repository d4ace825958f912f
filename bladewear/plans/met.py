"""Met-mast tables: daily icing time and per-record turbulence and wind shear."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bladewear.functions import physics as ph
from bladewear.sources.tables import FleetTables


def distinct_met(met: DataFrame) -> DataFrame:
    """Met records with exact repeated rows counted once."""
    return met.dropDuplicates(["mast_id", "ts"])


def mast_icing_daily(met: DataFrame) -> DataFrame:
    """Per mast and day: records, icing records (cold and anemometers disagreeing) and icing hours."""
    m = distinct_met(met).withColumn("icing", ph.icing_flag("air_temp_c", "wind_icefree", "wind_80m"))
    return (m.groupBy("mast_id", F.to_date("ts").alias("day"))
            .agg(F.min("farm_id").alias("farm_id"), F.count(F.lit(1)).alias("records"),
                 F.sum("icing").cast("bigint").alias("icing_records"))
            .withColumn("icing_hours", F.col("icing_records") / F.lit(6.0))
            .select("mast_id", "day", "farm_id", "records", "icing_records", "icing_hours"))


def met_turbulence_shear(met: DataFrame) -> DataFrame:
    """Per record: turbulence intensity at 80 m and the 40-80 m shear exponent."""
    m = distinct_met(met)
    return m.select("mast_id", "ts", "farm_id",
                    ph.met_turbulence("wind_80m_std", "wind_80m").alias("turbulence_met"),
                    ph.wind_shear("wind_80m", "wind_40m").alias("shear"))


def mast_icing_daily_query(spark: SparkSession, root: str) -> DataFrame:
    return mast_icing_daily(FleetTables(spark, root).met)


def met_turbulence_shear_query(spark: SparkSession, root: str) -> DataFrame:
    return met_turbulence_shear(FleetTables(spark, root).met)
