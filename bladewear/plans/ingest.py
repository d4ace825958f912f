"""Batch ingest of landed files: validated readings and defects, quarantine, and the asset table.

Each job splits its input into a clean table and a quarantine table that records why a row was
set aside, and writes both through Spark's commit protocol: the clean telemetry table replaces
only the site partitions present in the run, so rerunning after a failure leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bladewear.operators.assets import asset_register, registered_ids
from bladewear.operators.cleaning import GEAR_OIL_SENTINEL, harmonised_defects, normalise_code, sentinel_to_null, valid_readings
from bladewear.operators.materialize import new_folder
from bladewear.sources import schemas, sinks
from bladewear.sources.tables import read_csv_sheet

TELEMETRY_COLUMNS = [f.name for f in schemas.TELEMETRY.fields]
DEFECT_COLUMNS = [f.name for f in schemas.DEFECTS.fields]

REASON_MISSING_TIME = "missing time"
REASON_UNKNOWN_TURBINE = "unknown turbine"
REASON_MISSING_DATE = "missing inspection date"
REASON_MISSING_SEVERITY = "missing severity"


def _with_registration(df: DataFrame, turbines: DataFrame) -> DataFrame:
    known = registered_ids(turbines).withColumn("_registered", F.lit(True))
    return df.join(known, "turbine_id", "left").withColumn("_registered", F.coalesce("_registered", F.lit(False)))


def telemetry_quarantine(telemetry: DataFrame, turbines: DataFrame) -> DataFrame:
    """Landed rows that cannot be used, with the reason: no time, or a turbine not in the register."""
    t = _with_registration(telemetry, turbines)
    reason = (F.when(F.col("ts").isNull(), F.lit(REASON_MISSING_TIME))
              .when(~F.col("_registered"), F.lit(REASON_UNKNOWN_TURBINE)))
    return t.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*TELEMETRY_COLUMNS, "reason")


def clean_telemetry(telemetry: DataFrame, turbines: DataFrame) -> DataFrame:
    """One row per registered (turbine_id, ts): first-ingested copy, NaN and the gear-oil sentinel as NULL."""
    usable = telemetry.join(registered_ids(turbines), "turbine_id", "left_semi")
    r = valid_readings(usable, [c for c in TELEMETRY_COLUMNS if c not in ("turbine_id", "ts")])
    return r.withColumn("gear_oil_c", sentinel_to_null("gear_oil_c", GEAR_OIL_SENTINEL)).select(*TELEMETRY_COLUMNS)


def normalised_defects(defects: DataFrame, score_scales: DataFrame) -> DataFrame:
    """Distinct defects with site, edge and cause normalised and severity on the common scale."""
    d = harmonised_defects(defects, score_scales)
    return d.withColumns({"edge": normalise_code("edge"), "cause": normalise_code("cause")})


def defects_quarantine(defects: DataFrame, turbines: DataFrame, score_scales: DataFrame) -> DataFrame:
    d = _with_registration(normalised_defects(defects, score_scales), turbines)
    reason = (F.when(F.col("inspected_on").isNull(), F.lit(REASON_MISSING_DATE))
              .when(F.col("severity").isNull(), F.lit(REASON_MISSING_SEVERITY))
              .when(~F.col("_registered"), F.lit(REASON_UNKNOWN_TURBINE)))
    return d.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*DEFECT_COLUMNS, "reason")


def clean_defects(defects: DataFrame, turbines: DataFrame, score_scales: DataFrame) -> DataFrame:
    """Usable defects: a date, a common-scale severity and a registered turbine."""
    d = normalised_defects(defects, score_scales)
    d = d.where(F.col("inspected_on").isNotNull() & F.col("severity").isNotNull())
    return d.join(registered_ids(turbines), "turbine_id", "left_semi").select(*DEFECT_COLUMNS)


def run_telemetry_ingest(spark: SparkSession, landed: str, turbines_path: str, out: str) -> None:
    """Read landed telemetry with its declared schema and write the clean and quarantine tables."""
    telemetry = spark.read.schema(schemas.TELEMETRY).parquet(landed)
    turbines = spark.read.schema(schemas.TURBINES).parquet(turbines_path)
    sinks.write_partitioned_parquet(clean_telemetry(telemetry, turbines), f"{out}/readings", "site")
    sinks.write_partitioned_parquet(telemetry_quarantine(telemetry, turbines), f"{out}/quarantine", "site")


def run_defects_ingest(spark: SparkSession, landed: str, turbines_path: str, scales_path: str, out: str) -> None:
    defects = spark.read.schema(schemas.DEFECTS).parquet(landed)
    turbines = spark.read.schema(schemas.TURBINES).parquet(turbines_path)
    scales = spark.read.schema(schemas.SCORE_SCALES).parquet(scales_path)
    sinks.write_parquet(clean_defects(defects, turbines, scales), f"{out}/defects")
    sinks.write_parquet(defects_quarantine(defects, turbines, scales), f"{out}/quarantine")


def run_asset_register_load(spark: SparkSession, turbines_csv: str, models_csv: str, farms_csv: str, out: str) -> DataFrame:
    """Read the three sheets as CSV with declared schemas and write the asset table; returns it as written."""
    turbines = read_csv_sheet(spark, turbines_csv, schemas.TURBINES)
    models = read_csv_sheet(spark, models_csv, schemas.TURBINE_MODELS)
    farms = read_csv_sheet(spark, farms_csv, schemas.FARMS)
    assets = asset_register(turbines, models, farms)
    sinks.write_parquet(assets, out)
    return spark.read.schema(assets.schema).parquet(out)


def telemetry_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    """The clean readings as written to a new folder, beside the quarantined ones."""
    out = new_folder(spark, "telemetry-ingest")
    run_telemetry_ingest(spark, f"{root}/telemetry.parquet", f"{root}/turbines.parquet", out)
    return spark.read.schema(schemas.TELEMETRY).parquet(f"{out}/readings").select(*TELEMETRY_COLUMNS)


def defects_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    """The clean defects as written to a new folder, beside the quarantined ones."""
    out = new_folder(spark, "defects-ingest")
    run_defects_ingest(spark, f"{root}/defects.parquet", f"{root}/turbines.parquet", f"{root}/score_scales.parquet", out)
    return spark.read.schema(schemas.DEFECTS).parquet(f"{out}/defects")
