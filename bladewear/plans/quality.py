"""Data-quality reports: missing values, broken references and row counts per cleaning stage.

Each report scans a table once with one aggregation and unpivots the single result row, so the
work is a map-side partial aggregate per table whatever its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bladewear.operators.cleaning import distinct_defects, distinct_score_scales, register
from bladewear.operators.inspections import erosion_defects, inspection_severity
from bladewear.operators.materialize import materialize
from bladewear.plans.profiling import model_frame_of
from bladewear.plans.snapshot import fleet_snapshot
from bladewear.sources.tables import FleetTables

PROFILED = ["farms", "turbine_models", "score_scales", "turbines", "telemetry", "defects", "met", "storms"]


def null_profile_of(name: str, df: DataFrame) -> DataFrame:
    """Per column: rows, missing values (NaN counts as missing in double columns) and their share."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(F.col(f.name))
        aggs.append(F.count_if(missing).alias(f.name))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                     F.col("_rows").alias("row_count"), F.col(f.name).alias("null_count")) for f in df.schema.fields]
    return (wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
            .withColumn("null_share", F.try_divide(F.col("null_count").cast("double"), F.col("row_count").cast("double"))))


def null_profile(tables: FleetTables) -> DataFrame:
    parts = [null_profile_of(n, tables.read(n)) for n in PROFILED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orphans(name: str, rows: DataFrame, value: Column) -> DataFrame:
    return rows.agg(F.lit(name).alias("check_name"), F.count(F.lit(1)).alias("orphan_rows"),
                    F.count_distinct(value).alias("orphan_values"))


def referential_integrity_report(tables: FleetTables) -> DataFrame:
    """Rows whose references point nowhere, per check, zeros included."""
    turbine_ids = tables.turbines.select("turbine_id").distinct()
    farm_ids = tables.farms.select("farm_id").distinct()
    model_ids = tables.turbine_models.select("model_id").distinct()
    scales = distinct_score_scales(tables.score_scales).select("vendor", "vendor_score")
    checks = [
        _orphans("telemetry.turbine_id", tables.telemetry.join(turbine_ids, "turbine_id", "left_anti"), F.col("turbine_id")),
        _orphans("defects.turbine_id", tables.defects.join(turbine_ids, "turbine_id", "left_anti"), F.col("turbine_id")),
        _orphans("turbines.model_id", tables.turbines.where(F.col("model_id").isNotNull())
                 .join(model_ids, "model_id", "left_anti"), F.col("model_id")),
        _orphans("defects.vendor_score", tables.defects.join(scales, ["vendor", "vendor_score"], "left_anti"),
                 F.struct("vendor", "vendor_score")),
    ]
    for t in ["turbines", "telemetry", "defects", "met", "storms"]:
        checks.append(_orphans(f"{t}.farm_id", tables.read(t).join(farm_ids, "farm_id", "left_anti"), F.col("farm_id")))
    reg = register(tables.turbines).select("turbine_id", F.col("farm_id").alias("register_farm"))
    mismatch = tables.defects.join(reg, "turbine_id").where(F.col("farm_id") != F.col("register_farm"))
    checks.append(_orphans("defects.register_farm", mismatch, F.col("turbine_id")))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def cleaning_row_counts(tables: FleetTables) -> DataFrame:
    """Rows at each cleaning stage of the snapshot and model jobs.

    Telemetry is read twice, for its own counts and for the snapshot, which is materialised. Every
    inspection is either in the snapshot or without history, so the latter are the difference.
    """
    defects, scales = tables.defects, tables.score_scales
    inspections = inspection_severity(defects, scales)
    snap = materialize(fleet_snapshot(tables))
    left = inspections.select(F.lit(1).alias("n")).unionByName(snap.select(F.lit(-1).alias("n")))
    rows, reading = F.count(F.lit(1)), F.when(F.col("ts").isNotNull(), F.struct("turbine_id", "ts"))

    def counts(df: DataFrame, **stages: Column) -> DataFrame:
        named = [F.struct(F.lit(stage).alias("stage"), F.col(stage).alias("row_count")) for stage in stages]
        return df.agg(*[count.alias(stage) for stage, count in stages.items()]).select(F.inline(F.array(*named)))

    return reduce(DataFrame.unionByName, [
        counts(tables.telemetry, telemetry_landed=rows, telemetry_with_ts=F.count("ts"), telemetry_readings=F.count_distinct(reading)),
        counts(defects, defects_landed=rows),
        counts(distinct_defects(defects), defects_distinct=rows),
        counts(erosion_defects(defects, scales), defects_kept=rows),
        counts(inspections, inspections=rows),
        counts(snap, snapshot=rows),
        counts(left, without_history=F.coalesce(F.sum("n"), F.lit(0))),
        counts(model_frame_of(snap), model_frame=rows),
    ])


def null_profile_query(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(FleetTables(spark, root))


def referential_integrity_report_query(spark: SparkSession, root: str) -> DataFrame:
    return referential_integrity_report(FleetTables(spark, root))


def cleaning_row_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return cleaning_row_counts(FleetTables(spark, root))
