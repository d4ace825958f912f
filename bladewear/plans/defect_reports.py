"""Inspection-report tables: filters, labels, severity mixes, coverage and review queues.

Defect reports are orders of magnitude smaller than telemetry, but every step is still a plain
grouped aggregation or a join to a small dimension, so nothing here funnels a group through the
driver or one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bladewear.functions import severity as sev
from bladewear.operators.cleaning import distinct_defects, harmonised_defects, register
from bladewear.operators.inspections import (INSPECTION_KEY, erosion_defects, inspection_severity,
                                             leading_edge_defects)
from bladewear.sources.tables import FleetTables

SEVERITIES = [1, 2, 3, 4, 5]


def _scale(spark: SparkSession) -> DataFrame:
    """The five grades of the common scale as a one-column table."""
    return spark.range(SEVERITIES[0], SEVERITIES[-1] + 1).select(F.col("id").cast("int").alias("severity"))


def inspected_sites(defects: DataFrame) -> DataFrame:
    """Every inspected site with its numbers of defects, inspections and turbines."""
    d = distinct_defects(defects).withColumn("site", F.upper(F.trim("site")))
    return d.groupBy("site").agg(
        F.count(F.lit(1)).alias("defects"),
        F.count_distinct(F.when(F.col("inspected_on").isNotNull(), F.struct("turbine_id", "inspected_on"))).alias("inspections"),
        F.count_distinct("turbine_id").alias("turbines"))


def severity_distribution(spark: SparkSession, defects: DataFrame, score_scales: DataFrame) -> DataFrame:
    """Count and share of defects at each common-scale severity, zero counts included."""
    d = harmonised_defects(defects, score_scales).where(F.col("severity").isin(SEVERITIES))
    counts = d.groupBy("severity").agg(F.count(F.lit(1)).alias("defects"))
    full = _scale(spark).join(counts, "severity", "left").withColumn("defects", F.coalesce("defects", F.lit(0)).cast("bigint"))
    total = full.agg(F.sum("defects")).scalar()
    return full.select("severity", "defects", F.try_divide(F.col("defects"), total).alias("share"))


def fleet_coverage(farms: DataFrame, turbines: DataFrame, defects: DataFrame) -> DataFrame:
    """Per farm: registered turbines, recorded defects and the share of turbines inspected."""
    reg = register(turbines).select("turbine_id", "farm_id")
    inspected_ids = defects.where(F.col("inspected_on").isNotNull()).select("turbine_id").distinct()
    reg_counts = reg.groupBy("farm_id").agg(F.count_distinct("turbine_id").alias("registered"))
    insp_counts = (reg.join(inspected_ids, "turbine_id", "left_semi").groupBy("farm_id")
                   .agg(F.count_distinct("turbine_id").alias("inspected")))
    def_counts = defects.groupBy("farm_id").agg(F.count_distinct("defect_id").alias("defects"))
    out = (farms.dropDuplicates(["farm_id"]).select("farm_id", "site")
           .join(reg_counts, "farm_id", "left").join(def_counts, "farm_id", "left").join(insp_counts, "farm_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "farm_id", "site",
        F.coalesce("registered", zero).alias("registered"),
        F.coalesce("defects", zero).alias("defects"),
        F.coalesce("inspected", zero).alias("inspected"),
        F.try_divide(F.coalesce("inspected", zero).cast("double"), F.col("registered").cast("double")).alias("inspected_share"))


def defect_location_histogram(defects: DataFrame, score_scales: DataFrame, width: float = 5.0) -> DataFrame:
    """Defects by distance from the blade root in bands of ``width`` metres, with mean severity."""
    d = harmonised_defects(defects, score_scales).where(F.col("defect_distance").isNotNull())
    band = F.floor(F.col("defect_distance") / F.lit(float(width))).cast("int")
    return (d.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("defects"), F.avg("severity").alias("mean_severity"))
            .select("band", (F.col("band") * F.lit(float(width))).alias("lower_m"),
                    (F.col("band") * F.lit(float(width)) + F.lit(float(width))).alias("upper_m"),
                    "defects", "mean_severity"))


def turbine_severity_mix(defects: DataFrame, score_scales: DataFrame) -> DataFrame:
    """Defects per turbine at each severity 1 to 5 (a pivot with fixed columns), and their total."""
    d = harmonised_defects(defects, score_scales).where(F.col("severity").isNotNull())
    cols = [F.count_if(F.col("severity") == F.lit(s)).alias(f"sev_{s}") for s in SEVERITIES]
    out = d.groupBy("turbine_id").agg(F.min("farm_id").alias("farm_id"), *cols)
    total = sum((F.col(f"sev_{s}") for s in SEVERITIES), F.lit(0).cast("bigint"))
    return out.where(total > 0).select("turbine_id", "farm_id", *[f"sev_{s}" for s in SEVERITIES], total.alias("total"))


def harmonize_scores(defects: DataFrame, score_scales: DataFrame) -> DataFrame:
    """Each contractor grade mapped onto the common scale, beside the defect's own severity."""
    d = harmonised_defects(defects, score_scales)
    return d.select("defect_id", "vendor", "vendor_score", "mapped_severity", "reported_severity",
                    (F.col("mapped_severity") == F.col("reported_severity")).alias("agrees"))


def defect_severity_classes(defects: DataFrame, score_scales: DataFrame) -> DataFrame:
    """Damage class of each defect and whether it affects output or needs human review."""
    d = harmonised_defects(defects, score_scales)
    s = F.col("severity")
    return d.select("defect_id", "severity", sev.damage_class(s).alias("damage_class"),
                    sev.affects_output(s).alias("affects_output"), sev.needs_review(s).alias("needs_review"))


def human_review_queue(defects: DataFrame, score_scales: DataFrame) -> DataFrame:
    """Inspections holding damage severe enough for an engineer to review."""
    d = harmonised_defects(defects, score_scales).where(
        F.col("inspected_on").isNotNull() & sev.needs_review(F.col("severity")))
    return d.groupBy(*INSPECTION_KEY).agg(
        F.count(F.lit(1)).alias("severe_defects"),
        F.max("severity").alias("max_severity"),
        F.count_if(F.col("severity") == F.lit(5)).alias("structural"),
        F.min("reported_at").alias("first_reported_at"))


def vendor_severity_comparison(defects: DataFrame, score_scales: DataFrame) -> DataFrame:
    """Severity mix reported by each contractor after harmonisation, zero counts included."""
    d = harmonised_defects(defects, score_scales).where(F.col("severity").isNotNull())
    counts = d.groupBy("vendor", "severity").agg(
        F.count(F.lit(1)).alias("defects"), F.avg("defect_distance").alias("mean_distance"))
    grid = d.select("vendor").distinct().select(
        "vendor", F.explode(F.array(*[F.lit(s) for s in SEVERITIES])).alias("severity"))
    full = grid.join(counts, ["vendor", "severity"], "left").withColumn(
        "defects", F.coalesce("defects", F.lit(0)).cast("bigint"))
    totals = counts.groupBy("vendor").agg(F.sum("defects").alias("vendor_total"))
    return full.join(totals, "vendor").select(
        "vendor", "severity", "defects", (F.col("defects") / F.col("vendor_total")).alias("share"), "mean_distance")


def farm_severity_summary(defects: DataFrame, score_scales: DataFrame) -> DataFrame:
    """Per farm: inspections, turbines, mean and worst inspection severity, share at gel coat or worse."""
    i = inspection_severity(defects, score_scales)
    return i.groupBy("farm_id").agg(
        F.count(F.lit(1)).alias("inspections"),
        F.count_distinct("turbine_id").alias("turbines"),
        F.avg("severity").alias("mean_severity"),
        F.max("severity").alias("max_severity"),
        F.avg(F.when(F.col("severity") >= 3, 1.0).otherwise(0.0)).alias("severe_share"))


def erosion_defects_query(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return erosion_defects(t.defects, t.score_scales)


def inspection_severity_query(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return inspection_severity(t.defects, t.score_scales)


def inspected_sites_query(spark: SparkSession, root: str) -> DataFrame:
    return inspected_sites(FleetTables(spark, root).defects)


def severity_distribution_query(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return severity_distribution(spark, t.defects, t.score_scales)


def fleet_coverage_query(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return fleet_coverage(t.farms, t.turbines, t.defects)


def defect_location_histogram_query(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return defect_location_histogram(t.defects, t.score_scales)


def turbine_severity_mix_query(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return turbine_severity_mix(t.defects, t.score_scales)


def leading_edge_defects_query(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return leading_edge_defects(t.defects, t.score_scales, t.turbines, t.turbine_models)


def harmonize_scores_query(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return harmonize_scores(t.defects, t.score_scales)


def defect_severity_classes_query(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return defect_severity_classes(t.defects, t.score_scales)


def human_review_queue_query(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return human_review_queue(t.defects, t.score_scales)


def vendor_severity_comparison_query(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return vendor_severity_comparison(t.defects, t.score_scales)


def farm_severity_summary_query(spark: SparkSession, root: str) -> DataFrame:
    t = FleetTables(spark, root)
    return farm_severity_summary(t.defects, t.score_scales)
