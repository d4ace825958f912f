"""Defect filters and the per-inspection severity label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bladewear.operators.cleaning import harmonised_defects, normalise_code

INSPECTION_KEY = ["site", "farm_id", "turbine_id", "inspected_on"]


def erosion_defects(defects: DataFrame, score_scales: DataFrame, site: str | None = None,
                    severity_above: int = 1, distance_above: float = 20.0) -> DataFrame:
    """Non-cosmetic defects away from the blade root, optionally for one site.

    Both bounds are strict and a NULL fails either test. ``site`` is compared after trimming and
    ignoring case.
    """
    d = harmonised_defects(defects, score_scales, ["site", "farm_id", "turbine_id", "inspected_on", "defect_distance"])
    kept = d.where((F.col("severity") > F.lit(severity_above)) & (F.col("defect_distance") > F.lit(float(distance_above))))
    if site is not None:
        kept = kept.where(F.col("site") == F.lit(site.strip().upper()))
    return kept.select("defect_id", "site", "farm_id", "turbine_id", "inspected_on", "severity", "defect_distance")


def inspection_severity(defects: DataFrame, score_scales: DataFrame) -> DataFrame:
    """Mean severity of the kept defects per inspection: the label of the snapshot and the model."""
    kept = erosion_defects(defects, score_scales).where(F.col("inspected_on").isNotNull())
    return kept.groupBy(*INSPECTION_KEY).agg(
        F.avg(F.col("severity").cast("double")).alias("severity"),
        F.count(F.lit(1)).alias("defects"))


def leading_edge_defects(defects: DataFrame, score_scales: DataFrame, turbines: DataFrame,
                         turbine_models: DataFrame, span: float = 0.5) -> DataFrame:
    """Leading-edge damage on the outer part of the blade, without cosmetic or lightning damage.

    The distance bound scales with blade length (half the rotor diameter of the turbine's model).
    """
    from bladewear.operators.features import rotor_diameters

    dims = rotor_diameters(turbines, turbine_models).select("turbine_id", "rotor_diameter_m")
    d = harmonised_defects(defects, score_scales).join(dims, "turbine_id", "left")
    frac = F.try_divide(F.col("defect_distance"), F.col("rotor_diameter_m") / F.lit(2.0))
    kept = d.withColumn("span_fraction", frac).where(
        (normalise_code("edge") == F.lit("leading"))
        & (normalise_code("cause") != F.lit("lightning"))
        & (F.col("severity") > F.lit(1))
        & (F.col("span_fraction") >= F.lit(float(span))))
    return kept.select("defect_id", "turbine_id", "inspected_on", "severity", "defect_distance", "span_fraction")
