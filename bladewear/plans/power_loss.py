"""The date from which a turbine's power fell lastingly short of its baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bladewear.plans.telemetry import power_against_baseline
from bladewear.sources.tables import FleetTables

# Shortest part of a series on either side of a step: this many dates, and this percentage of them.
FEWEST_DATES, FEWEST_PERCENT = 2, 15


def lasting_drops(series: DataFrame, min_gain: float = 12.0) -> DataFrame:
    """Per turbine of a series (turbine_id, day, value): days, and the best step down to a lower mean, if it counts.

    Cutting a series in two takes D^2 * n / (k * (n - k)) off its sum of squares, where D is the sum of the
    first k values' distances from the mean. So running sums rate every cut in one pass. A step counts if
    what it takes off is more than ``min_gain`` times the variance that it leaves. A window holds one row a
    day of a turbine.
    """
    turbine = Window.partitionBy("turbine_id")
    so_far = turbine.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    centred = series.withColumns({"n": F.count(F.lit(1)).over(turbine), "apart": F.col("value") - F.avg("value").over(turbine)})
    cuts = centred.withColumns({"k": F.count(F.lit(1)).over(so_far), "ahead": F.sum("apart").over(so_far)})
    shorter = F.least(F.col("k"), F.col("n") - F.col("k"))
    fits = (shorter >= FEWEST_DATES) & (100 * shorter >= FEWEST_PERCENT * F.col("n")) & (F.col("ahead") > 0)
    gain = F.when(fits, F.col("ahead") * F.col("ahead") * F.col("n") / (F.col("k") * (F.col("n") - F.col("k"))))
    drop = F.col("ahead") / F.col("k") + F.col("ahead") / (F.col("n") - F.col("k"))
    # The largest structure is the largest gain, then the earliest day.
    best = F.max(F.when(gain.isNotNull(), F.struct(gain.alias("gain"), (-F.unix_date("day")).alias("earliest"), "day", drop.alias("drop"))))
    steps = cuts.groupBy("turbine_id").agg(F.count(F.lit(1)).alias("days"), F.sum(F.col("apart") * F.col("apart")).alias("spread"), best.alias("best"))
    counts = F.col("best.gain") * (F.col("days") - 2) > min_gain * F.greatest(F.col("spread") - F.col("best.gain"), F.lit(0.0))
    return steps.select("turbine_id", "days", F.when(counts, F.col("best.day")).alias("onset_on"), F.when(counts, F.col("best.drop")).alias("drop_kw"))


def power_loss_onset(tables: FleetTables, min_gain: float = 12.0) -> DataFrame:
    """Per turbine: dates with a mean distance from the baseline curve, and the start and size of a lasting drop."""
    daily = power_against_baseline(tables, F.to_date("ts"))
    return lasting_drops(daily.select("turbine_id", F.col("period").alias("day"), F.col("mean_residual_kw").alias("value")), min_gain)


def power_loss_onset_query(spark: SparkSession, root: str) -> DataFrame:
    return power_loss_onset(FleetTables(spark, root))
