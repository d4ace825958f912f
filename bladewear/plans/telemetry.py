"""Reading-level tables: physics features, daily and monthly rollups, power curves, coverage,
condition signals, rain episodes and approximate distributions.

Wherever a dimension only contributes a per-turbine or per-model constant, readings are first
aggregated (with map-side partial aggregation) and the dimension is joined to the much smaller
aggregate. Farms are a fixed 17-row sheet and are joined where a per-reading value needs them.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bladewear.functions import physics as ph
from bladewear.functions.hashing import unit_draw
from bladewear.operators.assets import turbine_dims
from bladewear.operators.cleaning import GEAR_OIL_SENTINEL, fill_zero, sentinel_to_null, valid_readings
from bladewear.operators.features import telemetry_features, with_elevation
from bladewear.operators.materialize import materialize
from bladewear.plans.snapshot import exposure_readings
from bladewear.sources.tables import FleetTables


def _factor() -> Column:
    return ph.tip_speed_factor(F.coalesce(F.col("rotor_diameter_m"), F.lit(0.0)))


def _diameters(tables: FleetTables) -> DataFrame:
    return turbine_dims(tables.turbines, tables.turbine_models).select("turbine_id", "model_id", "rotor_diameter_m")


def listed_models(tables: FleetTables) -> DataFrame:
    """turbine_id -> model_id and rotor diameter, only for registered turbines of a listed model."""
    models = tables.turbine_models.dropDuplicates(["model_id"]).select("model_id")
    return _diameters(tables).join(models, "model_id", "left_semi")


def features(tables: FleetTables) -> DataFrame:
    """Physics features of every reading."""
    readings = valid_readings(tables.telemetry, ["site", "farm_id", "temp_c", "wind_speed", "wind_speed_std",
                                                 "rotor_rpm", "generator_rpm", "rainfall"])
    return telemetry_features(readings, tables.turbines, tables.turbine_models, tables.farms)


def fatigue_timeline(tables: FleetTables) -> DataFrame:
    """Daily turbulence and rain-wind per turbine with running totals since its first reading.

    The running window is partitioned by turbine and holds one row per active day, so its size is
    bounded by the calendar, not by how often a turbine logs.
    """
    r = exposure_readings(tables.telemetry)
    daily = r.groupBy("turbine_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("turbulence").alias("turbulence_day"),
        F.sum("rain_rpm").alias("rain_rpm_day"))
    daily = daily.join(_diameters(tables), "turbine_id", "left").withColumn("rain_wind_day", F.col("rain_rpm_day") * _factor())
    w = Window.partitionBy("turbine_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("turbine_id", "day", "readings", "turbulence_day", "rain_wind_day",
                        F.sum("turbulence_day").over(w).alias("turbulence_total"),
                        F.sum("rain_wind_day").over(w).alias("rain_wind_total"))


def exposure_rate_trend(tables: FleetTables) -> DataFrame:
    """Monthly rain-wind exposure rate per turbine against its long-run rate.

    Rates are per day with readings, so gaps in telemetry do not read as dry months. The
    long-run rate is a per-turbine aggregate joined back, not a window over the turbine's months.
    """
    daily = fatigue_timeline(tables).select("turbine_id", "day", "rain_wind_day")
    monthly = daily.groupBy("turbine_id", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("rain_wind_day").alias("rain_wind_sum"))
    overall = daily.groupBy("turbine_id").agg((F.sum("rain_wind_day") / F.count(F.lit(1))).alias("long_run_rate"))
    return (monthly.join(overall, "turbine_id")
            .select("turbine_id", "month", "days", "rain_wind_sum",
                    (F.col("rain_wind_sum") / F.col("days")).alias("rate_per_day"), "long_run_rate",
                    F.try_divide(F.col("rain_wind_sum") / F.col("days"), F.col("long_run_rate")).alias("rate_ratio")))


def tip_speed_profile(tables: FleetTables) -> DataFrame:
    """Daily mean and peak tip speed per turbine beside the plateau of its model.

    Tip speed is rpm times a per-turbine constant, so the daily statistics are taken on rpm and
    scaled afterwards. The model plateau is a grouped maximum joined back, not a window over all
    turbines of a model.
    """
    r = fill_zero(valid_readings(tables.telemetry, ["rotor_rpm"], with_day=True), ["rotor_rpm"])
    daily = r.groupBy("turbine_id", "day").agg(
        F.avg(F.when(F.col("rotor_rpm") > 0, F.col("rotor_rpm"))).alias("rpm_mean"),
        F.max("rotor_rpm").alias("rpm_max"))
    listed = listed_models(tables)
    per_day = daily.join(listed, "turbine_id").select(
        "turbine_id", "day", "model_id",
        (F.col("rpm_mean") * _factor()).alias("tip_speed_mean"),
        (F.col("rpm_max") * _factor()).alias("tip_speed_max"))
    plateau = per_day.groupBy("model_id").agg(F.max("tip_speed_max").alias("model_plateau"))
    return per_day.join(plateau, "model_id").select(
        "turbine_id", "day", "model_id", "tip_speed_mean", "tip_speed_max", "model_plateau")


def top_exposed_turbines(tables: FleetTables, k: int = 10) -> DataFrame:
    """The ``k`` turbines of each farm with the most rain-wind exposure over all readings.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per farm in each map task before the
    shuffle, so a farm's window never holds all of its turbines.
    """
    r = exposure_readings(tables.telemetry)
    per = r.groupBy("farm_id", "turbine_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("rain_rpm").alias("rain_rpm_total"),
        F.sum("turbulence").alias("turbulence_total"))
    per = per.join(_diameters(tables), "turbine_id", "left").withColumn("rain_wind_total", F.col("rain_rpm_total") * _factor())
    w = Window.partitionBy("farm_id").orderBy(F.col("rain_wind_total").desc_nulls_last(), F.col("turbine_id"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("farm_id", "rank", "turbine_id", "readings", "rain_wind_total", "turbulence_total"))


def ten_minute_start(ts: Column, minutes: int) -> Column:
    """``ts`` rounded down to a multiple of ``minutes`` since its midnight, zone-less."""
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    offset = F.floor(minute_of_day / F.lit(minutes)).cast("int") * F.lit(minutes)
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), offset)


def telemetry_coverage(tables: FleetTables) -> DataFrame:
    """Share of the ten-minute grid each turbine's telemetry covers per day, and late arrivals."""
    r = valid_readings(tables.telemetry, ["ingested_at"], with_day=True)
    late = F.col("ingested_at") > F.col("ts") + F.expr("INTERVAL 1 HOUR")
    return (r.groupBy("turbine_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(ten_minute_start(F.col("ts"), 10)).alias("slots"),
        F.count_if(late).alias("late_readings"))
        .select("turbine_id", "day", "readings", "slots", (F.col("slots") / F.lit(144.0)).alias("coverage"),
                "late_readings"))


def binned_power(tables: FleetTables, extra: Sequence[str] = ()) -> DataFrame:
    """Readings with power and their density-adjusted wind-speed bin (needs only the farm sheet)."""
    r = valid_readings(tables.telemetry, ["farm_id", "temp_c", "wind_speed", "power_kw", *extra])
    r = with_elevation(r, tables.farms)
    r = fill_zero(r, ["temp_c", "wind_speed", "elevation_m"])
    density = ph.air_density(ph.kelvin("temp_c"), "elevation_m")
    return r.withColumn("wind_speed_bin", ph.wind_speed_bin(ph.adjusted_wind_speed("wind_speed", density)))


def power_curve(tables: FleetTables) -> DataFrame:
    """Mean power per turbine model and density-adjusted wind-speed bin."""
    b = binned_power(tables).where(F.col("power_kw").isNotNull())
    per_turbine = b.groupBy("turbine_id", "wind_speed_bin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("power_kw").alias("p"))
    listed = listed_models(tables).select("turbine_id", "model_id")
    return (per_turbine.join(listed, "turbine_id").groupBy("model_id", "wind_speed_bin")
            .agg(F.sum("n").alias("readings"), (F.sum("p") / F.sum("n")).alias("mean_power_kw")))


BASELINE = datetime.date(2023, 1, 1), datetime.date(2024, 1, 1)


def power_against_baseline(tables: FleetTables, period: Column, baseline: tuple[datetime.date, datetime.date] = BASELINE) -> DataFrame:
    """Per turbine and period after the baseline dates: readings, their mean power and its mean distance from the model's baseline curve.

    Readings are totalled once per turbine, wind-speed bin and period, with the baseline as one span
    without a period; the curve and the distance both come from that small stored table.
    """
    listed = listed_models(tables).select("turbine_id", "model_id")
    start, end = (F.lit(day).cast("timestamp_ntz") for day in baseline)
    totals = materialize(
        binned_power(tables).where(F.col("power_kw").isNotNull() & (F.col("ts") >= F.least(start, end)))
        .groupBy("turbine_id", "wind_speed_bin", F.when(F.col("ts") >= end, period).alias("period"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("power_kw").alias("p")).join(listed, "turbine_id"))
    base = (totals.where("period IS NULL").groupBy("model_id", "wind_speed_bin")
            .agg((F.sum("p") / F.sum("n")).alias("baseline_kw")))
    scored = totals.where("period IS NOT NULL").join(base, ["model_id", "wind_speed_bin"])
    return scored.groupBy("turbine_id", "period", "model_id").agg(
        F.sum("n").alias("readings"), (F.sum("p") / F.sum("n")).alias("mean_power_kw"),
        ((F.sum("p") - F.sum(F.col("n") * F.col("baseline_kw"))) / F.sum("n")).alias("mean_residual_kw"))


def performance_residual(tables: FleetTables, baseline_start: datetime.date = BASELINE[0], baseline_end: datetime.date = BASELINE[1]) -> DataFrame:
    """Monthly power shortfall per turbine against its model's baseline power curve."""
    monthly = power_against_baseline(tables, F.trunc(F.to_date("ts"), "month"), (baseline_start, baseline_end))
    return monthly.select("turbine_id", F.col("period").alias("month"), "model_id", "readings", "mean_power_kw", "mean_residual_kw")


def ten_minute_rollup(telemetry: DataFrame, minutes: int = 10) -> DataFrame:
    """Fixed-window means and deviations of raw readings per turbine."""
    r = valid_readings(telemetry, ["wind_speed", "rotor_rpm", "temp_c", "power_kw", "rainfall"])
    return r.groupBy("turbine_id", ten_minute_start(F.col("ts"), minutes).alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("wind_speed").alias("wind_speed_mean"),
        F.stddev_samp("wind_speed").alias("wind_speed_sd"),
        F.avg("rotor_rpm").alias("rotor_rpm_mean"),
        F.avg("temp_c").alias("temp_c_mean"),
        F.avg("power_kw").alias("power_kw_mean"),
        F.sum("rainfall").alias("rainfall_sum"))


def drivetrain_condition(tables: FleetTables) -> DataFrame:
    """Pitch error per blade, gear-oil to ambient gap (sentinel removed) and gear ratio."""
    r = valid_readings(tables.telemetry, ["pitch_target", "pitch_1", "pitch_2", "pitch_3", "gear_oil_c", "temp_c",
                                          "generator_rpm", "rotor_rpm"])
    errs = [ph.pitch_error(f"pitch_{i}", "pitch_target") for i in (1, 2, 3)]
    all_set = errs[0].isNotNull() & errs[1].isNotNull() & errs[2].isNotNull()
    oil = sentinel_to_null("gear_oil_c", GEAR_OIL_SENTINEL)
    return r.select(
        "turbine_id", "ts",
        errs[0].alias("pitch_error_1"), errs[1].alias("pitch_error_2"), errs[2].alias("pitch_error_3"),
        F.when(all_set, F.greatest(*errs)).alias("pitch_error_max"),
        ph.gear_oil_delta(oil, "temp_c").alias("gear_oil_delta"),
        ph.gear_ratio("generator_rpm", "rotor_rpm").alias("gear_ratio"))


def wind_direction_components(tables: FleetTables) -> DataFrame:
    """Sine and cosine of each reading's wind bearing."""
    r = valid_readings(tables.telemetry, ["wind_direction"])
    return r.select("turbine_id", "ts", "wind_direction",
                    ph.direction_sin("wind_direction").alias("dir_sin"),
                    ph.direction_cos("wind_direction").alias("dir_cos"))


def monthly_farm_exposure(tables: FleetTables) -> DataFrame:
    """Monthly exposure per farm, plus one fleet row per month with farm_id NULL."""
    r = exposure_readings(tables.telemetry)
    per = r.groupBy("farm_id", F.trunc(F.to_date("ts"), "month").alias("month"), "turbine_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("rain_rpm").alias("rain_rpm"),
        F.sum("rainfall").alias("rainfall"),
        F.sum("turbulence").alias("turb_sum"),
        F.count("turbulence").alias("turb_n"))
    per = per.join(_diameters(tables), "turbine_id", "left").withColumn("rain_wind", F.col("rain_rpm") * _factor())
    aggs = [F.sum("readings").alias("readings"), F.count_distinct("turbine_id").alias("turbines"),
            F.sum("rain_wind").alias("rain_wind_sum"), F.sum("rainfall").alias("rainfall_sum"),
            (F.sum("turb_sum") / F.sum("turb_n")).alias("turbulence_mean")]
    farms = per.groupBy("farm_id", "month").agg(*aggs)
    fleet = per.groupBy("month").agg(*aggs).withColumn("farm_id", F.lit(None).cast("int"))
    return farms.unionByName(fleet).select("farm_id", "month", "readings", "turbines", "rain_wind_sum",
                                           "rainfall_sum", "turbulence_mean")


def rain_episodes(tables: FleetTables, gap_minutes: int = 30) -> DataFrame:
    """Rain episodes per turbine: rainy readings split wherever the dry gap exceeds ``gap_minutes``.

    Sessionising a turbine's whole history in one window would put a high-rate logger's entire
    rain record into a single task. Instead, episodes are first cut inside each (turbine, day);
    then only the first episode of a day can continue the last one of the turbine's previous rainy
    day, which a second window over one row per rainy day decides. Both windows are bounded: a day
    of readings, and a turbine's calendar of rainy days.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    r = valid_readings(tables.telemetry, ["wind_speed", "rotor_rpm", "rainfall"], with_day=True)
    rainy = (r.where(F.col("rainfall") > 0)
             .withColumn("wind_speed", F.coalesce(F.col("wind_speed"), F.lit(0.0)))
             .withColumn("rain_rpm", (F.col("rainfall") + F.lit(1.0)) * F.coalesce(F.col("rotor_rpm"), F.lit(0.0))))
    w_day = Window.partitionBy("turbine_id", "day").orderBy("ts")
    prev = F.lag("ts").over(w_day)
    local = rainy.withColumn("_new", F.when(prev.isNull() | (F.col("ts") > prev + gap), 1).otherwise(0))
    local = local.withColumn("_local", F.sum("_new").over(w_day.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = local.groupBy("turbine_id", "day", "_local").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("readings"),
        F.sum("rainfall").alias("rain_total"), F.sum("rain_rpm").alias("rain_rpm"),
        F.max("wind_speed").alias("max_wind_speed"))
    days = pieces.groupBy("turbine_id", "day").agg(
        F.min("start").alias("first_start"), F.max("end").alias("last_end"),
        F.max("start").alias("last_start"), F.count(F.lit(1)).alias("pieces"))
    w_turb = Window.partitionBy("turbine_id").orderBy("day")
    prev_end = F.lag("last_end").over(w_turb)
    days = days.withColumn("_continues", prev_end.isNotNull() & (F.col("first_start") <= prev_end + gap))
    reset = (F.when(F.col("pieces") > 1, F.col("last_start"))
             .when(~F.col("_continues"), F.col("first_start")))
    days = days.withColumn("_last_anchor", F.last(reset, ignorenulls=True).over(
        w_turb.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    days = days.withColumn("_first_anchor", F.when(F.col("_continues"), F.lag("_last_anchor").over(w_turb))
                           .otherwise(F.col("first_start")))
    joined = pieces.join(days.select("turbine_id", "day", "first_start", "_first_anchor"), ["turbine_id", "day"])
    joined = joined.withColumn("episode", F.when(F.col("start") == F.col("first_start"), F.col("_first_anchor"))
                               .otherwise(F.col("start")))
    episodes = joined.groupBy("turbine_id", "episode").agg(
        F.max("end").alias("ended_at"), F.sum("readings").alias("readings"),
        F.sum("rain_total").alias("rain_total"), F.sum("rain_rpm").alias("rain_rpm"),
        F.max("max_wind_speed").alias("max_wind_speed"))
    return (episodes.join(_diameters(tables), "turbine_id", "left")
            .select("turbine_id", F.col("episode").alias("started_at"), "ended_at", "readings", "rain_total",
                    (F.col("rain_rpm") * _factor()).alias("rain_wind_total"), "max_wind_speed"))


def approx_wind_quantiles(tables: FleetTables, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of wind speed per farm and month.

    ``percentile_approx`` merges bounded quantile sketches across tasks; a rank error of at most
    ``1 / accuracy`` of the group size.
    """
    r = valid_readings(tables.telemetry, ["farm_id", "wind_speed"]).where(F.col("wind_speed").isNotNull())
    q = F.percentile_approx("wind_speed", [0.5, 0.9, 0.99], accuracy)
    return (r.groupBy("farm_id", F.trunc(F.to_date("ts"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("farm_id", "month", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_exposure_percentiles(tables: FleetTables, accuracy: int = 10000) -> DataFrame:
    """Approximate spread of lifetime rain-wind exposure across the turbines of each model."""
    r = exposure_readings(tables.telemetry)
    per = r.groupBy("turbine_id").agg(F.sum("rain_rpm").alias("rain_rpm"))
    listed = listed_models(tables)
    totals = per.join(listed, "turbine_id").withColumn("total", F.col("rain_rpm") * _factor())
    q = F.percentile_approx("total", [0.1, 0.5, 0.9], accuracy)
    return (totals.groupBy("model_id").agg(F.count(F.lit(1)).alias("turbines"), q.alias("q"))
            .select("model_id", "turbines", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


SAMPLE_COLUMNS = ["turbine_id", "site", "farm_id", "ts", "temp_c", "wind_speed", "wind_speed_std", "rotor_rpm",
                  "generator_rpm", "rainfall", "ingested_at"]


def sample_telemetry(telemetry: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable sample of readings: a reading is kept when its seeded key draw is below ``fraction``.

    The draw depends only on (seed, turbine_id, ts), never on partitioning or on other rows.
    """
    r = valid_readings(telemetry, [c for c in SAMPLE_COLUMNS if c not in ("turbine_id", "ts")], nan_as_null=False)
    return r.where(unit_draw(seed, "turbine_id", "ts") < F.lit(float(fraction))).select(*SAMPLE_COLUMNS)


def weather_enriched_telemetry(tables: FleetTables) -> DataFrame:
    """Each reading with its farm's daily met-mast weather (means over all masts' records of the day)."""
    r = valid_readings(tables.telemetry, ["farm_id", "rainfall", "wind_speed"])
    met = tables.met.distinct()
    daily = met.groupBy("farm_id", F.to_date("ts").alias("day")).agg(
        F.avg("air_temp_c").alias("met_air_temp_c"),
        F.avg("wind_80m").alias("met_wind_80m"),
        F.avg("precipitation").alias("met_precipitation"),
        F.count(F.lit(1)).alias("met_records"))
    out = r.withColumn("day", F.to_date("ts")).join(daily, ["farm_id", "day"], "left")
    return out.select("turbine_id", "ts", "farm_id", "rainfall", "wind_speed", "met_air_temp_c", "met_wind_80m",
                      "met_precipitation", F.coalesce(F.col("met_records"), F.lit(0)).alias("met_records"))


def ingest_lag_profile(telemetry: DataFrame) -> DataFrame:
    """How telemetry arrives per site: missing times, repeats, late and early rows, worst lag."""
    has_ts = F.col("ts").isNotNull()
    lag_hours = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("ingested_at")) / F.lit(3.6e9)
    per = telemetry.groupBy("site").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~has_ts).alias("null_ts_rows"),
        F.count_distinct(F.when(has_ts, F.struct("turbine_id", "ts"))).alias("readings"),
        F.count_if(has_ts & (F.col("ingested_at") > F.col("ts") + F.expr("INTERVAL 1 HOUR"))).alias("late_rows"),
        F.count_if(has_ts & (F.col("ingested_at") < F.col("ts"))).alias("early_rows"),
        F.max(F.when(has_ts, lag_hours)).alias("max_lag_hours"))
    return per.select("site", "rows", "null_ts_rows", "readings",
                      (F.col("rows") - F.col("null_ts_rows") - F.col("readings")).alias("repeated_rows"),
                      "late_rows", "early_rows", "max_lag_hours")


def telemetry_features_query(spark: SparkSession, root: str) -> DataFrame:
    return features(FleetTables(spark, root))


def fatigue_timeline_query(spark: SparkSession, root: str) -> DataFrame:
    return fatigue_timeline(FleetTables(spark, root))


def exposure_rate_trend_query(spark: SparkSession, root: str) -> DataFrame:
    return exposure_rate_trend(FleetTables(spark, root))


def tip_speed_profile_query(spark: SparkSession, root: str) -> DataFrame:
    return tip_speed_profile(FleetTables(spark, root))


def top_exposed_turbines_query(spark: SparkSession, root: str) -> DataFrame:
    return top_exposed_turbines(FleetTables(spark, root))


def telemetry_coverage_query(spark: SparkSession, root: str) -> DataFrame:
    return telemetry_coverage(FleetTables(spark, root))


def power_curve_query(spark: SparkSession, root: str) -> DataFrame:
    return power_curve(FleetTables(spark, root))


def performance_residual_query(spark: SparkSession, root: str) -> DataFrame:
    return performance_residual(FleetTables(spark, root))


def ten_minute_rollup_query(spark: SparkSession, root: str) -> DataFrame:
    return ten_minute_rollup(FleetTables(spark, root).telemetry)


def drivetrain_condition_query(spark: SparkSession, root: str) -> DataFrame:
    return drivetrain_condition(FleetTables(spark, root))


def wind_direction_components_query(spark: SparkSession, root: str) -> DataFrame:
    return wind_direction_components(FleetTables(spark, root))


def monthly_farm_exposure_query(spark: SparkSession, root: str) -> DataFrame:
    return monthly_farm_exposure(FleetTables(spark, root))


def rain_episodes_query(spark: SparkSession, root: str) -> DataFrame:
    return rain_episodes(FleetTables(spark, root))


def approx_wind_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_wind_quantiles(FleetTables(spark, root))


def approx_exposure_percentiles_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_exposure_percentiles(FleetTables(spark, root))


def sample_telemetry_query(spark: SparkSession, root: str) -> DataFrame:
    return sample_telemetry(FleetTables(spark, root).telemetry)


def weather_enriched_telemetry_query(spark: SparkSession, root: str) -> DataFrame:
    return weather_enriched_telemetry(FleetTables(spark, root))


def ingest_lag_profile_query(spark: SparkSession, root: str) -> DataFrame:
    return ingest_lag_profile(FleetTables(spark, root).telemetry)
