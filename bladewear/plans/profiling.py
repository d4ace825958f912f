"""The modelling table and its profile: imputation, log features, summaries, histograms, densities.

Scalars such as a median or a column mean are computed as one-row aggregates and used through
scalar subqueries, so the planner broadcasts a single value rather than joining tables.

Exact quantiles of double columns come from :mod:`bladewear.operators.quantiles`, which narrows
a value range with bucket counts and never holds more than a fixed number of values anywhere.
The median age uses Spark's exact ``percentile``, whose buffer counts distinct values: ages are
whole days, so that buffer is bounded by the calendar. Per-bin and per-column summaries (a few
dozen rows) are assembled on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bladewear.functions import physics as ph
from bladewear.operators.cleaning import select_by_type
from bladewear.operators.materialize import materialize, new_folder
from bladewear.operators.quantiles import exact_quantiles, exact_quantiles_many
from bladewear.plans.snapshot import SNAPSHOT_COLUMNS, fleet_snapshot, run_fleet_snapshot
from bladewear.sources import schemas, sinks
from bladewear.sources.tables import FleetTables

KEY = ["site", "farm_id", "turbine_id", "inspected_on"]
LOG_FEATURES = ["turbulence_log", "rain_wind_log"]
MODEL_FRAME_COLUMNS = SNAPSHOT_COLUMNS + LOG_FEATURES


def impute_median_age(snapshot: DataFrame) -> DataFrame:
    """NULL ages become the exact median age of the snapshot; age_days becomes double."""
    median = snapshot.agg(F.median("age_days").alias("m")).scalar()
    return snapshot.withColumn("age_days", F.coalesce(F.col("age_days").cast("double"), median))


def with_log_exposure(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "turbulence_log": ph.log_exposure("turbulence_sum"),
        "rain_wind_log": ph.log_exposure("rain_wind_sum"),
    })


def model_frame_of(snapshot: DataFrame, rain_wind_log_limit: float = 20.0, subset: list[str] | None = None) -> DataFrame:
    """Impute age, log both exposures, drop incomplete rows and exposure outliers, in that order."""
    framed = with_log_exposure(impute_median_age(snapshot)).select(*MODEL_FRAME_COLUMNS)
    complete = framed.na.drop("any", subset=subset)
    return complete.where(F.col("rain_wind_log") < F.lit(float(rain_wind_log_limit)))


def model_frame(tables: FleetTables) -> DataFrame:
    """The modelling table of the fleet snapshot.

    The snapshot is materialised first: the median age and the rows both read it, so the
    telemetry plan runs once.
    """
    return model_frame_of(materialize(fleet_snapshot(tables)))


def standardize(df: DataFrame, columns: list[str], learned_from: DataFrame | None = None) -> DataFrame:
    """Centre each column on its mean and scale by its population deviation (0 for a constant column).

    The means and deviations are those of ``learned_from``, by default of ``df`` itself. They come from
    one aggregation, used as a scalar subquery.
    """
    stats = (df if learned_from is None else learned_from).agg(*[F.avg(c).alias(f"{c}__m") for c in columns],
                   *[F.stddev_pop(c).alias(f"{c}__s") for c in columns])
    one = stats.select(F.struct(*stats.columns).alias("s")).scalar()
    return df.withColumns({c: F.when(one[f"{c}__s"] > 0, (F.col(c) - one[f"{c}__m"]) / one[f"{c}__s"])
                           .when(F.col(c).isNotNull(), F.lit(0.0)) for c in columns})


def numeric_columns(df: DataFrame) -> list[str]:
    return select_by_type(df, T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType).columns


def describe_columns_of(df: DataFrame) -> DataFrame:
    """count, mean, sample deviation, extremes and interpolated quartiles of every numeric column.

    The frame is materialised once; one aggregation gives the moments and extremes of every
    column, and the quartiles come from :func:`bladewear.operators.quantiles.exact_quantiles`.
    The result has one row per column.
    """
    cols = numeric_columns(df)
    data = materialize(df.select(*cols))
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = data.agg(*aggs).first()
    quartiles = exact_quantiles_many(data, cols, [0.25, 0.5, 0.75])
    rows = []
    for c in cols:
        _, (p25, p50, p75) = quartiles[c]
        rows.append((c, wide[f"{c}__count"], wide[f"{c}__mean"], wide[f"{c}__stddev"], wide[f"{c}__min"],
                     p25, p50, p75, wide[f"{c}__max"]))
    schema = ("column_name string, count bigint, mean double, stddev double, min double, p25 double, p50 double, "
              "p75 double, max double")
    return df.sparkSession.createDataFrame(rows, schema)


def describe_columns(tables: FleetTables) -> DataFrame:
    return describe_columns_of(impute_median_age(materialize(fleet_snapshot(tables))))


def center_markers_of(frame: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Mean and exact median of each log feature."""
    feats = features or LOG_FEATURES
    data = materialize(frame.select(*feats))
    means = data.agg(*[F.avg(c).alias(c) for c in feats]).first()
    medians = exact_quantiles_many(data, feats, [0.5])
    rows = [(c, means[c], medians[c][1][0]) for c in feats]
    return frame.sparkSession.createDataFrame(rows, "feature string, mean double, median double")


def histogram_of(df: DataFrame, column: str, feature: str | None = None, max_bins: int = 50) -> DataFrame:
    """Freedman-Diaconis histogram of one column, empty bins included.

    Bin count ``ceil((max - min) / (2 * iqr / n^(1/3)))``, or ``floor(sqrt(n))`` when the IQR is
    0, between 1 and ``max_bins``; one bin for fewer than two values. Bins are equal parts of
    [min, max], closed below and open above except the last.
    """
    name = feature or column
    spark = df.sparkSession
    v = materialize(df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull()))
    n, (q25, q75) = exact_quantiles(v, "v", [0.25, 0.75])
    schema = "feature string, bin int, lower double, upper double, count bigint, density double"
    if n == 0:
        return spark.createDataFrame([], schema)
    lo, hi = v.agg(F.min("v"), F.max("v")).first()
    h = 2.0 * (q75 - q25) / n ** (1.0 / 3.0)
    raw = math.ceil((hi - lo) / h) if h > 0 else math.floor(math.sqrt(n))
    b = 1 if n < 2 else min(max(int(raw), 1), max_bins)
    width = (hi - lo) / b
    edges = [(i, lo + i * width, hi if i == b - 1 else lo + (i + 1) * width) for i in range(b)]
    idx = F.when(F.lit(width) > 0, F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int")).otherwise(F.lit(0))
    counts = dict(v.select(F.least(idx, F.lit(b - 1)).alias("bin")).groupBy("bin").count().collect())
    rows = []
    for i, lower, upper in edges:
        c = int(counts.get(i, 0))
        rows.append((name, i, lower, upper, c, c / (n * (upper - lower)) if upper > lower else None))
    return spark.createDataFrame(rows, schema)


def feature_histogram(tables: FleetTables, features: list[str] | None = None) -> DataFrame:
    frame = materialize(model_frame(tables).select(*(features or LOG_FEATURES)))
    parts = [histogram_of(frame, c) for c in (features or LOG_FEATURES)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def density_of(df: DataFrame, column: str, feature: str | None = None, points: int = 100) -> DataFrame:
    """Gaussian kernel density on ``points`` equally spaced x, Scott's bandwidth ``s * n^(-1/5)``.

    Every value adds its kernel at every grid point; the grid is generated inside each task
    (an explode, no join) and partial aggregation leaves at most ``points`` rows per task to
    shuffle.
    """
    name = feature or column
    v = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    st = v.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    st = st.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "bw", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    st = st.withColumn("x0", F.col("lo") - 3 * F.col("bw")).withColumn(
        "step", ((F.col("hi") + 3 * F.col("bw")) - (F.col("lo") - 3 * F.col("bw"))) / F.lit(points - 1))
    one = st.select(F.struct("bw", "x0", "step", "n").alias("s")).scalar()
    bw, x0, step, n = one["bw"], one["x0"], one["step"], one["n"]
    grid = v.select("v", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = x0 + F.col("point") * step
    kern = F.exp(-F.pow((x - F.col("v")) / bw, F.lit(2.0)) / 2) / (bw * F.lit(math.sqrt(2 * math.pi)))
    sums = grid.groupBy("point").agg(F.sum(kern).alias("k"))
    return (sums.select(F.lit(name).alias("feature"), F.col("point").cast("int").alias("point"),
                        (x0 + F.col("point") * step).alias("x"), (F.col("k") / n).alias("density"))
            .where(F.col("x").isNotNull()))


def feature_density(tables: FleetTables, features: list[str] | None = None) -> DataFrame:
    frame = materialize(model_frame(tables).select(*(features or LOG_FEATURES)))
    parts = [density_of(frame, c) for c in (features or LOG_FEATURES)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_value_treatment_of(snapshot: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Mean imputation with a missing-value flag per column."""
    cols = columns or ["turbulence_sum", "rain_wind_sum", "age_days"]
    out = snapshot
    sel: list[Column] = [F.col(k) for k in KEY]
    for c in cols:
        mean = snapshot.agg(F.avg(F.col(c).cast("double"))).scalar()
        sel += [F.coalesce(F.col(c).cast("double"), mean).alias(f"{c}_filled"),
                F.col(c).isNull().cast("int").alias(f"{c}_missing")]
    return out.select(*sel)


def missing_value_treatment(tables: FleetTables) -> DataFrame:
    return missing_value_treatment_of(fleet_snapshot(tables))


def ordinal_codes(df: DataFrame, column: str) -> DataFrame:
    """category -> code: distinct non-NULL values sorted as text, numbered from 0.

    The window runs over the distinct categories only, a table bounded by the number of models.
    """
    cats = df.select(F.col(column).alias("cat")).where(F.col("cat").isNotNull()).distinct()
    w = Window.orderBy(F.col("cat").cast("string"))
    return cats.select(F.col("cat").alias(column), (F.row_number().over(w) - 1).cast("int").alias("code"))


def ordinal_encode_of(snapshot: DataFrame, column: str = "model_id") -> DataFrame:
    """Stable integer code per category; a missing value gets the number of categories."""
    codes = ordinal_codes(snapshot, column)
    n = codes.agg(F.count(F.lit(1)).cast("int")).scalar()
    joined = snapshot.join(codes, column, "left")
    return joined.select(*KEY, column, F.coalesce(F.col("code"), n).alias("model_code"))


def ordinal_encode_models(tables: FleetTables) -> DataFrame:
    return ordinal_encode_of(fleet_snapshot(tables))


def pearson(y: Column | str, x: Column | str) -> Column:
    """Pearson correlation as an aggregate; NULL when either side is constant.

    Written from population moments with a guarded division, so a constant group yields NULL
    instead of a division-by-zero error under ANSI mode.
    """
    yc = F.col(y) if isinstance(y, str) else y
    xc = F.col(x) if isinstance(x, str) else x
    pair = xc.isNotNull() & yc.isNotNull()
    yy, xx = F.when(pair, yc), F.when(pair, xc)
    return F.try_divide(F.covar_pop(yy, xx), F.sqrt(F.var_pop(yy) * F.var_pop(xx)))


def _corr(y: str, x: str) -> Column:
    return F.when(F.count(F.lit(1)) >= 2, pearson(y, x))


def exposure_severity_correlation_of(frame: DataFrame) -> DataFrame:
    """Pearson correlation of severity with each log exposure and with age, per farm and fleet."""
    aggs = [F.count(F.lit(1)).alias("rows"), _corr("severity", "rain_wind_log").alias("corr_rain_wind"),
            _corr("severity", "turbulence_log").alias("corr_turbulence"), _corr("severity", "age_days").alias("corr_age")]
    farms = frame.groupBy("farm_id").agg(*aggs)
    fleet = frame.agg(*aggs).withColumn("farm_id", F.lit(None).cast("int"))
    out = farms.unionByName(fleet)
    return out.select("farm_id", "rows", "corr_rain_wind", "corr_turbulence", "corr_age",
                      F.pow(F.col("corr_rain_wind"), F.lit(2.0)).alias("r2_rain_wind"))


def exposure_severity_correlation(tables: FleetTables) -> DataFrame:
    return exposure_severity_correlation_of(model_frame(tables))


def model_frame_query(spark: SparkSession, root: str) -> DataFrame:
    """The modelling table, starting from the snapshot's CSV export."""
    out = new_folder(spark, "model-frame")
    run_fleet_snapshot(spark, root, f"{out}/export")
    return run_model_frame(spark, f"{out}/export/fleet", out)


def describe_columns_query(spark: SparkSession, root: str) -> DataFrame:
    return describe_columns(FleetTables(spark, root))


def center_markers_query(spark: SparkSession, root: str) -> DataFrame:
    return center_markers_of(model_frame(FleetTables(spark, root)))


def feature_histogram_query(spark: SparkSession, root: str) -> DataFrame:
    return feature_histogram(FleetTables(spark, root))


def feature_density_query(spark: SparkSession, root: str) -> DataFrame:
    return feature_density(FleetTables(spark, root))


def missing_value_treatment_query(spark: SparkSession, root: str) -> DataFrame:
    return missing_value_treatment(FleetTables(spark, root))


def ordinal_encode_models_query(spark: SparkSession, root: str) -> DataFrame:
    return ordinal_encode_models(FleetTables(spark, root))


def exposure_severity_correlation_query(spark: SparkSession, root: str) -> DataFrame:
    return exposure_severity_correlation(FleetTables(spark, root))


def snapshot_from_sql(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The snapshot as published to a SQL table, conformed to the declared snapshot schema."""
    raw = sinks.read_sql_table(spark, url, table=table, properties=properties)
    return sinks.conform(raw.toDF(*[c.lower() for c in raw.columns]), schemas.SNAPSHOT)


def snapshot_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot from its CSV export, read with the declared schema."""
    return sinks.read_csv_export(spark, path, schemas.SNAPSHOT)


def run_model_frame(spark: SparkSession, snapshot_csv: str, out: str) -> DataFrame:
    """The modelling job: load an exported snapshot, write the modelling table and its report, and return the table as written.

    ``<out>/row_counts`` holds the rows before and after cleaning, ``<out>/missing_values`` the NULLs per column.
    """
    snapshot = materialize(snapshot_from_csv(spark, snapshot_csv))
    frame = model_frame_of(snapshot)
    sinks.write_parquet(frame, f"{out}/model_frame")
    for name, report in zip(("row_counts", "missing_values"), model_frame_report(snapshot)):
        sinks.write_parquet(report, f"{out}/{name}")
    return spark.read.schema(frame.schema).parquet(f"{out}/model_frame")


def model_frame_report(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Row counts before and after cleaning, and NULLs per column of the snapshot."""
    from bladewear.plans.quality import null_profile_of

    frame = model_frame_of(snapshot)
    counts = (snapshot.agg(F.lit("snapshot").alias("stage"), F.count(F.lit(1)).alias("row_count"))
              .unionByName(frame.agg(F.lit("model_frame").alias("stage"), F.count(F.lit(1)).alias("row_count"))))
    return counts, null_profile_of("snapshot", snapshot)
