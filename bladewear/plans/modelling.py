"""The severity model: boosted regression trees on the modelling table, tuned by cross-validation.

The split, the folds and the grid draw are seeded functions of the turbine id, so a turbine never sits on
both sides and the same seed repeats the same rows. The training frame is checkpointed into the session's
checkpoint folder before fitting, so telemetry is read once. Every candidate depth is fitted on all folds
but one, for each fold, and on all rows, in a single job (:mod:`bladewear.operators.boosted_trees`).
"""

from __future__ import annotations

import datetime
import random
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bladewear.functions.hashing import bucket_of, unit_draw
from bladewear.operators.boosted_trees import NODES, Boosting, Forest, fit_trees
from bladewear.operators.materialize import materialize, shared_folder
from bladewear.plans.profiling import KEY, model_frame, model_frame_of, standardize
from bladewear.plans.snapshot import fleet_snapshot
from bladewear.sources import sinks
from bladewear.sources.tables import FleetTables
from bladewear.streaming.storage import read_or_empty

NUMERIC_FEATURES = ["rain_wind_log", "age_days", "turbulence_log"]
CATEGORICAL = "model_id"
LABEL = "severity"
DEPTHS = list(range(3, 10))


@dataclass(frozen=True)
class TrainingSettings:
    """Knobs of the severity model. Defaults: 100 trees at rate 0.1, 20% test turbines, 3 folds."""

    seed: int = 42
    test_fraction: float = 0.2
    folds: int = 3
    candidates: int = 2
    max_iter: int = 100
    step_size: float = 0.1
    depths: tuple[int, ...] = field(default_factory=lambda: tuple(DEPTHS))

    def drawn_depths(self) -> list[int]:
        """Distinct tree depths drawn by the seed, in ascending order."""
        return sorted(random.Random(self.seed).sample(list(self.depths), self.candidates))

    @property
    def boosting(self) -> Boosting:
        return Boosting(trees=self.max_iter, rate=self.step_size)


def split_by_turbine(frame: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Adds ``in_test`` (about ``test_fraction`` of turbines) and ``fold`` (training turbines).

    The training turbines with the lowest draws are dealt one to each fold, so no fold is empty as
    long as there are as many of them as folds; all others go by their draw.
    """
    in_test = unit_draw(settings.seed, "turbine_id") < F.lit(settings.test_fraction)
    draw = unit_draw(settings.seed + 1, "turbine_id").alias("draw")
    lowest = (frame.where(~in_test).select("turbine_id", draw).distinct()
              .orderBy("draw", "turbine_id").limit(settings.folds).collect())
    fold = bucket_of(settings.seed + 1, settings.folds, "turbine_id")
    for k, row in enumerate(lowest):
        fold = F.when(F.col("turbine_id") == F.lit(row["turbine_id"]), F.lit(k)).otherwise(fold)
    return frame.withColumn("in_test", in_test).withColumn("fold", fold)


@dataclass
class SeverityModel:
    """The refitted trees and the cross-validation figures behind them; a published model also has its folder."""

    forest: Forest
    depths: list[int]
    cv_mse: list[float]
    chosen_depth: int
    settings: TrainingSettings
    median_age: float | None = None
    folder: str | None = None

    def prediction(self) -> Column:
        """The predicted severity of a row with the input features."""
        return self.forest.prediction(F.lit(fit_name(self.chosen_depth)))


def fit_name(depth: int, left_out: int | None = None) -> str:
    """The name of a fit of the search: its depth and the fold it leaves out, if any."""
    return f"depth {depth}" if left_out is None else f"depth {depth} without fold {left_out}"


def fit_severity_model(train: DataFrame, settings: TrainingSettings) -> SeverityModel:
    """Cross-validate the drawn depths on turbine folds and keep the best, fitted on all training rows.

    Ties on the mean MSE go to the smaller depth. With fewer training turbines than folds, the means are
    over the folds that have rows.
    """
    depths = settings.drawn_depths()
    sizes = {r["fold"]: r["count"] for r in train.groupBy("fold").count().collect()}
    folds = [k for k in range(settings.folds) if 0 < sizes.get(k, 0) < sum(sizes.values())]
    if not folds:
        raise ValueError("cross-validation needs training rows in at least two folds")
    fit = lambda depth, k: F.struct(F.lit(fit_name(depth, k)).alias("fit"), F.lit(depth).alias("depth"))
    fits = F.array(*[fit(d, None) for d in depths], *[F.when(F.col("fold") != k, fit(d, k)) for d in depths for k in folds])
    nodes = fit_trees(train.withColumn("fits", F.array_compact(fits)), NUMERIC_FEATURES, CATEGORICAL, LABEL, settings.boosting)
    forest = Forest(nodes.toPandas(), NUMERIC_FEATURES, CATEGORICAL)
    held_out = (train.where(F.col("fold").isin(folds)).withColumn("depth", F.explode(F.array(*map(F.lit, depths))))
                .withColumn("fit", F.concat(F.lit("depth "), "depth", F.lit(" without fold "), "fold")))
    errors = (held_out.groupBy("depth", "fold").agg(F.avg(F.pow(forest.prediction(F.col("fit")) - F.col(LABEL), 2)).alias("mse"))
              .groupBy("depth").agg(F.sort_array(F.collect_list("mse")).alias("mse")).collect())
    mean = {r["depth"]: sum(r["mse"]) / len(r["mse"]) for r in errors}
    chosen = min(depths, key=lambda d: (mean[d], d))
    kept = forest.nodes[forest.nodes["fit"] == fit_name(chosen)]
    return SeverityModel(Forest(kept, NUMERIC_FEATURES, CATEGORICAL), depths, [mean[d] for d in depths], chosen, settings)


def train(frame: DataFrame, settings: TrainingSettings | None = None) -> tuple[SeverityModel, DataFrame]:
    """Split, fit and score; returns the model and the split frame (materialised)."""
    s = settings or TrainingSettings()
    split = split_by_turbine(materialize(frame), s)
    model = fit_severity_model(split.where(~F.col("in_test")), s)
    return model, split


def predictions_of(model: SeverityModel, split: DataFrame) -> DataFrame:
    """Key, severity, prediction, residual (prediction minus severity) and in_test for every row."""
    return split.withColumn("prediction", model.prediction()).select(*KEY, LABEL, "prediction", (F.col("prediction") - F.col(LABEL)).alias("residual"), "in_test")


def feature_importances_of(model: SeverityModel, spark: SparkSession, k: int | None = None) -> DataFrame:
    """Share of split gain per input feature, the model indicators counting as ``model_id``."""
    gains = model.forest.nodes.groupby("feature")["gain"].sum()
    values = {name: float(gains.get(i, 0.0)) for i, name in enumerate([*NUMERIC_FEATURES, CATEGORICAL])}
    total = sum(values.values())
    rows = [(name, (v / total) if total > 0 else 0.0) for name, v in values.items()]
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    ranked = [(name, value, i + 1) for i, (name, value) in enumerate(ordered)]
    if k is not None:
        ranked = ranked[:k]
    return spark.createDataFrame(ranked, "feature string, importance double, rank int")


def search_results(model: SeverityModel, spark: SparkSession) -> DataFrame:
    """One row per candidate depth with its mean cross-validated MSE; the chosen one marked."""
    rows = [(d, m, d == model.chosen_depth) for d, m in zip(model.depths, model.cv_mse)]
    return spark.createDataFrame(rows, "max_depth int, mean_cv_mse double, chosen boolean")


def model_errors_of(predictions: DataFrame) -> DataFrame:
    """count, MSE, RMSE, mean bias and R-squared on training, test and all rows."""
    def figures(df: DataFrame, subset: str) -> DataFrame:
        agg = df.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.pow("residual", 2)).alias("mse"),
                     F.avg("residual").alias("bias"), F.var_pop(LABEL).alias("_var"))
        return agg.select(F.lit(subset).alias("subset"), "rows", "mse", F.sqrt("mse").alias("rmse"), "bias",
                          F.when(F.col("_var") > 0, F.lit(1.0) - F.col("mse") / F.col("_var")).alias("r_squared"))

    return (figures(predictions.where(~F.col("in_test")), "train")
            .unionByName(figures(predictions.where(F.col("in_test")), "test"))
            .unionByName(figures(predictions, "all")))


def residual_by_feature_of(predictions: DataFrame, frame: DataFrame, bands: int = 10) -> DataFrame:
    """Mean residual per equal-width band of each input feature, and the residual's correlation."""
    from bladewear.plans.profiling import pearson

    joined = predictions.join(frame.select(*KEY, *NUMERIC_FEATURES), KEY)
    parts = []
    for feat in NUMERIC_FEATURES:
        st = joined.agg(F.min(feat).alias("lo"), F.max(feat).alias("hi"), pearson("residual", feat).alias("corr"))
        one = st.select(F.struct("lo", "hi", "corr").alias("s")).scalar()
        lo, hi, corr = one["lo"], one["hi"], one["corr"]
        width = (hi - lo) / F.lit(float(bands))
        idx = F.when(hi > lo, F.least(F.floor((F.col(feat) - lo) / width).cast("int"), F.lit(bands - 1))).otherwise(F.lit(0))
        per = (joined.where(F.col(feat).isNotNull()).withColumn("band", idx).groupBy("band")
               .agg(F.count(F.lit(1)).alias("rows"), F.avg("residual").alias("mean_residual")))
        parts.append(per.select(F.lit(feat).alias("feature"), F.col("band").cast("int").alias("band"),
                                (lo + F.col("band") * width).alias("lower"),
                                F.when(F.col("band") == bands - 1, hi).otherwise(lo + (F.col("band") + 1) * width).alias("upper"),
                                "rows", "mean_residual", corr.alias("correlation")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def residual_by_severity_of(predictions: DataFrame, cut_low: float = 2.8, cut_high: float = 3.3) -> DataFrame:
    """Bias and trend within bands of actual severity."""
    s = F.col(LABEL)
    band = F.when(s < cut_low, "low").when(s <= cut_high, "middle").otherwise("high")
    return predictions.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(LABEL).alias("mean_severity"),
        F.avg("prediction").alias("mean_prediction"), F.avg("residual").alias("mean_residual"),
        F.try_divide(F.covar_pop("prediction", LABEL), F.var_pop(LABEL)).alias("slope"))


def residual_by_site_of(predictions: DataFrame) -> DataFrame:
    """Actual against predicted severity, bias and RMSE per site."""
    return predictions.groupBy("site").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(LABEL).alias("mean_severity"),
        F.avg("prediction").alias("mean_prediction"), F.avg("residual").alias("mean_residual"),
        F.sqrt(F.avg(F.pow("residual", 2))).alias("rmse"))


PUBLISHED = ("version string, folder string, median_age double, depths array<int>, cv_mse array<double>, "
             "chosen_depth int, published_at timestamp")


def input_version(tables: FleetTables) -> str:
    """A value that changes when a file of the model's input tables is added, replaced or removed."""
    seen = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")
    inputs = (tables.telemetry, tables.defects, tables.turbines, tables.turbine_models, tables.score_scales)
    files = reduce(DataFrame.unionByName, [table.select(seen).distinct() for table in inputs])
    return str(files.agg(F.bit_xor("file")).first()[0])


def published_model(spark: SparkSession, root: str, settings: TrainingSettings | None = None) -> tuple[SeverityModel, DataFrame]:
    """The severity model of the tables under ``root``, and the rows it was split on.

    A fitted model is saved with its rows and tables under the session's checkpoint folder and listed
    there by the state of its inputs and its settings. A later session with the same folder loads it
    instead of fitting again; changed inputs get a new model.
    """
    s = settings or TrainingSettings()
    tables = FleetTables(spark, root)
    shelf = f"{shared_folder(spark)}/severity-models"
    version = f"{input_version(tables)} {s}"

    def listed():
        models = read_or_empty(spark, f"{shelf}/list", PUBLISHED)
        return models.where(F.col("version") == F.lit(version)).orderBy(F.desc("published_at")).first()

    found = listed()
    if found is None:
        folder = f"{shelf}/{uuid.uuid4().hex}"
        snap = materialize(fleet_snapshot(tables))
        median_age = snap.agg(F.median("age_days")).first()[0]
        model, split = train(model_frame_of(snap), s)
        sinks.write_parquet(spark.createDataFrame(model.forest.nodes, NODES), f"{folder}/trees")
        sinks.write_parquet(split, f"{folder}/split")
        publish(model, split, folder)
        row = (version, folder, median_age, model.depths, model.cv_mse, model.chosen_depth, datetime.datetime.now())
        spark.createDataFrame([row], PUBLISHED).write.mode("append").parquet(f"{shelf}/list")
        found = listed()
    forest = Forest(spark.read.schema(NODES).parquet(f"{found.folder}/trees").toPandas(), NUMERIC_FEATURES, CATEGORICAL)
    model = SeverityModel(forest, found.depths, found.cv_mse, found.chosen_depth, s,
                          found.median_age, found.folder)
    return model, spark.read.parquet(f"{found.folder}/split")


def train_and_publish_query(spark: SparkSession, root: str) -> DataFrame:
    """The predictions table of the published model, as written with its importances and errors."""
    model, _ = published_model(spark, root)
    return spark.read.parquet(f"{model.folder}/predictions")


def scaled_model_inputs(split: DataFrame) -> DataFrame:
    """The input matrix: scaled numeric features and one flag per turbine model, in ascending order of id.

    Means, deviations and the list of models come from the training rows only, so a model unseen
    there sets no flag. The list is no longer than the sheet of turbine models.
    """
    learned = split.where(~F.col("in_test"))
    ids = learned.select(CATEGORICAL).where(F.col(CATEGORICAL).isNotNull()).distinct().orderBy(CATEGORICAL).collect()
    flags = F.array(*[F.when(F.col(CATEGORICAL) == F.lit(r[0]), 1.0).otherwise(0.0) for r in ids]).cast("array<double>")
    return standardize(split, NUMERIC_FEATURES, learned).select(
        *KEY, "in_test", F.col("rain_wind_log").alias("rain_wind_scaled"), F.col("age_days").alias("age_scaled"),
        F.col("turbulence_log").alias("turbulence_scaled"), flags.alias("model_flags"))


def scaled_model_inputs_query(spark: SparkSession, root: str) -> DataFrame:
    frame = materialize(model_frame(FleetTables(spark, root)))
    return scaled_model_inputs(split_by_turbine(frame, TrainingSettings()))


def hyperparameter_search_query(spark: SparkSession, root: str) -> DataFrame:
    model, _ = published_model(spark, root)
    return search_results(model, spark)


def feature_importances_query(spark: SparkSession, root: str) -> DataFrame:
    model, _ = published_model(spark, root)
    return feature_importances_of(model, spark)


def model_errors_query(spark: SparkSession, root: str) -> DataFrame:
    return model_errors_of(train_and_publish_query(spark, root))


def residual_distribution_query(spark: SparkSession, root: str) -> DataFrame:
    from bladewear.plans.profiling import histogram_of

    preds = train_and_publish_query(spark, root).where(F.col("in_test"))
    return histogram_of(preds, "residual", feature="residual")


def residual_by_feature_query(spark: SparkSession, root: str) -> DataFrame:
    model, split = published_model(spark, root)
    return residual_by_feature_of(predictions_of(model, split), split)


def residual_by_severity_query(spark: SparkSession, root: str) -> DataFrame:
    return residual_by_severity_of(train_and_publish_query(spark, root))


def residual_by_site_query(spark: SparkSession, root: str) -> DataFrame:
    return residual_by_site_of(train_and_publish_query(spark, root))


def score_uninspected_of(model: SeverityModel, tables, as_of=None, median_age: float | None = None) -> DataFrame:
    """Predicted severity of registered turbines never inspected, from exposure up to ``as_of``.

    Age is counted to ``as_of``; a missing commissioning date takes the median snapshot age the
    modelling table used. A turbine without any non-NULL turbulence gets no prediction.
    """
    from bladewear.operators.assets import turbine_dims
    from bladewear.plans.inspection_history import fatigue_as_of

    day = as_of or datetime.date(2025, 1, 1)
    exposure = fatigue_as_of(tables, day)
    inspected = tables.defects.select("turbine_id").distinct()
    dims = turbine_dims(tables.turbines, tables.turbine_models).select("turbine_id", "model_id", "commissioned_on")
    if median_age is None:
        median_age = fleet_snapshot(tables).agg(F.median("age_days")).first()[0]
    rows = (exposure.join(inspected, "turbine_id", "left_anti").join(dims, "turbine_id", "left")
            .withColumn("age_days", F.coalesce(F.datediff(F.lit(day), F.col("commissioned_on")).cast("double"),
                                               F.lit(median_age).cast("double")))
            .withColumn("turbulence_log", F.when(F.col("turbulence_sum") + 1 > 0, F.log(F.col("turbulence_sum") + 1)))
            .withColumn("rain_wind_log", F.when(F.col("rain_wind_sum") + 1 > 0, F.log(F.col("rain_wind_sum") + 1))))
    return rows.withColumn("prediction", model.prediction()).select("turbine_id", "farm_id", "as_of", "model_id", "age_days", "turbulence_sum", "rain_wind_sum",
                         F.when(F.col("turbulence_sum").isNotNull() & F.col("rain_wind_log").isNotNull(),
                                F.col("prediction")).alias("prediction"))


def score_uninspected_query(spark: SparkSession, root: str) -> DataFrame:
    model, _ = published_model(spark, root)
    return score_uninspected_of(model, FleetTables(spark, root), median_age=model.median_age)


def publish(model: SeverityModel, split: DataFrame, out: str, url: str | None = None,
            properties: dict[str, str] | None = None) -> None:
    """Overwrite the predictions, importances and error tables of a fitted model.

    Tables go to ``<out>/<name>`` as Parquet, or to a SQL database when ``url`` is given.
    """
    predictions = predictions_of(model, split)
    tables = {
        "predictions": predictions,
        "importances": feature_importances_of(model, split.sparkSession),
        "model_errors": model_errors_of(predictions),
    }
    for name, df in tables.items():
        if url is None:
            sinks.write_parquet(df, f"{out}/{name}")
        else:
            sinks.write_sql_table(df, url, name.upper(), "overwrite", properties)


def run_train_and_publish(spark: SparkSession, root: str, out: str, url: str | None = None,
                          settings: TrainingSettings | None = None,
                          properties: dict[str, str] | None = None) -> DataFrame:
    """Fit on the tables under ``root`` and publish (see :func:`publish`); returns the errors."""
    model, split = train(model_frame(FleetTables(spark, root)), settings)
    publish(model, split, out, url, properties)
    return model_errors_of(predictions_of(model, split))
