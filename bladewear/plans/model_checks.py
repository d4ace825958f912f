"""Checks before the severity model is acted on: errors at farms it never saw, and reasons for each prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bladewear.operators.boosted_trees import Boosting, Forest, fit_trees
from bladewear.operators.materialize import materialize
from bladewear.plans.modelling import CATEGORICAL, LABEL, NUMERIC_FEATURES, SeverityModel, fit_name, published_model
from bladewear.plans.profiling import KEY, model_frame
from bladewear.sources.tables import FleetTables


def predict_unseen_sites(frame: DataFrame, depth: int = 4, boosting: Boosting = Boosting()) -> DataFrame:
    """Every row with the ``prediction`` of a model fitted on all other sites; NULL if there are none.

    All sites' models are fitted in one job, each on its own bins. The depth is fixed, so no row of a site
    takes part in tuning either.
    """
    sites = frame.agg(F.sort_array(F.collect_set("site")).alias("sites")).scalar()
    others = F.filter("sites", lambda site: site != F.col("site"))
    dealt = frame.withColumn("sites", sites).withColumn(
        "fits", F.transform(others, lambda site: F.struct(site.alias("fit"), F.lit(depth).alias("depth"))))
    nodes = fit_trees(dealt, NUMERIC_FEATURES, CATEGORICAL, LABEL, boosting)
    return frame.withColumn("prediction", Forest(nodes.toPandas(), NUMERIC_FEATURES, CATEGORICAL).prediction(F.col("site")))


def unseen_site_errors(predicted: DataFrame) -> DataFrame:
    """Per site: how far the model of the other sites is off, beside the error of predicting their mean severity.

    Without rows at other sites all figures but the number of inspections and their mean severity are NULL.
    """
    total = predicted.agg(F.struct(F.count(LABEL).alias("n"), F.sum(LABEL).alias("s")).alias("t")).scalar()
    error = F.col("prediction") - F.col(LABEL)
    per_site = predicted.groupBy("site").agg(
        F.count(F.lit(1)).alias("inspections"), F.sum(LABEL).alias("sum"), F.avg(LABEL).alias("mean_severity"), F.var_pop(LABEL).alias("variance"),
        F.avg("prediction").alias("mean_prediction"), F.avg(error).alias("bias"), F.sqrt(F.avg(error * error)).alias("rmse"))
    elsewhere = F.try_divide(F.col("total.s") - F.col("sum"), F.col("total.n") - F.col("inspections"))
    return per_site.withColumn("total", total).select(
        "site", "inspections", "mean_severity", "mean_prediction", "bias", "rmse",
        F.sqrt(F.col("variance") + F.pow(F.col("mean_severity") - elsewhere, 2)).alias("naive_rmse"))


def unseen_site_errors_query(spark: SparkSession, root: str) -> DataFrame:
    return unseen_site_errors(materialize(predict_unseen_sites(materialize(model_frame(FleetTables(spark, root))))))


def prediction_reasons(model: SeverityModel, frame: DataFrame) -> DataFrame:
    """Every row's prediction, split into a common base value and what each feature adds to it (Shapley values)."""
    reasons = model.forest.reasons(fit_name(model.chosen_depth))
    parts = [F.col("why.parts")[i].alias(name) for i, name in enumerate(["rain_wind_part", "age_part", "turbulence_part", "model_part"])]
    return frame.withColumns({"prediction": model.prediction(), "why": reasons}).select(*KEY, "prediction", "why.base_value", *parts)


def prediction_reasons_query(spark: SparkSession, root: str) -> DataFrame:
    return prediction_reasons(*published_model(spark, root))
