"""The severity model: planted signal, repeatability, importances and the figures derived from it."""

from __future__ import annotations

import datetime
import math

import pytest
from fleet_tables import assert_same_rows, scale_dir
from pyspark.sql import functions as F

from bladewear.plans import modelling as md
from bladewear.plans.profiling import model_frame
from bladewear.sources.tables import FleetTables

FAST = md.TrainingSettings(max_iter=30)


def planted(spark, root):
    """The modelling table with a label that depends on rain-wind exposure by construction."""
    frame = model_frame(FleetTables(spark, root))
    label = (F.lit(2.0) + F.lit(3.0) * F.least(F.col("rain_wind_sum") / F.lit(3.0e6), F.lit(1.0))
             + (F.col("turbine_id") % 11 - 5) / F.lit(50.0))
    return frame.withColumn("severity", label)


@pytest.fixture(scope="module")
def fitted(spark):
    frame = planted(spark, scale_dir("sf0.1"))
    model, split = md.train(frame, FAST)
    return model, split, md.predictions_of(model, split).toPandas()


def test_split_keeps_each_turbine_on_one_side(fitted):
    _, _, preds = fitted
    sides = preds.groupby("turbine_id")["in_test"].nunique()
    assert (sides == 1).all()
    share = preds.drop_duplicates("turbine_id")["in_test"].mean()
    assert 0.05 < share < 0.4


def test_planted_signal_beats_the_mean_and_ranks_rain_wind_high(spark, fitted):
    model, _, preds = fitted
    train = preds[~preds.in_test]
    test = preds[preds.in_test]
    baseline = ((test.severity - train.severity.mean()) ** 2).mean()
    assert (test.residual ** 2).mean() < baseline
    imp = {r.feature: r.importance for r in md.feature_importances_of(model, spark).collect()}
    assert math.isclose(sum(imp.values()), 1.0, rel_tol=1e-9)
    assert all(v >= 0 for v in imp.values())
    assert imp["rain_wind_log"] == max(imp.values())


def test_same_seed_repeats(spark, fitted):
    model, split, preds = fitted
    again, split2 = md.train(planted(spark, scale_dir("sf0.1")), FAST)
    p2 = md.predictions_of(again, split2).toPandas()
    a = preds.sort_values(["site", "farm_id", "turbine_id", "inspected_on"]).reset_index(drop=True)
    b = p2.sort_values(["site", "farm_id", "turbine_id", "inspected_on"]).reset_index(drop=True)
    assert (a.prediction - b.prediction).abs().max() < 1e-9
    assert again.depths == model.depths and again.chosen_depth == model.chosen_depth


def test_search_has_one_chosen_lowest(spark, fitted):
    model, _, _ = fitted
    rows = md.search_results(model, spark).collect()
    assert len(rows) == 2 and len({r.max_depth for r in rows}) == 2
    assert all(3 <= r.max_depth <= 9 and r.mean_cv_mse >= 0 for r in rows)
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1
    assert chosen[0].mean_cv_mse == min(r.mean_cv_mse for r in rows)


def test_error_figures_follow_from_predictions(spark, fitted):
    model, split, preds = fitted
    errs = {r.subset: r for r in md.model_errors_of(md.predictions_of(model, split)).collect()}
    for subset, part in (("train", preds[~preds.in_test]), ("test", preds[preds.in_test]), ("all", preds)):
        mse = (part.residual ** 2).mean()
        assert errs[subset].rows == len(part)
        assert math.isclose(errs[subset].mse, mse, rel_tol=1e-9)
        assert math.isclose(errs[subset].rmse, math.sqrt(mse), rel_tol=1e-9)
        assert math.isclose(errs[subset].bias, part.residual.mean(), rel_tol=1e-9, abs_tol=1e-12)
        var = part.severity.var(ddof=0)
        assert math.isclose(errs[subset].r_squared, 1 - mse / var, rel_tol=1e-9)


def test_residual_tables_follow_from_predictions(spark, fitted):
    model, split, preds = fitted
    p = md.predictions_of(model, split)
    by_site = {r.site: r for r in md.residual_by_site_of(p).collect()}
    for site, part in preds.groupby("site"):
        assert by_site[site].rows == len(part)
        assert math.isclose(by_site[site].mean_residual, part.residual.mean(), rel_tol=1e-9, abs_tol=1e-12)
    bands = md.residual_by_severity_of(p).collect()
    assert sum(r.rows for r in bands) == len(preds)
    feats = md.residual_by_feature_of(p, split).collect()
    for f in md.NUMERIC_FEATURES:
        assert sum(r.rows for r in feats if r.feature == f) == len(preds)


def test_uninspected_scoring_covers_exactly_the_uninspected(spark, fitted, sf01):
    model, _, _ = fitted
    t = FleetTables(spark, sf01)
    rows = md.score_uninspected_of(model, t).collect()
    inspected = {r.turbine_id for r in t.defects.select("turbine_id").distinct().collect()}
    registered = {r.turbine_id for r in t.turbines.select("turbine_id").distinct().collect()}
    assert len(rows) == len({r.turbine_id for r in rows})
    assert all(r.turbine_id in registered and r.turbine_id not in inspected for r in rows)
    assert all((r.prediction is None) == (r.turbulence_sum is None) for r in rows)
    assert all(r.age_days is not None for r in rows)


def test_published_model_is_loaded_not_fitted_again(spark, sf001, monkeypatch):
    settings = md.TrainingSettings(max_iter=3)
    model, split = md.published_model(spark, sf001, settings)
    want = md.predictions_of(model, split).toPandas()
    monkeypatch.setattr(md, "train", None)
    again, split2 = md.published_model(spark, sf001, settings)
    key = ["site", "farm_id", "turbine_id", "inspected_on"]
    assert_same_rows(md.predictions_of(again, split2).toPandas(), want, key)
    assert_same_rows(spark.read.parquet(f"{again.folder}/predictions").toPandas(), want, key)
    assert again.median_age is not None and again.depths == model.depths


def test_three_training_turbines_fill_three_folds(spark):
    settings = md.TrainingSettings(test_fraction=0.0)
    for first in range(0, 60, 3):
        rows = md.split_by_turbine(spark.range(first, first + 3).withColumnRenamed("id", "turbine_id"), settings)
        assert {r.fold for r in rows.collect()} == {0, 1, 2}


def test_scaled_inputs_learn_from_training_rows_only(spark):
    day = datetime.date(2024, 1, 1)
    rows = [("AAA", 1, 1, day, False, 1.0, 10.0, 5.0, 7), ("AAA", 1, 2, day, False, 3.0, 30.0, 5.0, 2),
            ("AAA", 1, 3, day, True, 5.0, 20.0, 9.0, 4)]
    split = spark.createDataFrame(rows, "site string, farm_id int, turbine_id long, inspected_on date, in_test boolean, "
                                        "rain_wind_log double, age_days double, turbulence_log double, model_id int")
    got = {r.turbine_id: (r.rain_wind_scaled, r.age_scaled, r.turbulence_scaled, r.model_flags)
           for r in md.scaled_model_inputs(split).collect()}
    assert got == {1: (-1.0, -1.0, 0.0, [0.0, 1.0]), 2: (1.0, 1.0, 0.0, [1.0, 0.0]), 3: (3.0, 0.0, 0.0, [0.0, 0.0])}
    assert md.scaled_model_inputs(split.where("in_test")).first().model_flags == []
