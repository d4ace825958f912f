"""Boosted trees: splits found by hand, independence of what a fit doesn't train on, and exact Shapley values."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bladewear.operators.boosted_trees import LEAF, Boosting, Forest, fit_trees
from bladewear.plans.model_checks import predict_unseen_sites, prediction_reasons, unseen_site_errors
from bladewear.plans.modelling import CATEGORICAL, NUMERIC_FEATURES, SeverityModel, TrainingSettings, fit_name

SCHEMA = "site string, farm_id int, turbine_id long, inspected_on date, severity double, rain_wind_log double, age_days double, turbulence_log double, model_id int"


@pytest.fixture(scope="module")
def frame():
    """Severity follows exposure, with an offset for model 2 and some noise."""
    rng = np.random.default_rng(7)
    n = 600
    table = pd.DataFrame({"site": rng.choice(["AAA", "BBB", "CCC"], n), "farm_id": 1, "turbine_id": np.arange(n), "inspected_on": pd.Timestamp("2024-05-01"),
                          "rain_wind_log": rng.uniform(10, 18, n), "age_days": rng.integers(0, 4000, n).astype(float),
                          "turbulence_log": rng.uniform(0, 5, n), "model_id": rng.integers(1, 5, n)})
    return table.assign(severity=table.rain_wind_log / 4 + (table.model_id == 2) + table.turbulence_log * (table.age_days > 2000) / 5 + rng.normal(0, 0.05, n))


COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]


def schema_of(table: pd.DataFrame) -> str:
    kinds = dict(c.split() for c in SCHEMA.split(", "))
    return ", ".join(f"{c} {kinds[c]}" for c in table.columns)


def fitted(spark, table: pd.DataFrame, depth: int, boosting: Boosting) -> Forest:
    rows = spark.createDataFrame(table.assign(fits=[[(fit_name(depth), depth)]] * len(table)), f"{schema_of(table)}, fits array<struct<fit:string,depth:int>>")
    return Forest(fit_trees(rows, NUMERIC_FEATURES, CATEGORICAL, "severity", boosting).toPandas(), NUMERIC_FEATURES, CATEGORICAL)


def test_one_split_of_two_levels_is_found_and_shrunk(spark):
    rows = pd.DataFrame({"severity": [1.0] * 4 + [3.0] * 4, "rain_wind_log": [1.0] * 4 + [2.0] * 4, "age_days": [5.0] * 8, "turbulence_log": [0.0, 1.0] * 4, "model_id": [1] * 8})
    nodes = fitted(spark, rows, 1, Boosting(trees=1, rate=0.5, penalty=1.0)).nodes.sort_values(["tree", "node"])
    # The mean is 2; each side has residuals that sum to 4 over 4 rows, so a leaf is worth 0.5 * 4 / (4 + 1).
    assert nodes["value"].round(12).tolist() == [2.0, 0.0, -0.4, 0.4]
    root = nodes.iloc[1]
    assert (root.feature, root.threshold, root.rows) == (0, 1.0, 8) and abs(root.gain - 2 * 16 / 5) < 1e-12


def test_trees_beat_the_mean_and_do_not_depend_on_row_order(spark, frame):
    forest = fitted(spark, frame[:450], 4, Boosting())
    again = fitted(spark, frame[:450].sample(frac=1, random_state=1), 4, Boosting())
    pd.testing.assert_frame_equal(forest.nodes.sort_values(["tree", "node"], ignore_index=True), again.nodes.sort_values(["tree", "node"], ignore_index=True))
    new = frame[450:]
    predicted = forest.predict(fit_name(4), forest.inputs([new[c] for c in NUMERIC_FEATURES] + [new[CATEGORICAL].astype(str)]))
    assert ((predicted - new.severity) ** 2).mean() < 0.1 * new.severity.var()


def test_shapley_values_equal_the_mean_over_all_orders(spark, frame):
    forest = fitted(spark, frame, 3, Boosting(trees=4, rate=0.5))
    fit = fit_name(3)
    feature, split, value = forest.trees[fit]
    rows = {(t, i): n for t, i, n in zip(forest.nodes["tree"], forest.nodes["node"], forest.nodes["rows"])}

    def output(x: np.ndarray, known: frozenset, t: int, i: int = 1) -> float:
        f = feature[t, i]
        if f == LEAF:
            return value[t, i]
        if f in known:
            return output(x, known, t, 2 * i + int(x[f] > split[t, i] if f < 3 else x[f] != split[t, i]))
        return sum(rows[t, 2 * i + c] * output(x, known, t, 2 * i + c) for c in (0, 1)) / rows[t, i]

    some = frame[:12].assign(model_id=[1, 2, 3, 4, 99, None] * 2)
    x = forest.inputs([some[c] for c in NUMERIC_FEATURES] + [some[CATEGORICAL].map(lambda m: None if pd.isna(m) else str(int(m)))])
    base, parts = forest.explain(fit, x)
    for row, part in zip(x, parts):
        want = np.zeros(4)
        for order in permutations(range(4)):
            for place, f in enumerate(order):
                known = frozenset(order[:place])
                want[f] += sum(output(row, known | {f}, t) - output(row, known, t) for t in range(len(feature))) / 24
        assert np.allclose(part, want) and np.isclose(base + part.sum(), forest.predict(fit, row[None])[0])


def test_reasons_add_up_to_the_prediction(spark, frame):
    settings = TrainingSettings()
    model = SeverityModel(fitted(spark, frame.assign(age_days=1.0), 5, settings.boosting), [5], [0.0], 5, settings)
    rows = prediction_reasons(model, spark.createDataFrame(frame.assign(age_days=1.0)[COLUMNS], SCHEMA)).toPandas()
    parts = rows[["rain_wind_part", "age_part", "turbulence_part", "model_part"]]
    assert len(rows) == len(frame) and rows.base_value.nunique() == 1
    assert np.allclose(rows.base_value + parts.sum(axis=1), rows.prediction) and (rows.age_part == 0).all()


def test_a_sites_labels_do_not_reach_its_own_predictions(spark, frame):
    rows = spark.createDataFrame(frame[COLUMNS], SCHEMA)
    changed = rows.withColumn("severity", F.when(F.col("site") == "BBB", 100 - F.col("severity") * 7).otherwise(F.col("severity")))
    predicted = lambda df: {r.turbine_id: r.prediction for r in predict_unseen_sites(df).collect() if r.site == "BBB"}
    assert predicted(rows) == predicted(changed)


def test_errors_of_unseen_sites_by_hand(spark, frame):
    got = {r.site: r for r in unseen_site_errors(predict_unseen_sites(spark.createDataFrame(frame[COLUMNS], SCHEMA))).collect()}
    for site, part in frame.groupby("site"):
        naive = np.sqrt(((part.severity - frame[frame.site != site].severity.mean()) ** 2).mean())
        assert got[site].inspections == len(part) and np.isclose(got[site].naive_rmse, naive)
        assert abs(got[site].bias) <= got[site].rmse < 0.5 * naive
        assert np.isclose(got[site].bias, got[site].mean_prediction - part.severity.mean())
    alone = spark.createDataFrame(frame[frame.site == "AAA"][COLUMNS], SCHEMA)
    row = unseen_site_errors(predict_unseen_sites(alone)).first()
    assert row.inspections > 0 and row.mean_severity > 0
    assert (row.mean_prediction, row.bias, row.rmse, row.naive_rmse) == (None, None, None, None)
    assert not unseen_site_errors(predict_unseen_sites(alone.limit(0))).collect()
