"""Lasting power drops against reference SQL that measures every cut, and on series with a known step."""

from __future__ import annotations

import datetime
import random

import pytest
from fleet_tables import check_against_sql, scale_dir
from pyspark.sql import functions as F

from bladewear.plans.power_loss import lasting_drops, power_loss_onset_query
from bladewear.plans.power_loss_sql import POWER_LOSS_ONSET_SQL

START = datetime.date(2024, 1, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_matches_reference_sql(spark, scale):
    root = scale_dir(scale)
    check_against_sql(power_loss_onset_query(spark, root), root, POWER_LOSS_ONSET_SQL, ["turbine_id"], rel=1e-6, abs_tol=1e-6)


def series(spark, values_of: dict[int, list[float]]):
    rows = [(turbine, START + datetime.timedelta(days=2 * i), v) for turbine, values in values_of.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "turbine_id long, day date, value double")


def test_a_planted_step_is_found_and_steady_series_have_none(spark):
    rng = random.Random(3)
    noise = [rng.gauss(0, 5) for _ in range(100)]
    planted = {
        1: [x - 40 * (i >= 60) for i, x in enumerate(noise)],   # falls by 40 on date 60
        2: noise,                                               # steady
        3: [x + 40 * (i >= 60) for i, x in enumerate(noise)],   # rises
        4: [x - 40 * (i >= 95) for i, x in enumerate(noise)],   # falls too late to be lasting
        5: [0.0] * 5 + [-1.0] * 5,                              # an exact step leaves no spread
        6: [7.0] * 20, 7: [3.0], 8: [5.0, 1.0, 0.0],
    }
    days = series(spark, planted)
    got = {r.turbine_id: (r.days, r.onset_on, r.drop_kw) for r in lasting_drops(days).collect()}
    assert got[1][:2] == (100, START + datetime.timedelta(days=120)) and abs(got[1][2] - 40) < 3
    assert got[5] == (10, START + datetime.timedelta(days=10), 1.0)
    assert all(got[t][1:] == (None, None) for t in (2, 3, 6, 7, 8))
    assert got[4][1] is None or got[4][1] <= START + datetime.timedelta(days=2 * 85)
    # The same shift of all values changes no date.
    shifted = {r.turbine_id: r.onset_on for r in lasting_drops(days.withColumn("value", F.col("value") + 1000)).collect()}
    assert shifted == {t: row[1] for t, row in got.items()}
