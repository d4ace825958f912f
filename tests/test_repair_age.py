"""The age of repair: a planted lifetime is recovered from censored blades, and the fit is the likeliest."""

from __future__ import annotations

import math
import random

import pytest
from fleet_tables import assert_same_rows, oracle, scale_dir

from bladewear.plans.common_sql import ASSETS, DEFECTS, EXPOSURE, READINGS, with_ctes
from bladewear.plans.repair_age import blade_fates, repair_age_model_query, turbine_stress, with_median_life
from bladewear.sources.tables import FleetTables

BLADES_SQL = with_ctes(READINGS, ASSETS, EXPOSURE, DEFECTS) + """
, counting AS (
  SELECT a.turbine_id, a.commissioned_on, ln(1 + avg(e.rain_wind)) AS x1, avg(e.turbulence) AS x2
  FROM assets a JOIN models USING (model_id) JOIN exposure e ON e.turbine_id = a.turbine_id
  WHERE a.commissioned_on IS NOT NULL GROUP BY ALL HAVING avg(e.turbulence) IS NOT NULL
),
blades AS (
  SELECT turbine_id, upper(trim(blade)) AS blade, last_on, min(CASE WHEN severity >= 4 AND defect_distance > 20 THEN inspected_on END) AS damaged_on
  FROM hdef JOIN (SELECT turbine_id, max(inspected_on) AS last_on FROM hdef GROUP BY ALL) USING (turbine_id)
  WHERE inspected_on IS NOT NULL GROUP BY ALL
)
SELECT c.turbine_id, count(CASE WHEN coalesce(damaged_on, last_on) > commissioned_on THEN 1 END) AS blades,
  count(CASE WHEN damaged_on > commissioned_on THEN 1 END) AS damaged_blades
FROM counting c LEFT JOIN blades b USING (turbine_id) GROUP BY c.turbine_id
"""


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_blades_match_reference_sql(spark, scale):
    root = scale_dir(scale)
    rows = repair_age_model_query(spark, root).toPandas()
    assert_same_rows(rows, oracle(root, BLADES_SQL), ["turbine_id"], columns=["turbine_id", "blades", "damaged_blades"])
    assert (rows.median_life_days > 0).all() or not rows.damaged_blades.sum()


def test_planted_lifetimes_are_recovered_although_most_blades_are_sound(spark):
    rng = random.Random(8)
    shape, b0, b1, b2 = 3.0, 9.0, -0.4, 1.5
    turbines, lives = [], []
    for t in range(4000):
        x1, x2 = rng.uniform(0, 4), rng.uniform(0, 0.5)
        turbines.append((t, x1, x2))
        life = math.exp(b0 + b1 * x1 + b2 * x2) * (-math.log(1 - rng.random())) ** (1 / shape)
        watched = rng.uniform(100, 4000)
        lives.append((t, x1, x2, int(min(life, watched)) + 1, life <= watched))
    assert sum(ended for *_, ended in lives) < 0.6 * len(lives)
    schema = "turbine_id long, rain_wind_level double, turbulence_level double"
    frame = spark.createDataFrame(turbines, schema)
    lived = spark.createDataFrame(lives, f"{schema}, life_days int, damaged boolean")
    for r in with_median_life(frame, lived).where("turbine_id < 50").collect():
        want = math.exp(b0 + b1 * r.rain_wind_level + b2 * r.turbulence_level) * math.log(2) ** (1 / shape)
        assert abs(r.median_life_days / want - 1) < 0.12
    assert with_median_life(frame, lived.where("NOT damaged")).where("median_life_days IS NOT NULL").count() == 0


def test_no_other_parameters_are_likelier(spark):
    tables = FleetTables(spark, scale_dir("sf0.1"))
    turbines = turbine_stress(tables)
    lives = turbines.join(blade_fates(tables), "turbine_id").selectExpr("*", "datediff(seen_on, commissioned_on) AS life_days").where("life_days > 0").cache()
    data = [(r.rain_wind_level, r.turbulence_level, r.life_days, r.damaged) for r in lives.collect()]
    # Three turbines give the three linear parameters of the fitted scale, up to the shape.
    probe = spark.createDataFrame([(0, 0.0, 0.0), (1, 1.0, 0.0), (2, 0.0, 1.0)], "turbine_id long, rain_wind_level double, turbulence_level double")
    m = {r.turbine_id: math.log(r.median_life_days) for r in with_median_life(probe, lives).collect()}

    def likelihood(shape: float, a: float, b1: float, b2: float) -> float:
        """Of medians exp(a + b1 x1 + b2 x2)."""
        total = 0.0
        for x1, x2, life, damaged in data:
            z = shape * (math.log(life) - a - b1 * x1 - b2 * x2) + math.log(math.log(2))
            total += (math.log(shape) + z if damaged else 0.0) - math.exp(z)
        return total

    at = (m[0], m[1] - m[0], m[2] - m[0])
    shape = max((k / 200 for k in range(20, 4000)), key=lambda s: likelihood(s, *at))
    best = likelihood(shape, *at)
    for i in range(3):
        for step in (-0.02, 0.02):
            moved = [p + step * (i == j) for j, p in enumerate(at)]
            assert likelihood(shape, *moved) <= best + 1e-3
