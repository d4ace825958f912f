"""Reading-level tables against reference SQL, and the laws of the approximate and sampled ones."""

from __future__ import annotations

import math

import pytest
from fleet_tables import check_against_sql, oracle, scale_dir
from pyspark.sql import functions as F

from bladewear.plans import telemetry as tm
from bladewear.plans import telemetry_sql as sql
from bladewear.plans.common_sql import READINGS, with_ctes
from bladewear.sources.tables import FleetTables

CASES = [
    (tm.telemetry_features_query, sql.TELEMETRY_FEATURES_SQL, ["turbine_id", "ts"]),
    (tm.fatigue_timeline_query, sql.FATIGUE_TIMELINE_SQL, ["turbine_id", "day"]),
    (tm.tip_speed_profile_query, sql.TIP_SPEED_PROFILE_SQL, ["turbine_id", "day"]),
    (tm.top_exposed_turbines_query, sql.TOP_EXPOSED_TURBINES_SQL, ["farm_id", "rank"]),
    (tm.telemetry_coverage_query, sql.TELEMETRY_COVERAGE_SQL, ["turbine_id", "day"]),
    (tm.power_curve_query, sql.POWER_CURVE_SQL, ["model_id", "wind_speed_bin"]),
    (tm.performance_residual_query, sql.PERFORMANCE_RESIDUAL_SQL, ["turbine_id", "month"]),
    (tm.ten_minute_rollup_query, sql.TEN_MINUTE_ROLLUP_SQL, ["turbine_id", "window_start"]),
    (tm.drivetrain_condition_query, sql.DRIVETRAIN_CONDITION_SQL, ["turbine_id", "ts"]),
    (tm.wind_direction_components_query, sql.WIND_DIRECTION_COMPONENTS_SQL, ["turbine_id", "ts"]),
    (tm.monthly_farm_exposure_query, sql.MONTHLY_FARM_EXPOSURE_SQL, ["farm_id", "month"]),
    (tm.rain_episodes_query, sql.RAIN_EPISODES_SQL, ["turbine_id", "started_at"]),
    (tm.weather_enriched_telemetry_query, sql.WEATHER_ENRICHED_TELEMETRY_SQL, ["turbine_id", "ts"]),
    (tm.ingest_lag_profile_query, sql.INGEST_LAG_PROFILE_SQL, ["site"]),
    (tm.exposure_rate_trend_query, sql.EXPOSURE_RATE_TREND_SQL, ["turbine_id", "month"]),
]


@pytest.mark.parametrize("query,reference,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, reference, key, scale):
    root = scale_dir(scale)
    check_against_sql(query(spark, root), root, reference, key, rel=1e-7, abs_tol=1e-6)


def _within_rank_error(values: list[float], q: float, got: float, eps: float = 0.01) -> bool:
    n = len(values)
    below = sum(1 for v in values if v < got)
    at_or_below = sum(1 for v in values if v <= got)
    return got in values and below <= (q + eps) * n and at_or_below >= (q - eps) * n


def test_approx_wind_quantiles_within_rank_error(spark, sf001):
    out = tm.approx_wind_quantiles_query(spark, sf001).collect()
    vals = oracle(sf001, with_ctes(READINGS) + """
        SELECT farm_id, CAST(date_trunc('month', ts) AS DATE) AS month, wind_speed FROM readings
        WHERE wind_speed IS NOT NULL""")
    vals["month"] = vals["month"].map(lambda m: m.date() if hasattr(m, "date") else m)
    groups = {k: list(g["wind_speed"]) for k, g in vals.groupby(["farm_id", "month"])}
    assert len(out) == len(groups)
    for row in out:
        values = groups[(row.farm_id, row.month)]
        assert row.readings == len(values)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _within_rank_error(values, q, got)


def test_approx_exposure_percentiles_within_rank_error(spark, sf001):
    out = tm.approx_exposure_percentiles_query(spark, sf001).collect()
    t = FleetTables(spark, sf001)
    totals = tm.fatigue_timeline(t).groupBy("turbine_id").agg(F.sum("rain_wind_day").alias("total"))
    listed = tm.listed_models(t).select("turbine_id", "model_id")
    per = totals.join(listed, "turbine_id").toPandas()
    for row in out:
        values = list(per[per.model_id == row.model_id]["total"])
        assert row.turbines == len(values)
        for q, got in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert any(math.isclose(got, v, rel_tol=1e-9) for v in values)
            below = sum(1 for v in values if v < got * (1 - 1e-12))
            at_or_below = sum(1 for v in values if v <= got * (1 + 1e-12))
            assert below <= (q + 0.01) * len(values) and at_or_below >= (q - 0.01) * len(values)


def test_sample_is_repeatable_and_within_error(spark, sf001):
    t = FleetTables(spark, sf001)
    a = tm.sample_telemetry(t.telemetry, 0.1, seed=7)
    b = tm.sample_telemetry(t.telemetry.repartition(5), 0.1, seed=7)
    ka = sorted((r.turbine_id, r.ts) for r in a.select("turbine_id", "ts").collect())
    kb = sorted((r.turbine_id, r.ts) for r in b.select("turbine_id", "ts").collect())
    assert ka == kb
    n = t.telemetry.where(F.col("ts").isNotNull()).select("turbine_id", "ts").distinct().count()
    assert abs(len(ka) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    other = tm.sample_telemetry(t.telemetry, 0.1, seed=8).count()
    assert other != len(ka) or set(ka) != {(r.turbine_id, r.ts) for r in tm.sample_telemetry(t.telemetry, 0.1, seed=8).collect()}


def test_rain_episodes_never_overlap(spark, odd):
    eps = tm.rain_episodes_query(spark, odd).orderBy("turbine_id", "started_at").collect()
    last = {}
    for e in eps:
        if e.turbine_id in last:
            assert e.started_at > last[e.turbine_id]
        last[e.turbine_id] = e.ended_at
