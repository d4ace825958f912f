"""Rain episodes against a plain sessionisation on generated readings that cross midnight, and a
wider rollup window against reference SQL."""

from __future__ import annotations

import datetime as dt

from fleet_tables import check_against_sql, scale_dir
from hypothesis import given, settings
from hypothesis import strategies as st

from bladewear.plans import telemetry as tm
from bladewear.plans.common_sql import READINGS, with_ctes
from bladewear.sources import schemas
from bladewear.sources.tables import FleetTables


class MemoryTables(FleetTables):
    """Landed tables held in memory; rows are made up for the test."""

    def __init__(self, spark, telemetry_rows):
        super().__init__(spark, "unused")
        self._telemetry = spark.createDataFrame(telemetry_rows, schemas.TELEMETRY)

    @property
    def telemetry(self):
        return self._telemetry

    @property
    def turbines(self):
        return self.spark.createDataFrame([(1, 1, "T1", 1, 1, "2020-01-01", "S1"), (2, 1, "T2", 1, 1, None, "S2")],
                                          schemas.TURBINES)

    @property
    def turbine_models(self):
        return self.spark.createDataFrame([(1, "M", 100.0, 90.0, 2000.0)], schemas.TURBINE_MODELS)


def _row(turbine, ts, rain):
    return (turbine, "ABC", 1, ts, 10.0, 8.0, 1.0, 12.0, 1000.0, rain, None, None, None, None, None, None, None, None, ts)


minutes = st.lists(st.tuples(st.integers(1, 2), st.integers(0, 3 * 1440 // 10), st.sampled_from([0.0, 0.5, 2.0, None])),
                   max_size=60)


@settings(max_examples=12, deadline=None)
@given(minutes)
def test_episodes_match_plain_sessionisation(spark, rows):
    start = dt.datetime(2024, 1, 1, 22, 0)
    readings = {}
    for turbine, step, rain in rows:
        readings[(turbine, start + dt.timedelta(minutes=10 * step))] = rain
    data = [_row(t, ts, rain) for (t, ts), rain in readings.items()]
    got = sorted((r.turbine_id, r.started_at, r.ended_at, r.readings)
                 for r in tm.rain_episodes(MemoryTables(spark, data)).collect())
    want = []
    for turbine in (1, 2):
        times = sorted(ts for (t, ts), rain in readings.items() if t == turbine and rain is not None and rain > 0)
        episode = []
        for ts in times:
            if episode and ts - episode[-1] > dt.timedelta(minutes=30):
                want.append((turbine, episode[0], episode[-1], len(episode)))
                episode = []
            episode.append(ts)
        if episode:
            want.append((turbine, episode[0], episode[-1], len(episode)))
    assert got == sorted(want)


def test_thirty_minute_rollup_matches_sql(spark):
    root = scale_dir("odd")
    sql = with_ctes(READINGS) + """
    SELECT turbine_id,
      date_trunc('day', ts) + to_minutes(CAST(((hour(ts) * 60 + minute(ts)) // 30) * 30 AS BIGINT)) AS window_start,
      count(*) AS readings, avg(wind_speed) AS wind_speed_mean, stddev_samp(wind_speed) AS wind_speed_sd,
      avg(rotor_rpm) AS rotor_rpm_mean, avg(temp_c) AS temp_c_mean, avg(power_kw) AS power_kw_mean,
      sum(rainfall) AS rainfall_sum
    FROM readings GROUP BY ALL"""
    df = tm.ten_minute_rollup(FleetTables(spark, root).telemetry, minutes=30)
    check_against_sql(df, root, sql, ["turbine_id", "window_start"], rel=1e-9, abs_tol=1e-9)
