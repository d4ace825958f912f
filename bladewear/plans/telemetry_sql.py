"""Reference SQL of the reading-level tables, computed reading by reading, for tests."""

from __future__ import annotations

from bladewear.plans.common_sql import ASSETS, EXPOSURE, READINGS, with_ctes

_FARMS = """
farm AS (
  SELECT DISTINCT ON (farm_id) * FROM farms ORDER BY farm_id
)"""

_FEATURES = """
filled AS (
  SELECT r.turbine_id, r.site, r.farm_id, r.ts,
    coalesce(r.temp_c, 0) AS temp_c, coalesce(r.wind_speed, 0) AS wind_speed,
    coalesce(r.wind_speed_std, 0) AS wind_speed_std, coalesce(r.rotor_rpm, 0) AS rotor_rpm,
    coalesce(r.generator_rpm, 0) AS generator_rpm, coalesce(r.rainfall, 0) AS rainfall,
    coalesce(f.elevation_m, 0) AS elevation_m, coalesce(a.rotor_diameter_m, 0) AS rotor_diameter_m,
    r.power_kw, a.model_id
  FROM readings r LEFT JOIN assets a ON r.turbine_id = a.turbine_id LEFT JOIN farm f ON r.farm_id = f.farm_id
),
feat0 AS (
  SELECT *, temp_c + 273.15 AS kelvin FROM filled
),
feat1 AS (
  SELECT *, CASE WHEN elevation_m >= 0
    THEN 101325 * (1 - pow(2.25577e-5 * elevation_m, 5.25588)) / NULLIF(287.05 * kelvin, 0) END AS air_density
  FROM feat0
),
feat2 AS (
  SELECT *, wind_speed * pow(air_density, 1.0 / 3) AS wind_speed_adj FROM feat1
),
feat AS (
  SELECT *, round(wind_speed_adj, 1) AS wind_speed_bin,
    wind_speed_std / NULLIF(wind_speed, 0) AS turbulence,
    generator_rpm / NULLIF(rotor_rpm, 0) AS gear_ratio,
    rotor_rpm * pi() * rotor_diameter_m / 2 AS tip_speed,
    (rainfall + 1) * rotor_rpm * pi() * rotor_diameter_m / 2 AS rain_wind
  FROM feat2
)"""

FEATURE_CTES = with_ctes(READINGS, ASSETS, _FARMS, _FEATURES)

TELEMETRY_FEATURES_SQL = FEATURE_CTES + """
SELECT turbine_id, site, farm_id, ts, temp_c, wind_speed, wind_speed_std, rotor_rpm, generator_rpm, rainfall,
  elevation_m, rotor_diameter_m, kelvin, air_density, wind_speed_adj, wind_speed_bin, turbulence, gear_ratio,
  tip_speed, (rainfall + 1) * tip_speed AS rain_wind
FROM feat
"""

FATIGUE_TIMELINE_SQL = FEATURE_CTES + """
, daily AS (
  SELECT turbine_id, CAST(ts AS DATE) AS day, count(*) AS readings, sum(turbulence) AS turbulence_day,
    sum(rain_wind) AS rain_wind_day
  FROM feat GROUP BY turbine_id, CAST(ts AS DATE)
)
SELECT turbine_id, day, readings, turbulence_day, rain_wind_day,
  sum(turbulence_day) OVER (PARTITION BY turbine_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS turbulence_total,
  sum(rain_wind_day) OVER (PARTITION BY turbine_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS rain_wind_total
FROM daily
"""

TIP_SPEED_PROFILE_SQL = FEATURE_CTES + """
, listed AS (
  SELECT f.* FROM feat f WHERE f.model_id IN (SELECT model_id FROM turbine_models)
),
daily AS (
  SELECT turbine_id, CAST(ts AS DATE) AS day, model_id,
    avg(tip_speed) FILTER (WHERE rotor_rpm > 0) AS tip_speed_mean, max(tip_speed) AS tip_speed_max
  FROM listed GROUP BY turbine_id, CAST(ts AS DATE), model_id
)
SELECT d.*, p.model_plateau
FROM daily d JOIN (SELECT model_id, max(tip_speed) AS model_plateau FROM listed GROUP BY model_id) p USING (model_id)
"""

TOP_EXPOSED_TURBINES_SQL = FEATURE_CTES + """
, per AS (
  SELECT farm_id, turbine_id, count(*) AS readings, sum(rain_wind) AS rain_wind_total,
    sum(turbulence) AS turbulence_total
  FROM feat GROUP BY farm_id, turbine_id
)
SELECT farm_id, CAST(rank AS INTEGER) AS rank, turbine_id, readings, rain_wind_total, turbulence_total FROM (
  SELECT *, row_number() OVER (PARTITION BY farm_id ORDER BY rain_wind_total DESC NULLS LAST, turbine_id) AS rank
  FROM per) x
WHERE rank <= 10
"""

TELEMETRY_COVERAGE_SQL = with_ctes(READINGS) + """
SELECT turbine_id, CAST(ts AS DATE) AS day, count(*) AS readings,
  count(DISTINCT (hour(ts) * 60 + minute(ts)) // 10) AS slots,
  count(DISTINCT (hour(ts) * 60 + minute(ts)) // 10) / 144.0 AS coverage,
  count(*) FILTER (WHERE ingested_at > ts + INTERVAL 1 HOUR) AS late_readings
FROM readings GROUP BY turbine_id, CAST(ts AS DATE)
"""

POWER_CURVE_SQL = FEATURE_CTES + """
SELECT model_id, wind_speed_bin, count(*) AS readings, avg(power_kw) AS mean_power_kw
FROM feat
WHERE power_kw IS NOT NULL AND model_id IN (SELECT model_id FROM turbine_models)
GROUP BY model_id, wind_speed_bin
"""

# Readings of listed models with power, and each model's power curve in the baseline year.
BASELINE_CTES = FEATURE_CTES + """
, listed AS (
  SELECT * FROM feat WHERE power_kw IS NOT NULL AND model_id IN (SELECT model_id FROM turbine_models)
),
base AS (
  SELECT model_id, wind_speed_bin, avg(power_kw) AS baseline_kw FROM listed
  WHERE ts >= TIMESTAMP '2023-01-01 00:00:00' AND ts < TIMESTAMP '2024-01-01 00:00:00'
  GROUP BY model_id, wind_speed_bin
)
"""

PERFORMANCE_RESIDUAL_SQL = BASELINE_CTES + """
SELECT l.turbine_id, CAST(date_trunc('month', l.ts) AS DATE) AS month, l.model_id, count(*) AS readings,
  avg(l.power_kw) AS mean_power_kw, avg(l.power_kw - b.baseline_kw) AS mean_residual_kw
FROM listed l JOIN base b USING (model_id, wind_speed_bin)
WHERE l.ts >= TIMESTAMP '2024-01-01 00:00:00'
GROUP BY l.turbine_id, CAST(date_trunc('month', l.ts) AS DATE), l.model_id
"""

TEN_MINUTE_ROLLUP_SQL = with_ctes(READINGS) + """
SELECT turbine_id,
  date_trunc('day', ts) + to_minutes(CAST(((hour(ts) * 60 + minute(ts)) // 10) * 10 AS BIGINT)) AS window_start,
  count(*) AS readings, avg(wind_speed) AS wind_speed_mean, stddev_samp(wind_speed) AS wind_speed_sd,
  avg(rotor_rpm) AS rotor_rpm_mean, avg(temp_c) AS temp_c_mean, avg(power_kw) AS power_kw_mean,
  sum(rainfall) AS rainfall_sum
FROM readings GROUP BY ALL
"""

DRIVETRAIN_CONDITION_SQL = with_ctes(READINGS) + """
SELECT turbine_id, ts,
  abs(pitch_1 - pitch_target) AS pitch_error_1, abs(pitch_2 - pitch_target) AS pitch_error_2,
  abs(pitch_3 - pitch_target) AS pitch_error_3,
  CASE WHEN pitch_1 IS NULL OR pitch_2 IS NULL OR pitch_3 IS NULL OR pitch_target IS NULL THEN NULL
       ELSE greatest(abs(pitch_1 - pitch_target), abs(pitch_2 - pitch_target), abs(pitch_3 - pitch_target)) END
    AS pitch_error_max,
  abs(CASE WHEN gear_oil_c = 999 THEN NULL ELSE gear_oil_c END - temp_c) AS gear_oil_delta,
  generator_rpm / NULLIF(rotor_rpm, 0) AS gear_ratio
FROM readings
"""

WIND_DIRECTION_COMPONENTS_SQL = with_ctes(READINGS) + """
SELECT turbine_id, ts, wind_direction, sin(radians(wind_direction)) AS dir_sin, cos(radians(wind_direction)) AS dir_cos
FROM readings
"""

MONTHLY_FARM_EXPOSURE_SQL = FEATURE_CTES + """
SELECT farm_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS readings,
  count(DISTINCT turbine_id) AS turbines, sum(rain_wind) AS rain_wind_sum, sum(rainfall) AS rainfall_sum,
  avg(turbulence) AS turbulence_mean
FROM feat
GROUP BY GROUPING SETS ((farm_id, CAST(date_trunc('month', ts) AS DATE)), (CAST(date_trunc('month', ts) AS DATE)))
"""

RAIN_EPISODES_SQL = with_ctes(READINGS, ASSETS, EXPOSURE) + """
, rainy AS (
  SELECT r.turbine_id, r.ts, r.rainfall, coalesce(r.wind_speed, 0) AS wind_speed, e.rain_wind,
    lag(r.ts) OVER (PARTITION BY r.turbine_id ORDER BY r.ts) AS prev_ts
  FROM readings r JOIN exposure e ON e.turbine_id = r.turbine_id AND e.ts = r.ts
  WHERE r.rainfall > 0
),
marked AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts > prev_ts + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY turbine_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS episode
  FROM rainy
)
SELECT turbine_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS readings, sum(rainfall) AS rain_total,
  sum(rain_wind) AS rain_wind_total, max(wind_speed) AS max_wind_speed
FROM marked GROUP BY turbine_id, episode
"""

WEATHER_ENRICHED_TELEMETRY_SQL = with_ctes(READINGS) + """
, met_daily AS (
  SELECT farm_id, CAST(ts AS DATE) AS day, avg(air_temp_c) AS met_air_temp_c, avg(wind_80m) AS met_wind_80m,
    avg(precipitation) AS met_precipitation, count(*) AS met_records
  FROM (SELECT DISTINCT * FROM met) m GROUP BY farm_id, CAST(ts AS DATE)
)
SELECT r.turbine_id, r.ts, r.farm_id, r.rainfall, r.wind_speed, m.met_air_temp_c, m.met_wind_80m,
  m.met_precipitation, coalesce(m.met_records, 0) AS met_records
FROM readings r LEFT JOIN met_daily m ON m.farm_id = r.farm_id AND m.day = CAST(r.ts AS DATE)
"""

INGEST_LAG_PROFILE_SQL = """
SELECT site, count(*) AS rows, count(*) FILTER (WHERE ts IS NULL) AS null_ts_rows,
  count(DISTINCT (turbine_id, ts)) FILTER (WHERE ts IS NOT NULL) AS readings,
  count(*) - count(*) FILTER (WHERE ts IS NULL) - count(DISTINCT (turbine_id, ts)) FILTER (WHERE ts IS NOT NULL)
    AS repeated_rows,
  count(*) FILTER (WHERE ts IS NOT NULL AND ingested_at > ts + INTERVAL 1 HOUR) AS late_rows,
  count(*) FILTER (WHERE ingested_at < ts) AS early_rows,
  max(date_diff('microsecond', ts, ingested_at)) FILTER (WHERE ts IS NOT NULL) / 3.6e9 AS max_lag_hours
FROM telemetry GROUP BY site
"""

EXPOSURE_RATE_TREND_SQL = FEATURE_CTES + """
, daily AS (
  SELECT turbine_id, CAST(ts AS DATE) AS day, sum(rain_wind) AS rw FROM feat GROUP BY turbine_id, CAST(ts AS DATE)
),
overall AS (SELECT turbine_id, sum(rw) / count(*) AS long_run_rate FROM daily GROUP BY turbine_id)
SELECT d.turbine_id, CAST(date_trunc('month', d.day) AS DATE) AS month, count(*) AS days, sum(d.rw) AS rain_wind_sum,
  sum(d.rw) / count(*) AS rate_per_day, o.long_run_rate,
  (sum(d.rw) / count(*)) / NULLIF(o.long_run_rate, 0) AS rate_ratio
FROM daily d JOIN overall o USING (turbine_id)
GROUP BY d.turbine_id, CAST(date_trunc('month', d.day) AS DATE), o.long_run_rate
"""
