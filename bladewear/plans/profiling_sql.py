"""Reference SQL of the modelling table and its profile, for tests."""

from __future__ import annotations

from bladewear.plans.common_sql import SNAPSHOT_CTES

_FRAME = """
, imputed AS (
  SELECT * REPLACE (coalesce(CAST(age_days AS DOUBLE), (SELECT median(age_days) FROM snap)) AS age_days) FROM snap
),
logged AS (
  SELECT *, CASE WHEN turbulence_sum + 1 > 0 THEN ln(turbulence_sum + 1) END AS turbulence_log,
    CASE WHEN rain_wind_sum + 1 > 0 THEN ln(rain_wind_sum + 1) END AS rain_wind_log
  FROM imputed
),
frame AS (
  SELECT * FROM logged
  WHERE site IS NOT NULL AND farm_id IS NOT NULL AND turbine_id IS NOT NULL AND inspected_on IS NOT NULL
    AND severity IS NOT NULL AND turbulence_sum IS NOT NULL AND rain_wind_sum IS NOT NULL AND oem_id IS NOT NULL
    AND model_id IS NOT NULL AND commissioned_on IS NOT NULL AND age_days IS NOT NULL
    AND turbulence_log IS NOT NULL AND rain_wind_log IS NOT NULL AND rain_wind_log < 20
)
"""

FRAME_CTES = SNAPSHOT_CTES + _FRAME

MODEL_FRAME_SQL = FRAME_CTES + "SELECT * FROM frame"


def _describe(col: str) -> str:
    x = f"CAST({col} AS DOUBLE)"
    return (f"SELECT '{col}' AS column_name, count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS stddev, "
            f"min({x}) AS min, quantile_cont({x}, 0.25) AS p25, quantile_cont({x}, 0.5) AS p50, "
            f"quantile_cont({x}, 0.75) AS p75, max({x}) AS max FROM imputed")


DESCRIBE_COLUMNS_SQL = FRAME_CTES + "\nUNION ALL\n".join(
    _describe(c) for c in ["farm_id", "turbine_id", "severity", "turbulence_sum", "rain_wind_sum", "oem_id",
                           "model_id", "age_days"])

CENTER_MARKERS_SQL = FRAME_CTES + """
SELECT 'turbulence_log' AS feature, avg(turbulence_log) AS mean, median(turbulence_log) AS median FROM frame
UNION ALL
SELECT 'rain_wind_log', avg(rain_wind_log), median(rain_wind_log) FROM frame
"""


def _histogram(col: str) -> str:
    return f"""
SELECT '{col}' AS feature, CAST(g.bin AS INTEGER) AS bin, st.lo + g.bin * st.width AS lower,
  CASE WHEN g.bin = st.b - 1 THEN st.hi ELSE st.lo + (g.bin + 1) * st.width END AS upper,
  (SELECT count(*) FROM frame f WHERE
     least(CASE WHEN st.width > 0 THEN CAST(floor((f.{col} - st.lo) / st.width) AS INTEGER) ELSE 0 END, st.b - 1) = g.bin)
    AS count,
  (SELECT count(*) FROM frame f WHERE
     least(CASE WHEN st.width > 0 THEN CAST(floor((f.{col} - st.lo) / st.width) AS INTEGER) ELSE 0 END, st.b - 1) = g.bin)
    / NULLIF(st.n * ((CASE WHEN g.bin = st.b - 1 THEN st.hi ELSE st.lo + (g.bin + 1) * st.width END)
                     - (st.lo + g.bin * st.width)), 0) AS density
FROM (
  SELECT n, lo, hi, b, (hi - lo) / b AS width FROM (
    SELECT n, lo, hi,
      CASE WHEN n < 2 THEN 1 ELSE least(greatest(CAST(
        CASE WHEN h > 0 THEN ceil((hi - lo) / h) ELSE floor(sqrt(n)) END AS INTEGER), 1), 50) END AS b
    FROM (SELECT count({col}) AS n, min({col}) AS lo, max({col}) AS hi,
            2 * (quantile_cont({col}, 0.75) - quantile_cont({col}, 0.25)) / pow(count({col}), 1.0 / 3) AS h
          FROM frame) s0) s1
  WHERE n > 0) st, range(0, 50) g(bin)
WHERE g.bin < st.b
"""


FEATURE_HISTOGRAM_SQL = FRAME_CTES + "\nUNION ALL\n".join(_histogram(c) for c in ["turbulence_log", "rain_wind_log"])


def _density(col: str) -> str:
    return f"""
SELECT '{col}' AS feature, CAST(g.point AS INTEGER) AS point, st.x0 + g.point * st.step AS x,
  (SELECT avg(exp(-pow((st.x0 + g.point * st.step - f.{col}) / st.bw, 2) / 2) / (st.bw * sqrt(2 * pi())))
   FROM frame f WHERE f.{col} IS NOT NULL) AS density
FROM (
  SELECT bw, lo - 3 * bw AS x0, ((hi + 3 * bw) - (lo - 3 * bw)) / 99 AS step FROM (
    SELECT count({col}) AS n, min({col}) AS lo, max({col}) AS hi,
      stddev_samp({col}) * pow(count({col}), -0.2) AS bw, stddev_samp({col}) AS s
    FROM frame) s0
  WHERE n >= 2 AND s > 0) st, range(0, 100) g(point)
"""


FEATURE_DENSITY_SQL = FRAME_CTES + "\nUNION ALL\n".join(_density(c) for c in ["turbulence_log", "rain_wind_log"])

MISSING_VALUE_TREATMENT_SQL = SNAPSHOT_CTES + """
SELECT site, farm_id, turbine_id, inspected_on,
  coalesce(turbulence_sum, (SELECT avg(turbulence_sum) FROM snap)) AS turbulence_sum_filled,
  CAST(turbulence_sum IS NULL AS INTEGER) AS turbulence_sum_missing,
  coalesce(rain_wind_sum, (SELECT avg(rain_wind_sum) FROM snap)) AS rain_wind_sum_filled,
  CAST(rain_wind_sum IS NULL AS INTEGER) AS rain_wind_sum_missing,
  coalesce(CAST(age_days AS DOUBLE), (SELECT avg(age_days) FROM snap)) AS age_days_filled,
  CAST(age_days IS NULL AS INTEGER) AS age_days_missing
FROM snap
"""

ORDINAL_ENCODE_MODELS_SQL = SNAPSHOT_CTES + """
, cats AS (
  SELECT model_id, CAST(row_number() OVER (ORDER BY CAST(model_id AS VARCHAR)) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT model_id FROM snap WHERE model_id IS NOT NULL) c
)
SELECT s.site, s.farm_id, s.turbine_id, s.inspected_on, s.model_id,
  coalesce(c.code, CAST((SELECT count(*) FROM cats) AS INTEGER)) AS model_code
FROM snap s LEFT JOIN cats c ON s.model_id = c.model_id
"""

EXPOSURE_SEVERITY_CORRELATION_SQL = FRAME_CTES + """
, per AS (
  SELECT farm_id, count(*) AS rows,
    CASE WHEN count(*) >= 2 THEN corr(severity, rain_wind_log) END AS corr_rain_wind,
    CASE WHEN count(*) >= 2 THEN corr(severity, turbulence_log) END AS corr_turbulence,
    CASE WHEN count(*) >= 2 THEN corr(severity, age_days) END AS corr_age
  FROM frame GROUP BY GROUPING SETS ((farm_id), ())
)
SELECT farm_id, rows,
  CASE WHEN isnan(corr_rain_wind) THEN NULL ELSE corr_rain_wind END AS corr_rain_wind,
  CASE WHEN isnan(corr_turbulence) THEN NULL ELSE corr_turbulence END AS corr_turbulence,
  CASE WHEN isnan(corr_age) THEN NULL ELSE corr_age END AS corr_age,
  pow(CASE WHEN isnan(corr_rain_wind) THEN NULL ELSE corr_rain_wind END, 2) AS r2_rain_wind
FROM per
"""
