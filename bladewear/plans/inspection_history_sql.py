"""Reference SQL of the per-inspection history tables (brute-force range joins), for tests."""

from __future__ import annotations

from bladewear.plans.common_sql import SNAPSHOT_CTES

_EARLIER = """
FROM snap s JOIN exposure e
  ON e.site = s.site AND e.turbine_id = s.turbine_id AND e.ts < CAST(s.inspected_on AS TIMESTAMP)
GROUP BY s.site, s.farm_id, s.turbine_id, s.inspected_on
"""

TIME_IN_STRESS_SQL = SNAPSHOT_CTES + """
SELECT s.site, s.farm_id, s.turbine_id, s.inspected_on, count(*) AS readings,
  count(*) FILTER (WHERE e.wind_speed >= 15 OR e.turbulence >= 0.25) AS stress_readings,
  count(*) FILTER (WHERE e.wind_speed >= 15 OR e.turbulence >= 0.25) / 6.0 AS stress_hours
""" + _EARLIER

HIGH_WIND_RAIN_EXPOSURE_SQL = SNAPSHOT_CTES + """
SELECT s.site, s.farm_id, s.turbine_id, s.inspected_on,
  count(*) FILTER (WHERE e.wind_speed >= 12) AS high_wind_readings,
  coalesce(sum(e.rain_wind) FILTER (WHERE e.wind_speed >= 12), 0) AS rain_wind_high_sum
""" + _EARLIER

FAULT_COUNTS_BEFORE_INSPECTION_SQL = SNAPSHOT_CTES + """
SELECT s.site, s.farm_id, s.turbine_id, s.inspected_on,
  count(e.fault_code) AS fault_readings, count(DISTINCT e.fault_code) AS fault_codes,
  count(e.fault_code) / 6.0 AS fault_hours
""" + _EARLIER

_STORMS = """
, storm AS (
  SELECT farm_id, CASE WHEN lower(trim(kind)) = 'sand' THEN 'dust' ELSE lower(trim(kind)) END AS kind,
    started_at, ended_at
  FROM storms WHERE started_at IS NOT NULL
),
storm_exp AS (
  SELECT s.site, s.farm_id, s.turbine_id, s.inspected_on,
    count(*) FILTER (WHERE st.kind = 'hail') AS hail_storms,
    count(*) FILTER (WHERE st.kind = 'dust') AS dust_storms,
    coalesce(sum(date_diff('microsecond', st.started_at,
      least(coalesce(st.ended_at, CAST(s.inspected_on AS TIMESTAMP)), CAST(s.inspected_on AS TIMESTAMP)))) / 3.6e9, 0)
      AS storm_hours
  FROM snap s LEFT JOIN storm st ON st.farm_id = s.farm_id AND st.started_at < CAST(s.inspected_on AS TIMESTAMP)
  GROUP BY s.site, s.farm_id, s.turbine_id, s.inspected_on
)
"""

STORM_EXPOSURE_SQL = SNAPSHOT_CTES + _STORMS + "SELECT * FROM storm_exp"

INSPECTION_FEATURE_TABLE_SQL = SNAPSHOT_CTES + _STORMS + """
, hist2 AS (
  SELECT s.site, s.farm_id, s.turbine_id, s.inspected_on,
    count(*) FILTER (WHERE e.wind_speed >= 15 OR e.turbulence >= 0.25) / 6.0 AS stress_hours,
    coalesce(sum(e.rain_wind) FILTER (WHERE e.wind_speed >= 12), 0) AS rain_wind_high_sum,
    count(e.fault_code) AS fault_readings
""" + _EARLIER + """
)
SELECT s.site, s.farm_id, s.turbine_id, s.inspected_on, s.severity, s.turbulence_sum, s.rain_wind_sum,
  s.age_days, s.model_id, h.stress_hours, h.rain_wind_high_sum, h.fault_readings,
  st.hail_storms, st.dust_storms, st.storm_hours
FROM snap s
JOIN hist2 h USING (site, farm_id, turbine_id, inspected_on)
JOIN storm_exp st USING (site, farm_id, turbine_id, inspected_on)
"""

EXPOSURE_BETWEEN_INSPECTIONS_SQL = SNAPSHOT_CTES + """
, prev AS (
  SELECT s.*, (SELECT max(p.inspected_on) FROM snap p
               WHERE p.site = s.site AND p.turbine_id = s.turbine_id AND p.inspected_on < s.inspected_on)
    AS previous_inspected_on
  FROM snap s
),
prev_sev AS (
  SELECT q.site, q.farm_id, q.turbine_id, q.inspected_on, arg_max(p.severity, p.farm_id) AS prev_severity
  FROM prev q JOIN snap p
    ON p.site = q.site AND p.turbine_id = q.turbine_id AND p.inspected_on = q.previous_inspected_on
  GROUP BY q.site, q.farm_id, q.turbine_id, q.inspected_on
),
interval AS (
  SELECT q.site, q.farm_id, q.turbine_id, q.inspected_on,
    sum(e.turbulence) AS turbulence_interval, sum(e.rain_wind) AS rain_wind_interval
  FROM prev q JOIN exposure e
    ON e.site = q.site AND e.turbine_id = q.turbine_id AND e.ts < CAST(q.inspected_on AS TIMESTAMP)
   AND (q.previous_inspected_on IS NULL OR e.ts >= CAST(q.previous_inspected_on AS TIMESTAMP))
  GROUP BY q.site, q.farm_id, q.turbine_id, q.inspected_on
)
SELECT q.site, q.farm_id, q.turbine_id, q.inspected_on, q.previous_inspected_on,
  q.severity - ps.prev_severity AS severity_change, i.turbulence_interval, i.rain_wind_interval
FROM prev q
LEFT JOIN prev_sev ps USING (site, farm_id, turbine_id, inspected_on)
LEFT JOIN interval i USING (site, farm_id, turbine_id, inspected_on)
"""

LATEST_INSPECTION_PER_TURBINE_SQL = SNAPSHOT_CTES + """
SELECT turbine_id, site, farm_id, inspected_on, severity, turbulence_sum, rain_wind_sum, oem_id, model_id,
  commissioned_on, age_days, inspections
FROM (
  SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY inspected_on DESC, site, farm_id) AS rn,
    count(*) OVER (PARTITION BY turbine_id) AS inspections
  FROM snap) x
WHERE rn = 1
"""

PREVIEW_SNAPSHOT_SQL = SNAPSHOT_CTES + """
SELECT * FROM snap ORDER BY site, farm_id, turbine_id, inspected_on LIMIT 5
"""

WEAR_RATE_SQL = SNAPSHOT_CTES + """
, per_day AS (
  SELECT turbine_id, inspected_on, avg(severity) AS sev FROM snap GROUP BY turbine_id, inspected_on
),
last_day AS (
  SELECT turbine_id, arg_max(sev, inspected_on) AS last_severity, max(inspected_on) AS last_inspected_on,
    count(*) AS dates
  FROM per_day GROUP BY turbine_id
),
fit AS (
  SELECT turbine_id, count(*) AS inspections,
    regr_slope(severity, CAST(date_diff('day', DATE '1970-01-01', inspected_on) AS DOUBLE)) AS slope_per_day,
    regr_intercept(severity, CAST(date_diff('day', DATE '1970-01-01', inspected_on) AS DOUBLE)) AS intercept
  FROM snap GROUP BY turbine_id
)
SELECT f.turbine_id, f.inspections, f.slope_per_day, f.intercept, l.last_inspected_on, l.last_severity,
  CASE WHEN l.last_severity >= 4 THEN 0.0
       WHEN f.slope_per_day > 0 THEN (4 - l.last_severity) / f.slope_per_day END AS days_to_limit
FROM fit f JOIN last_day l USING (turbine_id)
WHERE l.dates >= 2
"""

FATIGUE_AS_OF_SQL = SNAPSHOT_CTES + """
SELECT a.turbine_id, DATE '2025-01-01' AS as_of, a.farm_id, count(*) AS readings,
  sum(e.turbulence) AS turbulence_sum, sum(e.rain_wind) AS rain_wind_sum, min(e.ts) AS first_ts, max(e.ts) AS last_ts
FROM assets a JOIN exposure e ON e.turbine_id = a.turbine_id AND e.ts < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY a.turbine_id, a.farm_id
"""
