"""Reference SQL of the snapshot tables (brute-force range joins), for tests."""

from __future__ import annotations

from bladewear.plans.common_sql import (ASSETS, DEFECTS, EXPOSURE, INSPECTIONS, READINGS, SNAPSHOT,
                                        SNAPSHOT_CTES, with_ctes)

FLEET_SNAPSHOT_SQL = SNAPSHOT_CTES + "SELECT * FROM snap"

INSPECTIONS_WITHOUT_HISTORY_SQL = with_ctes(READINGS, DEFECTS, INSPECTIONS) + """
SELECT i.site, i.farm_id, i.turbine_id, i.inspected_on, i.severity,
  (SELECT min(r.ts) FROM readings r WHERE r.site = i.site AND r.turbine_id = i.turbine_id) AS first_reading_ts
FROM insp i
WHERE NOT EXISTS (
  SELECT 1 FROM readings r
  WHERE r.site = i.site AND r.turbine_id = i.turbine_id AND r.ts < CAST(i.inspected_on AS TIMESTAMP))
"""

DAILY_EXPOSURE_SQL = with_ctes(READINGS, ASSETS, EXPOSURE) + """
SELECT site, farm_id, turbine_id, CAST(ts AS DATE) AS day, count(*) AS readings,
  sum(turbulence) AS turbulence_sum, sum(rain_wind) AS rain_wind_sum
FROM exposure GROUP BY site, farm_id, turbine_id, CAST(ts AS DATE)
"""

SERVICE_INTERVAL_SNAPSHOT_SQL = with_ctes(READINGS, ASSETS, EXPOSURE, DEFECTS, INSPECTIONS) + """
, hist AS (
  SELECT i.site, i.farm_id, i.turbine_id, i.inspected_on, i.severity,
    sum(e.turbulence) AS turbulence_sum, sum(e.rain_wind) AS rain_wind_sum
  FROM insp i
  JOIN exposure e ON e.site = i.site AND e.turbine_id = i.turbine_id AND e.ts < CAST(i.inspected_on AS TIMESTAMP)
  LEFT JOIN assets a0 ON a0.turbine_id = i.turbine_id
  WHERE a0.commissioned_on IS NULL OR e.ts >= CAST(a0.commissioned_on AS TIMESTAMP)
  GROUP BY i.site, i.farm_id, i.turbine_id, i.inspected_on, i.severity
)
SELECT h.site, h.farm_id, h.turbine_id, h.inspected_on, h.severity, h.turbulence_sum, h.rain_wind_sum,
  a.oem_id, a.model_id, a.commissioned_on,
  CAST(date_diff('day', a.commissioned_on, h.inspected_on) AS INTEGER) AS age_days
FROM hist h LEFT JOIN assets a ON h.turbine_id = a.turbine_id
"""

# Physical units: tip speed in m/s (rpm * pi * d / 60) and rain-wind as rain times tip speed.
_PHYSICAL_EXPOSURE = EXPOSURE.replace(
    "(coalesce(r.rainfall, 0) + 1) * coalesce(r.rotor_rpm, 0) * pi() * coalesce(a.rotor_diameter_m, 0) / 2",
    "coalesce(r.rainfall, 0) * coalesce(r.rotor_rpm, 0) * pi() * coalesce(a.rotor_diameter_m, 0) / 60")

FLEET_SNAPSHOT_PHYSICAL_UNITS_SQL = with_ctes(READINGS, ASSETS, _PHYSICAL_EXPOSURE, DEFECTS, INSPECTIONS,
                                              SNAPSHOT) + "SELECT * FROM snap"
