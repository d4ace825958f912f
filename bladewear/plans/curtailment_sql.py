"""Reference SQL of the rain curtailment table."""

from __future__ import annotations

from bladewear.plans.common_sql import ASSETS, READINGS, with_ctes

RAIN_CURTAILMENT_TRADEOFF_SQL = with_ctes(READINGS, ASSETS) + """,
wet AS (
  SELECT r.farm_id, r.rainfall, greatest(coalesce(r.power_kw, 0), 0) AS energy,
    r.rainfall * coalesce(r.rotor_rpm, 0) * pi() * coalesce(a.rotor_diameter_m, 0) / 60 AS exposure
  FROM readings r JOIN assets a ON r.turbine_id = a.turbine_id
  WHERE r.rainfall >= 0 AND a.model_id IN (SELECT model_id FROM turbine_models)
),
total AS (SELECT farm_id, sum(exposure) AS exposure, sum(energy) AS energy FROM wet GROUP BY farm_id),
level AS (SELECT farm_id, rainfall, count(*) AS readings, sum(exposure) AS exposure, sum(energy) AS energy FROM wet GROUP BY farm_id, rainfall)
SELECT l.farm_id, l.rainfall, CAST(sum(l.readings) OVER heavier AS BIGINT) AS readings,
  sum(l.exposure) OVER heavier / NULLIF(t.exposure, 0) AS exposure_avoided,
  sum(l.energy) OVER heavier / NULLIF(t.energy, 0) AS energy_lost
FROM level l JOIN total t ON l.farm_id = t.farm_id
WHERE l.rainfall > 0
WINDOW heavier AS (PARTITION BY l.farm_id ORDER BY l.rainfall DESC)
"""
