"""Reference SQL of the filled rainfall: every pair of farms is ranked anew for every date."""

from bladewear.plans.common_sql import READINGS, nan_as_null, with_ctes

RAINFALL_GAP_FILL_SQL = with_ctes(READINGS) + f"""
, gauge AS (SELECT farm_id, CAST(ts AS DATE) AS day, avg(rainfall) AS rain FROM readings GROUP BY ALL),
records AS (SELECT DISTINCT ON (mast_id, ts) * FROM met ORDER BY mast_id, ts),
mast AS (SELECT farm_id, CAST(ts AS DATE) AS day, avg({nan_as_null('precipitation')}) AS rain FROM records GROUP BY ALL),
daily AS (
  SELECT farm_id, day, coalesce(g.rain, m.rain) AS rain FROM gauge g FULL JOIN mast m USING (farm_id, day)
),
valued AS (SELECT * FROM daily WHERE rain IS NOT NULL),
sheet AS (SELECT DISTINCT ON (farm_id) * FROM farms ORDER BY farm_id),
pairs AS (
  SELECT a.farm_id, b.farm_id AS other, round(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))), 6) AS km
  FROM sheet a JOIN sheet b ON a.farm_id <> b.farm_id
),
nearest AS (
  SELECT p.farm_id, v.day, v.farm_id AS source, v.rain
  FROM pairs p JOIN valued v ON v.farm_id = p.other
  QUALIFY row_number() OVER (PARTITION BY p.farm_id, v.day ORDER BY p.km, p.other) = 1
)
SELECT r.turbine_id, r.ts, r.farm_id, coalesce(r.rainfall, v.rain, n.rain) AS rainfall,
  CASE WHEN r.rainfall IS NULL THEN CASE WHEN v.rain IS NULL THEN n.source ELSE r.farm_id END END AS source_farm_id
FROM readings r
LEFT JOIN valued v ON v.farm_id = r.farm_id AND v.day = CAST(r.ts AS DATE)
LEFT JOIN nearest n ON n.farm_id = r.farm_id AND n.day = CAST(r.ts AS DATE)
"""
