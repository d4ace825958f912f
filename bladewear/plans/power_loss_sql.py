"""Reference SQL of the lasting power drop: both parts of every cut are measured from their own mean."""

from bladewear.plans.telemetry_sql import BASELINE_CTES

POWER_LOSS_ONSET_SQL = BASELINE_CTES + """
, series AS (
  SELECT turbine_id, CAST(ts AS DATE) AS day, avg(power_kw - baseline_kw) AS value
  FROM listed JOIN base USING (model_id, wind_speed_bin) WHERE ts >= DATE '2024-01-01' GROUP BY ALL
),
parts AS (
  SELECT c.turbine_id, c.day, count(*) AS n, var_pop(s.value) * count(*) AS s0,
    count(*) FILTER (s.day < c.day) AS k, count(*) FILTER (s.day >= c.day) AS l,
    avg(s.value) FILTER (s.day < c.day) AS before, avg(s.value) FILTER (s.day >= c.day) AS after,
    var_pop(s.value) FILTER (s.day < c.day) * k + var_pop(s.value) FILTER (s.day >= c.day) * l AS s1
  FROM series c JOIN series s USING (turbine_id) GROUP BY ALL
),
best AS (
  SELECT * FROM parts WHERE least(k, l) >= 2 AND 100 * least(k, l) >= 15 * n AND after < before
  QUALIFY row_number() OVER (PARTITION BY turbine_id ORDER BY round(s1, 6), day) = 1
)
SELECT t.turbine_id, t.days, CASE WHEN (s0 - s1) * (n - 2) > 12 * s1 THEN day END AS onset_on,
  CASE WHEN (s0 - s1) * (n - 2) > 12 * s1 THEN before - after END AS drop_kw
FROM (SELECT turbine_id, count(*) AS days FROM series GROUP BY turbine_id) t LEFT JOIN best USING (turbine_id)
"""
