"""Reference SQL of the gap-filled exposure: every slot of every day, filled one by one."""

from bladewear.plans.common_sql import ASSETS, EXPOSURE, READINGS, with_ctes

EXPOSURE_GAP_FILL_SQL = with_ctes(READINGS, ASSETS, EXPOSURE) + """
, slots AS (
  SELECT turbine_id, CAST(ts AS DATE) AS day, (hour(ts) * 60 + minute(ts)) // 10 AS slot, avg(rain_wind) AS value
  FROM exposure GROUP BY ALL
),
days AS (
  SELECT turbine_id, CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM slots GROUP BY turbine_id
),
monthly AS (SELECT turbine_id, date_trunc('month', day) AS month, avg(value) AS usual FROM slots GROUP BY ALL),
overall AS (SELECT turbine_id, avg(value) AS usual FROM slots GROUP BY ALL),
daily AS (
  SELECT d.turbine_id, d.day, count(s.value) AS observed_slots, coalesce(sum(s.value), 0) AS rain_wind_observed,
    sum(coalesce(s.value, m.usual, o.usual)) AS rain_wind_filled
  FROM days d CROSS JOIN range(144) AS g(slot)
  LEFT JOIN slots s ON s.turbine_id = d.turbine_id AND s.day = d.day AND s.slot = g.slot
  LEFT JOIN monthly m ON m.turbine_id = d.turbine_id AND m.month = date_trunc('month', d.day)
  LEFT JOIN overall o ON o.turbine_id = d.turbine_id
  GROUP BY d.turbine_id, d.day
)
SELECT *, sum(rain_wind_filled) OVER (PARTITION BY turbine_id ORDER BY day) AS rain_wind_total FROM daily
"""
