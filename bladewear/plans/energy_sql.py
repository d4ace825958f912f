"""Reference SQL of the energy lost since the baseline, reading by reading."""

from bladewear.plans.common_sql import DEFECTS, INSPECTIONS
from bladewear.plans.telemetry_sql import FEATURE_CTES

EROSION_ENERGY_LOSS_SQL = FEATURE_CTES + "," + DEFECTS + "," + INSPECTIONS + """
, producing AS (
  SELECT f.turbine_id, f.model_id, f.wind_speed_bin, f.power_kw,
    f.ts >= min(f.ts) OVER (PARTITION BY f.turbine_id) + INTERVAL 365 DAY AS later
  FROM feat f JOIN readings r ON r.turbine_id = f.turbine_id AND r.ts = f.ts
  WHERE f.power_kw > 0 AND r.fault_code IS NULL AND f.model_id IN (SELECT model_id FROM turbine_models)
),
curve AS (SELECT model_id, wind_speed_bin, avg(power_kw) AS curve_kw FROM producing WHERE NOT later GROUP BY ALL),
gaps AS (SELECT p.*, c.curve_kw, c.curve_kw - p.power_kw AS gap FROM producing p JOIN curve c USING (model_id, wind_speed_bin)),
losses AS (
  SELECT turbine_id, model_id, count(*) FILTER (later) AS readings, avg(curve_kw) FILTER (later) AS expected_kw,
    avg(gap) FILTER (later) - avg(gap) FILTER (NOT later) AS drop_kw
  FROM gaps GROUP BY ALL
),
latest AS (
  SELECT turbine_id, inspected_on, avg(severity) AS severity FROM insp i
  WHERE inspected_on = (SELECT max(inspected_on) FROM insp j WHERE j.turbine_id = i.turbine_id) GROUP BY ALL
)
SELECT l.turbine_id, l.model_id, i.inspected_on, i.severity, l.readings, l.expected_kw, l.drop_kw, l.drop_kw / l.expected_kw AS loss_share
FROM losses l JOIN latest i USING (turbine_id) WHERE l.readings > 0
"""
