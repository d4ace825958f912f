"""Reference SQL of the inspection-report tables, for tests."""

from __future__ import annotations

from bladewear.plans.common_sql import ASSETS, DEFECTS, INSPECTIONS, with_ctes

_D = with_ctes(DEFECTS)

EROSION_DEFECTS_SQL = _D + """
SELECT defect_id, site, farm_id, turbine_id, inspected_on, severity, defect_distance
FROM hdef WHERE severity > 1 AND defect_distance > 20
"""

INSPECTION_SEVERITY_SQL = with_ctes(DEFECTS, INSPECTIONS) + "SELECT * FROM insp"

INSPECTED_SITES_SQL = _D + """
SELECT site, count(*) AS defects,
  count(DISTINCT (turbine_id, inspected_on)) FILTER (WHERE inspected_on IS NOT NULL) AS inspections,
  count(DISTINCT turbine_id) AS turbines
FROM hdef GROUP BY site
"""

SEVERITY_DISTRIBUTION_SQL = _D + """
, counts AS (
  SELECT g.severity, count(h.defect_id) AS defects
  FROM (SELECT unnest([1, 2, 3, 4, 5]) AS severity) g LEFT JOIN hdef h ON h.severity = g.severity
  GROUP BY g.severity
)
SELECT CAST(severity AS INTEGER) AS severity, defects,
  defects / NULLIF(sum(defects) OVER (), 0) AS share
FROM counts
"""

FLEET_COVERAGE_SQL = with_ctes(ASSETS) + """
SELECT f.farm_id, f.site,
  (SELECT count(DISTINCT turbine_id) FROM reg WHERE reg.farm_id = f.farm_id) AS registered,
  (SELECT count(DISTINCT defect_id) FROM defects d WHERE d.farm_id = f.farm_id) AS defects,
  (SELECT count(DISTINCT reg.turbine_id) FROM reg WHERE reg.farm_id = f.farm_id
     AND reg.turbine_id IN (SELECT turbine_id FROM defects WHERE inspected_on IS NOT NULL)) AS inspected,
  (SELECT count(DISTINCT reg.turbine_id) FROM reg WHERE reg.farm_id = f.farm_id
     AND reg.turbine_id IN (SELECT turbine_id FROM defects WHERE inspected_on IS NOT NULL))
    / NULLIF((SELECT count(DISTINCT turbine_id) FROM reg WHERE reg.farm_id = f.farm_id), 0) AS inspected_share
FROM (SELECT DISTINCT ON (farm_id) * FROM farms ORDER BY farm_id) f
"""

DEFECT_LOCATION_HISTOGRAM_SQL = _D + """
SELECT CAST(floor(defect_distance / 5) AS INTEGER) AS band, floor(defect_distance / 5) * 5.0 AS lower_m,
  floor(defect_distance / 5) * 5.0 + 5.0 AS upper_m, count(*) AS defects, avg(severity) AS mean_severity
FROM hdef WHERE defect_distance IS NOT NULL GROUP BY floor(defect_distance / 5)
"""

TURBINE_SEVERITY_MIX_SQL = _D + """
SELECT turbine_id, min(farm_id) AS farm_id,
  count(*) FILTER (WHERE severity = 1) AS sev_1, count(*) FILTER (WHERE severity = 2) AS sev_2,
  count(*) FILTER (WHERE severity = 3) AS sev_3, count(*) FILTER (WHERE severity = 4) AS sev_4,
  count(*) FILTER (WHERE severity = 5) AS sev_5,
  count(*) FILTER (WHERE severity BETWEEN 1 AND 5) AS total
FROM hdef WHERE severity IS NOT NULL GROUP BY turbine_id
HAVING count(*) FILTER (WHERE severity BETWEEN 1 AND 5) > 0
"""

LEADING_EDGE_DEFECTS_SQL = with_ctes(ASSETS, DEFECTS) + """
SELECT h.defect_id, h.turbine_id, h.inspected_on, h.severity, h.defect_distance,
  h.defect_distance / (a.rotor_diameter_m / 2) AS span_fraction
FROM hdef h JOIN assets a ON a.turbine_id = h.turbine_id
WHERE h.edge = 'leading' AND h.cause <> 'lightning' AND h.severity > 1
  AND h.defect_distance / (a.rotor_diameter_m / 2) >= 0.5
"""

HARMONIZE_SCORES_SQL = _D + """
SELECT defect_id, vendor, vendor_score, mapped_severity, reported_severity,
  mapped_severity = reported_severity AS agrees
FROM hdef
"""

DEFECT_SEVERITY_CLASSES_SQL = _D + """
SELECT defect_id, severity,
  CASE severity WHEN 1 THEN 'cosmetic' WHEN 2 THEN 'spotting' WHEN 3 THEN 'gel coat' WHEN 4 THEN 'fibreglass'
    WHEN 5 THEN 'structural' END AS damage_class,
  severity >= 3 AS affects_output, severity > 3 AS needs_review
FROM hdef
"""

HUMAN_REVIEW_QUEUE_SQL = _D + """
SELECT site, farm_id, turbine_id, inspected_on, count(*) AS severe_defects, max(severity) AS max_severity,
  count(*) FILTER (WHERE severity = 5) AS structural, min(reported_at) AS first_reported_at
FROM hdef WHERE inspected_on IS NOT NULL AND severity > 3
GROUP BY site, farm_id, turbine_id, inspected_on
"""

VENDOR_SEVERITY_COMPARISON_SQL = _D + """
, graded AS (SELECT * FROM hdef WHERE severity IS NOT NULL),
grid AS (
  SELECT v.vendor, s.severity FROM (SELECT DISTINCT vendor FROM graded) v,
    (SELECT unnest([1, 2, 3, 4, 5]) AS severity) s
)
SELECT g.vendor, CAST(g.severity AS INTEGER) AS severity, count(x.defect_id) AS defects,
  count(x.defect_id) / (SELECT count(*) FROM graded y WHERE y.vendor = g.vendor) AS share,
  avg(x.defect_distance) AS mean_distance
FROM grid g LEFT JOIN graded x ON x.vendor = g.vendor AND x.severity = g.severity
GROUP BY g.vendor, g.severity
"""

FARM_SEVERITY_SUMMARY_SQL = with_ctes(DEFECTS, INSPECTIONS) + """
SELECT farm_id, count(*) AS inspections, count(DISTINCT turbine_id) AS turbines, avg(severity) AS mean_severity,
  max(severity) AS max_severity, avg(CASE WHEN severity >= 3 THEN 1.0 ELSE 0.0 END) AS severe_share
FROM insp GROUP BY farm_id
"""
