"""Reference SQL of the ingest, asset and data-quality tables, for tests."""

from __future__ import annotations

from bladewear.plans.common_sql import ASSETS, DEFECTS, READINGS, with_ctes
from bladewear.plans.profiling_sql import FRAME_CTES

TELEMETRY_INGEST_SQL = with_ctes(READINGS) + """
SELECT turbine_id, site, farm_id, ts, temp_c, wind_speed, wind_speed_std, rotor_rpm, generator_rpm, rainfall,
  pitch_target, pitch_1, pitch_2, pitch_3, CASE WHEN gear_oil_c = 999 THEN NULL ELSE gear_oil_c END AS gear_oil_c,
  wind_direction, power_kw, fault_code, ingested_at
FROM readings WHERE turbine_id IN (SELECT turbine_id FROM turbines)
"""

DEFECTS_INGEST_SQL = with_ctes(DEFECTS) + """
SELECT defect_id, site, farm_id, turbine_id, inspected_on, blade, edge, cause, CAST(severity AS INTEGER) AS severity,
  vendor, vendor_score, defect_distance, notes, reported_at
FROM hdef
WHERE inspected_on IS NOT NULL AND severity IS NOT NULL AND turbine_id IN (SELECT turbine_id FROM turbines)
"""

ASSET_REGISTER_LOAD_SQL = with_ctes(ASSETS) + """
SELECT a.turbine_id, a.farm_id, f.site, f.elevation_m, a.model_id, a.oem_id, a.commissioned_on,
  a.rotor_diameter_m, a.hub_height_m, a.rated_kw
FROM assets a LEFT JOIN (SELECT DISTINCT ON (farm_id) * FROM farms ORDER BY farm_id) f ON a.farm_id = f.farm_id
"""

MAST_TABLES = ["farms", "turbine_models", "score_scales", "turbines", "telemetry", "defects", "met", "storms"]

REFERENTIAL_INTEGRITY_REPORT_SQL = """
SELECT 'telemetry.turbine_id' AS check_name, count(*) AS orphan_rows, count(DISTINCT turbine_id) AS orphan_values
FROM telemetry WHERE turbine_id NOT IN (SELECT turbine_id FROM turbines WHERE turbine_id IS NOT NULL)
UNION ALL
SELECT 'defects.turbine_id', count(*), count(DISTINCT turbine_id)
FROM defects WHERE turbine_id NOT IN (SELECT turbine_id FROM turbines WHERE turbine_id IS NOT NULL)
UNION ALL
SELECT 'turbines.model_id', count(*), count(DISTINCT model_id)
FROM turbines WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT model_id FROM turbine_models WHERE model_id IS NOT NULL)
UNION ALL
SELECT 'defects.vendor_score', count(*), count(DISTINCT (vendor, vendor_score))
FROM defects d WHERE NOT EXISTS (SELECT 1 FROM score_scales s WHERE s.vendor = d.vendor AND s.vendor_score = d.vendor_score)
UNION ALL
SELECT 'turbines.farm_id', count(*), count(DISTINCT farm_id) FROM turbines
WHERE NOT EXISTS (SELECT 1 FROM farms f WHERE f.farm_id = turbines.farm_id)
UNION ALL
SELECT 'telemetry.farm_id', count(*), count(DISTINCT farm_id) FROM telemetry
WHERE NOT EXISTS (SELECT 1 FROM farms f WHERE f.farm_id = telemetry.farm_id)
UNION ALL
SELECT 'defects.farm_id', count(*), count(DISTINCT farm_id) FROM defects
WHERE NOT EXISTS (SELECT 1 FROM farms f WHERE f.farm_id = defects.farm_id)
UNION ALL
SELECT 'met.farm_id', count(*), count(DISTINCT farm_id) FROM met
WHERE NOT EXISTS (SELECT 1 FROM farms f WHERE f.farm_id = met.farm_id)
UNION ALL
SELECT 'storms.farm_id', count(*), count(DISTINCT farm_id) FROM storms
WHERE NOT EXISTS (SELECT 1 FROM farms f WHERE f.farm_id = storms.farm_id)
UNION ALL
SELECT 'defects.register_farm', count(*), count(DISTINCT d.turbine_id)
FROM defects d JOIN (SELECT DISTINCT ON (turbine_id) * FROM turbines ORDER BY turbine_id) r ON r.turbine_id = d.turbine_id
WHERE d.farm_id <> r.farm_id
"""

CLEANING_ROW_COUNTS_SQL = FRAME_CTES + """
, without AS (
  SELECT * FROM insp i WHERE NOT EXISTS (
    SELECT 1 FROM readings r WHERE r.site = i.site AND r.turbine_id = i.turbine_id
      AND r.ts < CAST(i.inspected_on AS TIMESTAMP))
)
SELECT 'telemetry_landed' AS stage, count(*) AS row_count FROM telemetry
UNION ALL SELECT 'telemetry_with_ts', count(*) FROM telemetry WHERE ts IS NOT NULL
UNION ALL SELECT 'telemetry_readings', count(*) FROM readings
UNION ALL SELECT 'defects_landed', count(*) FROM defects
UNION ALL SELECT 'defects_distinct', count(*) FROM ddef
UNION ALL SELECT 'defects_kept', count(*) FROM hdef WHERE severity > 1 AND defect_distance > 20
UNION ALL SELECT 'inspections', count(*) FROM insp
UNION ALL SELECT 'snapshot', count(*) FROM snap
UNION ALL SELECT 'without_history', count(*) FROM without
UNION ALL SELECT 'model_frame', count(*) FROM frame
"""


def _profile(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for col, is_double in columns:
        miss = f"{col} IS NULL" + (f" OR lower(CAST({col} AS VARCHAR)) = 'nan'" if is_double else "")
        parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS row_count, "
                     f"count(*) FILTER (WHERE {miss}) AS null_count, "
                     f"count(*) FILTER (WHERE {miss}) / count(*) AS null_share FROM {table}")
    return "\nUNION ALL\n".join(parts)


def _null_profile_sql() -> str:
    from pyspark.sql import types as T

    from bladewear.sources import schemas

    parts = []
    for name in MAST_TABLES:
        fields = schemas.LANDED[name].fields
        parts.append(_profile(name, [(f.name, isinstance(f.dataType, T.DoubleType)) for f in fields]))
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

