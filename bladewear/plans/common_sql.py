"""Shared common-table expressions of the reference SQL.

The reference SQL restates each published table as a plain, brute-force query (range joins
instead of running totals, per-reading joins instead of per-day factors) in a dialect that
DuckDB and Spark SQL both read, over views named like the landed tables. Tests run it in DuckDB
and compare with the Spark plan. Fragments here end without a trailing comma; compose them with
``WITH`` and commas.
"""

from __future__ import annotations


def nan_as_null(column: str) -> str:
    """SQL turning NaN into NULL.

    Written as a text comparison because DuckDB folds ``isnan`` to false from Parquet column
    statistics, which do not record NaN.
    """
    return f"CASE WHEN lower(CAST({column} AS VARCHAR)) = 'nan' THEN NULL ELSE {column} END"

# Readings: rows with a time, NaN as NULL (tested as text, see nan_as_null), the first-ingested copy per
# (turbine_id, ts); copies tied on ingested_at resolve to the most complete, then by value.
READINGS = """
readings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT turbine_id, site, farm_id, ts,
      CASE WHEN lower(CAST(temp_c AS VARCHAR)) = 'nan' THEN NULL ELSE temp_c END AS temp_c,
      CASE WHEN lower(CAST(wind_speed AS VARCHAR)) = 'nan' THEN NULL ELSE wind_speed END AS wind_speed,
      CASE WHEN lower(CAST(wind_speed_std AS VARCHAR)) = 'nan' THEN NULL ELSE wind_speed_std END AS wind_speed_std,
      CASE WHEN lower(CAST(rotor_rpm AS VARCHAR)) = 'nan' THEN NULL ELSE rotor_rpm END AS rotor_rpm,
      CASE WHEN lower(CAST(generator_rpm AS VARCHAR)) = 'nan' THEN NULL ELSE generator_rpm END AS generator_rpm,
      CASE WHEN lower(CAST(rainfall AS VARCHAR)) = 'nan' THEN NULL ELSE rainfall END AS rainfall,
      CASE WHEN lower(CAST(pitch_target AS VARCHAR)) = 'nan' THEN NULL ELSE pitch_target END AS pitch_target,
      CASE WHEN lower(CAST(pitch_1 AS VARCHAR)) = 'nan' THEN NULL ELSE pitch_1 END AS pitch_1,
      CASE WHEN lower(CAST(pitch_2 AS VARCHAR)) = 'nan' THEN NULL ELSE pitch_2 END AS pitch_2,
      CASE WHEN lower(CAST(pitch_3 AS VARCHAR)) = 'nan' THEN NULL ELSE pitch_3 END AS pitch_3,
      CASE WHEN lower(CAST(gear_oil_c AS VARCHAR)) = 'nan' THEN NULL ELSE gear_oil_c END AS gear_oil_c,
      CASE WHEN lower(CAST(wind_direction AS VARCHAR)) = 'nan' THEN NULL ELSE wind_direction END AS wind_direction,
      CASE WHEN lower(CAST(power_kw AS VARCHAR)) = 'nan' THEN NULL ELSE power_kw END AS power_kw,
      fault_code, ingested_at,
      row_number() OVER (PARTITION BY turbine_id, ts ORDER BY ingested_at,
        (site IS NULL)::INT + (farm_id IS NULL)::INT + (temp_c IS NULL)::INT + (wind_speed IS NULL)::INT
        + (wind_speed_std IS NULL)::INT + (rotor_rpm IS NULL)::INT + (generator_rpm IS NULL)::INT
        + (rainfall IS NULL)::INT + (pitch_target IS NULL)::INT + (pitch_1 IS NULL)::INT + (pitch_2 IS NULL)::INT
        + (pitch_3 IS NULL)::INT + (gear_oil_c IS NULL)::INT + (wind_direction IS NULL)::INT
        + (power_kw IS NULL)::INT + (fault_code IS NULL)::INT,
        site, farm_id, temp_c, wind_speed, wind_speed_std, rotor_rpm, generator_rpm, rainfall, pitch_target,
        pitch_1, pitch_2, pitch_3, gear_oil_c, wind_direction, power_kw, fault_code) AS rn
    FROM telemetry WHERE ts IS NOT NULL) r
  WHERE rn = 1
)"""

# The register, one row per turbine, with its model attributes and parsed commissioning date.
ASSETS = """
reg AS (
  SELECT DISTINCT ON (turbine_id) * FROM turbines ORDER BY turbine_id
),
models AS (
  SELECT DISTINCT ON (model_id) * FROM turbine_models ORDER BY model_id
),
assets AS (
  SELECT reg.turbine_id, reg.farm_id, reg.model_id, reg.oem_id,
    CASE WHEN regexp_full_match(trim(reg.cod_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(trim(reg.cod_date) AS DATE) END AS commissioned_on,
    models.rotor_diameter_m, models.hub_height_m, models.rated_kw
  FROM reg LEFT JOIN models ON reg.model_id = models.model_id
)"""

# Per-reading exposure, coded units: turbulence intensity and (rain + 1) * tip speed.
EXPOSURE = """
exposure AS (
  SELECT r.site, r.farm_id, r.turbine_id, r.ts, r.fault_code,
    coalesce(r.wind_speed, 0) AS wind_speed,
    coalesce(r.wind_speed_std, 0) / NULLIF(coalesce(r.wind_speed, 0), 0) AS turbulence,
    (coalesce(r.rainfall, 0) + 1) * coalesce(r.rotor_rpm, 0) * pi() * coalesce(a.rotor_diameter_m, 0) / 2 AS rain_wind
  FROM readings r LEFT JOIN assets a ON r.turbine_id = a.turbine_id
)"""

# Distinct defects, site normalised, severity on the common scale.
DEFECTS = """
ddef AS (
  SELECT DISTINCT ON (defect_id) * FROM defects ORDER BY defect_id
),
scales AS (
  SELECT DISTINCT ON (vendor, vendor_score) * FROM score_scales ORDER BY vendor, vendor_score
),
hdef AS (
  SELECT d.defect_id, upper(trim(d.site)) AS site, d.farm_id, d.turbine_id, d.inspected_on, d.blade,
    lower(trim(d.edge)) AS edge, lower(trim(d.cause)) AS cause,
    coalesce(d.severity, s.severity) AS severity, d.severity AS reported_severity, s.severity AS mapped_severity,
    d.vendor, d.vendor_score, d.defect_distance, d.notes, d.reported_at
  FROM ddef d LEFT JOIN scales s ON d.vendor = s.vendor AND d.vendor_score = s.vendor_score
)"""

# Inspections: kept defects (severity > 1, distance > 20) averaged per inspection.
INSPECTIONS = """
insp AS (
  SELECT site, farm_id, turbine_id, inspected_on, avg(severity) AS severity, count(*) AS defects
  FROM hdef
  WHERE inspected_on IS NOT NULL AND severity > 1 AND defect_distance > 20
  GROUP BY site, farm_id, turbine_id, inspected_on
)"""

# The fleet snapshot, by a range join of inspections to every earlier reading.
SNAPSHOT = """
hist AS (
  SELECT i.site, i.farm_id, i.turbine_id, i.inspected_on, i.severity,
    count(*) AS readings, sum(e.turbulence) AS turbulence_sum, sum(e.rain_wind) AS rain_wind_sum
  FROM insp i JOIN exposure e
    ON e.site = i.site AND e.turbine_id = i.turbine_id AND e.ts < CAST(i.inspected_on AS TIMESTAMP)
  GROUP BY i.site, i.farm_id, i.turbine_id, i.inspected_on, i.severity
),
snap AS (
  SELECT h.site, h.farm_id, h.turbine_id, h.inspected_on, h.severity, h.turbulence_sum, h.rain_wind_sum,
    a.oem_id, a.model_id, a.commissioned_on,
    CAST(date_diff('day', a.commissioned_on, h.inspected_on) AS INTEGER) AS age_days
  FROM hist h LEFT JOIN assets a ON h.turbine_id = a.turbine_id
)"""


def with_ctes(*fragments: str) -> str:
    """``WITH`` clause joining the given fragments."""
    return "WITH " + ",".join(f.strip("\n") for f in fragments) + "\n"


SNAPSHOT_CTES = with_ctes(READINGS, ASSETS, EXPOSURE, DEFECTS, INSPECTIONS, SNAPSHOT)
