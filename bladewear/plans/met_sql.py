"""Reference SQL of the met-mast tables, for tests."""

from __future__ import annotations

_MET = """
WITH m AS (SELECT DISTINCT ON (mast_id, ts) * FROM met ORDER BY mast_id, ts)
"""

MAST_ICING_DAILY_SQL = _MET + """
SELECT mast_id, CAST(ts AS DATE) AS day, min(farm_id) AS farm_id, count(*) AS records,
  count(*) FILTER (WHERE air_temp_c < 3 AND abs(wind_icefree - wind_80m) > 1) AS icing_records,
  count(*) FILTER (WHERE air_temp_c < 3 AND abs(wind_icefree - wind_80m) > 1) / 6.0 AS icing_hours
FROM m GROUP BY mast_id, CAST(ts AS DATE)
"""

MET_TURBULENCE_SHEAR_SQL = _MET + """
SELECT mast_id, ts, farm_id, wind_80m_std / NULLIF(wind_80m, 0) AS turbulence_met,
  CASE WHEN wind_80m > 0 AND wind_40m > 0 THEN ln(wind_80m / wind_40m) / ln(2.0) END AS shear
FROM m
"""
