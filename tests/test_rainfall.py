"""Filled rainfall against reference SQL, and by hand for ties, unlisted farms and dates without any value."""

from __future__ import annotations

import datetime

import pytest
from fleet_tables import check_against_sql, scale_dir
from pyspark.sql import functions as F

from bladewear.plans.rainfall import daily_rain, great_circle_km, neighbours, rain_sources, rainfall_gap_fill_query
from bladewear.plans.rainfall_sql import RAINFALL_GAP_FILL_SQL

FARMS = "farm_id int, latitude double, longitude double"
MET = "farm_id int, mast_id long, ts timestamp_ntz, precipitation double"
DAY, NEXT = datetime.date(2024, 5, 1), datetime.date(2024, 5, 2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    root = scale_dir(scale)
    rows = check_against_sql(rainfall_gap_fill_query(spark, root), root, RAINFALL_GAP_FILL_SQL, ["turbine_id", "ts"])
    borrowed = rows[rows.source_farm_id.notna()]
    assert (borrowed.source_farm_id != borrowed.farm_id).any() and (borrowed.source_farm_id == borrowed.farm_id).any()


def test_distance_of_a_quarter_of_the_equator(spark):
    row = spark.range(1).select(great_circle_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(90.0)).alias("km")).first()
    assert abs(row.km - 6371 * 3.14159265358979 / 2) < 1e-5


def test_neighbours_are_ranked_with_ties_to_the_smaller_farm(spark):
    farms = spark.createDataFrame([(4, 10.0, 0.0), (2, 0.0, 1.0), (3, 0.0, -1.0), (1, 0.0, 0.0), (5, None, 0.0), (1, 0.0, 0.0)], FARMS)
    assert {r.farm_id: r.nearest for r in neighbours(farms).collect()} == {1: [2, 3, 4], 2: [1, 3, 4], 3: [1, 2, 4], 4: [1, 2, 3]}


def test_rain_comes_from_the_own_gauge_the_own_mast_or_the_nearest_farm(spark):
    farms = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1.0), (3, 0.0, -1.0), (4, 0.0, 5.0)], FARMS)
    at = datetime.datetime.combine(DAY, datetime.time(12))
    readings = spark.createDataFrame(
        [(1, DAY, None), (2, DAY, 2.0), (2, DAY, None), (2, DAY, 4.0), (3, DAY, 7.0), (4, DAY, None), (9, DAY, None), (8, DAY, 5.0), (1, NEXT, None)],
        "farm_id int, day date, rainfall double")
    # Farm 4 has a mast, one of whose records came twice; farm 8 is not listed.
    met = spark.createDataFrame([(4, 1, at, 1.0), (4, 1, at, 1.0), (4, 1, at + datetime.timedelta(hours=1), 4.0), (2, 2, at, 99.0)], MET)
    got = {(r.farm_id, r.day): (r.filled_rain, r.source_farm_id) for r in rain_sources(daily_rain(readings, met), farms).collect()}
    assert got == {(1, DAY): (3.0, 2), (2, DAY): (3.0, 2), (3, DAY): (7.0, 3), (4, DAY): (2.5, 4), (8, DAY): (5.0, 8),
                   (9, DAY): (None, None), (1, NEXT): (None, None)}
