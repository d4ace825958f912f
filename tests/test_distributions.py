"""Stored monthly distributions: exact figures, bounded rank errors, and months added or replaced on their own."""

from __future__ import annotations

import os

import numpy as np
import pytest
from fleet_tables import assert_same_rows, oracle, scale_dir
from pyspark.sql import functions as F

from bladewear.operators.cleaning import TELEMETRY_MEASURES
from bladewear.plans.common_sql import READINGS, with_ctes
from bladewear.plans.distributions import lifetime_ranges, sensor_distribution_store_query, store_months
from bladewear.sources.tables import FleetTables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranges_are_exact_and_quantiles_within_one_percent(spark, scale):
    root = scale_dir(scale)
    readings = oracle(root, with_ctes(READINGS) + "SELECT * REPLACE (nullif(gear_oil_c, 999) AS gear_oil_c) FROM readings")
    rows = sensor_distribution_store_query(spark, root).collect()
    assert len(rows) == readings.site.nunique() * len(TELEMETRY_MEASURES)
    by_site = dict(list(readings.groupby("site")))
    for r in rows:
        values = np.sort(by_site[r.site][r.column_name].dropna().to_numpy())
        assert r.readings == len(values)
        if not len(values):
            assert (r.min_value, r.max_value, r.p05, r.p50, r.p95) == (None,) * 5
            continue
        assert (r.min_value, r.max_value) == (values[0], values[-1])
        for q, found in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            below, up_to = np.searchsorted(values, found, "left"), np.searchsorted(values, found, "right")
            assert up_to > below and below <= (q + 0.01) * len(values) and up_to >= (q - 0.01) * len(values)


def test_months_arrive_in_any_order_and_can_be_repeated(spark, tmp_path):
    telemetry = FleetTables(spark, scale_dir("sf0.001")).telemetry
    month = F.trunc(F.to_date("ts"), "month")
    months = sorted(r[0] for r in telemetry.select(month).distinct().collect() if r[0])
    exact = ["site", "column_name", "readings", "min_value", "max_value"]
    store_months(telemetry, f"{tmp_path}/once")
    want = lifetime_ranges(spark, f"{tmp_path}/once").select(*exact).toPandas()
    store = f"{tmp_path}/monthly"
    for m in [*months[::-1], months[0]]:
        store_months(telemetry.where(month == F.lit(m)), store)
    assert_same_rows(lifetime_ranges(spark, store).select(*exact).toPandas(), want, exact[:2])
    files = lambda m: sorted(os.listdir(f"{store}/month={m}"))
    before = {m: files(m) for m in months}
    store_months(telemetry.where(month == F.lit(months[0])), store)
    assert files(months[0]) != before[months[0]] and all(files(m) == before[m] for m in months[1:])
