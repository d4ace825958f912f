"""Rain curtailment against reference SQL, and its laws."""

from __future__ import annotations

import itertools

import pytest
from fleet_tables import check_against_sql, scale_dir

from bladewear.plans.curtailment import rain_curtailment_tradeoff_query
from bladewear.plans.curtailment_sql import RAIN_CURTAILMENT_TRADEOFF_SQL


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    root = scale_dir(scale)
    check_against_sql(rain_curtailment_tradeoff_query(spark, root), root, RAIN_CURTAILMENT_TRADEOFF_SQL, ["farm_id", "rainfall"])


def test_shares_only_grow_with_lighter_rain_up_to_all_exposure(spark, sf001):
    rows = sorted(rain_curtailment_tradeoff_query(spark, sf001).collect(), key=lambda r: (r.farm_id, -r.rainfall))
    for _, farm in itertools.groupby(rows, key=lambda r: r.farm_id):
        farm = list(farm)
        for heavier, lighter in itertools.pairwise(farm):
            assert heavier.readings < lighter.readings
            assert (heavier.exposure_avoided or 0) <= (lighter.exposure_avoided or 0) and (heavier.energy_lost or 0) <= (lighter.energy_lost or 0)
        assert farm[-1].exposure_avoided in (1.0, None) and (farm[-1].energy_lost or 0) <= 1
