"""Exact quantiles against numpy, with repeated values, empty columns and many partitions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from bladewear.operators import quantiles as qt


@pytest.mark.parametrize("partitions", [1, 13])
def test_quantiles_match_sorting(spark, partitions):
    rng = random.Random(3)
    vals = [rng.choice([1.0, 2.5, 2.5, 7.0]) if i % 5 == 0 else rng.gauss(10, 4) for i in range(3000)] + [None] * 17
    other = [float(rng.randint(0, 3)) if i % 3 else None for i in range(len(vals))]
    df = spark.createDataFrame(list(zip(vals, other)), "x double, y double").repartition(partitions)
    qs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    for name, column in (("x", vals), ("y", other)):
        clean = np.array([v for v in column if v is not None])
        n, got = qt.exact_quantiles_many(df, ["x", "y"], qs)[name]
        assert n == len(clean)
        assert all(math.isclose(g, float(np.quantile(clean, q)), rel_tol=1e-12, abs_tol=1e-12) for q, g in zip(qs, got))


def test_constant_and_empty_columns(spark):
    df = spark.createDataFrame([(4.0,)] * 5 + [(None,)], "x double")
    assert qt.exact_quantiles(df, "x", [0.1, 0.5]) == (5, [4.0, 4.0])
    assert qt.exact_quantiles(df.where("x is null"), "x", [0.5]) == (0, [None])
