"""Column expressions that undo each other."""

from __future__ import annotations

from bladewear.functions.physics import inverse_log, log_exposure


def test_the_inverse_gives_back_the_exposure(spark):
    row = spark.sql("SELECT 41.5D AS x").select(inverse_log(log_exposure("x")).alias("back")).first()
    assert abs(row.back - 41.5) < 1e-9
