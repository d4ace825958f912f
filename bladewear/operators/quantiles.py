"""Exact quantiles of columns of any size.

Rows are first counted per column and value, so a repeated value costs no more than one. The distinct
values are then dealt to partitions by range, and running counts within a partition, added to the
counts of the partitions before it, give the ranks that each value holds. Only the values at the
wanted ranks leave Spark. Quantiles interpolate linearly between order statistics at position
``q * (n - 1)``, counted from 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bladewear.operators.materialize import materialize


def exact_quantiles_many(df: DataFrame, columns: Sequence[str], qs: Sequence[float]) -> dict[str, tuple[int, list[float | None]]]:
    """Per column, the count of its non-NULL values and their quantiles at ``qs`` (NULL for an empty column)."""
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("c"), F.col(name).cast("double").alias("v")) for i, name in enumerate(columns)])).alias("cell"))
    counts = cells.select("cell.*").where(F.col("v").isNotNull()).groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    dealt = materialize(counts.repartitionByRange("c", "v").withColumn("part", F.spark_partition_id()))
    parts = dealt.groupBy("c", "part").agg(F.sum("n").alias("in_part"))
    by_column = Window.partitionBy("c")
    parts = parts.select("c", "part", (F.sum("in_part").over(by_column.orderBy("part")) - F.col("in_part")).alias("before"),
                         F.sum("in_part").over(by_column).alias("total"))
    after = F.col("before") + F.sum("n").over(Window.partitionBy("c", "part").orderBy("v"))
    ranked = dealt.join(parts, ["c", "part"]).withColumn("after", after)
    positions = [F.lit(float(q)) * (F.col("total") - 1) for q in qs]
    wanted = F.array_distinct(F.array(*[f(p).cast("long") for p in positions for f in (F.floor, F.ceil)]))
    held = F.filter(wanted, lambda rank: (rank >= F.col("after") - F.col("n")) & (rank < F.col("after")))
    found = ranked.select("c", "total", "v", F.explode(held).alias("rank")).collect()
    totals = {r["c"]: r["total"] for r in found}
    value = {(r["c"], r["rank"]): r["v"] for r in found}

    def at(c: int, q: float) -> float | None:
        if c not in totals:
            return None
        p = q * (totals[c] - 1)
        low, high = value[c, math.floor(p)], value[c, math.ceil(p)]
        return low + (p - math.floor(p)) * (high - low)

    return {name: (totals.get(c, 0), [at(c, q) for q in qs]) for c, name in enumerate(columns)}


def exact_quantiles(df: DataFrame, column: str, qs: Sequence[float]) -> tuple[int, list[float | None]]:
    """:func:`exact_quantiles_many` for one column."""
    return exact_quantiles_many(df, [column], qs)[column]
