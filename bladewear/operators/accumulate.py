"""Point-in-time accumulation: totals of events strictly before each cut-off date.

This is the core of the snapshot. A plain range join pairs every cut-off with every earlier event
of its key, so its output grows with events times cut-offs. Here the events are first totalled
per key and day (map-side partial aggregation does most of that before any shuffle), the distinct
cut-off dates are appended as marker rows, and one running sum per key, ordered by day with a
marker placed before the events of its own day, reads the total at each marker. A window
partition then holds one row per active day and one per distinct cut-off date of its key, a size
bounded by the calendar rather than by the number of readings, so a turbine that logs ten times
more often than the others costs no more here. The result is joined back to the cut-offs on
their key and date.

The running totals are exact for additive metrics (sums and counts). Non-additive figures such
as distinct counts are turned into additive ones first, for example by counting each value once
on the first day it appears.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = "_acc_day"
_DAY = DAY
_MARK = "_acc_marker"


def daily_totals(events: DataFrame, keys: Sequence[str], day: Column | str, metrics: dict[str, Column]) -> DataFrame:
    """Aggregate events per key and day.

    ``metrics`` maps an output name to an aggregate expression, usually a ``sum`` (NULL for a day
    where all inputs are NULL) or a count.
    """
    day_col = F.col(day) if isinstance(day, str) else day
    return events.groupBy(*keys, day_col.alias(_DAY)).agg(*[expr.alias(name) for name, expr in metrics.items()])


def accumulate_before(daily: DataFrame, cutoffs: DataFrame, keys: Sequence[str], cutoff_day: str,
                      metrics: Sequence[str]) -> DataFrame:
    """Add to every cut-off row the totals of ``daily`` rows of its key with day < cutoff day.

    ``daily`` comes from :func:`daily_totals` (or has the same layout: keys, ``_acc_day`` and the
    metric columns). A total is NULL when no earlier row exists or all earlier values are NULL.
    """
    markers = (cutoffs.select(*keys, F.col(cutoff_day).alias(_DAY))
               .where(F.col(_DAY).isNotNull())
               .distinct()
               .withColumn(_MARK, F.lit(0)))
    events = daily.select(*keys, _DAY, *metrics).withColumn(_MARK, F.lit(1))
    stacked = events.unionByName(markers, allowMissingColumns=True)
    w = (Window.partitionBy(*keys).orderBy(F.col(_DAY), F.col(_MARK))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (stacked.select(*keys, _DAY, _MARK, *[F.sum(m).over(w).alias(m) for m in metrics])
               .where(F.col(_MARK) == 0)
               .drop(_MARK)
               .withColumnRenamed(_DAY, cutoff_day))
    return cutoffs.join(running, [*keys, cutoff_day], "left")
