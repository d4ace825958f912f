"""Load cycles of a series by rainflow counting, in parts that can be joined.

Small swings inside larger ones are counted as closed cycles and taken out. What is left of a part is a
short list of turning points, and counting on from the lists of all parts in order gives the same cycles
as counting the whole series at once. So each day can be counted where its readings are, and only what
days leave open is brought together.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import functions as F


class Cycles:
    """Cycles counted so far, their damage and largest range, and the turning points still open."""

    def __init__(self, exponent: float):
        self.exponent, self.count, self.damage, self.largest = exponent, 0.0, 0.0, 0.0
        self.open: list[float] = []

    def add(self, values: Iterable[float]) -> None:
        """Counts on: of four turning points, the middle two close a cycle if their range is no larger than those beside it."""
        left = self.open
        for value in values:
            if left and value == left[-1]:
                continue
            if len(left) > 1 and (left[-1] > left[-2]) == (value > left[-1]):
                left[-1] = value
            else:
                left.append(value)
            while len(left) > 3 and abs(left[-2] - left[-3]) <= min(abs(left[-3] - left[-4]), abs(left[-1] - left[-2])):
                self._close(abs(left[-2] - left[-3]), 1.0)
                del left[-3:-1]

    def _close(self, size: float, count: float) -> None:
        self.count += count
        self.damage += count * size ** self.exponent
        self.largest = max(self.largest, size)

    def total(self) -> tuple[float, float, float]:
        """(count, damage, largest range) with every range still open as half a cycle."""
        ranges = [abs(b - a) for a, b in zip(self.open, self.open[1:])]
        return (self.count + len(ranges) / 2, self.damage + sum(r ** self.exponent for r in ranges) / 2, max([self.largest, *ranges]))


def closed_cycles(exponent: float):
    """A column function: of an array of loads in order, the closed cycles and the turning points left open."""

    @F.pandas_udf("count double, damage double, largest double, open array<double>")
    def counted(loads: pd.Series) -> pd.DataFrame:
        rows = []
        for series in loads:
            cycles = Cycles(exponent)
            cycles.add(np.asarray(series, dtype=float).tolist())
            rows.append((cycles.count, cycles.damage, cycles.largest, cycles.open))
        return pd.DataFrame(rows, columns=["count", "damage", "largest", "open"])

    return counted


def cycles_before(exponent: float):
    """A column function of days in order, what :func:`closed_cycles` gave for them, and dates in order.

    Gives, for each date, (count, damage, largest range) over all days before it.
    """

    @F.pandas_udf("array<array<double>>")
    def joined(days: pd.Series, counts: pd.Series, damages: pd.Series, largest: pd.Series, opens: pd.Series, dates: pd.Series) -> pd.Series:
        results = []
        for row in zip(days, counts, damages, largest, opens, dates):
            cycles, found, at = Cycles(exponent), [], 0
            for date in row[5]:
                while at < len(row[0]) and row[0][at] < date:
                    cycles.count += row[1][at]
                    cycles.damage += row[2][at]
                    cycles.largest = max(cycles.largest, row[3][at])
                    cycles.add(row[4][at].tolist())
                    at += 1
                found.append(list(map(float, cycles.total())))
            results.append(found)
        return pd.Series(results)

    return joined
