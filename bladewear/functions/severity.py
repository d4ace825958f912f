"""Damage classes of the common 1-5 blade severity scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the five severity grades, 1 to 5, in order.
DAMAGE_CLASSES = {1: "cosmetic", 2: "spotting", 3: "gel coat", 4: "fibreglass", 5: "structural"}

# Grades from which damage affects output, and above which an engineer must review it.
AFFECTS_OUTPUT_FROM = 3
REVIEW_ABOVE = 3


def damage_class(severity: Column) -> Column:
    """Class name of a common-scale severity; NULL outside 1..5."""
    expr = None
    for grade, name in DAMAGE_CLASSES.items():
        expr = F.when(severity == grade, F.lit(name)) if expr is None else expr.when(severity == grade, F.lit(name))
    return expr


def affects_output(severity: Column) -> Column:
    return severity >= F.lit(AFFECTS_OUTPUT_FROM)


def needs_review(severity: Column) -> Column:
    return severity > F.lit(REVIEW_ABOVE)
