"""Following each blade defect from one inspection to the next."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bladewear.operators.cleaning import harmonised_defects, normalise_code
from bladewear.sources.tables import FleetTables

REACH_CM = 100


def matched(later: pd.DataFrame, earlier: pd.DataFrame, reach_cm: int) -> dict[int, int]:
    """Row labels of ``later`` with those of the ``earlier`` defects they continue, closest pairs first.

    Both are the defects on one edge of one blade at one inspection, a few dozen at most.
    """
    pairs = later.reset_index().merge(earlier.reset_index(), how="cross", suffixes=("", "_before"))
    pairs["gap"] = (pairs["cm"] - pairs["cm_before"]).abs()
    near, taken = pairs[pairs["gap"] <= reach_cm].sort_values(["gap", "defect_id", "defect_id_before"]), set()
    found: dict[int, int] = {}
    for now, before in zip(near["index"], near["index_before"]):
        if now not in found and before not in taken:
            found[now] = before
            taken.add(before)
    return found


def defect_progression(tables: FleetTables, reach_cm: int = REACH_CM) -> DataFrame:
    """Per defect of a dated inspection: the defect it continues, how much worse it is, and since when it is known.

    A defect can continue one of the turbine's previous inspection, whichever blades that one found damage
    on, if blade and edge agree and their distances from the root differ by at most ``reach_cm``. Each
    defect continues one at most and is continued by one at most. Without a known distance, blade or edge
    it continues none.
    """
    days = Window.partitionBy("turbine_id").orderBy(F.unix_date("inspected_on")).rangeBetween(Window.unboundedPreceding, -1)
    defects = (harmonised_defects(tables.defects, tables.score_scales, ["turbine_id", "inspected_on", "blade", "edge", "defect_distance"])
               .where("inspected_on IS NOT NULL")
               .select("defect_id", "turbine_id", "inspected_on", F.max("inspected_on").over(days).alias("previous_inspected_on"),
                       normalise_code("blade").alias("blade"), normalise_code("edge").alias("edge"), F.col("severity").cast("int").alias("severity"),
                       F.floor(F.nanvl("defect_distance", F.lit(None).cast("double")) * 100 + 0.5).alias("cm")))

    def follow(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.reset_index(drop=True)
        group["previous_defect_id"] = pd.array([None] * len(group), dtype="Int64")
        group["severity_change"] = pd.array([None] * len(group), dtype="Int64")
        group["first_seen_on"] = group["inspected_on"]
        places = group[group["cm"].notna()] if all(k is not None for k in key) else group[:0]
        by_day = dict(tuple(places.groupby("inspected_on")))
        for day in sorted(by_day):
            before = by_day.get(by_day[day]["previous_inspected_on"].iloc[0])
            if before is None:
                continue
            for now, old in matched(by_day[day][["defect_id", "cm"]], before[["defect_id", "cm"]], reach_cm).items():
                group.at[now, "previous_defect_id"] = group.at[old, "defect_id"]
                group.at[now, "first_seen_on"] = group.at[old, "first_seen_on"]
                if pd.notna(group.at[now, "severity"]) and pd.notna(group.at[old, "severity"]):
                    group.at[now, "severity_change"] = int(group.at[now, "severity"] - group.at[old, "severity"])
        return group[["defect_id", "turbine_id", "inspected_on", "previous_inspected_on", "previous_defect_id", "severity_change", "first_seen_on"]]

    return defects.groupBy("turbine_id", "blade", "edge").applyInPandas(
        follow, "defect_id long, turbine_id long, inspected_on date, previous_inspected_on date, previous_defect_id long, severity_change int, first_seen_on date")


def defect_progression_query(spark: SparkSession, root: str) -> DataFrame:
    return defect_progression(FleetTables(spark, root))
