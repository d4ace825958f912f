"""Telemetry exported site by site, where sites without a sensor lack its column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bladewear.operators.cleaning import default_missing_column
from bladewear.sources import schemas

# The folder name that stands for rows without a site.
NO_SITE = "__HIVE_DEFAULT_PARTITION__"


def load_site_exports(spark: SparkSession, folder: str) -> DataFrame:
    """One telemetry table from the exports ``<folder>/site=<code>``; rainfall is 0 where an export has no such column.

    Rainfall that an export does hold stays as it is, NULL included. Only the header of each export, of
    which there is one per site, is read to tell the two kinds apart; each kind is then one scan.
    """
    reader = spark.read.option("basePath", folder)
    sites = reader.schema(schemas.TELEMETRY).parquet(folder).select("site").distinct().collect()
    by_kind: dict[bool, list[str]] = {}
    for row in sites:
        path = f"{folder}/site={NO_SITE if row.site is None else row.site}"
        by_kind.setdefault("rainfall" in spark.read.parquet(path).columns, []).append(path)
    parts = []
    for has_rain, paths in by_kind.items():
        declared = T.StructType([f for f in schemas.TELEMETRY.fields if has_rain or f.name != "rainfall"])
        part = spark.read.option("basePath", folder).schema(declared).parquet(*sorted(paths))
        parts.append(default_missing_column(part, "rainfall", 0.0).select(*schemas.TELEMETRY.names))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schemas.TELEMETRY)
