"""Readers for the landed fleet tables.

Each table is one Parquet dataset under a root folder, read with its declared schema. Nothing is
cached here: Catalyst pushes filters and column pruning into every scan, and a cache of a raw
scan would defeat both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bladewear.sources import schemas


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the declared schema of ``name``."""
    declared = schema if schema is not None else schemas.LANDED[name]
    return spark.read.schema(declared).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_csv_sheet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a spreadsheet export with a header row.

    With a schema the file is parsed in one pass; without one Spark infers types, which costs an
    extra pass over the file and is meant for exploration only.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("mode", "PERMISSIVE").csv(path)


def scan_telemetry(spark: SparkSession, path: str, sites: list[str] | None = None) -> DataFrame:
    """Telemetry from a Parquet folder, optionally only some sites.

    A folder partitioned by ``site`` (``site=XYZ/`` directories, as the ingest job writes) is
    read with partition pruning: only the listed sites' directories are opened. Columns a
    site's files lack, such as rainfall at farms without a gauge, come back as NULL.
    """
    from pyspark.sql import functions as F

    df = spark.read.schema(schemas.TELEMETRY).parquet(path)
    if sites:
        df = df.where(F.col("site").isin([s.strip().upper() for s in sites]))
    return df


class FleetTables:
    """Lazy handles on the landed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def farms(self) -> DataFrame:
        return self.read("farms")

    @property
    def turbine_models(self) -> DataFrame:
        return self.read("turbine_models")

    @property
    def score_scales(self) -> DataFrame:
        return self.read("score_scales")

    @property
    def turbines(self) -> DataFrame:
        return self.read("turbines")

    @property
    def telemetry(self) -> DataFrame:
        return self.read("telemetry")

    @property
    def defects(self) -> DataFrame:
        return self.read("defects")

    @property
    def met(self) -> DataFrame:
        return self.read("met")

    @property
    def storms(self) -> DataFrame:
        return self.read("storms")
