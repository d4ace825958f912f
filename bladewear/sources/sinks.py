"""Writers and the SQL-table reader.

Folder sinks are written by the executors in parallel; nothing passes through the driver. A
per-site export uses dynamic partition overwrite, so a run replaces the folders of the sites it
produced and leaves every other site as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_site_csv(df: DataFrame, path: str, site_column: str = "site") -> None:
    """One CSV folder per site, with header, replacing only the sites present in ``df``."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("header", True)
     .partitionBy(site_column)
     .csv(path))


def write_fleet_csv(df: DataFrame, path: str) -> None:
    """One CSV dataset for the fleet, with header, overwritten."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export written by :func:`write_fleet_csv` or :func:`write_site_csv`."""
    return spark.read.schema(schema).option("header", True).csv(path)


def write_partitioned_parquet(df: DataFrame, path: str, partition_column: str) -> None:
    """Parquet partitioned by a column, replacing only the partitions present in ``df``.

    Writes go through Spark's commit protocol, so a rerun after a failed attempt replaces the
    same partitions and leaves the same table.
    """
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_column)
     .parquet(path))


def write_parquet(df: DataFrame, path: str) -> None:
    """A Parquet table, overwritten."""
    df.write.mode("overwrite").parquet(path)


def write_sql_table(df: DataFrame, url: str, table: str, mode: str = "overwrite",
                    properties: dict[str, str] | None = None, truncate: bool = True) -> None:
    """Write a table through JDBC. ``truncate`` keeps the table definition on overwrite."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", truncate)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


def read_sql_table(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
                   partition_column: str | None = None, lower_bound: int | None = None,
                   upper_bound: int | None = None, num_partitions: int | None = None,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table or a query through JDBC, in parallel ranges of ``partition_column`` if given."""
    reader = spark.read.format("jdbc").option("url", url)
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast columns to a declared schema by name; a value that does not fit becomes NULL."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
