"""Run-partitioned Parquet tables: the storage scheme of the incremental and streaming jobs.

Every micro-batch (or incremental run) writes its rows into partitions tagged with its run
number, using dynamic partition overwrite. Rerunning a run after a failure therefore replaces
exactly what the failed attempt wrote, never adds to it. A run becomes visible only once its
mark is committed; readers ignore partitions of runs above the last committed mark. This gives
idempotent, exactly-once tables on plain Parquet without a table format or a server.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN = "run"

MARKS = T.StructType([
    T.StructField("run", T.LongType()),
    T.StructField("defects_mark", T.TimestampNTZType()),
    T.StructField("readings_mark", T.TimestampNTZType()),
])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path`` read with ``schema``, or an empty one if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def write_run(df: DataFrame, path: str, run: int, partition_by: Sequence[str] = ()) -> None:
    """Write a run's rows into its own partitions, replacing whatever an earlier attempt wrote."""
    (df.withColumn(RUN, F.lit(int(run)).cast("long"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, RUN)
     .parquet(path))


def with_run(schema: T.StructType, *extra: T.StructField) -> T.StructType:
    """``schema`` plus partition columns and the run column, as read back from a run table."""
    return T.StructType(list(schema.fields) + list(extra) + [T.StructField(RUN, T.LongType())])


def committed(df: DataFrame, upto: int | None) -> DataFrame:
    """Rows of runs up to and including ``upto`` (none if nothing is committed)."""
    if upto is None:
        return df.where(F.lit(False))
    return df.where(F.col(RUN) <= F.lit(int(upto)))


def before(df: DataFrame, run: int) -> DataFrame:
    return df.where(F.col(RUN) < F.lit(int(run)))


def last_committed(spark: SparkSession, marks_path: str) -> int | None:
    """The highest committed run, or None."""
    marks = read_or_empty(spark, marks_path, with_run(T.StructType(MARKS.fields[1:])))
    row = marks.agg(F.max(RUN).alias("r")).first()
    return None if row is None or row["r"] is None else int(row["r"])


def read_mark(spark: SparkSession, marks_path: str, run: int | None) -> tuple:
    """(defects_mark, readings_mark) committed with ``run``, or (None, None)."""
    if run is None:
        return None, None
    marks = read_or_empty(spark, marks_path, with_run(T.StructType(MARKS.fields[1:])))
    row = marks.where(F.col(RUN) == F.lit(int(run))).first()
    return (row["defects_mark"], row["readings_mark"]) if row else (None, None)


def commit(spark: SparkSession, marks_path: str, run: int, defects_mark=None, readings_mark=None) -> None:
    """Record a run as committed, with the arrival marks it covered. Written last by a run."""
    mark = spark.createDataFrame([(defects_mark, readings_mark)], T.StructType(MARKS.fields[1:]))
    write_run(mark, marks_path, run)


def only_values(df: DataFrame, column: str, values_from: DataFrame) -> DataFrame:
    """Rows of ``df`` whose partition column takes a value present in ``values_from``.

    The distinct values (months or days of a batch, a list bounded by the calendar) are read
    first and applied as a literal filter, so Parquet partition pruning skips every other
    partition; an anti-join alone would scan the whole history.
    """
    values = [r[0] for r in values_from.select(column).distinct().collect() if r[0] is not None]
    return df.where(F.col(column).isin(values)) if values else df.where(F.lit(False))
