"""Materialising a frame that later steps read many times."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which the driver, all executors and later sessions share."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a shared folder for job state")
    return base.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a frame that is read many times.

    With a checkpoint folder configured on the session (a shared folder on a cluster) the frame is
    written there; otherwise it is persisted to memory and disk.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
