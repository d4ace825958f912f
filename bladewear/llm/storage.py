"""Reading the corpus tables and keeping intermediate tables in the folder all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a maximal run of characters other than space and the control characters tab to return.
WORD = "[^\\x20\\x09-\\x0D]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a temporary one is set only where the session names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = tempfile.mkdtemp(prefix="corpus-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files instead of repeating the work, a lost executor loses nothing, and
    the planner knows the true size of the table, so it broadcasts it only when it is small.
    """
    path = f"{shared_folder(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of the identifier's decimal text, modulo ``divisor``: the hold-out rule of labelled rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
