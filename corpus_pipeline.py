"""The corpus job: from landed documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a table read back from storage, and
``root``, the folder with the other corpus tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bladewear.llm.mixing import mix_stage
from bladewear.llm.near_duplicates import deduplicate_stage
from bladewear.llm.packing import pack_stage
from bladewear.llm.secrets import redact_stage
from bladewear.llm.storage import saved, table
from bladewear.llm.toxicity import toxicity_stage

STAGES = [
    ("drop toxic documents", toxicity_stage),
    ("keep one of each group of near copies", deduplicate_stage),
    ("redact secrets", redact_stage),
    ("mix sources to target weights", mix_stage),
    ("pack sequences", pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a corpus folder, each written as Parquet and read by the next."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
