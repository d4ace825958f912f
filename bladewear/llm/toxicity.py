"""Toxicity scores from boosted trees over dense features, with isotonic calibration.

Labelled documents are split three ways by a hash of their identifier. The first part gives the
lexicon: word starts that are far commoner in toxic texts than in others, whatever the language. The
second fits gradient-boosted trees on densities of lexicon words, how many of them stand near a word
that addresses the reader, and rates of capitals, punctuation, symbols and obfuscated words. The
third maps the trees' output to a probability that never falls as the output rises.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bladewear.llm.storage import id_remainder, saved, table
from bladewear.llm.text_features import FEATURES, LEXICON_FEATURES, labelled, text_features

LEXICON_SIZE = 400
START_LETTERS = (4, 5, 6, 8)
# How many times commoner a word start must be in toxic texts, and in how many of them it must occur.
TIMES_COMMONER = 20
TREES, DEPTH = 20, 3
_LETTERS = re.compile(r"[^\W\d_]+")


def learn_lexicon(texts: DataFrame, size: int = LEXICON_SIZE) -> list[str]:
    """Word starts that mark toxic texts, commonest first, from rows of (text, label)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0.0: Counter(), 1.0: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                words = set(_LETTERS.findall((text or "").lower()))
                seen[label].update({w[:n] for w in words for n in START_LETTERS if len(w) >= n} | {""})
        for label, counts in seen.items():
            if counts:
                yield pd.DataFrame({"start": list(counts), "label": label, "n": list(counts.values())})

    counts = (texts.select("text", "label").mapInPandas(count, "start string, label double, n long")
              .groupBy("start").agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
                                    F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean")))
    counts = saved(counts)
    total = counts.where("start = ''").first()  # every text has the empty start
    if not total or not total["toxic"] or not total["clean"]:
        return []
    commoner = (F.col("toxic") / total["toxic"]) / ((F.col("clean") + 0.5) / total["clean"])
    marked = (counts.where((F.col("toxic") >= max(3, total["toxic"] // 50)) & (commoner >= TIMES_COMMONER))
              .orderBy(F.desc("toxic"), F.length("start"), "start").limit(4 * size).collect())
    chosen: list[str] = []
    for row in marked:  # a start says all that its longer forms say
        if len(chosen) < size and not any(row["start"].startswith(c) for c in chosen):
            chosen.append(row["start"])
    return chosen


class ToxicityModel:
    """A fitted lexicon, trees and calibration. Without both labels to learn from, the score is the share seen."""

    def __init__(self, docs: DataFrame, labels: DataFrame, usable: Column | None = None):
        rows = labelled(docs, labels, "toxic", usable)
        self.lexicon = learn_lexicon(rows.where("draw < 40"))
        measured = saved(text_features(rows.where("draw >= 40"), ["label", "draw"], self.lexicon))
        self.share = measured.agg(F.avg("label")).first()[0] or 0.0
        self.model = None
        fit, check = measured.where("draw < 80"), measured.where("draw >= 80")
        if {r[0] for r in fit.select("label").distinct().collect()} == {0.0, 1.0} and check.head(1):
            trees = PipelineModel([VectorAssembler(inputCols=FEATURES + LEXICON_FEATURES, outputCol="features")])
            boosted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, labelCol="label", seed=7).fit(trees.transform(fit))
            trees = PipelineModel([*trees.stages, boosted])
            raw = trees.transform(check).withColumn("raw_score", vector_to_array("probability")[1])
            calibrated = IsotonicRegression(featuresCol="raw_score", labelCol="label").fit(raw.select("raw_score", "label"))
            self.model = trees, calibrated

    def score(self, docs: DataFrame) -> DataFrame:
        """(doc_id, score) of every row; an empty or null text is scored by its zero rates."""
        measured = text_features(docs, ["doc_id"], self.lexicon)
        if self.model is None:
            return measured.select("doc_id", F.lit(float(self.share)).alias("score"))
        trees, calibrated = self.model
        raw = trees.transform(measured).select("doc_id", vector_to_array("probability")[1].alias("raw_score"))
        return calibrated.transform(raw).select("doc_id", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "prediction")).alias("score"))


def toxicity_query(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; every fifth by checksum of its identifier is held out of training."""
    docs = table(spark, root, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    scored = ToxicityModel(docs, table(spark, root, "labels"), ~held_out).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that score below one half, with the columns they came with; rows without an identifier stay."""
    held_out = id_remainder("doc_id", 5) == 0
    scored = ToxicityModel(docs, table(spark, root, "labels"), ~held_out).score(docs)
    toxic = scored.where("score >= 0.5").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*[docs[f"`{c}`"] for c in docs.columns])
