"""Text quality from a sparse ensemble of rules that Spark evaluates as a column expression.

Shallow trees over text statistics are taken apart: every path from a root is a conjunction of
bounds, a rule that a reader can check. A logistic regression with an absolute-value penalty then
keeps the few rules that matter and weighs them. The result is compiled into one column expression,
so that scoring needs no model object.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bladewear.llm.storage import id_remainder, saved, table
from bladewear.llm.text_features import FEATURES, labelled, text_features

TREES, DEPTH = 20, 4
PENALTY = 0.0003
GOOD_FROM = 0.7

# A rule: bounds (feature, at most?, value) that all hold.
Bound = tuple[str, bool, float]


def tree_rules(node, names: list[str], above: tuple[Bound, ...] = ()) -> list[tuple[Bound, ...]]:
    """The conjunctions of bounds on the way to every node below ``node`` of a fitted tree."""
    if node.getClass().getSimpleName() != "InternalNode":
        return []
    split, rules = node.split(), []
    for at_most, child in ((True, node.leftChild()), (False, node.rightChild())):
        path = (*above, (names[split.featureIndex()], at_most, float(split.threshold())))
        rules += [path, *tree_rules(child, names, path)]
    return rules


def rule_column(rule: tuple[Bound, ...]) -> Column:
    """1 where every bound of ``rule`` holds, else 0."""
    return reduce(and_, [F.col(name) <= value if at_most else F.col(name) > value for name, at_most, value in rule]).cast("double")


class RuleEnsemble:
    """Weighted rules; ``rules`` lists (weight, bounds), ``intercept`` is the log odds where none holds."""

    def __init__(self, intercept: float, rules: list[tuple[float, tuple[Bound, ...]]]):
        self.intercept, self.rules = intercept, rules

    @classmethod
    def fit(cls, measured: DataFrame, names: list[str]) -> RuleEnsemble:
        """Learns from rows of features and ``label``; with one label only, the ensemble has no rules."""
        shares = measured.agg(F.avg("label"), F.count("label")).first()
        share = ((shares[0] or 0.0) * shares[1] + 1) / (shares[1] + 2)
        if not shares[1] or shares[0] in (0.0, 1.0):
            return cls(_log_odds(share), [])
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(measured)
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, labelCol="label", seed=7, featureSubsetStrategy="onethird").fit(vectors)
        found = [rule for tree in forest.trees for rule in tree_rules(tree._call_java("rootNode"), names)]
        rules = list(dict.fromkeys(found))
        if not rules:
            return cls(_log_odds(share), [])
        held = measured.select("label", array_to_vector(F.array(*[rule_column(r) for r in rules])).alias("features"))
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=100, standardization=False).fit(held)
        return cls(float(lasso.intercept), [(float(w), r) for w, r in zip(lasso.coefficients, rules) if w])

    def score(self) -> Column:
        """The probability of a good text as an expression over the feature columns."""
        odds = reduce(add, [F.lit(weight) * rule_column(rule) for weight, rule in self.rules], F.lit(self.intercept))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


def _log_odds(share: float) -> float:
    from math import log

    return log(share / (1 - share))


def classify_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """(doc_id, score) of every row, learned from the usable rows of ``labels``.

    Whole texts are measured. An empty or null text is scored by its zero rates; rows that repeat an
    identifier are scored each on its own; other columns are ignored.
    """
    measured = saved(text_features(labelled(docs, labels, "quality", usable), ["label"]))
    ensemble = RuleEnsemble.fit(measured, FEATURES)
    return text_features(docs, ["doc_id"]).select("doc_id", ensemble.score().alias("score"))


def quality_score_query(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document; every fourth by checksum of its identifier is held out of training."""
    docs = table(spark, root, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    scored = classify_quality(docs, table(spark, root, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
