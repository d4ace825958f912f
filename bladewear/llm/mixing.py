"""Mixing the sources of a corpus to target shares of its words by entropy balancing.

Among all document rates that give every source its target number of words, and take no document more
often than allowed, entropy balancing picks those closest to one copy each (least Kullback-Leibler
divergence). The solution is an exponential tilt by what a document brings to its constraint, its words:
``rate = exp(tilt * size)``, up to the limit. So a source that is cut down loses its longest documents
first and keeps most of its texts, and one that is raised repeats its longest first.

The tilts solve a convex dual. Each Newton step needs two sums over all documents. They depend on a
document only through its source and size, so documents are counted by these once, and the steps run over
the counts. Rates are then rounded to whole copies along the sizes, from the longest on, which keeps each
source's words within one document of its target. All of it is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bladewear.llm.storage import WORD, saved, table

HASH_BUCKETS = 64
# Newton steps end once every source is this close to its target, as a logarithm.
NEWTON_STEPS, CLOSE = 60, 1e-10
# A tilt at which every document with words is at its limit.
STEEPEST = 1e6
CORRECTIONS = 3


def source_targets(totals: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Adds ``target`` to a table of (source, source_size, docs_of_source).

    Sources in code-point order, null last, take the weights in turn. They share the total size by
    weight, but none gets more than ``most_repeats`` times its own size; what it can't take is shared
    again among the others. The common level of the sources below their limit is the highest of the
    levels found by filling the sources in order of limit per weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(most_repeats))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - filled) / open_weight
    return (weighted.withColumn("limit", limit)
            .withColumn("level", level)
            .withColumn("target", F.least(F.col("limit"), F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "docs_of_source", "target"))


def tilted(tilt: Column, size: Column, most_repeats: int) -> Column:
    """The rate of a document of ``size`` words."""
    return F.least(F.exp(tilt * size), F.lit(float(most_repeats)))


def source_tilts(sizes: DataFrame, targets: DataFrame, most_repeats: int) -> DataFrame:
    """(place, tilt) of each source of ``targets``, from the numbers of documents per source and size.

    Newton's steps go by the logarithm of the words taken, which is nearly linear in the tilt. A step that
    would leave the range known to hold the solution halves that range instead. A source whose target is its
    limit needs no step.
    """
    unit = F.col("docs_of_source") / F.greatest("source_size", F.lit(1))
    full = F.col("target") >= F.col("source_size") * F.lit(most_repeats * (1 - 1e-12))
    state = saved(targets.where("target > 0").select("place", "target", unit.alias("unit"), F.when(full, STEEPEST).otherwise(0.0).alias("tilt"),
                                                     F.lit(-STEEPEST).alias("low"), F.lit(STEEPEST).alias("high")))
    for _ in range(NEWTON_STEPS):
        relative = F.col("size") * F.col("unit")
        rate = tilted(F.col("tilt"), relative, most_repeats)
        words = F.col("docs") * F.col("size") * rate
        sums = sizes.join(state, "place").groupBy("place", *[c for c in state.columns if c != "place"]).agg(
            F.sum(words).alias("words"), F.sum(F.when(rate < most_repeats, words * relative).otherwise(0.0)).alias("slope"))
        off = F.log(F.col("target") / F.col("words"))
        low, high = F.when(off > 0, F.col("tilt")).otherwise(F.col("low")), F.when(off < 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") + off * F.try_divide("words", "slope")
        moved = sums.withColumns({"off": F.abs(off), "low": low, "high": high, "step": step})
        inside = (F.col("step") > F.col("low")) & (F.col("step") < F.col("high"))
        state = saved(moved.select("place", "target", "unit", "off", "low", "high", F.when(F.col("off") < CLOSE, F.col("tilt")).when(inside, F.col("step"))
                                   .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt")))
        if not state.where(F.col("off") >= CLOSE).head(1):
            break
        state = state.drop("off")
    return state.select("place", (F.col("tilt") * F.col("unit")).alias("tilt"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """How often to take each document: doc_id, source, size, source_size, target, rate, copies.

    ``size`` counts the words of ``text``; a null text has none, and documents without words have the rate 1.
    Documents without a source form one source, ordered last. Rows that repeat an identifier are
    documents of their own with the same order of choice. Other columns are ignored; an empty table
    gives an empty result. The same rows give the same copies, however they are partitioned. Sources are
    expected to number thousands at most: their targets are found in one task.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = saved(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id").alias("turn")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs_of_source"))
    # Stored, so that the planner knows how small it is and joins documents to it where they are.
    targets = saved(source_targets(totals, weights, most_repeats).withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))))
    bucket = F.pmod("turn", F.lit(HASH_BUCKETS)).cast("int")
    placed = _with_source(sized, targets).withColumn("bucket", bucket)
    counts = saved(placed.groupBy("place", "size", "bucket").agg(F.count(F.lit(1)).alias("docs")))
    sizes = saved(counts.groupBy("place", "size").agg(F.sum("docs").alias("docs")))
    rates = sizes.join(source_tilts(sizes, targets, most_repeats), "place", "left").withColumn(
        "rate", F.when(F.col("size") == 0, 1.0).otherwise(F.coalesce(tilted(F.col("tilt"), F.col("size"), most_repeats), F.lit(0.0))))

    # Every document takes the whole part of its rate; a rate within rounding error of a whole number counts
    # as that number. Fractions add up from the longest size on, and each time they make a whole, one document
    # of that size gets another copy. What is taken then never exceeds the target.
    whole = F.floor(F.col("rate") + F.lit(1e-9)).cast("int")
    due = F.floor(F.sum(F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)) * F.col("docs"))
                  .over(Window.partitionBy("place").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.lit(1e-6))
    longer = Window.partitionBy("place").orderBy(F.desc("size"))
    extra = (rates.withColumn("whole", whole).withColumn("due", due)
             .select("place", "size", "rate", "whole", (F.col("due") - F.coalesce(F.lag("due").over(longer), F.lit(0))).alias("extra")))
    before = F.sum("docs").over(Window.partitionBy("place", "size").orderBy("bucket")) - F.col("docs")
    shares = counts.withColumn("before", before).join(extra, ["place", "size"])
    rank = F.row_number().over(Window.partitionBy("place", "size", "bucket").orderBy("turn", "doc_id"))
    taken = saved(placed.join(shares.drop("docs"), ["place", "size", "bucket"]).withColumn("rank", rank)
                  .withColumn("copies", F.col("whole") + F.when(F.col("before") + F.col("rank") <= F.col("extra"), 1).otherwise(0)))

    # What is still missing is less than the longest document: the longest one that fits is taken once more, a few times.
    this = F.struct("size", "turn", "rank")
    for _ in range(CORRECTIONS):
        gaps = saved(taken.groupBy("place").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap")))
        free = (F.col("copies") < most_repeats) & (F.col("size") > 0)
        fit = saved(taken.where(free).join(gaps, "place").where("size <= gap").groupBy("place").agg(F.max(this).alias("fit")))
        taken = taken.join(fit, "place", "left").withColumn("copies", F.col("copies") + F.when(free & (this == F.col("fit")), 1).otherwise(0)).drop("fit")
    return taken.select("doc_id", "source", "size", "source_size", "target", "rate", "copies")


def _with_source(df: DataFrame, by_source: DataFrame) -> DataFrame:
    """``df`` with the columns of a table that has one row per source, null included."""
    other = by_source.withColumnRenamed("source", "joined_source")
    return df.join(other, F.col("source").eqNullSafe(F.col("joined_source")), "left").drop("joined_source")


def source_mix_query(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from each document when three weights share out the corpus by source."""
    mixed = mix_sources(table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mix_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns they came with.

    A document without words is taken once, so that mixing alone never loses it.
    """
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max(F.when(F.col("size") > 0, F.col("copies")).otherwise(F.lit(1))).alias("mix_copies"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("kept_row"), F.col("doc_id").alias("mix_id"))
    return (rows.join(copies, F.col("mix_id").eqNullSafe(F.col("doc_id")))
            .where("mix_copies > 0")
            .withColumn("mix_turn", F.explode(F.sequence(F.lit(1), F.col("mix_copies"))))
            .select("kept_row.*"))
