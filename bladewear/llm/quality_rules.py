"""Text quality from weak supervision: many fallible rules, one posterior probability.

Each rule looks at one statistic of a document and votes that the text is good, votes that it is bad,
or abstains. No rule decides alone and no labels are needed: expectation-maximisation estimates how
often each rule is right from how the rules agree, and every document gets the posterior probability
that it is good. It depends on the votes only, so documents are first counted by their votes, at most
three to the power of the number of rules whatever the size of the corpus, and the estimates are
fitted to those counts. Statistics, votes and posterior are DataFrame expressions throughout.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bladewear.llm.storage import WORD, saved, table

SYMBOLS = "[#*$%&|<>]"
# The end of a word in running text: a letter or digit, then ordinary punctuation at most.
PLAIN_END = "[\\p{L}\\p{N}][.,;:!?)\"'\u00bb]{0,3}(?=[\\x20\\x09-\\x0D]|$)"
WINDOW_WORDS = 3
KEEP_FROM = 0.5

# (name, good when, bad when) over the statistics below; neither: the rule abstains.
Rule = tuple[str, Column, Column]


def _ratio(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def quality_rules() -> list[Rule]:
    """The rules of the corpus job. Bounds follow common web-text filters; between them a rule abstains."""
    symbols, repeats = _ratio("n_symbols", "n_words"), _ratio("n_repeat_words", "n_words")
    length, lines = _ratio("word_chars", "n_words"), _ratio("n_dup_lines", "n_lines")
    capitals, marks = _ratio("n_capitals", "word_chars"), _ratio("n_shouts", "n_words")
    endings, share = _ratio("n_plain_ends", "n_words"), _ratio("n_symbols", "word_chars")
    return [
        ("few symbols", symbols < 0.05, symbols > 0.2),
        ("mostly letters", share < 0.01, share > 0.05),
        ("plain words", endings > 0.9, endings < 0.75),
        ("little repetition", repeats < 0.15, repeats > 0.4),
        ("word length", length.between(3, 10), (length < 2) | (length > 14)),
        ("lines differ", lines < 0.1, lines > 0.3),
        ("lower case", capitals < 0.15, capitals > 0.4),
        ("calm", marks < 0.05, marks > 0.3),
        ("enough words", F.col("n_words") >= 50, F.col("n_words") < 10),
    ]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and a few more.

    Words are runs of characters other than space and tab to return. ``n_dup_lines`` counts lines with
    a word that equal an earlier line; ``n_repeat_words`` counts the words covered by windows of three
    words that occur twice or more in the text. A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))
    # Windows as (hash, place), sorted: equal windows become neighbours.
    windows = F.when(F.size("words") >= WINDOW_WORDS, F.transform(
        F.sequence(F.lit(1), F.size("words") - (WINDOW_WORDS - 1)),
        lambda i: F.xxhash64(*[F.element_at("words", i + k) for k in range(WINDOW_WORDS)])))
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    n = F.size("sorted")
    twice = F.filter(F.transform("sorted", lambda w, i: F.when(
        ((i > 0) & (F.get("sorted", F.greatest(i - 1, F.lit(0)))["h"] == w["h"]))
        | ((i < n - 1) & (F.get("sorted", F.least(i + 1, n - 1))["h"] == w["h"])), w["i"])), lambda i: i.isNotNull())
    # A window adds the words that the one before it in the text has not covered.
    covered = F.aggregate(F.array_sort("twice"), F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
                          lambda a, i: F.struct((a["n"] + F.least(i - a["last"], F.lit(WINDOW_WORDS))).alias("n"), i.alias("last")),
                          lambda a: a["n"])
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(F.lit(" \t\x0b\x0c\r"), line)) > 0)
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    return (docs.select("doc_id", words.alias("words"), lines.alias("lines"), count(SYMBOLS).alias("n_symbols"),
                        count("\\p{Lu}").alias("n_capitals"), count("[!?]{2,}").alias("n_shouts"),
                        count(PLAIN_END).alias("n_plain_ends"))
            .withColumn("windows", windows)
            # Most texts repeat no window at all, which a count of the distinct ones tells.
            .withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
            .withColumn("twice", F.when(F.col("sorted").isNotNull(), twice))
            .select("doc_id", F.size("words").cast("long").alias("n_words"),
                    F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.col("n_symbols").cast("long"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
                    F.size("lines").cast("long").alias("n_lines"), *[F.col(c).cast("long") for c in ("n_capitals", "n_shouts", "n_plain_ends")]))


def fit_accuracies(patterns: Sequence[tuple[tuple[int, ...], int]], rules: int, steps: int = 200) -> tuple[float, list[dict[int, float]]]:
    """Log odds of a good text before any vote, and per rule what each vote adds, by expectation-maximisation.

    ``patterns`` counts documents by votes (1 good, -1 bad, 0 abstained). Given the true class, rules are
    taken as independent. The start takes a bad vote for a stronger sign than a good one, since a bad text
    has few of the defects that rules look for; it also fixes which class is the good one. Counts are
    smoothed, so that no vote is ever proof.
    """
    votes = (1, 0, -1)
    good, likely = 0.5, [{1: (0.85, 0.5), 0: (0.05, 0.1), -1: (0.1, 0.4)} for _ in range(rules)]
    total = sum(n for _, n in patterns)
    for _ in range(steps if total else 0):
        sums = [{v: [1.0, 1.0] for v in votes} for _ in range(rules)]
        mass = 1.0
        for pattern, n in patterns:
            odds = math.log(good / (1 - good)) + sum(math.log(likely[r][v][0] / likely[r][v][1]) for r, v in enumerate(pattern))
            p = 1 / (1 + math.exp(-max(-60.0, min(60.0, odds))))
            mass += n * p
            for r, v in enumerate(pattern):
                sums[r][v][0] += n * p
                sums[r][v][1] += n * (1 - p)
        before, good = good, mass / (total + 2)
        likely = [{v: (s[v][0] / sum(x[0] for x in s.values()), s[v][1] / sum(x[1] for x in s.values())) for v in votes} for s in sums]
        if abs(before - good) < 1e-9:
            break
    return math.log(good / (1 - good)), [{v: math.log(x[v][0] / x[v][1]) for v in votes} for x in likely]


def judge_quality(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """The statistics of each document with ``votes`` and ``quality``, the posterior probability that it is good.

    An empty or null text gets the votes its zero counts earn. Rows that repeat an identifier are judged
    each on its own. Other columns are ignored; an empty table gives an empty result.
    """
    rules = quality_rules() if rules is None else rules
    vote = F.array(*[F.when(good, F.lit(1)).when(bad, F.lit(-1)).otherwise(F.lit(0)) for _, good, bad in rules])
    judged = saved(text_statistics(docs).withColumn("votes", vote))
    patterns = [(tuple(r["votes"]), r["count"]) for r in judged.groupBy("votes").count().collect()]
    prior, adds = fit_accuracies(sorted(patterns), len(rules))
    odds = F.lit(prior)
    for r, by_vote in enumerate(adds):
        given = F.col("votes")[r]
        odds = odds + F.when(given == 1, F.lit(by_vote[1])).when(given == -1, F.lit(by_vote[-1])).otherwise(F.lit(by_vote[0]))
    return judged.withColumn("quality", F.lit(1.0) / (F.lit(1.0) + F.exp(-odds)))


def quality_rules_query(spark: SparkSession, root: str) -> DataFrame:
    """Which documents stay: those with enough words and little repetition that the rules together find good."""
    judged = judge_quality(table(spark, root, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("quality") >= KEEP_FROM)).alias("kept"), "quality")
