"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size int"


def documents(spark, texts, sources=None):
    """Documents 0, 1, ... with the given texts, and extra columns whose names operators use themselves."""
    rows = [(i, t, "en", sources[i] if sources else f"s{i % 3}", len(t or ""), 0.5, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(words))


ODD = [None, "", " \n\t ", "one", "two words", "é" * 300, "a b " * 400]
