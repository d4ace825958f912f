"""Ranked word search against reference SQL that scores every document."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pytest
from corpus_rows import ODD, documents, prose
from fleet_tables import scale_dir
from pyspark.sql import functions as F

from bladewear.llm import lexical_search
from bladewear.llm.lexical_search import Block, Scoring, Search, lexical_search_query, rank_documents
from bladewear.llm.lexical_search_sql import LEXICAL_SEARCH_SQL


def by_sql(docs: pd.DataFrame, items: pd.DataFrame) -> list[tuple]:
    con = duckdb.connect()
    con.register("documents", docs)
    con.register("benchmark", items)
    return sorted(con.execute(LEXICAL_SEARCH_SQL).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    root = scale_dir(scale)
    read = lambda name: pd.read_parquet(f"{root}/{name}.parquet", columns=["item_id" if name == "benchmark" else "doc_id", "text"])
    assert sorted(map(tuple, lexical_search_query(spark, root).collect())) == by_sql(read("documents"), read("benchmark"))


def test_ties_odd_texts_and_several_passes(spark, monkeypatch):
    texts = [*ODD, *(prose(i % 40, 30) for i in range(120)), "One, ONE; one!", "Ünïcode ünïcode 42"]
    asked = [(0, prose(3, 30)), (1, "one"), (2, None), (3, "nowhere-to-be-found"), (4, "ünïcode " * 3 + "42 one two words"), (5, " ".join(prose(k, 30) for k in range(5)))]
    items = spark.createDataFrame([*asked, asked[0], (None, "one")], "item_id long, text string").withColumn("score", F.lit(1))
    docs = documents(spark, texts)
    want = by_sql(pd.DataFrame({"doc_id": range(len(texts)), "text": texts}), pd.DataFrame(asked, columns=["item_id", "text"]))
    assert sorted(map(tuple, rank_documents(docs, items).collect())) == want
    monkeypatch.setattr(lexical_search, "PASS_CHARS", 400)
    monkeypatch.setattr(lexical_search, "BLOCK", 16)
    assert sorted(map(tuple, rank_documents(docs, items).collect())) == want
    assert not rank_documents(docs.limit(0), items).collect()
    assert not rank_documents(docs, items.limit(0)).collect()


def test_masks_that_cannot_reach_the_best_are_not_scored():
    rng = np.random.default_rng(1)
    held = [np.flatnonzero(rng.random(40) < np.linspace(0.9, 0.02, 40)) for _ in range(4000)]
    scoring = Scoring(4000, 4000 * 50, np.arange(40) ** 2 * 5)
    terms = np.concatenate(held)
    block = Block(scoring, np.arange(4000), np.full(4000, 50), np.append(0, np.cumsum([len(h) for h in held])), terms, np.ones(len(terms), dtype=np.int64))
    search = Search({t: 1 for t in range(40)}, 20)
    assert 20 <= search.look(block) < 400
    scores = np.array([int(scoring.parts(h, np.ones(len(h), dtype=np.int64), np.full(len(h), 50)).sum()) for h in held])
    assert search.best == sorted((-s, i) for i, s in enumerate(scores.tolist()))[:20]
