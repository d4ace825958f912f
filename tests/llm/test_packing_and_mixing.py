"""Packing as an exact round trip, and the mix against its targets."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
from corpus_rows import ODD, documents, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bladewear.llm.mixing import mix_sources, mix_stage
from bladewear.llm.packing import pack, plan_sequences
from bladewear.llm.tokens import tokenizer_path


def test_pieces_hold_every_token_once_and_fill_sequences_without_gaps(spark):
    texts = [*ODD, *(prose(i, 10 + 60 * i) for i in range(12)), "one<|endoftext|> two <|endoftext|>", "<|endof text|>"]
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack(documents(spark, texts), path).collect()
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert all(r.length == 1024 for r in pieces[1:]) and (len(ids) > 1024 or len(pieces) == 1)
        at = 0
        for r in pieces:
            assert r.start == at and r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], dtype="<u4").tobytes())
            at += r.length
        assert at == len(ids)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
    assert not pack(documents(spark, []), path).collect()


def test_plans_place_every_piece_and_come_near_the_lower_bound():
    rng = random.Random(4)
    counts = Counter(rng.randint(1, 1024) for _ in range(20_000))
    runs, sequences = plan_sequences(counts)
    assert Counter({x: sum(r[2] for r in runs if r[0] == x) for x in counts}) == counts
    assert sequences <= plan_sequences(counts, short_shares=(1.0,))[1]
    assert sequences <= 1.02 * sum(x * n for x, n in counts.items()) / 1024
    assert plan_sequences({}) == ([], 0)


def test_mix_meets_targets_and_repeats_itself(spark):
    sources = [("a", "b", "c", None)[0 if i % 2 else (i // 2) % 4] for i in range(400)]
    docs = documents(spark, [*(prose(i, 5 + i % 40) for i in range(398)), None, ""], sources)
    rows = mix_sources(docs).collect()
    assert {r.doc_id: r.copies for r in rows} == {r.doc_id: r.copies for r in mix_sources(docs.repartition(7)).collect()}
    total = sum(r["size"] for r in rows)
    sizes, targets = Counter(), {r.source: r.target for r in rows}
    for r in rows:
        sizes[r.source] += r["size"]
    # Weights 5, 2, 1, 5 in the order a, b, c, null, filled by hand.
    weights, capped = {"a": 5, "b": 2, "c": 1, None: 5}, set()
    while True:
        level = (total - sum(3 * sizes[s] for s in capped)) / sum(w for s, w in weights.items() if s not in capped)
        over = {s for s, w in weights.items() if s not in capped and w * level > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    for s, w in weights.items():
        assert abs(targets[s] - (3 * sizes[s] if s in capped else w * level)) < 1e-6
        assert abs(sum(r.copies * r["size"] for r in rows if r.source == s) - targets[s]) <= 0.01 * targets[s]
        # The tilt depends on length: rates of a source rise or fall with it, by the same exponent a word.
        tilts = [math.log(r.rate) / r["size"] for r in rows if r.source == s and r["size"] and r.rate < 3]
        assert not tilts or max(tilts) - min(tilts) < 1e-9
        assert abs(sum(r.rate * r["size"] for r in rows if r.source == s) - targets[s]) <= 1e-6 * targets[s]
    assert max(r.copies for r in rows) <= 3
    assert mix_stage(spark, docs, "").columns == docs.columns
    assert mix_stage(spark, docs, "").count() == sum(r.copies if r["size"] else 1 for r in rows)
    assert not mix_sources(documents(spark, [])).collect()


def test_repeated_rows_do_not_overshoot_a_target(spark):
    docs = documents(spark, [prose(1, 40)] * 30 + [prose(i, 10 + i) for i in range(60)], ["a"] * 30 + ["b"] * 60).withColumn("doc_id", F.col("doc_id") % 7)
    rows = mix_sources(docs).collect()
    for source in "ab":
        taken = sum(r.copies * r["size"] for r in rows if r.source == source)
        assert 0 <= next(r.target for r in rows if r.source == source) - taken <= 70
