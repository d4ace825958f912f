"""Near duplicates, repeated passages and components against brute force."""

from __future__ import annotations

import hashlib
import itertools
import tracemalloc

import numpy as np
import pytest
from corpus_rows import ODD, documents, prose

from bladewear.llm import near_duplicates as nd
from bladewear.llm import repeated_passages as rp
from bladewear.llm.components import components


def variants() -> list[str | None]:
    base = prose(1, 120).split()
    changed = [" ".join(w if i % k else "changed" for i, w in enumerate(base)) for k in (7, 20, 40, 60, 90)]
    shared = prose(2, 40)
    mixed = [prose(10 + i, 30) + " " + shared + " " + prose(20 + i, 30) for i in range(6)]
    return [*ODD, " ".join(base), *changed, " ".join(base).upper(), *mixed, *mixed[:2], "One", prose(3, 60) + " " + prose(3, 60)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}
    assert not components(spark.createDataFrame([], "a long, b long")).collect()


def test_near_duplicates_match_all_pairs(spark):
    texts = variants()
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()})
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert not nd.near_duplicates(documents(spark, [])).collect()


def test_deduplicating_keeps_columns_and_one_of_each_group(spark):
    docs = documents(spark, [prose(5, 50), prose(5, 50), None, prose(6, 50)])
    kept = nd.deduplicate_stage(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


@pytest.mark.parametrize("block_bytes", [500, 2_000_000])
def test_repeated_bytes_match_a_plain_scan(spark, monkeypatch, block_bytes):
    """In one block, and in many of which some hold a text longer than a block should be."""
    monkeypatch.setattr(rp, "BLOCK_BYTES", block_bytes)
    texts = variants()
    seen, want = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = [True] * 100
            seen.add(data[p:p + 100])
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        want[i] = len(data), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()
    rows = rp.without_repeats(documents(spark, texts)).collect()
    got = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), hashlib.sha256(r.kept).hexdigest()) for r in rows}
    assert got == want
    assert not rp.without_repeats(documents(spark, [])).collect()
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("text_blocks")]


def test_rows_that_repeat_an_identifier_lose_the_later_copy(spark):
    text = prose(8, 50)
    docs = documents(spark, [text, prose(9, 50)])
    rows = rp.without_repeats(docs.unionByName(docs)).collect()
    assert sorted((r.doc_id, len(r.kept)) for r in rows) == [(0, 0), (0, len(text)), (1, 0), (1, len(prose(9, 50)))]


def test_strings_with_equal_names_but_other_sums_are_told_apart():
    names, checks = np.array([5, 5, 5, 9], dtype=np.uint64), np.array([1, 1, 2, 2], dtype=np.uint32)
    assert rp._firsts(names, checks).tolist() == [True, False, True, True]


def test_a_block_takes_few_bytes_of_memory_for_each_of_its_text():
    data = np.random.default_rng(1).integers(97, 123, 1_000_000, dtype=np.uint8).tobytes()  # made up for the test
    tracemalloc.start()
    rp.Search(rp.Block(data, np.arange(2), np.array([400_000, 600_000]))).count_members()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * len(data)
