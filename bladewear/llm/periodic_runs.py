"""Periodic runs of words: stretches that repeat with a fixed period and can't be extended.

The suffixes of a text's words are sorted, and classes of suffixes are united by decreasing length of
their common prefix (LCP), as Kruskal's algorithm unites trees. Each class keeps its positions in order.
Where a union makes two positions neighbours whose distance is at most the LCP, the words between them
repeat at once: they seed a run whose smallest period is that distance. A run is found from its first
position, the one with the longest common prefix, so each is found exactly once.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SHORTEST_RUN = 12

_RANDOM = np.random.default_rng(12)
_PLACE = _RANDOM.integers(0, 2**63, SHORTEST_RUN, dtype=np.uint64) | np.uint64(1)

Run = tuple[int, int, int]


def may_repeat(ids: np.ndarray, words: int) -> bool:
    """False only if no ``words`` neighbouring numbers occur twice."""
    hashes = np.zeros(max(0, len(ids) - words + 1), dtype=np.uint64)
    spread = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    spread ^= spread >> np.uint64(29)
    for k in range(words):
        hashes += spread[k:k + len(hashes)] * _PLACE[k]
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def sorted_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the suffixes start, in sorted order, and how many numbers each shares with the one before it.

    Ranks of stretches of 1, 2, 4, ... numbers are kept until all differ, four bytes a number each.
    """
    n, length = len(ids), 1
    ranks = [np.append(ids, -1).astype(np.int32)]
    while True:
        later = np.full(n, -1, dtype=np.int64)
        later[:max(0, n - length)] = ranks[-1][length:n]
        keys = (ranks[-1][:n].astype(np.int64) << 32) + later + 1
        order = np.argsort(keys, kind="stable")
        new = np.append(0, np.cumsum(keys[order][1:] != keys[order][:-1]))
        if new[-1] == n - 1:
            break
        rank = np.full(n + 1, -1, dtype=np.int32)
        rank[order] = new
        ranks.append(rank)
        length *= 2
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        step = (ranks[level][a] == ranks[level][b]).astype(np.int64) << level
        a, b, shared = a + step, b + step, shared + step
    return order, np.append(0, shared)


def united(large: list[int], small: list[int]) -> Iterator[tuple[int, int]]:
    """Puts the positions of ``small`` into ``large``, and gives the pairs that become neighbours."""
    if len(small) * 8 > len(large):
        large += small
        large.sort()
    else:
        for x in small:
            insort(large, x)
    own = set(small)
    for x in small:
        at = bisect_left(large, x)
        if at and large[at - 1] not in own:
            yield large[at - 1], x
        if at + 1 < len(large) and large[at + 1] not in own:
            yield x, large[at + 1]


def find_runs(ids: np.ndarray, shortest: int = SHORTEST_RUN) -> list[Run]:
    """(start, length, period) of every run of at least ``shortest`` numbers and two periods, by start, then period.

    In a run of length n and smallest period q, the suffixes q apart share n - q numbers. That is at least
    half of ``shortest``, so classes that share less are never united, and most texts have none that do.
    """
    least = (shortest + 1) // 2
    if len(ids) < shortest or not may_repeat(ids, least):
        return []
    order, shared = sorted_suffixes(ids)
    joins = np.flatnonzero(shared >= least)
    joins = joins[np.argsort(-shared[joins], kind="stable")]
    suffixes, ids = order.tolist(), ids.tolist()
    parent: dict[int, int] = {}
    positions: dict[int, list[int]] = {}
    runs = []
    for k, common in zip(joins.tolist(), shared[joins].tolist()):
        roots = []
        for node in (suffixes[k - 1], suffixes[k]):
            while (above := parent.setdefault(node, node)) != node:
                parent[node] = parent[above]
                node = parent[node]
            roots.append(node)
        large, small = sorted(roots, key=lambda root: -len(positions.setdefault(root, [root])))
        parent[small] = large
        for i, j in united(positions[large], positions.pop(small)):
            if j - i <= common and j - i + common >= shortest and (i == 0 or ids[i - 1] != ids[j - 1]):
                runs.append((i, j - i + common, j - i))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by single spaces, each run cut down to its first period."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept).tolist()])


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST_RUN) -> DataFrame:
    """Per row: doc_id, runs (an array of start, length and period in words, by start, then period) and collapsed, the text without its repetitions.

    Words are runs of characters other than space and tab to return. Texts are read whole, one at a time;
    a null or empty one has no run and collapses to an empty text. Rows that repeat an identifier are read
    each on its own; other columns are ignored; an empty table gives an empty result.
    """
    item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words, seen = (text or b"").split(), {}
                runs = find_runs(np.fromiter((seen.setdefault(w, len(seen)) for w in words), dtype=np.int64, count=len(words)), shortest)
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                texts.append(collapsed(words, runs))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, type=pa.list_(item)), pa.array(texts, type=pa.binary()).view(pa.string())],
                                             names=["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
