"""Nearest neighbours by cosine with an inverted multi-index.

Unit vectors are cut in two halves, each quantised with a small codebook of its own, so that pairs of
centroids make a fine grid from few centroids. The codebooks are fitted on a bounded sample; every
vector is indexed. The index lies in shards of bounded size, dealt by a hash of the identifier, so
that neither many copies of one vector nor a crowded cell gathers in one task.

Queries, in blocks of bounded size too, go to every shard. There a heap yields the pairs of centroids by
summed distance from the query, and the entries of their cells are ranked with their original vectors. The
walk ends once it has seen a set share of the shard, or when no remaining cell can hold anything nearer than
what was found. The share sets the recall: vectors without any clusters, the hardest kind, need the default
for a recall above 0.95, and every further one of an identical group is found at once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bladewear.llm.storage import saved, table

CENTROIDS = 16
SAMPLE_ROWS = 10_000
SHARD_ROWS, BLOCK_ROWS = 32_768, 2_048
# How much of a shard a walk sees at most, unless it lacks results.
SEEN = 0.7
# Entries ranked together during a walk.
BATCH = 512


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of rows that have a direction: of the commonest length, finite and not all zero."""
    lengths = vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & (F.size("embedding") == (lengths["n"] if lengths else -1)) & finite
        & F.exists("embedding", lambda x: x != 0))


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Directions; scaling by the largest part first keeps tiny and huge vectors exact."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def fit_codebooks(vectors: DataFrame, rows: int, centroids: int = CENTROIDS) -> list[np.ndarray]:
    """Centroids of the first and of the second halves of a sample by hash of identifier, at most about SAMPLE_ROWS rows."""
    share = min(1.0, SAMPLE_ROWS / max(1, rows))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    part = (vectors.where(F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1_000_000)) <= int(share * 1_000_000))
            .select(F.transform("embedding", lambda x: x.cast("double")).alias("v"), length.alias("length")).where("length > 0 AND length < double('Infinity')"))
    sample = saved(part.select(F.transform("v", lambda x: x / F.col("length")).alias("v")))
    books, size = [], F.size("v")
    for half in (F.slice("v", F.lit(1), F.floor(size / 2).cast("int")), F.slice("v", F.floor(size / 2).cast("int") + 1, size)):
        halves = sample.select(array_to_vector(F.when(F.size(half) > 0, half).otherwise(F.array(F.lit(0.0)))).alias("features"))
        found = KMeans(k=centroids, seed=5, maxIter=10).fit(halves).clusterCenters() if halves.head(1) else [np.zeros(1)]
        books.append(np.array(found))
    return books


class MultiIndex:
    """The index of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]):
        self.ids, self.unit = ids, _unit(vectors)
        self.cut = vectors.shape[1] // 2
        self.books, cells, self.reach = books, [], []
        for half, book in zip(self._halves(self.unit), books):
            away = np.linalg.norm(half[:, None, :] - book[None], axis=2)
            nearest = away.argmin(axis=1)
            cells.append(nearest)
            # How far the entries of each centroid lie from it at most; none lie at an unused one.
            reach = np.full(len(book), -np.inf)
            np.maximum.at(reach, nearest, away[np.arange(len(half)), nearest])
            self.reach.append(reach)
        cell = cells[0] * len(books[1]) + cells[1]
        # Entries lie in the order of their cells, so a cell is a slice.
        order = np.argsort(cell, kind="stable")
        self.ids, self.unit = self.ids[order], self.unit[order]
        self.bounds = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def _halves(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (unit[..., :self.cut], unit[..., self.cut:]) if self.cut else (np.zeros((*unit.shape[:-1], 1)), unit)

    def _pairs(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """(least squared distance of an entry, cell) of the pairs of used centroids by summed distance: a heap over two sorted lists."""
        lists = []
        for half, book, reach in zip(self._halves(query), self.books, self.reach):
            away = np.linalg.norm(book - half, axis=1)
            least = np.maximum(0, away - reach) ** 2
            lists.append([(float(away[c] ** 2), float(least[c]), int(c)) for c in np.argsort(away) if np.isfinite(least[c])])
        first, second = lists
        heap = [(first[0][0] + second[0][0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield first[i][1] + second[j][1], first[i][2] * len(self.books[1]) + second[j][2]
            if j + 1 < len(second):
                heapq.heappush(heap, (first[i][0] + second[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (first[i + 1][0] + second[0][0], i + 1, 0))

    def search(self, query_id: int, query: np.ndarray, k: int, share: float = SEEN) -> tuple[list[tuple[int, float]], int]:
        """The ``k`` nearest entries found other than the query's own, nearest first, ties to the smaller identifier; and how many were ranked."""
        best: list[tuple[float, int]] = []
        waiting: list[tuple[int, int]] = []
        seen = held = 0

        def rank() -> None:
            ids = np.concatenate([self.ids[a:b] for a, b in waiting])
            scores = np.concatenate([self.unit[a:b] @ query for a, b in waiting])
            near = (ids != query_id) & (scores >= (-best[-1][0] - 1e-9 if len(best) == k else -np.inf))
            if near.sum() > k:
                near &= scores >= np.partition(scores[near], -k)[-k] - 1e-9
            # The same sum in the same order for every pair, whatever its block, so that ties are ties.
            exact = (np.concatenate([self.unit[a:b] for a, b in waiting])[near] * query).sum(axis=1)
            best.extend(zip((-exact).tolist(), ids[near].tolist()))
            best.sort()
            del best[k:]
            waiting.clear()

        for distance, cell in self._pairs(query):
            a, b = self.bounds[cell], self.bounds[cell + 1]
            if a == b or len(best) == k and distance > 2 + 2 * best[-1][0] + 1e-9:
                continue
            if seen >= share * len(self.ids) and len(best) == k:
                break
            waiting.append((a, b))
            seen, held = seen + b - a, held + b - a
            if held >= BATCH or seen >= share * len(self.ids):
                rank()
                held = 0
        if waiting:
            rank()
        return [(i, -s) for s, i in best], seen


def nearest(vectors: DataFrame, queries: Column, k: int = 5, share: float = SEEN) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other vectors found for every row that ``queries`` picks.

    With a ``share`` of 1 the result is exact.

    ``score`` is the cosine in double precision. Vectors that are null, zero, not finite or of an
    unusual length take no part. Rows that repeat an identifier are entries of their own, never
    neighbours of a query with that identifier. An empty table gives an empty result.
    """
    usable = saved(usable_vectors(vectors))
    rows = usable.count()
    books, shards = fit_codebooks(usable, rows), max(1, -(-rows // SHARD_ROWS))
    asked = usable.where(queries).dropDuplicates(["vec_id"])
    blocks = max(1, -(-asked.count() // BLOCK_ROWS))
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    entries = usable.withColumn("shard", dealt(shards)).withColumn("block", every(blocks))
    asked = asked.withColumn("block", dealt(blocks)).withColumn("shard", every(shards))

    def search(entries: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(entries) and len(asked):
            index = MultiIndex(entries["vec_id"].to_numpy(), np.stack(entries["embedding"]).astype(np.float64), books)
            units = _unit(np.stack(asked["embedding"]).astype(np.float64))
            for query_id, query in zip(asked["vec_id"].tolist(), units):
                found += [(query_id, vec_id, score) for vec_id, score in index.search(query_id, query, k, share)[0]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    near = (entries.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
            .applyInPandas(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_query(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
