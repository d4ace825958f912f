"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Every document is reduced to the set of its word shingles; documents with equal sets form a class,
   and only one document of each class goes on, so thousands of copies cost no more than one.
2. Signatures are cut into bands. Documents that share a band are candidates. A group is not paired
   out: each member is first compared with the smallest one only, and groups that this leaves in
   several components are compared across those components, in blocks of bounded size.
3. A candidate's signature is compared batch by batch. As soon as the posterior probability that the
   similarity reaches the threshold falls below the accepted miss probability, the pair is dropped.
4. What survives is confirmed on the full shingle sets, and confirmed links are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bladewear.llm.components import components
from bladewear.llm.shingles import mixed, shingle_sets
from bladewear.llm.storage import saved, table

PERCENT = 75
BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS
BATCH = 32
MISS = 1e-6
BLOCK = 2000

_RANDOM = np.random.default_rng(77)
_FACTORS = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint32)


def fewest_matches(percent: int = PERCENT, miss: float = MISS) -> np.ndarray:
    """After each batch, the fewest equal hashes with which a pair stays.

    With an even prior, the similarity after m equal hashes of n follows a beta distribution, whose
    upper tail at the threshold is the chance of at most m successes in n + 1 trials.
    """
    t, bounds = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        bounds.append(m)
    return np.array(bounds)


def plausible(a: np.ndarray, b: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which rows of two signature arrays stay candidates, comparing batch after batch."""
    left, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for k, bound in enumerate(bounds):
        batch = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (a[left, batch] == b[left, batch]).sum(axis=1)
        left, matches = left[matches >= bound], matches[matches >= bound]
    return left


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: n_shingles, ``set_id`` that equals for equal sets, the signature and its band hashes."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, found in zip(batch["doc_id"], shingle_sets(list(batch["text"]))):
                if not len(found):
                    rows.append((doc, 0, None, None, None))
                    continue
                signature = np.full(HASHES, 2**32 - 1, dtype=np.uint32)
                short = (found >> np.uint64(32)).astype(np.uint32)
                for k in range(0, len(short), 2048):
                    np.minimum(signature, (short[k:k + 2048, None] * _FACTORS + _SHIFTS).min(axis=0), out=signature)
                pairs = signature.view(np.uint64).reshape(BANDS, BAND_ROWS // 2)
                bands = mixed(mixed(pairs[:, 0] + np.arange(BANDS, dtype=np.uint64)) + pairs[:, 1])
                whole = np.array([found.sum(dtype=np.uint64), mixed(found).sum(dtype=np.uint64)])
                rows.append((doc, len(found), whole.tobytes(), signature.tobytes(), bands.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "signature", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        sketch, f"doc_id {kind}, n_shingles long, set_id binary, signature binary, bands array<long>")


def _signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint32).reshape(-1, HASHES)


def _held(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """1 for each value that the sorted ``among`` holds."""
    return (among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values).astype(np.int64)


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.iloc[k:k + 500]
                linked = []
                for a, b in zip(shingle_sets(list(part["text_a"])), shingle_sets(list(part["text_b"]))):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    linked.append(100 * both >= percent * (len(a) + len(b) - both))
                yield part.loc[linked, ["a", "b"]]

    text_a = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    text_b = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    kinds = ", ".join(f"{c} {pairs.schema[c].dataType.simpleString()}" for c in ("a", "b"))
    return pairs.join(text_b, "b").join(text_a, "a").select("a", "b", "text_a", "text_b").mapInPandas(confirm, kinds)


def near_duplicates(docs: DataFrame, percent: int = PERCENT, miss: float = MISS) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row.

    Documents are linked when their shingle sets overlap by ``percent`` of their union; a component is
    named by its smallest doc_id. Texts without words are linked with nothing. Rows without an
    identifier get no component. Other columns are ignored; an empty table gives an empty result.
    """
    bounds = fewest_matches(percent, miss)
    known = docs.where(F.col("doc_id").isNotNull())
    sketched = saved(sketches(docs))
    one = F.min(F.struct("doc_id", "signature", "bands"))
    classes = saved(sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id").agg(one.alias("one"))
                    .select("set_id", F.col("one.doc_id").alias("id"), "one.signature", "one.bands"))
    banded = classes.select("id", F.explode("bands").alias("band"))
    groups = banded.groupBy("band").agg(F.min("id").alias("centre"), F.count("id").alias("members")).where("members > 1")
    grouped = saved(banded.join(groups, "band"))

    kinds = ", ".join(f"{c} {classes.schema['id'].dataType.simpleString()}" for c in ("a", "b"))

    def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.iloc[plausible(_signatures(batch["of_a"]), _signatures(batch["of_b"]), bounds)][["a", "b"]]

    signed = lambda name: classes.select(F.col("id").alias(name), F.col("signature").alias(f"of_{name}"))
    starred = grouped.where("id != centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    candidates = starred.join(signed("b"), "b").join(signed("a"), "a").select("a", "b", "of_a", "of_b").mapInPandas(prune, kinds)
    links = saved(confirmed(candidates, known, percent))
    joined = saved(components(links))

    # Groups whose members are still in several components: compare across those, block by block.
    placed = (grouped.where("members > 2").join(joined, F.col("id") == F.col("node"), "left")
              .select("band", "id", "members", F.coalesce("component", "id").alias("component")))
    split = placed.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi").select("band")
    blocks = F.ceil(F.col("members") / F.lit(BLOCK)).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (placed.join(split, "band").withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"), "own", "id", "component"))

    def across(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        """Links between components, no more than it takes to join them; pairs within one block are compared where both blocks are it."""
        signature, block, ids = _signatures(group["signature"]), group["own"].to_numpy(), group["id"].to_numpy()
        bands, texts, found = np.stack(group["bands"]), group["text"].to_numpy(), []
        component, here = group["component"].to_numpy().copy(), np.flatnonzero(bands[0] == key[0])[0]
        sets: dict[int, np.ndarray] = {}
        for k in range(len(group) - 1):
            rest = np.arange(k + 1, len(group))
            rest = rest[(component[rest] != component[k]) & ((block[rest] != block[k]) | (key[1] == key[2]))]
            rest = rest[~(bands[rest, :here] == bands[k, :here]).any(axis=1)]  # those met in an earlier band
            rest = rest[plausible(np.broadcast_to(signature[k], (len(rest), HASHES)), signature[rest], bounds)]
            if not len(rest):
                continue
            for i in (k, *rest):
                if i not in sets:
                    sets[i] = next(shingle_sets([texts[i]]))
            sizes = np.array([len(sets[i]) for i in rest])
            both = np.add.reduceat(_held(np.concatenate([sets[i] for i in rest]), sets[k]), np.concatenate([[0], np.cumsum(sizes)[:-1]]))
            for i in rest[100 * both >= percent * (sizes + len(sets[k]) - both)]:
                if component[i] != component[k]:
                    found.append((ids[k], ids[i]))
                    component[component == component[i]] = component[k]
        return pd.DataFrame(found, columns=["a", "b"])

    texts = known.select(F.col("doc_id").alias("id"), "text")
    more = saved(dealt.join(classes.select("id", "signature", "bands"), "id").join(texts, "id")
                 .groupBy("band", "lo", "hi").applyInPandas(across, kinds))
    if more.head(1):
        joined = components(links.unionByName(more))
    by_set = (classes.select("set_id", "id").join(joined, F.col("id") == F.col("node"), "left")
              .select("set_id", F.coalesce("component", "id").alias("component_id")))
    return (sketched.select("doc_id", "n_shingles", "set_id").join(by_set, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def near_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document, and which document of it stays."""
    return near_duplicates(table(spark, root, "documents")).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def deduplicate_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near copies, the one with the smallest identifier; others as they came."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*[docs[f"`{c}`"] for c in docs.columns])
