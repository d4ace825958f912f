"""Ranked word search: the highest-scoring documents of a corpus for each of many query texts.

1. Every document is read once and kept as its number of terms and how often it has each term that some
   query asks for.
2. Documents are taken in blocks. For each term a bitmap marks the block's documents that hold it. For each
   query, its terms' bitmaps give every document a mask of matched terms, and equal masks form a group.
3. A mask can score at most the sum of its terms' highest parts in the block. Masks are scored from the
   highest such sum down, until none left can reach the documents found so far. Those are carried from
   block to block, so most later blocks are passed over.
4. What each task found is merged to the highest of each query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from bladewear.llm.storage import saved, table

FOUND = 20
BLOCK = 4096
# Queries are answered together up to this many characters; more take further passes over the corpus.
PASS_CHARS = 1_000_000
# Masks are scored in rounds of at least this many documents.
ROUND = 64

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A to Z are lowered.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; a null text has none."""
    return (text or b"").translate(_TERM_BYTES).split()


def term_index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per row: doc_id, n_terms (repeats counted), and the terms of the vocabulary it holds with their occurrences."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                found = terms_of(text)
                known = Counter(map(vocabulary.get, found))
                known.pop(None, None)
                sizes.append(len(found))
                terms.append(list(known))
                counts.append(list(known.values()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                                             names=["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, n_terms long, terms array<int>, counts array<int>")


@dataclass(frozen=True)
class Scoring:
    """What a document's score depends on besides its own terms: documents with terms, all their terms, and a weight per term."""

    documents: int
    occurrences: int
    weights: np.ndarray

    @classmethod
    def of(cls, index: DataFrame, terms: int) -> Scoring:
        """Counted over a whole index; rarer terms weigh more."""
        n, total = index.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        held = np.zeros(terms, dtype=np.int64)
        for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[row["term"]] = row["count"]
        return cls(n, total, np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held.tolist()], dtype=np.int64))

    def parts(self, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What each occurrence count adds to the score of its document, which has ``sizes`` terms. All in 64-bit integers."""
        damping = 75 + 25 * sizes * self.documents // max(1, self.occurrences)
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * damping))


class Block:
    """Some documents of an index: their terms' parts by document, and a bitmap of the documents that hold each term."""

    def __init__(self, scoring: Scoring, docs: np.ndarray, sizes: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        self.docs, self.terms = docs, terms
        self.lengths = np.diff(ends)
        self.starts = ends[:-1] - ends[0]
        owner = np.repeat(np.arange(len(docs)), self.lengths)
        self.parts = scoring.parts(terms, counts, sizes[owner])
        self.highest = np.zeros(len(scoring.weights), dtype=np.int64)
        np.maximum.at(self.highest, terms, self.parts)
        self.bitmaps = np.zeros((len(scoring.weights), -(-len(docs) // 8)), dtype=np.uint8)
        np.bitwise_or.at(self.bitmaps, (terms, owner >> 3), (128 >> (owner & 7)).astype(np.uint8))

    def groups(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents grouped by which of ``terms`` they hold: their order, where groups start in it, and each group's matches."""
        matches = np.unpackbits(self.bitmaps[terms], axis=1, count=len(self.docs))
        masks = np.packbits(matches, axis=0)
        masks = np.vstack([masks, np.zeros((-len(masks) % 8, masks.shape[1]), dtype=np.uint8)])
        keys = np.ascontiguousarray(masks.T).view(np.uint64)
        order = np.lexsort(keys.T)
        changed = (keys[order][1:] != keys[order][:-1]).any(axis=1)
        firsts = np.append(0, np.flatnonzero(changed) + 1)
        return order, firsts, matches[:, order[firsts]]

    def scores(self, chosen: np.ndarray, terms: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Exact scores of some documents for a query's ``terms``, in ascending order, each taken ``repeats`` times."""
        lengths = self.lengths[chosen]
        before = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(self.starts[chosen] - before, lengths)
        held = self.terms[at]
        match = np.minimum(np.searchsorted(terms, held), len(terms) - 1)
        sums = np.append(0, np.cumsum(self.parts[at] * np.where(terms[match] == held, repeats[match], 0)))
        return sums[before + lengths] - sums[before]


class Search:
    """One query and the best documents found for it so far, as (-score, doc_id), best first."""

    def __init__(self, terms: dict[int, int], most: int):
        self.terms, self.repeats = np.array(sorted(terms.items()), dtype=np.int64).T
        self.most, self.best = most, []

    def may_enter(self, score: int) -> bool:
        """Whether a document of this score could still be among the best; a tie could win by its identifier."""
        return score > 0 and (len(self.best) < self.most or score >= -self.best[-1][0])

    def look(self, block: Block) -> int:
        """Takes the block's documents that belong to the best, and returns how many it scored."""
        highest = block.highest[self.terms] * self.repeats
        if not self.may_enter(int(highest.sum())):
            return 0
        order, firsts, matches = block.groups(self.terms)
        reach = (highest[:, None] * matches).sum(axis=0)
        ends, scored = np.append(firsts[1:], len(order)), 0
        chosen: list[np.ndarray] = []
        waiting = 0
        for group in np.argsort(-reach, kind="stable").tolist():
            if not self.may_enter(int(reach[group])):
                break
            chosen.append(order[firsts[group]:ends[group]])
            waiting += len(chosen[-1])
            if waiting >= ROUND:
                scored += self._take(block, chosen)
                chosen, waiting = [], 0
        return scored + (self._take(block, chosen) if chosen else 0)

    def _take(self, block: Block, chosen: list[np.ndarray]) -> int:
        places = np.concatenate(chosen)
        scores = block.scores(places, self.terms, self.repeats)
        fresh = [(-s, d) for s, d in zip(scores.tolist(), block.docs[places].tolist()) if self.may_enter(s)]
        self.best = sorted(self.best + fresh)[:self.most]
        return len(places)


def _blocks(batches: Iterator[pa.RecordBatch], scoring: Scoring) -> Iterator[Block]:
    for batch in batches:
        for first in range(0, len(batch), BLOCK):
            part = batch.slice(first, BLOCK)
            column = lambda name: part[name].to_numpy(zero_copy_only=False)
            ends = part["terms"].offsets.to_numpy()
            yield Block(scoring, column("doc_id"), column("n_terms"), ends, part["terms"].flatten().to_numpy(), part["counts"].flatten().to_numpy().astype(np.int64))


def rank_documents(docs: DataFrame, items: DataFrame, most: int = FOUND) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``most`` documents with the highest score above 0 for each item (item_id, text).

    A document scores, for each term of the item with its repeats, the term's weight times a share that
    grows with the term's occurrences and falls with the document's length. Equal scores go by ascending
    doc_id. Whole texts are read; null and empty ones match nothing. Documents without an identifier count
    for the weights but are not ranked; rows that repeat one are ranked each on its own. Items that share
    an identifier count as one with the terms of all their different texts; those without are left out.
    Other columns are ignored, and an empty table gives an empty result.
    """
    items = items.select("item_id", "text").where("item_id IS NOT NULL").distinct()
    chars = items.agg(F.coalesce(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 100), F.lit(0))).first()[0]
    passes = chars // PASS_CHARS + 1
    found = [_rank(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k), most) for k in range(passes)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _rank(docs: DataFrame, items: DataFrame, most: int) -> DataFrame:
    """:func:`rank_documents` for items that fit on the driver."""
    vocabulary: dict[bytes, int] = {}
    asked: dict[object, Counter] = {}
    for row in items.collect():
        terms = (vocabulary.setdefault(t, len(vocabulary)) for t in terms_of((row["text"] or "").encode("utf-8", "surrogatepass")))
        asked.setdefault(row["item_id"], Counter()).update(terms)
    asked = {item: terms for item, terms in asked.items() if terms}
    index = saved(term_index(docs, vocabulary))
    scoring = Scoring.of(index, len(vocabulary))
    kind = items.schema["item_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {item: Search(terms, most) for item, terms in asked.items()}
        for block in _blocks(batches, scoring):
            for one in searches.values():
                one.look(block)
        rows = [{"item_id": item, "doc_id": doc, "score": -score} for item, one in searches.items() for score, doc in one.best]
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = to_arrow_schema(StructType([items.schema["item_id"]]).add("doc_id", LongType()).add("score", LongType()))
    best = index.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, f"item_id {kind}, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def lexical_search_query(spark: SparkSession, root: str) -> DataFrame:
    """For each benchmark item the documents that match its words best."""
    return rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
