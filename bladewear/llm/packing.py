"""Packing documents into training sequences of a fixed number of tokens.

How many sequences are needed depends only on how many pieces there are of each length, a table no
longer than the sequence whatever the size of the corpus. It is planned in three steps:

1. Linear grouping: the long pieces, sorted by length, are cut into groups of equal number, and every
   length is rounded up to the longest of its group, which leaves a few sizes.
2. The best mix of configurations (which sizes share a sequence) of those few sizes is the solution of
   a linear programme, found by column generation. Actual pieces then take the places of their group.
3. Short pieces, and the long ones that whole numbers of configurations leave over, go where they fit
   best, longest first.

The plan is a list of runs: pieces of one length with ranks in a range stand at one offset in
consecutive sequences. Spark numbers the pieces of each length and looks every piece up in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bladewear.llm.storage import saved, table
from bladewear.llm.tokens import token_ids, tokenizer_path

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
GROUPS = 96
# Pieces up to this share of a sequence are short: they fill what the configurations leave. Which limit
# serves best depends on the lengths; each is tried, and the plan with the fewest sequences is taken. With
# the last limit all pieces are short, which is plain best fit.
SHORT_SHARES = (1 / 6, 0.45, 1.0)


def cut(length: int, most: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: full ones, after a shorter first one if need be."""
    first = length % most or min(length, most)
    return [(0, first)] + [(start, most) for start in range(first, length, most)]


def token_pieces(docs: DataFrame, path: str, most: int = SEQUENCE_TOKENS, end: int = END_OF_TEXT) -> DataFrame:
    """Per piece of each document: doc_id, piece, start, length, ids_crc32. A null text is empty and holds ``end`` alone."""
    last = np.array([end], dtype="<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = token_ids(path)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text or "") + last
                for k, (start, length) in enumerate(cut(len(ids) // 4, most)):
                    rows.append((doc, k, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(encode, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = 2000) -> list[tuple[np.ndarray, float]]:
    """The linear programme of fewest sequences: (how many of each size, how often used), by column generation."""
    n = len(sizes)
    basis = np.diag((capacity // sizes).astype(float))
    for _ in range(rounds):
        inverse = np.linalg.inv(basis)
        worth, used = inverse.sum(axis=0), inverse @ counts
        # The most valuable configuration at these prices: an unbounded knapsack over the capacity.
        value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            fits = np.flatnonzero(sizes <= room)
            gains = value[room - sizes[fits]] + worth[fits]
            best = int(gains.argmax())
            value[room], choice[room] = (gains[best], fits[best]) if gains[best] > value[room - 1] else (value[room - 1], -1)
        if value[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(n), capacity
        while room > 0:
            if choice[room] < 0:
                room -= 1
            else:
                column[choice[room]] += 1
                room -= int(sizes[choice[room]])
        step = inverse @ column
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    used = np.linalg.solve(basis, counts)
    return [(basis[:, j].astype(int), float(u)) for j, u in enumerate(used)]


class _Plan:
    """Runs of placed pieces, and the sequences that still have room, by how much."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left, self.ranks, self.capacity = dict(counts), dict.fromkeys(counts, 0), capacity
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.open: dict[int, list[tuple[int, int]]] = {}
        self.sequences = 0

    def place(self, length: int, sequence: int, number: int, offset: int) -> None:
        """One piece of ``length`` at ``offset`` in each of ``number`` sequences from ``sequence`` on."""
        self.runs.append((length, self.ranks[length], number, sequence, offset))
        self.ranks[length] += number
        self.left[length] -= number

    def configure(self, groups: list[list[int]], number: int) -> None:
        """``number`` new sequences with a piece from each of ``groups``, which list lengths in order of use."""
        ranges = [(self.sequences, number, 0)]
        self.sequences += number
        for lengths in groups:
            cut_up = []
            for sequence, n, offset in ranges:
                while n:
                    length = next(x for x in lengths if self.left[x])
                    some = min(n, self.left[length])
                    self.place(length, sequence, some, offset)
                    cut_up.append((sequence, some, offset + length))
                    sequence, n = sequence + some, n - some
            ranges = cut_up
        for sequence, n, offset in ranges:
            self.open.setdefault(self.capacity - offset, []).append((sequence, n))

    def fit(self, length: int) -> None:
        """All pieces of ``length`` still left, each into the sequence with the least room that holds it."""
        while count := self.left[length]:
            room = min((r for r, s in self.open.items() if r >= length and s), default=None)
            if room is None:
                room, number = self.capacity, -(-count // (self.capacity // length))
                self.open.setdefault(room, []).append((self.sequences, number))
                self.sequences += number
            sequence, n = self.open[room].pop()
            each = min(room // length, count)
            some = min(n, count // each)
            for k in range(each):
                self.place(length, sequence, some, self.capacity - room + k * length)
            self.open.setdefault(room - each * length, []).append((sequence, some))
            if some < n:
                self.open[room].append((sequence + some, n - some))


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS,
                   short_shares: tuple[float, ...] = SHORT_SHARES) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """The plan with the fewest sequences among those of the given limits between short and long pieces."""
    return min((_plan(counts, capacity, groups, share) for share in short_shares), key=lambda plan: plan[1])


def _plan(counts: dict[int, int], capacity: int, groups: int, short_share: float) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Runs (length, first rank, number, first sequence, offset) for all pieces, and the number of sequences."""
    plan = _Plan(counts, capacity)
    if counts.get(capacity):
        plan.configure([[capacity]], counts[capacity])
    long = sorted((x for x in counts if capacity * short_share < x < capacity), reverse=True)
    total = sum(counts[x] for x in long)
    members: list[list[int]] = []
    seen = 0
    for length in long:  # equal numbers of pieces to a group; a length stays whole
        if not members or seen >= len(members) * total / groups:
            members.append([])
        members[-1].append(length)
        seen += counts[length]
    if members:
        sizes = np.array([m[0] for m in members])
        wanted = np.array([sum(counts[x] for x in m) for m in members], dtype=float)
        for column, used in best_configurations(sizes, wanted, capacity):
            if number := int(used + 1e-6):
                plan.configure([members[g] for g in range(len(members)) for _ in range(column[g])], number)
    for length in sorted(counts, reverse=True):
        plan.fit(length)
    return plan.runs, plan.sequences


def pack(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS, end: int = END_OF_TEXT) -> DataFrame:
    """Every piece of every document with its place: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids followed by ``end``; one longer than ``capacity`` is cut into full
    pieces, the first of which may be shorter. Rows that repeat an identifier are packed each on its
    own. Other columns are ignored; an empty table gives an empty result.
    """
    pieces = saved(token_pieces(docs, path, capacity, end))
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(spread)))
    # The number of pieces before each (length, salt), so that a common length is numbered by many tasks.
    by_salt = saved(salted.groupBy("length", "salt").count())
    before = F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count")
    counts = {int(r["length"]): int(r["n"]) for r in by_salt.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    rank = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    ranked = (salted.withColumn("rank_in_salt", rank)
              .join(by_salt.select("length", "salt", before.alias("before")), ["length", "salt"])
              .withColumn("rank", (F.col("before") + F.col("rank_in_salt")).cast("long")))

    runs = np.array(sorted(plan_sequences(counts, capacity)[0]), dtype=np.int64).reshape(-1, 5)
    stride = np.int64(1 << 44)
    firsts = runs[:, 0] * stride + runs[:, 1]

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            run = runs[np.searchsorted(firsts, batch["length"].to_numpy() * stride + batch["rank"].to_numpy(), side="right") - 1]
            yield batch.drop(columns="rank").assign(sequence_id=run[:, 3] + batch["rank"].to_numpy() - run[:, 1], offset=run[:, 4])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kinds = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in columns)
    return ranked.select(*columns, "rank").mapInPandas(locate, f"{kinds}, sequence_id long, offset long")


def packing_query(spark: SparkSession, root: str) -> DataFrame:
    """The corpus packed into sequences of 1024 tokens."""
    return pack(table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))


def pack_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every piece of the given documents; the end of the corpus job."""
    return pack(docs, tokenizer_path("byte_bpe_50k.json"))
