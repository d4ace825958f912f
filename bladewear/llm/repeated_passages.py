"""Removal of passages that already occur earlier in the corpus, to the byte.

The work follows suffix sorting by bucket-pointer refinement: suffixes lie in buckets by their first
8 bytes, and a bucket is refined by the buckets that hold its members at a later offset. The refined
buckets are used again for the next step: 8 bytes become 16, 32 and 50, and only the 50-byte buckets with
several members are refined further, to 100 bytes and to the stretches that two such strings cover.
Bucket names are 64-bit numbers that come out alike in every task, so no task needs a table of all
suffixes. Before bytes go, 32 bits of an independent sum over the string itself must agree as well.

Texts are kept in blocks of a few megabytes, and blocks exchange only sorted names, dealt by name:

1. Initial buckets. Every 100-byte string is filed under the smallest of its 51 50-byte names. Blocks learn
   which of these buckets have members elsewhere; all others are done.
2. Refinement at the strings that have their smallest name right in their middle, about one in fifty, and
   at the stretches from one of them to the next. An earlier copy of a stretch settles all strings in it.
3. What is left open lies near the ends of passages. The buckets of those strings are marked in all blocks.
4. Marked buckets are refined in full, but for strings already known to be repeated: the first of a name never is.

A name is sent once per block, with the first document that holds it, so a passage that stands in a
third of all documents costs one entry a block and never gathers anywhere.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bladewear.llm.shingles import mixed, powers
from bladewear.llm.storage import saved, shared_folder, table

LENGTH = 100
HALF = LENGTH // 2
BLOCK_BYTES = 2_000_000
# Text per task that compares names.
BYTES_PER_PART = 64_000_000
_LAST = np.iinfo(np.int64).max
_BYTE = np.random.default_rng(911).integers(0, 2**64, 256, dtype=np.uint64)
_OFFSET = np.uint64(0xD6E8FEB86659FD93)
# Bytes of the initial buckets, and how far ahead each refinement up to HALF bytes looks.
GRAM, AHEAD = 8, (8, 16, 18)
# Bytes of text and runs of strings that are worked on at a time.
PIECE, RUNS = 1 << 16, 1 << 13
_POWER, _INVERSE = powers(PIECE)


def refined(bucket: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Names of the buckets of strings that are alike in their bucket and in the one that holds them further on."""
    named = bucket * _OFFSET
    named += later
    return mixed(named)


def _steps(low: np.ndarray, n: int) -> np.ndarray:
    """Every PIECE-th power up to the n-th, from the first PIECE ones."""
    high = np.repeat(low[-1:] * low[1:2], n // PIECE + 1)
    high[0] = 1
    return np.cumprod(high, dtype=np.uint64)


class Block:
    """The texts of some documents, in the order of their identifiers, and what is known of their strings.

    Strings that follow each other in a document and lie in one initial bucket form a run: ``first`` is where
    its first string starts, ``after`` the place after the start of its last one, and ``bucket`` their bucket.
    Work on every byte goes piece by piece, so that only ``halves`` and the sums take 8 bytes for each.
    """

    def __init__(self, data: bytes, docs: np.ndarray, lengths: np.ndarray):
        self.data, self.docs = np.frombuffer(data, dtype=np.uint8), docs
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        n = len(self.data)
        self.halves = np.empty(max(0, n - HALF + 1), dtype=np.uint64)
        grams = np.ndarray(max(0, n - GRAM + 1), dtype="<u8", buffer=data, strides=(1,)) if n >= GRAM else self.halves
        for k in range(0, len(self.halves), PIECE):
            named = grams[k:k + PIECE + HALF - GRAM].astype(np.uint64)
            for ahead in AHEAD:
                named = refined(named[:-ahead], named[ahead:])
            self.halves[k:k + PIECE] = named
        last = np.maximum(self.starts, self.ends - LENGTH + 1)  # after the last string of each document
        whole = np.ones(n + 1, dtype=bool)
        for start, end in zip(last, self.ends):
            whole[start:end] = False
        opens = np.zeros(n + 1, dtype=bool)  # where a document's first string starts
        opens[self.starts[last > self.starts]] = True
        first, bucket, before = [last[:0]], [self.halves[:0]], self.halves[:1]
        for k in range(0, n - LENGTH + 1, PIECE):
            least, width = self.halves[k:k + PIECE + HALF], 1
            while 2 * width <= HALF + 1:
                least, width = np.minimum(least[:-width], least[width:]), 2 * width
            least = np.minimum(least[:len(least) - (HALF + 1 - width)], least[HALF + 1 - width:])
            place = slice(k, k + len(least))
            begins = np.flatnonzero(whole[place] & (opens[place] | (np.concatenate([before, least[:-1]]) != least)))
            first.append(begins + k)
            bucket.append(least[begins])
            before = least[-1:]
        self.first, self.bucket = np.concatenate(first), np.concatenate(bucket)
        self.after = np.minimum(np.append(self.first[1:], n), last[np.searchsorted(self.ends, self.first, side="right")])
        self._sums = None

    def names(self, at: np.ndarray) -> np.ndarray:
        return refined(self.halves[at], self.halves[at + HALF])

    def stretch_names(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Names of strings of up to twice LENGTH, from the buckets of their first and last LENGTH bytes and their length."""
        return refined(self.names(start), self.names(end - LENGTH) + mixed((end - start).astype(np.uint64)))

    def checks(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """32 bits of a sum over all bytes of each string, wherever it stands."""
        if self._sums is None:
            n = len(self.data)
            self._sums, self._inverse = np.zeros(n + 1, dtype=np.uint64), _steps(_INVERSE, n)
            for k, power in zip(range(0, n, PIECE), _steps(_POWER, n)):
                piece = _BYTE[self.data[k:k + PIECE]]
                piece *= _POWER[:len(piece)]
                piece *= power
                piece[:1] += self._sums[k:k + 1]
                np.cumsum(piece, out=self._sums[k + 1:k + 1 + len(piece)])
        inverse = _INVERSE[start % PIECE] * self._inverse[start // PIECE]
        return (mixed((self._sums[end] - self._sums[start]) * inverse) >> np.uint64(32)).astype(np.uint32)

    def strings(self, runs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where the strings of some runs start, and their buckets, for some thousand runs at a time."""
        for k in range(0, len(runs), RUNS):
            some = runs[k:k + RUNS]
            lengths = self.after[some] - self.first[some]
            yield np.repeat(self.first[some] + lengths - np.cumsum(lengths), lengths) + np.arange(lengths.sum()), np.repeat(self.bucket[some], lengths)

    def doc_of(self, at: np.ndarray) -> np.ndarray:
        return self.docs[np.searchsorted(self.ends, at, side="right")]


class Search:
    """The state of a block between rounds.

    ``sent`` is what the block sends next: distinct names in order, their checks and a number for each.
    ``take`` takes one answer for each of them and goes on to the next round.
    """

    def __init__(self, block: Block):
        self.block, self.repeated, self._round = block, np.zeros((0, 2), dtype=np.int64), 0
        self._buckets, self._inverse = np.unique(block.bucket, return_inverse=True)
        self._send_buckets(self._buckets, np.zeros(len(self._buckets), dtype=np.int64))

    def _send_buckets(self, buckets: np.ndarray, numbers: np.ndarray) -> None:
        """Buckets go without checks: one that is taken for another only causes work."""
        self.sent = buckets, np.zeros(len(buckets), dtype=np.uint32), numbers

    def count_members(self) -> None:
        """Marks the buckets with several members in this block, before the first round.

        They come up in several runs of strings, or their smallest name stands at several places within
        one run: the first such place in its first string is then not the last one in its last string.
        """
        block, window = self.block, np.arange(HALF + 1)
        several = np.bincount(self._inverse, minlength=len(self._buckets)) > 1
        for k in range(0, len(block.first), RUNS):
            name, low, high = block.bucket[k:k + RUNS, None], block.first[k:k + RUNS], block.after[k:k + RUNS] - 1
            first = low + (block.halves[low[:, None] + window] == name).argmax(axis=1)
            final = high + HALF - (block.halves[high[:, None] + HALF - window] == name).argmax(axis=1)
            several[self._inverse[k:k + RUNS][first != final]] = True
        self._send_buckets(self._buckets, several.astype(np.int64))

    def take(self, answer: np.ndarray) -> None:
        block, self._round = self.block, self._round + 1
        if self._round == 1:
            self._open = answer
            runs = np.flatnonzero(answer[self._inverse])
            middle = np.concatenate([runs[:0], *(at[block.halves[at + HALF // 2] == bucket] for at, bucket in block.strings(runs))])
            joined = np.flatnonzero(np.diff(middle) <= LENGTH)
            joined = joined[np.searchsorted(block.ends, middle[joined], side="right") == np.searchsorted(block.ends, middle[joined + 1], side="right")]
            begin, end = middle[joined], middle[joined + 1] + LENGTH
            self._refine(np.concatenate([middle, begin]), np.concatenate([middle + LENGTH, end]),
                         np.concatenate([block.names(middle), block.stretch_names(begin, end)]))
        elif self._round == 2:
            self._learn(answer)
            left = np.zeros(len(block.data) + 1, dtype=np.int32)
            np.cumsum(~self.covered(), out=left[1:])
            undecided = left[block.after + LENGTH - 1] > left[block.first]  # a byte of the run's strings is not covered
            marks = np.zeros(len(self._buckets), dtype=np.int64)
            marks[self._inverse[undecided]] = 1
            self._send_buckets(self._buckets[self._open], marks[self._open])
        elif self._round == 3:
            marked = np.zeros(len(self._buckets), dtype=bool)
            marked[self._open] = answer
            known, runs = self._repeated_strings(), np.flatnonzero(marked[self._inverse])
            at = np.concatenate([runs[:0], *(at[~known[at]] for at, _ in block.strings(runs))])
            self._refine(at, at + LENGTH, block.names(at))
        else:
            self._learn(answer)

    def _refine(self, start: np.ndarray, end: np.ndarray, names: np.ndarray) -> None:
        """Sorts strings by name; the first of each name in this block speaks for it."""
        checks = self.block.checks(start, end)
        order = np.lexsort((start, checks, names))
        names, checks, self._start, self._end = names[order], checks[order], start[order], end[order]
        self._first = _firsts(names, checks)
        self.sent = names[self._first], checks[self._first], self.block.doc_of(self._start[self._first])

    def _learn(self, earlier: np.ndarray) -> None:
        """A string is repeated unless it is the first of its name here and no other block has it earlier."""
        again = ~self._first
        again[self._first] = earlier
        self.repeated = np.concatenate([self.repeated, np.stack([self._start[again], self._end[again]], axis=1)])

    def _over(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        edges = np.zeros(len(self.block.data) + 1, dtype=np.int32)
        np.add.at(edges, starts, 1)
        np.add.at(edges, ends, -1)
        return np.cumsum(edges[:-1], dtype=np.int32) > 0

    def _repeated_strings(self) -> np.ndarray:
        """Per byte, whether a string starts there that lies within one repeated stretch."""
        return self._over(self.repeated[:, 0], self.repeated[:, 1] - LENGTH + 1)

    def covered(self) -> np.ndarray:
        """Per byte, whether a repeated string covers it."""
        return self._over(self.repeated[:, 0], self.repeated[:, 1])


def _firsts(names: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """Which of the sorted names differ from the one before."""
    return np.concatenate([[True], (names[1:] != names[:-1]) | (checks[1:] != checks[:-1])])[:len(names)]


# Answers to the names of one part, from parallel arrays in order of name and number: which group of equal names each is in, and its number.
Answer = Callable[[np.ndarray, np.ndarray], np.ndarray]


def with_several_members(group: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """In several blocks, or several times in the one that asks."""
    return (np.bincount(group)[group] > 1) | (numbers > 0)


def held_earlier(group: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return np.diff(group, prepend=-1) == 0


def marked_anywhere(group: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return np.bincount(group, weights=numbers)[group] > 0


ROUNDS: list[Answer] = [with_several_members, held_earlier, marked_anywhere, held_earlier]


def text_blocks(docs: DataFrame) -> DataFrame:
    """Rows of a few megabytes of text: block, data, docs and lengths, written bucketed by block so that later joins leave them in place."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pd.DataFrame:
            held.sort(key=lambda x: x[0])
            return pd.DataFrame({"block": [(task << 32) + number], "data": [b"".join(t for _, t in held)],
                                 "docs": [[i for i, _ in held]], "lengths": [[len(t) for _, t in held]]})

        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                data = text or b""
                if held and size + len(data) > BLOCK_BYTES:
                    yield block()
                    number, held, size = number + 1, [], 0
                held.append((doc, data))
                size += len(data)
        if held:
            yield block()

    spark = docs.sparkSession
    name, spread = f"text_blocks_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_LAST))).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    (numbered.mapInPandas(gather, "block long, data binary, docs array<long>, lengths array<int>")
     .write.bucketBy(spread, "block").option("path", f"{shared_folder(spark)}/{name}").saveAsTable(name))
    blocks = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # from the catalog alone: the files stay, and ``blocks`` knows how they are bucketed
    return blocks


def _rounds(blocks: DataFrame, answers: DataFrame | None) -> DataFrame:
    """Blocks with the answers they have so far, one list for each block."""
    if answers is None:
        return blocks.withColumn("answers", F.lit(None).cast("array<struct<round:int,part:int,bits:binary>>"))
    return blocks.join(answers.groupBy("block").agg(F.collect_list(F.struct("round", "part", "bits")).alias("answers")), "block", "left")


def _replay(row, rounds: int, parts: int) -> Search:
    """The state of a block after ``rounds`` rounds; answers come as one bit for each name sent, by part."""
    search = Search(Block(row.data, np.array(row.docs, dtype=np.int64), np.array(row.lengths, dtype=np.int64)))
    for k in range(rounds):
        part = _part(search.sent[0], parts)
        known = np.zeros(len(part), dtype=bool)
        for answer in row.answers if row.answers is not None else ():
            if answer["round"] == k:
                mine = slice(*np.searchsorted(part, [answer["part"], answer["part"] + 1]))
                known[mine] = np.unpackbits(np.frombuffer(answer["bits"], dtype=np.uint8), count=mine.stop - mine.start)
        search.take(known)
    return search


def _part(names: np.ndarray, parts: int) -> np.ndarray:
    """Names in order belong to parts in order."""
    return ((names >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _planes(names: np.ndarray) -> bytes:
    """Sorted numbers byte by byte, their like leading bytes side by side, which compresses well."""
    return np.ascontiguousarray(names).view(np.uint8).reshape(-1, 8).T.tobytes()


def _send(blocks: DataFrame, rounds: int, parts: int) -> DataFrame:
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                search = _replay(row, rounds, parts)
                if not rounds:
                    search.count_members()
                names, checks, numbers = search.sent
                base = int(numbers.min()) if len(numbers) else 0
                numbers = (numbers - base).astype(np.min_scalar_type(int(numbers.max()) - base if len(numbers) else 0))
                bounds = np.searchsorted(_part(names, parts), np.arange(parts + 1))
                yield pd.DataFrame([(p, row.block, _planes(names[a:b]), checks[a:b].tobytes(), base, numbers.itemsize, numbers[a:b].tobytes())
                                    for p, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a],
                                   columns=["part", "block", "names", "checks", "base", "width", "numbers"])

    return blocks.mapInPandas(send, "part int, block long, names binary, checks binary, base long, width int, numbers binary")


def _answer(sent: DataFrame, rounds: int) -> DataFrame:
    decide = ROUNDS[rounds]

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("block")
        sizes = np.cumsum([0] + [len(x) // 8 for x in group["names"]])
        every, number = np.empty(sizes[-1], dtype=np.uint64), np.empty(sizes[-1], dtype=np.int64)
        for a, b, names, numbers, width, base in zip(sizes[:-1], sizes[1:], group["names"], group["numbers"], group["width"], group["base"]):
            every[a:b].view(np.uint8).reshape(-1, 8)[:] = np.frombuffer(names, dtype=np.uint8).reshape(8, -1).T
            number[a:b] = np.frombuffer(numbers, dtype=f"u{width}")
            number[a:b] += base
        check = np.frombuffer(b"".join(group["checks"]), dtype=np.uint32)
        order = np.lexsort((number, check, every))
        first = _firsts(every[order], check[order])
        del every, check
        found = np.zeros(len(order), dtype=bool)
        found[order] = decide(np.cumsum(first) - 1, number[order])
        return pd.DataFrame({"block": group["block"], "round": rounds, "part": group["part"],
                             "bits": [np.packbits(found[a:b]).tobytes() for a, b in zip(sizes[:-1], sizes[1:])]})

    return sent.groupBy("part").applyInPandas(answer, "block long, round int, part int, bits binary")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, spans (start, end) of the bytes to remove, and the remaining bytes.

    A byte goes if a string of 100 bytes covers it that also starts earlier: in a document with a smaller
    identifier, or earlier in the same one. Strings never cross documents and are judged on the input. A
    null text is empty. Of rows that repeat an identifier, one counts as the earlier. Other columns are
    ignored; an empty table gives an empty result.
    """
    blocks = text_blocks(docs)
    size = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BYTES_PER_PART))
    answers = None
    for k in range(len(ROUNDS)):
        new = saved(_answer(_send(_rounds(blocks, answers), k, parts), k))
        answers = new if answers is None else answers.unionByName(new)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                state, rows = _replay(row, len(ROUNDS), parts), []
                gone = state.covered()
                for doc, start, end in zip(state.block.docs.tolist(), state.block.starts, state.block.ends):
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[start:end], [False]]).astype(np.int8)))
                    spans = [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]
                    rows.append((None if doc == _LAST else doc, end - start, spans, state.block.data[start:end][~gone[start:end]].tobytes()))
                yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"]).astype({"doc_id": "Int64"})

    return _rounds(blocks, answers).mapInPandas(finish, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def repeated_passages_query(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what remains."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
