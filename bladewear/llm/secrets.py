"""Secrets in texts: fixed patterns, and a conditional random field for what the patterns miss.

Patterns find assignments to a name such as ``password``, cloud access keys and long hexadecimal runs.
The random field learns what secrets look like from a bounded sample of texts: from the tokens that
patterns mark, and from made-up secrets and harmless look-alikes that are planted between the texts' own
words. It sees each token's shape, the stretch it stands in, the names, signs and quotes before it, and
what kind of file the whole text is. Every text is one chain of all its tokens, so a secret can be short,
a number or several tokens long; where it begins and ends is the field's decision alone.
"""

from __future__ import annotations

import base64
import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bladewear.llm.storage import saved, table
from bladewear.llm.tagger import BEGIN, INSIDE, OUTSIDE, ChainTagger

SAMPLE_DOCUMENTS, SAMPLE_CHAINS = 20_000, 5_000
# Tokens taught on either side of a secret, and in one chain at most.
AROUND, LONGEST_TAUGHT = 8, 64
KINDS = ("assign", "access", "hex", "tagged")
REPLACEMENT = "[secret]"

# The patterns that always count, and the fewest characters of the secret itself.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

_NAMES = ("pass", "pwd", "secret", "token", "key", "auth", "credential", "bearer")
_NAMED = re.compile("|".join(_NAMES), re.IGNORECASE | re.ASCII)
# How many features a token has, and which of them tell marks, tokens with digits and the kind of file.
FEATURES, MARKS, NUMBERS, FILE = 34, 1, slice(15, 17), slice(31, 34)
_SPACE, _MARK, _SIGN, _QUOTE, _LETTER, _UPPER, _DIGIT = range(7)


def _sort(c: str) -> int:
    if c.isalnum() or c == "_":
        return _DIGIT if c.isdigit() else _UPPER if c.isupper() else _LETTER
    return _SPACE if c.isspace() else _SIGN if c in ":=" else _QUOTE if c in "\"'" else _MARK


# By code point; those past the table, mostly pictures, count as marks like its last.
_SORTS = np.array([_sort(chr(c)) for c in range(0xFFFF)] + [_MARK], dtype=np.uint8)

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of every pattern match, per kind leftmost and without overlap."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def _later(flags: np.ndarray) -> np.ndarray:
    """For every token whether the flag holds for the next one."""
    return np.append(flags[1:], False)


def _last(flags: np.ndarray) -> np.ndarray:
    """For every token the place of the last one before it with the flag, or -1."""
    return np.append(-1, np.maximum.accumulate(np.where(flags, np.arange(len(flags)), -1))[:-1])


def _assigned(text: str, starts: np.ndarray, word: np.ndarray, sign: np.ndarray, quote: np.ndarray) -> list[np.ndarray]:
    """Which tokens are telling names, which of them a sign follows, what is assigned to them, and what stands in quotes there."""
    name = np.zeros(len(starts), dtype=bool)
    name[[np.searchsorted(starts, m.start(), "right") - 1 for m in _NAMED.finditer(text)]] = True
    before, signs = _last(word), np.cumsum(sign)
    assigned = (before >= 0) & name[before] & (signs > signs[before])
    opened = _last(quote)
    return [name, name & _later(sign), assigned & word, assigned & ~word, (opened >= 0) & assigned[opened]]


def token_features(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and features of all tokens of a text: runs of letters and digits, and runs of other marks."""
    sorts = _SORTS.take(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.int32), mode="clip")
    group = (sorts >= _MARK).view(np.uint8) + (sorts >= _LETTER)
    cuts = np.concatenate(([0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(group)])) if text else np.zeros(1, dtype=int)
    full = np.flatnonzero(group[cuts[:-1]])
    starts, ends = cuts[full], cuts[full + 1]
    if not len(full):
        return starts, ends, np.zeros((0, FEATURES), dtype=np.float32)
    count = lambda places: np.bincount(np.searchsorted(starts, places, "right") - 1, minlength=len(starts))
    length, word, at = ends - starts, group[starts] == 2, np.flatnonzero(sorts == _DIGIT)
    digits, numbers, uppers = count(at), count(at[np.diff(at, prepend=-2) > 1]), count(np.flatnonzero(sorts == _UPPER))
    sign, quote = count(np.flatnonzero(sorts == _SIGN)) > 0, count(np.flatnonzero(sorts == _QUOTE)) > 0
    letters = np.where(word, length - digits, 0)
    mixed = (digits > 0) & (letters > 0)
    # A stretch is what stands between white space.
    joined = np.append(False, starts[1:] == ends[:-1])
    first = np.flatnonzero(~joined)
    stretch = np.cumsum(~joined) - 1
    whole = lambda counts: np.add.reduceat(counts, first, dtype=np.int64)[stretch]
    long, both = whole(length), (whole(digits) > 0) & (whole(letters) > 0)
    lower = text.lower()
    named = _assigned(text, starts, word, sign, quote) if any(name in lower for name in _NAMES) else np.zeros((5, len(starts)), dtype=bool)
    columns = [True, ~word, sign, quote, *named, word & (length < 4), word & (length >= 4) & (length < 8), word & (length >= 8) & (length < 12),
               word & (length >= 12) & (length < 20), word & (length >= 20) & (length < 40), word & (length >= 40),
               mixed, digits == length, mixed & (numbers > 0.1 * length), (uppers > (sorts[starts] == _UPPER)) & (uppers < letters),
               (uppers == letters) & (letters > 3), both, both & (long >= 8), both & (long >= 20), joined, _later(joined),
               joined & _later(joined) & ~word, quote & named[3], quote & named[4] & ~_later(joined), mixed & named[2], both & named[2], joined & (whole(named[2]) > 0),
               # The whole text: full of marks as code is, full of assignments, or with a telling name anywhere.
               np.mean(~word) > 0.3, np.mean(sign) > 0.05, np.any(named[0])]
    features = np.empty((len(columns), len(starts)), dtype=np.float32)
    for row, column in zip(features, columns):
        row[:] = column
    return starts, ends, features.T


def _covered(starts: np.ndarray, ends: np.ndarray, spans: list[Span]) -> np.ndarray:
    """The tags of all tokens as ``spans`` have them; spans that overlap count as one."""
    tags, reached = np.full(len(starts), OUTSIDE), -1
    for start, end, _ in sorted(spans):
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(starts, end)
        fresh = start >= reached and tags[a] == OUTSIDE
        tags[a:b] = np.where(tags[a:b] == BEGIN, BEGIN, INSIDE)
        if fresh:
            tags[a] = BEGIN
        reached = max(reached, end)
    return tags


def _value(rng: random.Random, words: list[str]) -> str:
    """A made-up secret as it stands after a name: a quoted phrase, or letters and digits with or without marks and quotes."""
    if rng.random() < 0.4:
        return f'"{" ".join(rng.choices(words, k=rng.randint(2, 6)))}"'
    first = rng.choice((base64.b64encode(rng.randbytes(30)).decode()[:rng.randint(6, 40)], rng.choice(words)))
    value = first + rng.choice(("", rng.choice("&;!$%*.,#@-"))) + str(rng.randint(0, 10**rng.randint(1, 4)))
    quote = rng.choice(("", "", '"', "'"))
    return quote + value + quote


def _planted(rng: random.Random, words: list[str]) -> tuple[str, int]:
    """A made-up secret or look-alike, and how many of its characters are secret; quotes that close it are not."""
    name, sign = rng.choice(_NAMES), rng.choice((": ", " = ", "=", ":"))
    kind = rng.random()
    if kind < 0.5:
        text = name + sign + _value(rng, words)
        return text, len(text) - text.endswith(("'", '"'))
    if kind < 0.6:
        text = rng.choice(("", "", "ab_", "xyz-")) + base64.urlsafe_b64encode(rng.randbytes(30)).decode()[:rng.randint(24, 40)]
        return text, len(text)
    # A name with a plain word or without a value, values of harmless names, and addresses.
    word, other, number = min(rng.choices(words, k=4), key=len)[:7], rng.choice(words), rng.randint(0, 10**rng.randint(1, 6))
    return rng.choice((name + sign + word, f"{name} {word}", f"{other}{sign}{rng.choice((word, number))}",
                       f"{word}.{number}@{other}{number % 10}.org", f"https://{other}.org/{word}/{number}?{word}={number}")), 0


def _chain(tags: np.ndarray, features: np.ndarray) -> tuple[bool, bytes, bytes]:
    return bool((tags != OUTSIDE).any()), tags.astype(np.uint8).tobytes(), features.astype(np.uint8).tobytes()


def _taught(text: str) -> Iterator[tuple[bool, bytes, bytes]]:
    """Chains to learn from: the surroundings of every secret that patterns find, of one number and of one place in the text, and two planted ones."""
    starts, ends, features = token_features(text)
    if not len(starts):
        return
    tags, chosen = _covered(starts, ends, pattern_spans(text)), zlib.crc32(text.encode("utf-8", "replace"))
    numbers = np.flatnonzero(features[:, NUMBERS].any(axis=1) & (tags == OUTSIDE))
    places = [*np.flatnonzero(tags == BEGIN), *numbers[chosen % max(1, len(numbers)):][:1], chosen % len(starts)]
    for place in places:
        a, b = max(0, min(place - AROUND, len(tags) - 2 * AROUND - 1)), place + 1
        while b < len(tags) and tags[b] == INSIDE:
            b += 1
        while a < b and tags[a] == INSIDE:
            a += 1
        b = min(max(b, a + AROUND + 1) + AROUND, a + LONGEST_TAUGHT)
        if a < b:
            yield _chain(tags[a:b], features[a:b])

    rng, free = random.Random(chosen), np.flatnonzero(tags == OUTSIDE)
    words = [text[starts[i]:ends[i]] for i in rng.choices(free, k=12) if features[i, MARKS] == 0] if len(free) else []
    for _ in range(2 if words else 0):
        before, after = (" ".join(rng.choices(words, k=AROUND)) for _ in range(2))
        secret, length = _planted(rng, words)
        starts, ends, near = token_features(f"{before} {secret}{rng.choice(("", "", ".", ","))} {after}")
        # The kind of file is that of the whole text, but for the name that the planted part brings along.
        near[:, FILE] = [*features[0, FILE][:2], max(features[0, FILE][2], near[0, FILE][2])]
        at = len(before) + 1
        yield _chain(_covered(starts, ends, [(at, at + length, "planted")] if length else []), near)


def fit_tagger(docs: DataFrame) -> ChainTagger:
    """Learns from the patterns' tags in a sample by hash of identifier: at most about SAMPLE_DOCUMENTS texts and SAMPLE_CHAINS chains.

    Chains with a secret are rare, so they may fill half of the sample. Which chains are taken depends
    on hashes alone, not on how the documents lie in files.
    """

    def teach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, place, *row) for key, text in zip(batch["key"], batch["text"]) if text for place, row in enumerate(_taught(text))]
            yield pd.DataFrame(rows, columns=["key", "place", "marked", "tags", "features"])

    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select(F.xxhash64("doc_id", F.lit("chains")).alias("key"), "text")
    chains = saved(sample.mapInPandas(teach, "key long, place int, marked boolean, tags binary, features binary"))
    chosen = lambda marked: chains.where(marked).orderBy("key", "place", "tags", "features").limit(SAMPLE_CHAINS // 2).collect()
    rows = chosen(F.col("marked")) + chosen(~F.col("marked"))
    rows = sorted((bytes(r["tags"]), bytes(r["features"])) for r in rows)
    return ChainTagger(FEATURES).fit([np.frombuffer(f, dtype=np.uint8).reshape(-1, FEATURES).astype(float) for _, f in rows],
                                     [np.frombuffer(t, dtype=np.uint8) for t, _ in rows], rate=1.0, decay=1e-4)


def find_secrets(text: str | None, tagger: ChainTagger) -> list[Span]:
    """All spans of a text by start, then kind; a tagged span has only tokens that no pattern touches. A null text has none."""
    spans = pattern_spans(text or "")
    starts, ends, features = token_features(text or "")
    tags = tagger.tag(features)
    if (tags != OUTSIDE).any():
        tags[_covered(starts, ends, spans) != OUTSIDE] = OUTSIDE
        begins = np.flatnonzero((tags == BEGIN) | (tags == INSIDE) & (np.append(OUTSIDE, tags[:-1]) == OUTSIDE))
        stops = np.append(np.flatnonzero((tags != OUTSIDE) & (np.append(tags[1:], OUTSIDE) != INSIDE)), len(tags))
        # Marks alone, such as the quotes around a pattern's match, are no secret.
        spans += [(int(starts[a]), int(ends[b]), "tagged") for a, b in zip(begins, stops) if (features[a:b + 1, MARKS] == 0).any()]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with every stretch that spans cover replaced by one mark."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], REPLACEMENT]
        at = max(at, end)
    return "".join(parts) + text[at:]


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) of every row, secrets being an array of (start, end, kind) in code points, end exclusive.

    Texts are scanned whole. Rows that repeat an identifier are scanned each on its own; other columns
    are ignored; an empty table gives an empty result.
    """
    tagger = fit_tagger(docs)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(text, tagger)] for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "secrets": found})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id {kind}, secrets array<struct<start:int,end:int,kind:string>>")


def secret_scan_query(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts per pattern, a digest of the patterns' spans, and all spans."""
    found = secret_spans(table(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def redact_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document with its secrets replaced by a mark and ``n_chars`` counted anew; other columns as they came."""
    tagger, schema = fit_tagger(docs), docs.schema

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and redacted(t, find_secrets(t, tagger)) for t in batch["text"].to_pylist()]
            new = {"text": texts, "n_chars": [None if t is None else len(t) for t in texts]}
            columns = [pa.array(new[f.name], type=f.type) if f.name in new else batch[i] for i, f in enumerate(batch.schema)]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(clean, schema)
