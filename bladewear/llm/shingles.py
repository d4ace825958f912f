"""Sets of word shingles of whole texts as 64-bit numbers, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
# Texts are hashed together up to this many bytes; a longer one is hashed on its own.
CHUNK_BYTES = 2_000_000

_RANDOM = np.random.default_rng(20240607)
_BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(0, 2**64, 2 * SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of each number over all of them."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        both.append(np.cumprod(factors, dtype=np.uint64))
    return both[0], both[1]


def _chunks(texts: list[str | None]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(data) > CHUNK_BYTES:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield held


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    Letters A to Z are lowered; words are runs of characters other than space and tab to return. A text
    of fewer words than a shingle has them all as one; a null text or one without words has none.
    """
    for chunk in _chunks(texts):
        data = np.frombuffer(b" " + b" ".join(chunk) + b" ", dtype=np.uint8)
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        white = (data == 32) | ((data >= 9) & (data <= 13))
        edges = np.flatnonzero(white[1:] != white[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        size = 1 << max(21, int(len(data)).bit_length())
        power, inverse = powers(size)
        sums = np.cumsum(_BYTE[data] * power[:len(data)], dtype=np.uint64)
        words = mixed((sums[ends - 1] - sums[starts - 1]) * inverse[starts])
        bounds = np.searchsorted(starts, np.cumsum([1] + [len(c) + 1 for c in chunk]))
        whole = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), dtype=np.uint64)
        for k in range(SHINGLE_WORDS):
            whole += words[k:k + len(whole)] * _PLACE[k]
        whole = mixed(whole)
        # A shorter text is marked by its number of words, so that it never equals a shingle.
        for first, after in zip(bounds[:-1], bounds[1:]):
            n = after - first
            if n >= SHINGLE_WORDS:
                yield np.unique(whole[first:after - SHINGLE_WORDS + 1])
            elif n:
                yield mixed((words[first:after] * _PLACE[:n]).sum(keepdims=True, dtype=np.uint64) ^ _PLACE[-n - 1:][:1])
            else:
                yield np.zeros(0, dtype=np.uint64)
