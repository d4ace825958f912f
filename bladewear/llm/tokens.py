"""Token ids of whole texts from a tokenizer file, fast enough for a corpus."""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache


def tokenizer_path(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# How a byte-level BPE file writes each byte as a printable character: printable bytes stand for
# themselves, the others take the characters from 256 on in order.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
# The split pattern that a byte-level pre-tokenizer applies before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenIds:
    """Encodes texts to little-endian unsigned 32-bit ids. None are added, but a special token written in a text gets its own id.

    A byte-level file whose ids follow the order of its merges is read as a rank table, which a
    faster encoder takes; any other file is used through its own library. Both give the same ids.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        before, model = described.get("pre_tokenizer") or {}, described["model"]
        vocabulary = model["vocab"]
        added = described.get("added_tokens", [])
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in model.get("merges", [])]
        self._ranked = None
        if (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space", True)
                and not described.get("normalizer") and model.get("type") == "BPE" and not model.get("ignore_merges")
                and all(t.get("special") and not (t["single_word"] or t["lstrip"] or t["rstrip"]) for t in added)
                and all(vocabulary.get(m) == 256 + i for i, m in enumerate(merged))):
            import tiktoken

            special = {t["content"]: t["id"] for t in added}
            ranks = {bytes(_BYTE_OF[c] for c in token): i for token, i in vocabulary.items() if token not in special}
            self._ranked = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        else:
            from tokenizers import Tokenizer

            self._tokenizer = Tokenizer.from_file(path)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as bytes, four to an id."""
        ids = self._ranked.encode(text, allowed_special="all") if self._ranked else self._tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """One encoder per worker process and file."""
    return TokenIds(path)
