"""Periodic runs against a plain search for every period."""

from __future__ import annotations

import numpy as np
from corpus_rows import ODD, documents, prose
from hypothesis import given, settings
from hypothesis import strategies as st

from bladewear.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words: list, shortest: int = 12) -> list[tuple[int, int, int]]:
    """Every stretch that repeats after q words and can't be extended, for each q, unless a smaller period explains it."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                run, start = words[start:i + q], None
                if len(run) >= max(shortest, 2 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                    found.append((i + q - len(run), len(run), q))
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=30), st.integers(1, 9), st.lists(st.integers(0, 2), max_size=20))
def test_runs_match_a_plain_search(first, times, last):
    words = first * times + last
    assert find_runs(np.array(words, dtype=np.int64)) == plain_runs(words)


def test_runs_and_texts_of_a_table(spark):
    period = prose(1, 7)
    texts = [*ODD, f"start {period}\t{period}\n{period} end", "a b c " * 4 + "x " * 20, prose(2, 300), prose(3, 400) + " " + prose(3, 400), "é ü " * 3000]
    docs = documents(spark, texts)
    rows = periodic_runs(docs.unionByName(docs.where("doc_id = 7"))).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = (texts[row.doc_id] or "").split()
        # A plain search of the longest text would take too long; its one run is known.
        want = plain_runs(words) if len(words) < 2000 else [(0, 6000, 2)]
        assert [tuple(r) for r in row.runs] == want
        dropped = {i for start, length, q in want for i in range(start + q, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert not periodic_runs(documents(spark, [])).collect()
