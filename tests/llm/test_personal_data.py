"""Personal data against plain patterns applied character by character, and the kinds that need a checksum or context."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from corpus_rows import ODD, documents
from hypothesis import given, settings
from hypothesis import strategies as st

from bladewear.llm.personal_data import KINDS, personal_data, personal_data_query, personal_spans

# Made up for the test, like every number and address in this file.
PIECES = ["a.b+c@mail.example.com", "x@y", "@", "a@b.c_d@e.f", "10.0.0.1", "1.2.3.4.5.6.7.8", "999.1.1.1", "007.08.9.0", "4111 1111 1111 1111", "4111-1111-1111-1112",
          "+1 (415) 555-0100", "+12", "+49 30 901820", " ", ", ", "é", "-", ".", "7", "12", "\n", "word"]


def luhn(digits: str) -> bool:
    total = 0
    for place, c in enumerate(reversed(digits)):
        value = int(c) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """The four certain kinds by their definitions alone."""
    digits = lambda t: re.sub("[^0-9]", "", t)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    }
    return [(m.start(), m.end(), kind) for kind, (pattern, holds) in rules.items() for m in re.finditer(pattern, text) if holds(m[0])]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14))
def test_certain_kinds_match_their_definitions(pieces):
    text = "".join(pieces)
    assert [s[:3] for s in personal_data(text) if s[2] in KINDS[:4]] == plain_spans(text)


@pytest.mark.parametrize("text,kind,found", [
    ("pay to GB82 WEST 1234 5698 7654 32 today", "iban", "GB82 WEST 1234 5698 7654 32"),
    ("pay to GB82 WEST 1234 5698 7654 33 today", "iban", None),
    ("my SSN is 536-22-1234.", "social_security", "536-22-1234"),
    ("part 536-22-1234 is sold out", "social_security", None),
    ("my SSN is 000-22-1234.", "social_security", None),
    ("call or fax (415) 555-0100 now", "local_phone", "415) 555-0100"),
    ("lots 415 555 0100 were sold", "local_phone", None),
    ("born 1984-02-17, her birth name is", "birth_date", "1984-02-17"),
    ("released 1984-02-17 in Bonn", "birth_date", None),
    ("dob: birth 45/99/1984", "birth_date", None),
])
def test_further_kinds_need_a_checksum_or_context(text, kind, found):
    assert [text[s:e] for s, e, k, _ in personal_data(text) if k == kind] == ([found] if found else [])


def test_very_long_texts_take_time_in_proportion():
    for text in ("a" * 1_000_000, "a." * 400_000 + "@", "1" * 500_000, "1." * 300_000, "+1" + " " * 500_000, "9 " * 300_000):
        assert all(k != "email" for *_, k, _ in personal_data(text))


def test_spans_and_digests_of_a_table(spark, tmp_path):
    rng = random.Random(5)
    texts = [*ODD, *("".join(rng.choice(PIECES) for _ in range(12)) for _ in range(60))]
    docs = documents(spark, texts)
    again = docs.unionByName(docs.where("doc_id = 10"))
    again.write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_data_query(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        want = plain_spans(texts[row.doc_id] or "")
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for *_, k in want) for kind in KINDS[:4]]
        assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{s}:{e}" for s, e, k in want).encode()).hexdigest()
    assert not personal_spans(documents(spark, [])).collect()
