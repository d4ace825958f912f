"""Personal data in texts: patterns propose spans, checksums confirm them, and nearby words adjust their score.

Four kinds always count once their form is right: e-mail addresses, IP addresses, payment cards that pass
the Luhn check, and international telephone numbers. Others, such as a date of birth or a telephone number
without a country code, look like ordinary numbers; they count only where a checksum or the words around
them raise their score far enough.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bladewear.llm.storage import table

# Characters before and after a span in which context words count, and the score from which a span is reported.
BEFORE, AFTER = 48, 16
REPORTED = 0.5

Span = tuple[int, int, str, float]


def digits_of(text: str) -> str:
    """The digits 0 to 9 of a text."""
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    """Whether every second digit from the right, doubled, and the others sum to a multiple of 10."""
    doubled = (sum(divmod(2 * int(c), 10)) for c in number[-2::-2])
    return (sum(int(c) for c in number[::-2]) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an account number, its country and check digits moved to the end and letters read as 10 to 35, leaves 1 when divided by 97."""
    joined = account.replace(" ", "")
    return 15 <= len(joined) <= 34 and int("".join(str(int(c, 36)) for c in joined[4:] + joined[:4])) % 97 == 1


def is_address(text: str) -> bool:
    """Whether every part between dots is at most 255."""
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def is_social_security_number(text: str) -> bool:
    """Whether none of the three groups has a value that is never issued."""
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def is_date(text: str) -> bool:
    """Whether a day and a month can be read from the parts of a date that are not the year."""
    rest = [int(part) for part in re.split("[-./]", text) if len(part) <= 2]
    return all(rest) and min(rest) <= 12 and max(rest) <= 31


@dataclass(frozen=True)
class Detector:
    """How one kind of personal data is recognised.

    ``score`` is what a span has once its form is confirmed; each of ``words`` near it adds ``context``,
    up to a score of 1.
    """

    kind: str
    pattern: re.Pattern
    confirm: Callable[[str], bool]
    score: float
    words: re.Pattern
    context: float = 0.4


def _words(listed: str) -> re.Pattern:
    return re.compile(rf"\b(?:{listed})\b", re.IGNORECASE)


_CALLS = _words("tel|phone|telephone|call|mobile|cell|fax|whatsapp|telefon|handy|anruf|appelez|portable|llame|llamar|móvil|teléfono|téléphone")

# E-mail addresses are found from their @, see email_spans. Patterns take their first character before they
# look at what stands before it, since a search for a set of characters is fast.
BASE = (
    Detector("ip", re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"), is_address, 0.6, _words("ip|host|server|address|adresse|dirección|login")),
    Detector("card", re.compile(r"[0-9](?:[ -]?[0-9]){12,}"), lambda t: 13 <= len(digits_of(t)) <= 19 and passes_luhn(digits_of(t)), 0.7,
             _words("card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta")),
    Detector("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda t: 9 <= len(digits_of(t)) <= 15, 0.7, _CALLS),
)
FURTHER = (
    Detector("iban", re.compile(r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"), passes_mod_97, 0.8,
             _words("iban|account|bank|konto|compte|cuenta")),
    Detector("social_security", re.compile(r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])"), is_social_security_number, 0.3,
             _words("ssn|social security|taxpayer")),
    Detector("local_phone", re.compile(r"[0-9](?<![0-9.-][0-9])[0-9]{1,4}(?:\) ?|[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9.-])"),
             lambda t: 9 <= len(digits_of(t)) <= 12, 0.2, _CALLS),
    Detector("birth_date", re.compile(r"[0-9](?<![0-9./-][0-9])(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./-][0-9]{1,2}[./-][0-9]{4})(?![0-9/-])"), is_date, 0.1,
             _words("born|birth|birthday|dob|geboren|geburtstag|née?|naissance|nacid[oa]|nacimiento")),
    Detector("passport", re.compile(r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z]?[0-9]{6,8}(?![A-Za-z0-9])"), lambda t: True, 0.1,
             _words("passport|reisepass|passeport|pasaporte")),
)
KINDS = ("email", *(d.kind for d in BASE + FURTHER))
_BASE_KINDS = KINDS[:4]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILS = _words("e-?mail|mail|contact|write|kontakt|courriel|correo")


def scored(text: str, start: int, end: int, score: float, words: re.Pattern, context: float) -> float:
    """``score`` raised for the different context words close to a span."""
    near = {w.lower() for w in words.findall(text[max(0, start - BEFORE):start]) + words.findall(text[end:end + AFTER])}
    return min(1.0, score + context * len(near))


def email_spans(text: str) -> Iterator[Span]:
    """E-mail addresses, leftmost first and without overlap, in time that grows with the text.

    Each is sought from its @: what may stand before it reaches back to the first other character or to
    the address before.
    """
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free, "email", scored(text, start, free, 0.8, _MAILS, 0.2)
        at = text.find("@", max(at + 1, free))


def detected(text: str, detector: Detector) -> Iterator[Span]:
    """Confirmed matches of one detector, leftmost first and without overlap."""
    for m in detector.pattern.finditer(text):
        if detector.confirm(m[0]):
            yield m.start(), m.end(), detector.kind, scored(text, m.start(), m.end(), detector.score, detector.words, detector.context)


def personal_data(text: str | None) -> list[Span]:
    """(start, end, kind, score) of all personal data of a text, by kind in the order of KINDS, then by start. A null text has none.

    The four kinds that always count may overlap each other. A span of another kind is reported if its
    score reaches REPORTED and it touches none of theirs.
    """
    text = text or ""
    found = list(email_spans(text))
    for detector in BASE:
        found += detected(text, detector)
    taken = [(start, end) for start, end, *_ in found]
    for detector in FURTHER:
        found += [span for span in detected(text, detector)
                  if span[3] >= REPORTED and not any(span[0] < end and start < span[1] for start, end in taken)]
    return found


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, personal) of every row, personal being an array of (start, end, kind, score) in code points, end exclusive.

    Texts are scanned whole. Rows that repeat an identifier are scanned each on its own; other columns
    are ignored; an empty table gives an empty result.
    """
    item = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("start", "end", "kind", "score"), span)) for span in personal_data(text)] for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, type=pa.list_(item))], names=["doc_id", "personal"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, personal array<struct<start:int,end:int,kind:string,score:double>>")


def personal_data_query(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts of the four certain kinds, a digest of their spans, and all spans."""
    found = personal_spans(table(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in _BASE_KINDS],
                        F.sha2(listed(F.filter("personal", lambda s: s["kind"].isin(*_BASE_KINDS))), 256).alias("base_sha256"),
                        listed(F.col("personal")).alias("spans"))
