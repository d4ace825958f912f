"""Dense features of whole texts for the trained filters, and the labelled rows they learn from."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that a filter is fitted on, at most about this many.
TRAINING_ROWS = 20_000

_WORD = r"[^\x20\x09-\x0D]+"
# What is counted in a text, as rates per word. A plain end closes a word as running text does.
SHAPES = {
    "capitals": r"\p{Lu}",
    "shouts": r"[!?]{2,}",
    "symbols": r"[#*$%&|<>=_~^@]",
    "digits": r"\d",
    "plain_ends": r"[\pL\d][.,;:!?)]{0,3}[\x20\x09-\x0D]",
    "sentence_ends": r"\pL[.!?](?:[\x20\x09-\x0D]|$)",
    "obfuscated": r"\pL[*@$0-9]+\pL",
}
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "ur", "du", "dich", "dir", "dein", "tu", "toi", "vous", "votre", "ti", "usted", "te"]

FEATURES = ["log_words", "word_length", "distinct_lines", "distinct_words", *SHAPES]
LEXICON_FEATURES = ["lexicon", "lexicon_near_reader", "lexicon_hits"]


def text_features(docs: DataFrame, keep: Sequence[str], lexicon: Sequence[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` with :data:`FEATURES` of ``text`` and, given word starts, :data:`LEXICON_FEATURES`.

    Whole texts are scanned; rates are per word. A null text counts as an empty one, whose rates are 0.
    """
    starts = "|".join(sorted(lexicon or []))
    names = FEATURES + (LEXICON_FEATURES if lexicon is not None else [])
    reader = "|".join(SECOND_PERSON)
    gap = r"[^\pL]+(?:\pL+[^\pL]+){0,2}"
    listed = rf"(?:^|[^\pL])(?:{starts})"
    near = rf"(?:^|[^\pL])(?:(?:{reader}){gap}(?:{starts})|(?:{starts})\pL*{gap}(?:{reader})(?:[^\pL]|$))"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):  # bounds the copies of long texts held at once
                rows = batch.slice(part, 1000)
                text = pc.fill_null(rows["text"], "").cast(pa.large_string())
                count = lambda pattern, of=text: pc.cast(pc.count_substring_regex(of, pattern), pa.float64())
                words = count(_WORD)
                per_word = lambda n: pc.divide(n, pc.max_element_wise(words, 1.0))
                texts = text.to_pylist()
                lines = [[x for x in t.split("\n") if x.strip()] for t in texts]
                found = {"log_words": pc.log1p(words), "word_length": per_word(pc.cast(pc.utf8_length(text), pa.float64())),
                         "distinct_lines": pa.array([len(set(x)) / len(x) if x else 0.0 for x in lines]),
                         "distinct_words": per_word(pa.array([float(len(set(t.split()))) for t in texts]))}
                found |= {name: per_word(count(pattern)) for name, pattern in SHAPES.items()}
                if lexicon is not None:
                    low = pc.utf8_lower(text)
                    hits, close = (count(p, low) if starts else pa.array([0.0] * len(rows)) for p in (listed, near))
                    found |= {"lexicon": per_word(hits), "lexicon_near_reader": per_word(close), "lexicon_hits": hits}
                yield pa.RecordBatch.from_arrays([rows[c] for c in keep] + [found[n] for n in names], [*keep, *names])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep] + [f"{n} double" for n in names]
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(measure, ", ".join(kinds))


def labelled(docs: DataFrame, labels: DataFrame, label: str, usable: Column | None = None, most: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, text, label, draw) of labelled documents to learn from, about ``most`` of them at most.

    ``usable`` is a condition on the label rows, by default none. Which rows are taken depends on a hash of their
    identifier alone, as does ``draw``, an even number in [0, 100) that splits them for separate steps.
    """
    known = (labels if usable is None else labels.where(usable)).where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    share = min(1.0, most / max(1, known.count()))
    place = F.pmod(F.xxhash64("doc_id", F.lit(label)), F.lit(1_000_000))
    drawn = known.where(place < int(share * 1_000_000)).withColumn("draw", F.pmod(F.xxhash64(F.lit("split"), "doc_id"), F.lit(100)).cast("int"))
    # Bounded by ``most`` rows of three numbers each, so every executor can hold it.
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
