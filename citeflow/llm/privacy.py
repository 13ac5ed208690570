"""Finding personal data: by its form, and by what gives it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
patterns. Removing them isn't enough where words beside them point to the same
person. How much a term discloses of an entity is estimated from the corpus:
the pointwise mutual information of the two, compared with the information
that the entity itself carries. A term for which nearly all of it is given
away is marked as well, wherever it stands, or replaced by a general label.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.llm.classes import word_counts
from citeflow.llm.common import folded_words, small_batches, written

KINDS = ("email", "ip", "card", "phone")
# What follows a run of name characters or digits decides alone if it starts a match. The runs are
# therefore taken whole, with the rest as an optional group, and read once however long they are.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DIGIT = re.compile(r"[0-9]")
EDGES = b".,;:!?()[]{}<>\"'|*#"
SLOTS = 1 << 22  # a bitmap of this size says which words may be telling terms
SPANS = "array<struct<start:bigint,kind:int,end:bigint,label:string>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(2 * int(d) - 9 * (d > "4") for d in even)) % 10 == 0


def _digits(found: str) -> str:
    return "".join(c for c in found if "0" <= c <= "9")


def _is_byte(digits: str) -> bool:
    number = digits.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def personal_spans(text: str | None) -> list[tuple[int, int, int]]:
    """Start, place of the kind in ``KINDS``, and end of every pattern match that holds, in order."""
    if not text:
        return []
    spans = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text) if m[1]] if "@" in text else []
    if DIGIT.search(text):
        if "." in text:
            spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if m[1] and all(_is_byte(p) for p in m[0].split("."))]
        spans += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        if "+" in text:
            spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def _term(word: bytes) -> bytes:
    return word.strip(EDGES)


def _outside(spans: list[tuple[int, int, int]]) -> Callable[[re.Match], bool]:
    """A test whether a match touches none of the spans, which are in order of their start."""
    starts = [start for start, _, _ in spans]
    reached = [0, *accumulate((end for _, _, end in spans), max)]  # the farthest end of the first so many spans
    return lambda m: reached[bisect_left(starts, m.end())] <= m.start()


def _beside(text: str, spans: list[tuple[int, int, int]], reach: int) -> Iterator[tuple[bytes, str, str]]:
    """The terms at most ``reach`` words from a span: term, entity, the words around it."""
    found = list(WORDS.finditer(text))
    outside = _outside(spans)
    at = 0
    for start, _, end in spans:
        while at < len(found) and found[at].end() <= start:
            at += 1
        behind = at
        while behind < len(found) and found[behind].start() < end:
            behind += 1
        near = found[max(0, at - reach):at] + found[behind:behind + reach]
        context = " ".join(m[0] for m in near)
        for m in near:
            term = _term(m[0].encode().lower())
            if len(term.decode()) > 2 and outside(m):
                yield term, text[start:end].lower(), context


def _standing(text: str, spans: list[tuple[int, int, int]], slots: np.ndarray) -> Iterator[tuple[bytes, int, int]]:
    """The words outside the spans whose slot is taken: term, start, end."""
    wanted = {w for w in set(folded_words(text)) if slots[zlib.crc32(_term(w)) % SLOTS]}
    outside = _outside(spans)
    for m in WORDS.finditer(text) if wanted else ():
        word = m[0].encode()
        if word.lower() in wanted and outside(m):
            term, start = _term(word.lower()), m.start() + len(word) - len(word.lstrip(EDGES))
            yield term, start, start + len(term.decode())


def _telling_terms(docs: DataFrame, text: str, reach: int, disclosure: float) -> DataFrame:
    """The terms that give away an entity: ``term``."""
    @F.arrow_udf("array<struct<term:binary,entity:string,context:string>>")
    def read(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            body = t.as_py()
            spans = personal_spans(body)
            rows.append([dict(zip(("term", "entity", "context"), x, strict=True)) for x in _beside(body, spans, reach)] if spans else [])
        return pa.array(rows, pa.list_(pa.struct([("term", pa.binary()), ("entity", pa.string()), ("context", pa.string())])))

    near = written(docs.select(F.explode(read(F.col(text))).alias("n")).select("n.*"), "near-terms")
    pairs = near.groupBy("term", "entity").agg(F.count(F.lit(1)).alias("together"), F.count_distinct("context").alias("contexts"))
    entities = near.groupBy("entity").agg(F.count(F.lit(1)).alias("beside"))
    terms = written(word_counts(docs.select(text), lambda t: [_term(w) for w in folded_words(t)]).withColumnRenamed("word", "term"), "term-counts")
    total = terms.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    share = F.col("beside") / F.lit(float(total + 1))  # of all words, those beside the entity
    seen = F.col("contexts") * F.greatest(F.lit(1.0), F.col("n") / F.col("together"))  # the term's occurrences, copies once
    given = 1 - F.log((F.col("contexts") + 0.5) / (seen + 1)) / F.log(share)
    return written(pairs.join(terms, "term").join(entities, "entity").filter(given >= disclosure).select("term").distinct(), "telling-terms")


def _marked(docs: DataFrame, columns: list[str], text: str, reach: int, disclosure: float) -> DataFrame:
    """``doc, spans``: the named columns of every row as a struct, and its spans."""
    telling = _telling_terms(docs, text, reach, disclosure)
    slots = np.zeros(SLOTS, bool)
    slots[[r[0] for r in telling.select(F.crc32("term") % SLOTS).distinct().collect()]] = True
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    @F.arrow_udf(f"struct<spans:{SPANS},words:array<struct<term:binary,start:bigint,end:bigint>>>")
    def read(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            body = t.as_py() or ""
            spans = personal_spans(body)
            words = [dict(zip(("term", "start", "end"), x, strict=True)) for x in _standing(body, spans, shared.value)]
            rows.append({"spans": [{"start": s, "kind": k, "end": e, "label": KINDS[k]} for s, k, e in spans], "words": words})
        span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("label", pa.string())])
        word = pa.struct([("term", pa.binary()), ("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.struct([("spans", pa.list_(span)), ("words", pa.list_(word))]))

    doc = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc")
    found = written(docs.select(doc, read(F.col(text)).alias("found")).withColumn("row", F.monotonically_increasing_id()), "personal-data")
    # Two words can share a slot, so the terms themselves decide.
    words = found.select("row", F.explode("found.words").alias("w")).select("row", "w.*").join(telling, "term", "left_semi")
    terms = words.groupBy("row").agg(F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("kind"), "end", F.lit("term").alias("label"))).alias("terms"))
    return found.join(terms, "row", "left").select("doc", F.array_sort(F.concat("found.spans", F.coalesce("terms", F.array().cast(SPANS)))).alias("spans"))


def find_personal_data(
    docs: DataFrame, key: str = "doc_id", text: str = "text", reach: int = 5, disclosure: float = 0.9,
) -> DataFrame:
    """``key, spans``: an array of ``start, kind, end, label`` in order, in code points, end exclusive.

    Labels are those of ``KINDS`` and ``term``. A term is marked in all
    documents, wherever it stands, if it is found within ``reach`` words of an
    entity and gives away at least the share ``disclosure`` of the entity's information,
    ``log(P(entity | term) / P(entity)) / -log P(entity)``, where ``P(entity)``
    is the chance that a word stands beside the entity. ``P(entity | term)`` is
    smoothed by half a count for and against, so one sighting is weaker evidence
    than many; copies of the same surroundings count once. All documents count.

    Null and empty texts have no spans. Repeated rows each get theirs. Other
    columns are ignored.
    """
    return _marked(docs, [key], text, reach, disclosure).select(F.col("doc")[key].alias(key), "spans")


def remove_personal_data(docs: DataFrame, text: str = "text", general: bool = True, reach: int = 5, disclosure: float = 0.9) -> DataFrame:
    """``docs`` with every span of ``find_personal_data`` replaced by its label, as in ``[email]``, or taken out if not ``general``.

    Overlapping spans become one, with the first one's label.
    """
    @F.arrow_udf("string")
    def clean(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for t, marked in zip(texts, spans, strict=True):
            body, parts, at = t.as_py(), [], 0
            for s in marked.as_py() if body else ():
                if s["start"] >= at:
                    parts += [body[at:s["start"]], f"[{s['label']}]" if general else ""]
                at = max(at, s["end"])
            rows.append("".join([*parts, body[at:]]) if body else body)
        return pa.array(rows, pa.string())

    found = _marked(docs, docs.columns, text, reach, disclosure)
    return found.select(*[clean(F.col("doc")[c], F.col("spans")).alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns])
