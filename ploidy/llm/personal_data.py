"""Personal data in texts: direct identifiers, and terms that reveal them.

Direct identifiers (e-mail and IP addresses, payment cards, phone numbers) are found by their form.
A term can give one away too, such as a nickname that only ever stands beside one address. How much
a term reveals is measured in bits over the whole corpus: the identifier's information content less
what is still unknown once the term is seen. With p = share of the term's texts in which it stands
near the identifier, -log2(p) bits remain. Terms that leave less than a threshold are generalised to
the identifier's kind, and those that leave almost nothing are removed.

Copies count on both sides of that share. How well a term is supported is told by its different
neighbourhoods: one that is repeated word for word, as in copies of a text, counts once.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ploidy.llm.batches import map_rows, with_columns
from ploidy.sources.tables import cut_lineage

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")

# Words on either side of an identifier that count as near it.
NEAR = 5
# Different neighbourhoods in which a term must stand near the same identifier.
SUPPORT = 3
# Bits left unknown, up to which a term is generalised or removed.
GENERALISE_BITS, REMOVE_BITS = 1.0, 0.15
# Terms searched for in one pass over the texts; more take further passes.
TERMS_AT_ONCE = 500_000

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_octet(digits: str) -> bool:
    digits = digits.lstrip("0") or "0"
    return len(digits) <= 3 and int(digits) <= 255


def _emails(text: str) -> list[Span]:
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append(("email", start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return out


def identifiers(text: str) -> list[Span]:
    """Kind, start and end of the direct identifiers, by kind and then by start."""
    out = _emails(text)
    if DIGIT.search(text):
        out += [("ip", *m.span()) for m in IP.finditer(text) if all(_is_octet(p) for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                out.append(("card", *m.span()))
        out += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return out


def lower_words(text: str) -> list[str]:
    """The words of ``text`` in lower case. A few letters, such as İ, become two characters, which would split a word."""
    lower = text.lower()
    return WORD.findall(lower) if len(lower) == len(text) else [w.lower() for w in WORD.findall(text)]


def words_before(text: str, end: int) -> list[str]:
    """The last ``NEAR`` words before ``end``."""
    reach = 100
    while True:
        # The first word found may be cut, so one more is asked for, unless the text begins there.
        found = WORD.findall(text, max(0, end - reach), end)
        if len(found) > NEAR or reach >= end:
            return found[-NEAR:]
        reach *= 4


def neighbourhoods(text: str) -> list[tuple[str, str, int]]:
    """Identifier, term near it and a hash of the neighbourhood, for every identifier in ``text``."""
    out = []
    for kind, start, end in identifiers(text):
        before = [w.lower() for w in words_before(text, start)]
        after = [m[0].lower() for m in islice(WORD.finditer(text, end), NEAR)]
        mark = zlib.crc32(" ".join([*before, "|", *after]).encode())
        out += [(f"{kind}:{text[start:end].lower()}", term, mark) for term in {*before, *after}]
    return out


def revealing_terms(
    df: DataFrame, text: str = "text", support: int = SUPPORT, generalise_bits: float = GENERALISE_BITS, terms_at_once: int = TERMS_AT_ONCE
) -> DataFrame:
    """``term``, ``kind`` of what it reveals and ``bits`` left unknown, for terms under the threshold."""

    def near(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for t in filter(None, batch.column(0).to_pylist()):
            met = set()  # a text counts once for a term and an identifier, however often they meet in it
            for entity, term, mark in dict.fromkeys(neighbourhoods(t)):
                found.append((entity, term, mark, int((entity, term) not in met)))
                met.add((entity, term))
        columns = zip(*found) if found else ((), (), (), ())
        kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["entity", "term", "mark", "near"])

    marks = map_rows(df.select(text), near, "entity string, term string, mark long, near long")
    marks = marks.groupBy("entity", "term", "mark").agg(F.sum("near").alias("near"))
    pairs = marks.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("marks"), F.sum("near").alias("near"))
    pairs = cut_lineage(pairs.where(F.col("marks") >= support))
    terms = pairs.select("term").distinct()
    counted = None
    for wanted in parts_of(terms, "term", terms_at_once):
        sent = df.sparkSession.sparkContext.broadcast(wanted)

        def texts_with(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            found: Counter[str] = Counter()  # at most a number for every wanted term
            for batch in batches:
                for value in batch.column(0):
                    found.update(sent.value.intersection(lower_words(value.as_py() or "")))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["term", "texts"])

        part = df.select(text).mapInArrow(texts_with, "term string, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))
        counted = part if counted is None else counted.unionByName(part)
    if counted is None:
        return pairs.select("term", F.lit("").alias("kind"), F.lit(0.0).alias("bits"))
    left = F.greatest(F.lit(0.0), -F.log2(F.col("near") / F.col("texts")))
    known = pairs.join(counted, "term").select("term", F.substring_index("entity", ":", 1).alias("kind"), left.alias("bits"))
    least = known.where(F.col("bits") <= generalise_bits).groupBy("term").agg(F.min(F.struct("bits", "kind")).alias("x"))
    return least.select("term", "x.kind", "x.bits")


def parts_of(terms: DataFrame, name: str, at_once: int):
    """The values of ``name`` as sets of about ``at_once`` at most, dealt by hash."""
    parts = -(-terms.count() // at_once)
    for part in range(parts):
        yield {r[0] for r in terms.where(F.pmod(F.xxhash64(name), F.lit(parts)) == part).select(name).collect()}


def term_spans(text: str, terms: dict[str, str]) -> list[tuple[str, int, int, str]]:
    """Spans of revealing terms and what takes their place. ``terms``: the latter by term."""
    if terms.keys().isdisjoint(lower_words(text)):
        return []
    return [("term", *m.span(), terms[m[0].lower()]) for m in WORD.finditer(text) if m[0].lower() in terms]


def sanitised(text: str, spans: list[tuple[str, int, int, str]]) -> str:
    """``text`` with every span replaced; of overlapping spans, the first and then longest one counts."""
    out, at = [], 0
    for _, start, end, instead in sorted(spans, key=lambda s: (s[1], -s[2])):
        if end > at:
            out += [text[at:start], instead if start >= at else ""]
            at = end
    return "".join([*out, text[at:]])


def find(df: DataFrame, text: str = "text", clean: str | None = None, terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """Add ``spans``: kind, start, end (exclusive, in code points) and substitute of personal data in ``text``.

    Identifiers come first, by kind and start, then revealing terms (kind ``term``). With ``clean``,
    that column gets the text with the substitutes in place; it may be ``text`` itself, and nulls
    stay null. Null and empty texts have no spans.
    """
    terms = revealing_terms(df, text, terms_at_once=terms_at_once)
    instead = F.when(F.col("bits") <= REMOVE_BITS, "").otherwise(F.concat(F.lit("<"), "kind", F.lit(">")))
    terms = cut_lineage(terms.select("term", instead.alias("instead")))
    parts = max(1, -(-terms.count() // terms_at_once))
    for part in range(parts):
        rows = terms.where(F.pmod(F.xxhash64("term"), F.lit(parts)) == part).collect()
        df = _add_spans(df, {r["term"]: r["instead"] for r in rows}, text, part == 0, clean if part == parts - 1 else None)
    return df


def _add_spans(df: DataFrame, terms: dict[str, str], text: str, first: bool, clean: str | None) -> DataFrame:
    sent = df.sparkSession.sparkContext.broadcast(terms)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("instead", pa.string())]))

    def found(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(text).to_pylist()
        if first:
            spans = [[(*s, f"<{s[0]}>") for s in identifiers(t or "")] for t in texts]
        else:
            spans = [[tuple(s.values()) for s in row] for row in batch.column("spans").to_pylist()]
        spans = [s + term_spans(t or "", sent.value) for s, t in zip(spans, texts)]
        if not first:  # terms of several passes stand in one order
            spans = [[x for x in s if x[0] != "term"] + sorted(x for x in s if x[0] == "term") for s in spans]
        more = {clean: pa.array([t and sanitised(t, s) for t, s in zip(texts, spans)], pa.string())} if clean else {}
        rows = [[dict(zip(("kind", "start", "end", "instead"), s)) for s in row] for row in spans]
        return with_columns(batch, ("spans", clean) if clean else ("spans",), spans=pa.array(rows, kind), **more)

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name not in ("spans", clean)]
    schema = [*kept, "spans array<struct<kind:string,start:bigint,end:bigint,instead:string>>", *([f"`{clean}` string"] if clean else [])]
    return map_rows(df.drop("spans") if first else df, found, ", ".join(schema))
