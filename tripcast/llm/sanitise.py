"""Personal data in text, and terms that reveal it.

Emails, IP addresses, payment cards and phone numbers are found by their form.
They are the protected entities. A term can give an entity away without
containing it: a name that stands next to the same address again and again. How
much a term t discloses about an entity e is their pointwise mutual information
over the corpus, as a share of the entity's own information content:

    log(N * both(t, e) / (docs(t) * docs(e))) / log(N / docs(e))

where ``both`` counts texts that have the term near the entity. At 1 the
term identifies the entity. Terms above a first threshold are generalised to
what kind of entity they point to, above a second one removed, wherever they
stand. Copies of one passage are neither evidence nor counter-evidence: all
three counts take near-equal surroundings as one.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.components import connected_components
from tripcast.llm.tables import id_and_text, saved, unused

# In the order in which spans with the same start are listed; terms come last.
KINDS = ("email", "ip", "card", "phone", "term")
# What may stand before the @ of an email, and the rest of it. Possessive repeats keep long runs linear.
_BEFORE_AT = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_FROM_AT = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"\w{3,}")
# Words on each side of an entity that count as near.
WINDOW = 10
# Surroundings that share this part of their terms are copies of each other.
COPIED = 0.6
# Copies are looked for among surroundings with an equal band: the least hashes of their terms under several functions.
BANDS, BAND_HASHES = 16, 6
_FACTORS = np.random.default_rng(17).integers(1 << 62, size=(BANDS * BAND_HASHES, 2), dtype=np.uint64) | np.uint64(1)
# Size of the filter that picks possible terms from the texts, in 64-bit words: 8 MB.
FILTER_WORDS = 1 << 20

SPAN = "struct<start:int, kind:int, end:int>"


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for rest in _FROM_AT.finditer(text):
        start = rest.start()
        while start > done and text[start - 1] in _BEFORE_AT:
            start -= 1
        if start < rest.start():
            done = rest.end()
            yield start, done


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything found by form, sorted; ``kind`` is a position in ``KINDS``."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _terms_near(text: str, words: list[tuple[int, int]], start: int, end: int) -> list[str]:
    """The terms among the ``WINDOW`` words before and after a span; ``words`` are the places of all the text's words."""
    first, next_ = bisect_left(words, (start,)), bisect_left(words, (end,))
    if first and words[first - 1][1] > start:  # reaches into the span
        first -= 1
    near = words[max(0, first - WINDOW):first] + words[next_:next_ + WINDOW]
    return sorted({t for t in (text[a:b].lower() for a, b in near) if not t.isdigit()})


def _bands(terms: list[str]) -> list[int]:
    if not terms:
        return []
    h = np.array([zlib.crc32(t.encode("utf-8", "replace")) for t in terms], np.uint64)
    least = ((h[:, None] * _FACTORS[:, 0] + _FACTORS[:, 1]) >> np.uint64(20)).min(axis=0)
    return (least * _FACTORS[:, 1]).reshape(BANDS, BAND_HASHES).sum(axis=1, dtype=np.uint64).astype(np.int64).tolist()


def _surroundings(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[str, int, list[str], list[int]]]:
    """(entity, kind, terms near it, their bands) of each span."""
    near, words = [], [m.span() for m in _TERM.finditer(text)]
    for start, kind, end in spans:
        terms = _terms_near(text, words, start, end)
        entity = text[start:end].lower() if kind < 2 else "".join(c for c in text[start:end] if c.isdigit())
        near.append((f"{KINDS[kind]}:{entity}", kind, terms, _bands(terms)))
    return near


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        spans = [base_spans(t) for t in batch["text"]]
        near = [_surroundings(t, s) if s else [] for t, s in zip(batch["text"], spans)]
        yield pd.DataFrame({"id": batch["id"], "text_hash": batch["text_hash"], "spans": spans, "near": near})


def with_context(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` (terms, bands, ...) with ``context`` for these two: a number that copies of the same surroundings share."""
    rows = saved(rows.withColumn("node", F.xxhash64("terms")), name)
    banded = rows.select("node", "terms", "bands").dropDuplicates(["node"]).select("node", "terms", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min(F.struct("node", "terms")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    alike = F.size(F.array_intersect("terms", "first.terms")) >= COPIED * F.size(F.array_union("terms", "first.terms"))
    edges = banded.join(first, "band").filter((F.col("node") != F.col("first.node")) & alike) \
        .select(F.col("node").alias("u"), F.col("first.node").alias("v"))
    return rows.join(connected_components(edges), "node", "left") \
        .withColumn("context", F.coalesce("component", "node")).drop("node", "component", "bands")


def disclosing_terms(found: DataFrame, texts: DataFrame, generalise: float, remove: float, contexts: int) -> tuple[DataFrame, DataFrame]:
    """The revealing terms (term, kind, disclosure, removed), and where possible terms stand: (id, text_hash, term, start, end).

    A term that already stands near too many entities to reveal one of them
    is dropped before the texts are searched, which loses none: its count
    over the whole corpus can only be larger.
    """
    total = found.count()
    near = with_context(found.filter("id is not null").select("id", F.explode("near").alias("n")).select("id", "n.*"), "disclosure-near")
    # An entity's places in one document count once, in copies of the document as well.
    near = near.join(near.groupBy("entity", "id").agg(F.min("context").alias("text")), ["entity", "id"])
    entities = near.groupBy("entity", "kind").agg(F.count_distinct("text").alias("with_entity"))
    pairs = near.select("id", "entity", "kind", "context", "text", F.explode("terms").alias("term"))
    seen = pairs.groupBy("term").agg(F.least(F.approx_count_distinct("id", 0.02), F.approx_count_distinct("context", 0.02)).alias("seen"))
    both = (pairs.groupBy("entity", "kind", "term").agg(F.count_distinct("text").alias("both")).filter(F.col("both") >= contexts)
            .join(entities, ["entity", "kind"]).filter(F.col("with_entity") < total))

    def disclosure(with_term: Column) -> Column:
        return F.log(F.lit(float(total)) * F.col("both") / (with_term * F.col("with_entity"))) / F.log(F.lit(float(total)) / F.col("with_entity"))

    # The estimate of "seen" may be some percent too high; a tenth is more than that.
    possible = saved(both.join(seen, "term").filter(disclosure(F.greatest(F.col("seen") * 0.9, F.lit(1.0))) >= generalise)
                     .drop("seen"), "disclosure-possible")
    filled = possible.select(F.crc32("term").alias("h")).groupBy(F.pmod(F.shiftright("h", 6), F.lit(FILTER_WORDS)).alias("at")) \
        .agg(F.expr("bit_or(shiftleft(1L, cast(h % 64 as int)))").alias("bits")).collect()
    filter_ = np.zeros(FILTER_WORDS, np.uint64)
    for at, bits in filled:
        filter_[at] = bits & 0xFFFFFFFFFFFFFFFF
    shared = texts.sparkSession.sparkContext.broadcast(filter_)

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, bool] = {}
        for batch in batches:
            rows = []
            for i, digest, text in zip(batch["id"], batch["text_hash"], batch["text"]):
                words: list[tuple[int, int]] = []
                for m in _TERM.finditer(text):
                    hit = known.get(m[0])
                    if hit is None:
                        h = zlib.crc32(m[0].lower().encode("utf-8", "replace"))
                        hit = bool(int(shared.value[(h >> 6) % FILTER_WORDS]) >> (h % 64) & 1)
                        if len(known) > 500_000:
                            known.clear()
                        known[m[0]] = hit
                    if hit:
                        words = words or [w.span() for w in _TERM.finditer(text)]
                        terms = _terms_near(text, words, m.start(), m.end())
                        rows.append((i, digest, m[0].lower(), m.start(), m.end(), terms, _bands(terms)))
            yield pd.DataFrame(rows, columns=["id", "text_hash", "term", "start", "end", "terms", "bands"])

    kind = texts.schema["id"].dataType.simpleString()
    columns = f"id {kind}, text_hash long, term string, start int, end int"
    if filled:
        places = with_context(texts.mapInPandas(locate, f"{columns}, terms array<string>, bands array<long>"), "disclosure-places")
    else:
        places = texts.sparkSession.createDataFrame([], f"{columns}, context long")
    with_term = places.groupBy("term", "id").agg(F.min("context").alias("text")).groupBy("term").agg(F.count_distinct("text").alias("with_term"))
    terms = (possible.join(with_term, "term").withColumn("disclosure", disclosure(F.greatest("with_term", "both")))
             .filter(F.col("disclosure") >= generalise).groupBy("term")
             .agg(F.max("disclosure").alias("disclosure"), F.max_by("kind", F.struct("disclosure", "kind")).alias("kind")))
    return terms.withColumn("removed", F.col("disclosure") >= remove), places.select("id", "text_hash", "term", "start", "end")


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, generalise: float = 0.8, remove: float = 0.95, contexts: int = 4,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, counts by kind, ``base_sha256``, ``spans``, the revealing ``terms`` and ``text_hash``.

    ``spans`` lists everything found as ``kind:start:end``, in code points, by
    start; ``base_sha256`` is the digest of that list without terms. ``terms``
    holds start, end, the kind of entity given away and whether the term is to
    be removed or only generalised. Null and empty texts have none. Rows whose
    id is null or repeated get the terms of their own text, which ``text_hash``
    identifies; as evidence, rows of one id count as one document and rows
    without an id do not count.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = saved(texts.mapInPandas(_find, f"id {kind}, text_hash long, spans array<{SPAN}>, near array<struct<entity:string, kind:int, terms:array<string>, bands:array<bigint>>>"),
                  "personal-data")
    terms, places = disclosing_terms(found, texts, generalise, remove, contexts)
    by_doc = places.join(terms, "term").groupBy(F.col("id").alias("held_by"), F.col("text_hash").alias("held_in")).agg(
        F.array_sort(F.collect_set(F.struct("start", "end", F.get(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).alias("reveals"), "removed"))).alias("terms"))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    extra = F.transform("terms", lambda t: F.struct(t["start"].alias("start"), F.lit(4).alias("kind"), t["end"].alias("end")))
    every = F.array_sort(F.concat("spans", F.coalesce(extra, F.array().cast(f"array<{SPAN}>"))))
    own = F.col("id").eqNullSafe(F.col("held_by")) & (F.col("text_hash") == F.col("held_in"))
    return found.select("id", "text_hash", "spans").join(by_doc, own, "left").select(
        F.col("id").alias(id_col), *[count(k) for k in range(4)], F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"),
        _listed(every).alias("spans"), "terms", "text_hash")


def redact(docs: DataFrame, personal: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every found span replaced: entities by their kind, revealing terms by what they point to
    or by nothing. Overlapping spans are replaced together, by the first one's label. Every text gets its own
    spans, whatever its id; null texts stay null."""
    def replace(text: pd.Series, spans: pd.Series, terms: pd.Series) -> pd.Series:
        done = []
        for t, listed, revealing in zip(text, spans, terms):
            out, at = [], 0
            about = {(r["start"], r["end"]): r for r in (revealing if revealing is not None else [])}
            for kind, a, b in (s.split(":") for s in (listed or "").split(",") if s):
                a, b = int(a), int(b)
                if a >= at:
                    term = about.get((a, b)) if kind == "term" else None
                    label = "" if term and term["removed"] else f"[{term['reveals']} holder]" if term else f"[{kind}]"
                    out += [t[at:a], label]
                at = max(at, b)
            done.append(None if t is None else "".join([*out, t[at:]]))
        return pd.Series(done, dtype=object)

    names = [unused(n, docs) for n in ("_id", "_hash", "_spans", "_terms")]
    held_by, held_in, spans, terms = names
    found = personal.select(id_col, "text_hash", "spans", "terms").toDF(*names).dropDuplicates([held_by, held_in])
    own = docs[id_col].eqNullSafe(F.col(held_by)) & (F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == F.col(held_in))
    return docs.join(found, own, "left").withColumn(text_col, F.pandas_udf(replace, "string")(text_col, spans, terms)).select(docs.columns)
