"""Personal data: patterns find it, and corpus statistics find the terms that give it away.

E-mail addresses, network addresses, card numbers and phone numbers are found by
pattern. Access tokens have no pattern of their own: they are long strings that look
random and point to one surrounding, where ordinary identifiers stand in many. Each
distinct value is a protected entity.

No word gives an access token away, but a term next to any other entity can reveal it
even where the value itself is absent. The corpus shows how strongly: if a term
appears in few places other than next to one entity, then seeing the term leaves little
doubt about the entity. That remaining doubt is measured in bits. Terms that leave at
most one bit are generalised, and terms that leave almost none are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import map_batches, stored
from tidemark.llm.textarrays import BYTE_VALUES, LOWER, Block, RangeHash, blocks, in_text

KINDS = ("email", "ip", "card", "phone", "token", "term", "secret_term")
PATTERNS = 4  # so many kinds are found by pattern alone
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# An address can only start where a run of digits starts, so other places are not tried.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN_LENGTH = 16
TOKEN = re.compile(rf"[A-Za-z0-9]{{{TOKEN_LENGTH},}}")

NEIGHBOURS = 8
GENERALISE_BITS, REMOVE_BITS = 1.0, 0.15
# Of the shares that fit what was counted, the lowest is taken, at a confidence of 90 %.
Z = 1.2816
FILTER_BITS = 1 << 20
PARTS = 16

# Terms are runs of letters and digits, compared without case.
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
BETWEEN_TOKENS = np.array([b >= 128 or not chr(b).isalnum() for b in range(256)])


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: list[int]) -> bool:
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """Personal data in a text, as ``start, kind, end`` in code points, in order. Kinds may overlap each other."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = [int(c) for c in m[0] if c not in " -"]
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def find_tokens(text: str) -> list[tuple[int, int, int]]:
    """Long strings that look random, as spans: one character in eight, at least, goes from letters to digits or back."""
    spans = []
    for m in TOKEN.finditer(text):
        changes = sum(a.isdigit() != b.isdigit() for a, b in pairwise(m[0]))
        if 8 * changes >= len(m[0]):
            spans.append((m.start(), KINDS.index("token"), m.end()))
    return spans


def _terms(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends = block.words(BETWEEN_TERMS)
    return starts, ends, RangeHash(BYTE_VALUES[LOWER[block.data]]).of(starts, ends)


def _surroundings(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, list[int]]]:
    """For each span: its entity, the two terms before it as one number, and all terms around it."""
    block = next(blocks(pa.array([text])))
    starts, _, terms = _terms(block)
    for start, kind, end in spans:
        first, last = np.searchsorted(starts, [len(text[:start].encode()), len(text[:end].encode())])
        around = np.concatenate([terms[max(0, first - NEIGHBOURS) : first], terms[last : last + NEIGHBOURS]])
        before = RangeHash(terms).of(np.array([max(0, first - 2)]), np.array([first]))
        value = next(blocks(pa.array([f"{KINDS[kind]}:{text[start:end].lower()}"])))
        entity = RangeHash(BYTE_VALUES[value.data]).of(value.offsets[:1], value.offsets[1:])
        yield int(entity.view(np.int64)[0]), int(before.view(np.int64)[0]), np.unique(around).view(np.int64).tolist()


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
EVIDENCE = pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.int64())]))
TOKENS = pa.list_(pa.struct([("entity", pa.int64()), ("before", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))
FOUND = ("text_check bigint, spans array<struct<start:int,kind:int,end:int>>, evidence array<struct<entity:bigint,term:bigint>>, "
         "tokens array<struct<entity:bigint,before:bigint,start:int,end:int>>")


def _detect(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    spans, evidence, tokens = ([[] for _ in range(batch.num_rows)] for _ in range(3))
    for block in blocks(batch.column(0)):
        digits = (block.data >= 48) & (block.data <= 57)
        patterned = (block.count(digits) >= 4) | (block.count(block.data == 64) > 0)
        starts, ends = block.words(BETWEEN_TOKENS)
        long = np.bincount(block.owner(starts[ends - starts >= TOKEN_LENGTH]), minlength=block.texts) > 0
        for i in np.flatnonzero(patterned | long):
            text = block.data[block.offsets[i] : block.offsets[i + 1]].tobytes().decode()
            if patterned[i] and (found := find_spans(text)):
                spans[block.first + i] = [dict(zip(("start", "kind", "end"), s)) for s in found]
                evidence[block.first + i] = [{"entity": e, "term": t} for e, _, terms in _surroundings(text, found) for t in terms]
            if long[i] and (found := find_tokens(text)):
                tokens[block.first + i] = [{"entity": e, "before": b, "start": start, "end": end}
                                           for (start, _, end), (e, b, _) in zip(found, _surroundings(text, found))]
    yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(spans, SPANS), pa.array(evidence, EVIDENCE), pa.array(tokens, TOKENS)],
                                     names=[*batch.schema.names[1:], "spans", "evidence", "tokens"])


def personal_tokens(tokens: DataFrame) -> DataFrame:
    """The entities among strings that look random: those that leave at most one bit of doubt about their surrounding.

    ``tokens`` holds ``entity, before, text_check``. An access token stands in one text, or in
    copies and near copies of it, after the same terms. Strings that many different texts use
    after different terms are ordinary identifiers.
    """
    places = tokens.select("entity", "before", "text_check").distinct().groupBy("entity", "before").agg(F.count("*").alias("texts"))
    return places.groupBy("entity").agg(F.max("texts").alias("most"), F.sum("texts").alias("texts")).filter(
        -F.log2(F.col("most") / F.col("texts")) <= GENERALISE_BITS).select("entity")


def _filter_of(terms: DataFrame) -> np.ndarray:
    """A bit for each value that the low bits of a term can take. Its size is fixed, whatever the number of terms."""
    slot = F.col("term").bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = np.zeros(FILTER_BITS, bool)
    bits[[r[0] for r in terms.select(slot).distinct().collect()]] = True
    return bits


def _holders(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How many different texts hold each of the given terms: ``term, texts``."""
    wanted = _filter_of(terms)

    def pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column(0), 4 << 20):
            starts, _, found = _terms(block)
            hit = wanted[(found & np.uint64(FILTER_BITS - 1)).astype(np.int64)]
            found, owner = found[hit], block.owner(starts[hit])
            _, first = np.unique(in_text(found, owner), return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[first].view(np.int64)), batch.column(1).take(pa.array(block.first + owner[first]))],
                                             names=["term", "text_check"])

    held = map_batches(docs.select("text", "text_check"), pairs, "term bigint, text_check bigint")
    return held.join(terms, "term", "left_semi").distinct().groupBy("term").agg(F.count("*").alias("texts"))


def _doubt(near: Column, texts: Column) -> Column:
    """Bits of doubt about an entity that stands next to a term in ``near`` of the ``texts`` that hold the term.

    Few texts say little about the share that others would show, so the doubt is that of
    the lower end of the share's Wilson interval.
    """
    spread = Z * F.sqrt(near * (texts - near) / texts + Z * Z / 4)
    return -F.log2((near + Z * Z / 2 - spread) / (texts + Z * Z))


def revealing_terms(docs: DataFrame, evidence: DataFrame) -> DataFrame:
    """Terms that leave little doubt about an entity: ``term, bits``.

    ``evidence`` holds ``entity, text_check, term``. Different texts are counted, both those
    where the term is next to the entity and all that hold it, so copies change nothing.
    Every entity is judged, however rare.
    """
    near = evidence.distinct().groupBy("entity", "term").agg(F.count("*").alias("near"))
    near = stored(near.groupBy("term").agg(F.max("near").alias("near")), "near-terms")
    # More texts mean more doubt. So a part of the texts already clears the common terms, which most texts hold.
    part = _holders(docs.filter(F.pmod("text_check", F.lit(PARTS)) == 0), near.select("term"))
    least = F.greatest("near", F.coalesce("texts", F.lit(0)))
    open_terms = near.join(part, "term", "left").filter(_doubt(F.col("near"), least) <= GENERALISE_BITS).select("term", "near")
    open_terms = stored(open_terms, "open-terms")
    judged = open_terms.join(_holders(docs, open_terms.select("term")), "term")
    return judged.select("term", _doubt(F.col("near"), F.col("texts")).alias("bits")).filter(F.col("bits") <= GENERALISE_BITS)


def private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data and revealing terms of every whole text: ``doc_id, text_check, spans``.

    ``spans`` is an array of ``start, kind, end`` in code points, sorted. ``kind`` is an index
    into ``KINDS``. Tokens never overlap a pattern's span, and terms overlap neither. A null text counts as empty and has no
    spans. Each input row gives one row, repeated or not.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(text.alias("text"), F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_check"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = stored(map_batches(rows, _detect, f"doc_id {kind}, {FOUND}"), "private")
    tokens = found.select("doc_id", "text_check", F.inline("tokens"))
    tokens = stored(tokens.join(personal_tokens(tokens), "entity"), "tokens")
    telling = stored(revealing_terms(rows, found.select("text_check", F.inline("evidence"))), "telling-terms")
    wanted = _filter_of(telling)

    def locate(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column(0), 4 << 20):
            starts, ends, terms = _terms(block)
            hit = np.flatnonzero(wanted[(terms & np.uint64(FILTER_BITS - 1)).astype(np.int64)])
            owner = block.owner(starts[hit])
            points = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
            place = lambda at: pa.array((points[at] - points[block.offsets[owner]]).astype(np.int32))
            part = batch.slice(block.first, block.texts).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(terms[hit].view(np.int64)), place(starts[hit]), place(ends[hit])],
                                             names=[*part.schema.names[1:], "term", "start", "end"])

    places = map_batches(rows, locate, f"doc_id {kind}, text_check bigint, term bigint, start int, end int").join(telling, "term")
    label = F.when(F.col("bits") <= REMOVE_BITS, KINDS.index("secret_term")).otherwise(KINDS.index("term"))
    added = places.select("doc_id", "text_check", "start", label.alias("kind"), "end").unionByName(
        tokens.select("doc_id", "text_check", "start", F.lit(KINDS.index("token")).alias("kind"), "end"))
    extra = added.groupBy(F.col("doc_id").alias("id"), F.col("text_check").alias("check")).agg(
        F.collect_set(F.struct("start", "kind", "end")).alias("added"))
    both = found.join(extra, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_check") == F.col("check")), "left")
    is_token = lambda s: s["kind"] == KINDS.index("token")
    both = both.withColumn("spans", F.concat("spans", _clear_of("spans", F.filter(F.coalesce("added", F.array()), is_token))))
    both = both.withColumn("spans", F.concat("spans", _clear_of("spans", F.filter(F.coalesce("added", F.array()), lambda s: ~is_token(s)))))
    return both.select("doc_id", "text_check", F.array_sort("spans").alias("spans"))


def _clear_of(taken: str, spans: Column) -> Column:
    """The spans that overlap none of those taken."""
    return F.filter(spans, lambda t: ~F.exists(taken, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))


def sanitize(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with personal data replaced by its kind, other columns unchanged.

    Terms that leave some doubt become ``[term]``. Terms that leave almost none are removed.
    """
    spans = private_spans(docs, id_col, text_col).filter(F.size("spans") > 0).dropDuplicates(["doc_id", "text_check"])
    check = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    # The rows travel as one column, so that their names cannot clash with those added here.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), check.alias("check"), F.col(text_col).alias("text"))
    marked = rows.join(spans, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("check") == F.col("text_check")), "left")
    names = F.array(*[F.lit("" if kind == "secret_term" else f"[{kind}]") for kind in KINDS])
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def replace(state, span):
        gap = F.substr("text", state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = span["start"] >= state["at"]
        return F.struct(F.when(fresh, F.concat(state["done"], gap, F.get(names, span["kind"]))).otherwise(state["done"]).alias("done"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    clean = F.aggregate("spans", start, replace, lambda s: F.concat(s["done"], F.substr("text", s["at"] + 1)))
    clean = F.when(F.col("spans").isNull(), F.col("text")).otherwise(clean)
    return marked.select(*[(clean if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns])


def pii(spark, sf_dir: str) -> DataFrame:
    """Personal data in every document: how often each kind occurs, and all spans."""
    found = private_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))
    base = F.filter("spans", lambda s: s["kind"] < PATTERNS)
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [number(k).alias(f"n_{KINDS[k]}") for k in range(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(line(base), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"),
                        number(KINDS.index("token")).alias("n_token"))
