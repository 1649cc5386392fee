"""Finding secrets in texts with many patterns, through an inverted index of trigrams.

Most patterns for secrets hold fixed characters, and few texts hold those. So each pattern
is turned into a query on trigrams (three neighbouring characters) that every match must
contain. Lists of the texts that hold each trigram are intersected, and a pattern runs only
over the texts left. A pattern that demands no trigram runs over all texts.

Patterns are analysed once, where the job is planned. Everything that touches texts is built
from Spark's own functions. Patterns have to mean the same to Java and to Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import stored

MOST_STRINGS = 200
MOST_CHOICES = 8
CHUNK = 512
SPANS = "array<struct<start:int,kind:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of one of its groups (0 is the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("login_in_address", r"://[^\s/:@]+:[^\s/:@]+@"),
)

Clause = frozenset[frozenset[str]]


def _clause(strings: Iterable[str]) -> Clause | None:
    """One of the strings is there, so one of these sets of trigrams is. None if a string is too short to tell."""
    options = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    return None if frozenset() in options else frozenset(o for o in options if not any(other < o for other in options))


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that the trigrams of any text with a match meet, in lower case. Each names sets of which one must be there in full.

    The pattern is read from left to right. Strings that its parts can spell are joined for
    as long as they are few. A part that can be almost anything ends them, and they make a clause.
    """
    clauses: list[Clause | None] = []

    def spelled(items: Sequence) -> set[str] | None:
        """All strings that the items can match, or None if there are too many. Then their clauses are noted."""
        strings, open_ended = {""}, False
        for operation, argument in items:
            part = choices(str(operation), argument)
            if part is None or len(part) * len(strings) > MOST_STRINGS:
                clauses.append(_clause(strings))
                strings, open_ended = part or {""}, True
            else:
                strings = {a + b for a in strings for b in part}
        if open_ended:
            clauses.append(_clause(strings))
        return None if open_ended else strings

    def choices(operation: str, argument) -> set[str] | None:
        if operation == "LITERAL":
            return {chr(argument).lower()}
        if operation == "AT":
            return {""}
        if operation == "IN" and all(str(o) == "LITERAL" for o, _ in argument) and len(argument) <= MOST_CHOICES:
            return {chr(code).lower() for _, code in argument}
        if operation == "SUBPATTERN":
            return spelled(argument[-1])
        if operation == "BRANCH":
            noted = len(clauses)
            parts = [spelled(items) for items in argument[1]]
            del clauses[noted:]  # what one branch demands, another may not
            return None if None in parts else set().union(*parts)
        if operation == "MAX_REPEAT":
            least, most, items = argument
            noted = len(clauses)
            part = spelled(items)
            if least == 0:
                del clauses[noted:]
            if part is not None and (least, most) in ((0, 1), (1, 1)):
                return part | {""} if least == 0 else part
            if part is not None and least:
                clauses.append(_clause(part))
        return None

    if (whole := spelled(regex_parser.parse(pattern))) is not None:
        clauses.append(_clause(whole))
    return [clause for clause in dict.fromkeys(clauses) if clause]


def trigram_postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index of the given trigrams: one row ``trigram, doc_id, text_check`` for each text that holds one.

    ``docs`` has ``doc_id, text_check, text``. Trigrams are in lower case and match either case.
    """
    wanted = F.array(*map(F.lit, trigrams))
    # The outer array makes Spark lower each text once, not once for each trigram.
    held = F.transform(F.array(F.lower("text")), lambda text: F.filter(wanted, lambda trigram: F.contains(text, trigram)))
    return docs.select(F.explode(F.get(held, F.lit(0))).alias("trigram"), "doc_id", "text_check")


def candidates(docs: DataFrame, queries: dict[int, list[Clause]]) -> DataFrame:
    """Texts that meet clauses of the queries: ``doc_id, text_check, clauses``, where a clause is named ``rule:number``."""
    wanted, option = [], count()
    for rule, clauses in queries.items():
        for number, clause in enumerate(clauses):
            for trigrams in clause:
                key = next(option)
                wanted += [(trigram, f"{rule}:{number}", key, 1 << bit, (1 << len(trigrams)) - 1) for bit, trigram in enumerate(sorted(trigrams))]
    terms = docs.sparkSession.createDataFrame(wanted, "trigram string, clause string, option int, bit bigint, whole bigint")
    postings = trigram_postings(docs, sorted({row[0] for row in wanted}))
    # The terms come from the patterns alone, so their number does not depend on the texts.
    met = (postings.join(F.broadcast(terms), "trigram").groupBy("doc_id", "text_check", "clause", "option", "whole")
           .agg(F.bit_or("bit").alias("bits")).filter("bits = whole"))
    return met.groupBy("doc_id", "text_check").agg(F.collect_set("clause").alias("clauses"))


def _spans(text: Column, rule: Rule, kind: int) -> Column:
    """All matches of a rule in a text, as an array of ``start, kind, end`` in characters.

    The text between matches and the matches give the positions as running sums. They are
    added up in chunks, since appending to one long array would copy it each time.
    """
    between = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    sizes = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.char_length)
    judged = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), lambda part: F.char_length(part) >= rule.least)
    matches = F.arrays_zip(between.alias("gap"), sizes.alias("size"), judged.alias("kept"))
    chunk_count = lambda found: F.floor((F.size(found) - 1) / CHUNK).cast("int")
    # An array of one element holds the matches, so that they are looked for once and not for every chunk.
    chunks = F.transform(F.array(matches), lambda found: F.transform(
        F.sequence(F.lit(0), chunk_count(found)), lambda i: F.slice(found, i * CHUNK + 1, CHUNK)))[0]

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + F.coalesce(match["size"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(match["kept"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def add_chunk(state: Column, chunk: Column) -> Column:
        inside = F.aggregate(chunk, F.struct(state["at"].alias("at"), F.array().cast(SPANS).alias("spans")), add)
        return F.transform(F.array(inside), lambda own: F.struct(own["at"].alias("at"), F.concat(state["all"], F.array(own["spans"])).alias("all")))[0]

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("all"))
    spans = F.aggregate(chunks, start, add_chunk, lambda state: F.flatten(state["all"]))
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(SPANS))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every whole text: ``doc_id, spans``.

    ``spans`` is an array of ``start, kind, end`` in characters, sorted. ``kind`` is the place
    of the rule in ``rules``. Matches of one rule never overlap, those of different rules may.
    A null text counts as empty. Each input row gives one row, repeated or not, and an empty
    table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_check"), text.alias("text"))
    queries = {i: query for i, rule in enumerate(rules) if (query := trigram_query(rule.pattern))}
    if queries:
        likely = stored(candidates(rows, queries), "candidates").select(F.col("doc_id").alias("id"), F.col("text_check").alias("check"), "clauses")
        rows = rows.join(likely, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_check") == F.col("check")), "left")
    found = []
    for i, rule in enumerate(rules):
        spans = _spans(F.col("text"), rule, i)
        if i in queries:
            needed = F.array(*[F.lit(f"{i}:{number}") for number in range(len(queries[i]))])
            spans = F.when(F.size(F.array_except(needed, "clauses")) == 0, spans).otherwise(F.array().cast(SPANS))
        found.append(spans)
    return rows.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def secret_scan(spark, sf_dir: str) -> DataFrame:
    """Secrets in every document: how often the general kinds occur, and all spans."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    general = ("assign", "access", "hex")
    names = F.array(*[F.lit(rule.kind) for rule in RULES])
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [number(i).alias(f"n_{kind}") for i, kind in enumerate(general)]
    base = F.filter("spans", lambda s: s["kind"] < len(general))
    return found.select("doc_id", *counts, F.sha2(line(base), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"))
