"""Quality rules as a ledger: each rule is evaluated once, policies are applied later.

The ledger holds, per document, what the rules measure and one bit per rule that
failed. A policy is a named mask of the rules it enforces. Applying a policy,
changing it, or asking what a single rule costs are bitwise operations on the
ledger, and none of them reads the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import map_batches, matching
from tidemark.llm.textarrays import BYTE_VALUES, Block, RangeHash, blocks, in_text, runs_of

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_stutters")

# Each rule names what makes a document fail. Percentages are whole numbers, so
# that no rule depends on rounding. The order fixes the bits: append, never insert.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words AND n_symbols > 10",
    "long_words": "word_chars > 20 * n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines AND n_dup_lines > 2",
    "shouting": "10 * n_upper > 6 * n_letters AND n_letters > 50",
    "stuttering": "10 * n_stutters > 4 * n_words AND n_words > 10",
}
BIT = {rule: 1 << i for i, rule in enumerate(RULES)}
POLICIES = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": tuple(RULES),
}


def mask_of(policy: str) -> int:
    return sum(BIT[rule] for rule in POLICIES[policy])


def _distinct(keys: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    _, first = np.unique(keys, return_index=True)
    return np.bincount(owners[first], minlength=texts)


def measure(block: Block) -> list[np.ndarray]:
    """The measures of every text of a block, in the order of ``MEASURES``."""
    n, data = block.texts, block.data
    table = np.zeros((4, 256), bool)
    table[0, [ord(c) for c in SYMBOLS]] = True
    table[1, 0x80:0xC0] = True
    table[2, ord("A") : ord("Z") + 1] = True
    table[3] = table[2]
    table[3, ord("a") : ord("z") + 1] = True
    starts, ends = block.words()
    owner = block.owner(starts)
    hashes = RangeHash(BYTE_VALUES[data])
    words = np.bincount(owner, minlength=n)
    chars = np.bincount(owner, weights=ends - starts, minlength=n).astype(np.int64) - block.count(table[1][data])

    # A line ends at a line feed or at the end of its text.
    line_ends = np.union1d(np.flatnonzero(data == 10), block.offsets[1:][np.diff(block.offsets) > 0] - 1)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1]).astype(np.int64)
    stops = line_ends + (data[line_ends] != 10)
    filled = np.searchsorted(starts, stops) > np.searchsorted(starts, line_starts)
    line_starts, stops = line_starts[filled], stops[filled]
    line_owner = block.owner(line_starts)
    lines = np.bincount(line_owner, minlength=n)
    repeats = lines - _distinct(in_text(hashes.of(line_starts, stops), line_owner), line_owner, n)

    # Words that lie in a window of words found at least twice in the text.
    word = hashes.of(starts, ends)
    stutters = np.bincount(owner[1:][(word[1:] == word[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
    at, window_owner = runs_of(owner, WINDOW)
    covered = np.zeros(n, np.int64)
    if len(at):
        window = in_text(RangeHash(word).of(at, at + WINDOW), window_owner)
        order = np.argsort(window, kind="stable")
        same = window[order][1:] == window[order][:-1]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        depth = np.zeros(len(starts) + 1, np.int64)
        np.add.at(depth, at[twice], 1)
        np.add.at(depth, at[twice] + WINDOW, -1)
        covered = np.bincount(owner[np.cumsum(depth[:-1]) > 0], minlength=n)
    return [words, chars, block.count(table[0][data]), repeats, covered, lines,
            block.count(table[2][data]), block.count(table[3][data]), stutters]


def measurements(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What the rules measure on every whole text, as ``doc_id`` and one long column per measure."""

    def over(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        parts = [measure(block) for block in blocks(batch.column(1))]
        columns = [pa.array(np.concatenate(x), pa.int64()) for x in zip(*parts)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *MEASURES])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, over, f"doc_id {kind}, " + ", ".join(f"{m} bigint" for m in MEASURES))


def failure_bits() -> Column:
    """One bit for each rule a row of measurements fails."""
    bits = [F.when(F.expr(failed), F.lit(BIT[rule])).otherwise(F.lit(0)) for rule, failed in RULES.items()]
    total = F.lit(0)
    for bit in bits:
        total = total.bitwiseOR(bit)
    return total.cast("long")


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements of every document, with ``failed``: a bit for each rule it fails.

    A null or empty text has no words and fails the rules that ask for words.
    Repeated rows and null ids each keep their own row.
    """
    return measurements(docs, id_col, text_col).withColumn("failed", failure_bits())


def accepted(policy: str) -> Column:
    """Whether a row of the ledger passes every rule of a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask_of(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: ``rule, failing, only_this_rule``.

    ``only_this_rule`` counts the documents that would stay if the rule were
    dropped. Failure patterns are counted first, at most one row per pattern.
    """
    patterns = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask_of(policy))).alias("pattern")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(BIT[r]).cast("long").alias("bit")) for r in POLICIES[policy]])
    hit = F.col("pattern").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.withColumn("r", F.explode(rules)).groupBy("r.rule")
            .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("pattern") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this_rule")))


def keep_accepted(docs: DataFrame, policy: str = "v1", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that pass a policy, all columns unchanged. Rows that share an id, or have none, are judged one by one."""
    check = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    keyed = docs.select(F.struct(F.col(id_col).alias("doc_id"), check.alias("text_check")).alias("key"), F.col(text_col).alias("text"))
    rejected = ledger(keyed, "key").filter(~accepted(policy)).select("doc_id.*")
    return matching(docs, rejected, {"doc_id": F.col(id_col), "text_check": check}, "left_anti")


def quality_rules(spark, sf_dir: str) -> DataFrame:
    """Every document with its measurements, the rules it fails and the verdict of the current policy."""
    entries = ledger(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          (~accepted("base")).alias("base_failed"), accepted("v1").alias("kept"), "failed")
