"""Exact deduplication of texts, with frequent texts handled apart from the rest.

Texts are equal when they are identical after white space is deleted. A few texts
(licences, error pages, boilerplate) can hold a large share of all rows, and a
plain shuffle would send all rows of such a text to one task. So a Misra-Gries
summary first names the digests that could be frequent. It has a fixed number of
counters, and it misses no digest above its share. One aggregation then verifies
the candidates and picks the row to keep for each. Those winners are broadcast,
which removes their copies without a shuffle. The remaining digests are rare by
construction and go through an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import matching, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_digest(text: str = "text") -> Column:
    """SHA-256, in lowercase hex, of a text without its white space. A null text counts as empty."""
    return F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, ""), 256)


def _winners(digests: DataFrame) -> DataFrame:
    """Per digest: the row that stays (longest original text, then smallest id), the group size, and how often
    exactly that row occurs."""
    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("none"), "doc_id"))
    same = digests.groupBy("digest", "chars", "doc_id").agg(F.count("*").alias("times"))
    return same.groupBy("digest").agg(
        best.alias("best"), F.sum("times").alias("group_size"),
        F.min_by("times", F.struct((-F.col("chars")).alias("c"), F.col("doc_id").isNull().alias("n"), "doc_id")).alias("times"),
    ).select("digest", F.col("best.doc_id").alias("keep_id"), (-F.col("best.chars")).alias("keep_chars"),
             "group_size", "times")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent_share: float = 0.001) -> DataFrame:
    """Group equal texts and choose the one that stays.

    One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.
    A digest is handled as frequent when it may hold ``frequent_share`` of all
    rows, so the broadcast holds at most ``1 / frequent_share`` rows.

    Null and empty texts, and texts of white space only, form one group. A null id
    ranks after all others. Rows that repeat both id and text are all marked kept;
    ``keep_distinct`` leaves one of them. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"),
                       text_digest(text_col).alias("digest"))
    rows = stored(rows, "digests")
    summary = rows.stat.freqItems(["digest"], frequent_share)
    candidates = summary.select(F.explode("digest_freqItems").alias("digest"))
    frequent = _winners(rows.join(F.broadcast(candidates), "digest", "left_semi"))
    split = rows.join(F.broadcast(frequent), "digest", "left")
    rest = split.filter("group_size IS NULL").select("doc_id", "chars", "digest")
    decided = split.filter("group_size IS NOT NULL").unionByName(rest.join(_winners(rest), "digest"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    return decided.select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.col("digest").alias("text_sha256"),
                          (kept & (F.col("times") > 1)).alias("repeated"))


def keep_distinct(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without copies: one row of each group of equal texts, all columns unchanged.

    Only the ids to keep are joined back, so texts are not shuffled to compare
    them. Rows that repeat both id and text are reduced to one.
    """
    kept = exact_groups(docs, id_col, text_col).filter("kept")
    on = {"doc_id": F.col(id_col), "text_sha256": text_digest(text_col)}
    once = matching(docs, kept.filter("NOT repeated"), on)
    again = matching(docs, kept.filter("repeated"), on)
    columns = again.columns
    again = again.select(F.struct("*").alias("row"), text_digest(text_col).alias("digest")).dropDuplicates(["digest"])
    return once.unionByName(again.select(*[F.col("row").getField(c).alias(c) for c in columns]))


def exact_dedup(spark, sf_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return exact_groups(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("repeated")
