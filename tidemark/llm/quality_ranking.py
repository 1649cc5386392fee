"""Quality scores from pairwise preferences (the Bradley-Terry model).

Labels say which documents are good and which are not. Rather than fit the labels
themselves, the model learns from pairs: in a pair of a good and a bad document,
the good one should score higher. The probability of that is the logistic function
of the difference of the two scores, and a score is a weighted sum of features. A
quantile of the scores of all labelled texts then separates good from bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import map_batches, stored
from tidemark.llm.quality_rules import measure
from tidemark.llm.textarrays import BYTE_VALUES, Block, RangeHash, blocks
from tidemark.operators.keys import dense_key

MARKS = "!?.,;:|\"'-_=/\\"
FEATURES = 13 + len(MARKS)


def features(block: Block) -> np.ndarray:
    """What the score is made of, as (texts, features): shares of words, letters, lines and marks."""
    words, chars, symbols, dup_lines, repeats, lines, upper, letters, stutters = (m.astype(np.float64) for m in measure(block))
    some = np.maximum(words, 1)
    byte_counts = np.stack([block.count(block.data == ord(mark)) for mark in MARKS], axis=1)
    shares = np.stack([
        np.log1p(words), words < 5, words < 20, chars / some / 10, np.minimum(symbols / some, 2), symbols > 0,
        dup_lines / np.maximum(lines, 1), repeats / some, stutters / some, upper / np.maximum(letters, 1),
        letters / np.maximum(chars, 1), np.log1p(lines), words / np.maximum(lines, 1) / 100,
    ], axis=1)
    return np.concatenate([shares, np.minimum(byte_counts / some[:, None], 2)], axis=1)


@dataclass
class Ranking:
    """Feature weights, the score that separates good from bad, and the spread of the scores."""

    weights: np.ndarray
    threshold: float
    spread: float


def pair_up(texts: DataFrame, counts: dict[int, int], least: int = 20_000) -> DataFrame:
    """Pairs of a good and a bad text: ``gap``, the difference of their features, and ``first_better``.

    ``texts`` has ``label``, ``features`` and ``order``, a hash of the text, and ``counts`` the texts of each
    label. Every text is in a pair. Those of the larger label are in two at least, or in more until there
    are ``least`` pairs. The order of the hashes decides who meets whom. Half of the pairs are turned around.
    """
    many = max(counts, key=counts.get)
    few, rivals = 1 - many, max(2, -(-least // counts[many]))
    placed = dense_key(texts, [F.col("label").asc(), F.col("order").asc()], "place")
    place = F.col("place") - 1 - F.when(F.col("label") == 1, counts[0]).otherwise(0)
    ones = placed.filter(F.col("label") == many).select(
        F.col("features").alias("one"), F.explode(F.sequence(place * rivals, place * rivals + rivals - 1)).alias("pair"))
    others = placed.filter(F.col("label") == few).select(F.col("features").alias("other"), place.alias("rival"))
    pairs = ones.withColumn("rival", F.col("pair") % counts[few]).join(others, "rival")
    sign = F.when(F.col("pair") % 2 == 0, 1.0).otherwise(-1.0)
    return pairs.select(F.zip_with("one", "other", lambda one, other: (one - other) * sign).alias("gap"),
                        (sign == (1.0 if many == 1 else -1.0)).cast("double").alias("first_better"))


def _height(weights: np.ndarray) -> Column:
    products = F.zip_with("features", F.array(*[F.lit(float(w)) for w in weights]), lambda value, weight: value * weight)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def measure_features(docs: DataFrame, text_col: str = "text", *carried: Column) -> DataFrame:
    """The features of every whole text: the ``carried`` columns, ``features`` and ``text_hash``.

    A null text counts as empty. A row holds about a hundred bytes, so later steps join,
    pick and score rows without moving or reading any text again.
    """
    rows = docs.select(F.col(text_col).alias("text"), *carried)
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.drop("text").schema)
    return map_batches(rows, _features_of, f"{kept}features array<float>, text_hash bigint")


def _features_of(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    parts = [(features(b), RangeHash(BYTE_VALUES[b.data]).of(b.offsets[:-1], b.offsets[1:])) for b in blocks(batch.column(0))]
    table, hashes = np.concatenate([p[0] for p in parts]).astype(np.float32), np.concatenate([p[1] for p in parts]).view(np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1, dtype=np.int32) * FEATURES), pa.array(table.ravel()))
    yield pa.RecordBatch.from_arrays([*batch.columns[1:], lists, pa.array(hashes)], names=[*batch.schema.names[1:], "features", "text_hash"])


def learn_ranking(measured: DataFrame, label_col: str = "quality", penalty: float = 1e-3) -> Ranking | None:
    """Learn from all measured texts labelled 1 (good) or 0 (bad).

    Copies of a text are compared once, but each counts where good and bad are separated. Rows
    without a label are ignored. Without rows of both labels there is nothing to compare and no model.
    """
    rows = measured.filter(F.col(label_col).isin(0, 1)).select("features", F.col(label_col).cast("int").alias("label"), F.col("text_hash").alias("order"))
    texts = stored(rows.groupBy("label", "order").agg(F.first("features").alias("features"), F.count("*").alias("copies")), "labelled")
    tally = {r["label"]: r for r in texts.groupBy("label").agg(F.count("*").alias("texts"), F.sum("copies").alias("rows")).collect()}
    if len(tally) < 2:
        return None
    pairs = pair_up(texts.drop("copies"), {label: r["texts"] for label, r in tally.items()})
    fit = LogisticRegression(featuresCol="gaps", labelCol="first_better", fitIntercept=False, regParam=penalty)
    # Rounded, so that sums taken in another order give the same model.
    weights = np.round(fit.fit(pairs.select(array_to_vector("gap").alias("gaps"), "first_better")).coefficients.toArray(), 6)
    # The share of bad rows is the quantile to cut at: between the last row below it and the first one above.
    bad, total = tally[0]["rows"], tally[0]["rows"] + tally[1]["rows"]
    below, above = rows.agg(F.percentile_approx(_height(weights), [(bad - 0.5) / total, (bad + 0.5) / total], 100_000)).first()[0]
    return Ranking(weights, (below + above) / 2, 1.0)


def learn_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> Ranking | None:
    """Learn from labelled texts, as ``learn_ranking`` does from measured ones."""
    measured = measure_features(labelled.filter(F.col(label_col).isin(0, 1)), text_col, F.col(label_col).alias("label"))
    return learn_ranking(stored(measured, "features"), "label")


def score_features(measured: DataFrame, model: Ranking | None) -> DataFrame:
    """Measured texts with ``score`` and ``predicted`` in place of their features. ``predicted`` is 1 from a score of 0.5.

    Without a model every score is 0.5.
    """
    score = F.lit(0.5)
    if model:
        score = 1 / (1 + F.exp(F.least(F.greatest((model.threshold - _height(model.weights)) / model.spread, F.lit(-40.0)), F.lit(40.0))))
    return measured.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("features", "text_hash")


def score_quality(docs: DataFrame, model: Ranking | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id, score, predicted``. Empty texts are scored like others, and each input row gives one row."""
    return score_features(measure_features(docs, text_col, F.col(id_col).alias("doc_id")), model)


def quality_ranking(spark, sf_dir: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    measured = stored(measure_features(docs, "text", F.col("doc_id"), held_out.alias("held_out")), "features")
    model = learn_ranking(measured.filter("not held_out").join(labels, "doc_id"))
    return score_features(measured, model).select("doc_id", "held_out", "score", "predicted")
