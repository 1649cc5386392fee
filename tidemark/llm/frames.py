"""Helpers the text operators share: running numpy code over Arrow batches, and storing results between jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import scratch_path


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply a function to every Arrow batch. It yields any number of batches with the columns of ``schema``."""

    def over_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from function(batch)

    return df.mapInArrow(over_all, schema)


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write rows once to the shared work folder and read them back.

    Later jobs read the files, so they neither repeat the work nor depend on the
    executors that did it.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def varied_sample(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` different texts of every label, with ``stands_for``: the number of rows each was picked from.

    ``rows`` has ``label`` and ``order``, a hash of the text. The hashes of a label fall
    into ``most`` slots, and each slot gives its smallest. So every label is there, and
    copies take the place of one text. The choice is the same on every run. Only the
    picked hashes, few for any number of rows, go to where the texts are.
    """
    slots = rows.groupBy("label", F.pmod("order", F.lit(most)).alias("slot")).agg(F.min("order").alias("order"), F.count("*").alias("stands_for"))
    return rows.join(F.broadcast(slots.drop("slot")), ["label", "order"]).dropDuplicates(["label", "order"])


def matching(docs: DataFrame, keys: DataFrame, on: dict[str, Column], how: str = "left_semi") -> DataFrame:
    """The documents that have (or, with ``left_anti``, lack) a row in ``keys``.

    ``on`` gives, for each key column, the expression over the documents that must
    equal it. Nulls equal nulls. Documents may have columns of any name.
    """
    names = {key: f"__{key}_{sum(map(len, docs.columns))}" for key in on}
    renamed = keys.select(*[F.col(key).alias(name) for key, name in names.items()])
    condition = F.lit(True)
    for key, expression in on.items():
        condition = condition & expression.eqNullSafe(F.col(names[key]))
    return docs.join(renamed, condition, how)
