"""Keep the latest row of every business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.exprs import sort_desc


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column],
                   where: Column | None = None) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys group together): the greatest by
    ``order``, compared column by column, NULL ranking above every value.

    ``where`` filters before deduplication, so a key whose latest row fails it
    keeps its latest passing row.

    Plan: ``row_number() = 1`` over a key window.  Catalyst turns the filter into
    a group limit that also runs before the shuffle, so a hot key (even the NULL
    key holding a third of all rows) is cut to one row per map task before any
    data moves; only the survivors are shuffled by key.
    """
    if where is not None:
        df = df.where(where)
    window = Window.partitionBy(*keys).orderBy(*sort_desc(*order))
    return (df.withColumn("_latest_rank", F.row_number().over(window))
            .where(F.col("_latest_rank") == 1)
            .drop("_latest_rank"))
