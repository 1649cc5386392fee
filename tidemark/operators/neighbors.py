"""Previous and next row of the same key, even when one key holds a large share of the rows.

A window partitioned by key sends each key's rows to one task, so a key that holds a
third of the table would run in a single task.  ``ordered_neighbors`` keeps the window's
result but spreads the work: a first window finds the neighbours within each key and day.
Only the first and last row of a day have a neighbour outside it, and a second window over
just those rows finds it.  So one task holds at most one day of a key, or two rows for each
of its days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_neighbors(df: DataFrame, key: str, order: Sequence[str], *,
                      lag: Mapping[str, str] | None = None,
                      lead: Mapping[str, str] | None = None,
                      has_next: str | None = None) -> DataFrame:
    """Add the previous row's and the next row's columns within each ``key``.

    Rows are ordered by ``order`` ascending with NULL last; its first column is a date
    or a timestamp.  ``lag`` maps new column names to columns of the previous row, ``lead``
    to columns of the next row; ``has_next`` names a flag that is true when a next row
    exists.  Rows that tie on ``order`` are placed by a hash of all their columns.
    """
    lag, lead = dict(lag or {}), dict(lead or {})
    columns = df.columns
    sort = [F.col(c).asc_nulls_last() for c in [*order, "_tie"]]
    ranked = df.withColumns({"_tie": F.xxhash64(*[F.col(c) for c in columns]),
                             "_day": F.to_date(order[0])})
    previous = F.struct(F.lit(True).alias("found"), *[F.col(c).alias(n) for n, c in lag.items()])
    following = F.struct(F.lit(True).alias("found"), *[F.col(c).alias(n) for n, c in lead.items()])

    day = Window.partitionBy(key, "_day").orderBy(*sort)
    within = ranked.withColumns({"_prev": F.lag(previous).over(day),
                                 "_next": F.lead(following).over(day)})
    # Among edge rows, the row before a day's first row is the last row of the day before. The others stay with their day.
    marked = within.withColumn("_edge", F.col("_prev").isNull() | F.col("_next").isNull())
    across = Window.partitionBy(key, "_edge", F.when(~F.col("_edge"), F.col("_day"))).orderBy(*sort)
    placed = marked.withColumns({
        "_prev": F.coalesce("_prev", F.lag(previous).over(across)),
        "_next": F.coalesce("_next", F.lead(following).over(across))})

    added: list[Column] = [*[F.col("_prev")[n].alias(n) for n in lag],
                           *[F.col("_next")[n].alias(n) for n in lead]]
    if has_next:
        added.append(F.col("_next").isNotNull().alias(has_next))
    return placed.select(*columns, *added)
