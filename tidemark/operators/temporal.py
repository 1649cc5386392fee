"""Point-in-time (as-of) joins of effective-dated events to type 2 histories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.exprs import midnight


def point_in_time_join(events: DataFrame, history: DataFrame, *, event_key: str,
                       history_key: str, at_date: str, columns: Mapping[str, str | Column],
                       clamp: bool = True) -> DataFrame:
    """Left join every event to the version of ``history`` valid on its date.

    The lookup time is ``at_date`` at 00:00:00.  With ``clamp`` it is raised to
    the key's first ``valid_from``, so an event older than the whole history
    gets the first version.  A version matches when ``valid_from <= t <=
    valid_to``; versions of one key never overlap, so at most one matches and
    the event count is kept.  Unknown or NULL keys, a NULL date and times that
    fall in a gap of the history give NULL attributes.

    ``columns`` maps output names to history columns or expressions over them.

    Plan: an equi-join on the key with the interval test as a residual
    condition, never a nested loop.  Lookups fall on midnights, so of the versions
    of one day only the one that holds a midnight can match, or the key's first one.
    The others are dropped, and an event meets at most one version per day of its key.
    The planner broadcasts a small history; otherwise adaptive execution splits the
    partitions of a hot key.
    """
    prefix = "_h_"
    # Versions with a NULL key can never match.
    hist = history.where(F.col(history_key).isNotNull()).select(
        F.col(history_key).alias(f"{prefix}key"),
        F.col("valid_from").alias(f"{prefix}from"),
        F.col("valid_to").alias(f"{prefix}to"),
        *[(F.col(expr) if isinstance(expr, str) else expr).alias(f"{prefix}{name}")
          for name, expr in columns.items()],
    )
    start, end = F.col(f"{prefix}from"), F.col(f"{prefix}to")
    matchable = midnight(F.to_date(end)) >= start
    if clamp:
        hist = hist.withColumn(f"{prefix}first",
                               F.min(start).over(Window.partitionBy(f"{prefix}key")))
        matchable = matchable | (start == F.col(f"{prefix}first"))
    hist = hist.where(matchable)

    at = midnight(events[at_date])
    lookup = F.greatest(at, F.col(f"{prefix}first")) if clamp else at
    condition = (
        (events[event_key] == F.col(f"{prefix}key"))
        & events[at_date].isNotNull()
        & (F.col(f"{prefix}from") <= lookup)
        & (lookup <= F.col(f"{prefix}to"))
    )
    joined = events.join(hist, condition, "left")
    return joined.select(
        *[events[c] for c in events.columns],
        *[F.col(f"{prefix}{name}").alias(name) for name in columns],
    )
