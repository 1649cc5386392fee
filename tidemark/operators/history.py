"""Type 2 histories from change records, and effective-dated intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.exprs import end_of_time_date, end_of_time_ts, minus_one_second
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.neighbors import ordered_neighbors

NEXT_RECORD = "next_record"
NEXT_CHANGE = "next_change"


def scd2_history(changes: DataFrame, key: str, *, ts: str = "change_ts",
                 hash_col: str = "attr_hash",
                 replay_order: Sequence[str] = ("load_ts", "raw_row_id", "raw_sk"),
                 close_on: str = NEXT_RECORD) -> DataFrame:
    """Versions of each ``key`` from its change records.

    1. Replays: of rows equal in (key, ts, hash) keep the latest by
       ``replay_order`` (descending, NULL highest).
    2. Order each key's rows by ts then ``replay_order`` ascending, NULL last.
       ``valid_from`` = ts; ``valid_to`` = the next row's ts minus one second,
       else 9999-12-31 23:59:59; ``is_current`` = there is no next row.
    3. Drop rows whose hash equals the previous row's.

    With ``close_on="next_record"`` step 3 runs after step 2, so an unchanged
    record still closes the version before it (states A, A, B leave a gap and
    A, A leave no current row).  ``close_on="next_change"`` drops unchanged rows
    first, leaving contiguous versions and always one current row per key.

    Plan: one shuffle by key and day serves both the removal of replays and the search for
    neighbours within a day; ``ordered_neighbors`` then shuffles once more, across days.  The
    rows of a hot key are spread over its days, so no task needs all rows of one key.
    """
    if close_on not in (NEXT_RECORD, NEXT_CHANGE):
        raise ValueError(f"close_on must be {NEXT_RECORD!r} or {NEXT_CHANGE!r}")
    day = F.to_date(ts)
    deduped = latest_per_key(changes.repartition(F.col(key), day), [key, day, ts, hash_col], list(replay_order))
    order = [ts, *replay_order]

    def unchanged_dropped(df: DataFrame) -> DataFrame:
        return df.where(F.col("_prev_hash").isNull() | (F.col("_prev_hash") != F.col(hash_col)))

    if close_on == NEXT_CHANGE:
        marked = ordered_neighbors(deduped, key, order, lag={"_prev_hash": hash_col})
        deduped = unchanged_dropped(marked).drop("_prev_hash")
        neighbours = ordered_neighbors(deduped, key, order, lead={"_next_ts": ts},
                                       has_next="_has_next")
    else:
        neighbours = ordered_neighbors(deduped, key, order, lag={"_prev_hash": hash_col},
                                       lead={"_next_ts": ts}, has_next="_has_next")
    versions = neighbours.withColumns({
        "valid_from": F.col(ts),
        "valid_to": F.coalesce(minus_one_second(F.col("_next_ts")), end_of_time_ts()),
        "is_current": ~F.col("_has_next"),
    })
    if close_on == NEXT_RECORD:
        versions = unchanged_dropped(versions)
    return versions.drop("_prev_hash", "_next_ts", "_has_next")


def effective_intervals(events: DataFrame, key: str, date: str, *,
                        current_col: str = "is_current") -> DataFrame:
    """Closed date intervals from effective-dated events (one per key and date).

    ``valid_from`` = the event date; ``valid_to`` = the next event date minus one
    day, else 9999-12-31.  An event is current when the next date is NULL or
    there is none, so the event before a NULL-dated one is current too.
    A key has at most one event per date, so the window over it stays small.
    """
    window = Window.partitionBy(key).orderBy(F.col(date).asc_nulls_last())
    next_date = F.col("_next_date")
    return events.withColumn("_next_date", F.lead(date).over(window)).withColumns({
        "valid_from": F.col(date),
        "valid_to": F.coalesce(F.date_sub(next_date, 1), end_of_time_date()),
        current_col: next_date.isNull(),
    }).drop("_next_date")
