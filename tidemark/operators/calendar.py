"""Generated calendars: a distributed day spine and the derived calendar columns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a calendar row, in stored order.
CALENDAR_COLUMNS = [
    "date_key", "full_date", "day_of_week", "day_name", "day_of_month", "day_of_year",
    "week_of_year", "month_number", "month_name", "quarter_number", "quarter_name",
    "year_number", "fiscal_year", "fiscal_quarter", "is_weekend", "is_holiday", "holiday_name",
]


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, in column ``full_date``.

    ``spark.range`` spreads the day numbers over the default parallelism, so a
    long span is generated in parallel.  An empty span gives no rows.
    """
    lo, hi = (d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in (start, end))
    days = (hi - lo).days
    return spark.range(max(days + 1, 0)).select(
        F.date_add(F.lit(lo), F.col("id").cast("int")).alias("full_date"))


def fiscal_calendar(dates: DataFrame, date_col: str = "full_date",
                    fiscal_start_month: int = 4) -> DataFrame:
    """The calendar columns of every date.

    Weekdays count from Sunday = 0 and weekends are Sunday and Saturday; week
    numbers are ISO weeks; day and month names are three letters.  The fiscal
    year starts in ``fiscal_start_month`` and is named for the calendar year it
    ends in; fiscal quarters count from its first month.  No holidays are known,
    so ``is_holiday`` is false and ``holiday_name`` NULL.
    """
    if not 1 <= fiscal_start_month <= 12:
        raise ValueError("fiscal_start_month must be 1..12")
    d = F.col(date_col)
    weekday = F.dayofweek(d) - 1
    ends_next_year = (F.month(d) >= fiscal_start_month) & F.lit(fiscal_start_month > 1)
    return dates.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("full_date"),
        weekday.alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMM").alias("month_name"),
        F.quarter(d).alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.year(d).alias("year_number"),
        (F.year(d) + ends_next_year.cast("int")).alias("fiscal_year"),
        (F.floor(F.pmod(F.month(d) - fiscal_start_month, F.lit(12)) / 3) + 1)
        .cast("int").alias("fiscal_quarter"),
        weekday.isin(0, 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        F.lit(None).cast("string").alias("holiday_name"),
    )


def dates_before(dates: Sequence[dt.date], day: Column) -> Column:
    """How many of the sorted ``dates`` lie before ``day``; 0 for NULL.

    The answer is looked up by month: how many dates lie before it, and which of its days are among
    them, as bits. So it costs the same for any number of dates.
    """
    if not dates:
        return F.lit(0)
    start, end = (d.year * 12 + d.month for d in (dates[0], dates[-1]))
    earlier, days = [0] * (end - start + 2), [0] * (end - start + 1)
    for d in dates:
        earlier[d.year * 12 + d.month - start + 1] += 1
        days[d.year * 12 + d.month - start] |= 1 << (d.day - 1)
    month = F.year(day) * 12 + F.month(day) - start
    passed = F.call_function("shiftleft", F.lit(1), F.dayofmonth(day) - 1) - 1
    count = F.get(F.lit(list(accumulate(earlier))), month) + F.bit_count(F.get(F.lit(days), month).bitwiseAND(passed))
    return F.coalesce(F.when(month > end - start, len(dates)).when(month >= 0, count), F.lit(0))
