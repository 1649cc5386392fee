"""Scalar building blocks: change hashes, text cleaning, date arithmetic,
exact decimal ratios and the NULL-placement conventions of every sort.

Sorting convention: NULL ranks above every value.  Ascending sorts therefore
put NULL last and descending sorts put it first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound of an open validity interval.
END_OF_TIME_TS = "9999-12-31 23:59:59"
END_OF_TIME_DATE = "9999-12-31"


def end_of_time_ts() -> Column:
    return F.lit(END_OF_TIME_TS).cast("timestamp_ntz")


def end_of_time_date() -> Column:
    return F.lit(END_OF_TIME_DATE).cast("date")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sort_asc(*cols: str | Column) -> list[Column]:
    """Ascending sort keys with NULL last (NULL is the highest value)."""
    return [_col(c).asc_nulls_last() for c in cols]


def sort_desc(*cols: str | Column) -> list[Column]:
    """Descending sort keys with NULL first (NULL is the highest value)."""
    return [_col(c).desc_nulls_first() for c in cols]


def flag_yn(c: str | Column) -> Column:
    """'Y' for true, 'N' for false or NULL."""
    return F.when(_col(c), F.lit("Y")).otherwise(F.lit("N"))


def change_hash(*parts: str | Column) -> Column:
    """Lower-case hex MD5 of the parts joined by '|', NULL parts as empty text.

    Dates render as yyyy-MM-dd and decimals with their declared scale.  The
    separator is not escaped, so the hash only detects changes; it is no key.
    """
    texts = [F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts]
    return F.md5(F.concat_ws("|", *texts))


def title_case(c: str | Column) -> Column:
    """First character of each space-separated word upper-cased, the rest lower."""
    return F.initcap(_col(c))


def concat_or_null(*parts: str | Column) -> Column:
    """Text concatenation that is NULL when any part is NULL."""
    return F.concat(*[_col(p) for p in parts])


def midnight(d: str | Column) -> Column:
    """A date as the timestamp at 00:00:00 (no time zone)."""
    return _col(d).cast("timestamp_ntz")


def minus_one_second(ts: str | Column) -> Column:
    return _col(ts) - F.expr("INTERVAL 1 SECOND")


def year_boundaries(start: str | Column, end: str | Column) -> Column:
    """Calendar-year boundaries crossed from start to end (2023-12-31 to 2024-01-01 is 1)."""
    return F.year(_col(end)) - F.year(_col(start))


def first_char_mask(c: str | Column) -> Column:
    """First character followed by three asterisks; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.concat(F.substring(c, 1, 1), F.lit("***")))


def round_ratio(numerator: str | Column, denominator: str | Column, factor: int = 100,
                scale: int = 2, result_type: str = "decimal(38,2)") -> Column:
    """``factor * numerator / denominator`` rounded once, half away from zero.

    NULL when the denominator is 0 or NULL, or the numerator is NULL.  Decimal
    division keeps a limited number of digits, so the first rounding can be off
    by one unit in the last place; the candidate is checked against the exact
    residual ``factor * n - r * d`` (exact decimal products) and moved by one
    unit when it is not the correctly rounded value.
    """
    n = _col(numerator)
    d = _col(denominator)
    unit = F.lit(10 ** -scale).cast(f"decimal({scale + 1},{scale})")
    scaled = n * F.lit(factor)
    candidate = F.round(F.try_divide(scaled, d), scale).cast(result_type)
    # residual = factor*n - candidate*d; exact value x = candidate + residual/d
    residual = scaled - candidate * d
    twice = F.abs(residual) * F.lit(2)
    half_unit = F.abs(d) * unit
    toward = F.when(residual * F.signum(d) > 0, unit).otherwise(-unit)
    # Off by more than half a unit, or on an exact tie but rounded toward zero.
    wrong = (twice > half_unit) | (
        (twice == half_unit) & (F.abs(candidate + toward) > F.abs(candidate)))
    fixed = F.when(wrong, candidate + toward).otherwise(candidate).cast(result_type)
    return F.when(n.isNotNull() & d.isNotNull() & (d != 0), fixed)
