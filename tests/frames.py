"""Comparing Spark results with expected rows as multisets (or sequences)."""

from __future__ import annotations

import decimal
import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows: Iterable[Sequence]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def assert_same_rows(actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence],
                     ordered: bool = False) -> None:
    got = normalized(actual.collect() if isinstance(actual, DataFrame) else actual)
    want = normalized(expected)
    if ordered:
        assert got == want
        return
    g, w = Counter(got), Counter(want)
    if g != w:
        extra = list((g - w).elements())[:3]
        missing = list((w - g).elements())[:3]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"unexpected {extra}; missing {missing}")


def assert_matches_sql(df: DataFrame, con, sql: str) -> None:
    """Same columns in the same order, and the same multiset of rows as ``sql``."""
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    assert df.columns == columns
    assert_same_rows(df, result.fetchall())
