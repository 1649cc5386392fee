"""Neighbours found day by day equal those of one window per key, hot keys included."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tidemark.operators.neighbors import ordered_neighbors

START = dt.datetime(2024, 1, 1)


def _rows(seed: int, hours: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        # One key holds about a third of the rows, NULL another sizeable share.
        key = rng.choice(["hot", "hot", "hot", None, "a", "b", "c", "d", "e", "f"])
        ts = rng.choice([None, *[START + dt.timedelta(hours=hours * h) for h in range(60)]])
        rows.append((key, ts, rng.randint(0, 3), rng.choice([None, "v1", "v2", "v3"])))
    return rows + [("hot", START, 1, "v1")] * 20  # exact repeats


@pytest.mark.parametrize("hours", [1, 7, 30])
def test_neighbors_equal_one_window_per_key(spark, hours):
    df = spark.createDataFrame(_rows(hours, hours), "k string, ts timestamp_ntz, seq int, v string")
    window = Window.partitionBy("k").orderBy(F.asc_nulls_last("ts"), F.asc_nulls_last("seq"),
                                             F.xxhash64("k", "ts", "seq", "v"))
    expected = df.select("*", F.lag("v").over(window), F.lag("ts").over(window), F.lead("v").over(window),
                         F.lead(F.lit(True)).over(window).isNotNull())
    got = ordered_neighbors(df, "k", ["ts", "seq"], lag={"prev_v": "v", "prev_ts": "ts"},
                            lead={"next_v": "v"}, has_next="more")
    assert got.columns == ["k", "ts", "seq", "v", "prev_v", "prev_ts", "next_v", "more"]
    assert_same_rows(got, expected.collect())


def test_a_filter_on_the_key_passes_below_the_windows(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/employees_raw.parquet")
    got = ordered_neighbors(raw, "employee_id", ["src_updated_at"], lead={"next_ts": "src_updated_at"})
    plan = got.where("employee_id = 'E000000001'")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EqualTo(employee_id,E000000001)") == plan.count("PushedFilters")
