"""Reported headcounts equal a full build over only the rows loaded by each month-end."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import duckdb_views
from tests.frames import assert_same_rows
from tidemark.jobs import models
from tidemark.jobs.expected_sql import D_DATE_SQL, HEADCOUNT_BY_MONTH_END_SQL
from tidemark.plans.hr import midnights_before, midnights_until

LOADED = ("employees_raw", "departments_raw", "employee_job_events_raw")


def headcounts_then_and_now(folder: str) -> list[tuple]:
    con = duckdb_views(folder)
    now = {(d, name): n for d, name, n in con.execute(HEADCOUNT_BY_MONTH_END_SQL).fetchall()}
    ends = [d for d, in con.execute(f"SELECT DISTINCT full_date FROM ({D_DATE_SQL}) "
                                    "WHERE is_month_end AND full_date IS NOT NULL").fetchall()]
    then = {}
    for end in ends:
        for table in LOADED:
            con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet') "
                        f"WHERE load_ts IS NULL OR CAST(load_ts AS DATE) <= DATE '{end}'")
        con.execute(f"CREATE OR REPLACE VIEW date_dimension_raw AS SELECT * FROM "
                    f"read_parquet('{folder}/date_dimension_raw.parquet') WHERE full_date = DATE '{end}'")
        then |= {(d, name): n for d, name, n in con.execute(HEADCOUNT_BY_MONTH_END_SQL).fetchall()}
    return [(*key, then.get(key, 0), now.get(key, 0), now.get(key, 0) - then.get(key, 0)) for key in now.keys() | then.keys()]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_reported_headcounts_equal_a_build_over_the_rows_loaded_by_then(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = headcounts_then_and_now(folder)
    assert any(difference for *_, difference in expected)
    assert_same_rows(models.headcount_restatements(spark, folder), expected)


def test_month_ends_are_looked_up_and_not_scanned_for_every_row(spark):
    ends = [dt.date(2019, 12, 31), dt.date(2020, 2, 28), dt.date(2020, 2, 29), dt.date(2021, 1, 31)]
    second = dt.timedelta(seconds=1)
    times = [dt.datetime.combine(day, dt.time()) + shift for day in [*ends, dt.date(2020, 1, 1), dt.date(1, 1, 2), dt.date(9999, 12, 30)]
             for shift in (-second, 0 * second, second)]
    at = spark.createDataFrame([(t,) for t in [*times, None]], "at timestamp_ntz")
    counted = at.select("at", midnights_before(ends, at["at"]), midnights_until(ends, at["at"]))
    starts = [dt.datetime.combine(day, dt.time()) for day in ends]
    assert_same_rows(counted, [(None, 0, 0), *[(t, sum(s < t for s in starts), sum(s <= t for s in starts)) for t in times]])
    assert "lambda" not in counted._jdf.queryExecution().toString()
    assert at.select(midnights_until([], at["at"])).distinct().collect() == [(0,)]
