"""Golden cases for the reusable operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tidemark.functions.exprs import round_ratio, sort_asc
from tidemark.jobs.operations import column_tags
from tidemark.operators.access import effective_access, inheritance_closure
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.governance import CONFIDENTIAL, SENSITIVE, mask_columns
from tidemark.operators.history import NEXT_CHANGE, NEXT_RECORD, effective_intervals, scd2_history
from tidemark.operators.keys import dense_key, dense_key_by_group
from tidemark.operators.rates import with_inverse_rates
from tidemark.operators.temporal import point_in_time_join
from tidemark.sources.store import same_contents

T = dt.datetime
D = dt.date
END_TS = T(9999, 12, 31, 23, 59, 59)
END_DATE = D(9999, 12, 31)


# ------------------------------------------------------------------ latest_per_key

def test_latest_per_key_groups_null_keys_and_ranks_null_highest(spark):
    rows = [("a", 1, 10), ("a", 2, 20), ("a", None, 30),
            (None, 5, 40), (None, 7, 50),
            ("b", 3, 60)]
    df = spark.createDataFrame(rows, "k string, ts int, v int")
    got = latest_per_key(df, ["k"], ["ts"]).select("k", "ts", "v")
    assert_same_rows(got, [("a", None, 30), (None, 7, 50), ("b", 3, 60)])


def test_latest_per_key_filters_before_choosing(spark):
    df = spark.createDataFrame([("a", 1, True), ("a", 2, False)], "k string, ts int, ok boolean")
    got = latest_per_key(df, ["k"], ["ts"], where=F.col("ok")).select("k", "ts")
    assert_same_rows(got, [("a", 1)])


def test_latest_per_key_breaks_ties_on_later_columns(spark):
    df = spark.createDataFrame([("a", 1, 1, "x"), ("a", 1, 2, "y"), ("a", 1, None, "z")],
                               "k string, ts int, seq int, v string")
    got = latest_per_key(df, ["k"], ["ts", "seq"]).select("v")
    assert_same_rows(got, [("z",)])


# ------------------------------------------------------------------ scd2_history

def _changes(spark, rows):
    return spark.createDataFrame(
        rows, "key string, change_ts timestamp_ntz, attr_hash string, load_ts timestamp_ntz, "
              "raw_row_id string, raw_sk bigint")


def _versions(df):
    return df.select("key", "attr_hash", "valid_from", "valid_to", "is_current")


def test_scd2_unchanged_record_still_closes_previous_version(spark):
    # States A, A, B: the repeated A closes the first version and is dropped.
    rows = [("k", T(2024, 1, 1), "A", T(2024, 1, 1), "r1", 1),
            ("k", T(2024, 2, 1), "A", T(2024, 2, 1), "r2", 2),
            ("k", T(2024, 3, 1), "B", T(2024, 3, 1), "r3", 3)]
    got = _versions(scd2_history(_changes(spark, rows), "key", close_on=NEXT_RECORD))
    assert_same_rows(got, [("k", "A", T(2024, 1, 1), T(2024, 1, 31, 23, 59, 59), False),
                           ("k", "B", T(2024, 3, 1), END_TS, True)])


def test_scd2_repeated_state_leaves_no_current_row(spark):
    rows = [("k", T(2024, 1, 1), "A", T(2024, 1, 1), "r1", 1),
            ("k", T(2024, 2, 1), "A", T(2024, 2, 1), "r2", 2)]
    got = _versions(scd2_history(_changes(spark, rows), "key", close_on=NEXT_RECORD))
    assert_same_rows(got, [("k", "A", T(2024, 1, 1), T(2024, 1, 31, 23, 59, 59), False)])


def test_scd2_next_change_gives_contiguous_versions(spark):
    rows = [("k", T(2024, 1, 1), "A", T(2024, 1, 1), "r1", 1),
            ("k", T(2024, 2, 1), "A", T(2024, 2, 1), "r2", 2),
            ("k", T(2024, 3, 1), "B", T(2024, 3, 1), "r3", 3)]
    got = _versions(scd2_history(_changes(spark, rows), "key", close_on=NEXT_CHANGE))
    assert_same_rows(got, [("k", "A", T(2024, 1, 1), T(2024, 2, 29, 23, 59, 59), False),
                           ("k", "B", T(2024, 3, 1), END_TS, True)])


def test_scd2_replays_collapse_to_one_version(spark):
    # The same change loaded three times, plus a NULL key holding two states.
    rows = [("k", T(2024, 1, 1), "A", T(2024, 1, 1), "r1", 1),
            ("k", T(2024, 1, 1), "A", T(2024, 1, 5), "r2", 2),
            ("k", T(2024, 1, 1), "A", None, "r3", 3),
            (None, T(2024, 1, 1), "X", T(2024, 1, 1), "r4", 4),
            (None, T(2024, 6, 1), "Y", T(2024, 6, 1), "r5", 5)]
    got = scd2_history(_changes(spark, rows), "key")
    assert_same_rows(got.select("key", "attr_hash", "raw_row_id", "is_current"),
                     [("k", "A", "r3", True), (None, "X", "r4", False), (None, "Y", "r5", True)])


def test_scd2_rejects_unknown_mode(spark):
    with pytest.raises(ValueError):
        scd2_history(_changes(spark, []), "key", close_on="sometimes")


# ------------------------------------------------------------------ effective_intervals

def test_effective_intervals_close_the_day_before_the_next_event(spark):
    df = spark.createDataFrame([("e", D(2024, 1, 1)), ("e", D(2024, 3, 1)), ("f", D(2024, 2, 1)),
                                ("g", D(2024, 1, 1)), ("g", None)], "k string, d date")
    got = effective_intervals(df, "k", "d").select("k", "valid_from", "valid_to", "is_current")
    assert_same_rows(got, [("e", D(2024, 1, 1), D(2024, 2, 29), False),
                           ("e", D(2024, 3, 1), END_DATE, True),
                           ("f", D(2024, 2, 1), END_DATE, True),
                           ("g", D(2024, 1, 1), END_DATE, True),
                           ("g", None, END_DATE, True)])


# ------------------------------------------------------------------ point_in_time_join

def test_point_in_time_join_finds_the_version_in_force(spark):
    history = spark.createDataFrame([
        ("e", "old", T(2024, 1, 10), T(2024, 2, 29, 23, 59, 59)),
        ("e", "new", T(2024, 3, 1), T(2024, 5, 31, 23, 59, 59)),
        # June is a gap: no version covers it.
        ("e", "late", T(2024, 7, 1), END_TS),
    ], "key string, name string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    events = spark.createDataFrame([
        (1, "e", D(2023, 5, 1)),   # before the history: clamped to the first version
        (2, "e", D(2024, 1, 10)),
        (3, "e", D(2024, 3, 15)),
        (4, "e", D(2024, 6, 15)),  # in the gap
        (5, "e", D(2025, 1, 1)),
        (6, "x", D(2024, 3, 15)),  # unknown key
        (7, None, D(2024, 3, 15)),
        (8, "e", None),
        (8, "e", None),            # repeated events stay repeated
    ], "id int, key string, on_date date")
    got = point_in_time_join(events, history, event_key="key", history_key="key",
                             at_date="on_date", columns={"name": "name"})
    assert_same_rows(got.select("id", "name"), [
        (1, "old"), (2, "old"), (3, "new"), (4, None), (5, "late"), (6, None), (7, None),
        (8, None), (8, None)])


def test_point_in_time_join_without_clamp_misses_early_events(spark):
    history = spark.createDataFrame([("e", "v", T(2024, 1, 10), END_TS)],
                                    "key string, name string, valid_from timestamp_ntz, "
                                    "valid_to timestamp_ntz")
    events = spark.createDataFrame([("e", D(2024, 1, 1))], "key string, on_date date")
    got = point_in_time_join(events, history, event_key="key", history_key="key",
                             at_date="on_date", columns={"name": "name"}, clamp=False)
    assert_same_rows(got.select("name"), [(None,)])


# ------------------------------------------------------------------ dense_key

@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_key_numbers_rows_without_gaps_in_order(spark, partitions):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c", None]), rng.randint(0, 5)) for _ in range(500)]
    rows += [("hot", 1)] * 200  # one value holding many rows
    df = spark.createDataFrame(rows, "g string, n int").repartition(partitions)
    keyed = dense_key(df, sort_asc("g", "n"), "sk", partitions=partitions).collect()
    assert sorted(r["sk"] for r in keyed) == list(range(1, len(rows) + 1))
    ordered = sorted(keyed, key=lambda r: r["sk"])
    sort_key = [((r["g"] is None, r["g"] or ""), r["n"]) for r in ordered]
    assert sort_key == sorted(sort_key)


@pytest.mark.parametrize("setting", ["spark.sql.adaptive.enabled", "spark.sql.exchange.reuse"])
def test_dense_key_needs_no_shared_exchange(spark, setting):
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        keyed = dense_key(spark.range(400_000), sort_asc("id"), "sk", partitions=16)
        assert keyed.where("sk <> id + 1").count() == 0
        assert keyed.count() == 400_000
    finally:
        spark.conf.set(setting, before)


def test_dense_key_keeps_rows_in_compressed_files(spark):
    keyed = dense_key(spark.range(10), sort_asc("id"), "sk")
    assert keyed.inputFiles() and all(f.endswith(".parquet") for f in keyed.inputFiles())


def test_dense_key_on_empty_input(spark):
    df = spark.createDataFrame([], "g string")
    assert dense_key(df, sort_asc("g"), "sk").count() == 0


# ------------------------------------------------------------------ rates

def test_inverse_rates_add_the_reverse_quote(spark):
    rates = spark.createDataFrame([
        (D(2024, 1, 1), "USD", "EUR", Decimal("0.90000000"), "ECB"),
        (D(2024, 1, 1), "USD", "USD", Decimal("1.00000000"), "ECB"),  # same currency: no reverse
        (D(2024, 1, 1), "USD", "JPY", Decimal("0E-8"), "ECB"),        # zero: no inverse
        (D(2024, 1, 1), None, "GBP", Decimal("1.25000000"), "ECB"),   # missing code: no reverse
    ], "rate_date date, base_currency string, target_currency string, "
       "exchange_rate decimal(18,8), source_system string")
    got = with_inverse_rates(rates).select("from_currency", "to_currency", "rate", "inverse_rate")
    assert_same_rows(got, [
        ("USD", "EUR", Decimal("0.9"), Decimal("1.11111111")),
        ("EUR", "USD", Decimal("1.11111111"), Decimal("0.9")),
        ("USD", "USD", Decimal("1"), Decimal("1")),
        ("USD", "JPY", Decimal("0"), None),
        ("JPY", "USD", None, Decimal("0")),
        (None, "GBP", Decimal("1.25"), Decimal("0.8")),
    ])


def test_round_ratio_rounds_half_away_from_zero_exactly(spark):
    df = spark.createDataFrame([
        (Decimal("1.00"), Decimal("8.00")),     # 12.5  -> 12.50
        (Decimal("-1.00"), Decimal("3.00")),    # -33.333.. -> -33.33
        (Decimal("2.00"), Decimal("3.00")),     # 66.666.. -> 66.67
        (Decimal("0.01"), Decimal("800.00")),   # 0.00125 -> 0.00
        (Decimal("0.01"), Decimal("400.00")),   # 0.0025 -> 0.00 (0.0025 rounds at 2dp to 0.00)
        (Decimal("1.00"), Decimal("0.00")),
        (None, Decimal("1.00")),
    ], "n decimal(18,2), d decimal(18,2)")
    got = df.select(round_ratio("n", "d").alias("r"))
    assert_same_rows(got, [(Decimal("12.50"),), (Decimal("-33.33"),), (Decimal("66.67"),),
                           (Decimal("0.00"),), (Decimal("0.00"),), (None,), (None,)])


# ------------------------------------------------------------------ masking

def test_mask_columns_by_level(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("Ada", "ada@example.test", D(1990, 1, 1), 7),
                                (None, None, None, 8)],
                               "first_name string, email string, dob date, n int")
    classes = {"first_name": CONFIDENTIAL, "email": CONFIDENTIAL, "dob": SENSITIVE}
    assert_same_rows(mask_columns(df, classes, "FULL"), df.collect())
    assert_same_rows(mask_columns(df, classes, "PARTIAL"),
                     [("A***", "a***", None, 7), (None, None, None, 8)])
    masked = mask_columns(df, classes, "NONE")
    assert_same_rows(masked, [("***", "***", None, 7), (None, None, None, 8)])
    assert masked.schema == df.schema
    with pytest.raises(ValueError):
        mask_columns(df, classes, "SOME")


# ------------------------------------------------------------------ effective access

GRANTS = ("grant_kind string, grantee_role string, granted_role string, environment string, "
          "domain string, layer string, pii_level string")


def test_effective_access_follows_inheritance_and_cycles(spark):
    grants = spark.createDataFrame([
        ("ROLE", "top", "mid", None, None, None, None),
        ("ROLE", "mid", "base", None, None, None, None),
        ("ROLE", "base", "mid", None, None, None, None),   # a cycle
        ("ROLE", "top", "mid", None, None, None, None),    # repeated grant
        ("SCHEMA", "base", None, "PROD", "HR", "RPT", None),
        ("SCHEMA", "top", None, "PROD", "HR", "DM", None),
        ("PII", "mid", None, "PROD", "HR", None, "PARTIAL"),
        ("PII", "top", None, "PROD", "HR", None, "FULL"),
        ("SCHEMA", None, None, "PROD", "HR", "STG", None),  # no grantee: ignored
        ("SCHEMA", "lone", None, "DEV", "FINANCE", "RAW", None),
    ], GRANTS)
    got = effective_access(grants)
    assert_same_rows(got.select("role", "environment", "domain", "layer", "pii_level"), [
        ("top", "PROD", "HR", "RPT", "FULL"), ("top", "PROD", "HR", "DM", "FULL"),
        ("mid", "PROD", "HR", "RPT", "PARTIAL"), ("base", "PROD", "HR", "RPT", "PARTIAL"),
        ("lone", "DEV", "FINANCE", "RAW", "NONE"),
    ])


# ------------------------------------------------------------------ access, copies and tags

def test_inheritance_has_no_depth_limit(spark):
    depth = 300
    chain = spark.range(depth).selectExpr("concat('r', id) AS role", "concat('r', id + 1) AS inherits")
    roles = spark.range(depth + 1).selectExpr("concat('r', id) AS role")
    reach = inheritance_closure(chain, roles)
    assert reach.count() == (depth + 1) * (depth + 2) // 2
    assert reach.where(f"role = 'r0' AND inherits = 'r{depth}'").count() == 1


def test_same_contents_sees_where_a_null_stands(spark):
    a = spark.createDataFrame([(None, "x")], "p string, q string")
    b = spark.createDataFrame([("x", None)], "p string, q string")
    assert same_contents(a, a) and not same_contents(a, b)


def test_column_tags_of_the_raw_tables(spark, small_dir):
    rows = [tuple(r) for r in column_tags(spark, small_dir).collect()]
    assert len(rows) == 16
    assert [(r[2], r[0]) for r in rows] == sorted((r[2], r[0]) for r in rows)
    assert ("PII_CLASSIFICATION", "SENSITIVE", "salary_amount", "compensation_events_raw") in rows


def test_same_contents_counts_repeats_and_nulls(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    b = spark.createDataFrame([(2, "x"), (1, None), (1, None)], "a int, b string")
    c = spark.createDataFrame([(2, "x"), (1, None)], "a int, b string")
    assert same_contents(a, b)
    assert not same_contents(a, c)


# ------------------------------------------------------------------ calendar

def test_date_spine_includes_both_ends(spark):
    from tidemark.operators.calendar import date_spine
    days = [r["full_date"] for r in date_spine(spark, "2024-02-27", D(2024, 3, 1)).collect()]
    assert sorted(days) == [D(2024, 2, 27), D(2024, 2, 28), D(2024, 2, 29), D(2024, 3, 1)]
    assert date_spine(spark, "2024-03-02", "2024-03-01").count() == 0


def test_fiscal_calendar_columns(spark):
    from tidemark.operators.calendar import CALENDAR_COLUMNS, fiscal_calendar
    dates = spark.createDataFrame([(D(2024, 12, 30),), (D(2025, 3, 31),), (D(2025, 4, 1),)],
                                  "full_date date")
    got = fiscal_calendar(dates)
    assert got.columns == CALENDAR_COLUMNS
    assert_same_rows(got, [
        # 2024-12-30 is a Monday in ISO week 1 of 2025; fiscal year 2025, quarter 3.
        (20241230, D(2024, 12, 30), 1, "Mon", 30, 365, 1, 12, "Dec", 4, "Q4", 2024, 2025, 3,
         False, False, None),
        (20250331, D(2025, 3, 31), 1, "Mon", 31, 90, 14, 3, "Mar", 1, "Q1", 2025, 2025, 4,
         False, False, None),
        (20250401, D(2025, 4, 1), 2, "Tue", 1, 91, 14, 4, "Apr", 2, "Q2", 2025, 2026, 1,
         False, False, None),
    ])
    january_start = fiscal_calendar(dates, fiscal_start_month=1).select("fiscal_year", "fiscal_quarter")
    assert_same_rows(january_start, [(2024, 4), (2025, 1), (2025, 2)])


def test_point_in_time_join_equals_brute_force_with_hot_keys(spark):
    rng = random.Random(5)
    versions, events = [], []
    for key in ["hot", "a", "b"]:
        start = T(2024, 1, 1)
        for i in range(300 if key == "hot" else 5):
            gap = dt.timedelta(days=rng.randint(0, 2))
            length = dt.timedelta(days=rng.randint(0, 4), seconds=rng.choice([-1, 0, 86399]))
            versions.append((key, f"{key}{i}", start + gap, start + gap + length))
            start = start + gap + length + dt.timedelta(seconds=1)
        versions.append((key, f"{key}-empty", start, start - dt.timedelta(seconds=1)))
    for i in range(2000):
        key = rng.choice(["hot", "hot", "a", "b", "zz", None])
        day = rng.choice([None, D(2023, 12, 1), *[D(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 900))]])
        events.append((i, key, day))
    history = spark.createDataFrame(versions, "key string, name string, valid_from timestamp_ntz, "
                                              "valid_to timestamp_ntz")
    ev = spark.createDataFrame(events, "id int, key string, on_date date")
    for clamp in (True, False):
        spec = dict(event_key="key", history_key="key", at_date="on_date",
                    columns={"name": "name", "upper_name": F.upper("name")}, clamp=clamp)
        expected = []
        for i, key, day in events:
            own = [v for v in versions if v[0] == key and day]
            at = own and dt.datetime.combine(day, dt.time())
            if own and clamp:
                at = max(at, min(v[2] for v in own))
            name = next((v[1] for v in own if v[2] <= at <= v[3]), None)
            expected.append((i, key, day, name, name and name.upper()))
        assert_same_rows(point_in_time_join(ev, history, **spec), expected)


# ------------------------------------------------------------------ shuffles

def test_keys_numbered_by_group_are_those_of_a_global_order(spark):
    rows = [(None if i % 7 == 0 else f"g{i % 40:02d}", None if i % 5 == 0 else i % 11, i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, n int, v int")
    expected = dense_key(df, sort_asc("g", "n"), "sk")
    assert_same_rows(dense_key_by_group(df, "g", sort_asc("n"), "sk"), expected.collect())
    assert dense_key_by_group(df.limit(0), "g", sort_asc("n"), "sk").count() == 0


def test_a_history_shuffles_its_rows_twice(spark):
    history = scd2_history(_changes(spark, []), "key")
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
