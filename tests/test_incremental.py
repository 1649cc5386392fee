"""A batch of new rows brings stored marts to where a full build ends."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tidemark.plans.hr import DEFAULT_AS_OF, v_employee_job_events
from tidemark.plans.warehouse import MARTS, Warehouse
from tidemark.sources.schemas import DOMAIN_TABLES, HR
from tidemark.streaming import incremental


def test_affected_histories_are_built_once(spark, small_dir, monkeypatch):
    full = {t: spark.read.parquet(f"{small_dir}/{t}.parquet") for t in DOMAIN_TABLES[HR]}
    new = F.coalesce(F.col("load_ts") > F.lit("2026-06-30").cast("timestamp_ntz"), F.lit(False))
    before = Warehouse(spark, "", raw_override={t: rows.where(~new) for t, rows in full.items()})
    stored = {mart: before.model(mart) for mart in MARTS[HR]}
    scoped, build = [], incremental._scoped_warehouse
    monkeypatch.setattr(incremental, "_scoped_warehouse", lambda *args: scoped.append(build(*args)) or scoped[0])
    marts = incremental.refresh_hr_marts(spark, full, {t: rows.where(new) for t, rows in full.items()}, stored, DEFAULT_AS_OF)
    assert "Window" not in scoped[0].v_employee_job_history._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(marts["f_employee_job_history"], Warehouse(spark, small_dir).f_employee_job_history.collect())


def test_late_rows_end_where_a_full_build_does(spark, small_dir, tmp_path):
    full = {t: spark.read.parquet(f"{small_dir}/{t}.parquet") for t in DOMAIN_TABLES[HR]}
    late = F.coalesce(F.col("load_ts") > F.lit("2025-01-01").cast("timestamp_ntz"), F.lit(False))
    moving = ("employees_raw", "employee_job_events_raw", "compensation_events_raw")
    incremental.append_raw(spark, str(tmp_path), {t: rows.where(~late) if t in moving else rows for t, rows in full.items()})
    incremental.store_histories(spark, str(tmp_path))
    incremental.apply_late_rows(spark, str(tmp_path), {t: full[t].where(late) for t in moving})
    for name in incremental.HISTORY_TABLES:
        assert_same_rows(incremental.read_histories(spark, str(tmp_path), name), Warehouse(spark, small_dir).model(name).collect())


def test_picked_employees_are_shuffled_once(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/employee_job_events_raw.parquet")
    ids = spark.read.parquet(f"{small_dir}/employees_raw.parquet").select(F.col("employee_id").alias("_id"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        picked = v_employee_job_events(incremental.keep_ids(events, ids))
        plan = picked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2  # the events and the ids, each once
