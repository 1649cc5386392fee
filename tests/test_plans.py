"""Plan shape: no Python in the hot path, no pair-producing joins, pushed filters, pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.test_models_match_sql import MODEL_JOBS
from tidemark.jobs import models
from tidemark.operators.temporal import point_in_time_join
from tidemark.plans.warehouse import Warehouse

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_models_stay_in_the_jvm_and_never_pair_rows(spark, small_dir, name):
    plan = physical(getattr(models, name)(spark, small_dir))
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans {operator}"


def test_id_lookup_reaches_the_parquet_scan(spark, small_dir):
    plan = physical(models.employee_history_lookup(spark, small_dir, "E000000001"))
    assert "PushedFilters: [IsNotNull(employee_id), EqualTo(employee_id,E000000001)]" in plan


def test_projection_prunes_the_scan(spark, small_dir):
    base = Warehouse(spark, small_dir).v_employees_base.select("employee_id", "email")
    plan = physical(base)
    assert "ReadSchema: struct<employee_id:string,email:string>" in plan


def test_as_of_join_is_an_equi_join_with_a_residual_interval_test(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    joined = point_in_time_join(wh.v_employee_job_events, wh.v_departments_history,
                                event_key="department_id", history_key="department_id",
                                at_date="effective_date", columns={"n": "department_name"})
    plan = physical(joined)
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan
    assert "NestedLoop" not in plan


def test_latest_row_is_cut_before_the_shuffle(spark, small_dir):
    plan = physical(Warehouse(spark, small_dir).v_currency_rates_latest)
    # A partial group limit runs in the map stage, ahead of the exchange.
    assert "WindowGroupLimit" in plan


def test_the_job_fact_builds_histories_once(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    assert wh.f_employee_job_history.count()
    for name in ("v_employees_history", "v_employee_job_history", "v_employee_comp_history"):
        assert "Window" not in physical(wh.model(name))


def test_headcount_by_month_end_repeats_counts_and_not_people(spark, small_dir):
    plan = physical(models.headcount_by_month_end(spark, small_dir))
    # Rows are repeated for their months only after people have been added up.
    assert plan.index("Generate explode(sequence(") < plan.index("HashAggregate")
    for operator in FORBIDDEN:
        assert operator not in plan


def test_headcount_restatements_never_pair_rows(spark, small_dir):
    plan = physical(models.headcount_restatements(spark, small_dir))
    for operator in FORBIDDEN:
        assert operator not in plan


def test_reports_filter_active_rows_before_grouping(spark, small_dir):
    df = models.vw_headcount_by_department(spark, small_dir)
    plan = physical(df)
    assert "HashAggregate" in plan
    assert plan.index("Filter") > plan.index("HashAggregate")  # filter sits below the aggregate
    assert df.where(F.col("active_headcount") < 0).count() == 0
