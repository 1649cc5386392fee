"""Every model job equals an independent DuckDB statement of its result.

The statements live beside the jobs (``tidemark.jobs.expected_sql``).  Each job
runs on the smallest tables and on the odd-row tables, which carry NULL keys,
repeated rows, replays and out-of-order loads.
"""

from __future__ import annotations

import pytest

from tests.conftest import duckdb_views
from tests.frames import assert_matches_sql
from tidemark.jobs import expected_sql, models, operations

MODEL_JOBS = [
    "v_employees_base", "v_departments_base", "v_jobs_base", "v_employees_history",
    "v_departments_history", "v_jobs_history", "v_employees_current", "v_departments_current",
    "v_jobs_current", "v_employee_job_events", "v_compensation_events",
    "employees_history_next_change", "v_employee_job_history", "v_employee_comp_history",
    "v_employee_current_snapshot", "d_department_current", "d_job_current",
    "d_employee_current", "f_employee_job_history", "f_employee_comp_history",
    "vw_employee_current", "vw_headcount_by_department", "vw_compensation_current",
    "vw_manager_span_of_control", "vw_tenure_by_department", "roster_as_of",
    "headcount_by_month_end", "employee_history_lookup",
    "v_budget_items", "v_cost_centers", "v_gl_accounts", "v_budget_with_variance",
    "d_cost_center", "f_budget_variance", "vw_budget_variance_by_division",
    "vw_cost_center_summary",
    "v_date_dimension", "fiscal_calendar", "calendar_drift", "v_country_codes",
    "v_currency_rates_latest",
    "v_currency_rates_with_inverse", "d_date", "d_country", "vw_country_directory",
    "vw_currency_rates_summary", "top_k_preview",
    "workforce_movements", "organization_headcount", "employee_comp_as_of", "job_history_as_of_changes",
    "account_budget_rollup", "budget_variance_by_account_type", "budget_in_reporting_currency",
    "unresolved_references", "payroll_against_budget", "pay_gap_by_grade", "untagged_personal_data",
]

# Jobs that write (ingest, refresh, snapshot, deploy, audit, extracts) report
# what they wrote; the statements give the same report from the landing tables.
OPERATION_JOBS = {
    "hr_raw_ingest": operations.hr_raw_ingest,
    "finance_raw_ingest": operations.finance_raw_ingest,
    "general_raw_ingest": operations.general_raw_ingest,
    "hr_marts_refresh": operations.hr_marts_refresh,
    "finance_marts_refresh": operations.finance_marts_refresh,
    "general_marts_refresh": operations.general_marts_refresh,
    "domain_snapshot": operations.domain_snapshot,
    "domain_deploy": operations.domain_deploy,
    "layer_audit": operations.layer_audit,
    "effective_access": operations.effective_access,
    "mask_columns": operations.mask_employees,
    "publish_for_role": operations.publish_for_role,
}


def _sql(name: str) -> str:
    return getattr(expected_sql, f"{name.upper()}_SQL")


@pytest.fixture(scope="module")
def small_views(small_dir):
    return duckdb_views(small_dir)


@pytest.fixture(scope="module")
def odd_views(odd_dir):
    return duckdb_views(odd_dir)


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_model_on_small_tables(spark, small_dir, small_views, name):
    assert_matches_sql(getattr(models, name)(spark, small_dir), small_views, _sql(name))


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_model_on_odd_rows(spark, odd_dir, odd_views, name):
    assert_matches_sql(getattr(models, name)(spark, odd_dir), odd_views, _sql(name))


@pytest.mark.parametrize("name", sorted(OPERATION_JOBS))
def test_operation_report(spark, small_dir, small_views, name):
    assert_matches_sql(OPERATION_JOBS[name](spark, small_dir), small_views, _sql(name))


@pytest.mark.parametrize("name", ["effective_access", "mask_columns", "layer_audit"])
def test_operation_report_on_odd_rows(spark, odd_dir, odd_views, name):
    assert_matches_sql(OPERATION_JOBS[name](spark, odd_dir), odd_views, _sql(name))
