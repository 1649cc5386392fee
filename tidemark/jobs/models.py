"""Runnable model jobs: each takes a session and the folder of raw tables
(``<root>/<table>.parquet``) and returns the model as a DataFrame.

The models themselves live in ``tidemark.plans``; these jobs only bind them to
a location and parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.exprs import sort_asc, sort_desc
from tidemark.plans import audit, finance, hr, pay, restatements
from tidemark.plans.hr import DEFAULT_AS_OF
from tidemark.plans.warehouse import Warehouse


def v_employees_base(spark: SparkSession, root: str) -> DataFrame:
    """HR model ``v_employees_base``."""
    return Warehouse(spark, root).v_employees_base


def v_departments_base(spark: SparkSession, root: str) -> DataFrame:
    """HR model ``v_departments_base``."""
    return Warehouse(spark, root).v_departments_base


def v_jobs_base(spark: SparkSession, root: str) -> DataFrame:
    """HR model ``v_jobs_base``."""
    return Warehouse(spark, root).v_jobs_base


def v_employees_history(spark: SparkSession, root: str) -> DataFrame:
    """HR model ``v_employees_history``."""
    return Warehouse(spark, root).v_employees_history


def v_departments_history(spark: SparkSession, root: str) -> DataFrame:
    """HR model ``v_departments_history``."""
    return Warehouse(spark, root).v_departments_history


def v_jobs_history(spark: SparkSession, root: str) -> DataFrame:
    """HR model ``v_jobs_history``."""
    return Warehouse(spark, root).v_jobs_history


def v_employees_current(spark: SparkSession, root: str) -> DataFrame:
    """HR model ``v_employees_current``."""
    return Warehouse(spark, root).v_employees_current


def v_departments_current(spark: SparkSession, root: str) -> DataFrame:
    """HR model ``v_departments_current``."""
    return Warehouse(spark, root).v_departments_current


def v_jobs_current(spark: SparkSession, root: str) -> DataFrame:
    """HR model ``v_jobs_current``."""
    return Warehouse(spark, root).v_jobs_current


def v_employee_job_events(spark: SparkSession, root: str) -> DataFrame:
    """HR model ``v_employee_job_events``."""
    return Warehouse(spark, root).v_employee_job_events


def v_compensation_events(spark: SparkSession, root: str) -> DataFrame:
    """HR model ``v_compensation_events``."""
    return Warehouse(spark, root).v_compensation_events


def v_employee_job_history(spark: SparkSession, root: str) -> DataFrame:
    """HR model ``v_employee_job_history``."""
    return Warehouse(spark, root).v_employee_job_history


def v_employee_comp_history(spark: SparkSession, root: str) -> DataFrame:
    """HR model ``v_employee_comp_history``."""
    return Warehouse(spark, root).v_employee_comp_history


def v_employee_current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """HR model ``v_employee_current_snapshot``."""
    return Warehouse(spark, root).v_employee_current_snapshot


def d_department_current(spark: SparkSession, root: str) -> DataFrame:
    """HR model ``d_department_current``."""
    return Warehouse(spark, root).d_department_current


def d_job_current(spark: SparkSession, root: str) -> DataFrame:
    """HR model ``d_job_current``."""
    return Warehouse(spark, root).d_job_current


def d_employee_current(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """HR model ``d_employee_current`` as of ``as_of``."""
    return Warehouse(spark, root, as_of=as_of).d_employee_current


def f_employee_job_history(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """HR model ``f_employee_job_history`` as of ``as_of``."""
    return Warehouse(spark, root, as_of=as_of).f_employee_job_history


def f_employee_comp_history(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """HR model ``f_employee_comp_history`` as of ``as_of``."""
    return Warehouse(spark, root, as_of=as_of).f_employee_comp_history


def vw_employee_current(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """HR model ``vw_employee_current`` as of ``as_of``."""
    return Warehouse(spark, root, as_of=as_of).vw_employee_current


def vw_headcount_by_department(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """HR model ``vw_headcount_by_department`` as of ``as_of``."""
    return Warehouse(spark, root, as_of=as_of).vw_headcount_by_department


def vw_compensation_current(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """HR model ``vw_compensation_current`` as of ``as_of``."""
    return Warehouse(spark, root, as_of=as_of).vw_compensation_current


def vw_manager_span_of_control(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """HR model ``vw_manager_span_of_control`` as of ``as_of``."""
    return Warehouse(spark, root, as_of=as_of).vw_manager_span_of_control


def vw_tenure_by_department(spark: SparkSession, root: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """HR model ``vw_tenure_by_department`` as of ``as_of``."""
    return Warehouse(spark, root, as_of=as_of).vw_tenure_by_department


def v_budget_items(spark: SparkSession, root: str) -> DataFrame:
    """Finance model ``v_budget_items``."""
    return Warehouse(spark, root).v_budget_items


def v_cost_centers(spark: SparkSession, root: str) -> DataFrame:
    """Finance model ``v_cost_centers``."""
    return Warehouse(spark, root).v_cost_centers


def v_gl_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Finance model ``v_gl_accounts``."""
    return Warehouse(spark, root).v_gl_accounts


def v_budget_with_variance(spark: SparkSession, root: str) -> DataFrame:
    """Finance model ``v_budget_with_variance``."""
    return Warehouse(spark, root).v_budget_with_variance


def d_cost_center(spark: SparkSession, root: str) -> DataFrame:
    """Finance model ``d_cost_center``."""
    return Warehouse(spark, root).d_cost_center


def f_budget_variance(spark: SparkSession, root: str) -> DataFrame:
    """Finance model ``f_budget_variance``."""
    return Warehouse(spark, root).f_budget_variance


def vw_budget_variance_by_division(spark: SparkSession, root: str) -> DataFrame:
    """Finance model ``vw_budget_variance_by_division``."""
    return Warehouse(spark, root).vw_budget_variance_by_division


def vw_cost_center_summary(spark: SparkSession, root: str) -> DataFrame:
    """Finance model ``vw_cost_center_summary``."""
    return Warehouse(spark, root).vw_cost_center_summary


def v_date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """General model ``v_date_dimension``."""
    return Warehouse(spark, root).v_date_dimension


def fiscal_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The calendar generated by rule (April fiscal year) over the loaded calendar's span."""
    return Warehouse(spark, root).generated_calendar


def calendar_drift(spark: SparkSession, root: str) -> DataFrame:
    """Loaded calendar rows whose values disagree with the generated calendar."""
    return Warehouse(spark, root).calendar_drift


def v_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """General model ``v_country_codes``."""
    return Warehouse(spark, root).v_country_codes


def v_currency_rates_latest(spark: SparkSession, root: str) -> DataFrame:
    """General model ``v_currency_rates_latest``."""
    return Warehouse(spark, root).v_currency_rates_latest


def v_currency_rates_with_inverse(spark: SparkSession, root: str) -> DataFrame:
    """General model ``v_currency_rates_with_inverse``."""
    return Warehouse(spark, root).v_currency_rates_with_inverse


def d_date(spark: SparkSession, root: str) -> DataFrame:
    """General model ``d_date``."""
    return Warehouse(spark, root).d_date


def d_country(spark: SparkSession, root: str) -> DataFrame:
    """General model ``d_country``."""
    return Warehouse(spark, root).d_country


def vw_country_directory(spark: SparkSession, root: str) -> DataFrame:
    """General model ``vw_country_directory``."""
    return Warehouse(spark, root).vw_country_directory


def vw_currency_rates_summary(spark: SparkSession, root: str) -> DataFrame:
    """General model ``vw_currency_rates_summary``."""
    return Warehouse(spark, root).vw_currency_rates_summary


def employees_history_next_change(spark: SparkSession, root: str) -> DataFrame:
    """Employee history with unchanged records dropped before intervals are cut."""
    return Warehouse(spark, root).employees_history_next_change


def employee_history_lookup(spark: SparkSession, root: str,
                            employee_id: str = "E000000001") -> DataFrame:
    """Every history version of one employee id (compared exactly), as a deployment check shows it.

    The filter on the id reaches the parquet scan: it is pushed through the
    history windows, which are partitioned by that id.
    """
    history = Warehouse(spark, root).v_employees_history
    return history.where(F.col("employee_id") == F.lit(employee_id)).select(
        "employee_id", "first_name", "last_name", "is_current")


def roster_as_of(spark: SparkSession, root: str, on: dt.date | str = "2026-12-31") -> DataFrame:
    """Employees active on a past or future date with the job, department and manager then."""
    wh = Warehouse(spark, root)
    return hr.roster_as_of(wh.v_employees_history, wh.v_employee_job_history, on)


def headcount_by_month_end(spark: SparkSession, root: str) -> DataFrame:
    """Active headcount by department name on every month-end date of the calendar."""
    wh = Warehouse(spark, root)
    return hr.headcount_by_month_end(wh.v_employees_history, wh.v_employee_job_history, wh.d_date)


def top_k_preview(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The newest ``k`` rows of the currency-rate summary, in report order.

    Rows tied on (rate_date, currency_pair) at the cut are chosen by rate and
    source system, so the preview is repeatable.
    """
    report = Warehouse(spark, root).vw_currency_rates_summary
    return report.orderBy(*sort_desc("rate_date"),
                          *sort_asc("currency_pair", "rate", "source_system")).limit(k)


def workforce_movements(spark: SparkSession, root: str) -> DataFrame:
    """Joiners, leavers and transfers per department name between consecutive month-ends."""
    wh = Warehouse(spark, root)
    return hr.workforce_movements(wh.v_employees_history, wh.v_employee_job_history, wh.d_date)


def organization_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Active employees who report to each manager, directly and at any depth."""
    return hr.organization_headcount(Warehouse(spark, root).v_employee_current_snapshot)


def employee_comp_as_of(spark: SparkSession, root: str, on: dt.date | str = "2025-06-30") -> DataFrame:
    """Pay in force on a past or future date for every employee active then."""
    wh = Warehouse(spark, root)
    return hr.employee_comp_as_of(wh.v_employees_history, wh.v_compensation_events, on)


def job_history_as_of_changes(spark: SparkSession, root: str) -> DataFrame:
    """Job intervals, with flags where their department or job looks different today."""
    wh = Warehouse(spark, root)
    return hr.job_history_as_of_changes(wh.v_employee_job_history, wh.v_departments_current, wh.v_jobs_current)


def account_budget_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Budget and actuals per ledger account and fiscal year, with all accounts below it."""
    wh = Warehouse(spark, root)
    return finance.account_budget_rollup(wh.v_budget_items, wh.v_gl_accounts)


def budget_variance_by_account_type(spark: SparkSession, root: str) -> DataFrame:
    """Budget, actual and variance by ledger account type and fiscal year, newest first."""
    return finance.budget_variance_by_account_type(Warehouse(spark, root).v_budget_with_variance)


def budget_in_reporting_currency(spark: SparkSession, root: str, currency: str = "QLD") -> DataFrame:
    """Every budget line in one currency, at the rate in force when its fiscal quarter ends."""
    wh = Warehouse(spark, root)
    return finance.budget_in_reporting_currency(wh.v_budget_items, wh.v_currency_rates_latest, currency)


def unresolved_references(spark: SparkSession, root: str) -> DataFrame:
    """Ids in events and budget lines that no master table holds."""
    return audit.unresolved_references(Warehouse(spark, root))


def _priced_staff(wh: Warehouse, on: dt.date | str, currency: str) -> DataFrame:
    return pay.priced_staff(wh.v_employees_history, wh.v_employee_job_history, wh.v_compensation_events,
                            wh.v_currency_rates_latest, on, currency)


def payroll_against_budget(spark: SparkSession, root: str, on: dt.date | str = "2025-06-30",
                           currency: str = "QLD") -> DataFrame:
    """Yearly payroll of every cost center on a date beside its personnel budget, in one currency."""
    wh = Warehouse(spark, root)
    return pay.payroll_against_budget(_priced_staff(wh, on, currency), wh.v_budget_items, wh.v_gl_accounts,
                                      wh.v_cost_centers, wh.v_currency_rates_latest, on, currency)


def pay_gap_by_grade(spark: SparkSession, root: str, on: dt.date | str = "2025-06-30",
                     currency: str = "QLD") -> DataFrame:
    """Median salary of women and men per grade band on a date, in one currency, and the gap between them."""
    return pay.pay_gap_by_grade(_priced_staff(Warehouse(spark, root), on, currency))


def untagged_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Raw text columns that hold employees' names or email addresses but carry no personal-data tag."""
    return audit.untagged_personal_data(Warehouse(spark, root))


def headcount_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Month-end headcounts by department as they were known then, beside what is known now."""
    wh = Warehouse(spark, root)
    ends = hr.month_ends(wh.d_date)
    return restatements.headcount_restatements(
        wh.raw("employees_raw"), wh.raw("departments_raw"), wh.raw("employee_job_events_raw"),
        hr.staffed_spans(wh.v_employees_history, wh.v_employee_job_history, ends), ends)
