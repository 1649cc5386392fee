"""HR models: type 2 histories of employees, departments and jobs; job and pay
intervals enriched as of their dates; the current snapshot, dimensions with
surrogate keys, facts and workforce reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.exprs import (
    change_hash,
    concat_or_null,
    flag_yn,
    midnight,
    sort_asc,
    title_case,
    year_boundaries,
)
from tidemark.operators.calendar import dates_before
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.hierarchy import counted_below
from tidemark.operators.history import NEXT_RECORD, effective_intervals, scd2_history
from tidemark.operators.keys import dense_key, dense_key_by_group
from tidemark.operators.temporal import point_in_time_join
from tidemark.sources.store import stored_once

EMPLOYEE_ATTRS = [
    "first_name", "last_name", "gender", "ethnicity", "date_of_birth", "hire_date",
    "termination_date", "employment_status", "employment_type", "email",
]
DEPARTMENT_ATTRS = ["department_name", "cost_center", "business_unit", "manager_employee_id",
                    "active_flag"]
JOB_ATTRS = ["job_title", "job_family", "job_level", "exempt_flag", "grade_band",
             "fte_standard_hours"]
VERSION_COLUMNS = ["valid_from", "valid_to", "is_current", "src_updated_at", "load_ts"]
BASE_TAIL = ["src_updated_at", "load_ts", "change_ts", "attr_hash"]
EVENT_ORDER = ("src_updated_at", "load_ts", "raw_row_id", "raw_sk")

SNAPSHOT_COLUMNS = [
    "employee_id", "first_name", "last_name", "employee_name", "gender", "ethnicity",
    "date_of_birth", "hire_date", "termination_date", "employment_status", "employment_type",
    "is_active", "email", "current_job_id", "current_job_title", "current_job_family",
    "current_job_level", "current_grade_band", "current_department_id", "current_department_name",
    "current_business_unit", "current_cost_center", "current_manager_employee_id",
    "current_manager_name", "current_location_code", "current_job_start_date",
    "current_salary_amount", "current_bonus_target_pct", "current_currency_code",
    "current_salary_change_reason", "current_salary_effective_date",
]
EMPLOYEE_DIM_COLUMNS = [
    "employee_key", "department_key", "job_key", "employee_id", "employee_name", "first_name",
    "last_name", "gender", "ethnicity", "date_of_birth", "hire_date", "termination_date",
    "employment_status", "employment_type", "is_active", "email", *SNAPSHOT_COLUMNS[13:],
    "years_of_service",
]
JOB_HISTORY_COLUMNS = [
    "employee_id", "first_name", "last_name", "employee_name", "valid_from", "valid_to",
    "job_id", "job_title", "job_family", "job_level", "grade_band", "department_id",
    "department_name", "business_unit", "cost_center", "manager_employee_id", "manager_name",
    "location_code", "event_type", "is_current_job",
]
COMP_HISTORY_COLUMNS = [
    "employee_id", "first_name", "last_name", "employee_name", "valid_from", "valid_to",
    "salary_amount", "bonus_target_pct", "currency_code", "change_reason", "is_current_comp",
]

DEFAULT_AS_OF = dt.date(2027, 1, 1)


def _change_ts() -> F.Column:
    return F.coalesce(F.col("src_updated_at"), F.col("load_ts"))


# ---------------------------------------------------------------- staging: bases

def employees_changes(employees_raw: DataFrame) -> DataFrame:
    """Cleaned employee rows with change time and hash, ``raw_sk`` kept for ordering."""
    cleaned = employees_raw.withColumns({
        "first_name": title_case("first_name"),
        "last_name": title_case("last_name"),
        "gender": F.upper("gender"),
        "employment_status": F.upper("employment_status"),
        "employment_type": F.upper("employment_type"),
        "email": F.lower("email"),
    })
    active = (F.col("employment_status") == F.lit("ACTIVE")) & F.col("termination_date").isNull()
    return cleaned.withColumns({
        "is_active": F.coalesce(active, F.lit(False)),
        "change_ts": _change_ts(),
        "attr_hash": change_hash(*EMPLOYEE_ATTRS),
    })


def v_employees_base(employees_raw: DataFrame) -> DataFrame:
    """Every employee raw row cleaned, with the active flag, change time and hash."""
    return employees_changes(employees_raw).select(
        "raw_row_id", "employee_id", *EMPLOYEE_ATTRS, "is_active", *BASE_TAIL)


def departments_changes(departments_raw: DataFrame) -> DataFrame:
    cleaned = departments_raw.withColumns({
        "department_name": F.trim("department_name"),
        "cost_center": F.upper("cost_center"),
        "business_unit": F.trim("business_unit"),
    })
    return cleaned.withColumns({
        "change_ts": _change_ts(),
        "attr_hash": change_hash("department_name", "cost_center", "business_unit",
                                 "manager_employee_id", flag_yn("active_flag")),
    })


def v_departments_base(departments_raw: DataFrame) -> DataFrame:
    """Every department raw row cleaned, with change time and hash."""
    return departments_changes(departments_raw).select(
        "raw_row_id", "department_id", *DEPARTMENT_ATTRS, *BASE_TAIL)


def jobs_changes(jobs_raw: DataFrame) -> DataFrame:
    cleaned = jobs_raw.withColumns({
        "job_title": F.trim("job_title"),
        "job_family": F.trim("job_family"),
        "job_level": F.upper("job_level"),
        "grade_band": F.upper("grade_band"),
    })
    return cleaned.withColumns({
        "change_ts": _change_ts(),
        "attr_hash": change_hash("job_title", "job_family", "job_level", flag_yn("exempt_flag"),
                                 "grade_band", "fte_standard_hours"),
    })


def v_jobs_base(jobs_raw: DataFrame) -> DataFrame:
    """Every job raw row cleaned, with change time and hash."""
    return jobs_changes(jobs_raw).select("raw_row_id", "job_id", *JOB_ATTRS, *BASE_TAIL)


# ---------------------------------------------------------------- staging: histories

def v_employees_history(employees_raw: DataFrame, close_on: str = NEXT_RECORD) -> DataFrame:
    """Type 2 history of employees."""
    history = scd2_history(employees_changes(employees_raw), "employee_id", close_on=close_on)
    return history.select("employee_id", *EMPLOYEE_ATTRS, "is_active", *VERSION_COLUMNS)


def v_departments_history(departments_raw: DataFrame) -> DataFrame:
    """Type 2 history of departments."""
    history = scd2_history(departments_changes(departments_raw), "department_id")
    return history.select("department_id", *DEPARTMENT_ATTRS, *VERSION_COLUMNS)


def v_jobs_history(jobs_raw: DataFrame) -> DataFrame:
    """Type 2 history of jobs."""
    history = scd2_history(jobs_changes(jobs_raw), "job_id")
    return history.select("job_id", *JOB_ATTRS, *VERSION_COLUMNS)


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions (``is_current``), terminated or inactive entities included."""
    return history.where(F.col("is_current"))


# ---------------------------------------------------------------- staging: events

def v_employee_job_events(employee_job_events_raw: DataFrame) -> DataFrame:
    """Latest job event per employee and effective date; location and type upper-cased."""
    latest = latest_per_key(employee_job_events_raw,
                            ["employee_id", "effective_date"], EVENT_ORDER)
    return latest.select(
        "employee_id", "effective_date", "job_id", "department_id", "manager_employee_id",
        F.upper("location_code").alias("location_code"),
        F.upper("event_type").alias("event_type"), "src_updated_at", "load_ts")


def v_compensation_events(compensation_events_raw: DataFrame) -> DataFrame:
    """Latest pay event per employee and effective date; currency and reason upper-cased."""
    latest = latest_per_key(compensation_events_raw,
                            ["employee_id", "effective_date"], EVENT_ORDER)
    return latest.select(
        "employee_id", "effective_date", "salary_amount", "bonus_target_pct",
        F.upper("currency_code").alias("currency_code"),
        F.upper("change_reason").alias("change_reason"), "src_updated_at", "load_ts")


# ---------------------------------------------------------------- integration

def v_employee_job_history(job_events: DataFrame, employees_history: DataFrame,
                           departments_history: DataFrame, jobs_history: DataFrame) -> DataFrame:
    """Job intervals with the employee, job, department and manager as of each event date.

    Each lookup is a left as-of join, so the interval count equals the event
    count.  Managers are looked up first, while the rows are narrow: that join shuffles them
    by manager, and the intervals and employee names then share one shuffle by employee.
    The department and job histories are dimension-sized: the planner
    broadcasts them while their size bound stays under the broadcast threshold, and
    falls back to a sort-merge join with skew splitting beyond it.
    """
    with_mgr = point_in_time_join(
        job_events, employees_history, event_key="manager_employee_id",
        history_key="employee_id", at_date="effective_date",
        columns={"manager_name": concat_or_null("first_name", F.lit(" "), "last_name")})
    intervals = effective_intervals(with_mgr, "employee_id", "effective_date",
                                    current_col="is_current_job")
    with_emp = point_in_time_join(
        intervals, employees_history, event_key="employee_id", history_key="employee_id",
        at_date="effective_date", columns={"first_name": "first_name", "last_name": "last_name"})
    with_job = point_in_time_join(
        with_emp, jobs_history, event_key="job_id", history_key="job_id",
        at_date="effective_date",
        columns={c: c for c in ("job_title", "job_family", "job_level", "grade_band")})
    with_dept = point_in_time_join(
        with_job, departments_history, event_key="department_id", history_key="department_id",
        at_date="effective_date",
        columns={c: c for c in ("department_name", "business_unit", "cost_center")})
    return with_dept.withColumn(
        "employee_name", concat_or_null("first_name", F.lit(" "), "last_name"),
    ).select(*JOB_HISTORY_COLUMNS)


def v_employee_comp_history(comp_events: DataFrame, employees_history: DataFrame) -> DataFrame:
    """Pay intervals with the employee's name as of each effective date."""
    intervals = effective_intervals(comp_events, "employee_id", "effective_date",
                                    current_col="is_current_comp")
    with_emp = point_in_time_join(
        intervals, employees_history, event_key="employee_id", history_key="employee_id",
        at_date="effective_date", columns={"first_name": "first_name", "last_name": "last_name"})
    return with_emp.withColumn(
        "employee_name", concat_or_null("first_name", F.lit(" "), "last_name"),
    ).select(*COMP_HISTORY_COLUMNS)


def v_employee_current_snapshot(employees_current: DataFrame, job_history: DataFrame,
                                comp_history: DataFrame) -> DataFrame:
    """One wide row per current employee with the current job and pay rows.

    "Current" is the last event, even a future-dated one or one after
    termination.  All three inputs are partitioned by employee, so the two left
    joins reuse one partitioning.
    """
    job = job_history.where(F.col("is_current_job")).select(
        F.col("employee_id").alias("_job_emp"),
        F.col("job_id").alias("current_job_id"),
        F.col("job_title").alias("current_job_title"),
        F.col("job_family").alias("current_job_family"),
        F.col("job_level").alias("current_job_level"),
        F.col("grade_band").alias("current_grade_band"),
        F.col("department_id").alias("current_department_id"),
        F.col("department_name").alias("current_department_name"),
        F.col("business_unit").alias("current_business_unit"),
        F.col("cost_center").alias("current_cost_center"),
        F.col("manager_employee_id").alias("current_manager_employee_id"),
        F.col("manager_name").alias("current_manager_name"),
        F.col("location_code").alias("current_location_code"),
        F.col("valid_from").alias("current_job_start_date"),
    )
    pay = comp_history.where(F.col("is_current_comp")).select(
        F.col("employee_id").alias("_pay_emp"),
        F.col("salary_amount").alias("current_salary_amount"),
        F.col("bonus_target_pct").alias("current_bonus_target_pct"),
        F.col("currency_code").alias("current_currency_code"),
        F.col("change_reason").alias("current_salary_change_reason"),
        F.col("valid_from").alias("current_salary_effective_date"),
    )
    person = employees_current.withColumn(
        "employee_name", concat_or_null("first_name", F.lit(" "), "last_name"))
    joined = (person.join(job, person["employee_id"] == job["_job_emp"], "left")
              .join(pay, person["employee_id"] == pay["_pay_emp"], "left"))
    return joined.select(*SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------- marts

def d_department_current(departments_current: DataFrame) -> DataFrame:
    """Current departments keyed 1..N in department id order."""
    return dense_key(departments_current.select("department_id", *DEPARTMENT_ATTRS),
                     sort_asc("department_id"), "department_key")


def d_job_current(jobs_current: DataFrame) -> DataFrame:
    """Current jobs keyed 1..N in job id order."""
    return dense_key(jobs_current.select("job_id", *JOB_ATTRS), sort_asc("job_id"), "job_key")


def _key_lookup(dim: DataFrame, id_col: str, key_col: str, as_id: str, as_key: str) -> DataFrame:
    return dim.select(F.col(id_col).alias(as_id), F.col(key_col).alias(as_key))


def d_employee_current(snapshot: DataFrame, department_dim: DataFrame, job_dim: DataFrame,
                       as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Current employee dimension with employee, department and job keys and
    years of service (calendar-year boundaries from hire to ``as_of``)."""
    dept = _key_lookup(department_dim, "department_id", "department_key", "_dept_id",
                       "department_key")
    job = _key_lookup(job_dim, "job_id", "job_key", "_job_id", "job_key")
    enriched = (snapshot
                .join(dept, snapshot["current_department_id"] == dept["_dept_id"], "left")
                .join(job, snapshot["current_job_id"] == job["_job_id"], "left")
                .drop("_dept_id", "_job_id")
                .withColumn("years_of_service",
                            year_boundaries("hire_date", F.lit(as_of).cast("date")).cast("int")))
    # Rows of one employee (several current job or pay rows) take consecutive
    # keys, ordered by job start and then pay date.
    keyed = dense_key(enriched, sort_asc("employee_id", "current_job_start_date",
                                         "current_salary_effective_date"), "employee_key")
    return keyed.select(*EMPLOYEE_DIM_COLUMNS)


def f_employee_job_history(job_history: DataFrame, employee_dim: DataFrame,
                           department_dim: DataFrame, job_dim: DataFrame) -> DataFrame:
    """Job-history fact: the employee's current key and the event's own
    department and job keys; one surrogate key per interval."""
    emp = employee_dim.select(F.col("employee_id").alias("_emp_id"), "employee_key")
    dept = _key_lookup(department_dim, "department_id", "department_key", "_dept_id",
                       "department_key")
    job = _key_lookup(job_dim, "job_id", "job_key", "_job_id", "job_key")
    joined = job_history.join(emp, job_history["employee_id"] == emp["_emp_id"], "left").drop("_emp_id")
    keyed = dense_key_by_group(joined, "employee_id", sort_asc("valid_from", "employee_key"),
                               "employee_job_history_key")
    keyed = (keyed.join(dept, keyed["department_id"] == dept["_dept_id"], "left")
             .join(job, keyed["job_id"] == job["_job_id"], "left"))
    return keyed.select(
        "employee_job_history_key", "employee_key", "department_key", "job_key", "employee_id",
        "employee_name", "valid_from", "valid_to", "job_id", "job_title", "job_family",
        "job_level", "grade_band", "department_id", "department_name", "business_unit",
        "cost_center", "manager_employee_id", "manager_name", "location_code", "event_type",
        "is_current_job")


def f_employee_comp_history(comp_history: DataFrame, employee_dim: DataFrame) -> DataFrame:
    """Pay-history fact carrying the employee's current employee, department and job keys."""
    emp = employee_dim.select(F.col("employee_id").alias("_emp_id"), "employee_key",
                              "department_key", "job_key")
    joined = comp_history.join(emp, comp_history["employee_id"] == emp["_emp_id"], "left")
    keyed = dense_key_by_group(joined.drop("_emp_id"), "employee_id", sort_asc("valid_from", "employee_key"),
                               "employee_comp_history_key")
    return keyed.select(
        "employee_comp_history_key", "employee_key", "department_key", "job_key", "employee_id",
        "employee_name", "valid_from", "valid_to", "salary_amount", "bonus_target_pct",
        "currency_code", "change_reason", "is_current_comp")


# ---------------------------------------------------------------- reports

def _active(employee_dim: DataFrame) -> DataFrame:
    return employee_dim.where(F.col("is_active"))


def vw_employee_current(employee_dim: DataFrame) -> DataFrame:
    """Roster of active employees with department, job, manager, location and pay."""
    return _active(employee_dim).select(
        "employee_id", "employee_name",
        F.col("current_department_name").alias("department_name"),
        F.col("current_job_title").alias("job_title"),
        F.col("current_manager_name").alias("manager_name"),
        F.col("current_location_code").alias("location_code"),
        "employment_type",
        F.col("current_salary_amount").alias("salary_amount"),
        F.col("current_bonus_target_pct").alias("bonus_target_pct"),
        F.col("current_currency_code").alias("currency_code"),
        "current_job_start_date", "current_salary_effective_date")


def vw_headcount_by_department(employee_dim: DataFrame) -> DataFrame:
    """Active headcount per current department name."""
    return (_active(employee_dim)
            .groupBy(F.col("current_department_name").alias("department_name"))
            .agg(F.count(F.lit(1)).alias("active_headcount"))
            .orderBy(*sort_asc("department_name")))


def vw_compensation_current(employee_dim: DataFrame) -> DataFrame:
    """Active headcount and current salary statistics by department name and job family."""
    return (_active(employee_dim)
            .groupBy(F.col("current_department_name").alias("department_name"),
                     F.col("current_job_family").alias("job_family"))
            .agg(F.count(F.lit(1)).alias("employee_count"),
                 F.avg("current_salary_amount").cast("decimal(16,6)").alias("avg_salary"),
                 F.min("current_salary_amount").alias("min_salary"),
                 F.max("current_salary_amount").alias("max_salary"))
            .orderBy(*sort_asc("department_name", "job_family")))


def vw_manager_span_of_control(employee_dim: DataFrame) -> DataFrame:
    """Active direct reports per current manager name, unmanaged staff as UNASSIGNED."""
    label = F.coalesce(F.col("current_manager_name"), F.lit("UNASSIGNED"))
    return (_active(employee_dim).groupBy(label.alias("manager_name"))
            .agg(F.count(F.lit(1)).alias("direct_report_count"))
            .orderBy(*sort_asc("manager_name")))


def vw_tenure_by_department(employee_dim: DataFrame,
                            as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Average days since hire and headcount of active staff per department name."""
    days = F.datediff(F.lit(as_of).cast("date"), F.col("hire_date"))
    return (_active(employee_dim)
            .groupBy(F.col("current_department_name").alias("department_name"))
            .agg(F.avg(days).cast("double").alias("avg_tenure_days"),
                 F.count(F.lit(1)).alias("employee_count"))
            .orderBy(*sort_asc("department_name")))


# ---------------------------------------------------------------- point-in-time workforce

def active_on(employees_history: DataFrame, day: F.Column) -> DataFrame:
    """Employees with an active history version that contains ``day`` at 00:00:00."""
    at = midnight(day)
    return employees_history.where(
        (F.col("valid_from") <= at) & (at <= F.col("valid_to")) & F.col("is_active")
    ).select("employee_id",
             concat_or_null("first_name", F.lit(" "), "last_name").alias("employee_name"),
             "employment_type", "gender")


def roster_as_of(employees_history: DataFrame, job_history: DataFrame,
                 on: dt.date | str) -> DataFrame:
    """Employees active on date ``on`` with the job, department and manager in force then.

    An employee appears when a history version contains ``on`` at 00:00:00 and
    is active; versions closed by an unchanged record leave gaps, as in the
    history.
    """
    day = F.lit(on).cast("date")
    versions = active_on(employees_history, day)
    jobs = job_history.where((F.col("valid_from") <= day) & (day <= F.col("valid_to"))).select(
        F.col("employee_id").alias("_job_emp"), "department_id", "department_name", "job_id",
        "job_title", "manager_name")
    return versions.join(jobs, versions["employee_id"] == jobs["_job_emp"], "left").select(
        "employee_id", "employee_name", "employment_type", "department_id", "department_name",
        "job_id", "job_title", "manager_name")


def pay_on(comp_events: DataFrame, day: F.Column) -> DataFrame:
    """Each employee's latest pay event on or before ``day``, as ``_pay_emp`` and the struct ``_pay``."""
    pay = ["salary_amount", "bonus_target_pct", "currency_code", "change_reason"]
    return comp_events.where(F.col("effective_date") <= day).groupBy(
        F.col("employee_id").alias("_pay_emp")).agg(
        F.max_by(F.struct(*pay, F.col("effective_date").alias("salary_effective_date")),
                 "effective_date").alias("_pay"))


def employee_comp_as_of(employees_history: DataFrame, comp_events: DataFrame,
                        on: dt.date | str) -> DataFrame:
    """Employees active on date ``on`` with the pay of their latest event on or before it."""
    day = F.lit(on).cast("date")
    latest = pay_on(comp_events, day)
    people = active_on(employees_history, day)
    return people.join(latest, people["employee_id"] == latest["_pay_emp"], "left").select(
        "employee_id", "employee_name", "_pay.*")


def job_history_as_of_changes(job_history: DataFrame, departments_current: DataFrame,
                              jobs_current: DataFrame) -> DataFrame:
    """Job intervals whose department and job attributes are compared with today's.

    A flag is NULL where the id is NULL or has no current row.
    """

    def today(current: DataFrame, key: str, columns: list[str]) -> DataFrame:
        return current.select(F.col(key).alias(f"_{key}"), *[F.col(c).alias(f"_{c}") for c in columns])

    def changed(key: str, columns: list[str]) -> F.Column:
        differs = F.lit(False)
        for c in columns:
            differs = differs | ~F.col(c).eqNullSafe(F.col(f"_{c}"))
        return F.when(F.col(f"_{key}").isNotNull(), differs)

    department = ["department_name", "business_unit", "cost_center"]
    job = ["job_title", "job_family", "job_level", "grade_band"]
    joined = (job_history
              .join(today(departments_current, "department_id", department),
                    F.col("department_id") == F.col("_department_id"), "left")
              .join(today(jobs_current, "job_id", job), F.col("job_id") == F.col("_job_id"), "left"))
    return joined.select(
        "employee_id", "valid_from", "department_id", "department_name",
        F.col("_department_name").alias("current_department_name"),
        changed("department_id", department).alias("department_changed"),
        "job_id", "job_title", F.col("_job_title").alias("current_job_title"),
        changed("job_id", job).alias("job_changed"))


def organization_headcount(snapshot: DataFrame) -> DataFrame:
    """Active employees below every manager, directly and at any depth."""
    links = snapshot.select(F.col("employee_id").alias("node"),
                            F.col("current_manager_employee_id").alias("parent"), "is_active")
    links = stored_once(links.where(F.col("node").isNotNull()), "reporting-lines")
    active = links.where(F.col("is_active")).select("node")
    lines = links.select("node", "parent").where(F.col("parent").isNotNull())
    direct = (links.where(F.col("is_active") & (F.col("node") != F.col("parent")))
              .select("node", "parent").distinct()
              .groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("direct_reports")))
    total = counted_below(lines, active).where(F.col("below") > 0)
    return total.join(direct, "node", "left").select(
        F.col("node").alias("manager_employee_id"),
        F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
        F.col("below").alias("total_reports"))


# ---------------------------------------------------------------- month-ends

def month_ends(calendar_dim: DataFrame) -> list[dt.date]:
    """The flagged month-end dates of the calendar in order: one value a month."""
    rows = calendar_dim.where(F.col("is_month_end") & F.col("full_date").isNotNull()).select(
        "full_date").distinct().collect()
    return sorted(r["full_date"] for r in rows)


def midnights_until(ends: list[dt.date], at: Column) -> Column:
    """How many of the dates have begun at a time, its own moment included."""
    return dates_before(ends, F.date_add(F.to_date(at), 1))


def midnights_before(ends: list[dt.date], at: Column) -> Column:
    """How many of the dates began before a time."""
    day = F.to_date(at)
    return dates_before(ends, F.date_add(day, (midnight(day) < at).cast("int")))


def spans_in_departments(active: DataFrame, jobs: DataFrame, ends: list[dt.date]) -> DataFrame:
    """Active spans (``_from``, ``_to``) cut by the spans of jobs (``_job_emp``, ``_start``, ``_end``) they meet."""
    joined = active.join(jobs, (active["employee_id"] == jobs["_job_emp"])
                         & (F.col("_start") <= F.col("_to")) & (F.col("_from") <= F.col("_end")), "left")
    return joined.select("employee_id", "department_name",
                         F.greatest("_from", F.coalesce("_start", F.lit(0))).alias("first"),
                         F.least("_to", F.coalesce("_end", F.lit(len(ends)))).alias("last"))


def staffed_spans(employees_history: DataFrame, job_history: DataFrame,
                  ends: list[dt.date]) -> DataFrame:
    """Which month-ends each employee spends active in one department, as spans of their numbers.

    Columns: ``employee_id``, ``department_name``, ``first`` and ``last`` (positions in
    ``ends``). At each month-end these are the rows of ``roster_as_of``. A span stays one row,
    however many months it covers. Spans of one employee never overlap.
    """
    before = lambda at: midnights_before(ends, at)
    until = lambda at: midnights_until(ends, at) - 1
    versions = employees_history.where(F.col("is_active") & F.col("valid_from").isNotNull()).select(
        "employee_id", before(F.col("valid_from")).alias("_from"), until(F.col("valid_to")).alias("_to")
    ).where(F.col("_from") <= F.col("_to"))
    # Job intervals follow each other without gaps, so only the time before the first one has no department.
    order = Window.partitionBy("employee_id").orderBy("valid_from")
    dated = job_history.where(F.col("valid_from").isNotNull() & F.col("employee_id").isNotNull()).select(
        "employee_id", "department_name", before(midnight("valid_from")).alias("_start"),
        until(midnight("valid_to")).alias("_end"), (F.row_number().over(order) == 1).alias("_is_first"))
    span = lambda name, start, end: F.struct(name.alias("department_name"), start.alias("_start"), end.alias("_end"))
    own = span(F.col("department_name"), F.col("_start"), F.col("_end"))
    none = span(F.lit(None).cast("string"), F.lit(0), F.col("_start") - 1)
    jobs = dated.select(F.col("employee_id").alias("_job_emp"), F.inline(
        F.when(F.col("_is_first"), F.array(none, own)).otherwise(F.array(own)))).where("_start <= _end")
    return spans_in_departments(versions, jobs, ends)


def _date_at(ends: list[dt.date], position: str) -> F.Column:
    return F.get(F.lit(ends).cast("array<date>"), F.col(position))


def staff_at_ends(spans: DataFrame, ends: list[dt.date]) -> DataFrame:
    """Headcount by department name on every month-end that any span covers."""
    changes = spans.select("department_name", F.inline(F.array(
        F.struct(F.col("first").alias("at"), F.lit(1).alias("change")),
        F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("change")))))
    net = changes.groupBy("department_name", "at").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("department_name").orderBy("at")
    counted = net.select("department_name", "at", F.sum("change").over(order).alias("active_headcount"),
                         F.lead("at", 1, len(ends)).over(order).alias("_next")).where("active_headcount > 0 AND at < _next")
    monthly = counted.withColumn("at", F.explode(F.sequence(F.col("at"), F.col("_next") - 1)))
    return monthly.select(_date_at(ends, "at").alias("month_end_date"), "department_name", "active_headcount")


def headcount_by_month_end(employees_history: DataFrame, job_history: DataFrame,
                           calendar_dim: DataFrame) -> DataFrame:
    """Active headcount by department name on every flagged month-end date.

    Each span adds one where it begins and takes one away after it ends. Running sums over these
    changes give the headcounts, so the rows grow with the changes and not with the months
    that people stay. Each dated count is that of the rows ``roster_as_of`` gives.
    """
    ends = month_ends(calendar_dim)
    return (staff_at_ends(staffed_spans(employees_history, job_history, ends), ends)
            .orderBy(*sort_asc("month_end_date", "department_name")))


def workforce_movements(employees_history: DataFrame, job_history: DataFrame,
                        calendar_dim: DataFrame) -> DataFrame:
    """Joiners, leavers and transfers per department name between consecutive month-ends.

    Movements happen only where a span of ``staffed_spans`` begins or ends, so each span is
    compared with its neighbours. A gap in an employee's history counts as leaving and joining.
    """
    ends = month_ends(calendar_dim)
    order = Window.partitionBy("employee_id").orderBy("first")
    spans = staffed_spans(employees_history, job_history, ends).withColumns({
        "_before": F.lag(F.struct("last", "department_name")).over(order),
        "_after": F.lead("first").over(order)})
    follows = F.coalesce(F.col("_before.last") == F.col("first") - 1, F.lit(False))
    moved = follows & ~F.col("_before.department_name").eqNullSafe(F.col("department_name"))
    leaves = ~F.coalesce(F.col("_after") == F.col("last") + 1, F.lit(False))

    def event(kind: str, when: F.Column, at: F.Column, department: F.Column) -> F.Column:
        # Nothing is known from before the first month-end, or after the last one.
        return F.when(when & (at > 0) & (at < len(ends)), F.struct(
            at.alias("at"), department.alias("department_name"), F.lit(kind).alias("kind")))

    events = spans.select(F.inline(F.array_compact(F.array(
        event("joiners", ~follows, F.col("first"), F.col("department_name")),
        event("transfers_in", moved, F.col("first"), F.col("department_name")),
        event("transfers_out", moved, F.col("first"), F.col("_before.department_name")),
        event("leavers", leaves, F.col("last") + 1, F.col("department_name"))))))
    counts = [F.count(F.when(F.col("kind") == kind, 1)).alias(kind)
              for kind in ("joiners", "leavers", "transfers_in", "transfers_out")]
    return events.groupBy(_date_at(ends, "at").alias("month_end_date"), "department_name").agg(*counts)
