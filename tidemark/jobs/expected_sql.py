"""Independent statements of what the model jobs return, as DuckDB SQL.

Each ``*_SQL`` constant is a self-contained query over the raw tables registered
as views under their own names (``employees_raw``, ``budget_items_raw``, ...).
The test suite runs them in DuckDB and compares the results with the Spark jobs.
They are written from the model definitions, not from the Spark code, and use
scaled-integer arithmetic wherever a result is rounded, so that they state the
exactly rounded value.  Parameterised jobs are stated at their defaults
(``as_of`` 2027-01-01).

Sort conventions match the jobs: NULL is the highest value, so ascending keys
put it last and descending keys first.
"""

from __future__ import annotations

AS_OF = "DATE '2027-01-01'"


def _initcap(col: str) -> str:
    """Lower-case, then upper-case the first character of each space-separated word."""
    return (f"array_to_string(list_transform(string_split(lower({col}), ' '), "
            f"lambda w: upper(w[1:1]) || w[2:]), ' ')")


def _hash(*parts: str) -> str:
    return "md5(concat_ws('|', " + ", ".join(f"coalesce(CAST({p} AS VARCHAR), '')" for p in parts) + "))"


def _yn(col: str) -> str:
    return f"CASE WHEN {col} THEN 'Y' ELSE 'N' END"


def _latest(table: str, keys: str, order: str, where: str = "") -> str:
    desc = ", ".join(f"{c} DESC NULLS FIRST" for c in order.split(", "))
    cond = f" WHERE {where}" if where else ""
    return (f"SELECT * FROM {table}{cond} QUALIFY row_number() OVER "
            f"(PARTITION BY {keys} ORDER BY {desc}) = 1")


def _round_ratio(num: str, den: str, factor_digits: int = 2, scale: int = 2,
                 out: str = "DECIMAL(38,2)") -> str:
    """round(10^factor_digits * num / den, scale) half away from zero, exactly.

    num and den carry two decimals; both become integers in cents.
    """
    n = f"CAST(CAST({num} AS DECIMAL(38,2)) * 100 AS HUGEINT)"
    d = f"CAST(CAST({den} AS DECIMAL(38,2)) * 100 AS HUGEINT)"
    mult = 10 ** (factor_digits + scale)
    q = f"((2 * abs({n}) * {mult} + abs({d})) // (2 * abs({d})))"
    unit = f"CAST('{10 ** -scale:.{scale}f}' AS DECIMAL({scale + 1},{scale}))"
    return (f"CASE WHEN ({num}) IS NULL OR ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE "
            f"CAST(CAST(sign({n}) * sign({d}) * {q} AS DECIMAL(38,0)) * {unit} AS {out}) END")


def _ctes(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


# ------------------------------------------------------------------ HR staging

EMP_BASE = f"""emp_clean AS (
  SELECT raw_sk, raw_row_id, employee_id,
         {_initcap('first_name')} AS first_name, {_initcap('last_name')} AS last_name,
         upper(gender) AS gender, ethnicity, date_of_birth, hire_date, termination_date,
         upper(employment_status) AS employment_status, upper(employment_type) AS employment_type,
         lower(email) AS email, src_updated_at, load_ts
  FROM employees_raw),
emp_base AS (
  SELECT *, coalesce(employment_status = 'ACTIVE' AND termination_date IS NULL, false) AS is_active,
         coalesce(src_updated_at, load_ts) AS change_ts,
         {_hash('first_name', 'last_name', 'gender', 'ethnicity', 'date_of_birth', 'hire_date',
                'termination_date', 'employment_status', 'employment_type', 'email')} AS attr_hash
  FROM emp_clean)"""

DEPT_BASE = f"""dept_base AS (
  SELECT raw_sk, raw_row_id, department_id, department_name, cost_center, business_unit,
         manager_employee_id, active_flag, src_updated_at, load_ts,
         coalesce(src_updated_at, load_ts) AS change_ts,
         {_hash('department_name', 'cost_center', 'business_unit', 'manager_employee_id',
                _yn('active_flag'))} AS attr_hash
  FROM (SELECT raw_sk, raw_row_id, department_id, trim(department_name, ' ') AS department_name,
               upper(cost_center) AS cost_center, trim(business_unit, ' ') AS business_unit,
               manager_employee_id, active_flag, src_updated_at, load_ts
        FROM departments_raw))"""

JOB_BASE = f"""job_base AS (
  SELECT raw_sk, raw_row_id, job_id, job_title, job_family, job_level, exempt_flag, grade_band,
         fte_standard_hours, src_updated_at, load_ts,
         coalesce(src_updated_at, load_ts) AS change_ts,
         {_hash('job_title', 'job_family', 'job_level', _yn('exempt_flag'), 'grade_band',
                'fte_standard_hours')} AS attr_hash
  FROM (SELECT raw_sk, raw_row_id, job_id, trim(job_title, ' ') AS job_title,
               trim(job_family, ' ') AS job_family, upper(job_level) AS job_level, exempt_flag,
               upper(grade_band) AS grade_band, fte_standard_hours, src_updated_at, load_ts
        FROM jobs_raw))"""


def _history(name: str, base: str, key: str, next_change: bool = False) -> str:
    order = (f"PARTITION BY {key} ORDER BY change_ts ASC NULLS LAST, load_ts ASC NULLS LAST, "
             f"raw_row_id ASC NULLS LAST, raw_sk ASC NULLS LAST")
    dedup = (f"{name}_dedup AS ({_latest(base, f'{key}, change_ts, attr_hash', 'load_ts, raw_row_id, raw_sk')})")
    close = ("coalesce(next_ts - INTERVAL 1 SECOND, TIMESTAMP '9999-12-31 23:59:59') AS valid_to, "
             "has_next IS NULL AS is_current")
    if next_change:
        return f"""{dedup},
{name}_kept AS (
  SELECT * FROM (SELECT *, lag(attr_hash) OVER ({order}) AS prev_hash FROM {name}_dedup)
  WHERE prev_hash IS NULL OR prev_hash <> attr_hash),
{name} AS (
  SELECT *, change_ts AS valid_from, {close}
  FROM (SELECT *, lead(change_ts) OVER ({order}) AS next_ts, lead(1) OVER ({order}) AS has_next
        FROM {name}_kept))"""
    return f"""{dedup},
{name} AS (
  SELECT *, change_ts AS valid_from, {close}
  FROM (SELECT *, lag(attr_hash) OVER ({order}) AS prev_hash,
               lead(change_ts) OVER ({order}) AS next_ts, lead(1) OVER ({order}) AS has_next
        FROM {name}_dedup)
  WHERE prev_hash IS NULL OR prev_hash <> attr_hash)"""


EMP_HIST = _history("emp_hist", "emp_base", "employee_id")
DEPT_HIST = _history("dept_hist", "dept_base", "department_id")
JOB_HIST = _history("job_hist", "job_base", "job_id")

EMP_COLS = ("employee_id, first_name, last_name, gender, ethnicity, date_of_birth, hire_date, "
            "termination_date, employment_status, employment_type, email, is_active")
DEPT_COLS = "department_id, department_name, cost_center, business_unit, manager_employee_id, active_flag"
JOB_COLS = "job_id, job_title, job_family, job_level, exempt_flag, grade_band, fte_standard_hours"
VERSION_COLS = "valid_from, valid_to, is_current, src_updated_at, load_ts"

V_EMPLOYEES_BASE_SQL = _ctes(EMP_BASE) + (
    f"SELECT raw_row_id, {EMP_COLS.replace('is_active', '')} is_active, src_updated_at, load_ts, "
    "change_ts, attr_hash FROM emp_base")
V_DEPARTMENTS_BASE_SQL = _ctes(DEPT_BASE) + (
    f"SELECT raw_row_id, {DEPT_COLS}, src_updated_at, load_ts, change_ts, attr_hash FROM dept_base")
V_JOBS_BASE_SQL = _ctes(JOB_BASE) + (
    f"SELECT raw_row_id, {JOB_COLS}, src_updated_at, load_ts, change_ts, attr_hash FROM job_base")

V_EMPLOYEES_HISTORY_SQL = _ctes(EMP_BASE, EMP_HIST) + f"SELECT {EMP_COLS}, {VERSION_COLS} FROM emp_hist"
V_DEPARTMENTS_HISTORY_SQL = _ctes(DEPT_BASE, DEPT_HIST) + f"SELECT {DEPT_COLS}, {VERSION_COLS} FROM dept_hist"
V_JOBS_HISTORY_SQL = _ctes(JOB_BASE, JOB_HIST) + f"SELECT {JOB_COLS}, {VERSION_COLS} FROM job_hist"
V_EMPLOYEES_CURRENT_SQL = V_EMPLOYEES_HISTORY_SQL + " WHERE is_current"
V_DEPARTMENTS_CURRENT_SQL = V_DEPARTMENTS_HISTORY_SQL + " WHERE is_current"
V_JOBS_CURRENT_SQL = V_JOBS_HISTORY_SQL + " WHERE is_current"
EMPLOYEES_HISTORY_NEXT_CHANGE_SQL = (
    _ctes(EMP_BASE, _history("emp_hist", "emp_base", "employee_id", next_change=True))
    + f"SELECT {EMP_COLS}, {VERSION_COLS} FROM emp_hist")

EVENT_ORDER = "src_updated_at, load_ts, raw_row_id, raw_sk"
JOB_EVENTS = f"""job_events AS (
  SELECT employee_id, effective_date, job_id, department_id, manager_employee_id,
         upper(location_code) AS location_code, upper(event_type) AS event_type,
         src_updated_at, load_ts
  FROM ({_latest('employee_job_events_raw', 'employee_id, effective_date', EVENT_ORDER)}))"""
PAY_EVENTS = f"""pay_events AS (
  SELECT employee_id, effective_date, salary_amount, bonus_target_pct,
         upper(currency_code) AS currency_code, upper(change_reason) AS change_reason,
         src_updated_at, load_ts
  FROM ({_latest('compensation_events_raw', 'employee_id, effective_date', EVENT_ORDER)}))"""

V_EMPLOYEE_JOB_EVENTS_SQL = _ctes(JOB_EVENTS) + "SELECT * FROM job_events"
V_COMPENSATION_EVENTS_SQL = _ctes(PAY_EVENTS) + "SELECT * FROM pay_events"

# ------------------------------------------------------------------ HR integration


def _as_of(alias: str, hist: str, key: str, event_key: str, cols: str) -> str:
    """Derived table of a history with each key's first valid_from, and its join condition."""
    return (f"LEFT JOIN (SELECT h.*, min(h.valid_from) OVER (PARTITION BY h.{key}) AS first_from "
            f"FROM {hist} h) {alias} ON ev.{event_key} = {alias}.{key} "
            f"AND ev.effective_date IS NOT NULL "
            f"AND greatest(CAST(ev.effective_date AS TIMESTAMP), {alias}.first_from) "
            f"BETWEEN {alias}.valid_from AND {alias}.valid_to")


def _intervals(events: str, current: str) -> str:
    w = "PARTITION BY employee_id ORDER BY effective_date ASC NULLS LAST"
    return (f"SELECT *, effective_date AS valid_from, "
            f"coalesce(CAST(lead(effective_date) OVER ({w}) - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS valid_to, "
            f"lead(effective_date) OVER ({w}) IS NULL AS {current} FROM {events}")


JOB_HISTORY = f"""job_history AS (
  SELECT ev.employee_id, e.first_name, e.last_name, e.first_name || ' ' || e.last_name AS employee_name,
         ev.valid_from, ev.valid_to, ev.job_id, j.job_title, j.job_family, j.job_level, j.grade_band,
         ev.department_id, d.department_name, d.business_unit, d.cost_center, ev.manager_employee_id,
         m.first_name || ' ' || m.last_name AS manager_name, ev.location_code, ev.event_type,
         ev.is_current_job
  FROM ({_intervals('job_events', 'is_current_job')}) ev
  {_as_of('e', 'emp_hist', 'employee_id', 'employee_id', '')}
  {_as_of('j', 'job_hist', 'job_id', 'job_id', '')}
  {_as_of('d', 'dept_hist', 'department_id', 'department_id', '')}
  {_as_of('m', 'emp_hist', 'employee_id', 'manager_employee_id', '')})"""

PAY_HISTORY = f"""pay_history AS (
  SELECT ev.employee_id, e.first_name, e.last_name, e.first_name || ' ' || e.last_name AS employee_name,
         ev.valid_from, ev.valid_to, ev.salary_amount, ev.bonus_target_pct, ev.currency_code,
         ev.change_reason, ev.is_current_comp
  FROM ({_intervals('pay_events', 'is_current_comp')}) ev
  {_as_of('e', 'emp_hist', 'employee_id', 'employee_id', '')})"""

HR_HISTORIES = (EMP_BASE, DEPT_BASE, JOB_BASE, EMP_HIST, DEPT_HIST, JOB_HIST)

V_EMPLOYEE_JOB_HISTORY_SQL = _ctes(*HR_HISTORIES, JOB_EVENTS, JOB_HISTORY) + "SELECT * FROM job_history"
V_EMPLOYEE_COMP_HISTORY_SQL = _ctes(EMP_BASE, EMP_HIST, PAY_EVENTS, PAY_HISTORY) + "SELECT * FROM pay_history"

SNAPSHOT = """snapshot AS (
  SELECT c.employee_id, c.first_name, c.last_name, c.first_name || ' ' || c.last_name AS employee_name,
         c.gender, c.ethnicity, c.date_of_birth, c.hire_date, c.termination_date,
         c.employment_status, c.employment_type, c.is_active, c.email,
         j.job_id AS current_job_id, j.job_title AS current_job_title,
         j.job_family AS current_job_family, j.job_level AS current_job_level,
         j.grade_band AS current_grade_band, j.department_id AS current_department_id,
         j.department_name AS current_department_name, j.business_unit AS current_business_unit,
         j.cost_center AS current_cost_center, j.manager_employee_id AS current_manager_employee_id,
         j.manager_name AS current_manager_name, j.location_code AS current_location_code,
         j.valid_from AS current_job_start_date, p.salary_amount AS current_salary_amount,
         p.bonus_target_pct AS current_bonus_target_pct, p.currency_code AS current_currency_code,
         p.change_reason AS current_salary_change_reason,
         p.valid_from AS current_salary_effective_date
  FROM (SELECT * FROM emp_hist WHERE is_current) c
  LEFT JOIN (SELECT * FROM job_history WHERE is_current_job) j ON c.employee_id = j.employee_id
  LEFT JOIN (SELECT * FROM pay_history WHERE is_current_comp) p ON c.employee_id = p.employee_id)"""

HR_ALL = (*HR_HISTORIES, JOB_EVENTS, PAY_EVENTS, JOB_HISTORY, PAY_HISTORY, SNAPSHOT)
V_EMPLOYEE_CURRENT_SNAPSHOT_SQL = _ctes(*HR_ALL) + "SELECT * FROM snapshot"

# ------------------------------------------------------------------ HR marts

DEPT_DIM = f"""dept_dim AS (
  SELECT row_number() OVER (ORDER BY department_id ASC NULLS LAST) AS department_key, {DEPT_COLS}
  FROM dept_hist WHERE is_current)"""
JOB_DIM = f"""job_dim AS (
  SELECT row_number() OVER (ORDER BY job_id ASC NULLS LAST) AS job_key, {JOB_COLS}
  FROM job_hist WHERE is_current)"""
EMP_DIM = f"""emp_dim AS (
  SELECT row_number() OVER (ORDER BY s.employee_id ASC NULLS LAST,
                                     s.current_job_start_date ASC NULLS LAST,
                                     s.current_salary_effective_date ASC NULLS LAST) AS employee_key,
         dd.department_key, jd.job_key, s.employee_id, s.employee_name, s.first_name, s.last_name,
         s.gender, s.ethnicity, s.date_of_birth, s.hire_date, s.termination_date,
         s.employment_status, s.employment_type, s.is_active, s.email, s.current_job_id,
         s.current_job_title, s.current_job_family, s.current_job_level, s.current_grade_band,
         s.current_department_id, s.current_department_name, s.current_business_unit,
         s.current_cost_center, s.current_manager_employee_id, s.current_manager_name,
         s.current_location_code, s.current_job_start_date, s.current_salary_amount,
         s.current_bonus_target_pct, s.current_currency_code, s.current_salary_change_reason,
         s.current_salary_effective_date,
         CAST(year({AS_OF}) - year(s.hire_date) AS INTEGER) AS years_of_service
  FROM snapshot s
  LEFT JOIN dept_dim dd ON s.current_department_id = dd.department_id
  LEFT JOIN job_dim jd ON s.current_job_id = jd.job_id)"""
HR_MARTS = (*HR_ALL, DEPT_DIM, JOB_DIM, EMP_DIM)

D_DEPARTMENT_CURRENT_SQL = _ctes(DEPT_BASE, DEPT_HIST, DEPT_DIM) + "SELECT * FROM dept_dim"
D_JOB_CURRENT_SQL = _ctes(JOB_BASE, JOB_HIST, JOB_DIM) + "SELECT * FROM job_dim"
D_EMPLOYEE_CURRENT_SQL = _ctes(*HR_MARTS) + "SELECT * FROM emp_dim"

F_EMPLOYEE_JOB_HISTORY_SQL = _ctes(*HR_MARTS) + """
SELECT row_number() OVER (ORDER BY h.employee_id ASC NULLS LAST, h.valid_from ASC NULLS LAST,
                                   ed.employee_key ASC NULLS LAST) AS employee_job_history_key,
       ed.employee_key, dd.department_key, jd.job_key, h.employee_id, h.employee_name,
       h.valid_from, h.valid_to, h.job_id, h.job_title, h.job_family, h.job_level, h.grade_band,
       h.department_id, h.department_name, h.business_unit, h.cost_center,
       h.manager_employee_id, h.manager_name, h.location_code, h.event_type, h.is_current_job
FROM job_history h
LEFT JOIN emp_dim ed ON h.employee_id = ed.employee_id
LEFT JOIN dept_dim dd ON h.department_id = dd.department_id
LEFT JOIN job_dim jd ON h.job_id = jd.job_id"""

F_EMPLOYEE_COMP_HISTORY_SQL = _ctes(*HR_MARTS) + """
SELECT row_number() OVER (ORDER BY h.employee_id ASC NULLS LAST, h.valid_from ASC NULLS LAST,
                                   ed.employee_key ASC NULLS LAST) AS employee_comp_history_key,
       ed.employee_key, ed.department_key, ed.job_key, h.employee_id, h.employee_name,
       h.valid_from, h.valid_to, h.salary_amount, h.bonus_target_pct, h.currency_code,
       h.change_reason, h.is_current_comp
FROM pay_history h
LEFT JOIN emp_dim ed ON h.employee_id = ed.employee_id"""

# ------------------------------------------------------------------ HR reports

_ACTIVE = "(SELECT * FROM emp_dim WHERE is_active)"

VW_EMPLOYEE_CURRENT_SQL = _ctes(*HR_MARTS) + f"""
SELECT employee_id, employee_name, current_department_name AS department_name,
       current_job_title AS job_title, current_manager_name AS manager_name,
       current_location_code AS location_code, employment_type,
       current_salary_amount AS salary_amount, current_bonus_target_pct AS bonus_target_pct,
       current_currency_code AS currency_code, current_job_start_date,
       current_salary_effective_date
FROM {_ACTIVE}"""

VW_HEADCOUNT_BY_DEPARTMENT_SQL = _ctes(*HR_MARTS) + f"""
SELECT current_department_name AS department_name, CAST(count(*) AS BIGINT) AS active_headcount
FROM {_ACTIVE} GROUP BY 1 ORDER BY 1 ASC NULLS LAST"""

_AVG_MICROS = ("((2 * abs(CAST(CAST(sum(current_salary_amount) AS DECIMAL(38,2)) * 100 AS HUGEINT)) * 10000 "
               "+ count(current_salary_amount)) // (2 * count(current_salary_amount)))")
VW_COMPENSATION_CURRENT_SQL = _ctes(*HR_MARTS) + f"""
SELECT current_department_name AS department_name, current_job_family AS job_family,
       CAST(count(*) AS BIGINT) AS employee_count,
       CASE WHEN count(current_salary_amount) = 0 THEN NULL ELSE
         CAST(CAST(sign(sum(current_salary_amount)) * {_AVG_MICROS} AS DECIMAL(38,0))
              * CAST('0.000001' AS DECIMAL(7,6)) AS DECIMAL(16,6)) END AS avg_salary,
       min(current_salary_amount) AS min_salary, max(current_salary_amount) AS max_salary
FROM {_ACTIVE} GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST"""

VW_MANAGER_SPAN_OF_CONTROL_SQL = _ctes(*HR_MARTS) + f"""
SELECT coalesce(current_manager_name, 'UNASSIGNED') AS manager_name,
       CAST(count(*) AS BIGINT) AS direct_report_count
FROM {_ACTIVE} GROUP BY 1 ORDER BY 1 ASC NULLS LAST"""

VW_TENURE_BY_DEPARTMENT_SQL = _ctes(*HR_MARTS) + f"""
SELECT current_department_name AS department_name,
       CAST(avg(datediff('day', hire_date, {AS_OF})) AS DOUBLE) AS avg_tenure_days,
       CAST(count(*) AS BIGINT) AS employee_count
FROM {_ACTIVE} GROUP BY 1 ORDER BY 1 ASC NULLS LAST"""

EMPLOYEE_HISTORY_LOOKUP_SQL = _ctes(EMP_BASE, EMP_HIST) + """
SELECT employee_id, first_name, last_name, is_current FROM emp_hist WHERE employee_id = 'E000000001'"""

ROSTER_DATE = "DATE '2026-12-31'"
ROSTER_AS_OF_SQL = _ctes(*HR_HISTORIES, JOB_EVENTS, JOB_HISTORY) + f"""
SELECT v.employee_id, v.first_name || ' ' || v.last_name AS employee_name, v.employment_type,
       j.department_id, j.department_name, j.job_id, j.job_title, j.manager_name
FROM (SELECT * FROM emp_hist
      WHERE valid_from <= CAST({ROSTER_DATE} AS TIMESTAMP)
        AND CAST({ROSTER_DATE} AS TIMESTAMP) <= valid_to AND is_active) v
LEFT JOIN (SELECT * FROM job_history WHERE valid_from <= {ROSTER_DATE} AND {ROSTER_DATE} <= valid_to) j
  ON v.employee_id = j.employee_id"""

# ------------------------------------------------------------------ finance

V_BUDGET_ITEMS_SQL = f"""
SELECT budget_id, fiscal_year, fiscal_quarter, cost_center_id, account_id, budget_amount,
       actual_amount, currency_code, budget_version, approved_by, approved_date
FROM ({_latest('budget_items_raw', 'budget_id', 'load_ts, raw_sk')})"""

V_COST_CENTERS_SQL = f"""
SELECT cost_center_id, cost_center_name, department_code, division, manager_name, budget_owner,
       active_flag AS is_active
FROM ({_latest('cost_centers_raw', 'cost_center_id', 'load_ts, raw_sk')})"""

V_GL_ACCOUNTS_SQL = f"""
SELECT account_id, account_name, account_type, account_category, parent_account_id,
       normal_balance, active_flag AS is_active
FROM ({_latest('gl_accounts_raw', 'account_id', 'load_ts, raw_sk')})"""

BUDGET_VARIANCE = f"""items AS ({V_BUDGET_ITEMS_SQL}),
centers AS ({V_COST_CENTERS_SQL}),
accounts AS ({V_GL_ACCOUNTS_SQL}),
bwv AS (
  SELECT i.budget_id, i.fiscal_year, i.fiscal_quarter, i.cost_center_id, c.cost_center_name,
         c.division, i.account_id, a.account_name, a.account_type, i.budget_amount,
         i.actual_amount, CAST(i.actual_amount - i.budget_amount AS DECIMAL(19,2)) AS variance_amount,
         {_round_ratio('i.actual_amount - i.budget_amount', 'i.budget_amount')} AS variance_pct,
         i.currency_code, i.budget_version
  FROM items i
  LEFT JOIN centers c ON i.cost_center_id = c.cost_center_id
  LEFT JOIN accounts a ON i.account_id = a.account_id),
cc_dim AS (
  SELECT row_number() OVER (ORDER BY cost_center_id ASC NULLS LAST) AS cost_center_key, *
  FROM centers),
fact AS (
  SELECT b.budget_id, b.fiscal_year, b.fiscal_quarter, k.cost_center_key, b.cost_center_name,
         b.division, b.account_id, b.account_name, b.account_type, b.budget_amount,
         b.actual_amount, b.variance_amount, b.variance_pct, b.currency_code, b.budget_version
  FROM bwv b LEFT JOIN cc_dim k ON b.cost_center_id = k.cost_center_id)"""

V_BUDGET_WITH_VARIANCE_SQL = _ctes(BUDGET_VARIANCE) + "SELECT * FROM bwv"
D_COST_CENTER_SQL = _ctes(BUDGET_VARIANCE) + "SELECT * FROM cc_dim"
F_BUDGET_VARIANCE_SQL = _ctes(BUDGET_VARIANCE) + "SELECT * FROM fact"

VW_BUDGET_VARIANCE_BY_DIVISION_SQL = _ctes(BUDGET_VARIANCE) + f"""
SELECT division, fiscal_year, fiscal_quarter, total_budget, total_actual, total_variance,
       {_round_ratio('total_variance', 'total_budget')} AS variance_pct
FROM (SELECT division, fiscal_year, fiscal_quarter,
             CAST(sum(budget_amount) AS DECIMAL(28,2)) AS total_budget,
             CAST(sum(actual_amount) AS DECIMAL(28,2)) AS total_actual,
             CAST(sum(variance_amount) AS DECIMAL(29,2)) AS total_variance
      FROM fact GROUP BY 1, 2, 3)
ORDER BY fiscal_year DESC NULLS FIRST, fiscal_quarter DESC NULLS FIRST, division ASC NULLS LAST"""

VW_COST_CENTER_SUMMARY_SQL = _ctes(BUDGET_VARIANCE) + """
SELECT d.cost_center_name, d.division, d.budget_owner,
       CAST(sum(f.budget_amount) AS DECIMAL(28,2)) AS total_budget,
       CAST(sum(f.actual_amount) AS DECIMAL(28,2)) AS total_actual,
       CASE WHEN sum(f.variance_amount) > 0 THEN 'OVER'
            WHEN sum(f.variance_amount) < 0 THEN 'UNDER' ELSE 'ON_BUDGET' END AS over_under_budget
FROM fact f JOIN cc_dim d ON f.cost_center_key = d.cost_center_key
GROUP BY 1, 2, 3
ORDER BY d.division ASC NULLS LAST, d.cost_center_name ASC NULLS LAST"""

# ------------------------------------------------------------------ general

CALENDAR_COLS = ("date_key, full_date, day_of_week, day_name, day_of_month, day_of_year, "
                 "week_of_year, month_number, month_name, quarter_number, quarter_name, "
                 "year_number, fiscal_year, fiscal_quarter, is_weekend, is_holiday, holiday_name")
COUNTRY_COLS = ("country_code_iso2, country_code_iso3, country_name, continent, region, "
                "sub_region, currency_code, currency_name")

V_DATE_DIMENSION_SQL = f"""
SELECT {CALENDAR_COLS} FROM ({_latest('date_dimension_raw', 'date_key', 'load_ts, raw_sk')})"""

V_COUNTRY_CODES_SQL = f"""
SELECT {COUNTRY_COLS}, active_flag AS is_active
FROM ({_latest('country_codes_raw', 'country_code_iso2', 'load_ts, raw_sk', 'active_flag')})"""

V_CURRENCY_RATES_LATEST_SQL = f"""
SELECT rate_date, base_currency, target_currency, exchange_rate, source_system
FROM ({_latest('currency_rates_raw', 'rate_date, base_currency, target_currency', 'load_ts, raw_sk')})"""

# 1 / r rounded half away from zero to 8 decimals, with r scaled to an integer of 10^-8 units.
_R_UNITS = "CAST(CAST(exchange_rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT)"
_INVERSE = (f"CASE WHEN exchange_rate IS NULL OR exchange_rate = 0 THEN NULL ELSE "
            f"CAST(CAST(sign({_R_UNITS}) * ((2 * CAST(10000000000000000 AS HUGEINT) + abs({_R_UNITS})) "
            f"// (2 * abs({_R_UNITS}))) AS DECIMAL(38,0)) * CAST('0.00000001' AS DECIMAL(9,8)) "
            f"AS DECIMAL(18,8)) END")

RATES = f"""latest AS ({V_CURRENCY_RATES_LATEST_SQL}),
inverse AS (SELECT *, {_INVERSE} AS inv FROM latest),
both_ways AS (
  SELECT rate_date, base_currency AS from_currency, target_currency AS to_currency,
         exchange_rate AS rate, inv AS inverse_rate, source_system FROM inverse
  UNION ALL
  SELECT rate_date, target_currency, base_currency, inv, exchange_rate, source_system
  FROM inverse
  WHERE base_currency IS NOT NULL AND target_currency IS NOT NULL
    AND base_currency <> target_currency)"""

V_CURRENCY_RATES_WITH_INVERSE_SQL = _ctes(RATES) + "SELECT * FROM both_ways"

D_DATE_SQL = f"""
SELECT {CALENDAR_COLS},
       coalesce(day_of_month = 1, false) AS is_month_start,
       coalesce(day_of_month = dayofmonth(last_day(full_date)), false) AS is_month_end
FROM ({V_DATE_DIMENSION_SQL})"""

# The calendar rule: Sunday = 0, ISO weeks, three-letter names, April fiscal year
# named for the year it ends in.
_RULE_COLUMNS = """CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week, strftime(d, '%a') AS day_name,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(month(d) AS INTEGER) AS month_number,
       strftime(d, '%b') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter_number,
       'Q' || quarter(d) AS quarter_name, CAST(year(d) AS INTEGER) AS year_number,
       CAST(year(d) + CASE WHEN month(d) >= 4 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
       CAST(CASE WHEN month(d) IN (4, 5, 6) THEN 1 WHEN month(d) IN (7, 8, 9) THEN 2
                 WHEN month(d) IN (10, 11, 12) THEN 3 ELSE 4 END AS INTEGER) AS fiscal_quarter,
       dayofweek(d) IN (0, 6) AS is_weekend, false AS is_holiday,
       CAST(NULL AS VARCHAR) AS holiday_name"""

FISCAL_CALENDAR_SQL = f"""
WITH span AS (SELECT min(full_date) AS lo, max(full_date) AS hi FROM date_dimension_raw),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d
         FROM span WHERE lo IS NOT NULL)
SELECT {_RULE_COLUMNS} FROM days"""

_CHECKED = ["date_key", "day_of_week", "day_name", "day_of_month", "day_of_year", "week_of_year",
            "month_number", "month_name", "quarter_number", "quarter_name", "year_number",
            "fiscal_year", "fiscal_quarter", "is_weekend", "is_holiday", "holiday_name"]
_DRIFT = ("list_filter([CASE WHEN g.full_date IS NULL THEN 'full_date' END, "
          + ", ".join(f"CASE WHEN r.{c} IS DISTINCT FROM g.{c} THEN '{c}' END" for c in _CHECKED)
          + "], lambda x: x IS NOT NULL)")

CALENDAR_DRIFT_SQL = f"""
WITH rule AS ({FISCAL_CALENDAR_SQL}),
checked AS (
  SELECT r.raw_sk, r.date_key, r.full_date, r.load_ts, {_DRIFT} AS mismatched_columns
  FROM date_dimension_raw r LEFT JOIN rule g ON r.full_date = g.full_date)
SELECT * FROM checked WHERE len(mismatched_columns) > 0"""

D_COUNTRY_SQL = f"""
SELECT row_number() OVER (ORDER BY country_code_iso2 ASC NULLS LAST) AS country_key, {COUNTRY_COLS}
FROM ({V_COUNTRY_CODES_SQL})"""

VW_COUNTRY_DIRECTORY_SQL = f"""
SELECT country_name, country_code_iso2 AS iso2, continent, region,
       currency_code || ' (' || currency_name || ')' AS currency
FROM ({D_COUNTRY_SQL})
ORDER BY continent ASC NULLS LAST, country_name ASC NULLS LAST"""

VW_CURRENCY_RATES_SUMMARY_SQL = _ctes(RATES) + """
SELECT rate_date, from_currency || '/' || to_currency AS currency_pair, rate, source_system
FROM both_ways
ORDER BY rate_date DESC NULLS FIRST, currency_pair ASC NULLS LAST"""

TOP_K_PREVIEW_SQL = VW_CURRENCY_RATES_SUMMARY_SQL + (
    ", rate ASC NULLS LAST, source_system ASC NULLS LAST LIMIT 10")

CALENDAR = f"""calendar AS ({D_DATE_SQL})"""

HEADCOUNT_BY_MONTH_END_SQL = _ctes(*HR_HISTORIES, JOB_EVENTS, JOB_HISTORY, CALENDAR) + """
SELECT e.month_end_date, j.department_name, CAST(count(*) AS BIGINT) AS active_headcount
FROM (SELECT DISTINCT full_date AS month_end_date FROM calendar
      WHERE is_month_end AND full_date IS NOT NULL) e
JOIN emp_hist v
  ON v.is_active AND v.valid_from <= CAST(e.month_end_date AS TIMESTAMP)
 AND CAST(e.month_end_date AS TIMESTAMP) <= v.valid_to
LEFT JOIN job_history j
  ON j.employee_id = v.employee_id AND j.valid_from <= e.month_end_date
 AND e.month_end_date <= j.valid_to
GROUP BY 1, 2
ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST"""

# Rosters of all month-ends; each is compared with the one before it.
WORKFORCE_MOVEMENTS_SQL = _ctes(*HR_HISTORIES, JOB_EVENTS, JOB_HISTORY, CALENDAR, """ends AS (
  SELECT full_date AS d, lag(full_date) OVER (ORDER BY full_date) AS p
  FROM (SELECT DISTINCT full_date FROM calendar WHERE is_month_end AND full_date IS NOT NULL)),
roster AS (
  SELECT e.d, e.p, v.employee_id, j.department_name
  FROM ends e
  JOIN emp_hist v ON v.is_active AND v.valid_from <= CAST(e.d AS TIMESTAMP) AND CAST(e.d AS TIMESTAMP) <= v.valid_to
  LEFT JOIN job_history j ON j.employee_id = v.employee_id AND j.valid_from <= e.d AND e.d <= j.valid_to),
pairs AS (
  SELECT e.d, now.d IS NOT NULL AS is_now, was.d IS NOT NULL AS was_then, now.department_name AS new_name,
         was.department_name AS old_name
  FROM (SELECT DISTINCT e.d, e.p, r.employee_id FROM ends e JOIN roster r ON r.d IN (e.d, e.p) WHERE e.p IS NOT NULL) e
  LEFT JOIN roster now ON now.d = e.d AND now.employee_id IS NOT DISTINCT FROM e.employee_id
  LEFT JOIN roster was ON was.d = e.p AND was.employee_id IS NOT DISTINCT FROM e.employee_id)""") + """
SELECT d AS month_end_date, department_name, CAST(sum(joined) AS BIGINT) AS joiners, CAST(sum(gone) AS BIGINT) AS leavers,
       CAST(sum(moved_in) AS BIGINT) AS transfers_in, CAST(sum(moved_out) AS BIGINT) AS transfers_out
FROM (SELECT d, new_name AS department_name, CAST(NOT was_then AS INT) AS joined, 0 AS gone,
             CAST(was_then AND new_name IS DISTINCT FROM old_name AS INT) AS moved_in, 0 AS moved_out
      FROM pairs WHERE is_now
      UNION ALL
      SELECT d, old_name, 0, CAST(NOT is_now AS INT), 0, CAST(is_now AND new_name IS DISTINCT FROM old_name AS INT)
      FROM pairs WHERE was_then)
GROUP BY 1, 2 HAVING sum(joined + gone + moved_in + moved_out) > 0"""

ORGANIZATION_HEADCOUNT_SQL = _ctes(*HR_ALL) + """
SELECT manager_employee_id, CAST(count(DISTINCT employee_id) FILTER (WHERE direct) AS BIGINT) AS direct_reports,
       CAST(count(DISTINCT employee_id) AS BIGINT) AS total_reports
FROM (WITH RECURSIVE up AS (
        SELECT DISTINCT employee_id, current_manager_employee_id AS manager_employee_id FROM snapshot
        WHERE is_active AND employee_id IS NOT NULL AND current_manager_employee_id IS NOT NULL
        UNION
        SELECT up.employee_id, s.current_manager_employee_id
        FROM up JOIN snapshot s ON s.employee_id = up.manager_employee_id
        WHERE s.current_manager_employee_id IS NOT NULL)
      SELECT up.*, (employee_id, manager_employee_id) IN (
        SELECT (employee_id, current_manager_employee_id) FROM snapshot WHERE is_active) AS direct
      FROM up WHERE employee_id <> manager_employee_id)
GROUP BY 1"""

EMPLOYEE_COMP_AS_OF_SQL = _ctes(EMP_BASE, EMP_HIST, PAY_EVENTS) + """
SELECT v.employee_id, v.first_name || ' ' || v.last_name AS employee_name, p.salary_amount, p.bonus_target_pct,
       p.currency_code, p.change_reason, p.effective_date AS salary_effective_date
FROM emp_hist v
LEFT JOIN (SELECT * FROM pay_events WHERE effective_date <= DATE '2025-06-30'
           QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC) = 1) p
  ON p.employee_id = v.employee_id
WHERE v.is_active AND v.valid_from <= TIMESTAMP '2025-06-30' AND TIMESTAMP '2025-06-30' <= v.valid_to"""

JOB_HISTORY_AS_OF_CHANGES_SQL = _ctes(*HR_HISTORIES, JOB_EVENTS, JOB_HISTORY) + """
SELECT h.employee_id, h.valid_from, h.department_id, h.department_name, d.department_name AS current_department_name,
       CASE WHEN d.department_id IS NOT NULL THEN
         (h.department_name, h.business_unit, h.cost_center) IS DISTINCT FROM (d.department_name, d.business_unit, d.cost_center)
       END AS department_changed,
       h.job_id, h.job_title, j.job_title AS current_job_title,
       CASE WHEN j.job_id IS NOT NULL THEN
         (h.job_title, h.job_family, h.job_level, h.grade_band) IS DISTINCT FROM (j.job_title, j.job_family, j.job_level, j.grade_band)
       END AS job_changed
FROM job_history h
LEFT JOIN (SELECT * FROM dept_hist WHERE is_current) d ON d.department_id = h.department_id
LEFT JOIN (SELECT * FROM job_hist WHERE is_current) j ON j.job_id = h.job_id"""

ACCOUNT_BUDGET_ROLLUP_SQL = _ctes(BUDGET_VARIANCE) + """
SELECT a.account_id, a.account_name, i.fiscal_year, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(i.budget_amount) AS DECIMAL(28,2)) AS total_budget, CAST(sum(i.actual_amount) AS DECIMAL(28,2)) AS total_actual,
       CAST(sum(i.actual_amount - i.budget_amount) AS DECIMAL(29,2)) AS total_variance
FROM (WITH RECURSIVE up AS (
        SELECT account_id AS below, account_id AS account FROM accounts WHERE account_id IS NOT NULL
        UNION
        SELECT up.below, a.parent_account_id FROM up JOIN accounts a ON a.account_id = up.account
        WHERE a.parent_account_id IS NOT NULL)
      SELECT * FROM up) u
JOIN accounts a ON a.account_id = u.account
JOIN items i ON i.account_id = u.below
GROUP BY 1, 2, 3"""

BUDGET_VARIANCE_BY_ACCOUNT_TYPE_SQL = _ctes(BUDGET_VARIANCE) + f"""
SELECT account_type, fiscal_year, total_budget, total_actual, total_variance,
       {_round_ratio('total_variance', 'total_budget')} AS variance_pct
FROM (SELECT account_type, fiscal_year, CAST(sum(budget_amount) AS DECIMAL(28,2)) AS total_budget,
             CAST(sum(actual_amount) AS DECIMAL(28,2)) AS total_actual,
             CAST(sum(variance_amount) AS DECIMAL(29,2)) AS total_variance
      FROM fact GROUP BY 1, 2)
ORDER BY fiscal_year DESC NULLS FIRST, account_type ASC NULLS LAST"""

# Every earlier quote is tried for each line; direct ones win on equal dates.
BUDGET_IN_REPORTING_CURRENCY_SQL = _ctes(RATES, f"""lines AS (
  SELECT *, CASE WHEN fiscal_quarter BETWEEN 1 AND 4 THEN
    last_day(CAST(make_date(fiscal_year - 1, 4, 1) + to_months(3 * fiscal_quarter - 1) AS DATE)) END AS quarter_end
  FROM ({V_BUDGET_ITEMS_SQL})),
quotes AS (
  SELECT b.*, EXISTS (SELECT 1 FROM latest l WHERE l.rate_date = b.rate_date AND l.base_currency = b.from_currency
                      AND l.target_currency = b.to_currency AND l.exchange_rate = b.rate) AS direct
  FROM both_ways b WHERE b.to_currency = 'QLD' AND b.from_currency <> 'QLD' AND b.rate > 0),
found AS (
  SELECT k.currency_code, k.quarter_end, q.rate_date, q.rate
  FROM (SELECT DISTINCT currency_code, quarter_end FROM lines) k
  JOIN quotes q ON q.from_currency = k.currency_code AND q.rate_date <= k.quarter_end
  QUALIFY row_number() OVER (PARTITION BY k.currency_code, k.quarter_end ORDER BY q.rate_date DESC, q.direct DESC) = 1),
rated AS (
  SELECT l.*, f.rate_date, CASE WHEN l.currency_code = 'QLD' THEN 1 ELSE f.rate END AS used
  FROM lines l LEFT JOIN found f ON f.currency_code = l.currency_code AND f.quarter_end = l.quarter_end)""") + """
SELECT budget_id, fiscal_year, fiscal_quarter, currency_code, rate_date, CAST(used AS DECIMAL(18,8)) AS rate,
       CAST(round(CAST(budget_amount AS DECIMAL(18,2)) * CAST(used AS DECIMAL(18,8)), 2) AS DECIMAL(28,2)) AS budget_converted,
       CAST(round(CAST(actual_amount AS DECIMAL(18,2)) * CAST(used AS DECIMAL(18,8)), 2) AS DECIMAL(28,2)) AS actual_converted
FROM rated"""

UNRESOLVED_REFERENCES_SQL = _ctes(JOB_EVENTS, PAY_EVENTS, f"items AS ({V_BUDGET_ITEMS_SQL})") + "\nUNION ALL\n".join(
    f"""SELECT '{model}' AS model_name, '{column}' AS column_name, {column} AS missing_id, CAST(count(*) AS BIGINT) AS row_count
FROM {rows} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {master} WHERE {key} IS NOT NULL) GROUP BY {column}"""
    for model, rows, column, master, key in [
        ("v_employee_job_events", "job_events", "employee_id", "employees_raw", "employee_id"),
        ("v_employee_job_events", "job_events", "manager_employee_id", "employees_raw", "employee_id"),
        ("v_employee_job_events", "job_events", "job_id", "jobs_raw", "job_id"),
        ("v_employee_job_events", "job_events", "department_id", "departments_raw", "department_id"),
        ("v_compensation_events", "pay_events", "employee_id", "employees_raw", "employee_id"),
        ("v_budget_items", "items", "cost_center_id", "cost_centers_raw", "cost_center_id"),
        ("v_budget_items", "items", "account_id", "gl_accounts_raw", "account_id")])

# Staff active on 2025-06-30, each with a salary in QLD at that day's rate.
PRICED_STAFF = f"""items AS ({V_BUDGET_ITEMS_SQL}),
quotes AS (
  SELECT b.*, EXISTS (SELECT 1 FROM latest l WHERE l.rate_date = b.rate_date AND l.base_currency = b.from_currency
                      AND l.target_currency = b.to_currency AND l.exchange_rate = b.rate) AS direct
  FROM both_ways b WHERE b.to_currency = 'QLD' AND b.from_currency <> 'QLD' AND b.rate > 0),
staff AS (
  SELECT v.employee_id, v.gender, j.cost_center, j.grade_band,
         CAST(round(CAST(p.salary_amount AS DECIMAL(18,2)) * CAST(r.rate AS DECIMAL(18,8)), 2) AS DECIMAL(28,2)) AS salary
  FROM emp_hist v
  LEFT JOIN job_history j ON j.employee_id = v.employee_id AND DATE '2025-06-30' BETWEEN j.valid_from AND j.valid_to
  LEFT JOIN (SELECT * FROM pay_events WHERE effective_date <= DATE '2025-06-30'
             QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC) = 1) p
    ON p.employee_id = v.employee_id
  LEFT JOIN (SELECT from_currency AS currency_code, rate FROM quotes WHERE rate_date <= DATE '2025-06-30'
             QUALIFY row_number() OVER (PARTITION BY from_currency ORDER BY rate_date DESC, direct DESC) = 1
             UNION ALL SELECT 'QLD', 1) r ON r.currency_code = p.currency_code
  WHERE v.is_active AND TIMESTAMP '2025-06-30' BETWEEN v.valid_from AND v.valid_to)"""

PAYROLL_AGAINST_BUDGET_SQL = _ctes(*HR_HISTORIES, JOB_EVENTS, PAY_EVENTS, JOB_HISTORY, RATES, PRICED_STAFF) + f"""
SELECT coalesce(s.id, b.id) AS cost_center_id, c.cost_center_name, coalesce(s.employees, 0) AS employees,
       coalesce(s.unpriced, 0) AS unpriced_employees, s.payroll, b.budget AS personnel_budget, s.payroll - b.budget AS over_budget
FROM (SELECT cost_center AS id, count(*) AS employees, count(*) - count(salary) AS unpriced, sum(salary) AS payroll
      FROM staff GROUP BY 1) s
FULL JOIN (SELECT i.cost_center_id AS id, sum(x.budget_converted) AS budget
           FROM items i JOIN ({BUDGET_IN_REPORTING_CURRENCY_SQL}) x ON x.budget_id IS NOT DISTINCT FROM i.budget_id
           WHERE i.fiscal_year = 2026
             AND i.account_id IN (SELECT account_id FROM ({V_GL_ACCOUNTS_SQL}) WHERE account_category = 'Personnel')
           GROUP BY 1) b ON s.id IS NOT DISTINCT FROM b.id
LEFT JOIN ({V_COST_CENTERS_SQL}) c ON c.cost_center_id = coalesce(s.id, b.id)"""

PAY_GAP_BY_GRADE_SQL = _ctes(*HR_HISTORIES, JOB_EVENTS, PAY_EVENTS, JOB_HISTORY, RATES, PRICED_STAFF, """amounts AS (
  SELECT grade_band, list(salary ORDER BY salary) FILTER (gender = 'F') AS w, list(salary ORDER BY salary) FILTER (gender = 'M') AS m
  FROM staff WHERE gender IN ('F', 'M') AND salary IS NOT NULL GROUP BY 1),
medians AS (
  SELECT grade_band, coalesce(len(w), 0) AS women, coalesce(len(m), 0) AS men,
         CAST((w[(len(w) + 1) // 2] + w[len(w) // 2 + 1]) * CAST('0.5' AS DECIMAL(2,1)) AS DECIMAL(28,3)) AS median_women,
         CAST((m[(len(m) + 1) // 2] + m[len(m) // 2 + 1]) * CAST('0.5' AS DECIMAL(2,1)) AS DECIMAL(28,3)) AS median_men
  FROM amounts)""") + f"""
SELECT *, {_round_ratio('(median_men - median_women) * 10', 'median_men * 10')} AS gap_pct FROM medians"""


def _words(column: str) -> str:
    """Lower-cased words between any white space."""
    return f"list_filter(regexp_split_to_array(lower(coalesce({column}, '')), '[\\s\\x0B\\x{{85}}\\p{{Z}}]+'), lambda x: x <> '')"


# Text columns of the raw tables that carry no personal-data tag.
UNTAGGED_TEXTS = {
    "employees_raw": "raw_row_id employee_id employment_status employment_type",
    "departments_raw": "raw_row_id department_id department_name cost_center business_unit manager_employee_id",
    "jobs_raw": "raw_row_id job_id job_title job_family job_level grade_band",
    "employee_job_events_raw": "raw_row_id employee_id job_id department_id manager_employee_id location_code event_type",
    "compensation_events_raw": "raw_row_id employee_id currency_code change_reason",
    "cost_centers_raw": "raw_row_id cost_center_id cost_center_name department_code division manager_name budget_owner",
    "gl_accounts_raw": "raw_row_id account_id account_name account_type account_category parent_account_id normal_balance",
    "budget_items_raw": "raw_row_id budget_id cost_center_id account_id currency_code budget_version approved_by",
    "date_dimension_raw": "day_name month_name quarter_name holiday_name",
    "country_codes_raw": "country_code_iso2 country_code_iso3 country_name continent region sub_region currency_code currency_name",
    "currency_rates_raw": "raw_row_id base_currency target_currency source_system",
}

UNTAGGED_PERSONAL_DATA_SQL = f"""
WITH people AS (
  SELECT DISTINCT employee_id, value FROM (
    SELECT employee_id, CASE WHEN len(f) > 0 AND len(l) > 0 THEN f || l END AS value
    FROM (SELECT employee_id, {_words('first_name')} AS f, {_words('last_name')} AS l FROM employees_raw)
    UNION ALL SELECT employee_id, {_words('email')} FROM employees_raw)
  WHERE len(value) > 0),
texts AS (""" + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS body, count(*) AS n FROM {table} GROUP BY {column}"
    for table, columns in UNTAGGED_TEXTS.items() for column in columns.split()) + f"""),
placed AS (SELECT *, unnest(range(1, len(w) + 1)) AS i FROM (SELECT *, {_words('body')} AS w FROM texts)),
found AS (
  SELECT DISTINCT p.table_name, p.column_name, p.body, p.n, v.value
  FROM placed p CROSS JOIN (SELECT DISTINCT len(value) AS k FROM people) k
  JOIN (SELECT DISTINCT value FROM people) v ON v.value = p.w[p.i:p.i + k.k - 1])
SELECT table_name, column_name,
       (SELECT CAST(sum(n) AS BIGINT) FROM (SELECT DISTINCT body, n FROM found g
          WHERE g.table_name = f.table_name AND g.column_name = f.column_name)) AS matching_rows,
       count(DISTINCT p.employee_id) AS people_named
FROM found f JOIN people p ON p.value = f.value GROUP BY 1, 2"""

# ------------------------------------------------------------------ operations

MODEL_SQL = {
    "v_employees_base": V_EMPLOYEES_BASE_SQL, "v_departments_base": V_DEPARTMENTS_BASE_SQL,
    "v_jobs_base": V_JOBS_BASE_SQL, "v_employees_history": V_EMPLOYEES_HISTORY_SQL,
    "v_departments_history": V_DEPARTMENTS_HISTORY_SQL, "v_jobs_history": V_JOBS_HISTORY_SQL,
    "v_employees_current": V_EMPLOYEES_CURRENT_SQL,
    "v_departments_current": V_DEPARTMENTS_CURRENT_SQL, "v_jobs_current": V_JOBS_CURRENT_SQL,
    "v_employee_job_events": V_EMPLOYEE_JOB_EVENTS_SQL,
    "v_compensation_events": V_COMPENSATION_EVENTS_SQL,
    "v_employee_job_history": V_EMPLOYEE_JOB_HISTORY_SQL,
    "v_employee_comp_history": V_EMPLOYEE_COMP_HISTORY_SQL,
    "v_employee_current_snapshot": V_EMPLOYEE_CURRENT_SNAPSHOT_SQL,
    "d_department_current": D_DEPARTMENT_CURRENT_SQL, "d_job_current": D_JOB_CURRENT_SQL,
    "d_employee_current": D_EMPLOYEE_CURRENT_SQL,
    "f_employee_job_history": F_EMPLOYEE_JOB_HISTORY_SQL,
    "f_employee_comp_history": F_EMPLOYEE_COMP_HISTORY_SQL,
    "vw_employee_current": VW_EMPLOYEE_CURRENT_SQL,
    "vw_headcount_by_department": VW_HEADCOUNT_BY_DEPARTMENT_SQL,
    "vw_compensation_current": VW_COMPENSATION_CURRENT_SQL,
    "vw_manager_span_of_control": VW_MANAGER_SPAN_OF_CONTROL_SQL,
    "vw_tenure_by_department": VW_TENURE_BY_DEPARTMENT_SQL,
    "v_budget_items": V_BUDGET_ITEMS_SQL, "v_cost_centers": V_COST_CENTERS_SQL,
    "v_gl_accounts": V_GL_ACCOUNTS_SQL, "v_budget_with_variance": V_BUDGET_WITH_VARIANCE_SQL,
    "d_cost_center": D_COST_CENTER_SQL, "f_budget_variance": F_BUDGET_VARIANCE_SQL,
    "vw_budget_variance_by_division": VW_BUDGET_VARIANCE_BY_DIVISION_SQL,
    "vw_cost_center_summary": VW_COST_CENTER_SUMMARY_SQL,
    "v_date_dimension": V_DATE_DIMENSION_SQL, "v_country_codes": V_COUNTRY_CODES_SQL,
    "v_currency_rates_latest": V_CURRENCY_RATES_LATEST_SQL,
    "v_currency_rates_with_inverse": V_CURRENCY_RATES_WITH_INVERSE_SQL,
    "d_date": D_DATE_SQL, "d_country": D_COUNTRY_SQL,
    "vw_country_directory": VW_COUNTRY_DIRECTORY_SQL,
    "vw_currency_rates_summary": VW_CURRENCY_RATES_SUMMARY_SQL,
}

# Objects of each domain and layer, in deployment order.
LAYER_OBJECTS = {
    "HR": {
        "RAW": ["employees_raw", "departments_raw", "jobs_raw", "employee_job_events_raw",
                "compensation_events_raw"],
        "STG": ["v_employees_base", "v_departments_base", "v_jobs_base", "v_employees_history",
                "v_departments_history", "v_jobs_history", "v_employees_current",
                "v_departments_current", "v_jobs_current", "v_employee_job_events",
                "v_compensation_events"],
        "INT": ["v_employee_job_history", "v_employee_comp_history", "v_employee_current_snapshot"],
        "DM": ["d_department_current", "d_job_current", "d_employee_current",
               "f_employee_job_history", "f_employee_comp_history"],
        "RPT": ["vw_employee_current", "vw_headcount_by_department", "vw_compensation_current",
                "vw_manager_span_of_control", "vw_tenure_by_department"],
    },
    "FINANCE": {
        "RAW": ["cost_centers_raw", "gl_accounts_raw", "budget_items_raw"],
        "STG": ["v_budget_items", "v_cost_centers", "v_gl_accounts"],
        "INT": ["v_budget_with_variance"],
        "DM": ["d_cost_center", "f_budget_variance"],
        "RPT": ["vw_budget_variance_by_division", "vw_cost_center_summary"],
    },
    "GENERAL": {
        "RAW": ["date_dimension_raw", "country_codes_raw", "currency_rates_raw"],
        "STG": ["v_date_dimension", "v_country_codes", "v_currency_rates_latest"],
        "INT": ["v_currency_rates_with_inverse"],
        "DM": ["d_date", "d_country"],
        "RPT": ["vw_country_directory", "vw_currency_rates_summary"],
    },
}


def _count(name: str) -> str:
    source = name if name.endswith("_raw") else f"({MODEL_SQL[name]})"
    return f"(SELECT CAST(count(*) AS BIGINT) FROM {source} AS o)"


def _object_counts(domains: tuple[str, ...] = ("HR", "FINANCE", "GENERAL")) -> str:
    rows = [f"SELECT '{d}' AS domain, '{layer}' AS layer, '{name}' AS object_name, "
            f"{'true' if layer in ('RAW', 'DM') else 'false'} AS materialized, "
            f"{_count(name)} AS row_count"
            for d in domains for layer, names in LAYER_OBJECTS[d].items() for name in names]
    return "\nUNION ALL\n".join(rows)


def _ingest(table_checks: list[tuple[str, str]]) -> str:
    rows = [f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, "
            f"CAST(count(*) FILTER (WHERE NOT ({bad})) AS BIGINT) AS rows_appended, "
            f"CAST(count(*) FILTER (WHERE {bad}) AS BIGINT) AS rows_rejected FROM {t}"
            for t, bad in table_checks]
    return "\nUNION ALL\n".join(rows)


def _too_long(*limits: tuple[str, int]) -> str:
    return " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in limits) or "false"


HR_RAW_INGEST_SQL = _ingest([(t, "false") for t in LAYER_OBJECTS["HR"]["RAW"]])
FINANCE_RAW_INGEST_SQL = _ingest([
    ("cost_centers_raw", "false"), ("gl_accounts_raw", "false"),
    ("budget_items_raw", _too_long(("currency_code", 3)))])
GENERAL_RAW_INGEST_SQL = _ingest([
    ("date_dimension_raw", "false"),
    ("country_codes_raw", _too_long(("country_code_iso2", 2), ("country_code_iso3", 3),
                                    ("currency_code", 3))),
    ("currency_rates_raw", _too_long(("base_currency", 3), ("target_currency", 3)))])


def _mart_counts(domain: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{m}' AS table_name, {_count(m)} AS row_count"
        for m in LAYER_OBJECTS[domain]["DM"])


HR_MARTS_REFRESH_SQL = _mart_counts("HR")
FINANCE_MARTS_REFRESH_SQL = _mart_counts("FINANCE")
GENERAL_MARTS_REFRESH_SQL = _mart_counts("GENERAL")

DOMAIN_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {_count(t)} AS rows_source, {_count(t)} AS rows_copy, "
    f"true AS identical" for t in LAYER_OBJECTS["HR"]["RAW"])

LAYER_AUDIT_SQL = f"""
SELECT domain, layer, CAST(count(*) AS INTEGER) AS object_count,
       CAST(sum(row_count) AS BIGINT) AS row_count
FROM ({_object_counts()}) GROUP BY 1, 2"""

DOMAIN_DEPLOY_SQL = f"""
SELECT layer, object_name, materialized, row_count FROM ({_object_counts(("HR",))})"""

ACCESS = """edges AS (
  SELECT DISTINCT grantee_role AS role, granted_role AS inherits FROM role_grants
  WHERE grant_kind = 'ROLE' AND grantee_role IS NOT NULL AND granted_role IS NOT NULL),
roles AS (
  SELECT grantee_role AS role FROM role_grants WHERE grantee_role IS NOT NULL
  UNION SELECT inherits FROM edges),
reach AS (
  WITH RECURSIVE r(role, inherits) AS (
    SELECT role, role FROM roles
    UNION
    SELECT r.role, e.inherits FROM r JOIN edges e ON r.inherits = e.role)
  SELECT * FROM r),
readable AS (
  SELECT DISTINCT r.role, g.environment, g.domain, g.layer
  FROM reach r JOIN role_grants g ON g.grantee_role = r.inherits
  WHERE g.grant_kind = 'SCHEMA' AND g.environment IS NOT NULL AND g.domain IS NOT NULL
    AND g.layer IS NOT NULL),
levels AS (
  SELECT r.role, g.environment, g.domain,
         max(CASE g.pii_level WHEN 'FULL' THEN 2 WHEN 'PARTIAL' THEN 1 WHEN 'NONE' THEN 0 END) AS rnk
  FROM reach r JOIN role_grants g ON g.grantee_role = r.inherits
  WHERE g.grant_kind = 'PII' AND g.environment IS NOT NULL AND g.domain IS NOT NULL
    AND g.pii_level IN ('FULL', 'PARTIAL', 'NONE')
  GROUP BY 1, 2, 3),
access AS (
  SELECT a.role, a.environment, a.domain, a.layer,
         CASE l.rnk WHEN 2 THEN 'FULL' WHEN 1 THEN 'PARTIAL' ELSE 'NONE' END AS pii_level
  FROM readable a LEFT JOIN levels l USING (role, environment, domain))"""

EFFECTIVE_ACCESS_SQL = _ctes(ACCESS) + "SELECT * FROM access"

PUBLISH_ROLE = ("PROD_HR_MANAGER", "PROD")
PUBLISH_FOR_ROLE_SQL = _ctes(ACCESS) + f"""
SELECT o.object_name AS table_name, o.domain, o.layer, o.row_count
FROM ({_object_counts()}) o
JOIN (SELECT * FROM access WHERE role = '{PUBLISH_ROLE[0]}' AND environment = '{PUBLISH_ROLE[1]}') a
  ON a.domain = o.domain AND a.layer = o.layer"""


def _mask_partial(col: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE substring({col}, 1, 1) || '***' END"


MASK_COLUMNS_SQL = f"""
SELECT raw_sk, raw_row_id, employee_id, {_mask_partial('first_name')} AS first_name,
       {_mask_partial('last_name')} AS last_name, CAST(NULL AS VARCHAR) AS gender,
       CAST(NULL AS VARCHAR) AS ethnicity, CAST(NULL AS DATE) AS date_of_birth, hire_date,
       termination_date, employment_status, employment_type, {_mask_partial('email')} AS email,
       src_updated_at, load_ts
FROM employees_raw"""
