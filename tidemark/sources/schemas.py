"""Declared schemas of the raw landing tables, and the domain each belongs to.

Raw tables carry no key, uniqueness or not-null constraint; uniqueness comes from
deduplication in staging.  Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(5,2)": T.DecimalType(5, 2),
    "decimal(12,2)": T.DecimalType(12, 2),
    "decimal(18,2)": T.DecimalType(18, 2),
    "decimal(18,8)": T.DecimalType(18, 8),
}


def _schema(*columns: tuple[str, str]) -> T.StructType:
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in columns])


_AUDIT = (("src_updated_at", "timestamp_ntz"), ("load_ts", "timestamp_ntz"))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "employees_raw": _schema(
        ("raw_sk", "bigint"), ("raw_row_id", "string"), ("employee_id", "string"),
        ("first_name", "string"), ("last_name", "string"), ("gender", "string"),
        ("ethnicity", "string"), ("date_of_birth", "date"), ("hire_date", "date"),
        ("termination_date", "date"), ("employment_status", "string"),
        ("employment_type", "string"), ("email", "string"), *_AUDIT),
    "departments_raw": _schema(
        ("raw_sk", "bigint"), ("raw_row_id", "string"), ("department_id", "string"),
        ("department_name", "string"), ("cost_center", "string"), ("business_unit", "string"),
        ("manager_employee_id", "string"), ("active_flag", "boolean"), *_AUDIT),
    "jobs_raw": _schema(
        ("raw_sk", "bigint"), ("raw_row_id", "string"), ("job_id", "string"),
        ("job_title", "string"), ("job_family", "string"), ("job_level", "string"),
        ("exempt_flag", "boolean"), ("grade_band", "string"),
        ("fte_standard_hours", "decimal(5,2)"), *_AUDIT),
    "employee_job_events_raw": _schema(
        ("raw_sk", "bigint"), ("raw_row_id", "string"), ("employee_id", "string"),
        ("effective_date", "date"), ("job_id", "string"), ("department_id", "string"),
        ("manager_employee_id", "string"), ("location_code", "string"),
        ("event_type", "string"), *_AUDIT),
    "compensation_events_raw": _schema(
        ("raw_sk", "bigint"), ("raw_row_id", "string"), ("employee_id", "string"),
        ("effective_date", "date"), ("salary_amount", "decimal(12,2)"),
        ("bonus_target_pct", "decimal(5,2)"), ("currency_code", "string"),
        ("change_reason", "string"), *_AUDIT),
    "cost_centers_raw": _schema(
        ("raw_sk", "bigint"), ("raw_row_id", "string"), ("cost_center_id", "string"),
        ("cost_center_name", "string"), ("department_code", "string"), ("division", "string"),
        ("manager_name", "string"), ("budget_owner", "string"), ("active_flag", "boolean"),
        *_AUDIT),
    "gl_accounts_raw": _schema(
        ("raw_sk", "bigint"), ("raw_row_id", "string"), ("account_id", "string"),
        ("account_name", "string"), ("account_type", "string"), ("account_category", "string"),
        ("parent_account_id", "string"), ("normal_balance", "string"),
        ("active_flag", "boolean"), *_AUDIT),
    "budget_items_raw": _schema(
        ("raw_sk", "bigint"), ("raw_row_id", "string"), ("budget_id", "string"),
        ("fiscal_year", "int"), ("fiscal_quarter", "int"), ("cost_center_id", "string"),
        ("account_id", "string"), ("budget_amount", "decimal(18,2)"),
        ("actual_amount", "decimal(18,2)"), ("currency_code", "string"),
        ("budget_version", "string"), ("approved_by", "string"), ("approved_date", "date"),
        *_AUDIT),
    "date_dimension_raw": _schema(
        ("raw_sk", "bigint"), ("date_key", "int"), ("full_date", "date"),
        ("day_of_week", "int"), ("day_name", "string"), ("day_of_month", "int"),
        ("day_of_year", "int"), ("week_of_year", "int"), ("month_number", "int"),
        ("month_name", "string"), ("quarter_number", "int"), ("quarter_name", "string"),
        ("year_number", "int"), ("fiscal_year", "int"), ("fiscal_quarter", "int"),
        ("is_weekend", "boolean"), ("is_holiday", "boolean"), ("holiday_name", "string"),
        ("load_ts", "timestamp_ntz")),
    "country_codes_raw": _schema(
        ("raw_sk", "bigint"), ("country_code_iso2", "string"), ("country_code_iso3", "string"),
        ("country_name", "string"), ("continent", "string"), ("region", "string"),
        ("sub_region", "string"), ("currency_code", "string"), ("currency_name", "string"),
        ("active_flag", "boolean"), *_AUDIT),
    "currency_rates_raw": _schema(
        ("raw_sk", "bigint"), ("raw_row_id", "string"), ("rate_date", "date"),
        ("base_currency", "string"), ("target_currency", "string"),
        ("exchange_rate", "decimal(18,8)"), ("source_system", "string"), *_AUDIT),
}

ROLE_GRANTS_SCHEMA = _schema(
    ("grant_id", "bigint"), ("environment", "string"), ("domain", "string"),
    ("grantee_role", "string"), ("grant_kind", "string"), ("granted_role", "string"),
    ("layer", "string"), ("pii_level", "string"), ("granted_at", "timestamp_ntz"))

HR = "HR"
FINANCE = "FINANCE"
GENERAL = "GENERAL"
DOMAINS = (HR, FINANCE, GENERAL)

DOMAIN_TABLES: dict[str, tuple[str, ...]] = {
    HR: ("employees_raw", "departments_raw", "jobs_raw", "employee_job_events_raw",
         "compensation_events_raw"),
    FINANCE: ("cost_centers_raw", "gl_accounts_raw", "budget_items_raw"),
    GENERAL: ("date_dimension_raw", "country_codes_raw", "currency_rates_raw"),
}

TABLE_DOMAIN = {table: domain for domain, tables in DOMAIN_TABLES.items() for table in tables}

# Business key of each raw table, as staging groups it.
BUSINESS_KEYS: dict[str, tuple[str, ...]] = {
    "employees_raw": ("employee_id",),
    "departments_raw": ("department_id",),
    "jobs_raw": ("job_id",),
    "employee_job_events_raw": ("employee_id", "effective_date"),
    "compensation_events_raw": ("employee_id", "effective_date"),
    "cost_centers_raw": ("cost_center_id",),
    "gl_accounts_raw": ("account_id",),
    "budget_items_raw": ("budget_id",),
    "date_dimension_raw": ("date_key",),
    "country_codes_raw": ("country_code_iso2",),
    "currency_rates_raw": ("rate_date", "base_currency", "target_currency"),
}

# Declared character limits (white space counted); other text columns are unbounded.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "budget_items_raw": {"currency_code": 3},
    "country_codes_raw": {"country_code_iso2": 2, "country_code_iso3": 3, "currency_code": 3},
    "currency_rates_raw": {"base_currency": 3, "target_currency": 3},
}
