"""The model graph of one warehouse: raw tables in, every model out.

A ``Warehouse`` reads raw tables from a root and builds each model once per
instance (the DataFrame plan, not its data), so models shared by several marts
share one plan.  Dimensions with surrogate keys are stored when built, which
also lets every dependent reuse them without recomputation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import finance, general, hr
from tidemark.sources.raw import Locator, flat_layout, read_raw, read_role_grants
from tidemark.sources.schemas import DOMAIN_TABLES, FINANCE, GENERAL, HR
from tidemark.sources.store import at_once, stored_once


class Warehouse:
    """Models of all three domains over the raw tables found by ``locate``."""

    def __init__(self, spark: SparkSession, root: str, *, locate: Locator | None = None,
                 as_of: dt.date | str = hr.DEFAULT_AS_OF,
                 raw_override: dict[str, DataFrame] | None = None) -> None:
        self.spark = spark
        self.root = root
        self.locate = locate or flat_layout(root)
        self.as_of = as_of
        self._raw: dict[str, DataFrame] = dict(raw_override or {})
        self._stored: set[str] = set()

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = read_raw(self.spark, self.locate(table), table)
        return self._raw[table]

    def role_grants(self) -> DataFrame:
        return read_role_grants(self.spark, self.locate("role_grants"))

    # ------------------------------------------------------------ HR staging
    @cached_property
    def v_employees_base(self) -> DataFrame:
        return hr.v_employees_base(self.raw("employees_raw"))

    @cached_property
    def v_departments_base(self) -> DataFrame:
        return hr.v_departments_base(self.raw("departments_raw"))

    @cached_property
    def v_jobs_base(self) -> DataFrame:
        return hr.v_jobs_base(self.raw("jobs_raw"))

    @cached_property
    def v_employees_history(self) -> DataFrame:
        return hr.v_employees_history(self.raw("employees_raw"))

    @cached_property
    def employees_history_next_change(self) -> DataFrame:
        return hr.v_employees_history(self.raw("employees_raw"), close_on="next_change")

    @cached_property
    def v_departments_history(self) -> DataFrame:
        return hr.v_departments_history(self.raw("departments_raw"))

    @cached_property
    def v_jobs_history(self) -> DataFrame:
        return hr.v_jobs_history(self.raw("jobs_raw"))

    @cached_property
    def v_employees_current(self) -> DataFrame:
        return hr.current_versions(self.v_employees_history)

    @cached_property
    def v_departments_current(self) -> DataFrame:
        return hr.current_versions(self.v_departments_history)

    @cached_property
    def v_jobs_current(self) -> DataFrame:
        return hr.current_versions(self.v_jobs_history)

    @cached_property
    def v_employee_job_events(self) -> DataFrame:
        return hr.v_employee_job_events(self.raw("employee_job_events_raw"))

    @cached_property
    def v_compensation_events(self) -> DataFrame:
        return hr.v_compensation_events(self.raw("compensation_events_raw"))

    # ------------------------------------------------------------ HR integration
    @cached_property
    def v_employee_job_history(self) -> DataFrame:
        return hr.v_employee_job_history(self.v_employee_job_events, self.v_employees_history,
                                         self.v_departments_history, self.v_jobs_history)

    @cached_property
    def v_employee_comp_history(self) -> DataFrame:
        return hr.v_employee_comp_history(self.v_compensation_events, self.v_employees_history)

    @cached_property
    def v_employee_current_snapshot(self) -> DataFrame:
        return hr.v_employee_current_snapshot(self.v_employees_current,
                                              self.v_employee_job_history,
                                              self.v_employee_comp_history)

    # ------------------------------------------------------------ HR marts
    @cached_property
    def d_department_current(self) -> DataFrame:
        return hr.d_department_current(self.v_departments_current)

    @cached_property
    def d_job_current(self) -> DataFrame:
        return hr.d_job_current(self.v_jobs_current)

    @cached_property
    def d_employee_current(self) -> DataFrame:
        return hr.d_employee_current(self.v_employee_current_snapshot, self.d_department_current,
                                     self.d_job_current, self.as_of)

    @cached_property
    def f_employee_job_history(self) -> DataFrame:
        self.store_histories()  # the employee dimension needs them too
        return hr.f_employee_job_history(self.v_employee_job_history, self.d_employee_current,
                                         self.d_department_current, self.d_job_current)

    @cached_property
    def f_employee_comp_history(self) -> DataFrame:
        self.store_histories()
        return hr.f_employee_comp_history(self.v_employee_comp_history, self.d_employee_current)

    # ------------------------------------------------------------ HR reports
    @cached_property
    def vw_employee_current(self) -> DataFrame:
        return hr.vw_employee_current(self.d_employee_current)

    @cached_property
    def vw_headcount_by_department(self) -> DataFrame:
        return hr.vw_headcount_by_department(self.d_employee_current)

    @cached_property
    def vw_compensation_current(self) -> DataFrame:
        return hr.vw_compensation_current(self.d_employee_current)

    @cached_property
    def vw_manager_span_of_control(self) -> DataFrame:
        return hr.vw_manager_span_of_control(self.d_employee_current)

    @cached_property
    def vw_tenure_by_department(self) -> DataFrame:
        return hr.vw_tenure_by_department(self.d_employee_current, self.as_of)

    # ------------------------------------------------------------ finance
    @cached_property
    def v_budget_items(self) -> DataFrame:
        return finance.v_budget_items(self.raw("budget_items_raw"))

    @cached_property
    def v_cost_centers(self) -> DataFrame:
        return finance.v_cost_centers(self.raw("cost_centers_raw"))

    @cached_property
    def v_gl_accounts(self) -> DataFrame:
        return finance.v_gl_accounts(self.raw("gl_accounts_raw"))

    @cached_property
    def v_budget_with_variance(self) -> DataFrame:
        return finance.v_budget_with_variance(self.v_budget_items, self.v_cost_centers,
                                              self.v_gl_accounts)

    @cached_property
    def d_cost_center(self) -> DataFrame:
        return finance.d_cost_center(self.v_cost_centers)

    @cached_property
    def f_budget_variance(self) -> DataFrame:
        return finance.f_budget_variance(self.v_budget_with_variance, self.d_cost_center)

    @cached_property
    def vw_budget_variance_by_division(self) -> DataFrame:
        return finance.vw_budget_variance_by_division(self.f_budget_variance)

    @cached_property
    def vw_cost_center_summary(self) -> DataFrame:
        return finance.vw_cost_center_summary(self.f_budget_variance, self.d_cost_center)

    # ------------------------------------------------------------ general
    @cached_property
    def v_date_dimension(self) -> DataFrame:
        return general.v_date_dimension(self.raw("date_dimension_raw"))

    @cached_property
    def v_country_codes(self) -> DataFrame:
        return general.v_country_codes(self.raw("country_codes_raw"))

    @cached_property
    def v_currency_rates_latest(self) -> DataFrame:
        return general.v_currency_rates_latest(self.raw("currency_rates_raw"))

    @cached_property
    def v_currency_rates_with_inverse(self) -> DataFrame:
        return general.v_currency_rates_with_inverse(self.v_currency_rates_latest)

    @cached_property
    def d_date(self) -> DataFrame:
        return general.d_date(self.v_date_dimension)

    @cached_property
    def generated_calendar(self) -> DataFrame:
        return general.generated_calendar(self.raw("date_dimension_raw"))

    @cached_property
    def calendar_drift(self) -> DataFrame:
        return general.calendar_drift(self.raw("date_dimension_raw"), self.generated_calendar)

    @cached_property
    def d_country(self) -> DataFrame:
        return general.d_country(self.v_country_codes)

    @cached_property
    def vw_country_directory(self) -> DataFrame:
        return general.vw_country_directory(self.d_country)

    @cached_property
    def vw_currency_rates_summary(self) -> DataFrame:
        return general.vw_currency_rates_summary(self.v_currency_rates_with_inverse)

    # ------------------------------------------------------------ catalog
    def store_models(self, names: Iterable[str]) -> None:
        """Build each of these models once, unless it is stored. Every model built from now on reads their files.

        They are built side by side, so none of them reads the files of another.
        """
        models = {name: self.model(name) for name in names if name not in self._stored}
        stored = at_once(self.spark, [partial(stored_once, df, name) for name, df in models.items()])
        self.__dict__.update(zip(models, stored))
        self._stored.update(models)

    def store_histories(self, with_events: bool = False) -> None:
        """Build the HR histories and intervals once, and the events too for jobs that also read these on their own."""
        self.store_models((*EVENTS, *HISTORIES) if with_events else HISTORIES)
        self.store_models(INTERVALS)

    def model(self, name: str) -> DataFrame:
        """A model or raw table by name."""
        if name in TABLE_NAMES:
            return self.raw(name)
        return getattr(self, name)


EVENTS = ("v_employee_job_events", "v_compensation_events")
HISTORIES = ("v_employees_history", "v_departments_history", "v_jobs_history")
INTERVALS = ("v_employee_job_history", "v_employee_comp_history")  # they look names up in the histories
# Models of the other domains that several others build on.
SHARED = ("v_budget_with_variance", "v_currency_rates_latest")
TABLE_NAMES = {t for tables in DOMAIN_TABLES.values() for t in tables}

# Objects of every domain and layer, as deployed and audited.
LAYERS = ("RAW", "STG", "INT", "DM", "RPT")
OBJECTS: dict[str, dict[str, tuple[str, ...]]] = {
    HR: {
        "RAW": DOMAIN_TABLES[HR],
        "STG": ("v_employees_base", "v_departments_base", "v_jobs_base", "v_employees_history",
                "v_departments_history", "v_jobs_history", "v_employees_current",
                "v_departments_current", "v_jobs_current", "v_employee_job_events",
                "v_compensation_events"),
        "INT": ("v_employee_job_history", "v_employee_comp_history",
                "v_employee_current_snapshot"),
        "DM": ("d_department_current", "d_job_current", "d_employee_current",
               "f_employee_job_history", "f_employee_comp_history"),
        "RPT": ("vw_employee_current", "vw_headcount_by_department", "vw_compensation_current",
                "vw_manager_span_of_control", "vw_tenure_by_department"),
    },
    FINANCE: {
        "RAW": DOMAIN_TABLES[FINANCE],
        "STG": ("v_budget_items", "v_cost_centers", "v_gl_accounts"),
        "INT": ("v_budget_with_variance",),
        "DM": ("d_cost_center", "f_budget_variance"),
        "RPT": ("vw_budget_variance_by_division", "vw_cost_center_summary"),
    },
    GENERAL: {
        "RAW": DOMAIN_TABLES[GENERAL],
        "STG": ("v_date_dimension", "v_country_codes", "v_currency_rates_latest"),
        "INT": ("v_currency_rates_with_inverse",),
        "DM": ("d_date", "d_country"),
        "RPT": ("vw_country_directory", "vw_currency_rates_summary"),
    },
}

MARTS: dict[str, tuple[str, ...]] = {domain: OBJECTS[domain]["DM"] for domain in OBJECTS}
