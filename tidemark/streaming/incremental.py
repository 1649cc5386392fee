"""Incremental maintenance of the HR marts and histories.

A batch of new raw rows changes only some employees' rows.  Those employees are
rebuilt from their whole raw history (unchanged records and replays decide
version boundaries, so partial rebuilds from history alone would be wrong); all
other rows are taken from the stored marts.  Dimensions of departments and jobs
are small and rebuilt whole, and surrogate keys are renumbered over the merged
rows because keys are positions.  The result equals a full rebuild.

Affected employees are those with new employee, job-event or pay-event rows,
plus every employee whose job events name a department, job or manager that
has new rows.  Rows without an employee id are always rebuilt, since they belong
to nobody whose changes could be told apart.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import hr
from tidemark.plans.warehouse import MARTS, Warehouse
from tidemark.sources.raw import deployed_layout, raw_table_base, read_raw
from tidemark.sources.schemas import DOMAIN_TABLES, HR
from tidemark.sources.store import append_version, at_once, publish_version, read_current, stored_once

HR_TABLES = DOMAIN_TABLES[HR]
JOB_FACT_INPUT = [
    "employee_id", "employee_name", "valid_from", "valid_to", "job_id", "job_title",
    "job_family", "job_level", "grade_band", "department_id", "department_name",
    "business_unit", "cost_center", "manager_employee_id", "manager_name", "location_code",
    "event_type", "is_current_job",
]
COMP_FACT_INPUT = [
    "employee_id", "employee_name", "valid_from", "valid_to", "salary_amount",
    "bonus_target_pct", "currency_code", "change_reason", "is_current_comp",
]


def _ids(df: DataFrame, col: str = "employee_id") -> DataFrame:
    return df.select(F.col(col).alias("_id"))


def _union_ids(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).distinct()


def keep_ids(df: DataFrame, ids: DataFrame, col: str = "employee_id") -> DataFrame:
    """Rows whose ``col`` is NULL or among the distinct ``ids``.

    The join is on plain equality, so its shuffle by ``col`` also serves later windows over ``col``.
    """
    marked = df.join(ids.where(F.col("_id").isNotNull()), df[col] == ids["_id"], "left")
    return marked.where(F.col("_id").isNotNull() | df[col].isNull()).drop("_id")


def drop_ids(df: DataFrame, ids: DataFrame, col: str = "employee_id") -> DataFrame:
    """The other rows: those whose ``col`` is neither NULL nor among ``ids``."""
    return df.where(F.col(col).isNotNull()).join(ids, df[col] == ids["_id"], "left_anti")


def affected_employees(full_raw: Mapping[str, DataFrame],
                       batch: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct ``_id`` of every employee whose mart rows a batch can change."""
    events = full_raw["employee_job_events_raw"]
    changed_people = _ids(batch["employees_raw"])
    direct = [changed_people, _ids(batch["employee_job_events_raw"]),
              _ids(batch["compensation_events_raw"])]
    via = [
        _ids(events.join(batch["departments_raw"].select("department_id"), "department_id",
                         "left_semi")),
        _ids(events.join(batch["jobs_raw"].select("job_id"), "job_id", "left_semi")),
        _ids(events.join(changed_people.withColumnRenamed("_id", "manager_employee_id"),
                         "manager_employee_id", "left_semi")),
    ]
    return _union_ids(direct + via)


def _scoped_warehouse(spark: SparkSession, full_raw: Mapping[str, DataFrame], affected: DataFrame,
                      as_of: dt.date | str) -> Warehouse:
    """Models over the affected employees' raw rows, their managers' employee rows and
    all department and job rows."""
    events = keep_ids(full_raw["employee_job_events_raw"], affected)
    managers = _ids(events, "manager_employee_id")
    people = _union_ids([affected, managers])
    scoped = {
        "employees_raw": keep_ids(full_raw["employees_raw"], people),
        "departments_raw": full_raw["departments_raw"],
        "jobs_raw": full_raw["jobs_raw"],
        "employee_job_events_raw": events,
        "compensation_events_raw": keep_ids(full_raw["compensation_events_raw"], affected),
    }
    return Warehouse(spark, "", as_of=as_of, raw_override=scoped)


def refresh_hr_marts(spark: SparkSession, full_raw: Mapping[str, DataFrame],
                     batch: Mapping[str, DataFrame], stored: Mapping[str, DataFrame],
                     as_of: dt.date | str) -> dict[str, DataFrame]:
    """The five HR marts after ``batch``, from the stored marts and the full raw tables."""
    affected = stored_once(affected_employees(full_raw, batch), "affected")
    scoped = _scoped_warehouse(spark, full_raw, affected, as_of)
    scoped.store_histories()

    snapshot = drop_ids(stored["d_employee_current"], affected).select(
        *hr.SNAPSHOT_COLUMNS).unionByName(
        keep_ids(scoped.v_employee_current_snapshot, affected).select(*hr.SNAPSHOT_COLUMNS))
    department_dim = scoped.d_department_current
    job_dim = scoped.d_job_current
    employee_dim = hr.d_employee_current(snapshot, department_dim, job_dim, as_of)

    # Stored fact rows repeat an interval once per dimension row of its
    # employee; one copy per (employee, start) is the interval itself.
    job_intervals = (drop_ids(stored["f_employee_job_history"], affected)
                     .dropDuplicates(["employee_id", "valid_from"]).select(*JOB_FACT_INPUT)
                     .unionByName(scoped.v_employee_job_history.select(*JOB_FACT_INPUT)))
    pay_intervals = (drop_ids(stored["f_employee_comp_history"], affected)
                     .dropDuplicates(["employee_id", "valid_from"]).select(*COMP_FACT_INPUT)
                     .unionByName(scoped.v_employee_comp_history.select(*COMP_FACT_INPUT)))
    return {
        "d_department_current": department_dim,
        "d_job_current": job_dim,
        "d_employee_current": employee_dim,
        "f_employee_job_history": hr.f_employee_job_history(job_intervals, employee_dim,
                                                            department_dim, job_dim),
        "f_employee_comp_history": hr.f_employee_comp_history(pay_intervals, employee_dim),
    }


def current_raw(spark: SparkSession, warehouse_root: str) -> dict[str, DataFrame]:
    """The HR raw tables of a deployed warehouse, as currently committed."""
    locate = deployed_layout(spark, warehouse_root)
    return {t: read_raw(spark, locate(t), t) for t in HR_TABLES}


def append_raw(spark: SparkSession, warehouse_root: str, batch: Mapping[str, DataFrame]) -> None:
    """Add batch rows to each deployed HR raw table."""
    at_once(spark, [partial(append_version, spark, raw_table_base(warehouse_root, table), {table: rows})
                    for table, rows in batch.items()])


def apply_hr_batch(spark: SparkSession, warehouse_root: str, batch: Mapping[str, DataFrame],
                   as_of: dt.date | str = hr.DEFAULT_AS_OF) -> dict[str, int]:
    """Append a batch of HR raw rows and bring the stored HR marts up to date.

    The new marts are published together as one version; readers keep the
    previous version until then.  Returns the stored row counts.
    """
    marts_base = f"{warehouse_root.rstrip('/')}/{HR}/DM/"
    stored = {name: read_current(spark, marts_base, name) for name in MARTS[HR]}
    batch = {t: stored_once(rows, f"batch-{t}") for t, rows in batch.items()}
    append_raw(spark, warehouse_root, batch)
    marts = refresh_hr_marts(spark, current_raw(spark, warehouse_root), batch, stored, as_of)
    _, counts = publish_version(spark, marts_base, marts)
    return counts


# ------------------------------------------------------------------ late arrivals

HISTORY_TABLES = ("v_employees_history", "v_employee_job_history", "v_employee_comp_history")


def restate_histories(spark: SparkSession, full_raw: Mapping[str, DataFrame],
                      late: Mapping[str, DataFrame],
                      stored: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Employee history and job and pay intervals after late rows land at their source time.

    A late employee record re-cuts that employee's versions, however old; it
    also changes the names seen by the employee's own intervals and by the
    intervals of staff whose events name them as manager.  A late job or pay
    event re-cuts its employee's intervals.  Only those employees are rebuilt.
    """
    whole = Warehouse(spark, "", raw_override=dict(full_raw))
    late_people = stored_once(_union_ids([_ids(late["employees_raw"])]), "late-people")
    events = full_raw["employee_job_events_raw"]

    employees_history = stored_once(drop_ids(stored["v_employees_history"], late_people).unionByName(
        hr.v_employees_history(keep_ids(full_raw["employees_raw"], late_people))), "v_employees_history")

    job_affected = _union_ids([
        late_people, _ids(late["employee_job_events_raw"]),
        _ids(events.join(late_people.withColumnRenamed("_id", "manager_employee_id"),
                         "manager_employee_id", "left_semi")),
    ])
    job_events = hr.v_employee_job_events(keep_ids(events, job_affected))
    job_history = drop_ids(stored["v_employee_job_history"], job_affected).unionByName(
        hr.v_employee_job_history(job_events, employees_history, whole.v_departments_history,
                                  whole.v_jobs_history))

    pay_affected = _union_ids([late_people, _ids(late["compensation_events_raw"])])
    pay_events = hr.v_compensation_events(
        keep_ids(full_raw["compensation_events_raw"], pay_affected))
    pay_history = drop_ids(stored["v_employee_comp_history"], pay_affected).unionByName(
        hr.v_employee_comp_history(pay_events, employees_history))
    return {"v_employees_history": employees_history,
            "v_employee_job_history": job_history,
            "v_employee_comp_history": pay_history}


def apply_late_rows(spark: SparkSession, warehouse_root: str,
                    late: Mapping[str, DataFrame]) -> dict[str, int]:
    """Append late HR rows and restate the stored histories as one new version."""
    base = f"{warehouse_root.rstrip('/')}/{HR}/STG/histories/"
    stored = {name: read_current(spark, base, name) for name in HISTORY_TABLES}
    late = {t: stored_once(rows, f"late-{t}") for t, rows in late.items()}
    append_raw(spark, warehouse_root, late)
    full = current_raw(spark, warehouse_root)
    batch = {t: late.get(t, full[t].limit(0)) for t in HR_TABLES}
    restated = restate_histories(spark, full, batch, stored)
    _, counts = publish_version(spark, base, restated)
    return counts


def store_histories(spark: SparkSession, warehouse_root: str) -> dict[str, int]:
    """Build and store the three HR histories from the deployed raw tables."""
    whole = Warehouse(spark, "", raw_override=current_raw(spark, warehouse_root))
    whole.store_models(["v_employees_history"])  # the intervals look names up in it
    base = f"{warehouse_root.rstrip('/')}/{HR}/STG/histories/"
    _, counts = publish_version(spark, base, {name: whole.model(name) for name in HISTORY_TABLES})
    return counts


def read_histories(spark: SparkSession, warehouse_root: str, name: str) -> DataFrame:
    return read_current(spark, f"{warehouse_root.rstrip('/')}/{HR}/STG/histories/", name)
