"""Headcounts as they were known at each month-end, beside what is known now.

A month-end's published figures rest on the rows loaded by then. Rebuilding every history for every
month-end would repeat all rows for all months. Instead each row gets the first month-end at which it counts:
it has arrived, and its change has happened. From then on it stays known, so the state at a month-end is a
running maximum over these positions, and an employee needs a few rows a month at most.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.exprs import minus_one_second
from tidemark.operators.calendar import dates_before
from tidemark.operators.history import scd2_history
from tidemark.operators.temporal import point_in_time_join
from tidemark.plans.hr import (
    EVENT_ORDER,
    departments_changes,
    employees_changes,
    midnights_before,
    midnights_until,
    spans_in_departments,
    staff_at_ends,
)


def _arrived(ends: list[dt.date]) -> Column:
    """Position of the first month-end by whose close a row was loaded; 0 without a load time."""
    return dates_before(ends, F.to_date("load_ts"))


def _ranked(columns: Sequence[str]) -> list[Column]:
    """Fields that compare like the columns in order, with NULL as the highest value."""
    return [field for c in columns for field in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c))]


def known_active_spans(employees_raw: DataFrame, ends: list[dt.date]) -> DataFrame:
    """Month-ends at which each employee was known to be active, as spans ``_from`` to ``_to``.

    The version in force is the latest known record, unless it repeats the one before it: an unchanged
    record closes a version and opens none. So the two latest records of each employee and position decide.
    """
    reached = midnights_until(ends, minus_one_second("change_ts"))
    record = F.struct("change_ts", *_ranked(["load_ts", "raw_row_id", "raw_sk"]), "attr_hash", "is_active")
    records = employees_changes(employees_raw).where(F.col("change_ts").isNotNull()).withColumn(
        "at", F.greatest(_arrived(ends), reached)).where(F.col("at") < len(ends))
    # Replays differ in their load only, and the last one counts.
    single = records.groupBy("employee_id", "at", "change_ts", "attr_hash").agg(F.max(record).alias("record"))
    latest = Window.partitionBy("employee_id", "at").orderBy(F.col("record").desc())
    deciding = single.withColumn("_place", F.row_number().over(latest)).where("_place <= 2")
    people = deciding.groupBy("employee_id").agg(
        F.collect_list(F.struct("at", "record")).alias("records"), F.sort_array(F.collect_set("at")).alias("places"))
    states = people.select("employee_id", "records", "places", F.posexplode("places").alias("place", "at"))
    known = F.transform(F.filter("records", lambda r: r["at"] <= F.col("at")), lambda r: r["record"])
    states = states.select("employee_id", "at", known.alias("known"), F.array_max(known).alias("last"),
                           (F.coalesce(F.get("places", F.col("place") + 1), F.lit(len(ends))) - 1).alias("_to"))
    same = lambda r: (r["change_ts"] == F.col("last.change_ts")) & (r["attr_hash"] == F.col("last.attr_hash"))
    before = F.array_max(F.filter("known", lambda r: ~same(r)))["attr_hash"]
    in_force = F.col("last.is_active") & ~before.eqNullSafe(F.col("last.attr_hash"))
    begun = midnights_before(ends, F.col("last.change_ts"))
    return states.where(in_force).select("employee_id", F.greatest("at", begun).alias("_from"), "_to").where("_from <= _to")


def known_department_names(departments_raw: DataFrame, wanted: DataFrame, ends: list[dt.date]) -> DataFrame:
    """Names of departments on given dates as known at each month-end.

    ``wanted`` has ``department_id`` and ``effective_date``. The result adds ``department_name`` and the
    month-ends ``since`` to ``until`` at which that was its known name. A department's history is built once for
    each month in which rows of it arrived.
    """
    changes = departments_changes(departments_raw).where(F.col("department_id").isNotNull()).withColumn(
        "arrived", _arrived(ends)).where(F.col("arrived") < len(ends))
    arrivals = changes.select("department_id", F.explode(F.array(F.lit(0), F.col("arrived"))).alias("since")).distinct()
    copies = changes.join(arrivals, "department_id").where(F.col("arrived") <= F.col("since"))
    state = F.struct("department_id", "since")
    history = scd2_history(copies.withColumn("state", state), "state")
    lookups = wanted.join(arrivals, "department_id").withColumn("state", state)
    named = point_in_time_join(lookups, history, event_key="state", history_key="state", at_date="effective_date",
                               columns={"department_name": "department_name"})
    order = Window.partitionBy("department_id", "effective_date").orderBy("since")
    name = F.struct("department_name")
    renamed = named.withColumn("_before", F.lag(name).over(order)).where(~F.col("_before").eqNullSafe(name))
    return renamed.select("department_id", "effective_date", "department_name", "since",
                          (F.lead("since", 1, len(ends)).over(order) - 1).alias("until"))


def known_job_spans(job_events_raw: DataFrame, departments_raw: DataFrame, ends: list[dt.date]) -> DataFrame:
    """The department each employee was known to work in at each month-end, as spans ``_start`` to ``_end``."""
    reached = dates_before(ends, F.col("effective_date"))
    event = F.struct("effective_date", *_ranked(EVENT_ORDER), "department_id")
    events = job_events_raw.where(F.col("employee_id").isNotNull() & F.col("effective_date").isNotNull()).withColumn(
        "at", F.greatest(_arrived(ends), reached)).where(F.col("at") < len(ends))
    order = Window.partitionBy("employee_id").orderBy("at")
    running = events.groupBy("employee_id", "at").agg(F.max(event).alias("event")).select(
        "employee_id", "at", F.max("event").over(order).alias("event"),
        (F.lead("at", 1, len(ends)).over(order) - 1).alias("_end"), (F.row_number().over(order) == 1).alias("_is_first"))
    span = lambda department, date, start, end: F.struct(
        department.alias("department_id"), date.alias("effective_date"), start.alias("_start"), end.alias("_end"))
    own = span(F.col("event.department_id"), F.col("event.effective_date"), F.col("at"), F.col("_end"))
    none = span(F.lit(None).cast("string"), F.lit(None).cast("date"), F.lit(0), F.col("at") - 1)
    jobs = running.select(F.col("employee_id").alias("_job_emp"), F.inline(
        F.when(F.col("_is_first"), F.array(none, own)).otherwise(F.array(own)))).where("_start <= _end")
    wanted = jobs.select("department_id", "effective_date").where(F.col("department_id").isNotNull()).distinct()
    names = known_department_names(departments_raw, wanted, ends).withColumnsRenamed(
        {"department_id": "_id", "effective_date": "_date"})
    named = jobs.join(names, (F.col("department_id") == F.col("_id")) & (F.col("effective_date") == F.col("_date"))
                      & (F.col("since") <= F.col("_end")) & (F.col("_start") <= F.col("until")), "left")
    return named.select("_job_emp", "department_name", F.greatest("_start", "since").alias("_start"),
                        F.least("_end", "until").alias("_end"))


def headcount_restatements(employees_raw: DataFrame, departments_raw: DataFrame, job_events_raw: DataFrame,
                           spans_now: DataFrame, ends: list[dt.date]) -> DataFrame:
    """Headcount per month-end and department name as known then (reported) and as known now (restated).

    ``spans_now`` comes from ``staffed_spans`` over all rows. A missing count is 0.
    """
    then = spans_in_departments(known_active_spans(employees_raw, ends),
                                known_job_spans(job_events_raw, departments_raw, ends), ends)
    zero = F.lit(0).cast("bigint")
    count = F.col("active_headcount").cast("bigint")
    both = (staff_at_ends(then, ends).withColumns({"reported": count, "restated": zero})
            .unionByName(staff_at_ends(spans_now, ends).withColumns({"reported": zero, "restated": count})))
    return both.groupBy("month_end_date", "department_name").agg(
        F.sum("reported").alias("reported_headcount"), F.sum("restated").alias("restated_headcount"),
    ).withColumn("difference", F.col("restated_headcount") - F.col("reported_headcount"))
