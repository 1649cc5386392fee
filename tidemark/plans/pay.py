"""Reports on pay in one currency: the payroll against its budget, and the pay gap."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.exprs import round_ratio
from tidemark.operators.rates import converted, into_currency, rates_on
from tidemark.plans.finance import converted_budget
from tidemark.plans.hr import active_on, pay_on

PERSONNEL = "Personnel"


def priced_staff(employees_history: DataFrame, job_history: DataFrame, comp_events: DataFrame,
                 rates_latest: DataFrame, on: dt.date | str, currency: str) -> DataFrame:
    """Employees active on date ``on`` with their job's cost center and grade, and their salary in ``currency``.

    The rows are those of ``roster_as_of``. ``salary`` is NULL without a pay event, an amount or a rate.
    """
    day = F.lit(on).cast("date")
    people = active_on(employees_history, day)
    jobs = job_history.where((F.col("valid_from") <= day) & (day <= F.col("valid_to"))).select(
        F.col("employee_id").alias("_job_emp"), "cost_center", "grade_band")
    paid = (people.join(jobs, F.col("employee_id") == F.col("_job_emp"), "left")
            .join(pay_on(comp_events, day), F.col("employee_id") == F.col("_pay_emp"), "left")
            .select("employee_id", "gender", "cost_center", "grade_band", "_pay.salary_amount", "_pay.currency_code"))
    priced = paid.join(rates_on(rates_latest, day, currency), "currency_code", "left")
    return priced.withColumn("rate", into_currency("rate", currency)).select(
        "employee_id", "gender", "cost_center", "grade_band", converted("salary_amount").alias("salary"))


def payroll_against_budget(staff: DataFrame, items: DataFrame, accounts: DataFrame, cost_centers: DataFrame,
                           rates_latest: DataFrame, on: dt.date | str, currency: str) -> DataFrame:
    """Yearly payroll and personnel budget per cost center, for the fiscal year that holds ``on``.

    ``staff`` comes from ``priced_staff``. Both sides are added up before they meet, so only one row a
    cost center is joined. A cost center found on one side only has NULL on the other.
    """
    day = F.lit(on).cast("date")
    fiscal_year = F.year(day) + F.when(F.month(day) >= 4, 1).otherwise(0)
    payroll = staff.groupBy(F.col("cost_center").alias("cost_center_id")).agg(
        F.count(F.lit(1)).alias("employees"), F.count("salary").alias("priced"), F.sum("salary").alias("payroll"))
    personnel = accounts.where(F.col("account_category") == PERSONNEL).select("account_id")
    lines = items.where(F.col("fiscal_year") == fiscal_year).join(personnel, "account_id", "left_semi")
    budget = converted_budget(lines, rates_latest, currency).groupBy("cost_center_id").agg(
        F.sum("budget_converted").alias("personnel_budget"))
    # Each side has one row a cost center, so the largest value is the only one. NULL is a group too.
    both = payroll.unionByName(budget, allowMissingColumns=True).groupBy("cost_center_id").agg(
        *[F.max(c).alias(c) for c in ("employees", "priced", "payroll", "personnel_budget")])
    names = cost_centers.select("cost_center_id", "cost_center_name")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return both.join(names, "cost_center_id", "left").select(
        "cost_center_id", "cost_center_name", count("employees").alias("employees"),
        count(F.col("employees") - F.col("priced")).alias("unpriced_employees"), "payroll", "personnel_budget",
        (F.col("payroll") - F.col("personnel_budget")).cast("decimal(38,2)").alias("over_budget"))


def grouped_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact number and median of ``value`` (two decimals, never NULL) per group, as ``people`` and ``median``.

    Equal values are counted before they are sorted. So a group that holds most of the rows sorts one row for
    each different amount, however many people earn it.
    """
    tallies = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = tallies.withColumns({"_upto": F.sum("_n").over(upto), "_all": F.sum("_n").over(group)})
    middle = lambda position: F.min(F.when(F.col("_upto") >= F.expr(position), F.col(value)))
    halves = placed.groupBy(*keys).agg(F.sum("_n").alias("people"), middle("(_all + 1) DIV 2").alias("_low"),
                                       middle("_all DIV 2 + 1").alias("_high"))
    median = ((F.col("_low") + F.col("_high")) * F.lit("0.5").cast("decimal(2,1)")).cast("decimal(28,3)")
    return halves.select(*keys, "people", median.alias("median"))


def pay_gap_by_grade(staff: DataFrame) -> DataFrame:
    """Median salary of women and men per grade band, and the gap in percent of the men's median.

    ``staff`` comes from ``priced_staff``. Staff without a salary in the report's currency aren't counted.
    """
    counted = staff.where(F.col("gender").isin("F", "M") & F.col("salary").isNotNull())
    medians = grouped_medians(counted, ["grade_band", "gender"], "salary")
    of = lambda gender, column: F.max(F.when(F.col("gender") == gender, F.col(column)))
    grades = medians.groupBy("grade_band").agg(
        F.coalesce(of("F", "people"), F.lit(0)).cast("bigint").alias("women"),
        F.coalesce(of("M", "people"), F.lit(0)).cast("bigint").alias("men"),
        of("F", "median").alias("median_women"), of("M", "median").alias("median_men"))
    return grades.withColumn("gap_pct", round_ratio(F.col("median_men") - F.col("median_women"), "median_men"))
