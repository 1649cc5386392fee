"""Finance models: budget lines against actuals, by line, division and cost center.

Amounts are summed across currencies and budget versions as loaded; nothing is
converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.exprs import round_ratio, sort_asc, sort_desc
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.hierarchy import added_up, doubled_links, merged_loops
from tidemark.operators.keys import dense_key
from tidemark.operators.rates import converted, into_currency, rates_at_quarter_ends

BUDGET_ITEM_COLUMNS = [
    "budget_id", "fiscal_year", "fiscal_quarter", "cost_center_id", "account_id",
    "budget_amount", "actual_amount", "currency_code", "budget_version", "approved_by",
    "approved_date",
]
COST_CENTER_COLUMNS = [
    "cost_center_id", "cost_center_name", "department_code", "division", "manager_name",
    "budget_owner", "is_active",
]
GL_ACCOUNT_COLUMNS = [
    "account_id", "account_name", "account_type", "account_category", "parent_account_id",
    "normal_balance", "is_active",
]
LATEST_LOAD = ("load_ts", "raw_sk")


def v_budget_items(budget_items_raw: DataFrame) -> DataFrame:
    """Latest load of every budget line, values as loaded."""
    return latest_per_key(budget_items_raw, ["budget_id"], LATEST_LOAD).select(*BUDGET_ITEM_COLUMNS)


def v_cost_centers(cost_centers_raw: DataFrame) -> DataFrame:
    """Latest load of every cost center, inactive ones included."""
    latest = latest_per_key(cost_centers_raw, ["cost_center_id"], LATEST_LOAD)
    return latest.withColumnRenamed("active_flag", "is_active").select(*COST_CENTER_COLUMNS)


def v_gl_accounts(gl_accounts_raw: DataFrame) -> DataFrame:
    """Latest load of every ledger account; the parent link is carried, not followed."""
    latest = latest_per_key(gl_accounts_raw, ["account_id"], LATEST_LOAD)
    return latest.withColumnRenamed("active_flag", "is_active").select(*GL_ACCOUNT_COLUMNS)


def with_variance(lines: DataFrame, budget: str = "budget_amount",
                  actual: str = "actual_amount") -> DataFrame:
    """``variance_amount = actual - budget`` and the percentage of budget, rounded once."""
    return lines.withColumns({
        "variance_amount": F.col(actual) - F.col(budget),
        "variance_pct": round_ratio(F.col(actual) - F.col(budget), F.col(budget)),
    })


def v_budget_with_variance(items: DataFrame, cost_centers: DataFrame,
                           accounts: DataFrame) -> DataFrame:
    """Budget lines with cost center and account attributes and their variance.

    Both lookups are left joins on exact ids, so unknown and NULL ids keep the
    line with NULL attributes.  The lookup sides are dimension-sized; the
    planner broadcasts them while their size bound is under the broadcast
    threshold, so the hot cost center costs nothing extra, and otherwise uses a
    sort-merge join whose skewed partitions adaptive execution splits.
    """
    cc = cost_centers.select("cost_center_id", "cost_center_name", "division")
    acct = accounts.select("account_id", "account_name", "account_type")
    joined = (items.join(cc, "cost_center_id", "left")
              .join(acct, "account_id", "left"))
    return with_variance(joined).select(
        "budget_id", "fiscal_year", "fiscal_quarter", "cost_center_id", "cost_center_name",
        "division", "account_id", "account_name", "account_type", "budget_amount",
        "actual_amount", "variance_amount", "variance_pct", "currency_code", "budget_version")


def d_cost_center(cost_centers: DataFrame) -> DataFrame:
    """Cost-center dimension keyed 1..N in cost center id order."""
    return dense_key(cost_centers, sort_asc("cost_center_id"), "cost_center_key")


def f_budget_variance(budget_with_variance: DataFrame, cost_center_dim: DataFrame) -> DataFrame:
    """Budget-variance fact: the cost center id replaced by its surrogate key."""
    keys = cost_center_dim.select("cost_center_id", "cost_center_key")
    return budget_with_variance.join(keys, "cost_center_id", "left").select(
        "budget_id", "fiscal_year", "fiscal_quarter", "cost_center_key", "cost_center_name",
        "division", "account_id", "account_name", "account_type", "budget_amount",
        "actual_amount", "variance_amount", "variance_pct", "currency_code", "budget_version")


def vw_budget_variance_by_division(fact: DataFrame) -> DataFrame:
    """Totals and variance percentage by division, fiscal year and quarter.

    The total variance sums the lines' variances, so a line without an actual
    counts toward the budget total but not the variance.  The aggregate is
    partial before the shuffle, so a hot division costs one row per task.
    """
    totals = fact.groupBy("division", "fiscal_year", "fiscal_quarter").agg(
        F.sum("budget_amount").alias("total_budget"),
        F.sum("actual_amount").alias("total_actual"),
        F.sum("variance_amount").alias("total_variance"),
    )
    return (totals.withColumn("variance_pct", round_ratio("total_variance", "total_budget"))
            .orderBy(*sort_desc("fiscal_year", "fiscal_quarter"), *sort_asc("division")))


def vw_cost_center_summary(fact: DataFrame, cost_center_dim: DataFrame) -> DataFrame:
    """Totals and an OVER / UNDER / ON_BUDGET status per cost center name, division and owner.

    An inner join on the key: lines without a known cost center drop out and
    cost centers without lines are absent.
    """
    dim = cost_center_dim.select("cost_center_key", "cost_center_name", "division", "budget_owner")
    lines = fact.select("cost_center_key", "budget_amount", "actual_amount", "variance_amount")
    totals = lines.join(dim, "cost_center_key", "inner").groupBy(
        "cost_center_name", "division", "budget_owner").agg(
        F.sum("budget_amount").alias("total_budget"),
        F.sum("actual_amount").alias("total_actual"),
        F.sum("variance_amount").alias("_variance"),
    )
    status = (F.when(F.col("_variance") > 0, "OVER")
              .when(F.col("_variance") < 0, "UNDER")
              .otherwise("ON_BUDGET"))
    return (totals.select("cost_center_name", "division", "budget_owner", "total_budget",
                          "total_actual", status.alias("over_under_budget"))
            .orderBy(*sort_asc("division", "cost_center_name")))


def budget_variance_by_account_type(budget_with_variance: DataFrame) -> DataFrame:
    """Totals and variance percentage by account type and fiscal year, newest first.

    Lines of unknown accounts fall under a NULL type. As by division, a line without an
    actual counts toward the budget total but not the variance.
    """
    totals = budget_with_variance.groupBy("account_type", "fiscal_year").agg(
        F.sum("budget_amount").alias("total_budget"),
        F.sum("actual_amount").alias("total_actual"),
        F.sum("variance_amount").alias("total_variance"),
    )
    return (totals.withColumn("variance_pct", round_ratio("total_variance", "total_budget"))
            .orderBy(*sort_desc("fiscal_year"), *sort_asc("account_type")))


def account_budget_rollup(items: DataFrame, accounts: DataFrame) -> DataFrame:
    """Totals per ledger account and fiscal year, each account with all accounts below it.

    Lines are summed by account and year first, so the hierarchy only carries those
    sums. Accounts whose parents form a loop are below one another and share their totals.
    """
    accounts = accounts.where(F.col("account_id").isNotNull())
    nodes = accounts.select(F.col("account_id").alias("node"))
    links = accounts.select(F.col("account_id").alias("node"), F.col("parent_account_id").alias("parent")).join(
        nodes.withColumnRenamed("node", "parent"), "parent", "left_semi")
    between, groups = merged_loops(links, nodes)
    own = items.groupBy(F.col("account_id").alias("node"), "fiscal_year").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("budget_amount").alias("total_budget"),
        F.sum("actual_amount").alias("total_actual"),
        F.sum(F.col("actual_amount") - F.col("budget_amount")).alias("total_variance"),
    )
    values = own.join(groups, "node").drop("node").withColumnRenamed("group", "node")
    totals = added_up(values, doubled_links(between), ["fiscal_year"]).withColumnRenamed("node", "group")
    named = groups.join(accounts, groups["node"] == accounts["account_id"]).select("group", "account_id", "account_name")
    return named.join(totals, "group").select(
        "account_id", "account_name", "fiscal_year", "line_count",
        F.col("total_budget").cast("decimal(28,2)").alias("total_budget"),
        F.col("total_actual").cast("decimal(28,2)").alias("total_actual"),
        F.col("total_variance").cast("decimal(29,2)").alias("total_variance"))


def fiscal_quarter_end(year: str = "fiscal_year", quarter: str = "fiscal_quarter") -> F.Column:
    """Last day of a fiscal quarter. Years start in April and are named for the year they end in."""
    known = F.col(year).between(1, 9999) & F.col(quarter).between(1, 4)
    start = F.make_date(F.when(known, F.col(year) - 1), F.lit(4), F.lit(1))
    return F.last_day(F.add_months(start, 3 * F.col(quarter) - 1))


def converted_budget(items: DataFrame, rates_latest: DataFrame, currency: str) -> DataFrame:
    """Budget lines with ``rate_date``, ``rate``, ``budget_converted`` and ``actual_converted`` added.

    The rate is looked up once for each currency and quarter, and then joined to the lines.
    Lines in the reporting currency keep their amounts.
    """
    lines = items.withColumn("quarter_end", fiscal_quarter_end())
    rates = rates_at_quarter_ends(rates_latest, lines.select("currency_code", "quarter_end").distinct(), currency)
    joined = lines.join(rates, ["currency_code", "quarter_end"], "left").withColumn("rate", into_currency("rate", currency))
    return joined.withColumns({"budget_converted": converted("budget_amount"), "actual_converted": converted("actual_amount")})


def budget_in_reporting_currency(items: DataFrame, rates_latest: DataFrame, currency: str) -> DataFrame:
    """Budget lines converted at the rate in force when their fiscal quarter ends."""
    return converted_budget(items, rates_latest, currency).select(
        "budget_id", "fiscal_year", "fiscal_quarter", "currency_code", "rate_date", "rate", "budget_converted", "actual_converted")
