"""Medians and the search for untagged personal data, on small rows made up for the test."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal

from tests.frames import assert_same_rows
from tidemark.operators.governance import tag_columns
from tidemark.plans.audit import untagged_personal_data
from tidemark.plans.pay import grouped_medians
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.schemas import RAW_SCHEMAS


def test_medians_equal_those_of_sorted_lists(spark):
    draw = random.Random(5)
    rows = [(draw.choice(["a", "b", None]), Decimal(draw.choice([0, 1, 150, 151, 999999])) / 100) for _ in range(200)]
    rows.append(("single", Decimal("7.01")))
    groups = {key for key, _ in rows}
    expected = [(key, len(values), statistics.median(values)) for key in groups
                for values in [[v for k, v in rows if k == key]]]
    df = spark.createDataFrame(rows, "grade string, pay decimal(28,2)")
    assert_same_rows(grouped_medians(df, ["grade"], "pay"), expected)


def _warehouse(spark, **rows) -> Warehouse:
    """All raw tables empty, but for the given columns of the given rows."""
    tables = {}
    for table, schema in RAW_SCHEMAS.items():
        values = [tuple(row.get(name) for name in schema.names) for row in rows.get(table, [])]
        tables[table] = spark.createDataFrame(values, schema)
    return Warehouse(spark, "", raw_override=tables)


# Invented people.
PEOPLE = [
    {"employee_id": "E1", "first_name": "Maya", "last_name": "Lind", "email": "maya@example.org"},
    {"employee_id": "E2", "first_name": " maya ", "last_name": "LIND"},
    {"employee_id": None, "first_name": "Ana Rosa", "last_name": "Prieto"},
    {"employee_id": "E4", "first_name": " ", "last_name": "Solo", "email": ""},
]
OWNERS = ["MAYA　\tlind on behalf of the board", "Maya B. Lind", "Maya Lindt", "Solo", None, " ", "Maya Lind", "Maya Lind"]


def test_names_are_found_as_whole_words_in_any_case_and_spacing(spark):
    wh = _warehouse(spark, employees_raw=PEOPLE, cost_centers_raw=[{"budget_owner": owner} for owner in OWNERS],
                    jobs_raw=[{"job_title": "Ask ana rosa  prieto"}, {"job_title": "MAYA@example.org"}, {"job_title": "maya@example.org."}])
    assert_same_rows(untagged_personal_data(wh), [("cost_centers_raw", "budget_owner", 3, 2), ("jobs_raw", "job_title", 2, 1)])


def test_a_tag_on_a_stored_column_removes_its_finding(spark):
    wh = _warehouse(spark, employees_raw=PEOPLE, cost_centers_raw=[{"budget_owner": "Maya Lind", "manager_name": "Maya Lind"}])
    wh._raw["cost_centers_raw"] = tag_columns(wh.raw("cost_centers_raw"), {"budget_owner": ("NAME", "CONFIDENTIAL")})
    assert_same_rows(untagged_personal_data(wh), [("cost_centers_raw", "manager_name", 1, 2)])


def test_empty_tables_have_no_findings(spark):
    assert untagged_personal_data(_warehouse(spark)).collect() == []
