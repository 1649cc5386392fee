"""Audits shuffle and build no more than they need."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import operations
from tidemark.plans.audit import untagged_texts
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.schemas import GENERAL
from tidemark.sources.store import at_once


def test_texts_are_counted_without_the_names_of_their_columns(spark, small_dir):
    names, texts = untagged_texts(Warehouse(spark, small_dir))
    assert dict(texts.dtypes) == {"column": "int", "text": "string", "rows": "bigint"}
    assert texts.agg(F.max("column")).first()[0] < len(names) == len(set(names))


def test_the_layer_audit_builds_shared_models_once(spark, small_dir, monkeypatch):
    audited, count = [], operations.object_row_counts
    monkeypatch.setattr(operations, "object_row_counts", lambda wh, objects: audited.append(wh) or count(wh, list(objects)[:1]))
    operations.layer_audit(spark, small_dir)
    for name in ("v_employee_job_history", "v_budget_with_variance"):
        plan = audited[0].model(name)._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and "Window" not in plan


def test_steps_run_side_by_side_and_keep_their_order(spark):
    both = threading.Barrier(2, timeout=30)  # opens only when two steps wait at the same time

    def step(n):
        both.wait()
        return spark.range(n).count()

    assert at_once(spark, [lambda: step(3), lambda: step(1)]) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        at_once(spark, [lambda: 1, lambda: 1 // 0])


def test_extracts_and_intervals_share_the_events(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    wh.store_histories(with_events=True)
    for name in ("v_employee_job_events", "v_compensation_events"):
        assert "Window" not in wh.model(name)._jdf.queryExecution().executedPlan().toString()


def test_a_trial_deployment_counts_the_live_domain_again_only_after_changes(spark, small_dir, tmp_path, monkeypatch):
    live = str(tmp_path / "live")
    deployed = {r.object_name: r.row_count for r in operations.domain_deploy(spark, small_dir, GENERAL, live).collect()}
    counted, count = [], operations.object_row_counts
    monkeypatch.setattr(operations, "object_row_counts", lambda wh, objects: counted.append(wh.root) or count(wh, objects))

    def live_rows():
        return {r.object_name: r.row_count for r in operations.deployed_counts(spark, live, GENERAL, "2027-01-01").collect()}

    assert live_rows() == deployed and not counted
    operations.raw_ingest(spark, small_dir, GENERAL, live)  # lands every file once more
    assert live_rows()["country_codes_raw"] == 2 * deployed["country_codes_raw"] and counted == [live]
