"""What deployments, landings and restores leave on storage."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import operations
from tidemark.operators.governance import RAW_TAGS, mask_by_tags, mask_columns, tag_columns, tags_of
from tidemark.sources.raw import layer_path, raw_table_base
from tidemark.sources.schemas import DOMAIN_TABLES, GENERAL
from tidemark.sources.store import append_version, current_version, fingerprint, publish_version, read_current, version_paths


def contents(spark, root):
    """Fingerprints of the raw tables and of the marts."""
    stored = {t: read_current(spark, raw_table_base(root, t), t) for t in DOMAIN_TABLES[GENERAL]}
    marts = layer_path(root, GENERAL, "DM", "")
    stored |= {m: read_current(spark, marts, m) for m in ("d_date", "d_country")}
    return {name: tuple(fingerprint(df).first()) for name, df in stored.items()}


def test_a_second_deployment_changes_nothing_and_a_restore_undoes_a_landing(spark, small_dir, tmp_path):
    root, copy = str(tmp_path / "warehouse"), str(tmp_path / "copy")
    first = operations.domain_deploy(spark, small_dir, GENERAL, root).collect()
    deployed = contents(spark, root)
    second = operations.domain_deploy(spark, small_dir, GENERAL, root).collect()
    assert sorted(first) == sorted(second)
    assert contents(spark, root) == deployed

    saved = operations.domain_snapshot(spark, small_dir, GENERAL, copy, warehouse_root=root)
    assert all(r.identical for r in saved.collect())
    operations.raw_ingest(spark, small_dir, GENERAL, root)  # lands every file once more
    changed = contents(spark, root)
    assert all(changed[t][0] == 2 * deployed[t][0] for t in DOMAIN_TABLES[GENERAL])
    operations.restore_domain(spark, GENERAL, root, copy)
    assert contents(spark, root) == deployed


def test_new_files_land_and_rejected_rows_are_kept_as_they_came(spark, small_dir, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "warehouse")
    for table in DOMAIN_TABLES[GENERAL]:
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(str(landing / f"{table}.parquet"))
    load = dt.datetime(2024, 1, 1)
    operations.raw_ingest(spark, str(landing), GENERAL, root, load)
    rates = spark.read.parquet(str(landing / "currency_rates_raw.parquet"))
    before = read_current(spark, raw_table_base(root, "currency_rates_raw"), "currency_rates_raw").count()

    # Made up for the test: one more good row, and one whose currency code is too long.
    extra = spark.createDataFrame(rates.limit(1).collect(), rates.schema)
    bad = extra.withColumn("base_currency", F.lit("EURO"))
    extra.unionByName(bad).write.mode("append").parquet(str(landing / "currency_rates_raw.parquet"))
    report = {r.table_name: tuple(r)[1:] for r in operations.raw_ingest(spark, str(landing), GENERAL, root, load, only_new=True).collect()}
    assert report.pop("currency_rates_raw") == (2, 1, 1)
    assert set(report.values()) == {(0, 0, 0)}
    assert read_current(spark, raw_table_base(root, "currency_rates_raw"), "currency_rates_raw").count() == before + 1
    kept = spark.read.parquet(layer_path(root, GENERAL, "RAW", "_quarantine") + "/currency_rates_raw")
    assert kept.filter("base_currency = 'EURO'").select(rates.columns).collect() == bad.collect()


@pytest.fixture
def landing(spark, small_dir, tmp_path):
    """A landing folder of the general domain that files can be added to."""
    for table in DOMAIN_TABLES[GENERAL]:
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(str(tmp_path / "landing" / f"{table}.parquet"))
    return str(tmp_path / "landing")


def land_countries(spark, landing, rows=5):
    path = f"{landing}/country_codes_raw.parquet"
    spark.read.parquet(path).limit(rows).write.mode("append").parquet(path)


def test_files_landed_after_a_snapshot_land_again_after_a_restore(spark, landing, tmp_path):
    root, copy = str(tmp_path / "warehouse"), str(tmp_path / "copy")
    operations.domain_deploy(spark, landing, GENERAL, root)
    deployed = contents(spark, root)
    operations.domain_snapshot(spark, landing, GENERAL, copy, warehouse_root=root)
    land_countries(spark, landing)
    operations.domain_deploy(spark, landing, GENERAL, root)
    grown = contents(spark, root)
    assert grown["country_codes_raw"][0] == deployed["country_codes_raw"][0] + 5
    operations.domain_snapshot(spark, landing, GENERAL, copy, "restore", warehouse_root=root)
    assert contents(spark, root) == deployed
    operations.domain_deploy(spark, landing, GENERAL, root)
    again = contents(spark, root)
    assert {t: n[0] for t, n in again.items()} == {t: n[0] for t, n in grown.items()}


def test_a_trial_deployment_leaves_the_live_domain_alone(spark, landing, tmp_path):
    live, clone, rollback = (str(tmp_path / name) for name in ("live", "clone", "rollback"))
    operations.domain_deploy(spark, landing, GENERAL, live)
    before = contents(spark, live)
    land_countries(spark, landing)
    rows = {r.object_name: (r.rows_live, r.rows_clone) for r in operations.try_deployment(spark, landing, GENERAL, live, clone, rollback).collect()}
    assert rows["country_codes_raw"][1] == rows["country_codes_raw"][0] + 5
    assert all(a == b for name, (a, b) in rows.items() if name != "country_codes_raw")
    assert contents(spark, live) == contents(spark, rollback) == before != contents(spark, clone)

    with pytest.raises(Exception, match="(?i)path"):  # a trial that fails once both copies are made
        operations.try_deployment(spark, str(tmp_path / "nowhere"), GENERAL, live, str(tmp_path / "second"), str(tmp_path / "saved"))
    assert contents(spark, live) == contents(spark, str(tmp_path / "saved")) == before


def test_rows_are_added_as_versions_and_many_parts_merge(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tidemark.sources.store.MOST_PARTS", 3)
    base = str(tmp_path / "table")
    for i in range(6):
        append_version(spark, base, {"t": spark.range(i, i + 1)})
        assert sorted(r.id for r in read_current(spark, base, "t").collect()) == list(range(i + 1))
        assert len(version_paths(spark, base, current_version(spark, base), "t")) <= 3
    # Rows whose version was never committed, as a failed landing leaves them, are not seen.
    spark.range(99).write.parquet(f"{base}/_versions/v9999/t")
    assert read_current(spark, base, "t").count() == 6


def test_masking_follows_the_tags_stored_on_a_table(spark, small_dir, tmp_path):
    root = str(tmp_path / "tagged")
    report = {r.table_name: r.tagged_columns for r in operations.apply_column_tags(spark, small_dir, root).collect()}
    assert report == {"employees_raw": 6, "compensation_events_raw": 2}
    base = raw_table_base(root, "employees_raw")
    stored = read_current(spark, base, "employees_raw")
    assert tags_of(stored) == RAW_TAGS["employees_raw"]
    classes = {name: kind for name, (_, kind) in RAW_TAGS["employees_raw"].items()}
    assert fingerprint(mask_by_tags(stored, "PARTIAL")).first() == fingerprint(mask_columns(stored, classes, "PARTIAL")).first()

    fewer = {name: tags for name, tags in RAW_TAGS["employees_raw"].items() if name != "email"}
    publish_version(spark, base, {"employees_raw": tag_columns(stored, fewer)})
    untagged = read_current(spark, base, "employees_raw")
    masked = mask_by_tags(untagged, "NONE")
    assert masked.filter("email = '***'").count() == 0 and masked.filter("email IS NOT NULL").count() == stored.filter("email IS NOT NULL").count()
    assert masked.filter("last_name <> '***'").count() == 0
    assert operations.column_tags(spark, small_dir, root).filter("column_name = 'email'").count() == 0
