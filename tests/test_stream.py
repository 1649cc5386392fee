"""A stream carries on from a deployed domain."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.jobs.operations import marts_refresh
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.raw import deployed_layout, flat_layout, raw_table_base, read_raw
from tidemark.sources.schemas import DOMAIN_TABLES, HR
from tidemark.sources.store import append_version, fingerprint, read_current
from tidemark.streaming.stream import start_hr_stream, stored_mart


def test_streamed_rows_join_those_deployed_before(spark, small_dir, tmp_path):
    root, landing = str(tmp_path / "warehouse"), str(tmp_path / "landing")
    early = F.coalesce(F.col("load_ts") <= F.lit("2026-01-01").cast("timestamp_ntz"), F.lit(True))
    for table in DOMAIN_TABLES[HR]:
        rows = read_raw(spark, flat_layout(small_dir)(table), table)
        append_version(spark, raw_table_base(root, table), {table: rows.where(early)})
        rows.where(~early).write.parquet(f"{landing}/{table}")
    marts_refresh(spark, Warehouse(spark, root, locate=deployed_layout(spark, root)), HR, root)
    start_hr_stream(spark, landing, root, str(tmp_path / "checkpoint"), trigger={"availableNow": True}, files_per_trigger=None).awaitTermination()

    streamed = stored_mart(spark, root, "d_employee_current")
    assert fingerprint(streamed).first() == fingerprint(Warehouse(spark, small_dir).d_employee_current).first()
    for table in DOMAIN_TABLES[HR]:
        assert read_current(spark, raw_table_base(root, table), table).count() == spark.read.parquet(f"{small_dir}/{table}.parquet").count()
