"""Keep the HR marts fresh as raw files arrive, with Structured Streaming.

The five raw tables are read as file streams (files in arrival order) and
unioned into one stream of envelopes, one struct column per table.  Each
micro-batch is applied in ``foreachBatch``:

1. its rows are added, per table, to the raw tables of the deployed domain;
2. the HR marts are brought up to date from the stored marts and all raw rows
   (``refresh_hr_marts``), and published as one version.

So a stream carries on from whatever a deployment stored, and later deployments
see its rows.  Every version a batch writes is named after the stream and the
batch.  After a stop, the last batch is replayed with the same id and files, and
what it committed before is not done again.  Window functions are not available
on streaming DataFrames, which is why the models run inside ``foreachBatch`` on
each micro-batch's static view.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans import hr
from tidemark.plans.warehouse import MARTS, Warehouse
from tidemark.sources.raw import layer_path, raw_table_base
from tidemark.sources.schemas import DOMAIN_TABLES, HR, RAW_SCHEMAS
from tidemark.sources.store import append_version, at_once, current_version, has_version, new_version_id, publish_version, read_current, stored_once
from tidemark.streaming.incremental import current_raw, refresh_hr_marts

HR_TABLES = DOMAIN_TABLES[HR]
DEFAULT_TRIGGER = {"processingTime": "5 minutes"}


def _envelopes(spark: SparkSession, landing_root: str, files_per_trigger: int | None) -> DataFrame:
    streams = []
    for table in HR_TABLES:
        reader = spark.readStream.schema(RAW_SCHEMAS[table])
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        rows = reader.parquet(f"{landing_root.rstrip('/')}/{table}")
        streams.append(rows.select(F.lit(table).alias("_table"),
                                   F.struct(*[F.col(c) for c in rows.columns]).alias(table)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def apply_micro_batch(spark: SparkSession, warehouse_root: str, batch: DataFrame, name: str,
                      as_of: dt.date | str) -> None:
    """Apply one micro-batch of HR raw envelopes. Under the same ``name`` it is applied once."""
    marts_base = layer_path(warehouse_root, HR, "DM", "")
    if has_version(spark, marts_base, name):
        return
    version = f"{new_version_id()}-{name}"

    def land(table: str) -> DataFrame:
        rows = stored_once(batch.where(F.col("_table") == table).select(f"{table}.*"), f"batch-{table}")
        base = raw_table_base(warehouse_root, table)
        if not has_version(spark, base, name):
            append_version(spark, base, {table: rows}, version)
        return rows

    new_rows = dict(zip(HR_TABLES, at_once(spark, [partial(land, table) for table in HR_TABLES])))
    full_raw = current_raw(spark, warehouse_root)
    if current_version(spark, marts_base):
        stored = {mart: read_current(spark, marts_base, mart) for mart in MARTS[HR]}
        marts = refresh_hr_marts(spark, full_raw, new_rows, stored, as_of)
    else:
        wh = Warehouse(spark, "", as_of=as_of, raw_override=full_raw)
        wh.store_histories()
        marts = {mart: wh.model(mart) for mart in MARTS[HR]}
    publish_version(spark, marts_base, marts, version)


def start_hr_stream(spark: SparkSession, landing_root: str, warehouse_root: str,
                    checkpoint: str, as_of: dt.date | str = hr.DEFAULT_AS_OF,
                    trigger: dict | None = None,
                    files_per_trigger: int | None = 1) -> StreamingQuery:
    """Start the streaming refresh of the HR marts from ``landing_root/<table>/`` files.

    ``trigger`` defaults to a micro-batch every five minutes; pass
    ``{"availableNow": True}`` to process what has landed and stop.
    """
    stream = sha256(checkpoint.encode()).hexdigest()[:12]
    apply = lambda batch, number: apply_micro_batch(spark, warehouse_root, batch, f"{stream}-{number:012d}", as_of)
    envelopes = _envelopes(spark, landing_root, files_per_trigger)
    return (envelopes.writeStream
            .foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start())


def stored_mart(spark: SparkSession, warehouse_root: str, name: str) -> DataFrame:
    return read_current(spark, layer_path(warehouse_root, HR, "DM", ""), name)
