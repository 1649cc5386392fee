"""Landing raw files: declared schemas, length checks, quarantine, load stamps, append.

A landing file is read with its own schema and conformed to the declared one
by column name: missing columns become NULL, extra ones are ignored, and each
value is converted with ``try_cast``.  A row is rejected when a present value
cannot take its declared type or breaks a declared length limit; rejected rows
go, with all their columns as landed, to a quarantine folder per table.
Accepted rows get a ``raw_sk`` when it is NULL (a new value above the table's
maximum) and the load time when ``load_ts`` is NULL, and personal-data columns get
their tags.  Each landing adds its rows and the list of its files to the table as one
new version (see ``tidemark.sources.store``), so a failed landing can be repeated, a
caller can land only new files, and a restored version knows which files it holds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.exprs import sort_asc
from tidemark.operators.governance import RAW_TAGS, tag_columns
from tidemark.operators.keys import dense_key
from tidemark.sources.schemas import LENGTH_LIMITS, RAW_SCHEMAS
from tidemark.sources.store import append_version, at_once, current_version, read_version, version_paths

# The files a table has landed, by path and time of change, stored beside its rows.
LANDED = "_landed"
LANDED_SCHEMA = "_file struct<path:string,modified:timestamp>"
REPORT_SCHEMA = "table_name string, rows_read bigint, rows_appended bigint, rows_rejected bigint"


def conform(landed: DataFrame, table: str) -> DataFrame:
    """Declared columns by name with ``_rejected`` flagging rows that break the declaration."""
    present = set(landed.columns)
    columns, problems = [], []
    for field in RAW_SCHEMAS[table].fields:
        if field.name in present:
            source = F.col(field.name)
            value = (source.try_cast(field.dataType)
                     if landed.schema[field.name].dataType != field.dataType else source)
            problems.append(source.isNotNull() & value.isNull())
        else:
            value = F.lit(None).cast(field.dataType)
        columns.append(value.alias(field.name))
    for name, limit in LENGTH_LIMITS.get(table, {}).items():
        if name in present:
            problems.append(F.coalesce(F.length(F.col(name).cast("string")) > limit, F.lit(False)))
    rejected = F.lit(False)
    for p in problems:
        rejected = rejected | F.coalesce(p, F.lit(False))
    return landed.select(*columns, rejected.alias("_rejected"),
                         F.struct(*[F.col(c) for c in landed.columns]).alias("_landed"))


def _max_raw_sk(rows: DataFrame) -> int:
    row = rows.agg(F.max("raw_sk")).first()
    return int(row[0]) if row and row[0] is not None else 0


def stamp_load(rows: DataFrame, table: str, start_after: int, load_ts: dt.datetime) -> DataFrame:
    """Fill NULL ``raw_sk`` with new values above ``start_after`` and NULL ``load_ts`` with the load time.

    New identities are dense and follow the rows' content order, so a re-run
    on the same input assigns the same values.
    """
    columns = rows.columns
    load = F.lit(load_ts).cast("timestamp_ntz")
    stamped = rows.withColumn("load_ts", F.coalesce(F.col("load_ts"), load))
    missing = stamped.where(F.col("raw_sk").isNull())
    if missing.isEmpty():
        return stamped
    keyed = dense_key(missing.drop("raw_sk"), sort_asc(*[c for c in columns if c != "raw_sk"]),
                      "_new_sk")
    filled = keyed.withColumn("raw_sk", F.col("_new_sk") + F.lit(start_after)).select(*columns)
    return stamped.where(F.col("raw_sk").isNotNull()).unionByName(filled)


def _file_key() -> Column:
    return F.struct(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_modification_time").alias("modified")).alias("_file")


def ingest_table(spark: SparkSession, table: str, landing_path: str, target_base: str,
                 quarantine_path: str, load_ts: dt.datetime,
                 only_new: bool = False) -> tuple[int, int, int]:
    """Land one file into one raw table; returns (read, appended, rejected).

    With ``only_new``, files that the table has already landed are skipped.
    """
    landed = spark.read.parquet(landing_path)
    version = current_version(spark, target_base)
    files = landed.select(_file_key()).distinct()
    if only_new and version and version_paths(spark, target_base, version, LANDED):
        known = read_version(spark, target_base, version, LANDED)
        files = files.join(known, "_file", "left_anti")
        landed = landed.select("*", _file_key()).join(known, "_file", "left_anti").drop("_file")
    conformed = conform(landed, table)
    tally = conformed.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("_rejected").cast("long")).alias("bad"),
        F.max(F.when(~F.col("_rejected"), F.col("raw_sk"))).alias("top")).first()
    read, rejected = int(tally["n"]), int(tally["bad"] or 0)
    if rejected:
        (conformed.where(F.col("_rejected")).select("_landed.*")
         .write.mode("append").parquet(quarantine_path))
    accepted = conformed.where(~F.col("_rejected")).drop("_rejected", "_landed")
    if version and not read:
        return 0, 0, 0
    previous = _max_raw_sk(read_version(spark, target_base, version, table)) if version else 0
    start_after = max(previous, int(tally["top"] or 0))
    rows = tag_columns(stamp_load(accepted, table, start_after, load_ts), RAW_TAGS.get(table, {}))
    append_version(spark, target_base, {table: rows, LANDED: files})
    return read, read - rejected, rejected


def ingest_tables(spark: SparkSession, landing: Mapping[str, str], targets: Mapping[str, str],
                  quarantine_root: str, load_ts: dt.datetime, only_new: bool = False) -> DataFrame:
    """Land several tables; one report row per table."""
    tallies = at_once(spark, [
        partial(ingest_table, spark, table, path, targets[table], f"{quarantine_root.rstrip('/')}/{table}",
                load_ts, only_new) for table, path in landing.items()])
    return spark.createDataFrame([(table, *tally) for table, tally in zip(landing, tallies)], REPORT_SCHEMA)
