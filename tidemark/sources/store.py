"""Versioned storage of marts, and table copies with content fingerprints.

Marts are written as immutable versions: every table of one refresh goes to
``<base>/_versions/<version>/<table>``, and the version becomes visible only
when its commit marker ``_COMMITTED`` is written after all its tables.  Readers
pick the newest committed version, so a refresh never overwrites data being
read, a failed refresh leaves the previous version current, and the tables of
one refresh are always read together.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.session import scratch_path

COMMIT_MARKER = "_COMMITTED"
MOST_PARTS = 50
MOST_AT_ONCE = 4

T = TypeVar("T")


def at_once(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run steps that do not need each other side by side; returns their results in order.

    While the last tasks of one step run, the other steps use the free cores. If a step fails, the
    others still end before its error is raised.
    """
    with ThreadPoolExecutor(MOST_AT_ONCE) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]


def new_version_id() -> str:
    """Sortable by creation time, unique across concurrent writers."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{now}-{uuid.uuid4().hex[:8]}"


def version_path(base: str, version: str, table: str | None = None) -> str:
    path = f"{base.rstrip('/')}/_versions/{version}"
    return f"{path}/{table}" if table else path


def count_stored(spark: SparkSession, path: str) -> int:
    """Row count of a stored parquet table (answered from file footers)."""
    return spark.read.parquet(path).count()


def publish_version(spark: SparkSession, base: str, tables: Mapping[str, DataFrame],
                    version: str | None = None, onto: str | None = None) -> tuple[str, dict[str, int]]:
    """Write all ``tables`` as one new version and commit it; returns (version, row counts).

    With ``onto``, the new rows are added to the tables of that version. Its files are
    listed in the new marker, not copied, so earlier versions stay as they are.
    """
    version = version or new_version_id()

    def write(name: str) -> int:
        path = version_path(base, version, name)
        tables[name].write.mode("overwrite").parquet(path)
        return count_stored(spark, path)

    counts = dict(zip(tables, at_once(spark, [partial(write, name) for name in tables])))
    marker = spark.createDataFrame(
        [(version, name, counts[name], version) for name in tables],
        "version string, table_name string, row_count bigint, written_in string")
    if onto:
        earlier = spark.read.parquet(f"{version_path(base, onto)}/{COMMIT_MARKER}")
        marker = marker.unionByName(earlier.withColumn("version", F.lit(version)))
    marker.coalesce(1).write.mode("overwrite").parquet(
        f"{version_path(base, version)}/{COMMIT_MARKER}")
    return version, counts


def append_version(spark: SparkSession, base: str, rows: Mapping[str, DataFrame],
                   version: str | None = None) -> None:
    """Add rows to the current tables as one new version, or start them.

    Either all rows are added or none, and a failed attempt leaves nothing that readers see.
    Once a table consists of many parts, they are merged into one.
    """
    current = current_version(spark, base)
    if current and max(len(version_paths(spark, base, current, name)) for name in rows) >= MOST_PARTS:
        whole = {name: read_version(spark, base, current, name) for name in _tables_of(spark, base, current)}
        rows = whole | {name: whole[name].unionByName(df) if name in whole else df for name, df in rows.items()}
        current = None
    publish_version(spark, base, rows, version, onto=current)


def _tables_of(spark: SparkSession, base: str, version: str) -> list[str]:
    marker = spark.read.parquet(f"{version_path(base, version)}/{COMMIT_MARKER}")
    return sorted(r["table_name"] for r in marker.select("table_name").distinct().collect())


def has_version(spark: SparkSession, base: str, ending: str) -> bool:
    """Whether a version whose name has this ending was committed."""
    try:
        markers = spark.read.parquet(f"{base.rstrip('/')}/_versions/*{ending}/{COMMIT_MARKER}")
    except AnalysisException:
        return False
    return not markers.isEmpty()


def version_paths(spark: SparkSession, base: str, version: str, table: str) -> list[str]:
    """The folders that hold a table of a version: one for each time rows were added, ``MOST_PARTS`` at most."""
    marker = spark.read.parquet(f"{version_path(base, version)}/{COMMIT_MARKER}")
    parts = marker.where(F.col("table_name") == table).select("written_in").distinct().collect()
    return sorted(version_path(base, r["written_in"], table) for r in parts)


def read_version(spark: SparkSession, base: str, version: str, table: str) -> DataFrame:
    return spark.read.parquet(*version_paths(spark, base, version, table))


def current_version(spark: SparkSession, base: str) -> str | None:
    """The newest committed version under ``base``, or None."""
    try:
        markers = spark.read.parquet(f"{base.rstrip('/')}/_versions/*/{COMMIT_MARKER}")
    except AnalysisException:
        return None
    row = markers.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def read_current(spark: SparkSession, base: str, table: str) -> DataFrame:
    version = current_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"no committed version under {base}")
    return read_version(spark, base, version, table)


def stored_once(df: DataFrame, label: str) -> DataFrame:
    """Write rows to a new folder of the shared work area and read them back.

    Later steps read the files, so they neither repeat the work nor depend on the
    executors that did it, and the planner knows how large the rows are.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fingerprint(df: DataFrame) -> DataFrame:
    """Row count and two independent order-free sums of 64-bit row hashes.

    Equal multisets of rows give equal fingerprints; different ones collide
    with negligible probability.  Spark's hashes skip NULLs, so each column also
    adds whether it is NULL.  One pass, no shuffle beyond a one-row
    aggregate, so comparing copies of very large tables stays cheap.
    """
    cols = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"),
    )


def same_contents(a: DataFrame, b: DataFrame) -> bool:
    """Same schema and the same multiset of rows (repeats and NULLs included)."""
    if a.schema.simpleString() != b.schema.simpleString():
        return False
    fa = fingerprint(a).first()
    fb = fingerprint(b).first()
    return tuple(fa) == tuple(fb)
