"""Dense surrogate keys in a global order, computed without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.store import stored_once

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_key(df: DataFrame, order: Sequence[Column], name: str,
              partitions: int | None = None) -> DataFrame:
    """Add ``name`` numbering the rows 1..N without gaps in ``order``.

    Rows equal in ``order`` take consecutive keys; a hash of all their columns
    breaks the tie, which also lets a hot sort value spread over several
    partitions.

    Plan: a range partitioning on the order (sampled bounds) and a sort within
    each partition give every row its (partition, position).  The rows are then
    stored once in the shared work folder, so that the positions and the
    counts below always describe the same partitions.  One row per partition
    with its row count (a bound set by the partition count) yields running
    offsets that are broadcast back, and ``key = offset + position + 1``.  No row
    ever moves to a single partition.
    """
    columns = df.columns
    tie = F.xxhash64(*[F.col(c) for c in columns])
    sort_keys = [*order, tie.asc()]
    ranges = df.repartitionByRange(*([partitions] if partitions else []), *sort_keys)
    placed = stored_once(ranges.sortWithinPartitions(*sort_keys)
                         .withColumn("_pos", F.monotonically_increasing_id()), name)
    part = F.shiftright(F.col("_pos"), _POSITION_BITS)
    within = F.col("_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    keyed = placed.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    return keyed.select((F.col("_offset") + within + 1).cast("bigint").alias(name), *columns)


def dense_key_by_group(df: DataFrame, group: str, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` numbering the rows 1..N without gaps by ``group`` and then ``order``, NULL groups last.

    The numbers are those of ``dense_key`` over both.  Use it where every group is small
    and evaluating ``df`` twice gives the same rows.

    Plan: only the groups and their sizes are put in a global order.  Each group then
    knows the number it starts after, and its rows are numbered in a window over the group.
    So whole rows are shuffled by ``group`` alone, as a join on it has often done
    already, and they are not stored on the way.
    """
    columns = df.columns
    sizes = df.where(F.col(group).isNotNull()).groupBy(F.col(group).alias("_group")).agg(
        F.count(F.lit(1)).alias("_rows"))
    placed = stored_once(sizes.repartitionByRange(F.col("_group")).withColumn(
        "_part", F.spark_partition_id()), f"{name}-groups")
    totals = placed.groupBy(F.col("_part").alias("_in")).agg(F.sum("_rows").alias("_total"))
    offsets = totals.select("_in", (F.sum("_total").over(Window.orderBy("_in")) - F.col("_total")).alias("_offset"))
    within = F.sum("_rows").over(Window.partitionBy("_part").orderBy("_group")) - F.col("_rows")
    starts = placed.withColumn("_within", within).join(F.broadcast(offsets), F.col("_part") == F.col("_in")).select(
        "_group", (F.col("_offset") + F.col("_within")).alias("_start"))
    grouped = placed.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]

    rows = Window.partitionBy(group).orderBy(*order, F.xxhash64(*[F.col(c) for c in columns]).asc())
    start = F.coalesce("_start", F.lit(grouped))
    return df.join(starts, F.col(group) == F.col("_group"), "left").select(
        (start + F.row_number().over(rows)).cast("bigint").alias(name), *columns)
