"""Passages that repeat across documents, found by ranking positions at growing lengths.

A suffix array ranks text positions by what follows them. Prefix doubling builds the
ranks in rounds: positions with equal short prefixes are compared at longer ones, and
positions that have become unique drop out. The same happens here, with three changes
that keep it small. Only the lengths up to the threshold matter. Ranks only need to be
equal or not, so hashes serve. And not every position takes part: of the 16-byte strings
within each 50 bytes, the one with the smallest hash is the anchor. Equal strings of 50
bytes have equal anchors at the same place, so no repeat is missed.

1. Spark sorts anchors by their 16 bytes. Anchors found in one document only drop out.
2. Among the rest, anchors with equal surroundings (every 50 bytes around them) are
   repeats as a whole.
3. Anchors with equal 16 bytes but different surroundings lie at the edge of a repeat.
   Their surroundings are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import map_batches, stored
from tidemark.llm.textarrays import BYTE_VALUES, Block, RangeHash, blocks, mix

LENGTH, GRAM = 50, 16
SPREAD = LENGTH - GRAM  # an anchor lies at most so far into its string
AROUND = SPREAD + LENGTH  # bytes of all strings around an anchor
WINDOWS = SPREAD + 1


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours, by doubling."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def anchors(block: Block) -> np.ndarray:
    """Positions whose 16 bytes have the smallest hash in some 50 bytes of one text. Ties are all anchors."""
    data, hashes = block.data, RangeHash(BYTE_VALUES[block.data])
    if len(data) < LENGTH:
        return np.zeros(0, np.int64)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM) | np.uint64(1)
    least = _sliding(grams, WINDOWS, np.minimum)
    for end in block.offsets[1:-1]:  # windows that cross into the next text do not count
        least[max(0, end - LENGTH + 1) : end] = 0
    padded = np.concatenate([np.zeros(SPREAD, np.uint64), least, np.zeros(SPREAD, np.uint64)])
    return np.flatnonzero(_sliding(padded, WINDOWS, np.maximum) == grams)


def _key(doc: Column, text: Column) -> list[Column]:
    """What tells texts apart: the id as a number, nulls last, and 31 bits of the text for ids that repeat."""
    return [F.coalesce(doc.cast("long"), F.lit((1 << 63) - 1)).alias("id"), F.xxhash64(text).bitwiseAND(F.lit((1 << 31) - 1)).alias("check")]


def _list_anchors(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ids, checks = (batch.column(i).to_numpy() for i in (1, 2))
    for block in blocks(batch.column(0)):
        at = anchors(block)
        owner = block.owner(at)
        low, high = np.maximum(at - SPREAD, block.offsets[owner]), np.minimum(at + LENGTH, block.offsets[owner + 1])
        hashes = RangeHash(BYTE_VALUES[block.data])
        around = hashes.of(low, high) ^ mix((at - low).astype(np.uint64))
        place = checks[block.first + owner] << 32 | at - block.offsets[owner]
        yield pa.RecordBatch.from_arrays([pa.array(hashes.of(at, at + GRAM).view(np.int64)), pa.array(around.view(np.int64)),
                                          pa.array(ids[block.first + owner]), pa.array(place)], names=["gram", "around", "id", "place"])


def _surroundings(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The bytes around each listed anchor, padded to one length, and how many are missing on the left."""
    for i, text in enumerate(batch.column("text")):
        data = np.frombuffer(text.as_buffer(), np.uint8)
        marks = batch.column("marks")[i].values
        place, gram = marks.field("place"), marks.field("gram")
        at = place.to_numpy() & 0xFFFFFFFF
        index = at[:, None] + np.arange(-SPREAD, LENGTH)
        around = data[np.clip(index, 0, len(data) - 1)]
        first, last = np.maximum(SPREAD - at, 0), np.minimum(len(data) - at - LENGTH, 0) + SPREAD
        raw = pa.FixedSizeBinaryArray.from_buffers(pa.binary(AROUND), len(at), [None, pa.py_buffer(np.ascontiguousarray(around))])
        yield pa.RecordBatch.from_arrays([gram, pa.array(np.full(len(at), batch.column("id")[i].as_py())), place, raw.cast(pa.binary()),
                                          pa.array(first), pa.array(last)], names=["gram", "id", "place", "bytes", "first", "last"])


def _compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the windows seen in an earlier document. Rows come sorted by gram and id.

    Only windows of the gram that a batch ends with are carried over to the next batch.
    """
    carried, carried_ids = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        gram, ids, place, first, last = (batch.column(c).to_numpy() for c in ("gram", "id", "place", "first", "last"))
        data = np.frombuffer(b"".join(batch.column("bytes").to_pylist()), np.uint8)
        at = np.arange(len(gram))[:, None] * AROUND + np.arange(WINDOWS)
        key = mix(RangeHash(BYTE_VALUES[data]).of(at, at + LENGTH) ^ mix(gram.view(np.uint64))[:, None] + np.arange(WINDOWS, dtype=np.uint64))
        offset = np.arange(WINDOWS)
        valid = (offset >= first[:, None]) & (offset <= last[:, None])
        row, column = np.nonzero(valid)
        keys, owners = np.concatenate([carried, key[valid]]), np.concatenate([carried_ids, ids[row]])
        _, earliest, group = np.unique(keys, return_index=True, return_inverse=True)
        seen = np.zeros((len(gram), WINDOWS + 2), np.int8)
        seen[row, column + 1] = (owners[earliest][group] < owners)[len(carried) :]
        edges = np.diff(seen, axis=1)
        (row, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        start = (place[row] & 0xFFFFFFFF) - SPREAD + begin
        yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(place[row] >> 32), pa.array(start), pa.array(start + end - begin - 1 + LENGTH)],
                                         names=["id", "check", "start", "end"])
        same = np.concatenate([np.full(len(carried), gram[0] == gram[-1]), (gram == gram[-1])[np.nonzero(valid)[0]]])
        kept = earliest[same[earliest]]
        carried, carried_ids = keys[kept], owners[kept]


def _cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Delete the listed ranges from each text."""
    sizes, removed, runs, kept = [], [], [], []
    for text, spans in zip(batch.column(0), batch.column(1)):
        data = np.frombuffer(text.as_buffer(), np.uint8)
        depth = np.zeros(len(data) + 1, np.int64)
        if spans.is_valid:
            np.add.at(depth, np.maximum(spans.values.field("start").to_numpy(), 0), 1)
            np.add.at(depth, np.minimum(spans.values.field("end").to_numpy(), len(data)), -1)
        gone = np.cumsum(depth[:-1]) > 0
        sizes.append(len(data))
        removed.append(int(gone.sum()))
        runs.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
        kept.append(data[~gone].tobytes())
    yield pa.RecordBatch.from_arrays([*batch.columns[2:], *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(kept, pa.binary())],
                                     names=[*batch.schema.names[2:], "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the passages of 50 bytes or more that also start in a document of a smaller id.

    Columns: ``doc_id, n_bytes, n_removed, n_spans, kept``. ``kept`` holds the remaining
    bytes. A cut can fall inside a character, so they are binary. Repeats are judged on
    the texts as given. Repeats within one document stay, and so do repeats between rows
    of one id. Null ids rank after all others and count as one document. A null text
    counts as empty. Each input row gives one row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(text.alias("text"), F.col(id_col).alias("doc_id"), *_key(F.col(id_col), text))
    listed = map_batches(rows.select("text", "id", "check"), _list_anchors, "gram bigint, around bigint, id bigint, place bigint").repartition("gram")
    exact, gram = Window.partitionBy("gram", "around"), Window.partitionBy("gram")
    ranked = (listed.withColumn("earliest", F.min("id").over(exact))
              .withColumn("low", F.min("id").over(gram)).withColumn("high", F.max("id").over(gram))
              .withColumn("differ", F.min("around").over(gram) < F.max("around").over(gram)))
    marks = ranked.filter("low < high AND (earliest < id OR differ)")
    marks = stored(marks.select("gram", "id", "place", (F.col("earliest") < F.col("id")).alias("whole")), "anchors")
    check, at = F.shiftright("place", 32).alias("check"), F.col("place").bitwiseAND(F.lit(0xFFFFFFFF))
    # The exchange of texts by key serves both this join and the last one, as long as both
    # read the same columns and neither key can be null, which would add a filter to one of them.
    edges = marks.filter("NOT whole").groupBy("id", check).agg(F.collect_list(F.struct("place", "gram")).alias("marks"))
    texts = rows.repartition("id", "check")
    around = map_batches(texts.join(edges, ["id", "check"]).select("id", "text", "marks", "doc_id"), _surroundings,
                         "gram bigint, id bigint, place bigint, bytes binary, first bigint, last bigint")
    partial = around.repartition("gram").sortWithinPartitions("gram", "id").mapInArrow(_compare_windows, "id bigint, check bigint, start bigint, end bigint")
    full = marks.filter("whole").select("id", check, (at - SPREAD).alias("start"), (at + LENGTH).alias("end"))
    spans = full.unionByName(partial).groupBy("id", "check").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(texts.join(spans, ["id", "check"], "left").select("text", "spans", "doc_id"), _cut,
                       f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_spans(spark, sf_dir: str) -> DataFrame:
    """What is left of every document without passages repeated from earlier ones."""
    cut = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
