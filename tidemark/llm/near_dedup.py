"""Near-duplicate detection on bags of word shingles, with BagMinHash signatures.

A text is the bag of its five-word shingles, repeats included. Two texts are similar
when the weighted Jaccard similarity of their bags is at least 0.8.

A signature has one number per component. Each unit of weight of each shingle runs a
Poisson process of points in time, and each point falls on a random component. The
component keeps its earliest point, so two texts agree on a component with probability
equal to their similarity. Weights form a hierarchy: 1, 2, 3-4, 5-8 and so on. Each level
has one process for all its units, and a weight that ends within a level keeps only the
points of its own units. A shingle found a thousand times therefore needs ten processes.

Texts that agree on a whole band of components are candidates. Every candidate link is
verified on the texts themselves. A large group is never expanded into all its pairs:
members are first compared with the most central member of their bucket, then with one
drawn by chance. What this leaves in different classes is compared group by group, as
matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.frames import map_batches, matching, stored
from tidemark.llm.textarrays import BYTE_VALUES, Block, RangeHash, blocks, in_text, mix, runs_of

SHINGLE = 5
SIMILAR = 0.8
BANDS, ROWS = 20, 6
SIZE = BANDS * ROWS
GROUP, GROUP_BYTES, MATRIX_COLUMNS = 128, 4 << 20, 1 << 15
POINTS = np.cumsum([exp(-1) / factorial(k) for k in range(18)])
STEP, DRAW = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


def _uniform(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(np.float64) * 2.0**-53


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and hash of every shingle of a block, and the hash of every text's words, as (texts, 2).

    A text of fewer than five words has one shingle of all its words. Texts without
    words have one shingle too, so they are equal to each other.
    """
    starts, ends = block.words()
    owner = block.owner(starts)
    words = RangeHash(BYTE_VALUES[block.data]).of(starts, ends)
    runs = RangeHash(words)
    at, texts = runs_of(owner, SHINGLE)
    first = np.searchsorted(owner, np.arange(block.texts + 1))
    whole = np.stack([runs.of(first[:-1], first[1:]), RangeHash(mix(words + STEP)).of(first[:-1], first[1:])], axis=1)
    short = np.flatnonzero(np.diff(first) < SHINGLE)
    return np.concatenate([texts, short]), np.concatenate([runs.of(at, at + SHINGLE), whole[short, 0]]), whole


def signatures(owner: np.ndarray, shingle: np.ndarray, texts: int) -> np.ndarray:
    """BagMinHash signatures as (texts, SIZE): the time of the earliest point of each component."""
    _, first, count = np.unique(in_text(shingle, owner), return_index=True, return_counts=True)
    owner, shingle = owner[first], shingle[first]
    weight = np.bincount(owner, weights=count, minlength=texts)
    earliest = np.full(texts * SIZE, np.inf)
    levels = [(0, 1, np.arange(len(owner)))]  # units below the level, units in it, shingles that reach it
    while (reach := levels[-1][2][count[levels[-1][2]] > levels[-1][0] + levels[-1][1]]).size:
        below = levels[-1][0] + levels[-1][1]
        levels.append((below, below, reach))
    done = np.zeros(texts, np.int64)
    goal = np.ceil(SIZE * (log(SIZE) + 3) / np.maximum(weight, 1)).astype(np.int64)
    open_texts = np.ones(texts, bool)
    while open_texts.any():
        for level, (below, units, who) in enumerate(levels):
            who = who[open_texts[owner[who]]]
            # One expected point in each slice of time. A level of many units has shorter slices.
            begin, slices = done[owner[who]] * units, (goal - done)[owner[who]] * units
            process = np.repeat(np.arange(len(who)), slices)
            number = np.arange(len(process)) - np.repeat(np.cumsum(slices) - slices, slices) + begin[process]
            seed = mix((shingle[who] ^ mix(np.full(len(who), level, np.uint64) + DRAW))[process] + number.astype(np.uint64) * STEP)
            points = np.searchsorted(POINTS, _uniform(seed))
            which = np.repeat(np.arange(len(process)), points)
            nth = np.arange(len(which)) - np.repeat(np.cumsum(points) - points, points)
            draw = mix(seed[which] ^ mix((nth + 1).astype(np.uint64) * DRAW))
            time = (number[which] + _uniform(draw)) / units
            draw = mix(draw + STEP)
            component = (draw >> np.uint64(32)).astype(np.int64) % SIZE
            text = owner[who][process[which]]
            if units > 1:
                unit = below + 1 + (draw & np.uint64(0xFFFFFFFF)).astype(np.int64) % units
                inside = unit <= count[who][process[which]]
                time, component, text = time[inside], component[inside], text[inside]
            np.minimum.at(earliest, text * SIZE + component, time)
        open_texts = np.isinf(earliest.reshape(texts, SIZE)).any(axis=1)
        done = np.where(open_texts, goal, done)
        goal = np.where(open_texts, goal * 2, goal)
    return earliest.reshape(texts, SIZE)


def _bands(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for block in blocks(batch.column(0)):
        owner, shingle, whole = shingles(block)
        bits = signatures(owner, shingle, block.texts).view(np.uint64).reshape(block.texts, BANDS, ROWS)
        bands = np.zeros((block.texts, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(ROWS):
            bands = mix(bands * STEP + bits[:, :, row])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(block.texts + 1, dtype=np.int32) * BANDS), pa.array(bands.view(np.int64).ravel()))
        part = batch.slice(block.first, block.texts)
        yield pa.RecordBatch.from_arrays([*part.columns[1:], *map(pa.array, whole.view(np.int64).T.copy()), lists],
                                         names=[*part.schema.names[1:], "key_a", "key_b", "bands"])


def similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle bags of each pair of texts."""
    sides = [shingles(next(blocks(texts, 1 << 62)))[:2] for texts in (left, right)]
    pair = np.concatenate([s[0] for s in sides])
    _, first, place = np.unique(in_text(np.concatenate([s[1] for s in sides]), pair), return_index=True, return_inverse=True)
    split = len(sides[0][0])
    counts = [np.bincount(p, minlength=len(first)) for p in (place[:split], place[split:])]
    total = lambda x: np.bincount(pair[first], weights=x, minlength=len(left))
    return total(np.minimum(*counts)) / total(np.maximum(*counts))


def _verified(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = pc.add(pc.binary_length(batch.column(2)), pc.binary_length(batch.column(3))).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes.astype(np.int64)) // (2 << 20)
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for first, last in zip(edges, edges[1:]):
        rows = batch.slice(first, last - first)
        alike = pa.array(similarity(rows.column(2), rows.column(3)) >= SIMILAR)
        yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1)], names=["a", "b"]).filter(alike)


def _compare_rest(members: DataFrame, texts: DataFrame) -> DataFrame:
    """All links between different classes of a bucket, for buckets of three or more: ``a, b``.

    Members are packed into groups by hash, and groups are compared as matrices. So the rows to join
    are far fewer than the pairs compared. A bucket has as many groups as its texts and their bytes ask
    for, and the pairs of groups of a large bucket are spread over many tasks.
    """
    sizes = members.join(texts.select("node", "bytes"), "node").groupBy("band").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    groups = F.ceil(F.greatest(F.col("n") / GROUP, F.col("bytes") / GROUP_BYTES, F.lit(1.0)))
    sizes = sizes.filter("n > 2").select("band", groups.alias("groups"))
    packed = (members.join(sizes, "band").withColumn("group", F.pmod(F.xxhash64("node", "band"), "groups"))
              .join(texts.select("node", "text"), "node").groupBy("band", "groups", "group").agg(
        F.collect_list("node").alias("nodes"), F.collect_list("class").alias("classes"), F.collect_list("text").alias("texts")))
    parts = F.ceil(F.sqrt("groups"))
    one = packed.withColumn("part", F.col("group") % parts)
    other = packed.select("band", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("part"),
                          *[F.col(c).alias(f"other_{c}") for c in ("group", "nodes", "classes", "texts")])
    both = one.join(other, ["band", "part"]).filter("group <= other_group").select(
        "nodes", "classes", "texts", "other_nodes", "other_classes", "other_texts")
    return map_batches(both, _matrix_links, "a bigint, b bigint").distinct()


def _matrix_links(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row in range(batch.num_rows):
        nodes, classes, texts, other_nodes, other_classes, other_texts = (c[row].values for c in batch.columns)
        owner, shingle, _ = shingles(next(blocks(pa.chunked_array([texts, other_texts]), 1 << 62)))
        # The second find of a shingle in a text is an element of its own, and so on. Bags become sets.
        order = np.lexsort((shingle, owner))
        owner, shingle = owner[order], shingle[order]
        fresh = np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])])
        first = np.flatnonzero(fresh)
        nth = np.arange(len(owner)) - np.repeat(first, np.diff(np.append(first, len(owner))))
        _, element = np.unique(mix(shingle + nth.astype(np.uint64) * STEP), return_inverse=True)
        split, total = len(nodes), len(nodes) + len(other_nodes)
        both = np.zeros((split, total - split))
        for start in range(0, int(element.max()) + 1, MATRIX_COLUMNS):
            here = (element >= start) & (element < start + MATRIX_COLUMNS)
            table = np.zeros((total, min(MATRIX_COLUMNS, int(element.max()) + 1 - start)), np.float32)
            table[owner[here], element[here] - start] = 1
            both += table[:split] @ table[split:].T
        size = np.bincount(owner, minlength=total)
        alike = both >= SIMILAR * (size[:split, None] + size[None, split:] - both) - 1e-9
        alike &= classes.to_numpy()[:, None] != other_classes.to_numpy()
        left, right = np.nonzero(alike)
        yield pa.RecordBatch.from_arrays([nodes.take(pa.array(left)), other_nodes.take(pa.array(right))], names=["a", "b"])


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of every document: ``doc_id, class_id, class_size, kept`` and ``text_check``.

    Documents are in one class when a chain of similar texts links them. The class is
    named by its smallest id, and that document is kept. Texts with the same words are
    always in one class, and so are all null, empty and blank texts. Null ids rank after
    all others. Rows that repeat both id and text are all marked kept;
    ``keep_dissimilar`` leaves one of them. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(text.alias("text"), F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_check"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    signed = map_batches(rows, _bands, f"doc_id {kind}, text_check bigint, key_a bigint, key_b bigint, bands array<bigint>")
    signed = stored(signed, "signatures")
    sample = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_check")
    distinct = signed.groupBy("key_a", "key_b").agg(F.min(sample).alias("sample"), F.any_value("bands").alias("bands"))
    nodes = stored(distinct.select(F.monotonically_increasing_id().alias("node"), "key_a", "key_b", "sample.doc_id", "sample.text_check", "bands"), "nodes")

    # A text is central when it shares many buckets with many others.
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = members.join(shared, "band").groupBy("node").agg(F.sum("n").alias("central"), F.collect_list("band").alias("bands"))
    members = stored(members.select("node", "central", F.explode("bands").alias("band")), "members")
    wanted = members.select("node").distinct().join(nodes.select("node", "doc_id", "text_check"), "node")
    wanted = wanted.select("node", F.col("doc_id").alias("id"), F.col("text_check").alias("check"))
    texts = rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_check") == F.col("check")))
    texts = stored(texts.select("node", "text", F.octet_length("text").alias("bytes")), "texts", compression="zstd")

    def verify(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select("a", "b").distinct()
        with_texts = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                      .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
        return map_batches(with_texts.select("a", "b", "text_a", "text_b"), _verified, "a bigint, b bigint")

    links, classes = None, None
    for turn in ("central", "chance", "rest"):
        placed = members.withColumn("class", F.col("node")) if classes is None else members.join(
            classes.withColumnRenamed("component", "class"), "node", "left").withColumn("class", F.coalesce("class", "node"))
        # Buckets whose members are all in one class have nothing left to compare.
        rank = F.struct("central", "node") if turn == "central" else F.struct(F.xxhash64("node", "band"))
        split = placed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"),
                                           F.max_by(F.struct("node", "class"), rank).alias("leader"))
        split = split.filter("low < high").select("band", "leader")
        if turn == "rest":
            found = stored(_compare_rest(placed.join(split.select("band"), "band"), texts), "similar")
        else:
            pairs = placed.join(split, "band").filter("class <> leader.class").select(F.col("node").alias("a"), F.col("leader.node").alias("b"))
            found = stored(verify(pairs), "similar")
        links = found if links is None else links.unionByName(found)
        classes = stored(components(links), "classes")

    keys = nodes.select("node", "key_a", "key_b").join(classes, "node", "left").select("key_a", "key_b", F.coalesce("component", "node").alias("class"))
    placed = signed.select("doc_id", "text_check", "key_a", "key_b").join(keys, ["key_a", "key_b"])
    best = placed.groupBy("class").agg(F.min(sample).alias("best"), F.count("*").alias("class_size"))
    kept = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("text_check") == F.col("best.text_check"))
    return placed.join(best, "class").select("doc_id", F.col("best.doc_id").alias("class_id"), "class_size", kept.alias("kept"), "text_check")


def keep_dissimilar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near copies: one of each class, all columns unchanged."""
    kept = near_groups(docs, id_col, text_col).filter("kept").groupBy("doc_id", "text_check").agg(F.count("*").alias("times"))
    check = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    on = {"doc_id": F.col(id_col), "text_check": check}
    again = matching(docs, kept.filter("times > 1"), on).select(F.struct("*").alias("row"), F.col(id_col).alias("id"), check.alias("check"))
    again = again.dropDuplicates(["id", "check"]).select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
    return matching(docs, kept.filter("times = 1"), on).unionByName(again)


def near_dedup(spark, sf_dir: str) -> DataFrame:
    """Every document with its class of similar texts and whether it stays."""
    return near_groups(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("text_check")
