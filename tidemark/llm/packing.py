"""Packing documents into training sequences of fixed length, as a cutting-stock problem.

Documents become token ids, and long ones are cut into pieces. Sequences are like
stock of one length, from which pieces of many lengths are cut. A histogram of the
piece lengths, rounded up to a few hundred classes, describes the whole corpus. A
linear program over patterns (how many pieces of each class share a sequence) finds
the fewest sequences. Patterns are not listed up front: the duals of the program
price each class, and a knapsack search finds the pattern worth adding next.

Only the histogram reaches the driver. Its size does not depend on the corpus. Pieces
are ranked within their class, and ranks map to places in the patterns by arithmetic.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import map_batches, stored
from tidemark.llm.textarrays import BYTE_VALUES, LOWER, Block, RangeHash, blocks

CAPACITY = 4096
GRAIN = 16
END_ID = 2
KNOWN_WORDS = 700_000
ROWS_AT_ONCE = 500
LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
CASELESS_VALUES = BYTE_VALUES[LOWER]
WORDS_IN_LINE = 64
MARKS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?#$%&*|"])


class WordTokens:
    """Token ids of whole texts, where each distinct word is tokenized once.

    It serves tokenizers that ignore case, treat white space only as a separator, and
    never join a letter with a following mark: there the tokens of a text are those of
    its words and marks, in order. Control tokens written out in a text count as
    themselves, as they do for the tokenizer.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.control = {token.content.encode(): number for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends_word[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.known, self.entries = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # hashes of words in order, and where their ids are listed
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, and the number of ids of each text."""
        raw = block.data.tobytes()
        if not any(token in raw for token in self.control):
            return self._encode_words(block, raw)
        # Cut the texts around control tokens, and put the ids of those in afterwards.
        found = [(m.start(), m.end(), self.control[m[0]]) for m in re.finditer(b"|".join(map(re.escape, self.control)), raw)]
        start, end, number = np.array(found, np.int64).T
        inside = block.owner(start) == block.owner(end - 1)
        start, end, number = start[inside], end[inside], number[inside]
        edges = np.unique(np.concatenate([block.offsets, start, end]))
        ids, counts = self._encode_words(Block(0, len(edges) - 1, block.data, edges), raw)
        control = np.searchsorted(edges, start)
        plain = np.ones(len(counts), bool)
        plain[control] = False
        sizes = np.where(plain, counts, 1)
        merged = np.zeros(sizes.sum(), np.uint32)
        merged[np.repeat(plain, sizes)] = ids[np.repeat(plain, counts)]
        merged[(np.cumsum(sizes) - sizes)[control]] = number
        return merged, np.bincount(block.owner(edges[:-1]), weights=sizes, minlength=block.texts).astype(np.int64)

    def _encode_words(self, block: Block, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        cuts = np.flatnonzero(LETTERS[block.data[:-1]] & MARKS[block.data[1:]]) + 1
        starts, ends = block.words(cuts=cuts)
        place, distinct = pd.factorize(RangeHash(CASELESS_VALUES[block.data]).of(starts, ends))
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        new = np.flatnonzero(self._entries_of(distinct) < 0)
        if len(new):
            first = np.zeros(len(distinct), np.int64)
            first[place[::-1]] = np.arange(len(place))[::-1]
            new = new[np.argsort(distinct[new])]
            sizes, ids = self._tokenize([raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            at = np.searchsorted(self.known, distinct[new])
            self.known = np.insert(self.known, at, distinct[new])
            self.entries = np.insert(self.entries, at, len(self.starts) + np.arange(len(new)))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, ids])
        entry = self._entries_of(distinct)[place]
        sizes = self.sizes[entry]
        before = np.cumsum(sizes) - sizes
        ids = self.ids[np.repeat(self.starts[entry] - before, sizes) + np.arange(sizes.sum())]
        return ids, np.bincount(block.owner(starts), weights=sizes, minlength=block.texts).astype(np.int64)

    def _entries_of(self, hashes: np.ndarray) -> np.ndarray:
        """Where the ids of each word are listed, or -1 for a word not met before."""
        if not len(self.known):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.entries[at], -1)

    def _tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word, and all ids.

        Words of letters only are tokenized many at a time, since a call costs more than
        a word. The tokens that end a word tell them apart. A line where their number is
        not that of its words is done again word by word.
        """
        letters = [i for i, word in enumerate(words) if word.isalpha()]
        lines = [letters[i : i + WORDS_IN_LINE] for i in range(0, len(letters), WORDS_IN_LINE)]
        single = [i for i, word in enumerate(words) if not word.isalpha()]
        found: list[list[int]] = [[]] * len(words)
        for line, encoded in zip(lines, self._encode_all([" ".join([words[i] for i in line]) for line in lines])):
            ends = np.flatnonzero(self.ends_word[encoded]) + 1
            if len(ends) == len(line) and ends[-1] == len(encoded):
                for i, start, end in zip(line, [0, *ends.tolist()], ends.tolist()):
                    found[i] = encoded[start:end]
            else:
                single += line
        for i, encoded in zip(single, self._encode_all([words[i] for i in single])):
            found[i] = encoded
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return sizes, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))

    def _encode_all(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


_TOKENS: dict[str, WordTokens] = {}


def _tokens_of(definition: str) -> WordTokens:
    """The tokenizer of this worker process, kept between tasks."""
    if definition not in _TOKENS:
        _TOKENS.clear()
        _TOKENS[definition] = WordTokens(definition)
    return _TOKENS[definition]


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of every whole text, cut into pieces of at most ``capacity`` ids.

    Columns: ``doc_id, start, length, doc_tokens, ids_crc32, ids``. ``ids`` holds
    little-endian unsigned 32-bit numbers. Each text ends with ``end_id``, so a null or
    empty text has that id alone. ``start`` counts the ids before a piece in its text.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = _tokens_of(shared.value)
        # A few rows at a time, so that no copy of a whole batch is held beside it.
        for part in (batch.slice(first, ROWS_AT_ONCE) for first in range(0, batch.num_rows, ROWS_AT_ONCE)):
            for block in blocks(part.column(1), 2 << 20):
                words, counts = tokens.encode(block)
                totals = counts + 1
                ends = np.cumsum(totals)
                ids = np.full(ends[-1], end_id, "<u4")
                inside = np.ones(len(ids), bool)
                inside[ends - 1] = False
                ids[inside] = words
                number = -(-totals // capacity)
                owner = np.repeat(np.arange(block.texts), number)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)) * capacity
                length = np.minimum(capacity, totals[owner] - start)
                at = (ends - totals)[owner] + start
                raw = memoryview(ids).cast("B")
                pieces = [raw[4 * a : 4 * (a + n)] for a, n in zip(at.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays([
                    part.column(0).slice(block.first, block.texts).take(pa.array(owner)), pa.array(start), pa.array(length), pa.array(totals[owner]),
                    pa.array([zlib.crc32(p) for p in pieces], pa.int64()), pa.array([bytes(p) for p in pieces], pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids"])

    return map_batches(rows, cut, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, ids_crc32 bigint, ids binary")


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of the highest total price that fits (knapsack, by dynamic programming)."""
    best, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        best[room] = best[room - 1]
        if fits:
            totals = best[room - sizes[:fits]] + prices[:fits]
            top = int(totals.argmax())
            if totals[top] > best[room]:
                best[room], chosen[room] = totals[top], top
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= sizes[chosen[room]]
    return float(best[capacity]), pattern


def cutting_plan(demand: dict[int, int], capacity: int, steps: int = 4000, slack: float = 5e-4) -> list[tuple[dict[int, int], int]]:
    """Patterns and how many sequences use each, so that every piece has a place.

    ``demand`` maps a size to its number of pieces. The linear program is solved by
    the simplex method, one column at a time. It stops when no pattern can lower the
    number of sequences by more than ``slack`` of it. Whole numbers of patterns are
    used, and the few pieces left over are placed largest first.
    """
    sizes = np.array(sorted(size for size, count in demand.items() if count), np.int64)
    if not len(sizes):
        return []
    needed = np.array([demand[int(size)] for size in sizes], float)
    patterns = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    used = inverse @ needed
    for _ in range(steps):
        value, pattern = _best_pattern(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + slack:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratio.argmin())
        patterns[:, leaving] = pattern
        pivot = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, pivot)
        inverse[leaving] = pivot
        used = np.maximum(inverse @ needed, 0)
    whole = np.floor(used + 1e-6)
    left = needed - patterns @ whole
    while (left < 0).any():  # a rounding error upwards: take that pattern back
        whole[int((patterns * (left < 0)[:, None]).sum(axis=0).argmax() if whole.any() else 0)] -= 1
        left = needed - patterns @ whole
    plan = [({int(sizes[i]): int(p[i]) for i in np.flatnonzero(p)}, int(n)) for p, n in zip(patterns.T, whole) if n]
    open_bins: list[tuple[int, dict[int, int]]] = []
    for size, count in sorted(zip(sizes.tolist(), left.astype(int).tolist()), reverse=True):
        for _ in range(count):
            best = min((i for i, b in enumerate(open_bins) if b[0] >= size), key=lambda i: open_bins[i][0], default=None)
            room, content = open_bins.pop(best) if best is not None else (capacity, {})
            content[size] = content.get(size, 0) + 1
            open_bins.append((room - size, content))
    return plan + [(content, 1) for _, content in open_bins]


@dataclass
class Places:
    """For each size, stretches of ranks: where one starts, its first sequence and the number of its sequences."""

    keys: np.ndarray
    first: np.ndarray
    count: np.ndarray
    RANKS = 1 << 50

    @classmethod
    def of(cls, plan: list[tuple[dict[int, int], int]]) -> Places:
        rows, taken, sequence = [], {}, 0
        for pattern, count in plan:
            for size, number in pattern.items():
                rows.append((size * cls.RANKS + taken.get(size, 0), sequence, count))
                taken[size] = taken.get(size, 0) + number * count
            sequence += count
        keys, first, count = np.array(sorted(rows), np.int64).reshape(-1, 3).T
        return cls(keys, first, count)

    def sequence(self, size: np.ndarray, rank: np.ndarray) -> np.ndarray:
        key = size * self.RANKS + rank
        at = np.searchsorted(self.keys, key, side="right") - 1
        return self.first[at] + (key - self.keys[at]) % self.count[at]


def pack(pieces: DataFrame, capacity: int = CAPACITY, grain: int = GRAIN, rows_per_group: int = 100_000) -> DataFrame:
    """Give every piece a place: its columns, with ``sequence_id`` and ``offset``.

    ``pieces`` has ``length`` (1 to ``capacity``) and should be stored, since it is read
    twice. Within a sequence the offsets leave no gaps. Equal rows get a place each. An
    empty table gives an empty result.
    """
    size = F.ceil(F.col("length") / grain).cast("long")
    sized = pieces.withColumn("__size", size).withColumn("__group", F.lit(0))
    demand = {r["__size"]: r["count"] for r in sized.groupBy("__size").count().collect()}
    places = Places.of(cutting_plan(demand, capacity // grain)) if demand else None
    # A size may be very frequent, so its pieces are ranked in groups by hash, and each group starts where the last one ended.
    groups = max(16, sum(demand.values()) // rows_per_group)
    spread = F.pmod(F.xxhash64(*pieces.columns), F.lit(groups))
    sized = sized.withColumn("__group", spread)
    counts = sized.groupBy("__size", "__group").agg(F.count("*").alias("__n"))
    before = Window.partitionBy("__size").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("__size", "__group", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    order = Window.partitionBy("__size", "__group").orderBy(*pieces.columns)
    ranked = sized.withColumn("__rank", F.row_number().over(order) - 1).join(counts, ["__size", "__group"])
    ranked = ranked.select(F.col("__size"), (F.col("__rank") + F.col("__before")).cast("long").alias("__rank"), *pieces.columns)

    def place(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = places.sequence(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(found)], names=[*batch.schema.names[2:], "sequence_id"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id bigint"
    inside = Window.partitionBy("sequence_id").orderBy(*pieces.columns).rowsBetween(Window.unboundedPreceding, -1)
    return map_batches(ranked, place, schema).withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)).cast("long"))


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The packed corpus: one row per piece, with its token ids and its place in a sequence.

    To build sequence ``s``, concatenate the ``ids`` of its pieces by ``offset``. Columns:
    ``sequence_id, offset, doc_id, start, length, ids``. Null and empty texts hold the end
    id alone, and repeated documents get a place each.
    """
    pieces = token_pieces(docs, tokenizer_file, id_col, text_col, capacity, end_id)
    pieces = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces", compression="zstd")
    places = pack(pieces.select("piece", "length"), capacity).select("piece", "sequence_id", "offset")
    return pieces.join(places, "piece").select("sequence_id", "offset", "doc_id", "start", "length", "ids")


def packing(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = stored(token_pieces(docs, word_tokenizer(tokenizer_dir)), "pieces", compression="zstd").drop("ids")
    return pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def word_tokenizer(folder: str | None = None) -> str:
    """The word-level tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
