"""Aligning the tokens of two tokenizers over the same text.

Two tokenizers cut a text in different places. Where both end a token at the same byte,
the text falls into groups: the smallest stretches that whole tokens of both sides cover.
Tokens of different sides that share a byte are linked. Links counted over the whole
corpus show which token of one vocabulary stands for which of the other.

Groups are found by pointer jumping. Every token points to the farthest-right token that
overlaps it. Following the pointers from all tokens at once, each time twice as far, ends
at the last token of each group, which labels the group.

Both tokenizers break texts before a space that follows a letter or mark. So each distinct
word is tokenized and aligned once, and texts are put together from their words.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import map_batches, stored
from tidemark.llm.textarrays import BYTE_VALUES, Block, RangeHash, blocks

KNOWN_WORDS = 150_000
WORDS_IN_LINE = 64
LINES_AT_ONCE = 64
BLOCK_BYTES = 1 << 20
PIECE_SPACE = "▁"

# A word may only end in a byte that is no part of any white space, neither ASCII nor a last byte of a longer one.
SOLID = np.ones(256, bool)
SOLID[[*range(0x21), 0x7F, *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False
# Byte-level vocabularies write these bytes as themselves, and the others, in order, as the characters from 256 on.
PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def overlap_groups(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, for two ways to cut the same bytes.

    Tokens are given by where they end. A group is named by its last token in ``second_ends``.
    """
    first_starts, second_starts = (np.concatenate([[0], ends[:-1]]) for ends in (first_ends, second_ends))
    n = len(first_ends)
    # The last overlapping token of the other side. One of the second side ends the group unless the other reaches further.
    across = n + np.searchsorted(second_starts, first_ends) - 1
    back = np.searchsorted(first_starts, second_ends) - 1
    pointer = np.concatenate([across, np.where(first_ends[back] > second_ends, back, n + np.arange(len(second_ends)))])
    while True:
        further = pointer[pointer]
        if np.array_equal(further, pointer):
            return pointer[:n] - n, pointer[n:] - n
        pointer = further


def overlap_links(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a token of each side that share a byte, in order."""
    first_starts, second_starts = (np.concatenate([[0], ends[:-1]]) for ends in (first_ends, second_ends))
    start = np.searchsorted(second_ends, first_starts, side="right")
    sizes = np.searchsorted(second_starts, first_ends) - start
    return np.repeat(np.arange(len(first_ends)), sizes), _ranges(start, sizes)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, one range after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _place_type(pairs: int) -> np.dtype:
    """How the places of a block's pairs are stored: in two bytes each, if that is enough."""
    return np.dtype("<u2" if pairs <= 1 << 16 else "<u4")


class WordAlignments:
    """The aligned tokens of words, each worked out once. A word here starts with its space."""

    def __init__(self, first: str, second: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_str(first), SentencePieceProcessor(model_proto=second)
        self.first.encode_special_tokens = True
        others = [b for b in range(256) if b not in set(PRINTED)]
        byte_of = {chr(b): b for b in PRINTED} | {chr(256 + i): b for i, b in enumerate(others)}
        self.first_bytes = {number: bytes(byte_of.get(c, 0) for c in token) for token, number in self.first.get_vocab().items()}
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(piece[3:-1], 16)]) if self.second.is_byte(i) else piece.replace(PIECE_SPACE, " ").encode()
                             for i, piece in enumerate(pieces)]
        self.first_sizes = np.zeros(max(self.first_bytes) + 1, np.int64)
        self.first_sizes[list(self.first_bytes)] = [len(b) for b in self.first_bytes.values()]
        self.second_sizes = np.array([len(b) for b in self.second_bytes])
        self.most = max(len(self.first_sizes), len(self.second_sizes))
        self.numerals = [f"{i}{mark}" for mark in ",|;" for i in range(self.most)]
        self.forget()

    def forget(self) -> None:
        self.known, self.entries = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.pairs: dict[int, int] = {}
        # By entry: tokens of either side, groups, whether the tokens spell the word, and its links as pair numbers.
        self.tallies = np.zeros((0, 4), np.int64)
        self.groups: list[str] = []
        self.link_starts, self.link_sizes, self.links = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def entries_of(self, block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The entry of every word of a block."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        place, distinct = pd.factorize(RangeHash(BYTE_VALUES[block.data]).of(starts, ends))
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            example = np.zeros(len(distinct), np.int64)
            example[place[::-1]] = np.arange(len(place))[::-1]
            raw = block.data.tobytes()
            new = new[np.argsort(distinct[new])]
            numbers = self._learn([raw[a:b] for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist())])
            at = np.searchsorted(self.known, distinct[new])
            self.known = np.insert(self.known, at, distinct[new])
            self.entries = np.insert(self.entries, at, numbers)
        return self.entries[np.searchsorted(self.known, distinct)][place]

    def _learn(self, words: list[bytes]) -> np.ndarray:
        """Tokenize and align new words. Returns their entries."""
        joined = [i for i, word in enumerate(words) if SOLID[word[-1]]]
        lines = [joined[i : i + WORDS_IN_LINE] for i in range(0, len(joined), WORDS_IN_LINE)]
        lines += [[i] for i, word in enumerate(words) if not SOLID[word[-1]]]
        order, first, second, misspelt = [], [], [], []
        for line, found in zip(lines, self._tokenize([b"".join([words[i] for i in line]) for line in lines])):
            alone = [line] if found or len(line) == 1 else [[i] for i in line]
            for part, tokens in zip(alone, [found] if len(alone) == 1 else self._tokenize([words[i] for i in line])):
                if tokens:
                    order += part
                    first += tokens[0]
                    second += tokens[1]
                else:
                    misspelt += part
        entries = np.zeros(len(words), np.int64)
        entries[order + misspelt] = len(self.groups) + np.arange(len(words))
        self._align(np.cumsum([len(words[i]) for i in order], dtype=np.int64), np.array(first, np.int64), np.array(second, np.int64))
        for _ in misspelt:
            self._add(np.zeros((1, 4), np.int64), [""], np.zeros(1, np.int64), np.zeros(0, np.int64))
        return entries

    def _tokenize(self, lines: list[bytes]) -> list[tuple[list[int], list[int]] | None]:
        """Both token lists of every line, or None where the tokens do not spell the line."""
        found = []
        for at in range(0, len(lines), LINES_AT_ONCE):  # the tokenizers hold far more for each token than its id
            part = lines[at : at + LINES_AT_ONCE]
            texts = [line.decode() for line in part]
            first = [encoded.ids for encoded in self.first.encode_batch_fast(texts, add_special_tokens=False)]
            # The model puts a space in front by itself, but of nothing it makes nothing.
            second = [ids or [self.second.piece_to_id(PIECE_SPACE)] for ids in self.second.encode([text[1:] for text in texts], num_threads=1)]
            found += [(a, b) if line == b"".join([self.first_bytes[i] for i in a]) == b"".join([self.second_bytes[i] for i in b]) else None
                      for line, a, b in zip(part, first, second)]
        return found

    def _align(self, word_ends: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
        if not len(word_ends):
            return
        first_ends, second_ends = np.cumsum(self.first_sizes[first]), np.cumsum(self.second_sizes[second])
        first_group, second_group = overlap_groups(first_ends, second_ends)
        last = second_group == np.arange(len(second))
        count = lambda ends: np.diff(np.searchsorted(ends, word_ends, side="right"), prepend=0)
        tallies = np.stack([count(first_ends), count(second_ends), count(second_ends[last]), np.ones(len(word_ends), np.int64)], axis=1)
        # Written out, a group is its tokens of the first side, a bar, those of the second side, and a semicolon.
        group, side = np.concatenate([first_group, second_group]), np.repeat([0, 1], [len(first), len(second)])
        order = np.lexsort((side, group))
        group, side = group[order], side[order]
        mark = np.append(np.where(group[1:] != group[:-1], 2, side[1:] != side[:-1]), 2)
        numerals = [self.numerals[i] for i in (np.concatenate([first, second])[order] + mark * self.most).tolist()]
        ends = np.cumsum(tallies[:, 0] + tallies[:, 1]).tolist()
        texts = ["".join(numerals[a:b]) for a, b in zip([0, *ends], ends)]
        left, right = overlap_links(first_ends, second_ends)
        keys, place = np.unique(first[left] << 32 | second[right], return_inverse=True)
        numbers = np.array([self.pairs.setdefault(key, len(self.pairs)) for key in keys.tolist()], np.int64)
        self._add(tallies, texts, count(first_ends[left]), numbers[place])

    def _add(self, tallies: np.ndarray, texts: list[str], sizes: np.ndarray, links: np.ndarray) -> None:
        self.tallies = np.concatenate([self.tallies, tallies])
        self.groups += texts
        self.link_starts = np.concatenate([self.link_starts, len(self.links) + np.cumsum(sizes) - sizes])
        self.link_sizes = np.concatenate([self.link_sizes, sizes])
        self.links = np.concatenate([self.links, links])

    def align(self, block: Block) -> pa.RecordBatch:
        """The texts of a block aligned, in the columns of ``ALIGNED`` without the id. A last row lists the block's pairs."""
        data, offsets = block.data, block.offsets
        filled = offsets[:-1][np.diff(offsets) > 0]
        starts = np.union1d(filled, np.flatnonzero(SOLID[data[:-1]] & (data[1:] == 0x20)) + 1)
        entry = self.entries_of(block, starts, np.append(starts[1:], len(data))) if len(starts) else np.zeros(0, np.int64)
        owner = block.owner(starts)
        sound = np.ones(block.texts, bool)
        sound[owner[self.tallies[entry, 3] == 0]] = False
        entry, owner = entry[sound[owner]], owner[sound[owner]]
        links = self.links[_ranges(self.link_starts[entry], self.link_sizes[entry])]
        times = np.bincount(links, minlength=len(self.pairs))
        used = np.flatnonzero(times)
        place = np.cumsum(times > 0) - 1
        sums = np.zeros((len(entry) + 1, 4), np.int64)
        np.cumsum(np.column_stack([self.tallies[entry, :3], self.link_sizes[entry]]), axis=0, out=sums[1:])
        edges = np.searchsorted(owner, np.arange(block.texts + 1))
        tallies = np.append(np.diff(sums[edges], axis=0), np.zeros((1, 4), np.int64), axis=0)
        words = [self.groups[i] for i in entry.tolist()]
        texts = ["".join(words[a:b])[:-1] for a, b in zip(edges.tolist(), edges[1:].tolist())]
        kind = _place_type(len(used))
        raw = memoryview(place[links].astype(kind)).cast("B")
        ends = (kind.itemsize * sums[edges, 3]).tolist()
        keys = np.fromiter(self.pairs, np.int64, len(self.pairs))[used]
        pairs = pa.StructArray.from_arrays([pa.array(keys >> 32), pa.array(keys & 0xFFFFFFFF), pa.array(times[used])], names=["first", "second", "times"])
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(block.texts + 1, uuid.uuid4().int >> 65, np.int64)), pa.array(np.append(np.arange(block.texts), -1)),
            *[pa.array(tallies[:, i]) for i in range(4)], pa.array([*texts, ""]), pa.array([*[bytes(raw[a:b]) for a, b in zip(ends, ends[1:])], b""], pa.binary()),
            pa.ListArray.from_arrays(pa.array([0] * (block.texts + 1) + [len(used)], pa.int32()), pairs)],
            names=["block", "number", "n_first", "n_second", "n_groups", "n_links", "groups", "links", "pairs"])


ALIGNED = ("block bigint, number bigint, n_first bigint, n_second bigint, n_groups bigint, n_links bigint, groups string, links binary, "
           "pairs array<struct<first:bigint,second:bigint,times:bigint>>")
_WORDS: dict[bytes, WordAlignments] = {}


def _words_of(first: str, second: bytes) -> WordAlignments:
    """The words of this worker process, kept between tasks."""
    if second not in _WORDS:
        _WORDS.clear()
        _WORDS[second] = WordAlignments(first, second)
    return _WORDS[second]


def align_tokens(docs: DataFrame, byte_level_file: str, pieces_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers in every whole text. One stored row for each text.

    ``byte_level_file`` defines a byte-level tokenizer, ``pieces_file`` a sentence-piece
    model that puts a space in front. Both read the text with one space before it, and
    written-out control tokens are plain text. Columns: ``doc_id``; the numbers of tokens
    ``n_first`` and ``n_second``, of ``n_groups`` and of ``n_links``; and ``groups``, written
    as ``1,2|3;4|5,6`` with the ids of the first tokenizer before each bar. ``block``,
    ``number``, ``links`` and ``pairs`` serve ``link_totals``; rows with ``number`` -1 hold pairs alone.

    Null and empty texts have no tokens. Neither have texts that the tokens do not spell
    byte by byte. Repeated rows stay, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast((Path(byte_level_file).read_text(encoding="utf-8"), Path(pieces_file).read_bytes()))
    text = F.when(F.length(text_col) > 0, F.concat(F.lit(" "), text_col)).otherwise("")
    rows = docs.select(text.alias("text"), F.col(id_col).alias("doc_id"))

    def align(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = _words_of(*shared.value)
        for block in blocks(batch.column(0), BLOCK_BYTES):
            aligned = words.align(block)
            ids = batch.column(1).take(pa.array([*range(block.first, block.last), None], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *aligned.columns], names=["doc_id", *aligned.schema.names])

    return stored(map_batches(rows, align, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {ALIGNED}"), "aligned", compression="zstd")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair of ids: ``first, second, count``, and ``best`` for the commonest of its ``second``."""
    pairs = aligned.filter("number = -1").select(F.inline("pairs"))
    counts = pairs.groupBy("first", "second").agg(F.sum("times").alias("count"))
    # One id meets at most the other vocabulary, so this window is bounded.
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("second")))


def _add_up(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums over the links of each text of a block, from the counts of the block's pairs."""
    texts, place = texts.combine_chunks(), counts.column("place").to_numpy()
    of_place = np.zeros((len(place), 2), np.int64)
    of_place[place] = np.column_stack([counts.column("best").to_numpy(), counts.column("count").to_numpy()])
    links = [np.frombuffer(raw.as_buffer(), _place_type(len(place))) for raw in texts.column("links")]
    sums = np.array([of_place[own].sum(axis=0) for own in links]).reshape(-1, 2)
    return pa.table({"block": texts.column("block"), "number": texts.column("number"), "n_best": sums[:, 0], "count_sum": sums[:, 1]})


def link_totals(aligned: DataFrame) -> DataFrame:
    """For every aligned text, by ``block, number``: ``n_best`` links to the commonest partner, and ``count_sum`` over all links.

    Texts were aligned in blocks of a few megabytes. Each block asks for the counts of its
    distinct pairs, so a pair costs one row a block, however common it is.
    """
    asked = aligned.filter("number = -1").select("block", F.posexplode("pairs").alias("place", "pair")).select("block", "place", "pair.first", "pair.second")
    answered = asked.join(pair_counts(aligned), ["first", "second"]).select(F.col("block").alias("asked_by"), "place", "count", F.col("best").cast("bigint").alias("best"))
    texts = aligned.filter("number >= 0").select("block", "number", "links")
    return texts.groupBy("block").cogroup(answered.groupBy("asked_by")).applyInArrow(
        _add_up, "block bigint, number bigint, n_best bigint, count_sum bigint")


def token_alignment(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer align in every document."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    aligned = align_tokens(docs, str(folder / "byte_bpe_50k.json"), str(folder / "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    texts = aligned.filter("number >= 0").select("block", "number", F.col("doc_id").cast("bigint").alias("doc_id"), F.col("n_first").alias("n_a"),
                                                 F.col("n_second").alias("n_b"), "n_groups", "n_links", digest.alias("groups_sha256"))
    return texts.join(link_totals(aligned), ["block", "number"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
