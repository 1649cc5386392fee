"""Repairing the turns of broken conversations by the cheapest edits.

A sound conversation is an optional system turn, then a user and an assistant turn in
alternation, the assistant last. Real logs have gaps, empty and doubled turns and wrong
roles. Four edits mend them: Keep, Rerole, Delete and Insert. The cheapest sequence of edits
is found in one pass over the turns (the Viterbi algorithm), with one survivor for each
state that a conversation can be in.

Survivors share most of their past. They are kept as a tree of steps that point back, each
with a count of the references to it. A step that nothing refers to is dropped. Once all
survivors descend from one step, everything up to it is decided and leaves as output. So
memory holds the undecided steps only, however long a conversation is. Where survivors cost
the same, all their undecided steps are compared.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
USER, ASSISTANT = "user", "assistant"
# From each state, the initials of the roles that may come next and the states they lead to.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
COMPLETE = ("", "a")
# Whatever may follow these states may follow "a" too, at an extra cost of at most this much: a system turn has to be deleted there.
SPARE = {"": COSTS[DELETE], "s": 0}
ROWS_PER_BATCH = 4096
CHARACTERS_PER_BATCH = 16 << 20
CHECK_EVERY = 32


class Step:
    """One edit of a survivor, and the step before it."""

    __slots__ = ("before", "depth", "references", "edit", "role", "turn")

    def __init__(self, before: Step | None, edit: str, role: str | None, turn: tuple | None):
        self.before, self.edit, self.role, self.turn = before, edit, role, turn
        self.depth = before.depth + 1 if before else 0
        self.references = 0


def _earlier(a: Step, b: Step) -> bool:
    """Whether the edits that lead to ``a`` come before those that lead to ``b`` in alphabetical order.

    Both cost the same and cover the same turns, so neither can be the beginning of the other.
    """
    first, second = a, b
    while first.depth > second.depth:
        first = first.before
    while second.depth > first.depth:
        second = second.before
    less = False
    while first is not second:
        if first.edit != second.edit:
            less = first.edit < second.edit
        first, second = first.before, second.before
    return less


class Repair:
    """The survivors of one conversation. Steps leave through ``decided`` in order."""

    def __init__(self) -> None:
        self.origin = Step(None, "", None, None)
        self.origin.references = 1
        self.survivors: dict[str, tuple[int, Step]] = {"": (0, self.origin)}
        self.since_check = 0
        self._insert()

    def _offer(self, survivors: dict, state: str, cost: int, before: Step, edit: str, role: str | None, turn: tuple | None) -> bool:
        """Take a step if it leads to a state more cheaply, or equally so and earlier in the alphabet."""
        rival = survivors.get(state)
        if rival and rival[0] < cost:
            return False
        step = Step(before, edit, role, turn)
        if rival and rival[0] == cost and not _earlier(step, rival[1]):
            return False
        before.references += 1
        step.references = 1
        survivors[state] = (cost, step)
        if rival:
            self._release(rival[1])
        return True

    @staticmethod
    def _release(step: Step | None) -> None:
        while step:
            step.references -= 1
            if step.references:
                return
            step = step.before

    def _insert(self) -> None:
        """Add turns with no text wherever that is the best way into a state."""
        changed = True
        while changed:
            changed = False
            for state in list(self.survivors):
                cost, step = self.survivors[state]
                for initial, target in NEXT[state].items():
                    if initial != "s":
                        role = USER if initial == "u" else ASSISTANT
                        changed |= self._offer(self.survivors, target, cost + COSTS[INSERT], step, INSERT, role, None)

    def add(self, turn: tuple, role: str, fault: str | None) -> None:
        """Take in the next turn."""
        fresh: dict[str, tuple[int, Step]] = {}
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, (cost, step) in self.survivors.items():
            self._offer(fresh, state, cost + COSTS[DELETE], step, DELETE, None, turn)
            if fault in (BLANK, DUPLICATE):
                continue
            for initial, target in NEXT[state].items():
                if role[:1] == initial:
                    self._offer(fresh, target, cost + extra + COSTS[KEEP], step, KEEP, role, turn)
                elif initial != "s":
                    self._offer(fresh, target, cost + extra + COSTS[REROLE], step, REROLE, USER if initial == "u" else ASSISTANT, turn)
        past, self.survivors = self.survivors, fresh
        for _, step in past.values():
            self._release(step)
        self._insert()
        for state, spare in SPARE.items():
            if state in self.survivors and self.survivors[state][0] > self.survivors["a"][0] + spare:
                self._release(self.survivors.pop(state)[1])
        self.since_check += 1

    def decided(self) -> list[Step]:
        """The steps that all survivors share and that have not left yet. Looked for now and then, since it costs a walk back."""
        if self.since_check < CHECK_EVERY:
            return []
        path = self._path(next(iter(self.survivors.values()))[1])
        shared = 0
        # A step with one reference has one successor, or is a survivor itself.
        at = self.origin
        while shared < len(path) - 1 and at.references == 1:
            at = path[shared]
            shared += 1
        self.since_check = min(0, CHECK_EVERY - (len(path) - shared))
        if shared:
            self.origin = path[shared - 1]
            self.origin.before = None
        return path[:shared]

    def finish(self) -> tuple[int, list[Step]]:
        """The lowest cost, and the steps that have not left yet."""
        best = None
        for state in COMPLETE:
            if state in self.survivors:
                cost, step = self.survivors[state]
                if best is None or cost < best[0] or (cost == best[0] and _earlier(step, best[1])):
                    best = (cost, step)
        return best[0], self._path(best[1])

    def _path(self, step: Step) -> list[Step]:
        path = []
        while step is not self.origin:
            path.append(step)
            step = step.before
        return path[::-1]


def _streamed(turns: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], columns: dict[str, str]) -> DataFrame:
    """Run a function over the rows of each partition as one stream. Its rows leave in batches of bounded size.

    ``columns`` maps names to types. The last column holds the long texts.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        arrow = {"string": pa.string(), "bigint": pa.int64()}
        kinds = [first.schema.field(name).type if name in ("conv_id", "turn") else arrow[kind] for name, kind in columns.items()]
        packed = lambda rows: pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=list(columns))
        waiting, size = [], 0
        for row in function(row for batch in chain([first], batches) for row in zip(*[column.to_pylist() for column in batch.columns])):
            waiting.append(row)
            size += len(row[-1] or "")
            if len(waiting) >= ROWS_PER_BATCH or size >= CHARACTERS_PER_BATCH:
                yield packed(waiting)
                waiting, size = [], 0
        if waiting:
            yield packed(waiting)

    return turns.mapInArrow(stream, ", ".join(f"{name} {kind}" for name, kind in columns.items()))


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edits of sorted turns, and one closing row for each conversation, which holds the cost."""
    repair, current = None, None

    def written(steps: list[Step]) -> Iterator[tuple]:
        for step in steps:
            turn, role, fault, text = step.turn or (None, None, None, "")
            yield current[0], step.edit, turn, role, fault, step.role, None, None if step.edit == DELETE else text

    def closed() -> Iterator[tuple]:
        cost, steps = repair.finish()
        yield from written(steps)
        yield current[0], "", None, None, None, None, cost, None

    for conversation, turn, role, fault, text in rows:
        if repair is None or current[0] != conversation:
            if repair:
                yield from closed()
            repair, current = Repair(), (conversation,)
        repair.add((turn, role, fault, text), role, fault)
        yield from written(repair.decided())
    if repair:
        yield from closed()


def find_faults(turns: DataFrame) -> DataFrame:
    """Turns with their first ``fault``: blank, duplicate (same role and text earlier), truncated (no final mark), or null."""
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    text = F.col("text")
    fault = (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.row_number().over(seen) > 1, DUPLICATE)
             .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED))
    return turns.select("conv_id", "turn", "role", fault.alias("fault"), "text")


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation sound, one row an edit.

    Columns: ``conv_id, edit, turn, old_role, fault, role, cost, text``. ``role`` and ``text``
    are those of the repaired turn, null for a deleted one. An inserted turn has no ``turn``
    and an empty text. A last row for each conversation has an empty ``edit`` and the ``cost``.
    Of edits that cost the same, the alphabetically first are taken.

    Blank and duplicate turns are always deleted. Turns are ordered by number, nulls first,
    then by role and text. A null role or text counts as one space, and rows without an id form
    one conversation. An empty table gives an empty result. The rows of a conversation stay
    in order within one partition, so ``summarize_repairs`` can read them as a stream.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), blank(role_col).alias("role"), blank(text_col).alias("text"))
    ids, numbers = (rows.schema[name].dataType.simpleString() for name in ("conv_id", "turn"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    # One exchange serves both: the copies of a turn are in its conversation's partition.
    ready = find_faults(rows.repartition("conv_id")).sortWithinPartitions(*order)
    return _streamed(ready, _repaired, {"conv_id": ids, "edit": "string", "turn": numbers, "old_role": "string", "fault": "string", "role": "string",
                                        "cost": "bigint", "text": "string"})


def _summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row for each conversation, from its edits in order."""
    fresh = lambda: ({BLANK: 0, DUPLICATE: 0, TRUNCATED: 0, None: 0}, [], sha256(), [None, None, 0], [None, 0])
    faults, audit, digest, numbers, roles = fresh()
    lines = 0
    for conversation, edit, turn, old_role, fault, role, cost, text in rows:
        if not edit:
            low, high, distinct = numbers
            gaps = high - low + 1 - distinct if distinct else 0
            yield (conversation, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], roles[1], cost, digest.hexdigest(), "".join(audit))
            faults, audit, digest, numbers, roles = fresh()
            lines = 0
            continue
        audit.append(edit)
        if role is not None:
            digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
            lines += 1
        if edit != INSERT:
            faults[fault] += 1
            if turn is not None and turn != numbers[1]:
                numbers = [turn if numbers[0] is None else numbers[0], turn, numbers[2] + 1]
            if roles[0] is not None and not re.fullmatch("su|ua|au", roles[0][:1] + old_role[:1]):
                roles[1] += 1
            roles[0] = old_role


def summarize_repairs(repairs: DataFrame) -> DataFrame:
    """One row for each repaired conversation.

    Columns: ``conv_id``; ``gaps``, the missing turn numbers; the numbers of ``blank``,
    ``duplicate`` and ``truncated`` turns and of ``illegal`` neighbours; ``cost``;
    ``repaired_sha256`` over the lines ``role:text``; and ``audit``, the edits by initial.
    ``repairs`` comes straight from ``repair_conversations``. Texts are digested as they pass.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return _streamed(repairs, _summaries, {"conv_id": repairs.schema["conv_id"].dataType.simpleString(), **dict.fromkeys(counts, "bigint"),
                                           "repaired_sha256": "string", "audit": "string"})
