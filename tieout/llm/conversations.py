"""Repair of damaged conversations with the fewest edits.

A repaired conversation may begin with a system turn; then user and assistant take turns, and the assistant has the last word. A
Viterbi search goes through a conversation's rows in order. For each state that the repaired turns can be in, it keeps the cheapest
edits so far, as a path through a tree. A row's edits are given out, and its branches forgotten, as soon as all
states' paths share them, so memory holds only rows that are still undecided.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = r" \t-\r"
KEEP, DELETE, INSERT, REROLE = "KDIR"
COSTS = {KEEP: 0, DELETE: 4, INSERT: 3, REROLE: 3}
TRUNCATED_COST = 3
#: At most this much takes any state to where any other can get: two insertions, and deleting a system turn that comes too late.
MOST_APART = 2 * COSTS[INSERT] + COSTS[DELETE]
#: What may follow nothing, a system turn, a user's and an assistant's, by the first letter of its role.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
COMPLETE = ("", "a")
BATCH_ROWS = 1_000
EDITS = "conv_id {}, place bigint, edit string, cost int, turn bigint, role string, text string"


class Step(NamedTuple):
    """Edits at one row: inserted roles, then what becomes of the row."""

    inserted: str
    edit: str
    role: str

    @property
    def initials(self) -> str:
        return INSERT * len(self.inserted) + self.edit


class Node:
    """A step on one or more states' paths; ``uses`` counts the states and later nodes that build on it."""

    __slots__ = ("parent", "step", "uses")

    def __init__(self, parent: Node | None, step: Step):
        self.parent, self.step, self.uses = parent, step, 0


def _insertions(state: str) -> Iterator[tuple[str, str]]:
    """Up to two turns to insert after ``state``, and the state that they lead to. More only go in circles."""
    yield "", state
    inserted = ""
    for _ in range(2):
        state = FOLLOWS[state][-1]
        inserted += state
        yield inserted, state


def _steps(state: str, role: str, fault: str | None) -> Iterator[tuple[int, str, Step]]:
    """Cost, next state and edits of all ways to treat a row."""
    for inserted, before in _insertions(state):
        cost = COSTS[INSERT] * len(inserted)
        yield cost + COSTS[DELETE], before, Step(inserted, DELETE, "")
        if fault in (None, "truncated"):
            cost += TRUNCATED_COST if fault else 0
            if role[:1] and role[:1] in FOLLOWS[before]:
                yield cost + COSTS[KEEP], role[:1], Step(inserted, KEEP, role)
            after = FOLLOWS[before][-1]
            yield cost + COSTS[REROLE], after, Step(inserted, REROLE, ROLES[after])


def cheapest_edits(rows: Iterable[tuple[str, str | None]]) -> Iterator[Step]:
    """A step for each (role, fault), and one for what is inserted at the end, as soon as it is certain.

    Of equally cheap edits, those whose initials come first in ASCII order are taken. Paths that part at some row keep their order from
    there on, so comparing them takes their rank and last step only, however long they are.
    """
    paths: dict[str, tuple[int, int, Node | None]] = {"": (0, 0, None)}
    waiting: deque[list[Node]] = deque()
    for role, fault in rows:
        best: dict[str, tuple] = {}
        for state, (cost, rank, node) in paths.items():
            for more, after, step in _steps(state, role, fault):
                found = (cost + more, rank, step.initials, step, node)
                if after not in best or found[:3] < best[after][:3]:
                    best[after] = found
        cheapest = min(found[0] for found in best.values())
        best = {state: found for state, found in best.items() if found[0] <= cheapest + MOST_APART}
        level, old = [], [node for _, _, node in paths.values() if node]
        ranks = {key: rank for rank, key in enumerate(sorted({found[1:3] for found in best.values()}))}
        paths = {}
        for state, found in best.items():
            node = Node(found[4], found[3])
            node.uses = 1
            if node.parent:
                node.parent.uses += 1
            level.append(node)
            paths[state] = (found[0], ranks[found[1:3]], node)
        waiting.append(level)
        for node in old:
            _release(node, waiting)
        while waiting and len(waiting[0]) == 1:
            node = waiting.popleft()[0]
            for later in waiting[0] if waiting else ():
                later.parent = None
            yield node.step
            if not waiting:
                paths = {state: (cost, rank, None) for state, (cost, rank, _) in paths.items()}
    ends = [
        (cost + COSTS[INSERT] * len(inserted), rank, INSERT * len(inserted), inserted, node)
        for state, (cost, rank, node) in paths.items()
        for inserted, after in _insertions(state)
        if after in COMPLETE
    ]
    *_, inserted, node = min(ends, key=itemgetter(0, 1, 2))
    left = []
    while node:
        left.append(node.step)
        node = node.parent
    yield from reversed(left)
    yield Step(inserted, "", "")


def _release(node: Node | None, waiting: deque[list[Node]]) -> None:
    """Drop one use of a node, and the node with those that only it built on once it has none."""
    depth = len(waiting) - 2
    while node:
        node.uses -= 1
        if node.uses:
            return
        waiting[depth].remove(node)
        node, depth = node.parent, depth - 1


def find_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with each row's first fault and the role's initial in the row before.

    Rows follow one another by turn, null first, then by role and text. A row is ``blank`` without anything but
    white space, ``duplicate`` if its role and text came before, ``truncated`` unless it ends a sentence. Null roles and texts are empty.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("bigint"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    )
    by_turn = [F.asc_nulls_first("turn"), "role", "text"]
    before = F.lag(F.left("role", F.lit(1))).over(Window.partitionBy("conv_id").orderBy(*by_turn))
    repeats = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank")
        .when(F.col("repeats") > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated")
    )
    return rows.withColumn("before", before).withColumn("repeats", repeats).withColumn("fault", fault).drop("repeats")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    kept = []
    for row in rows:
        kept.append(row)
        if len(kept) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept, strict=True), schema, strict=True)], schema=schema)
            kept = []
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept, strict=True), schema, strict=True)], schema=schema)


def _edited(conversation: Iterator[tuple]) -> Iterator[tuple]:
    """(place, edit, cost, turn, role, text) for each edit of one conversation's (conv_id, turn, role, text, fault)."""
    undecided: deque[tuple] = deque()

    def read() -> Iterator[tuple[str, str | None]]:
        for row in conversation:
            undecided.append(row)
            yield row[2], row[4]

    place = 0
    for step in cheapest_edits(read()):
        for role in step.inserted:
            yield place, INSERT, COSTS[INSERT], None, ROLES[role], ""
            place += 1
        if step.edit:
            _, turn, _, text, fault = undecided.popleft()
            gone = step.edit == DELETE
            cost = COSTS[step.edit] + (TRUNCATED_COST if fault == "truncated" and not gone else 0)
            yield place, step.edit, cost, turn, None if gone else step.role, None if gone else text
            place += 1


def repair(faults: DataFrame) -> DataFrame:
    """The cheapest edits that mend every conversation of ``find_faults``: conv_id, place, edit, cost, turn, role, text.

    ``edit`` is K for a kept row, R for one given to the other speaker, D for a deleted one, whose role and text are null, and I for an
    inserted turn without text. The rest, by ``place``, is the repaired conversation. Blank and duplicate rows are always deleted.
    """
    key = faults.schema["conv_id"].dataType.simpleString()
    by_turn = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    rows = faults.select("conv_id", "turn", "role", "text", "fault").repartition("conv_id").sortWithinPartitions(*by_turn)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        kinds = [first.schema.field(0).type, pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string()]
        schema = pa.schema(list(zip(("conv_id", "place", "edit", "cost", "turn", "role", "text"), kinds, strict=True)))
        every = (row for part in ([first], batches) for row in _rows(part))
        yield from _batches(((own, *row) for own, group in groupby(every, itemgetter(0)) for row in _edited(group)), schema)

    return rows.mapInArrow(edit, EDITS.format(key))


def summarise(edits: DataFrame) -> DataFrame:
    """conv_id, cost, audit (all edits in order) and repaired_sha256 of the repaired ``role:text`` lines."""
    key = edits.schema["conv_id"].dataType.simpleString()
    rows = edits.select("conv_id", "place", "edit", "cost", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "place")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        kinds = [first.schema.field(0).type, pa.int64(), pa.string(), pa.string()]
        schema = pa.schema(list(zip(("conv_id", "cost", "audit", "repaired_sha256"), kinds, strict=True)))

        def totals() -> Iterator[tuple]:
            every = (row for part in ([first], batches) for row in _rows(part))
            for own, group in groupby(every, itemgetter(0)):
                cost, audit, digest, gap = 0, bytearray(), hashlib.sha256(), ""
                for _, _, edit, more, role, text in group:
                    cost += more
                    audit += edit.encode()
                    if edit != DELETE:
                        digest.update(f"{gap}{role}:{text}".encode())
                        gap = "\n"
                yield own, cost, audit.decode(), digest.hexdigest()

        yield from _batches(totals(), schema)

    return rows.mapInArrow(read, f"conv_id {key}, cost bigint, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: missing turn numbers, faults, wrong successions, and the cheapest repair.

    Columns: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256. See ``find_faults`` for nulls and
    repeated rows. An empty table has no conversations.
    """
    found = find_faults(turns)
    legal = F.concat("before", F.left("role", F.lit(1))).isin("su", "ua", "au")
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = found.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if(F.col("before").isNotNull() & ~legal).alias("illegal"),
    )
    repaired = summarise(repair(found)).withColumnRenamed("conv_id", "repaired_id")
    return counts.join(repaired, counts["conv_id"].eqNullSafe(F.col("repaired_id"))).drop("repaired_id")
