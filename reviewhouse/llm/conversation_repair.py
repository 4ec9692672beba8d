"""Repairing conversations whose turns are damaged.

A whole conversation is empty, or an optional system turn followed by pairs of
a user turn and an assistant turn.  Turns can be kept, given another role,
deleted or inserted, each at a cost, and the cheapest edits that leave a whole
conversation are made.

The edits are found by a generalised LR parse with a graph-structured stack.
It reads a conversation from its last turn to its first, since edits before a
turn then leave the order of equally cheap repairs behind it alone.  A pair is
reduced as soon as its user turn is shifted, so a stack is told by its top,
and stacks with equal tops merge into the one of minimum (cost, audit).  Each
turn thus has at most four tops, whatever was read before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of edits, and of leaving a turn that breaks off.
DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1

#: Stack tops: nothing read, an assistant turn, whole pairs, and a system turn before them.
END, REPLY, PAIRS, OPENED = range(4)
#: The top after shifting a turn with this initial of its role.
SHIFTS = {(END, "a"): REPLY, (PAIRS, "a"): REPLY, (REPLY, "u"): PAIRS, (PAIRS, "s"): OPENED}
WHOLE = (END, PAIRS, OPENED)
#: Turns to insert behind the last one, by stack top, and that level of the stack:
#: for each top its cost and the rank of its audit among those of the level.
TAIL = ("", "I", "II", "")
LAST = ((0, 0), (INSERT, 1), (2 * INSERT, 2), None)

NEIGHBOURS = {"su", "ua", "au"}


@cache
def level_before(behind: tuple, initial: str, lost: bool, truncated: bool) -> tuple[tuple, str]:
    """The stack level before a turn, and the edits that lead from it to the level behind.

    Costs count from the cheapest top, so there are few different levels.  The
    edits are written as the best top of a whole conversation and then, for
    each top, its edits and the top that they lead to.
    """
    best: dict[int, tuple] = {}

    def offer(top: int, *way) -> None:
        if top not in best or way[:2] < best[top][:2]:
            best[top] = way

    for top, known in enumerate(behind):
        if known:
            cost, rank = known
            offer(top, cost + DELETE, ("D", rank), "D", top)
            for role, price, edit in ((initial, 0, "K"), ("u", REROLE, "R"), ("a", REROLE, "R")):
                if not lost and (top, role) in SHIFTS:
                    offer(SHIFTS[top, role], cost + price + TRUNCATED * truncated, (edit, rank), edit, top)
    for _ in range(2):
        for top, (cost, key, edits, to) in list(best.items()):
            for role in "ua":
                if (top, role) in SHIFTS:
                    offer(SHIFTS[top, role], cost + INSERT, ("I", *key), "I" + edits, to)
    ranks = sorted(way[1] for way in best.values())
    least = min(way[0] for way in best.values())
    level = tuple((best[top][0] - least, ranks.index(best[top][1])) if top in best else None for top in range(4))
    first = min((level[top], top) for top in WHOLE if level[top])[1]
    return level, ",".join([str(first), *(f"{best[top][2]}{best[top][3]}" if top in best else "" for top in range(4))])


@cache
def ways(written: str) -> tuple[int, list[tuple[str, int]]]:
    first, *edits = written.split(",")
    return int(first), [(way[:-1], int(way[-1])) if way else ("", END) for way in edits]


def _look_behind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the possible edits of each turn; conversations come from their last turn to their first."""
    current, level = object(), LAST
    for batch in batches:
        found = []
        for conv_id, role, fault in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "fault"))):
            if conv_id != current:
                current, level = conv_id, LAST
            level, edits = level_before(level, role[:1], fault in ("blank", "duplicate"), fault == "truncated")
            found.append(edits)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, "ways"])


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Make the cheapest edits; conversations come from their first turn to their last."""
    current, top, before, rows = object(), END, None, []

    def insert(edits: str, role: str) -> str:
        for _ in edits:
            rows.append((None, current, role, "I", INSERT, False))
            role = "assistant" if role == "user" else "user"
        return role

    def finish() -> None:
        insert(TAIL[top], "user" if top == PAIRS else "assistant")

    def written(batch: pa.RecordBatch) -> pa.RecordBatch:
        place, conv_id, role, edit, cost, illegal = zip(*rows) if rows else ((),) * 6
        place = pa.array(place, pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(conv_id, batch["conv_id"].type), batch["turn"].take(place), pa.array(role, pa.string()),
             batch["text"].take(place).fill_null(""), batch["fault"].take(place), pa.array(edit, pa.string()),
             pa.array(cost, pa.int64()), pa.array(illegal, pa.bool_())],
            ["conv_id", "turn", "role", "text", "fault", "edit", "cost", "illegal"])

    batch = None
    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("conv_id", "role", "fault", "ways"))
        for place, (conv_id, role, fault, edits) in enumerate(zip(*columns)):
            first, possible = ways(edits)
            if conv_id != current:
                finish()
                current, top, before = conv_id, first, None
            illegal = before is not None and before + role[:1] not in NEIGHBOURS
            before = role[:1]
            edits, behind = possible[top]
            due = insert(edits[:-1], "user" if top == PAIRS else "assistant")
            edit, top = edits[-1], behind
            cost = DELETE if edit == "D" else REROLE * (edit == "R") + TRUNCATED * (fault == "truncated")
            rows.append((place, conv_id, due if edit == "R" else role, edit, cost, illegal))
        yield written(batch)
        rows.clear()
    if batch is not None:
        finish()
        yield written(batch)


def repaired(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault, edit, cost, illegal): the turns of
    ``turns`` (conv_id, turn, role, text) and what becomes of each.

    ``edit`` is K for turns kept, R for those with a new role, D for those to
    delete and I for inserted ones, which have no text.  ``fault`` is blank,
    duplicate (role and text stood before in the conversation) or truncated
    (the last character that is not white space ends no sentence); the first
    that applies counts.  ``illegal`` marks a given turn whose role cannot
    follow that of the given one before.  Of equally cheap repairs the one
    whose edits come first in the alphabet is made.

    Turns are ordered by ``turn``, NULL first, and where that ties by role and
    text.  A NULL role or text is empty; turns with a NULL conv_id are one
    conversation.  Conversations stand together and in order within a
    partition.  One task reads a conversation, a batch of turns at a time.
    """
    said = F.coalesce("text", F.lit(""))
    held = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), said.alias("text")).repartition("conv_id")
    # Turns of a conversation are in one partition already, so this moves nothing.
    again = F.row_number().over(Window.partitionBy("conv_id", "role", F.md5("text")).orderBy(F.asc_nulls_first("turn")))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("again") > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    marked = held.withColumn("again", again).withColumn("fault", fault)
    order = ["conv_id", "turn", "role", "text", "again"]
    fields = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, turn {turns.schema['turn'].dataType.simpleString()}, " \
             "role string, text string, {}fault string, {}"
    behind = (marked.select(*order, "fault").sortWithinPartitions(*[F.desc_nulls_last(name) for name in order])
              .mapInArrow(_look_behind, fields.format("again int, ", "ways string")))
    return (behind.sortWithinPartitions(*[F.asc_nulls_first(name) for name in order])
            .mapInArrow(_choose, fields.format("", "edit string, cost long, illegal boolean")))


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    current, report = object(), None
    for batch in batches:
        found = []
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            conv_id, turn, role, text, fault, edit, cost, illegal = row
            if report is None or conv_id != current:
                if report:
                    found.append(report())
                current, report = conv_id, Summary(conv_id)
            report.add(turn, role, text, fault, edit, cost, illegal)
        yield _reports(found, names, batch)
    if report:
        yield _reports([report()], names, batch)


def _reports(found: list[tuple], names: list[str], batch: pa.RecordBatch) -> pa.RecordBatch:
    types = [batch["conv_id"].type, *[pa.int64()] * 6, pa.string(), pa.string()]
    columns = zip(*found) if found else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names)


class Summary:
    """Counts, edits and a digest of one conversation, turn by turn."""

    def __init__(self, conv_id):
        self.conv_id, self.edits, self.digest, self.faults = conv_id, [], hashlib.sha256(), {}
        self.first = self.last = None
        self.turns = self.illegal = self.cost = self.left = 0

    def add(self, turn, role, text, fault, edit, cost, illegal):
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        self.faults[fault] = self.faults.get(fault, 0) + 1
        self.edits.append(edit)
        self.cost, self.illegal = self.cost + cost, self.illegal + illegal
        if edit != "D":
            self.digest.update(("\n" * (self.left > 0) + f"{role}:{text}").encode())
            self.left += 1

    def __call__(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        counts = [self.faults.get(fault, 0) for fault in ("blank", "duplicate", "truncated")]
        return self.conv_id, gaps, *counts, self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest()


def summaries(repairs: DataFrame) -> DataFrame:
    """A row for each conversation of ``repaired``, whose row order it relies on:
    missing turn numbers, faults, illegal neighbours, cost, the edits in order,
    and the SHA-256 digest of the repaired conversation."""
    return repairs.mapInArrow(_summarise, f"conv_id {repairs.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, "
                                          "duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
