"""Repair of conversations whose turns are missing, empty, repeated or in the wrong order.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. The cheapest edits that lead to one are a
shortest path through a lattice: its columns lie between the turns, its rows say
whose turn came last. Two searches, from the beginning and from the end, meet
inside; of equally cheap edits, those whose initials come first in the alphabet
are taken.

A conversation is read in order and in blocks, so memory does not grow with its length.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = r"\x20\x09-\x0D"
# Turns that are searched together. Results do not depend on it.
BLOCK_TURNS = 512

# Whose turn came last: nobody's, the system's, the user's or the assistant's. A conversation may end at the first and last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (EMPTY, ASSISTANT)
# The turns that may follow: last turn, initial of the new one, last turn then.
FOLLOWS = ((EMPTY, "s", SYSTEM), (EMPTY, "u", USER), (SYSTEM, "u", USER), (ASSISTANT, "u", USER), (USER, "a", ASSISTANT))
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
RENAME, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
# An insertion and a deletion make up for any other last turn, so costlier ways to a last turn never win.
CATCH_UP = INSERT + DELETE
INSERTIONS = tuple((last, then, INSERT, "I") for last, _, then in FOLLOWS if then in ROLES)

EDITED = "conv_id long, turn long, edit string, fault string, role string, text string, old_role string"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


class Turn(NamedTuple):
    """A row of a conversation with its first fault, if any."""

    conv_id: int | None
    turn: int | None
    role: str | None
    text: str
    fault: str | None


@functools.cache
def _edits(initial: str, fault: str | None) -> tuple[tuple[int, int, int, str], ...]:
    """All ways to treat a turn: last turn before and after, cost and initial of the edit."""
    edits = [(last, last, DELETE, "D") for last in range(4)]
    if fault not in ("blank", "duplicate"):
        extra = CUT_SHORT if fault == "truncated" else 0
        edits += [(last, then, extra, "K") for last, role, then in FOLLOWS if role == initial]
        edits += [(last, then, extra + RENAME, "R") for last, _, then in FOLLOWS if then in ROLES]
    return tuple(edits)


def cheapest_edits(turns: list[tuple[str, str | None]], begin: int, ends: Iterable[int]) -> tuple[int, str] | None:
    """Least cost, and least initials of edits at that cost, from ``begin`` to one of ``ends``.

    ``turns`` are pairs of a role's initial and a fault. None if no edits lead there.
    """
    ways = [_edits(*turn) for turn in turns]
    forward, backward = {(0, begin): (0, "")}, {(len(turns), end): (0, "") for end in ends}
    # Of equal costs, the node further back comes first: edits without cost lead away from it.
    ahead, behind = [(0, 0, "", begin)], [(0, -len(turns), "", end) for end in ends]
    heapq.heapify(behind)
    best: tuple[int, str] | None = None

    def reach(node: tuple[int, int], cost: int, initials: str, labels: dict, others: dict) -> bool:
        nonlocal best
        if node in labels and labels[node] <= (cost, initials):
            return False
        labels[node] = cost, initials
        if node in others:
            rest, more = others[node]
            whole = cost + rest, initials + more if labels is forward else more + initials
            best = min(best or whole, whole)
        return True

    if (0, begin) in backward:
        best = 0, ""
    # A sum equal to the best cost may still hide a crossing with lesser initials.
    while ahead and behind and (best is None or ahead[0][0] + behind[0][0] <= best[0]):
        if ahead[0][0] <= behind[0][0]:
            cost, at, initials, last = heapq.heappop(ahead)
            if forward[at, last] != (cost, initials):
                continue
            steps = [(at, edit) for edit in INSERTIONS] + ([(at + 1, edit) for edit in ways[at]] if at < len(ways) else [])
            for to, (before, then, price, initial) in steps:
                if before == last and reach((to, then), cost + price, initials + initial, forward, backward):
                    heapq.heappush(ahead, (cost + price, to, initials + initial, then))
        else:
            cost, at, initials, last = heapq.heappop(behind)
            at = -at
            if backward[at, last] != (cost, initials):
                continue
            steps = [(at, edit) for edit in INSERTIONS] + ([(at - 1, edit) for edit in ways[at - 1]] if at else [])
            for to, (before, then, price, initial) in steps:
                if then == last and reach((to, before), cost + price, initial + initials, backward, forward):
                    heapq.heappush(behind, (cost + price, -to, initial + initials, before))
    return best


def _apply(edits: str, turns: list[Turn], last: int, conv_id: int | None) -> tuple[list[tuple], int]:
    """Rows of ``EDITED`` for the edits of the first turns, and whose turn came last then."""
    rows, rest = [], iter(turns)
    for edit in edits:
        turn = Turn(conv_id, None, None, "", None) if edit == "I" else next(rest)
        role = None
        if edit == "K":
            role = turn.role
            last = next(then for before, initial, then in FOLLOWS if before == last and initial == role[:1])
        elif edit != "D":
            last = ASSISTANT if last == USER else USER
            role = ROLES[last]
        rows.append((conv_id, turn.turn, edit, turn.fault, role, turn.text, turn.role))
    return rows, last


def repair(turns: Iterable[Turn]) -> Iterator[tuple]:
    """Rows of ``EDITED`` for the turns of one conversation in order.

    Between blocks, the cheapest edits up to each possible last turn are kept.
    What they have in common is decided, and leaves memory.
    """
    undecided: list[Turn] = []
    last, paths = EMPTY, {EMPTY: (0, "")}
    blocks = batched(turns, BLOCK_TURNS)
    block = next(blocks, ())
    while block:
        conv_id, after = block[0].conv_id, next(blocks, ())
        undecided.extend(block)
        marks = [(turn.role[:1], turn.fault) for turn in block]
        found: dict[int, tuple[int, str]] = {}
        for begin, (cost, initials) in paths.items():
            for ends in [(end,) for end in range(4)] if after else [ENDS]:
                if more := cheapest_edits(marks, begin, ends):
                    whole = cost + more[0], initials + more[1]
                    found[ends[0]] = min(found.get(ends[0], whole), whole)
        enough = min(found.values())[0] + CATCH_UP
        paths = {end: path for end, path in found.items() if path[0] <= enough}
        decided = os.path.commonprefix([initials for _, initials in paths.values()])
        rows, last = _apply(decided, undecided, last, conv_id)
        yield from rows
        del undecided[: len(decided) - decided.count("I")]
        paths = {end: (cost, initials[len(decided):]) for end, (cost, initials) in paths.items()}
        block = after


def _to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*some), schema)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def first_fault() -> Column:
    """``blank``, ``duplicate``, ``truncated`` or null, for rows with ``text`` and ``seen``."""
    return (F.when(~F.col("text").rlike(f"[^{SPACES}]"), "blank")
            .when(F.col("seen"), "duplicate")
            .when(~F.col("text").rlike(rf"[.!?][{SPACES}]*\z"), "truncated"))


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """Every row of ``conversations(conv_id, turn, role, text)`` and every inserted turn, with its edit.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (inserted);
    ``role`` and ``text`` are those of the repaired conversation, ``role`` null
    for deleted rows; ``old_role`` and ``fault`` describe the original row. Rows of a
    conversation follow each other in order: by turn, nulls first, then by role
    and text. Null roles and texts count as one space; rows without a ``conv_id``
    form one conversation. Other columns are ignored. An empty table gives no rows.
    """
    blank = F.lit(" ")
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    same = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy(F.col("turn").asc_nulls_first())
    marked = (turns.repartition("conv_id").withColumn("seen", F.row_number().over(same) > 1)
              # Of equal rows in one turn, the one not seen before comes first.
              .sortWithinPartitions("conv_id", *order, "seen")
              .select("conv_id", "turn", "role", "text", first_fault().alias("fault")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = groupby(map(Turn._make, _rows(batches)), key=lambda turn: turn.conv_id)
        yield from _to_batches((row for _, rows in together for row in repair(rows)), _schema(EDITED))

    return marked.mapInArrow(run, EDITED)


def _report(conv_id: int | None, rows: Iterable[tuple]) -> tuple:
    found = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    turns, first_turn, last_turn, illegal, cost, initials = 0, None, None, 0, 0, []
    digest, separator, before = hashlib.sha256(), b"", None
    for _, turn, edit, fault, role, text, old_role in rows:
        initials.append(edit)
        cost += {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}[edit] + (fault == "truncated" and edit != "D") * CUT_SHORT
        if role is not None:
            digest.update(separator + f"{role}:{text}".encode())
            separator = b"\n"
        if edit == "I":
            continue
        if fault:
            found[fault] += 1
        if turn is not None and turn != last_turn:
            first_turn, last_turn, turns = turn if first_turn is None else first_turn, turn, turns + 1
        illegal += before is not None and before + old_role[:1] not in LEGAL_PAIRS
        before = old_role[:1]
    gaps = last_turn - first_turn + 1 - turns if turns else 0
    return conv_id, gaps, *found.values(), illegal, cost, "".join(initials), digest.hexdigest()


def repair_report(edited: DataFrame) -> DataFrame:
    """One row for each conversation of ``repaired_turns``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not
    follow each other; ``blank``, ``duplicate`` and ``truncated`` count rows by
    their first fault. ``audit`` holds the initials of all edits and ``cost``
    their cost. The digest is that of the repaired turns as ``role:text`` lines.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = groupby(_rows(batches), key=lambda row: row[0])
        yield from _to_batches((_report(conv_id, rows) for conv_id, rows in together), _schema(REPORT))

    return edited.mapInArrow(run, REPORT)
