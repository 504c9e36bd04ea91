"""Repairs the structure of conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant turns in alternation. Edits keep a turn, give it another
role, delete it or insert an empty one. Repairs are derived as in weighted deduction: an item says that the first turns of a
conversation are edited and which roles may follow, and an item with an edit of the next turn yields another item. Both cost and
the record of edits only grow along a derivation, so items leave the agenda in order of (cost, record), each at its lightest, and
the search ends with the first complete repair.

Turns stream through a task in order, in sections of bounded size; between sections only the lightest item of each state
is kept, so a very long conversation is never held whole. Its text is hashed in sequence, hence by one task.

Defined results: turns are taken by number, NULL first, then by role and text; a NULL role or text counts as one space; blank
and repeated turns must go; conversations with a NULL id are one conversation; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: State after each role, by the state before it: 0 at the start, then after a system, user or assistant turn.
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ROLES = {"u": "user", "a": "assistant"}
COMPLETE = {0, 3}
CHANGE, REMOVE, ADD, CUT_OFF = 2, 3, 2, 1
#: Turns and characters of a section.
TURNS, CHARS = 4096, 1 << 24
BLANKS = " \t\n\v\f\r"
SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def wanted(state: int) -> str:
    """Role that a new or changed turn takes in this state."""
    return "a" if state == 2 else "u"


def edits(turn: str | None, state: int) -> Iterator[tuple[int, int, int, str]]:
    """(turns used, next state, cost, initial of the edit) for every edit possible here.

    A turn is its role's initial, in capitals if the text is cut off, or ``-`` if it must go.
    """
    yield 0, FOLLOWS[state, wanted(state)], ADD, "I"
    if turn is None:
        return
    yield 1, state, REMOVE, "D"
    if turn != "-":
        cut = CUT_OFF if turn.isupper() else 0
        yield 1, FOLLOWS[state, wanted(state)], CHANGE + cut, "R"
        if (state, turn.lower()) in FOLLOWS:
            yield 1, FOLLOWS[state, turn.lower()], cut, "K"


@lru_cache(1 << 14)
def lightest(turns: str, starts: tuple[tuple[int, int, str], ...], last: bool) -> dict[int, tuple[int, str, int]]:
    """Lightest derivations over a section: per state behind it (cost, record, state before it).

    ``starts`` holds (state, cost, record) of the items before the section. For the last section only the best complete one is returned.
    """
    agenda = [(cost, record, 0, state, state) for state, cost, record in starts]
    heapq.heapify(agenda)
    done, ends = set(), {}
    while agenda and len(ends) < len(FOLLOWS):
        cost, record, at, state, start = heapq.heappop(agenda)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns):
            if last and state in COMPLETE:
                return {state: (cost, record, start)}
            ends[state] = cost, record, start
        for used, after, more, initial in edits(turns[at] if at < len(turns) else None, state):
            if (at + used, after) not in done:
                heapq.heappush(agenda, (cost + more, record + initial, at + used, after, start))
    return ends


class Conversation:
    """Running repair and counts of one conversation."""

    def __init__(self) -> None:
        self.turns: list[str] = []
        self.messages: list[tuple[str, str]] = []
        self.chars = 0
        self.record: list[str] = []
        self.items = {0: (0, "", hashlib.sha256(), True)}
        self.low = self.high = self.before = self.role = None
        self.distinct = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.before:
            self.low, self.high, self.before = turn if self.low is None else self.low, turn, turn
            self.distinct += 1
        if self.role is not None and self.role + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role[:1]
        end = text.rstrip(BLANKS)[-1:]
        code = role[:1] if role[:1] in ("s", "u", "a") else "x"
        if not end:
            self.blank, code = self.blank + 1, "-"
        elif repeated:
            self.duplicate, code = self.duplicate + 1, "-"
        elif end not in ".!?":
            self.truncated, code = self.truncated + 1, code.upper()
        self.turns.append(code)
        self.messages.append((role, text))
        self.chars += len(text)
        if len(self.turns) >= TURNS or self.chars >= CHARS:
            self.section(False)

    def section(self, last: bool) -> None:
        """Carry the items on over the turns gathered so far; what their records share is settled."""
        shared = commonprefix([record for _, record, _, _ in self.items.values()])
        self.record.append(shared)
        starts = {state: (cost, record[len(shared):], digest, first) for state, (cost, record, digest, first) in self.items.items()}
        found = lightest("".join(self.turns), tuple((s, c, r) for s, (c, r, _, _) in starts.items()), last)
        self.items = {}
        for state, (cost, record, start) in found.items():
            digest, first = self.repaired(record[len(starts[start][1]):], start, *starts[start][2:])
            self.items[state] = cost, record, digest, first
        self.turns, self.messages, self.chars = [], [], 0

    def repaired(self, record: str, state: int, digest, first: bool):
        """The digest continued with the turns that the edits leave."""
        digest, turns = digest.copy(), iter(self.messages)
        for edit in record:
            role, text = next(turns) if edit != "I" else ("", "")
            if edit == "D":
                continue
            if edit != "K":
                role = ROLES[wanted(state)]
            state = FOLLOWS[state, role[0]]
            digest.update(f"{'' if first else chr(10)}{role}:{text}".encode("utf-8", "replace"))
            first = False
        return digest, first

    def result(self) -> tuple:
        self.section(True)
        (cost, record, digest, _), = self.items.values()
        gaps = self.high - self.low + 1 - self.distinct if self.distinct else 0
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, "".join(self.record) + record, digest.hexdigest()


def repair(turns: DataFrame, empty: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``turns`` (conv_id, turn, role, text).

    ``empty`` names conversations (conv_id) to report even if they have no turns.
    """

    def filled(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(" ")).alias(column)

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("repeated", F.row_number().over(same) > 1)
    if empty is not None:
        rows = rows.unionByName(empty.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, current = None, None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or conv_id != name:
                    if current is not None:
                        done.append((name, *current.result()))
                    name, current = conv_id, Conversation()
                if turn[1] is not None:
                    current.add(*turn)
            yield table(done)
        if current is not None:
            yield table([(name, *current.result())])

    names = re.findall(r"(\w+) (?:long|string)", SCHEMA)
    types = [pa.string() if t == "string" else pa.int64() for t in re.findall(r"\w+ (long|string)", SCHEMA)]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=names)

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")
    return ordered.mapInArrow(stream, SCHEMA)
