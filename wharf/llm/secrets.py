r"""Secret scans with one automaton for all rules.

The rules' regexes are compiled together: subset construction over all of them at
once, then minimisation, gives one table of transitions from a state and a byte.
A single pass over the bytes of a text then finds the ends of the matches of every rule.
Each rule keeps its own leftmost search in the combined state, so matches of one
rule never overlap but matches of different rules may. The start of a match is
read backwards with the automaton of the reversed regex.

Rules end in a repeated class, so once a match is found each further step either
extends it or ends it. ``compile_rules`` refuses others.

Defined results: a NULL text counts as empty and has no spans; repeated rows are
scanned one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A regex of literals, classes, groups, ``|``, ``?``, ``*``, ``+`` and ``{n,}`` over ASCII; ``least`` characters in ``group``."""

    kind: str
    pattern: str
    least: int
    group: int = 0


#: Letters outside classes match in either case where a rule spells them so.
RULES = (
    Rule("assign", r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 60),
)
BASE = ("assign", "access", "hex")


class Nfa:
    """Thompson automaton of a regex; ``edges[state]`` has (bytes, next), ``free[state]`` the steps without a byte."""

    def __init__(self, pattern: str, backwards: bool = False):
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []
        self.text, self.at, self.backwards = pattern, 0, backwards
        self.start, self.end = self._either()
        if self.at < len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} in {pattern!r}")

    def _state(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def _peek(self) -> str:
        return self.text[self.at] if self.at < len(self.text) else ""

    def _next(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def _either(self) -> tuple[int, int]:
        parts = [self._sequence()]
        while self._peek() == "|":
            self._next()
            parts.append(self._sequence())
        start, end = self._state(), self._state()
        for a, b in parts:
            self.free[start].append(a)
            self.free[b].append(end)
        return start, end

    def _sequence(self) -> tuple[int, int]:
        parts = []
        while self._peek() not in ("", "|", ")"):
            parts.append(self._repeated())
        if not parts:
            parts = [(s := self._state(), s)]
        if self.backwards:
            parts.reverse()
        for (_, b), (a, _) in zip(parts, parts[1:]):
            self.free[b].append(a)
        return parts[0][0], parts[-1][1]

    def _repeated(self) -> tuple[int, int]:
        begin = self.at
        a, b = self._one()
        if least := re.compile(r"\{(\d+),\}").match(self.text, self.at):
            parts = [(a, b)]
            while len(parts) < int(least[1]):
                self.at = begin
                parts.append(self._one())
            for (_, x), (y, _) in zip(parts, parts[1:]):
                self.free[x].append(y)
            last, b = parts[-1]
            self.free[b].append(last)
            self.at = least.end()
        while self._peek() and self._peek() in "?*+":
            sign, start, end = self._next(), self._state(), self._state()
            self.free[start].append(a)
            self.free[b].append(end)
            if sign != "+":
                self.free[start].append(end)
            if sign != "?":
                self.free[b].append(a)
            a, b = start, end
        return a, b

    def _byte(self) -> int:
        c = self._next()
        if c == "\\":
            c = self._next()
            if c == "x":
                self.at += 2
                return int(self.text[self.at - 2:self.at], 16)
            if c.isalnum():
                raise ValueError(f"\\{c} is not supported")
        if ord(c) > 127:
            raise ValueError("rules are ASCII")
        return ord(c)

    def _one(self) -> tuple[int, int]:
        if self._peek() == "(":
            self._next()
            found = self._either()
            if self._peek() != ")":
                raise ValueError("a group is not closed")
            self._next()
            return found
        if self._peek() == "[":
            self._next()
            chars: set[int] = set()
            while self._peek() != "]":
                low = high = self._byte()
                if self._peek() == "-" and self.text[self.at + 1:self.at + 2] != "]":
                    self._next()
                    high = self._byte()
                chars.update(range(low, high + 1))
            self._next()
        elif self._peek() in "^$.{}":
            raise ValueError(f"{self._peek()} is not supported")
        else:
            chars = {self._byte()}
        a, b = self._state(), self._state()
        self.edges[a].append((frozenset(chars), b))
        return a, b

    def reach(self, states: list[int] | tuple[int, ...]) -> tuple[int, ...]:
        """The states with byte edges, or the end, that these lead to, in their order."""
        out, stack, seen = [], list(reversed(states)), set()
        while stack:
            s = stack.pop()
            if s not in seen:
                seen.add(s)
                out.append(s)
                stack += reversed(self.free[s])
        return tuple(s for s in out if self.edges[s] or s == self.end)

    def step(self, states: tuple[int, ...], byte: int) -> tuple[int, ...]:
        return self.reach([to for s in states for chars, to in self.edges[s] if byte in chars])


def _search_step(nfa: Nfa, threads: tuple[tuple[int, ...], ...], byte: int) -> tuple[tuple[tuple[int, ...], ...], bool]:
    """Threads are sets of states by start, leftmost first. Returns the next threads, and whether a match ended before this byte."""
    matched = bool(threads) and nfa.end in threads[0]
    kept, seen = [], set()
    for t in threads:
        states = tuple(sorted(s for s in nfa.step(t, byte) if s not in seen))
        seen.update(states)
        if states:
            kept.append(states)
        if matched or nfa.end in states:
            break  # what starts further right lies in this match or loses to it
    if matched and kept and nfa.end not in kept[0]:
        raise ValueError("a match must stay one until it ends")
    ended = matched and not kept
    if not (matched and kept) and not any(nfa.end in t for t in kept):
        fresh = tuple(sorted(s for s in nfa.step(nfa.reach([nfa.start]), byte) if s not in seen))
        if fresh:
            kept.append(fresh)
    first = next((i for i, t in enumerate(kept) if nfa.end in t), None)
    if first:  # an earlier start that could still match would win; no rule here has one
        raise ValueError("two starts of a rule compete")
    return tuple(kept), ended


def _minimised(steps: list[list[tuple[int, int]]]) -> tuple[list[int], int]:
    """Class of each state, and their number: classes are split until the states of each agree on (output, next class) for every byte."""
    group, n = [0] * len(steps), 1
    while True:
        names: dict[tuple, int] = {}
        new = [names.setdefault((group[s], *[(out, group[to]) for to, out in row]), len(names)) for s, row in enumerate(steps)]
        if len(names) == n:
            return new, n
        group, n = new, len(names)


class Scanner:
    """Transition arrays of all rules: ``table[state + class of the byte]`` is the next state, ``ended`` names the rules whose match ended there."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        nfas = [Nfa(r.pattern) for r in rules]
        chars = {chars for n in nfas for edges in n.edges for chars, _ in edges}
        # Bytes that no rule tells apart share a class and are stepped once.
        classes: dict[tuple, int] = {}
        of_byte = [classes.setdefault(tuple(b in c for c in chars), len(classes)) for b in range(256)]
        example = {c: b for b, c in reversed(list(enumerate(of_byte)))}
        start = ((),) * len(rules)
        states, todo, steps = {start: 0}, [start], []
        known: dict[tuple, tuple] = {}
        for state in todo:
            row = []
            for c in range(len(classes)):
                parts = []
                for r, threads in enumerate(state):
                    if (r, threads, c) not in known:
                        known[r, threads, c] = _search_step(nfas[r], threads, example[c])
                    parts.append(known[r, threads, c])
                to = tuple(p[0] for p in parts)
                if to not in states:
                    states[to] = len(states)
                    todo.append(to)
                row.append((states[to], sum(1 << r for r, p in enumerate(parts) if p[1])))
            steps.append(row)
        group, self.n_states = _minimised(steps)
        self.table = array("i", bytes(4 * 256 * self.n_states))
        self.outputs: list[int] = [0]
        codes = {0: 0}
        top = 256 * self.n_states
        for s, row in enumerate(steps):
            for b in range(256):
                to, out = row[of_byte[b]]
                if out not in codes:
                    codes[out] = len(self.outputs)
                    self.outputs.append(out)
                self.table[256 * group[s] + b] = 256 * group[to] + codes[out] * top
        self.start, self.top = 256 * group[0], top
        self.back = [Nfa(r.pattern, backwards=True) for r in rules]
        self.back_steps: list[dict] = [{} for _ in rules]
        self.exact = [re.compile(r.pattern.encode()) for r in rules]

    def _begin(self, r: int, data: bytes, low: int, end: int) -> int:
        """The leftmost start, from ``low`` on, of rule ``r``'s match that ends at ``end``."""
        nfa, steps, found = self.back[r], self.back_steps[r], end
        state = nfa.reach([nfa.start])
        for i in range(end - 1, low - 1, -1):
            key = state, data[i]
            if key not in steps:
                steps[key] = nfa.step(state, data[i])
            state = steps[key]
            if not state:
                break
            if nfa.end in state:
                found = i
        return found

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(start, end, rule) of every match that is long enough, in code points, by start, then rule."""
        data = text.encode("utf-8", "replace") + b"\n"
        table, top, state, ends = self.table, self.top, self.start, []
        for i, byte in enumerate(data):
            state = table[state + byte]
            if state >= top:
                ends.append((i, state // top))
                state %= top
        done, found = [0] * len(self.rules), []
        for end, code in ends:
            for r, rule in enumerate(self.rules):
                if self.outputs[code] >> r & 1:
                    start = self._begin(r, data, done[r], end)
                    done[r] = end
                    match = self.exact[r].fullmatch(data, start, end)
                    if match and match.end(rule.group) - match.start(rule.group) >= rule.least:
                        found.append((start, end, r))
        found.sort(key=lambda x: (x[0], x[2]))
        if len(data) == len(text) + 1:
            return found
        points, last, n = {}, 0, 0
        for at in sorted({x for s, e, _ in found for x in (s, e)}):
            n += len(data[last:at].decode())
            points[at], last = n, at
        return [(points[s], points[e], r) for s, e, r in found]


@functools.cache
def compile_rules(rules: tuple[Rule, ...] = RULES) -> Scanner:
    """The scanner for some rules, compiled once per worker."""
    return Scanner(rules)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document: doc_id and ``spans``, an array of (kind, start, end) in code points."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = compile_rules(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[{"kind": rules[r].kind, "start": s, "end": e} for s, e, r in scanner.spans(t.as_py() or "")] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], names=["doc_id", "spans"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with each found span replaced by ``[kind]``; clean texts and other columns stay as they are."""
    schema = docs.schema

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = compile_rules(rules)
        for batch in batches:
            texts = []
            for value in batch["text"]:
                text = value.as_py()
                at, out = 0, []
                for start, end, r in scanner.spans(text or ""):
                    if start >= at:
                        out += [text[at:start], f"[{rules[r].kind}]"]
                    at = max(at, end)
                texts.append("".join(out) + text[at:] if out else text)
            column = batch.schema.get_field_index("text")
            yield batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))

    return docs.mapInArrow(mask, schema)


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of every document, with counts and a digest of those of the base rules."""
    found = find_secrets(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(*BASE))), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))

