"""Removal of long strings that occur more than once in a corpus, byte for byte.

Windows of LENGTH bytes with equal content share their smallest 32-byte gram, so
each document's windows are grouped by that gram and only grams that occur again are
looked at. A stretch of windows that is found again whole is repeated. Of the
others, those that also agree next to the gram are indexed together: their suffixes are sorted,
the Burrows-Wheeler transform is cut into runs, and only the ends of runs keep
a sample, the length of the match with the neighbouring suffix. Streaming through
the text, the matching statistics of every other position follow from the last sample,
one less per byte. Positions that match for LENGTH bytes start a repeated string.

A gram with very many different stretches isn't indexed in one task: its
windows are hashed and counted one by one.

Defined results: a NULL text counts as empty; a repeated row repeats the strings of its
copy; texts shorter than LENGTH keep all bytes; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.sources.tables import read_table
from wharf.sources.workspace import new_area, write_and_read

LENGTH, GRAM = 200, 32
#: Grams with more different stretches are counted by window.
INDEXED = 4096
#: An index is made once this many bytes are at hand; so many bytes are hashed at once.
CHUNK, SEGMENT = 1 << 20, 1 << 20
FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
PLACE = np.uint64(SEGMENT - 1)
BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
POWERS = np.multiply.accumulate(np.full(SEGMENT + 1, FACTORS[0]))
INVERSE = np.multiply.accumulate(np.full(SEGMENT + 1, np.uint64(pow(int(FACTORS[0]), -1, 1 << 64))))


def stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share their smallest gram: first byte, size in bytes, place and hash of the gram, hash of all bytes.

    ``data`` holds several texts one after the other, from ``starts`` to ``ends``.
    """
    n, width = len(data), LENGTH - GRAM + 1
    if n < LENGTH:
        return (np.empty(0, np.int64),) * 5
    b = data.astype(np.uint64)
    b = b[:-1] | b[1:] << np.uint64(8)
    b = b[:-2] | b[2:] << np.uint64(16)
    b = b[:-4] | b[4:] << np.uint64(32)
    m = n - GRAM + 1
    h = np.zeros(m, np.uint64)
    for i, factor in enumerate(FACTORS):
        h += b[8 * i:8 * i + m]
        h *= factor
        h ^= h >> np.uint64(29)
    # The place in the low bits makes the leftmost of equal grams the smallest.
    key = np.full(-(-m // width) * width, np.iinfo(np.uint64).max)
    key[:m] = h & ~PLACE | np.arange(m, dtype=np.uint64)
    rows = key.reshape(-1, width)
    left = np.minimum.accumulate(rows, axis=1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = n - LENGTH + 1
    least = (np.minimum(right[:windows], left[width - 1:width - 1 + windows]) & PLACE).astype(np.int64)
    border = np.zeros(windows + 1, bool)
    border[1:-1] = least[1:] != least[:-1]
    border[starts[starts < windows]] = True
    border[-1] = True
    at = np.flatnonzero(border)
    text = np.searchsorted(starts, at[:-1], "right") - 1
    last = np.minimum(at[1:] - 1, ends[text] - LENGTH)
    whole = last >= at[:-1]
    first, last = at[:-1][whole], last[whole]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTES[data] * POWERS[:n], out=sums[1:])
    size = last + LENGTH - first
    content = (sums[first + size] - sums[first]) * INVERSE[first] + size.astype(np.uint64) * FACTORS[2]
    return first, size, least[first] - first, h[least[first]].view(np.int64), content.view(np.int64)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [(t.as_py() or "").encode("utf-8", "replace") for t in batch["text"]]


def find_stretches(rows: DataFrame) -> DataFrame:
    """Stretches (row, gram, content, start, size, place of the gram) of all texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[tuple[int, int, bytes]] = []
            for row, text in zip(batch["row"].to_pylist(), _texts(batch)):
                # Pieces overlap so that each window lies in exactly one.
                parts += [(row, i, text[i:i + SEGMENT // 2 + LENGTH - 1]) for i in range(0, len(text) - LENGTH + 1, SEGMENT // 2)]
            while parts:
                n = used = 0
                while n < len(parts) and used + len(parts[n][2]) <= SEGMENT:
                    used += len(parts[n][2])
                    n += 1
                ends = np.cumsum([len(p[2]) for p in parts[:n]])
                starts = ends - [len(p[2]) for p in parts[:n]]
                first, size, place, gram, content = stretches(np.frombuffer(b"".join([p[2] for p in parts[:n]]), np.uint8), starts, ends)
                text = np.searchsorted(starts, first, "right") - 1
                row, base = np.array([p[0] for p in parts[:n]], np.int64), np.array([p[1] for p in parts[:n]], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (row[text], gram, content, first - starts[text] + base[text], size, place)],
                                                 names=["row", "gram", "content", "start", "size", "place"])
                parts = parts[n:]

    return rows.mapInArrow(find, "row long, gram long, content long, start long, size long, place long")


class RunIndex:
    """Run-length Burrows-Wheeler transform of some texts, with a sampled match length at both ends of each run."""

    def __init__(self, texts: list[bytes]):
        self.size = np.array([len(t) for t in texts])
        # Symbols from 1; seven zeros end each text.
        symbols = np.frombuffer(b"".join([t + bytes(7) for t in texts]), np.uint8).astype(np.int64) + 1
        self.starts = np.cumsum(self.size + 7) - self.size - 7
        ends = self.starts + self.size
        for i in range(7):
            symbols[ends + i] = 0
        text = np.repeat(np.arange(len(texts)), self.size)
        place = np.flatnonzero(symbols)
        self.symbols = np.append(symbols, np.zeros(16, np.int64))
        self.words = self._words(self.symbols)
        self.order = self._sorted(place, text, ends, len(texts))
        before = self.symbols[self.order - 1]
        before[self.order == 0] = 0
        self.heads = self._samples(before, 1)
        self.tails = self._samples(before, -1)

    @staticmethod
    def _words(symbols: np.ndarray) -> np.ndarray:
        """Seven symbols of nine bits from each place on."""
        out = np.zeros(len(symbols) - 7, np.int64)
        for i in range(7):
            out = out << 9 | symbols[i:i + len(out)]
        return out

    def _sorted(self, place: np.ndarray, text: np.ndarray, ends: np.ndarray, n_texts: int) -> np.ndarray:
        """All suffixes in order, by prefix doubling; a text's end is smaller than any symbol, and ends are ordered by text."""
        order = np.argsort(self.words[place], kind="stable")
        keys = self.words[place][order]
        new = np.append(True, keys[1:] != keys[:-1])
        group = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        rank = np.zeros(len(self.symbols), np.int64)
        rank[place[order]] = group + n_texts
        length = 7
        while True:
            same = group[1:] == group[:-1]
            tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
            if not len(tied):
                return place[order]
            mine = order[tied]
            after = place[mine] + length
            second = np.where(after < ends[text[mine]], rank[np.minimum(after, len(rank) - 1)], text[mine])
            keys = group[tied] << 32 | second
            again = np.argsort(keys)
            keys = keys[again]
            order[tied] = mine[again]
            new = np.append(True, keys[1:] != keys[:-1])
            group[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
            rank[place[order[tied]]] = group[tied] + n_texts
            length *= 2

    def _samples(self, before: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Places at the starts (step 1) or ends (step -1) of runs, and how far each matches the suffix beyond the border."""
        other = np.roll(before, step)
        edge = (before == 0) | (before != other)
        edge[0 if step == 1 else -1] = True
        k = np.flatnonzero(edge)
        a, b = self.order[k], self.order[(k - step) % len(self.order)]
        match = np.zeros(len(k), np.int64)
        going = np.flatnonzero((k - step >= 0) & (k - step < len(self.order)))
        while len(going):
            x, y = self.words[a[going] + match[going]], self.words[b[going] + match[going]]
            going = going[(x == y) & (x & 511 != 0)]
            match[going] += 7
        for _ in range(7):
            x, y = self.symbols[a + match], self.symbols[b + match]
            match += (x == y) & (x != 0) & (k - step >= 0) & (k - step < len(self.order))
        return a, match

    def matching(self) -> np.ndarray:
        """For each place of the joined texts, the length of its longest match that starts elsewhere."""
        n = len(self.symbols)
        longest = np.zeros(n, np.int64)
        for place, match in (self.heads, self.tails):
            value = np.zeros(n, np.int64)
            value[place] = match
            sampled = np.zeros(n, np.int64)
            sampled[place] = place
            last = np.maximum.accumulate(sampled)
            longest = np.maximum(longest, value[last] - (np.arange(n) - last))
        return longest

    def repeated(self, length: int) -> list[tuple[int, int, int]]:
        """(text, from, to) of bytes covered by strings of ``length`` that start elsewhere, too."""
        hit = np.append(False, self.matching() >= length)
        first = np.flatnonzero(hit[1:] & ~hit[:-1])
        last = np.flatnonzero(hit & ~np.append(hit[1:], False)) - 1
        text = np.searchsorted(self.starts, first, "right") - 1
        return list(zip(text.tolist(), (first - self.starts[text]).tolist(), (last - self.starts[text] + length).tolist()))


def cut_out(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of wanted stretches (row, start, size, place, gram, content, kinds)."""
    lists = wanted.groupBy("row").agg(F.collect_list(F.struct("start", "size", "place", "gram", "content", "kinds")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, cuts in zip(_texts(batch), batch["cuts"].to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c[k] for c in cuts], pa.int64()) for k in ("gram", "content", "kinds", "place")]
                    + [pa.array([text[c["start"]:c["start"] + c["size"]] for c in cuts], pa.binary())], names=["gram", "content", "kinds", "place", "bytes"])

    return rows.join(lists, "row").select("text", "cuts").mapInArrow(cut, "gram long, content long, kinds long, place long, bytes binary")


def alike(pieces: list[tuple[int, int, int, bytes]]) -> list[tuple[int, int, bytes]]:
    """The stretches (gram, content, place, bytes) of one gram that can share a window with another.

    A window with the gram has at least half of its other bytes on one side of it, so these must agree.
    """
    half = (LENGTH - GRAM) // 2
    sides = [(data[max(0, at - half):at], data[at + GRAM:at + GRAM + half]) for _, _, at, data in pieces]
    left, right = (Counter([s[i] for s in sides if len(s[i]) == half]) for i in (0, 1))
    return [(gram, content, data) for (gram, content, _, data), (a, b) in zip(pieces, sides) if left[a] > 1 or right[b] > 1]


def match_indexed(pieces: DataFrame) -> DataFrame:
    """Repeated bytes (gram, content, low, high) of stretches, found by indexing those of each gram together."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []
        group: list[tuple[int, int, int, bytes]] = []
        used = 0

        def found() -> pa.RecordBatch:
            spans = RunIndex([x[2] for x in held]).repeated(LENGTH)
            columns = [[held[t][0] for t, _, _ in spans], [held[t][1] for t, _, _ in spans], [a for _, a, _ in spans], [b for _, _, b in spans]]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["gram", "content", "low", "high"])

        for batch in batches:
            for piece in zip(*[batch[c].to_pylist() for c in ("gram", "content", "place", "bytes")]):
                if group and group[-1][0] != piece[0]:
                    new = alike(group)
                    held += new
                    used += sum([len(x[2]) for x in new])
                    group = []
                    if used >= CHUNK:
                        yield found()
                        held, used = [], 0
                group.append(piece)
        held += alike(group)
        if held:
            yield found()

    return (pieces.repartition("gram").sortWithinPartitions("gram").select("gram", "content", "place", "bytes")
            .mapInArrow(match, "gram long, content long, low long, high long"))


def match_counted(pieces: DataFrame) -> DataFrame:
    """The same for grams with very many stretches: every window is hashed, and counted by aggregation."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        h = xxhash.xxh3_64_intdigest
        for batch in batches:
            for gram, content, data in zip(*[batch[c].to_pylist() for c in ("gram", "content", "bytes")]):
                hashes = np.array([h(data[i:i + LENGTH]) for i in range(len(data) - LENGTH + 1)], np.uint64).view(np.int64)
                n = len(hashes)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, gram)), pa.array(np.full(n, content)), pa.array(np.arange(n)), pa.array(hashes)],
                                                 names=["gram", "content", "low", "window"])

    each = pieces.select("gram", "content", "bytes").mapInArrow(windows, "gram long, content long, low long, window long")
    again = each.groupBy("gram", "window").agg(F.count("*").alias("n")).filter("n > 1").select("gram", "window")
    return each.join(again, ["gram", "window"]).select("gram", "content", "low", (F.col("low") + LENGTH).alias("high"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans, the remaining bytes' ``kept_sha256``, and them as ``kept``."""
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.xxhash64("doc_id", text).alias("row"), text.alias("text"))
    found = find_stretches(rows)
    again = found.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram")
    shared = write_and_read(found.join(again, "gram"), new_area(spark, "shared-stretches"))
    kinds = shared.groupBy("gram", "content", "size").agg(F.count("*").alias("n"), F.min(F.struct("row", "start", "place")).alias("first"))
    kinds = write_and_read(kinds, new_area(spark, "stretch-kinds"))
    several = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    pieces = cut_out(rows, kinds.join(several, "gram").select("first.*", "size", "gram", "content", "kinds"))
    pieces = write_and_read(pieces, new_area(spark, "stretch-bytes"))
    whole = kinds.filter("n > 1").select("gram", "content", F.lit(0).cast("long").alias("low"), F.col("size").alias("high"))
    spans = (match_indexed(pieces.filter(F.col("kinds") <= INDEXED)).unionByName(match_counted(pieces.filter(F.col("kinds") > INDEXED)))
             .unionByName(whole).groupBy("gram", "content").agg(F.collect_list(F.struct("low", "high")).alias("spans")))
    marks = shared.join(spans, ["gram", "content"]).select("row", F.transform(
        "spans", lambda s: F.struct((s["low"] + F.col("start")).alias("low"), (s["high"] + F.col("start")).alias("high"))).alias("spans"))
    marks = marks.groupBy("row").agg(F.flatten(F.collect_set("spans")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, data, spans in zip(batch["doc_id"].to_pylist(), _texts(batch), batch["spans"].to_pylist()):
                kept, at, runs = [], 0, 0
                for low, high in sorted([(s["low"], s["high"]) for s in spans or ()]):
                    if low > at or not runs:
                        kept.append(data[at:low])
                        runs += 1
                    at = max(at, high)
                left = b"".join([*kept, data[at:]])
                out.append((doc_id, len(data), len(data) - len(left), runs, hashlib.sha256(left).hexdigest(), left))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names=names)

    whole_rows = docs.select(F.xxhash64("doc_id", text).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    return (whole_rows.join(marks, "row", "left").select("doc_id", "text", "spans")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated strings."""
    return remove_repeats(read_table(spark, tables_dir, "documents", ["doc_id", "text"])).drop("kept")
