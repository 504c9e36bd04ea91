"""Similarity join of documents on the Jaccard index of their word n-grams.

N-grams are ordered from rare to common. Two sets that overlap enough must share one of the first n-grams of each, so
only these prefixes are joined. What the join brings together passes three filters before its whole sets are compared,
each pair at most once: the lengths must be close enough, the positions of a shared n-gram must leave enough n-grams
behind it, and the sizes of corresponding parts of both sets must not differ by more than similar sets can.

The order comes from a table of counters of fixed size, in which n-grams share counters by hash; any order gives the
same links, and a good one only saves comparisons. Documents with equal sets are one from the start.

Defined results: A-Z is lower-cased; a document with fewer words than an n-gram has its whole sequence as one; one without
words, or a NULL text, has an empty set and is linked with nothing; equal rows share a component; a document with a NULL id
takes part, and its component is the smallest id that it reaches; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.families import family_links
from wharf.llm.near_duplicates import LOWER, components
from wharf.sources.tables import read_table
from wharf.sources.workspace import new_area, write_and_read

WORDS, LEAST = 4, 85
#: Counters of the frequency table, and how many of them are summed in one row.
COUNTERS, WIDTH = 1 << 20, 16
#: Parts into which sets are cut to bound their difference, and the longest lists whose pairs are filtered one by one.
PARTS, SHORT = 64, 16
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def ngrams(text: str | None) -> np.ndarray:
    """Sorted distinct 63-bit hashes of a text's n-grams."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - WORDS + 1)
    mixed = np.zeros(n, np.uint64)
    for k in range(min(WORDS, len(words))):
        mixed += hashes[k:k + n] * MIX[k]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX[0]
    return np.unique(((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(1)).astype(np.int64))


def prefix_size(n: np.ndarray | int) -> np.ndarray | int:
    """N-grams at the start of a set of which a similar set must share one."""
    return n - (LEAST * n + 99) // 100 + 1


def least_overlap(n: np.ndarray | int, m: np.ndarray | int) -> np.ndarray | int:
    """Common n-grams that two similar sets of these sizes have at least."""
    return -(-LEAST * (n + m) // (100 + LEAST))


def frequencies(docs: DataFrame) -> np.ndarray:
    """A level from 0 to 255 for each counter, higher for more common n-grams, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, ngrams(text.as_py()) % COUNTERS, 1)
        rows = counts.reshape(-1, WIDTH)
        used = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used)] + [pa.array(rows[used, k]) for k in range(WIDTH)], names=names)

    names = ["part"] + [f"c{k}" for k in range(WIDTH)]
    parts = docs.select("text").mapInArrow(count, ", ".join(f"{c} long" for c in names)).groupBy("part").agg(*[F.sum(c).alias(c) for c in names[1:]])
    table = parts.toArrow()
    counts = np.zeros((COUNTERS // WIDTH, WIDTH), np.int64)
    counts[table["part"].to_numpy()] = np.column_stack([table[c].to_numpy() for c in names[1:]])
    return np.minimum(8 * np.log2(counts.ravel() + 1), 255).astype(np.uint8)


def prefixes(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, ``hash`` of the text, size ``n`` of its set, ``set_id``, ``prefix`` (its rarest n-grams) and the sizes of its ``parts``."""
    level = frequencies(docs)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngrams(t.as_py()) for t in batch["text"]]
            rare = [s[np.argsort(level[s % COUNTERS], kind="stable")[:prefix_size(len(s))]] if len(s) else s for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["hash"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), pa.array(rare, pa.list_(pa.int64())),
                 pa.array([np.minimum(np.bincount(s % PARTS, minlength=PARTS), 65535).astype(np.uint16).tobytes() for s in sets], pa.binary())],
                names=["doc_id", "hash", "n", "set_id", "prefix", "parts"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(rows, "doc_id long, hash long, n long, set_id binary, prefix array<long>, parts binary")


def shared_lists(classes: DataFrame) -> DataFrame:
    """(value, node, n, behind, sets) for prefix n-grams that several sets share, listed apart by length.

    Similar sets are at most one class of lengths apart, so a set joins the list of its own class and that of the next.
    ``behind`` counts the n-grams of the set from this one on, and ``sets`` those in the list.
    """
    rows = classes.select("node", "n", F.posexplode("prefix").alias("place", "gram")).withColumn("behind", F.col("n") - F.col("place")).drop("place")
    rows = rows.join(rows.groupBy("gram").agg(F.count("*").alias("sets")).filter("sets > 1").select("gram"), "gram")
    # Rounding may not put similar lengths two classes apart, hence the slightly wider classes.
    own = F.floor(F.log("n") / float(np.log(100 / LEAST) + 1e-9))
    rows = rows.select("node", "n", "behind", "gram", F.posexplode(F.array(own, own + 1)).alias("later", "length"))
    lists = rows.groupBy("gram", "length").agg(F.count("*").alias("sets"), F.min("later").alias("later")).filter("sets > 1 AND later = 0")
    return rows.join(lists.drop("later"), ["gram", "length"]).select(F.xxhash64("gram", "length").alias("value"), "node", "n", "behind", "sets")


def likely_pairs(lists: DataFrame, classes: DataFrame) -> DataFrame:
    """(value, node, n): the pairs from short lists that pass the filters on length, position and parts, each as a list of two."""
    short = lists.filter(F.col("sets") <= SHORT).drop("sets")
    other = short.select("value", F.col("node").alias("b"), F.col("n").alias("m"), F.col("behind").alias("left"))
    overlap = F.ceil(LEAST * (F.col("n") + F.col("m")) / (100 + LEAST) - 1e-9)
    near = (F.col("node") < F.col("b")) & (100 * F.least("n", "m") >= LEAST * F.greatest("n", "m")) & (F.least("behind", "left") >= overlap)
    pairs = short.join(other, "value").filter(near).select(F.col("node").alias("a"), "b", "n", "m").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("node").alias(side), F.col("parts").alias(f"of_{side}")), side)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, PARTS).astype(np.int64) for c in ("of_a", "of_b"))
            n, m = batch["n"].to_numpy(), batch["m"].to_numpy()
            keep = np.abs(one - other).sum(axis=1) <= n + m - 2 * least_overlap(n, m)
            yield batch.select(["a", "b", "n", "m"]).filter(pa.array(keep))

    pairs = pairs.select("a", "b", "n", "m", "of_a", "of_b").mapInArrow(close, "a long, b long, n long, m long")
    both = F.array(F.struct(F.col("a").alias("node"), "n"), F.struct(F.col("b").alias("node"), F.col("m").alias("n")))
    return pairs.select(F.xxhash64("a", "b").alias("value"), F.inline(both))


class Sets:
    """N-gram sets with an index of their prefixes, to find those similar to one of them."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets])
        self.start = np.cumsum(self.size) - self.size
        _, value = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), self.size)
        count = np.bincount(value)
        rank = np.empty(len(count), np.int64)
        rank[np.argsort(count, kind="stable")] = np.arange(len(count))
        #: Ranks of all sets, one set after the other, each from rare to common.
        order = np.lexsort((rank[value], owner))
        self.ranks = rank[value][order]
        place = np.arange(len(owner)) - np.repeat(self.start, self.size)
        self.commonness = np.add.reduceat(count[value], self.start) / self.size
        self.parts = np.bincount(owner * PARTS + self.ranks % PARTS, minlength=len(sets) * PARTS).reshape(-1, PARTS)
        early = np.flatnonzero(place < np.repeat(prefix_size(self.size), self.size))
        early = early[np.argsort(self.ranks[early], kind="stable")]
        self.owner, self.place = owner[early], place[early]
        self.length = np.bincount(self.ranks[early], minlength=len(count))
        self.begin = np.cumsum(self.length) - self.length
        self.marked = np.zeros(len(count), bool)

    def similar_to(self, x: int, group: np.ndarray) -> np.ndarray:
        """Members outside x's group whose sets are similar to x's."""
        n = self.size[x]
        mine = self.ranks[self.start[x]:self.start[x] + n]
        first = mine[:prefix_size(n)]
        length = self.length[first]
        at = np.repeat(self.begin[first] - np.cumsum(length) + length, length) + np.arange(length.sum())
        y, behind = self.owner[at], np.repeat(n - np.arange(len(first)), length)
        behind = np.minimum(behind, self.size[y] - self.place[at])
        y = np.unique(y[(group[y] != group[x]) & (behind >= least_overlap(n, self.size[y]))])
        y = y[100 * np.minimum(n, self.size[y]) >= LEAST * np.maximum(n, self.size[y])]
        apart = np.abs(self.parts[y] - self.parts[x]).sum(axis=1)
        y = y[apart <= n + self.size[y] - 2 * least_overlap(n, self.size[y])]
        if not len(y):
            return y
        self.marked[mine] = True
        size = self.size[y]
        ends = np.cumsum(size)
        both = np.add.reduceat(self.marked[self.ranks[np.repeat(self.start[y] - ends + size, size) + np.arange(ends[-1])]].astype(np.int64), ends - size)
        self.marked[mine] = False
        return y[100 * both >= LEAST * (n + size - both)]


def connect(texts: list[str], needed: list[int]) -> list[tuple[int, int]]:
    """Links that connect whatever similar texts connect, as far as one of each pair is in ``needed``."""
    sets = Sets([ngrams(t) for t in texts])
    group = np.arange(len(texts))
    links = []
    needed = sorted(needed, key=lambda x: -sets.commonness[x])
    for x in needed:
        # Of two texts outside the first one's group, each is compared with all; within it, nothing is left to connect.
        if len(needed) == len(texts) and x != needed[0] and group[x] == group[needed[0]]:
            continue
        for y in sets.similar_to(x, group):
            if group[y] != group[x]:
                links.append((x, int(y)))
                group[group == group[y]] = group[x]
    return links


def linked_documents(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles (size of its set) and component_id, the smallest doc_id reachable by links."""
    spark = docs.sparkSession
    rows = write_and_read(prefixes(docs), new_area(spark, "prefixes"))
    first = F.min(F.struct("doc_id", "hash")).alias("first")
    classes = rows.filter("n > 0").groupBy("set_id", "n").agg(first, F.min("doc_id").alias("least"), F.first("prefix").alias("prefix"), F.first("parts").alias("parts"))
    classes = write_and_read(classes.select(F.monotonically_increasing_id().alias("node"), "*"), new_area(spark, "sets"))
    lists = write_and_read(shared_lists(classes), new_area(spark, "lists"))

    def texts(nodes: DataFrame) -> DataFrame:
        wanted = nodes.join(classes.select("node", "first.*"), "node")
        whole = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("of"), F.col("text").cast("string").alias("text"))
        return (whole.join(wanted, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("of") == F.col("hash")))
                .select("node", "text").dropDuplicates(["node"]))

    close = write_and_read(likely_pairs(lists, classes), new_area(spark, "likely"))
    long = lists.filter(F.col("sets") > SHORT).select("value", "node", "n")
    roots = components(family_links(long.unionByName(close), texts, connect))
    named = classes.select("node", "set_id", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = named.join(named.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("set_id", "component_id")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.join(named, "set_id", "left").select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def run_linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document under links of 85% or more of common 4-word shingles."""
    return linked_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
