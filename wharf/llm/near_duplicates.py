"""Near-duplicate documents from bottom-k sketches of their word shingles.

One hash function maps every 5-word shingle to a number; the smallest of a
document form its sketch. Documents with equal shingle sets are one class from
the start. Inverted lists of the sketches' values name candidates:

- Short lists give pairs. The sketch of a pair's union estimates its similarity;
  pairs far below the threshold go, the others are compared on their whole sets.
- Long lists (large families of copies) would give too many pairs. Their members meet in
  bounded blocks that compare whole sets at once and return only links that join
  separate groups, so nothing is capped and no task holds a whole list.

A document enters the lists of its rarest sketch values, so a passage that a large
part of the corpus repeats doesn't bring strangers together. A pair at the threshold is
missed if fewer than 8 of 24 sketch values agree, with a chance of about one in a million.

Defined results: texts are compared after lower-casing A-Z; a document with fewer
than five words has its whole sequence as one shingle; one without words, or a NULL text,
has none and is linked with nothing; equal rows share a class; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.sources.tables import read_table
from wharf.sources.workspace import new_area, write_and_read

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
WORDS, LEAST = 5, 75
#: Values in a sketch, those of them that are listed at all, and how many of these must agree in the worst case.
SKETCH, LISTED, AGREE = 32, 24, 8
#: Pairs below this estimate are dropped: 4.5 standard errors under the threshold.
LEAST_ESTIMATE = 0.4
#: Lists up to this length give pairs; longer ones are compared in blocks of this many documents.
SHORT, BLOCK = 32, 2048


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 63-bit hashes of a text's 5-word shingles."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return np.empty(0, np.int64)
    h = xxhash.xxh3_64_intdigest
    found = [h(b" ".join(words[i:i + WORDS])) for i in range(max(1, len(words) - WORDS + 1))]
    return np.unique(np.array(found, np.uint64) >> np.uint64(1)).astype(np.int64)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    if 100 * min(len(a), len(b)) < LEAST * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both > 0 and 100 * both >= LEAST * (len(a) + len(b) - both)


def joining_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between similar sets, enough to connect what all links would connect.

    One set is compared with all others; then each that isn't connected to it is, too. Of two sets
    that stay apart, at least one has thus been compared with everything.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum([len(s) for s in sets])
    size = np.diff(ends, prepend=0)
    listed = owner[np.argsort(value, kind="stable")]
    length = np.bincount(value)
    begin = np.cumsum(length) - length
    group = np.arange(len(sets))
    links = []
    centre = int(np.argmax(np.add.reduceat(length[value], ends - size) / size))
    for x in [centre, *range(len(sets))]:
        if x != centre and group[x] == group[centre] or x == centre and links:
            continue
        mine = value[ends[x] - size[x]:ends[x]]
        n = length[mine]
        places = np.repeat(begin[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())
        both = np.bincount(listed[places], minlength=len(sets))
        for y in np.flatnonzero(100 * both >= LEAST * (size + size[x] - both)):
            if group[y] != group[x]:
                links.append((x, int(y)))
                group[group == group[y]] = group[x]
    return links


def sketch(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, ``hash`` of the text, ``n`` shingles, ``set_id`` of the whole set and its ``sketch``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["hash"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "hash", "n", "set_id", "sketch"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash"), F.col("text").cast("string").alias("text"))
            .mapInArrow(rows, "doc_id long, hash long, n long, set_id binary, sketch array<long>"))


def listed_values(classes: DataFrame) -> DataFrame:
    """(value, node, n, length): the rarest listed sketch values of each class, where others have them too."""
    values = classes.select("node", "n", F.explode(F.slice("sketch", 1, LISTED)).alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("length")).filter("length > 1")
    own = values.join(shared, "value").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("length", "value"))).alias("values"))
    # Values that nobody shares are the rarest and come first; the last AGREE - 1 of a full sketch aren't needed.
    alone = F.least("n", F.lit(LISTED)) - F.size("values")
    needed = F.when(F.col("n") >= LISTED, F.greatest(F.lit(0), LISTED - AGREE + 1 - alone)).otherwise(F.size("values"))
    return own.select("node", "n", F.inline(F.slice("values", F.lit(1), needed.cast("int"))))


def likely_pairs(listed: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes from short lists whose union sketch doesn't rule them out."""
    short = listed.filter(F.col("length") <= SHORT).select("value", "node", "n")
    other = short.select("value", F.col("node").alias("b"), F.col("n").alias("m"))
    near = (F.col("node") < F.col("b")) & (100 * F.least("n", "m") >= LEAST * F.greatest("n", "m"))
    pairs = short.join(other, "value").filter(near).select(F.col("node").alias("a"), "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("node").alias(side), F.col("sketch").alias(f"of_{side}")), side)
    union = F.slice(F.sort_array(F.array_union("of_a", "of_b")), 1, SKETCH)
    agree = F.size(F.array_intersect(union, F.array_intersect("of_a", "of_b")))
    return pairs.filter(agree >= LEAST_ESTIMATE * F.size(union)).select("a", "b")


def in_blocks(listed: DataFrame) -> DataFrame:
    """(value, block, node) of long lists: every two members of a list share at least one block."""
    long = listed.filter(F.col("length") > SHORT)
    blocks = F.ceil(F.col("length") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("node", "value"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.least(i, mine) * blocks + F.greatest(i, mine))
    return long.select("value", "node", F.explode(pairs).alias("block"))


def compare_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            keep = []
            for b, one, other in zip(batch["b"].to_pylist(), batch["text_a"], batch["text_b"]):
                if b != last:
                    last, known = b, shingles(other.as_py())
                keep.append(similar(shingles(one.as_py()), known))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def compare_blocks(blocks: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that join the similar members of each block."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = rows["node"].tolist()
        links = joining_links([shingles(t) for t in rows["text"]])
        return pd.DataFrame([(min(nodes[x], nodes[y]), max(nodes[x], nodes[y])) for x, y in links], columns=["a", "b"])

    return blocks.join(texts, "node").groupBy("value", "block").applyInPandas(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node: the smallest node it can reach.

    Alternates two steps that hang neighbours onto the smallest node in sight, until no edge changes. Each round is
    a written table, so lost executors don't set it back.
    """
    spark = links.sparkSession
    area = new_area(spark, "components")
    edges = write_and_read(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct(), f"{area}/0")
    state, turn = None, 0
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38, 0)"))).first()
        if found == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        state, turn = found, turn + 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
        outer = both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = outer.groupBy("u").agg(F.min("v").alias("low"))
        inner = outer.join(low, "u").filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = write_and_read(inner.unionByName(low.select("u", F.col("low").alias("v"))).distinct(), f"{area}/{turn}")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, ``hash`` of its text, n_shingles, ``root`` node of its group (NULL without words), component_id and kept."""
    spark = docs.sparkSession
    rows = write_and_read(sketch(docs), new_area(spark, "sketches"))
    first = F.min(F.struct("doc_id", "hash")).alias("first")
    classes = rows.filter("n > 0").groupBy("set_id", "n").agg(first, F.first("sketch").alias("sketch"))
    classes = write_and_read(classes.select(F.monotonically_increasing_id().alias("node"), "*"), new_area(spark, "classes"))
    listed = write_and_read(listed_values(classes), new_area(spark, "lists"))
    pairs = write_and_read(likely_pairs(listed, classes), new_area(spark, "pairs"))
    blocks = in_blocks(listed)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).unionByName(blocks.select("node")).distinct()
    wanted = wanted.join(classes.select("node", "first.*"), "node")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("of"), F.col("text").cast("string").alias("text"))
    texts = texts.join(wanted, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("of") == F.col("hash"))).select("node", "text").dropDuplicates(["node"])
    texts = write_and_read(texts, new_area(spark, "texts"))
    roots = components(compare_pairs(pairs, texts).unionByName(compare_blocks(blocks, texts)))
    named = classes.select("node", "set_id", "first.doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    ids = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(ids, "root").select("set_id", "root", "component_id")
    whole = rows.select("doc_id", "hash", F.col("n").alias("n_shingles"), "set_id").join(named, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return whole.select("doc_id", "hash", "n_shingles", "root", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents that represent their group, with their own columns; of rows with the same doc_id in a group, one.

    Groups are told apart by their root, as ids may be missing or shared by different texts.
    """
    alone = F.when(F.col("root").isNull(), F.struct("doc_id", "hash"))
    kept = near_duplicates(docs).filter("kept").groupBy("root", alone.alias("alone")).agg(F.min(F.struct("doc_id", "hash")).alias("first"))
    kept = kept.select(F.col("first.doc_id").alias("kept_id"), "first.hash")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("of"))
    return (rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("of") == F.col("hash")))
            .dropDuplicates(["id", "of"]).select("doc.*"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"])).drop("hash", "root")
