"""Removal of lines that many sites repeat amid otherwise different text.

A sketch of distinct sites per line tells which lines are widely shared; lines near the threshold are counted exactly.
Neighbouring lines that are widely shared make up a block, such as a menu or a footer. Every different text around a line's
blocks has one vote, and the line is boilerplate with enough votes. That tells boilerplate from copies: these bring their
surroundings along. A surrounding text is known by three minima of its word hashes. Occurrences that agree in one of them
share a vote, so edited copies do, too, however many there are.

Defined results: a NULL text stays NULL; NULL sites count as one site; blank
lines are kept; repeated rows are cleaned one by one; an empty table
gives an empty result. Removing every line leaves an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.sources.tables import read_table
from wharf.sources.workspace import new_area, write_and_read

#: A line is widely shared from this many sites on; sketches decide alone if they are further off than this share.
MIN_SITES, NEAR = 10, 0.5
#: Different texts around a line that make it boilerplate.
MIN_VOTES = 10
#: The most common lines, of which there are HOT, are dealt to PARTS tasks each; every other line is under 1/HOT of all.
HOT, PARTS = 1000, 256
#: Factors that turn a word's hash into three, and the minimum of no words.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
NOTHING = 2**31 - 1
MINIMA = [f"{side}{k}" for side in ("before", "after") for k in range(len(MIX))]


def _lines(text: Column) -> Column:
    """The lines that aren't blank."""
    return F.filter(F.transform(F.split(text, "\n"), lambda x: F.trim(x)), lambda x: x != "")


def _hashes(text: Column) -> Column:
    return F.transform(_lines(text), lambda x: F.xxhash64(x))


def surroundings(lines: list[str]) -> np.ndarray:
    """Per line, the minima of the word hashes of all lines before it and of all lines after it."""
    words = [line.split() or [line] for line in lines]
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for line in words for w in line), np.uint64)
    starts = np.cumsum([0] + [len(w) for w in words[:-1]])
    least = (np.minimum.reduceat(hashes[:, None] * MIX, starts) >> np.uint64(33)).astype(np.int64)
    none = np.full((1, len(MIX)), NOTHING)
    return np.hstack([np.minimum.accumulate(np.vstack([none, least[:-1]])), np.minimum.accumulate(np.vstack([none, least[:0:-1]]))[::-1]])


def places(docs: DataFrame, site: str) -> DataFrame:
    """(row, site, pos, h) of each line that isn't blank, and the minima of the text before and after it."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [[x for x in (y.strip(" ") for y in (text.as_py() or "").split("\n")) if x] for text in batch["text"]]
            around = [surroundings(x) for x in lines if x]
            size = [len(x) for x in lines]
            hashes = np.fromiter((xxhash.xxh64_intdigest(x.encode("utf-8", "replace"), 42) for some in lines for x in some), np.uint64).astype(np.int64)
            minima = np.vstack(around) if around else np.empty((0, len(MINIMA)), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch[c].to_numpy(), size)) for c in ("row", "site")]
                + [pa.array(np.concatenate([np.arange(n) for n in size] or [[]]).astype(np.int32)), pa.array(hashes)]
                + [pa.array(m.astype(np.int32)) for m in minima.T], names=["row", "site", "pos", "h", *MINIMA])

    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.xxhash64(F.coalesce(F.col(site).cast("string"), F.lit(""))).alias("site"), "text")
    return docs.mapInArrow(rows, "row long, site long, pos int, h long, " + ", ".join(f"{m} int" for m in MINIMA))


def on_many_sites(lines: DataFrame) -> DataFrame:
    """Hashes ``h`` of lines on at least MIN_SITES sites."""
    about = lines.groupBy("h").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("sites"))
    about = write_and_read(about.filter(F.col("sites") >= MIN_SITES * (1 - NEAR)), new_area(lines.sparkSession, "line-sites"))
    near = about.filter(F.col("sites") <= MIN_SITES * (1 + NEAR)).select("h")
    exact = lines.join(near, "h").groupBy("h").agg(F.countDistinct("site").alias("sites")).filter(F.col("sites") >= MIN_SITES)
    return about.filter(F.col("sites") > MIN_SITES * (1 + NEAR)).select("h").unionByName(exact.select("h"))


def _occurrences(lines: DataFrame, wanted: DataFrame, hot: DataFrame) -> DataFrame:
    """The lines that are in ``wanted``. A hot line meets a copy of its entry in each of PARTS parts."""
    hot = F.broadcast(hot.select("h", F.lit(True).alias("hot")))
    split = lambda parts: F.when(F.col("hot"), parts)
    dealt = lines.join(hot, "h", "left").withColumn("part", F.coalesce(split(F.pmod("row", F.lit(PARTS)).cast("int")), F.lit(0)))
    copies = wanted.join(hot, "h", "left").select(
        "h", F.explode(F.coalesce(split(F.sequence(F.lit(0), F.lit(PARTS - 1))), F.array(F.lit(0)))).alias("part"))
    return dealt.join(copies, ["h", "part"]).select(lines.columns)


def spread_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """Hashes ``h`` of the lines that are boilerplate in these documents."""
    spark = docs.sparkSession
    often = docs.select(F.explode(_hashes(F.col("text"))).alias("h")).groupBy("h").agg(F.count("*").alias("n")).filter(F.col("n") >= MIN_SITES)
    often = write_and_read(often, new_area(spark, "line-counts"))
    hot = often.orderBy(F.desc("n"), "h").limit(HOT)
    lines = write_and_read(_occurrences(places(docs, site), often, hot), new_area(spark, "line-places"))
    shared = _occurrences(lines, write_and_read(on_many_sites(lines), new_area(spark, "shared-lines")), hot).drop("site").distinct()
    shared = shared.withColumn("block", F.col("pos") - F.row_number().over(Window.partitionBy("row").orderBy("pos")))
    around = [F.least(F.min_by(f"before{k}", "pos"), F.max_by(f"after{k}", "pos")).alias(f"least{k}") for k in range(len(MIX))]
    blocks = shared.groupBy("row", "block").agg(F.collect_set("h").alias("lines"), *around).filter(F.col("least0") < NOTHING)
    texts = blocks.select(F.explode("lines").alias("h"), *[f"least{k}" for k in range(len(MIX))])
    texts = texts.groupBy(*texts.columns).agg(F.count("*").alias("n"))
    alike = F.greatest(*[F.sum("n").over(Window.partitionBy("h", f"least{k}")) for k in range(len(MIX))])
    votes = texts.select("h", (F.col("n") / alike).alias("vote")).groupBy("h").agg(F.sum("vote").alias("votes"))
    return votes.filter(F.col("votes") >= MIN_VOTES - 1e-6).select("h")


def remove_lines(docs: DataFrame, spread: DataFrame) -> DataFrame:
    """The documents as ``doc``, with ``text`` without the given lines and ``n_removed``, their number."""
    rows = docs.select(F.struct("*").alias("doc"), F.struct(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.xxhash64("text")).alias("key"))
    found = rows.select("key", F.explode(F.array_distinct(_hashes(F.col("doc.text")))).alias("h")).join(spread, "h")
    per_row = found.groupBy("key").agg(F.collect_set("h").alias("drop"))
    lines = F.split(F.col("doc.text"), "\n")
    kept = F.when(F.col("drop").isNull(), lines).otherwise(
        F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("drop", F.xxhash64(F.trim(x)))))
    return (rows.join(per_row, "key", "left").select("doc", lines.alias("lines"), kept.alias("kept"))
            .select("doc", F.array_join("kept", "\n").alias("text"),
                    F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).cast("long").alias("n_removed")))


def without_boilerplate(docs: DataFrame) -> DataFrame:
    """The documents with their own columns, cleaned."""
    cleaned = remove_lines(docs, spread_lines(docs))
    return cleaned.select(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def run_boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its sources share."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"])
    return remove_lines(docs, spread_lines(docs)).select("doc.doc_id", "text", "n_removed")
