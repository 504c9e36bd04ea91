"""Data profiles: fill rates, key cardinality, value histograms and block-range statistics.

Block statistics treat a table as blocks with a [min, max] range of a key, like
Parquet row groups or files with min/max headers. Overlap and depth are
computed from counts of range endpoints, never by comparing blocks pairwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.operators.sequence import running_totals
from wharf.sources.workspace import new_area, write_and_read


def fill_rate(df: DataFrame) -> DataFrame:
    """Non-NULL count and share per column, in one aggregate; an empty table raises an error."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count(F.col(c)).alias(c) for c in cols])
    pairs = agg.unpivot(["_total"], cols, "column_name", "non_null")
    checked = F.when(F.col("_total") == 0, F.raise_error(F.lit("fill rate of an empty table")))
    return pairs.select(F.lower("column_name").alias("column_name"), "non_null",
                        F.col("_total").alias("total_rows"),
                        F.coalesce(checked.cast("double"),
                                   F.round(F.col("non_null") / F.col("_total"), 2)).alias("fill_rate"))


def key_cardinality(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values over row count per candidate column, ranked from low to high."""
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"), *[F.count_distinct(c).alias(c) for c in cols])
    pairs = agg.unpivot(["total_rows"], list(cols), "column_name", "distinct_values")
    ratio = F.when(F.col("total_rows") > 0, F.col("distinct_values") / F.col("total_rows"))
    ranked = pairs.withColumn("ratio", ratio)
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("ratio"), "column_name"))
    return ranked.select("column_name", "distinct_values", "total_rows", "ratio", rank.cast("int").alias("rank"))


def approx_cardinality(df: DataFrame, cols: Sequence[str], lg_k: int = 16) -> DataFrame:
    """Estimated distinct non-NULL values per column from HLL sketches (about 0.4% standard error)."""
    agg = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double").alias(c) for c in cols])
    return agg.unpivot([], list(cols), "column_name", "approx_distinct")


def block_ranges(df: DataFrame, block: Sequence[Column], key: str) -> DataFrame:
    return df.groupBy(*block).agg(F.min(key).alias("lo"), F.max(key).alias("hi"))


def _endpoint_depths(ranges: DataFrame) -> DataFrame:
    """For every distinct endpoint value v: blocks with hi < v, blocks with lo <= v, its depth and its dense index."""
    ends = (ranges.select(F.col("lo").alias("v"), F.col("n").alias("lo_n"), F.lit(0).alias("hi_n"))
            .unionByName(ranges.select(F.col("hi").alias("v"), F.lit(0).alias("lo_n"), F.col("n").alias("hi_n")))
            .groupBy("v").agg(F.sum("lo_n").alias("lo_n"), F.sum("hi_n").alias("hi_n")))
    summed = running_totals(ends, ["v"], lo_le=F.col("lo_n"), hi_le=F.col("hi_n"), place=F.lit(1))
    hi_lt = F.col("hi_le") - F.col("hi_n")
    return summed.select("v", "lo_le", hi_lt.alias("hi_lt"), (F.col("lo_le") - hi_lt).alias("depth"), (F.col("place") - 1).alias("idx"))


def _greatest_depth(values: DataFrame, ranges: DataFrame, levels: int) -> DataFrame:
    """Adds ``depth``, the greatest of values lo_idx to hi_idx, to each range.

    Node j of level k holds the greatest of the 2^k values from j * 2^k on. At most two nodes
    per level make up a range, so the work grows with the rows times the levels.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("k")
    nodes = values.select("idx", "depth", level).groupBy("k", F.expr("shiftright(idx, k)").alias("node")).agg(F.max("depth").alias("depth"))
    ends = ranges.select("*", level).withColumns({"a": F.expr("shiftright(lo_idx + shiftleft(1L, k) - 1, k)"), "b": F.expr("shiftright(hi_idx + 1, k)")})
    odd = F.array(F.when(F.col("a") % 2 == 1, F.col("a")), F.when(F.col("b") % 2 == 1, F.col("b") - 1))
    parts = ends.where("a < b").withColumn("node", F.explode(F.array_compact(odd)))
    return parts.join(nodes, ["k", "node"]).groupBy(*ranges.columns).agg(F.max("depth").alias("depth"))


def block_depths(df: DataFrame, block: Sequence[Column], key: str) -> DataFrame:
    """Per distinct range (lo, hi) of ``key``: ``n`` blocks, the other blocks that each overlaps, and its depth.

    The depth is the largest number of blocks that share a value of the range. Blocks without a
    value overlap nothing and have depth 0.
    """
    spark = df.sparkSession
    ranges = write_and_read(block_ranges(df, block, key).groupBy("lo", "hi").agg(F.count(F.lit(1)).alias("n")), new_area(spark, "block_ranges"))
    filled = ranges.where(F.col("lo").isNotNull())
    vals = write_and_read(_endpoint_depths(filled), new_area(spark, "endpoints"))
    lo_side = vals.select(F.col("v").alias("lo"), F.col("idx").alias("lo_idx"), F.col("hi_lt").alias("ends_before"))
    hi_side = vals.select(F.col("v").alias("hi"), F.col("idx").alias("hi_idx"), F.col("lo_le").alias("starts_upto"))
    placed = filled.join(lo_side, "lo").join(hi_side, "hi").select(
        "lo", "hi", "n", "lo_idx", "hi_idx", (F.col("starts_upto") - F.col("ends_before") - 1).alias("overlaps"))
    empty = ranges.where(F.col("lo").isNull()).select("lo", "hi", "n", F.lit(0).alias("overlaps"), F.lit(0).alias("depth"))
    return _greatest_depth(vals, placed, vals.count().bit_length()).select("lo", "hi", "n", "overlaps", "depth").unionByName(empty)


def clustering_report(df: DataFrame, block: Sequence[Column], key: str) -> DataFrame:
    """Block count, constant blocks, average overlaps and average depth of ``key`` over blocks."""
    return block_depths(df, block, key).agg(
        F.sum("n").alias("total_blocks"),
        F.sum(F.when(F.col("lo") == F.col("hi"), F.col("n")).otherwise(0)).alias("constant_blocks"),
        (F.sum(F.col("overlaps") * F.col("n")) / F.sum("n")).alias("average_overlaps"),
        (F.sum(F.col("depth") * F.col("n")) / F.sum("n")).alias("average_depth"))


def depth_histogram(df: DataFrame, block: Sequence[Column], keys: Sequence[str]) -> DataFrame:
    """Blocks per depth for each candidate key.

    Depths up to 16 are buckets of their own and always appear; a greater one belongs to the next power of two.
    """
    depth = F.col("depth").cast("long")
    bucket = F.when(depth <= 16, depth).otherwise(F.expr("shiftleft(1L, length(bin(CAST(depth AS BIGINT) - 1)))"))
    out = df.sparkSession.range(17).select(F.explode(F.array(*map(F.lit, keys))).alias("key_column"), F.col("id").alias("bucket"), F.lit(0).alias("n"))
    for key in keys:
        out = out.unionByName(block_depths(df, block, key).select(F.lit(key).alias("key_column"), bucket.alias("bucket"), "n"))
    return out.groupBy("key_column", F.format_string("%05d", "bucket").alias("depth_bucket")).agg(F.sum("n").alias("blocks"))


def histogram(df: DataFrame, col: str, date_unit: str | None = None) -> DataFrame:
    """Rows per value, or per date bucket (``day``, ``week``, ``month``...) of a date or timestamp column."""
    key = F.date_trunc(date_unit, F.col(col)).alias("bucket") if date_unit else F.col(col).alias("bucket")
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
