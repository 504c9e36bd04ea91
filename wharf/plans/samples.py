"""Small copies of tables that still join with each other, for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.sources.tables import read_table
from wharf.sources.workspace import new_area, write_and_read

STEPS = 1_000_000


def sample_keys(table: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """All rows of the keys that a seeded hash picks: every table sampled this way keeps the same keys."""
    return table.filter(F.col(key).isNotNull() & (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(STEPS)) < round(fraction * STEPS)))


def join_size(left: DataFrame, right: DataFrame, key: str) -> int:
    """Rows of the inner join, from the number of rows per key on both sides: exact on any skew, without joining rows."""
    counts = [side.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(n)) for side, n in ((left, "l"), (right, "r"))]
    return int(counts[0].join(counts[1], key).agg(F.sum(F.col("l").cast("decimal(38,0)") * F.col("r"))).first()[0] or 0)


def joinable_copies(left: DataFrame, right: DataFrame, key: str, fraction: float, seed: int, path: str) -> tuple[DataFrame, DataFrame]:
    """Write samples of both tables with the same keys; returns the written copies."""
    return tuple(write_and_read(sample_keys(side, key, fraction, seed), f"{path}/{name}") for side, name in ((left, "left"), (right, "right")))


def run_join_test_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of feed and identity map with a twentieth of their hashes: rows of each kept hash, and bounds for the size of the full join."""
    key = "sha256_lc_hem"
    feed, id_map = (read_table(spark, tables_dir, t) for t in ("intent_feed", "id_map"))
    copies = joinable_copies(feed, id_map, key, 0.05, 82, new_area(spark, "test-copies"))
    size = float(join_size(feed.select(key), id_map.select(key), key))
    rows = [copy.groupBy(key).agg(F.count("*").alias(n)) for copy, n in zip(copies, ("feed_rows", "map_rows"))]
    return rows[0].join(rows[1], key, "full").select(
        key, *[F.coalesce(n, F.lit(0)).alias(n) for n in ("feed_rows", "map_rows")], F.lit(size).alias("join_low"), F.lit(size).alias("join_high"))
