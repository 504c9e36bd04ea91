"""Positions of rows within a key's ordered sequence, without putting a whole key in one task.

A window partitioned by key sends every row of a key to one task, so a
warehouse or customer holding a third of the data becomes one long task.
Here the sequence is cut into chunks by a coarse bucket that follows the order
(such as the day of the first order column): rows are numbered inside each
(key, bucket) chunk, and each chunk adds the row count of the key's earlier
chunks, a prefix sum over a table with one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.sources.workspace import new_area, write_and_read


def keyed_rank(df: DataFrame, key: str | Sequence[str], order: Sequence[str], bucket: Column,
               name: str = "rank", weight: Column | None = None) -> DataFrame:
    """Add ``name``: the running sum of ``weight`` (1 by default, giving a 1-based rank) within ``key`` in ``order``.

    ``bucket`` must not decrease along ``order`` within a key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = weight if weight is not None else F.lit(1)
    d = df.withColumn("_bucket", bucket).withColumn("_w", w.cast("long"))
    chunks = d.groupBy(*keys, "_bucket").agg(F.sum("_w").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_within", F.sum("_w").over(inside))
    return (d.join(chunks, [*keys, "_bucket"])
            .withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_bucket", "_w", "_before", "_within"))


def next_in_sequence(ranked: DataFrame, key: str | Sequence[str], rank: str, columns: dict[str, str]) -> DataFrame:
    """Columns of the following row (rank + 1) of the same key, by an equi-join instead of ``lead``."""
    keys = [key] if isinstance(key, str) else list(key)
    nxt = ranked.select(*keys, (F.col(rank) - 1).alias(rank), *[F.col(c).alias(a) for a, c in columns.items()])
    return ranked.join(nxt, [*keys, rank], "left")


def running_totals(df: DataFrame, order: Sequence[str | Column], **totals: Column) -> DataFrame:
    """Adds running totals over a whole table, each row's own value included, in an order without ties.

    The table is cut into ranges. Each is summed on its own and starts from the totals of those before it,
    so no task sees the whole table.
    """
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranged = write_and_read(ranged, new_area(df.sparkSession, "ranges"))
    own = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # one row per range
    earlier = (ranged.groupBy("_range").agg(*[F.sum(c).alias(name) for name, c in totals.items()])
               .select("_range", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_{name}") for name in totals]))
    summed = ranged.select("*", *[F.sum(c).over(own).alias(name) for name, c in totals.items()])
    return summed.join(F.broadcast(earlier), "_range").select(*df.columns, *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in totals])
