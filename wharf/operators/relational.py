"""Relational building blocks that Catalyst does not rewrite on its own.

* ``latest_row`` keeps one whole row per key with ``max_by`` over a struct, an
  aggregate with a partial (map-side) step, so a key holding a third of all rows
  is collapsed before the shuffle instead of landing in one task.
* ``or_join`` matches on any of several key pairs as a union of equi-joins;
  written as one join with ``OR`` it becomes a nested-loop join.
* ``token_join`` matches a key to tokens of a delimited list or array by
  exploding the list, again an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_row(df: DataFrame, key: str | Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, all columns from that row."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (columns or df.columns) if c not in keys]
    order_col = F.struct(*[F.col(c) for c in order])
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order_col).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def or_join(left: DataFrame, right: DataFrame, key_pairs: Sequence[tuple[Column | str, Column | str]],
            select: Sequence[Column | str]) -> DataFrame:
    """Rows of ``left`` x ``right`` where any key pair is equal (NULL never matches), deduplicated.

    Each pair is planned as its own hash or sort-merge join; the union is then
    made distinct on the selected columns.
    """
    parts = []
    for lk, rk in key_pairs:
        lc = left[lk] if isinstance(lk, str) else lk
        rc = right[rk] if isinstance(rk, str) else rk
        parts.append(left.join(right, lc == rc, "inner").select(*select))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def exploded_tokens(df: DataFrame, tokens: Column, keep: Sequence[str], token_name: str = "token",
                    position_name: str | None = None) -> DataFrame:
    """One row per element of ``tokens``, optionally with its 0-based position."""
    if position_name:
        return df.select(*keep, F.posexplode(tokens).alias(position_name, token_name))
    return df.select(*keep, F.explode(tokens).alias(token_name))


def literal_table(spark, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small table from parameter values; its size is that of the parameter list."""
    return spark.createDataFrame(list(rows), schema)
