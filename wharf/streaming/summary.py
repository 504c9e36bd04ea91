"""Summaries of a table kept current from its changes: sums, means, counts, first and last values per group.

The stored state has one row for each group and value of an ordered column, with signed totals. An insert adds to it, a
delete subtracts, an update does both. Since it tells how many rows have each value, the smallest and the greatest one
stay right when their last row goes, without another look at the table. Totals are decimals, so that what is
subtracted is exactly what was added.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.sources.parts import PartTable

EXACT = "decimal(38,12)"


class Summary:
    """Totals of ``measures`` per group, and the range of the column ``ordered``; NULL is a group of its own."""

    def __init__(self, source: DataFrame, path: str, groups: Sequence[str], measures: Mapping[str, Column], ordered: str):
        self.groups, self.measures, self.ordered = list(groups), dict(measures), ordered
        self.slots = ["slot", *self.groups, ordered]
        self.totals = ["rows", *[f"{kind}_{m}" for m in measures for kind in ("sum", "n")]]
        self.state = PartTable(source.sparkSession, path, self._signed(source, 1).limit(0).schema, "slot")

    def _signed(self, rows: DataFrame, sign: int) -> DataFrame:
        totals = [F.lit(sign).cast("long").alias("rows")]
        for name, value in self.measures.items():
            value = value.try_cast(EXACT)
            totals += [(value if sign > 0 else -value).cast(EXACT).alias(f"sum_{name}"), F.when(value.isNotNull(), sign).otherwise(0).cast("long").alias(f"n_{name}")]
        return rows.select(F.xxhash64(*self.groups, self.ordered).alias("slot"), *self.groups, self.ordered, *totals)

    def _added_up(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.slots).agg(*[F.sum(c).cast(EXACT if c.startswith("sum_") else "long").alias(c) for c in self.totals])

    def refresh(self, added: DataFrame | None = None, removed: DataFrame | None = None, version: int | None = None) -> int:
        """Apply inserted and deleted rows; an updated row is deleted as it was and inserted as it is.

        Only parts of the state that hold a changed total are rewritten; returns how many these are.
        """
        signed = [self._signed(rows, sign) for rows, sign in ((added, 1), (removed, -1)) if rows is not None]
        changes = self._added_up(reduce(DataFrame.unionByName, signed))
        changes = changes.filter(reduce(Column.__or__, [F.coalesce(F.col(c), F.lit(0)) != 0 for c in self.totals]))
        return self.state.merge(changes, lambda old, new: self._added_up(old.unionByName(new)).filter("rows != 0"), version)

    def table(self, before: int | None = None) -> DataFrame:
        """Per group: count, then sum and mean of each measure, then first and last value of the ordered column."""
        values = [F.sum("rows").alias("count")]
        for m in self.measures:
            n = F.sum(f"n_{m}")
            total = F.when(n > 0, F.sum(f"sum_{m}").cast("double"))
            values += [total.alias(f"sum_{m}"), (total / F.nullif(n, F.lit(0))).alias(f"avg_{m}")]
        return self.state.read(before=before).groupBy(*self.groups).agg(*values, F.min(self.ordered).alias("first"), F.max(self.ordered).alias("last"))
