"""Table changes expressed as new table states: inserts with defaults and NOT NULL checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_rows(target: DataFrame, rows: DataFrame, defaults: Mapping[str, Column] | None = None,
                not_null: Sequence[str] = ()) -> DataFrame:
    """Target plus new rows matched by name: missing columns take their default (or NULL).

    A NULL in a NOT NULL column fails the job, as the insert would.
    """
    defaults = dict(defaults or {})
    cols = []
    for f in target.schema.fields:
        if f.name in rows.columns:
            v = F.col(f.name)
            if f.name in defaults:
                v = F.coalesce(v, defaults[f.name])
        else:
            v = defaults.get(f.name, F.lit(None))
        if f.name in not_null:
            v = F.when(v.isNull(), F.raise_error(F.lit(f"NULL in NOT NULL column {f.name}"))).otherwise(v)
        cols.append(v.cast(f.dataType).alias(f.name))
    return target.unionByName(rows.select(*cols))


def update_where(df: DataFrame, assignments: Mapping[str, Column], cond: Column) -> DataFrame:
    """Rewrite rows where ``cond`` holds; every assignment reads the old row."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)).cast(df.schema[c].dataType) for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; NULL keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))
