"""Change-log operators: state as of a point, differences between states, merges.

A change log is an ordinary table of (key, op, attributes, order columns) where
``op`` is INSERT, UPDATE or DELETE. States are rebuilt with ``max_by`` over
each key's changes, an aggregate with a map-side step, so a key with very many
changes is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_changes(changes: DataFrame, change_id: str = "change_id") -> DataFrame:
    """Changes delivered more than once carry the same id and count once."""
    return changes.dropDuplicates([change_id])


def last_change(changes: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each key's latest change by the ``order`` tuple, with ``columns`` from that change."""
    cols = [c for c in columns if c != key]
    row = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return changes.groupBy(key).agg(row.alias("_c")).select(key, *[F.col(f"_c.{c}").alias(c) for c in cols])


def state_as_of(changes: DataFrame, key: str, order: Sequence[str], columns: Sequence[str],
                point: Column | None = None, time_col: str = "update_time", inclusive: bool = True,
                op: str = "op") -> DataFrame:
    """Rows present after applying changes up to ``point``: INSERT and UPDATE set, DELETE removes.

    ``inclusive`` gives the state AT the point, otherwise the state BEFORE it.
    """
    if point is not None:
        cond = F.col(time_col) <= point if inclusive else F.col(time_col) < point
        changes = changes.where(cond)
    cols = list(dict.fromkeys([op, *columns, *order]))
    latest = last_change(changes, key, order, cols)
    return latest.where(F.col(op) != "DELETE")


def differs(attrs: Sequence[str], left: str = "o", right: str = "n") -> Column:
    """True when any attribute differs, NULL equal to NULL."""
    cond = F.lit(False)
    for a in attrs:
        cond = cond | ~F.col(f"{left}.{a}").eqNullSafe(F.col(f"{right}.{a}"))
    return cond


def compare_states(old: DataFrame, new: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Full outer join of two states with a ``change`` label: ADDED, REMOVED, CHANGED or NULL when equal.

    Keeps old and new attributes as ``old_<a>`` and ``new_<a>``.
    """
    o = old.select(key, *attrs, F.lit(True).alias("_in")).alias("o")
    n = new.select(key, *attrs, F.lit(True).alias("_in")).alias("n")
    j = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full")
    label = (F.when(F.col("o._in").isNull(), "ADDED").when(F.col("n._in").isNull(), "REMOVED")
             .when(differs(attrs), "CHANGED"))
    return j.select(F.coalesce(F.col(f"o.{key}"), F.col(f"n.{key}")).alias(key), label.alias("change"),
                    *[F.col(f"o.{a}").alias(f"old_{a}") for a in attrs],
                    *[F.col(f"n.{a}").alias(f"new_{a}") for a in attrs])


@dataclass(frozen=True)
class MergeClause:
    """One WHEN clause of a merge; clauses are tried in order and the first whose condition holds wins.

    ``kind`` is ``update``, ``delete`` or ``insert``. ``condition`` may use ``t.<col>``
    (target) and ``s.<col>`` (source). ``values`` maps target columns to
    expressions over ``s.`` and ``t.``; unnamed columns keep the target's value
    on update and take the source's same-named column on insert.
    """
    kind: str
    condition: Column | None = None
    values: dict[str, Column] = field(default_factory=dict)


def merge(target: DataFrame, source: DataFrame, on: Sequence[str], matched: Sequence[MergeClause],
          not_matched: Sequence[MergeClause]) -> DataFrame:
    """MERGE as one full outer join and a chain of conditions; returns the new target state.

    Every assignment reads the old row. Several source rows for one target row
    are an error, as an unordered merge would be non-deterministic; pick one
    source row per key first (for example with :func:`last_change`).
    """
    cols = target.columns
    src_dupes = source.groupBy(*on).count().where(F.col("count") > 1)
    t = target.withColumn("_t", F.lit(True)).alias("t")
    s = source.withColumn("_s", F.lit(True)).alias("s")
    cond = None
    for k in on:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full")
    j = j.join(src_dupes.select(*[F.col(k).alias(f"_dup_{k}") for k in on]).withColumn("_dup", F.lit(True)),
               [F.col(f"s.{k}") == F.col(f"_dup_{k}") for k in on], "left")
    is_t, is_s = F.col("t._t").isNotNull(), F.col("s._s").isNotNull()

    def pick(clauses: Sequence[MergeClause], base: Column) -> Column:
        # index of the first clause whose condition holds, -1 if none
        idx = F.lit(-1)
        for i in reversed(range(len(clauses))):
            c = clauses[i].condition if clauses[i].condition is not None else F.lit(True)
            idx = F.when(base & F.coalesce(c, F.lit(False)), F.lit(i)).otherwise(idx)
        return idx

    m_idx = pick(matched, is_t & is_s)
    n_idx = pick(not_matched, ~is_t & is_s)
    j = j.withColumn("_m", m_idx).withColumn("_n", n_idx)
    out_cols = []
    for c in cols:
        val = F.when(is_t, F.col(f"t.{c}"))
        for i, cl in enumerate(matched):
            if cl.kind == "update":
                val = F.when(F.col("_m") == i, cl.values.get(c, F.col(f"t.{c}"))).otherwise(val)
        for i, cl in enumerate(not_matched):
            default = F.col(f"s.{c}") if c in source.columns else F.lit(None)
            val = F.when(F.col("_n") == i, cl.values.get(c, default)).otherwise(val)
        out_cols.append(val.cast(target.schema[c].dataType).alias(c))
    deleted = F.lit(False)
    for i, cl in enumerate(matched):
        if cl.kind == "delete":
            deleted = deleted | (F.col("_m") == i)
    keep = (is_t & ~deleted) | (~is_t & (F.col("_n") >= 0))
    checked = F.when(F.col("_dup").isNotNull() & is_t,
                     F.raise_error(F.lit("merge: several source rows match one target row"))).otherwise(F.lit(True))
    return j.where(keep & checked).select(*out_cols)
