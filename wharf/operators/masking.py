"""Role-dependent masks and row filters.

The role is an argument. When it is a literal, Catalyst folds the role tests
away, and a column that is fully masked for the role drops out of the scan.
These jobs produce a protected data set; they are not a security boundary
inside one session.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FULL_MASK = "##-###-##"


def full_mask(c: Column) -> Column:
    """Replace a value by a constant; NULL stays NULL."""
    return F.when(c.isNotNull(), F.lit(FULL_MASK))


def prefix_mask(n: int) -> Callable[[Column], Column]:
    def mask(c: Column) -> Column:
        return F.substring(c, 1, n)
    return mask


def null_mask(c: Column) -> Column:
    return F.lit(None).cast("string")


def apply_masks(df: DataFrame, masks: Mapping[str, Callable[[Column], Column]], role: str,
                exempt_roles: Sequence[str], masked_roles: Sequence[str] | None = None) -> DataFrame:
    """Mask columns for the role; exempt roles see values unchanged.

    With ``masked_roles`` set, only those roles are masked and all others see
    values unchanged.
    """
    masked = role not in exempt_roles and (masked_roles is None or role in masked_roles)
    if not masked:
        return df
    return df.withColumns({c: fn(F.col(c)).cast(df.schema[c].dataType) for c, fn in masks.items()})


@dataclass(frozen=True)
class RowPolicy:
    """Rows a role may see: a predicate per role, exempt roles see all, others see none.

    A NULL predicate hides the row.
    """
    predicates: Mapping[str, Column]
    exempt_roles: Sequence[str] = ()

    def condition(self, role: str) -> Column:
        if role in self.exempt_roles:
            return F.lit(True)
        pred = self.predicates.get(role)
        return F.lit(False) if pred is None else F.coalesce(pred, F.lit(False))

    def apply(self, df: DataFrame, role: str) -> DataFrame:
        return df.where(self.condition(role))


def scoped_delete(df: DataFrame, policy: RowPolicy, role: str, cond: Column) -> tuple[DataFrame, Column]:
    """Delete rows that are both visible to the role and match; hidden rows stay.

    Returns the new table and the per-row deleted flag expression.
    """
    hit = policy.condition(role) & F.coalesce(cond, F.lit(False))
    return df.where(~hit), hit


def scoped_update(df: DataFrame, policy: RowPolicy, role: str, cond: Column,
                  assignments: Mapping[str, Column], flag: str | None = None) -> DataFrame:
    """Update visible matching rows; every assignment reads the old row."""
    hit = policy.condition(role) & F.coalesce(cond, F.lit(False))
    new_cols = {c: F.when(hit, v).otherwise(F.col(c)).cast(df.schema[c].dataType) for c, v in assignments.items()}
    if flag:
        new_cols[flag] = hit
    return df.withColumns(new_cols)


def code_list_mask(c: Column, rules: Sequence[tuple[Sequence[str], Callable[[Column], Column]]]) -> Column:
    """First matching code list wins; unlisted values pass through."""
    out = c
    for codes, fn in reversed(rules):
        out = F.when(c.isin(*codes), fn(c)).otherwise(out)
    return out


def effective_tags(columns: Sequence[str], table_tag: str | None, column_tags: Mapping[str, str]) -> dict[str, str | None]:
    """A column tag overrides the tag inherited from the table."""
    return {c: column_tags.get(c, table_tag) for c in columns}


def tag_masks(df: DataFrame, tags: Mapping[str, str | None],
              policies: Mapping[tuple[str, str], Callable[[Column], Column]]) -> tuple[DataFrame, list[tuple[str, str, str, str]]]:
    """Mask each column by the policy for (its effective tag, its type family).

    Type families are ``text``, ``date`` and ``other``. Returns the masked frame and
    one report row per column: (column, type family, tag, policy name).
    """
    def family(dtype: str) -> str:
        return "text" if dtype == "string" else "date" if dtype in ("date", "timestamp", "timestamp_ntz") else "other"

    out = {}
    report = []
    for f in df.schema.fields:
        fam = family(f.dataType.simpleString())
        tag = tags.get(f.name)
        fn = policies.get((tag, fam)) if tag else None
        report.append((f.name, fam, tag or "", fn.__name__ if fn else "none"))
        if fn:
            out[f.name] = fn(F.col(f.name)).cast(f.dataType)
    return (df.withColumns(out) if out else df), report


#: Where a tag can be set, the nearest place first.
TAG_LEVELS = ("COLUMN", "TABLE", "SCHEMA", "DATABASE")


def nearest_tags(place: tuple[str, str, str], columns: Sequence[str],
                 tags: Mapping[tuple[str, ...], str]) -> dict[str, tuple[str | None, str | None]]:
    """(tag, level) of each column of the table at ``place`` (database, schema, table).

    ``tags`` maps a database, schema, table or column, named from the database down, to its tag. A tag
    passes down to everything inside unless something nearer to the column has its own.
    """
    found = {}
    for column in columns:
        path = (*place, column)
        set_at = next((n for n in range(4, 0, -1) if path[:n] in tags), None)
        found[column] = (tags[path[:set_at]], TAG_LEVELS[4 - set_at]) if set_at else (None, None)
    return found


def constant_mask(column: Column, data_type: str) -> Column:
    """A constant of the column's own type; NULL stays NULL."""
    value = F.lit("***MASKED***") if data_type == "string" else F.lit("1900-01-01") if data_type.startswith(("date", "timestamp")) else F.lit(0)
    return F.when(column.isNotNull(), value.cast(data_type))
