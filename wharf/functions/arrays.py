"""Array helpers with zero-based positions and NULL instead of errors past the end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def position0(arr: Column, value: Column) -> Column:
    """Zero-based position of the first element equal to ``value``; NULL when absent."""
    return F.nullif(F.array_position(arr, value), F.lit(0)) - 1


def at0(arr: Column, index: int | Column) -> Column:
    """Element at a zero-based index, NULL past the end."""
    return F.get(arr, index if isinstance(index, Column) else F.lit(index))


def to_array(c: Column) -> Column:
    """A scalar as a one-element array; NULL stays NULL."""
    return F.when(c.isNotNull(), F.array(c))
