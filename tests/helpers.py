"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime as dt


def _key(t):
    return tuple((x is None, x if x is not None else 0) for x in t)


def srt(items):
    """Sorted list of tuples; NULLs sort last within a column."""
    return sorted((tuple(t) for t in items), key=_key)


def rows(df, *cols):
    """Rows as sorted tuples, for order-insensitive comparison."""
    sel = df.select(*cols) if cols else df
    return srt(tuple(r) for r in sel.collect())


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
