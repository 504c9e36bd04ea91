"""Text helpers: delimited fields, e-mail tokens, null tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def csv_fields(line: Column | str) -> Column:
    """Split a CSV line on commas outside double quotes and drop enclosing quotes.

    Empty fields become NULL; nothing is trimmed. A comma is outside if an even number of quotes follows it. Such
    commas become line breaks, which a line can't contain, so the work grows with the line's length only.
    """
    c = F.col(line) if isinstance(line, str) else line
    pieces = F.transform(F.reverse(F.split(c, '"', -1)), lambda p, i: F.when(i % 2 == 0, F.translate(p, ",", "\n")).otherwise(p))
    raw = F.split(F.array_join(F.reverse(pieces), '"'), "\n", -1)
    return F.transform(
        raw,
        lambda f: F.nullif(F.regexp_replace(f, r'^"(.*)"$', "$1"), F.lit("")),
    )


def normalized_email(c: Column) -> Column:
    return F.lower(F.trim(c))


def email_tokens(c: Column) -> Column:
    """Comma-separated addresses, each trimmed and lower-cased, empty ones dropped."""
    parts = F.transform(F.split(c, ","), lambda t: F.lower(F.trim(t)))
    return F.filter(parts, lambda t: t != "")


def list_tokens(c: Column) -> Column:
    """Comma-separated tokens, trimmed, empty ones dropped, order kept."""
    return F.filter(F.transform(F.split(c, ","), lambda t: F.trim(t)), lambda t: t != "")


def null_tokens_to_null(c: Column, tokens: tuple[str, ...] = ("NULL", "null", '"null"')) -> Column:
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def clean_numeric(c: Column, target: str = "double") -> Column:
    """Strip quotes, currency signs, thousands separators, percent signs and trailing units, then cast.

    Text that still is not a number becomes NULL.
    """
    t = F.trim(F.regexp_replace(c, r'["\'$€£¥,%]', ""))
    t = F.regexp_replace(t, r"\s*[A-Za-z/ ]+$", "")
    return t.try_cast(target)


def whole_match(c: Column, pattern: str) -> Column:
    """RLIKE that must match the whole value, not a substring."""
    p = pattern if pattern.startswith("^") else "^(?:" + pattern + ")"
    p = p if p.endswith("$") else p + "$"
    return c.rlike(p)


def tokens(c: Column, delimiters: str) -> Column:
    """Split on any of the delimiter characters and drop empty tokens."""
    import re as _re
    return F.filter(F.split(c, "[" + _re.escape(delimiters) + "]"), lambda t: t != "")


def object_construct(cols: list[str], keep_nulls: bool = False) -> Column:
    """A JSON object text from columns; NULL fields are left out unless ``keep_nulls``."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": str(not keep_nulls).lower()})
