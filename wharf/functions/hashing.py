"""Row fingerprints and hash-based uniform numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_fingerprint(*cols: str) -> Column:
    """MD5 over every listed column, with NULL encoded apart from any value.

    ``xxhash64`` skips NULLs, so rows whose values shift between columns could
    collide; this encoding keeps positions and NULLs distinct.
    """
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n")) for c in cols]
    return F.md5(F.to_json(F.array(*parts)))


def uniform_from_key(seed: int | str, *keys: Column) -> Column:
    """A repeatable number in [0, 1) from a seed and key columns.

    Built on SHA-256, so with a secret seed (a salt) the number cannot be
    worked out from the key alone; use it where that matters, such as
    de-identifying shifts.
    """
    h = F.sha2(F.concat_ws("\u0001", F.lit(str(seed)), *[k.cast("string") for k in keys]), 256)
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / float(16 ** 13)


def sample_uniform(seed: int, *keys: Column) -> Column:
    """A repeatable number in [0, 1) from a seed and non-NULL key columns, cheaply.

    The top 53 bits of a seeded ``xxhash64``: a code-generated expression with
    no string building. Over partition columns alone it is evaluated when
    files are listed, so a filter on it skips whole files.
    """
    h = F.xxhash64(F.lit(int(seed)).cast("bigint"), *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def packed_text(text: Column | str) -> Column:
    """Text as bytes for shuffles, equal only for equal text: lower-case hex, as hashes and ids have it, takes half its length."""
    c = F.col(text) if isinstance(text, str) else text
    digits = F.unhex(c)
    return F.when(F.lower(F.hex(digits)) == c, F.concat(F.lit(b"\x00"), digits)).otherwise(F.concat(F.lit(b"\x01"), c.cast("binary")))


def unpacked_text(packed: Column | str) -> Column:
    """The text that :func:`packed_text` was given."""
    c = F.col(packed) if isinstance(packed, str) else packed
    rest = F.substring(c, 2, 2147483647)
    return F.when(F.substring(c, 1, 1) == F.lit(b"\x00"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
