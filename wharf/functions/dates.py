"""Date and timestamp parsing that returns NULL instead of failing under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations as browsers print them, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Browser form: 'Thu Mar 21 2024 01:07:24 GMT-0700 (Mountain Standard Time)'.
BROWSER_TS_PATTERN = (
    r"^[A-Z][a-z]{2} ([A-Z][a-z]{2}) (\d{2}) (\d{4}) (\d{2}):(\d{2}):(\d{2}) GMT([+-])(\d{2})(\d{2})( \(.*\))?$"
)


def file_date(file_name: Column | str, start: int = 10) -> Column:
    """Date written as yyyyMMdd at a fixed position of a file name (1-based)."""
    text = F.substring(F.col(file_name) if isinstance(file_name, str) else file_name, start, 8)
    return F.when(text.rlike(r"^\d{8}$"), F.try_to_date(text, "yyyyMMdd"))


def flexible_date(text: Column | str) -> Column:
    """A real date written M/d/yyyy (one- or two-digit month and day) or yyyy-MM-dd, else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    us = F.when(c.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(c, "M/d/yyyy"))
    iso = F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    return F.coalesce(us, iso)


def browser_timestamp(text: Column | str) -> dict[str, Column]:
    """Parse browser timestamp text into wall-clock time, offset in minutes and UTC time.

    Spark cannot parse day names, so the parts are picked out with a regular
    expression and rebuilt with ``try_make_timestamp_ntz``; nothing depends on
    the session time zone.
    """
    c = F.col(text) if isinstance(text, str) else text
    ok = c.rlike(BROWSER_TS_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(c, BROWSER_TS_PATTERN, i)

    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), part(1)).cast("int")
    local = F.try_make_timestamp_ntz(
        part(3).cast("int"), month_no, part(2).cast("int"),
        part(4).cast("int"), part(5).cast("int"), part(6).cast("int"),
    )
    sign = F.when(part(7) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = sign * (part(8).cast("int") * 60 + part(9).cast("int"))
    local = F.when(ok & (month_no > 0), local)
    offset = F.when(local.isNotNull(), offset)
    utc = F.timestamp_add("MINUTE", -offset, local)
    return {"local": local, "offset_minutes": offset.cast("int"), "utc": utc}


def epoch_millis_ntz(ts: Column | str) -> Column:
    """Milliseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


_EPOCH = "1970-01-01 00:00:00"


def epoch_to_timestamp(value: Column | str, scale: int = 0) -> Column:
    """A zone-less timestamp from an epoch number (or its text) in units of 10^-scale seconds.

    Text epochs must be given a scale explicitly: 3 for milliseconds, 6 for microseconds.
    """
    c = F.col(value) if isinstance(value, str) else value
    n = c.try_cast("bigint")
    micros = n * (10 ** (6 - scale)) if scale <= 6 else F.floor(n / (10 ** (scale - 6)))
    return F.timestamp_add("MICROSECOND", micros, F.lit(_EPOCH).cast("timestamp_ntz"))


def boundaries_between(unit: str, start: Column | str, end: Column | str) -> Column:
    """Number of unit boundaries crossed from start to end (both truncated to the unit first).

    From 10:59 to 11:01 is one hour boundary although only two minutes pass.
    """
    a = F.col(start) if isinstance(start, str) else start
    b = F.col(end) if isinstance(end, str) else end
    trunc_a = F.date_trunc(unit, a).cast("timestamp_ntz")
    trunc_b = F.date_trunc(unit, b).cast("timestamp_ntz")
    return F.timestamp_diff(unit.upper(), trunc_a, trunc_b)


def flexible_timestamp(text: Column | str, formats: tuple[str, ...] = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss",
                                                                       "M/d/yyyy H:mm:ss", "M/d/yyyy H:mm")) -> Column:
    """The first of several timestamp formats that parses, as a zone-less timestamp; NULL otherwise."""
    c = F.col(text) if isinstance(text, str) else text
    # the text is read as wall-clock time in the session zone and kept as that zone-less value
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)).cast("timestamp_ntz") for f in formats])
