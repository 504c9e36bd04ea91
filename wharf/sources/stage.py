"""Staged files, seen as one row per line: (file_name, line_no, line, last_modified).

Parsing happens with built-in expressions on the line text, so every line keeps
its file and line number and errors are reported per line and per field,
which Spark's CSV reader modes cannot do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.dates import flexible_date
from wharf.functions.digest import MANIFEST_SCHEMA, digest_runs
from wharf.functions.text import csv_fields


def staged(stage: DataFrame, folder: str) -> DataFrame:
    """Lines of files under a folder prefix (a pushed-down string filter)."""
    return stage.where(F.col("file_name").startswith(folder))


def file_manifest(stage: DataFrame) -> DataFrame:
    """One row per file: line count, byte size, MD5 and modification time.

    A file's content is its lines in order, each ending in a newline, as UTF-8.
    MD5 is sequential, so each file is read by one task, but streamed: lines
    are hash-partitioned by file, sorted by line number (spilling if needed)
    and fed to a running digest in Arrow batches, so no file is ever held
    whole and files beyond Spark's 2 GB value limit still hash.
    """
    rows = (stage.select("file_name", "line_no", "line", "last_modified")
            .repartition("file_name").sortWithinPartitions("file_name", "line_no"))
    return rows.mapInPandas(digest_runs, MANIFEST_SCHEMA)


def parse_delimited(lines: DataFrame, names: Sequence[str], date_field: str | None = None) -> DataFrame:
    """Split each line into fields and judge it against a fixed column list.

    Adds ``fields`` (array), ``field_count``, one column per name (text, empty as
    NULL), the parsed ``date_field`` as ``<name>_date`` and ``reason``:
    NULL for a good line, FIELD_COUNT or BAD_DATE otherwise.
    """
    out = lines.withColumn("fields", csv_fields(F.col("line")))
    out = out.withColumn("field_count", F.size("fields").cast("int"))
    out = out.withColumns({n: F.get(F.col("fields"), i) for i, n in enumerate(names)})
    reason: Column = F.when(F.col("field_count") != len(names), F.lit("FIELD_COUNT"))
    if date_field:
        out = out.withColumn(f"{date_field}_date", flexible_date(F.col(date_field)))
        reason = reason.when(F.col(f"{date_field}_date").isNull(), F.lit("BAD_DATE"))
    return out.withColumn("reason", reason)
