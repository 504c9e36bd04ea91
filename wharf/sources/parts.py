"""Tables kept in parts by a hash of their key, so that a merge rewrites only the parts that hold its keys.

Each version has a small manifest that names, for every part, the versions whose files hold its rows. A merge reads and
writes the parts that its batch touches; the manifest carries the others over, and their files stay as they are. Readers
see a version once its manifest is written, which is the last step of a merge: one that fails before leaves no trace, and
one that is repeated under the same version does nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wharf.sources.storage import child_files, folder_bytes, partition_values, read_text, write_text


#: The keys of a batch with up to so many rows are sent to every task that reads stored rows, so that these needn't be shuffled.
SENT_ROWS = 4_000_000
#: Stored bytes that one task copies.
COPIED_BYTES = 128 << 20


class PartTable:
    """A versioned table in ``parts`` parts; rows with equal keys always share a part.

    The number of parts is fixed by the table's first version.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType, key: str, parts: int = 32):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        self.schema = spark.createDataFrame([], schema).schema
        stored = self.versions()
        self.parts = self._manifest(stored[-1])["parts"] if stored else parts

    def versions(self) -> list[int]:
        return sorted(map(int, child_files(self.spark, f"{self.path}/manifests")))

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def _manifest(self, version: int) -> dict:
        return json.loads(read_text(self.spark, f"{self.path}/manifests/{version}"))

    def files(self, before: int | None = None) -> dict[int, list[int]]:
        """Per part, the versions whose files hold its rows, as of the last version (before another one)."""
        known = [v for v in self.versions() if before is None or v < before]
        return {int(p): v for p, v in self._manifest(known[-1])["files"].items()} if known else {}

    def part(self) -> Column:
        return F.pmod(F.hash(F.col(self.key).cast(self.schema[self.key].dataType)), F.lit(self.parts))

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Parts that hold the keys of these rows: a list no longer than the number of parts."""
        return sorted(r[0] for r in rows.select(self.part()).distinct().collect())

    def read(self, parts: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """The table, or just some parts of it, as of the last version (before another one)."""
        files = self.files(before)
        paths = [f"{self.path}/data/{v}/part={p}" for p in (files if parts is None else parts) for v in files.get(p, [])]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def only(self, version: int) -> DataFrame:
        """Rows that one version wrote."""
        written = partition_values(self.spark, f"{self.path}/data/{version}", "part")
        paths = [f"{self.path}/data/{version}/part={p}" for p in written]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _store(self, rows: DataFrame, version: int, replaced: Iterable[int], kept: DataFrame | None = None) -> None:
        """Write rows, and beside them those ``kept`` from stored parts, which stay in the tasks that read them."""
        target = f"{self.path}/data/{version}"
        placed = rows.select(*self.schema.names, self.part().alias("part")).hint("rebalance", "part")
        if kept is not None:
            placed = placed.unionByName(kept.select(*self.schema.names, self.part().alias("part")))
        placed.write.mode("overwrite").partitionBy("part").parquet(target)
        files = self.files(version)
        for part in replaced:
            files.pop(part, None)
        for part in map(int, partition_values(self.spark, target, "part")):
            files[part] = files.get(part, []) + [version]
        write_text(self.spark, f"{self.path}/manifests/{version}", json.dumps({"parts": self.parts, "replaced": len(list(replaced)), "files": files}))

    def replace(self, rows: DataFrame, parts: list[int], version: int) -> None:
        """Put rows in the place of everything that the given parts hold."""
        self._store(rows, version, parts)

    def append(self, rows: DataFrame, version: int) -> None:
        """Add rows; no stored file is read or rewritten."""
        self._store(rows, version, [])

    def merge(self, batch: DataFrame, change: Callable[[DataFrame, DataFrame], DataFrame], version: int | None = None) -> int:
        """Replace the parts that hold the batch's keys by ``change(their rows, batch)``; returns how many these are.

        With a version that the table already has, the merge was done before and nothing happens.
        """
        if version is not None and version in self.versions():
            return self._manifest(version)["replaced"]
        version = self.next_version() if version is None else version
        touched = self.parts_of(batch)
        if touched:
            self.replace(change(self.read(touched, version), batch), touched, version)
        return len(touched)

    def merge_keys(self, batch: DataFrame, change: Callable[[DataFrame, DataFrame], DataFrame], version: int | None = None) -> int:
        """Like :meth:`merge`, for changes that each key's rows take by themselves and that leave keys outside the batch alone.

        ``change`` sees few stored rows of other keys. The rest of the touched parts is copied without a shuffle.
        """
        if version is not None and version in self.versions():
            return self._manifest(version)["replaced"]
        version = self.next_version() if version is None else version
        touched = self.parts_of(batch)
        if touched:
            # other keys may share a mark; their rows just go through the change
            mark = F.xxhash64(F.col(self.key).cast(self.schema[self.key].dataType)).alias("_mark")
            marks = batch.select(mark).distinct()
            if batch.count() <= SENT_ROWS:
                marks = F.broadcast(marks)
            stored = self.read(touched, version).select("*", mark)
            known, kept = (stored.join(marks, "_mark", how).drop("_mark") for how in ("left_semi", "left_anti"))
            files = self.files(version)
            size = sum(folder_bytes(self.spark, f"{self.path}/data/{v}/part={p}") for p in touched for v in files.get(p, []))
            kept = kept.coalesce(1 + size // COPIED_BYTES)  # each task writes a file for every part that it meets
            self._store(change(known, batch), version, touched, kept)
        return len(touched)
