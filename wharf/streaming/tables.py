"""Tables written from ``foreachBatch`` that stay correct when a batch is retried.

``foreachBatch`` is at-least-once: after a failure Spark re-runs a batch with the
same id. Each batch therefore writes under its own ``batch_id`` partition with
dynamic partition overwrite, so a retry replaces its own earlier attempt, and
reads of "everything before batch n" prune to earlier partitions. State that is
rewritten per batch (merges, aggregates) is kept as versions, so a batch reads
the version of the batch before it and never overwrites what it reads.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.sources.storage import child_folders, make_folder


# Files a stream takes per micro-batch: a backlog after downtime is worked off
# in bounded batches, and a day of many small files is not one batch per file.
FILES_PER_TRIGGER = 1000


class BatchTable:
    """Append-only table of per-batch outputs, partitioned by ``batch_id`` and, if given, by a column ``by``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, by: str | None = None):
        self.spark, self.path, self.schema, self.by = spark, path, schema, by

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.by:
            df = df.hint("rebalance", self.by)  # few files per value, and several tasks for a large one
        (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", *[self.by] * bool(self.by)).parquet(self.path))

    def _read(self) -> DataFrame:
        empty = self.spark.createDataFrame([], f"{self.schema}, batch_id bigint")
        try:
            return self.spark.read.schema(empty.schema).parquet(self.path).select(*empty.columns)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return empty

    def before(self, batch_id: int) -> DataFrame:
        return self._read().where(F.col("batch_id") < batch_id).drop("batch_id")

    def stamped_before(self, batch_id: int) -> DataFrame:
        return self._read().where(F.col("batch_id") < batch_id)

    def only(self, batch_id: int) -> DataFrame:
        return self._read().where(F.col("batch_id") == batch_id).drop("batch_id")

    def all(self) -> DataFrame:
        return self._read().drop("batch_id")


class VersionedTable:
    """A table rewritten once per batch as version ``v=<batch_id>``; readers take the latest.

    Each version leaves an empty folder ``_versions/<batch_id>``, so that a version without rows counts after a restart, too.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema
        self._known: list[int] | None = None

    def versions(self) -> list[int]:
        """Versions on storage; listed once, then kept up to date by this object's own writes."""
        if self._known is None:
            self._known = sorted(map(int, child_folders(self.spark, f"{self.path}/_versions")))
        return list(self._known)

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def read_before(self, batch_id: int) -> DataFrame:
        prior = [v for v in self.versions() if v < batch_id]
        if not prior:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(f"{self.schema}, v bigint").parquet(self.path)
                .where(F.col("v") == prior[-1]).drop("v"))

    def latest(self) -> DataFrame:
        return self.read_before(1 << 62)

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.withColumn("v", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("v").parquet(self.path))
        make_folder(self.spark, f"{self.path}/_versions/{batch_id}")
        known = self.versions()
        if batch_id not in known:
            self._known = sorted(known + [batch_id])


class GrowingTable:
    """A table that mostly grows: a base version plus increments appended after it.

    ``write_base`` replaces the whole table as of a version; ``append`` adds
    rows as of a version. A reader at version n takes the latest base before n
    and the increments written after that base and before n. A refresh that
    only adds rows therefore writes just those rows, not the table again.
    Each write replaces its own version's folder, so a retried batch with the
    same decision replaces its earlier attempt.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.schema = spark, schema
        self.base = VersionedTable(spark, f"{path}/base", schema)
        self.increments = BatchTable(spark, f"{path}/increments", schema)

    def read_before(self, version: int) -> DataFrame:
        return self.stamped_before(version).drop("batch_id")

    def stamped_before(self, version: int) -> DataFrame:
        """Rows as of a version, each with the version that wrote it as ``batch_id``."""
        prior = [v for v in self.base.versions() if v < version]
        since = prior[-1] if prior else -1
        added = self.increments._read().where((F.col("batch_id") > since) & (F.col("batch_id") < version))
        return self.base.read_before(version).withColumn("batch_id", F.lit(since).cast("bigint")).unionByName(added)

    def latest(self) -> DataFrame:
        return self.read_before(1 << 62)

    def write_base(self, df: DataFrame, version: int) -> None:
        self.base.write(df, version)

    def append(self, df: DataFrame, version: int) -> None:
        self.increments.write(df, version)


def run_available(query_builder, checkpoint: str) -> None:
    """Process everything available now from the checkpoint's offsets, then stop."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
