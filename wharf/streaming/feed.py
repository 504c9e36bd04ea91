"""Streaming ingestion of daily topic feed files.

Feed files arrive in a landing folder as Parquet with a declared schema, in
order of delivery time. Each micro-batch is applied with ``foreachBatch`` to
tables that tolerate retries (see :mod:`wharf.streaming.tables`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.dates import file_date
from wharf.functions.hashing import packed_text
from wharf.plans.audience import hash_persons
from wharf.streaming.tables import FILES_PER_TRIGGER, BatchTable, run_available

FEED_SCHEMA = ("file_name string, line_no bigint, sha256_lc_hem string, topic_id bigint, topic string, "
               "loaded_at timestamp_ntz")
RAW_SCHEMA = "file_name string, line_no bigint, sha256_lc_hem string, topic string, feed_date date, loaded_at timestamp_ntz"
LEDGER_SCHEMA = "file_name string, accepted_at timestamp_ntz"


def feed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def days_of(batch: DataFrame) -> Column:
    """Holds for rows whose ``feed_date`` is that of a file in the batch: earlier lines of these files lie nowhere else.

    It is a partition filter, so a batch reads the days that it brings, not the whole history.
    """
    days = [r[0] for r in batch.select(file_date("file_name")).distinct().collect() if r[0] is not None]
    return F.col("feed_date").isNull() | F.col("feed_date").isin(days)


class TopicIngest:
    """Raw topics table: each file name ingested once, from its earliest delivery.

    A ledger records the accepted delivery (file, loaded_at) of every file, so a
    later delivery under the same name adds nothing, while a delivery split
    across batches still completes. Lines repeated in a delivery count once.

    A batch's list of files is sent to every task, so that the lines of a large file spread over many.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.raw = BatchTable(spark, f"{root}/raw_topics", RAW_SCHEMA, by="feed_date")
        self.ledger = BatchTable(spark, f"{root}/loaded_files", LEDGER_SCHEMA)

    def accept(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of this batch that belong in the raw table (not yet written)."""
        known = self.ledger.before(batch_id)
        first = batch.groupBy("file_name").agg(F.min("loaded_at").alias("first_at"))
        acc = (first.join(known, "file_name", "left")
               .select("file_name", F.coalesce("accepted_at", "first_at").alias("accepted_at"),
                       F.col("accepted_at").isNull().alias("is_new")))
        rows = (batch.join(F.broadcast(acc), "file_name").where(F.col("loaded_at") == F.col("accepted_at"))
                .dropDuplicates(["file_name", "line_no"]))
        continuing = acc.where(~F.col("is_new")).select("file_name")
        stored = self.raw.before(batch_id).where(days_of(batch)).join(F.broadcast(continuing), "file_name", "left_semi").select("file_name", "line_no")
        rows = rows.join(stored, ["file_name", "line_no"], "left_anti")
        self._new_files = acc.where(F.col("is_new")).select("file_name", "accepted_at")
        return rows.select("file_name", "line_no", "sha256_lc_hem", "topic",
                           file_date("file_name").alias("feed_date"), "loaded_at")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = self.accept(batch, batch_id)
        self.raw.write(rows, batch_id)
        self.ledger.write(self._new_files, batch_id)

    def table(self) -> DataFrame:
        return self.raw.all()


def ingest_topic_files(spark: SparkSession, landing: str, root: str,
                       files_per_batch: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Run the ingest stream over whatever is new in ``landing``; returns the raw topics table."""
    sink = TopicIngest(spark, root)
    run_available(feed_stream(spark, landing, files_per_batch).writeStream.foreachBatch(sink), f"{root}/_checkpoint")
    return sink.table()


SEGMENT_STREAM_SCHEMA = "file_name string, line_no bigint, feed_date date, segment string, up_id string"
SEEN_SCHEMA = "file_name string, line_no bigint, feed_date date"


class SegmentEnrich:
    """Appends segment rows for new feed lines: each (file, line) once, from its earliest delivery.

    The identity map is a static table joined to every batch, on packed hashes. A line comes once
    and a hash has each person once, so the joined rows need no search for repeats.
    """

    def __init__(self, spark: SparkSession, root: str, id_map: DataFrame):
        self.spark = spark
        self.out = BatchTable(spark, f"{root}/segments", SEGMENT_STREAM_SCHEMA)
        self.seen = BatchTable(spark, f"{root}/seen_lines", SEEN_SCHEMA, by="feed_date")
        self.persons = hash_persons(id_map.withColumn("sha256_lc_hem", packed_text("sha256_lc_hem")))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows, fresh = self.enrich(batch, batch_id)
        self.out.write(rows, batch_id)
        self.seen.write(fresh.select("file_name", "line_no", file_date("file_name").alias("feed_date")), batch_id)

    def enrich(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The segment rows of this batch and the new feed lines that they come from (not yet written)."""
        first = (batch.withColumn("sha256_lc_hem", packed_text("sha256_lc_hem")).groupBy("file_name", "line_no")
                 .agg(F.min_by(F.struct("sha256_lc_hem", "topic"), "loaded_at").alias("r"))
                 .select("file_name", "line_no", "r.*"))
        fresh = first.join(self.seen.before(batch_id).where(days_of(batch)), ["file_name", "line_no"], "left_anti")
        rows = (fresh.where(F.col("topic").isNotNull() & F.col("sha256_lc_hem").isNotNull())
                .join(self.persons, "sha256_lc_hem")
                .select("file_name", "line_no", file_date("file_name").alias("feed_date"),
                        F.col("topic").alias("segment"), "up_id"))
        return rows, fresh

    def table(self) -> DataFrame:
        return self.out.all()


def enrich_segment_stream(spark: SparkSession, landing: str, id_map: DataFrame, root: str,
                          files_per_batch: int | None = FILES_PER_TRIGGER) -> DataFrame:
    sink = SegmentEnrich(spark, root, id_map)
    run_available(feed_stream(spark, landing, files_per_batch).writeStream.foreachBatch(sink), f"{root}/_checkpoint")
    return sink.table()
