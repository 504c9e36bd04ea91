"""Streaming consumers of the contact change feed.

Each consumer has its own checkpoint, so its offsets move only when it
processes a batch; a plain batch read of the feed moves nothing, and two
consumers never affect each other. Changes delivered twice share a change_id
and are applied once, also across batches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.plans.contacts import upsert_merge, visible
from wharf.sources.parts import PartTable
from wharf.streaming.tables import FILES_PER_TRIGGER, BatchTable, run_available

CHANGE_SCHEMA = ("change_id bigint, customer_id bigint, op string, first_name string, last_name string, "
                 "email string, phone_number string, full_address string, update_time timestamp_ntz")
STATE_SCHEMA = ("customer_id bigint, first_name string, last_name string, email string, phone_number string, "
                "full_address string, updated_at timestamp_ntz, last_change_id bigint, is_deleted boolean")


def change_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


class StreamMerge:
    """Merges each batch into the parts of the customer state that hold its customers.

    The state keeps deleted customers as tombstones with the time of their
    delete, so a late change older than the delete cannot bring them back.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.state = PartTable(spark, f"{root}/customers", STATE_SCHEMA, "customer_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.state.merge(batch.dropDuplicates(["change_id"]), upsert_merge, batch_id)

    def table(self) -> DataFrame:
        return visible(self.state.read())


def merge_change_stream(spark: SparkSession, landing: str, root: str,
                        files_per_batch: int | None = FILES_PER_TRIGGER) -> DataFrame:
    sink = StreamMerge(spark, root)
    run_available(change_stream(spark, landing, files_per_batch).writeStream.foreachBatch(sink), f"{root}/_checkpoint")
    return sink.table()


def prior_ids(table: BatchTable, batch: DataFrame, batch_id: int) -> DataFrame:
    """change_ids already written by earlier batches, read only within this batch's id range.

    The range becomes a pushed-down filter, so Parquet statistics skip row
    groups of earlier batches that cannot hold a repeat of these changes.
    """
    lo, hi = batch.agg(F.min("change_id"), F.max("change_id")).first()
    prior = table.before(batch_id).select("change_id")
    if lo is None:
        return prior.limit(0)
    return prior.where(F.col("change_id").between(lo, hi))


class FilteredConsumer:
    """A consumer that keeps the changes passing ``condition`` with chosen columns, each change_id once."""

    def __init__(self, spark: SparkSession, root: str, condition: Column, columns: list[str], schema: str):
        self.target = BatchTable(spark, f"{root}/target", schema)
        self.condition, self.columns = condition, columns

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(self.condition).dropDuplicates(["change_id"]).select(*self.columns)
        rows = rows.join(prior_ids(self.target, rows, batch_id), "change_id", "left_anti")
        self.target.write(rows, batch_id)

    def table(self) -> DataFrame:
        return self.target.all()


def consume(spark: SparkSession, landing: str, root: str, condition: Column, columns: list[str], schema: str,
            files_per_batch: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Advance one consumer over everything new; its checkpoint lives under ``root``."""
    sink = FilteredConsumer(spark, root, condition, columns, schema)
    run_available(change_stream(spark, landing, files_per_batch).writeStream.foreachBatch(sink), f"{root}/_checkpoint")
    return sink.table()


ROUTE_SCHEMA = "change_id bigint, customer_id bigint, update_time timestamp_ntz"


class Router:
    """Fans changes out to one target table per route; a change lands in exactly one target once."""

    def __init__(self, spark: SparkSession, root: str, routes: Mapping[str, Column]):
        self.routes = dict(routes)
        self.targets = {name: BatchTable(spark, f"{root}/{name}", ROUTE_SCHEMA) for name in self.routes}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        fresh = batch.dropDuplicates(["change_id"])
        seen = None
        for t in self.targets.values():
            ids = prior_ids(t, fresh, batch_id)
            seen = ids if seen is None else seen.unionByName(ids)
        fresh = fresh.join(seen, "change_id", "left_anti").cache()
        for name, cond in self.routes.items():
            self.targets[name].write(fresh.where(cond).select("change_id", "customer_id", "update_time"), batch_id)
        fresh.unpersist()

    def table(self) -> DataFrame:
        out = None
        for name, t in self.targets.items():
            part = t.all().withColumn("target", F.lit(name))
            out = part if out is None else out.unionByName(part)
        return out.select("change_id", "customer_id", "target", "update_time")


def op_routes() -> dict[str, Column]:
    """Inserts, updates and deletes, each to its own target."""
    return {"new_contacts": F.col("op") == "INSERT", "changed_contacts": F.col("op") == "UPDATE",
            "removed_contacts": F.col("op") == "DELETE"}


def route_changes(spark: SparkSession, landing: str, root: str, routes: Mapping[str, Column] | None = None,
                  files_per_batch: int | None = FILES_PER_TRIGGER) -> DataFrame:
    sink = Router(spark, root, routes or op_routes())
    run_available(change_stream(spark, landing, files_per_batch).writeStream.foreachBatch(sink), f"{root}/_checkpoint")
    return sink.table()
