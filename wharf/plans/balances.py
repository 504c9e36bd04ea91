"""Customer states stored at intervals, and what they spare: past states and daily balances without a replay of the whole log.

A stored state holds every customer's last change before a day, deletes included. Any later point is the nearest stored
state before it and the changes since, so the cost of a look into the past doesn't grow with the length of the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.operators.changes import last_change
from wharf.plans.contacts import ATTRS, ORDER, read_changes
from wharf.sources.storage import partition_values
from wharf.sources.workspace import new_area, write_and_read

KEPT = ["op", *ATTRS, *ORDER]


def midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")


def between(changes: DataFrame, start: dt.date | None, end: dt.date) -> DataFrame:
    """Changes from the start of one day to the start of another."""
    found = changes.where(F.col("update_time") < midnight(end))
    return found if start is None else found.where(F.col("update_time") >= midnight(start))


def store_states(changes: DataFrame, path: str, every: int = 7) -> list[dt.date]:
    """Stores the state before the first day and before each ``every``-th day after it; each is made from the one before.

    A history without changes stores nothing.
    """
    first, last = changes.agg(F.min(F.to_date("update_time")), F.max(F.to_date("update_time"))).first()
    days = [] if first is None else [first + dt.timedelta(days=i) for i in range(0, (last - first).days + 1, every)]
    state, since = None, None
    for day in days:
        new = between(changes, since, day).select("customer_id", *KEPT)
        latest = last_change(new if state is None else state.unionByName(new), "customer_id", ORDER, KEPT)
        state, since = write_and_read(latest.select("customer_id", *KEPT), f"{path}/before={day}"), day
    return days


def state_on(changes: DataFrame, path: str, day: dt.date) -> DataFrame:
    """Customers at the end of a day, from the nearest stored state and the changes after it."""
    end = day + dt.timedelta(days=1)
    stored = [d for d in map(dt.date.fromisoformat, partition_values(changes.sparkSession, path, "before")) if d <= end]
    rows = between(changes, max(stored, default=None), end).select("customer_id", *KEPT)
    if stored:
        rows = rows.unionByName(changes.sparkSession.read.parquet(f"{path}/before={max(stored)}"))
    return last_change(rows, "customer_id", ORDER, KEPT).where("op <> 'DELETE'").select("customer_id", *ATTRS)


def daily_balance(changes: DataFrame, path: str, every: int = 7) -> DataFrame:
    """Per day: customers at its end, and those added, removed and changed since the end of the day before.

    Each stretch between stored states is worked out on its own, from a customer's last change of each day.
    """
    days = store_states(changes, path, every)
    if not days:
        return changes.sparkSession.createDataFrame([], "day date, customers long, added long, removed long, changed long")
    day = F.to_date("update_time")
    start = F.date_add(F.lit(days[0]), (F.floor(F.datediff(day, F.lit(days[0])) / every) * every).cast("int"))
    stored = changes.sparkSession.read.parquet(path).select(F.to_date("before").alias("start"), F.date_sub("before", 1).alias("day"), "customer_id", *KEPT)
    rows = changes.where("update_time IS NOT NULL").select(start.alias("start"), day.alias("day"), "customer_id", *KEPT).unionByName(stored)
    ends = rows.groupBy("start", "customer_id", "day").agg(F.max_by(F.struct("op", *ATTRS), F.struct(*ORDER)).alias("now"))
    ends = ends.select("start", "customer_id", "day", F.when(F.col("now.op") != "DELETE", F.struct(*[F.col(f"now.{a}") for a in ATTRS])).alias("now"))
    # At most one row for each day of a stretch.
    before = F.lag("now").over(Window.partitionBy("start", "customer_id").orderBy("day"))
    moves = ends.withColumn("before", before).where("day >= start")
    here, there = F.col("now").isNotNull(), F.col("before").isNotNull()
    counts = moves.groupBy("day").agg(F.count_if(here & ~there).alias("added"), F.count_if(~here & there).alias("removed"),
                                      F.count_if(here & there & ~F.col("now").eqNullSafe(F.col("before"))).alias("changed"))
    whole = changes.agg(F.explode(F.sequence(F.min(day), F.max(day))).alias("day"))
    filled = whole.join(counts, "day", "left").fillna(0)
    # One row for each day of the history.
    total = F.sum(F.col("added") - F.col("removed")).over(Window.orderBy("day"))
    return filled.select("day", total.alias("customers"), "added", "removed", "changed")


def run_contact_daily_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the customer table grew and changed day by day."""
    return daily_balance(read_changes(spark, tables_dir), new_area(spark, "customer_states"))
