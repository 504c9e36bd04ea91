"""Customer contact history rebuilt from a change feed.

The feed holds INSERT, UPDATE and DELETE changes with an arrival id
(``change_id``) and a business time (``update_time``). A customer's changes apply
in (update_time, change_id) order whatever their arrival order, and a change
delivered twice counts once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.functions.dates import epoch_millis_ntz
from wharf.operators.changes import MergeClause, compare_states, dedupe_changes, last_change, merge, state_as_of
from wharf.operators.sequence import keyed_rank, next_in_sequence
from wharf.sources.parts import PartTable
from wharf.sources.tables import read_table
from wharf.sources.workspace import new_area, write_and_read
from wharf.streaming.tables import VersionedTable

ATTRS = ["first_name", "last_name", "email", "phone_number", "full_address"]
ORDER = ["update_time", "change_id"]
CHANGE_SCHEMA = ("change_id bigint, customer_id bigint, op string, first_name string, last_name string, email string, "
                 "phone_number string, full_address string, update_time timestamp_ntz")
STATE_SCHEMA = ("customer_id bigint, first_name string, last_name string, email string, phone_number string, "
                "full_address string, updated_at timestamp_ntz, last_change_id bigint, is_deleted boolean")
TABLE_COLUMNS = ["customer_id", *ATTRS, "updated_at", "last_change_id"]


def read_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_changes(read_table(spark, tables_dir, "contact_updates"))


def state_at(changes: DataFrame, point: dt.datetime | None = None) -> DataFrame:
    """The customer table after the changes with update_time <= point (all changes when None)."""
    p = None if point is None else F.lit(point).cast("timestamp_ntz")
    return state_as_of(changes, "customer_id", ORDER, [*ATTRS, "update_time", "change_id"], p)


def empty_customer_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STATE_SCHEMA)


def upsert_merge(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a batch of changes into the customer state (which keeps deleted customers as tombstones).

    Only each customer's latest change in the batch takes part, and it applies
    only when it is later by (update_time, change_id) than what the target
    already holds, so re-applying changes or late arrivals leave it unchanged.
    """
    latest = last_change(changes, "customer_id", ORDER, ["op", *ATTRS, *ORDER])
    newer = F.struct(F.col("s.update_time"), F.col("s.change_id")) > F.struct(F.col("t.updated_at"), F.col("t.last_change_id"))
    set_values = {**{a: F.col(f"s.{a}") for a in ATTRS}, "updated_at": F.col("s.update_time"),
                  "last_change_id": F.col("s.change_id")}
    upsert = {**set_values, "is_deleted": F.lit(False)}
    tomb = {**{a: F.lit(None) for a in ATTRS}, "updated_at": F.col("s.update_time"),
            "last_change_id": F.col("s.change_id"), "is_deleted": F.lit(True)}
    return merge(
        target, latest, ["customer_id"],
        matched=[MergeClause("update", newer & (F.col("s.op") == "DELETE"), tomb),
                 MergeClause("update", newer, upsert)],
        not_matched=[MergeClause("insert", F.col("s.op") == "DELETE", tomb),
                     MergeClause("insert", None, upsert)],
    )


def visible(state: DataFrame) -> DataFrame:
    return state.where(~F.col("is_deleted")).select(*TABLE_COLUMNS)


def merge_into_customers(changes: DataFrame, path: str) -> DataFrame:
    """Merge a batch of changes into the customer table at ``path``, rewriting only parts that hold its customers; returns the new state."""
    table = PartTable(changes.sparkSession, path, STATE_SCHEMA, "customer_id")
    table.merge(changes, upsert_merge)
    return table.read()


def run_contact_upsert_merge(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the whole feed into a customer table, a new one unless a path is given."""
    return visible(merge_into_customers(read_changes(spark, tables_dir), table_path or new_area(spark, "customers")))


def merge_into_history(changes: DataFrame, path: str, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keep a table that ``derive`` makes of each customer's changes current as batches of them arrive.

    New changes are appended to a log next to the table. Only customers that they touch are derived again, so
    late changes find their place, and only parts that hold these customers are read and rewritten. Changes that
    came before have no effect.
    """
    spark = changes.sparkSession
    log = PartTable(spark, f"{path}/changes", CHANGE_SCHEMA, "customer_id")
    table = PartTable(spark, f"{path}/table", derive(spark.createDataFrame([], CHANGE_SCHEMA)).schema, "customer_id")
    version = table.next_version()
    known = log.read(log.parts_of(changes), version)
    log.append(dedupe_changes(changes).join(known.select("change_id"), "change_id", "left_anti"), version)
    touched = log.only(version).select("customer_id").distinct()

    def derive_again(rows: DataFrame, customers: DataFrame) -> DataFrame:
        again = log.read(table.parts_of(customers), version + 1).join(customers, "customer_id", "left_semi")
        return rows.join(customers, "customer_id", "left_anti").unionByName(derive(again))

    table.merge(touched, derive_again)
    return table.read()


def scd2_history(changes: DataFrame) -> DataFrame:
    """Type 2 history: one row per INSERT or UPDATE with its validity interval and surrogate key.

    A version ends at the customer's next change of any op, found by rank + 1
    rather than a window over all of a customer's changes.
    """
    ranked = keyed_rank(changes, "customer_id", ORDER, F.to_date("update_time"), name="_seq")
    h = next_in_sequence(ranked, "customer_id", "_seq", {"record_end_time": "update_time"}).where(F.col("op") != "DELETE")
    postal = F.when(F.col("full_address").isNotNull(), F.element_at(F.split("full_address", " "), -1))
    return h.select(
        "customer_id", "change_id", *ATTRS, postal.alias("postal_code"),
        F.col("update_time").alias("record_start_time"), "record_end_time",
        F.concat(F.col("customer_id").cast("string"), F.lit("-"),
                 epoch_millis_ntz("update_time").cast("string")).alias("history_sk"),
        F.col("record_end_time").isNull().alias("is_current"))


def run_contact_scd2_history(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the whole feed into a type 2 history table, a new one unless a path is given."""
    return merge_into_history(read_changes(spark, tables_dir), table_path or new_area(spark, "contact_scd2"), scd2_history)


def versioned_rows(changes: DataFrame) -> DataFrame:
    """Versioned table: newest version 0, older ones -1, -2, ...; versions followed by a delete get 9999.

    Per customer, two aggregates (number of versions, position of the last
    delete) and a skew-safe running count of versions replace windows over all
    of a customer's changes.
    """
    is_upsert = (F.col("op") != "DELETE").cast("int")
    ranked = keyed_rank(changes, "customer_id", ORDER, F.to_date("update_time"), name="_upserts_so_far", weight=is_upsert)
    per_customer = changes.groupBy("customer_id").agg(
        F.sum(is_upsert).alias("_versions"),
        F.max(F.when(F.col("op") == "DELETE", F.struct(*[F.col(c) for c in ORDER]))).alias("_last_delete"))
    v = ranked.where(F.col("op") != "DELETE").join(per_customer, "customer_id")
    deleted = F.coalesce(F.col("_last_delete") > F.struct(*[F.col(c) for c in ORDER]), F.lit(False))
    later = F.col("_versions") - F.col("_upserts_so_far")
    return v.select("customer_id", "change_id", "first_name", "email",
                    F.when(deleted, F.lit(9999)).otherwise(-later).cast("int").alias("rec_version"),
                    F.when(deleted, "DELETE").otherwise("INSERT").alias("stream_type"),
                    F.col("update_time").alias("rec_date"))


def run_contact_versioned_merge(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the whole feed into a versioned table, a new one unless a path is given."""
    return merge_into_history(read_changes(spark, tables_dir), table_path or new_area(spark, "contact_versions"), versioned_rows)


def snapshot(changes: DataFrame, point: dt.datetime | None) -> DataFrame:
    return state_at(changes, point).select("customer_id", *ATTRS, F.col("update_time").alias("updated_at"))


def run_contact_snapshot_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot(read_changes(spark, tables_dir), dt.datetime(2024, 3, 15, 12, 0, 0))


def snapshot_diff(changes: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    cmp = compare_states(state_at(changes, start), state_at(changes, end), "customer_id", ATTRS)
    return cmp.where(F.col("change").isNotNull()).select(
        "customer_id", "change", *[F.col(f"new_{a}").alias(a) for a in ATTRS])


def run_contact_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_diff(read_changes(spark, tables_dir), dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 20))


def net_changes(changes: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Net change between two points; an update is a flagged DELETE and INSERT pair."""
    cmp = compare_states(state_at(changes, start), state_at(changes, end), "customer_id", ATTRS)
    old = [F.col(f"old_{a}").alias(a) for a in ATTRS]
    new = [F.col(f"new_{a}").alias(a) for a in ATTRS]
    rows = F.explode(F.array(
        F.when(F.col("change") == "ADDED", F.struct(F.lit("INSERT").alias("action"), F.lit(False).alias("is_update"), *new)),
        F.when(F.col("change") == "REMOVED", F.struct(F.lit("DELETE").alias("action"), F.lit(False).alias("is_update"), *old)),
        F.when(F.col("change") == "CHANGED", F.struct(F.lit("DELETE").alias("action"), F.lit(True).alias("is_update"), *old)),
        F.when(F.col("change") == "CHANGED", F.struct(F.lit("INSERT").alias("action"), F.lit(True).alias("is_update"), *new)),
    ))
    return (cmp.where(F.col("change").isNotNull()).select("customer_id", rows.alias("r"))
            .where(F.col("r").isNotNull()).select("customer_id", "r.*"))


def run_contact_changes_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    return net_changes(read_changes(spark, tables_dir), dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 20))


def append_only_changes(changes: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every INSERT in (start, end] with its original values, whatever happened later."""
    window = (F.col("update_time") > F.lit(start).cast("timestamp_ntz")) & (F.col("update_time") <= F.lit(end).cast("timestamp_ntz"))
    return changes.where(window & (F.col("op") == "INSERT")).select("change_id", "customer_id", *ATTRS, "update_time")


def run_contact_changes_append_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return append_only_changes(read_changes(spark, tables_dir), dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 20))


def restore_changes(changes: DataFrame, point: dt.datetime) -> DataFrame:
    """Compensating changes that take the current state back to the state at ``point``."""
    cmp = compare_states(state_at(changes, None), state_at(changes, point), "customer_id", ATTRS)
    op = F.when(F.col("change") == "ADDED", "INSERT").when(F.col("change") == "REMOVED", "DELETE").otherwise("UPDATE")
    return cmp.where(F.col("change").isNotNull()).select(
        "customer_id", op.alias("op"), *[F.col(f"new_{a}").alias(a) for a in ATTRS])


def as_log_rows(compensating: DataFrame, after_change_id: int, restore_time: dt.datetime) -> DataFrame:
    """The compensating changes as new log rows numbered after ``after_change_id``, so history is kept.

    Ids are unique and increasing, taken from the partition and position of each row.
    """
    cid = F.lit(after_change_id + 1) + F.monotonically_increasing_id()
    return compensating.select(cid.alias("change_id"), "customer_id", "op", *ATTRS,
                               F.lit(restore_time).cast("timestamp_ntz").alias("update_time"))


def restore(changes: DataFrame, history_path: str, point: dt.datetime) -> DataFrame:
    """Append the changes that take the customers back to ``point`` to the history; return them.

    The current state is that after the feed's changes and all earlier restores at ``history_path``.
    """
    spark = changes.sparkSession
    history = VersionedTable(spark, history_path, CHANGE_SCHEMA)
    known = changes.unionByName(history.latest())
    comp = write_and_read(restore_changes(known, point), new_area(spark, "contact_restore"))
    last_id, last_time = known.agg(F.max("change_id"), F.max("update_time")).first()
    new = as_log_rows(comp, last_id or 0, last_time or point)
    history.write(history.latest().unionByName(new.select(*history.latest().columns)), history.next_version())
    return comp


def run_contact_restore_snapshot(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Take the customers back to 15 March 2024; returns the compensating changes, which are kept as a new version of the history."""
    return restore(read_changes(spark, tables_dir), history_path or new_area(spark, "contact_history"), dt.datetime(2024, 3, 15))


def expire_history(changes: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Fold changes up to the cutoff into one BASELINE row per present customer; keep later changes."""
    c = F.lit(cutoff).cast("timestamp_ntz")
    base = state_at(changes, cutoff).select("change_id", "customer_id", F.lit("BASELINE").alias("op"), *ATTRS, "update_time")
    later = changes.where(F.col("update_time") > c).select("change_id", "customer_id", "op", *ATTRS, "update_time")
    return base.unionByName(later)


def run_contact_history_expire(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expire_history(read_changes(spark, tables_dir), dt.datetime(2024, 3, 15))


# ---------------------------------------------------------------- reference SQL (DuckDB) for checking

_CHANGES_SQL = "SELECT DISTINCT * FROM contact_updates"


def _state_sql(point: str | None) -> str:
    where = f"WHERE update_time <= TIMESTAMP '{point}'" if point else ""
    return f"""
SELECT * FROM ({_CHANGES_SQL}) {where}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY update_time DESC, change_id DESC) = 1
"""


CUSTOMER_TABLE_SQL = f"""
SELECT customer_id, first_name, last_name, email, phone_number, full_address, update_time AS updated_at,
       change_id AS last_change_id
FROM ({_state_sql(None)}) WHERE op <> 'DELETE'
"""

SNAPSHOT_AS_OF_SQL = f"""
SELECT customer_id, first_name, last_name, email, phone_number, full_address, update_time AS updated_at
FROM ({_state_sql('2024-03-15 12:00:00')}) WHERE op <> 'DELETE'
"""

APPEND_ONLY_CHANGES_SQL = f"""
SELECT change_id, customer_id, first_name, last_name, email, phone_number, full_address, update_time
FROM ({_CHANGES_SQL})
WHERE op = 'INSERT' AND update_time > TIMESTAMP '2024-03-10 00:00:00' AND update_time <= TIMESTAMP '2024-03-20 00:00:00'
"""

SNAPSHOT_DIFF_SQL = f"""
WITH a AS (SELECT * FROM ({_state_sql('2024-03-10 00:00:00')}) WHERE op <> 'DELETE'),
     b AS (SELECT * FROM ({_state_sql('2024-03-20 00:00:00')}) WHERE op <> 'DELETE')
SELECT COALESCE(a.customer_id, b.customer_id) AS customer_id,
       CASE WHEN a.customer_id IS NULL THEN 'ADDED' WHEN b.customer_id IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change,
       b.first_name, b.last_name, b.email, b.phone_number, b.full_address
FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id
WHERE a.customer_id IS NULL OR b.customer_id IS NULL
   OR a.first_name IS DISTINCT FROM b.first_name OR a.last_name IS DISTINCT FROM b.last_name
   OR a.email IS DISTINCT FROM b.email OR a.phone_number IS DISTINCT FROM b.phone_number
   OR a.full_address IS DISTINCT FROM b.full_address
"""

SCD2_HISTORY_SQL = f"""
SELECT customer_id, change_id, first_name, last_name, email, phone_number, full_address,
       CASE WHEN full_address IS NOT NULL THEN string_split(full_address, ' ')[-1] END AS postal_code,
       update_time AS record_start_time, record_end_time,
       CAST(customer_id AS VARCHAR) || '-' || CAST(epoch_ms(update_time) AS VARCHAR) AS history_sk,
       record_end_time IS NULL AS is_current
FROM (SELECT *, lead(update_time) OVER (PARTITION BY customer_id ORDER BY update_time, change_id) AS record_end_time
      FROM ({_CHANGES_SQL}))
WHERE op <> 'DELETE'
"""

VERSIONED_ROWS_SQL = f"""
SELECT customer_id, change_id, first_name, email,
       CAST(CASE WHEN later_deletes > 0 THEN 9999 ELSE -later_versions END AS INTEGER) AS rec_version,
       CASE WHEN later_deletes > 0 THEN 'DELETE' ELSE 'INSERT' END AS stream_type, update_time AS rec_date
FROM (SELECT *,
        COALESCE(SUM(CASE WHEN op = 'DELETE' THEN 1 ELSE 0 END) OVER w, 0) AS later_deletes,
        COALESCE(SUM(CASE WHEN op <> 'DELETE' THEN 1 ELSE 0 END) OVER w, 0) AS later_versions
      FROM ({_CHANGES_SQL})
      WINDOW w AS (PARTITION BY customer_id ORDER BY update_time, change_id
                   ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
WHERE op <> 'DELETE'
"""
