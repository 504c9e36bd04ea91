"""Usage and cost analytics over a warehouse account's logs.

Inputs are hourly metering, one row per query, and the warehouses' on/off
events. Credit price and the end of the reporting span are arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.operators.sequence import keyed_rank, next_in_sequence
from wharf.sources.tables import read_table

# Credits per hour of one cluster, by warehouse size, from X-Small to 4X-Large.
SIZE_WEIGHTS = {
    "X-Small": 1, "Small": 2, "Medium": 4, "Large": 8,
    "X-Large": 16, "2X-Large": 32, "3X-Large": 64, "4X-Large": 128,
}

# Query types that load data rather than read it.
LOADING_TYPES = ("COPY", "INSERT", "MERGE", "CREATE_TABLE_AS_SELECT")

PRICE_PER_CREDIT = 4.0


def size_weight(size: Column) -> Column:
    expr = None
    for name, w in SIZE_WEIGHTS.items():
        expr = F.when(size == name, F.lit(w)) if expr is None else expr.when(size == name, F.lit(w))
    return expr


def busy_credits(queries: DataFrame) -> Column:
    """Credits a query kept its warehouse busy: hours x clusters x size weight."""
    return F.col("execution_time") / 3_600_000.0 * F.col("cluster_number") * size_weight(F.col("warehouse_size"))


def cost_breakdown(metering: DataFrame, queries: DataFrame, price: float = PRICE_PER_CREDIT) -> DataFrame:
    """Billed, execution and idle credits and cost per warehouse and metered day.

    Metered days without queries are kept and fully idle (a left join).
    """
    billed = (metering.groupBy("warehouse_name", F.to_date("start_time").alias("day"))
              .agg(F.sum("credits_used").alias("billed_credits")))
    executed = (queries.where(F.col("warehouse_name").isNotNull())
                .groupBy("warehouse_name", F.to_date("start_time").alias("day"))
                .agg(F.sum(busy_credits(queries)).alias("execution_credits")))
    out = billed.join(executed, ["warehouse_name", "day"], "left").select(
        "warehouse_name", "day", "billed_credits",
        F.coalesce("execution_credits", F.lit(0.0)).alias("execution_credits"))
    out = out.withColumn("idle_credits", F.col("billed_credits") - F.col("execution_credits"))
    for part in ("billed", "execution", "idle"):
        out = out.withColumn(f"{part}_cost", F.round(F.col(f"{part}_credits") * price, 2))
    return out


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    metering = read_table(spark, tables_dir, "warehouse_metering", ["warehouse_name", "start_time", "credits_used"])
    queries = read_table(spark, tables_dir, "query_log",
                         ["warehouse_name", "warehouse_size", "cluster_number", "start_time", "execution_time"])
    return metering, queries


def run_warehouse_cost_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_breakdown(*_inputs(spark, tables_dir))


def idle_share(costs: DataFrame) -> DataFrame:
    """Idle and active share of billed credits per warehouse; a zero bill counts as fully idle."""
    tot = costs.groupBy("warehouse_name").agg(F.sum("billed_credits").alias("billed_credits"),
                                              F.sum("idle_credits").alias("idle_credits"))
    share = F.when(F.col("billed_credits") == 0, F.lit(1.0)).otherwise(F.col("idle_credits") / F.col("billed_credits"))
    return tot.withColumn("idle_share", share).withColumn("active_share", 1 - F.col("idle_share"))


def run_warehouse_idle_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return idle_share(cost_breakdown(*_inputs(spark, tables_dir)))


def activity_category(shares: DataFrame) -> DataFrame:
    cat = (F.when(F.col("idle_share") <= 0.25, "VERY_ACTIVE")
           .when(F.col("idle_share") <= 0.75, "ACTIVE").otherwise("DORMANT"))
    return shares.select("warehouse_name", "idle_share", cat.alias("category"))


def run_warehouse_activity_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_category(idle_share(cost_breakdown(*_inputs(spark, tables_dir))))


def uptime_spans(events: DataFrame, span_end: dt.datetime) -> DataFrame:
    """Running spans per warehouse: each completed resume to the last suspend before the next completed resume.

    With no suspend in between the span ends at the next completed resume, or
    at ``span_end`` for the last one. A span belongs wholly to its start date.
    Span numbers are a running count of resumes per warehouse, computed in
    per-day chunks so one busy warehouse does not become one task.
    """
    ev = (events.distinct()
          .where(((F.col("event_name") == "RESUME_WAREHOUSE") & (F.col("event_state") == "COMPLETED"))
                 | (F.col("event_name") == "SUSPEND_WAREHOUSE"))
          .select("warehouse_name", "timestamp",
                  (F.col("event_name") == "RESUME_WAREHOUSE").cast("int").alias("is_resume")))
    # Resumes sort after suspends at the same instant, so a suspend stamped with
    # the next resume's time still closes the earlier span.
    ev = keyed_rank(ev, "warehouse_name", ["timestamp", "is_resume"], F.to_date("timestamp"),
                    name="span_no", weight=F.col("is_resume"))
    spans = (ev.where(F.col("span_no") > 0)
             .groupBy("warehouse_name", "span_no")
             .agg(F.min(F.when(F.col("is_resume") == 1, F.col("timestamp"))).alias("start"),
                  F.max(F.when(F.col("is_resume") == 0, F.col("timestamp"))).alias("last_suspend")))
    spans = next_in_sequence(spans, "warehouse_name", "span_no", {"next_start": "start"})
    end = F.coalesce(F.col("last_suspend"), F.col("next_start"), F.lit(span_end).cast("timestamp_ntz"))
    return spans.select("warehouse_name", "start", end.alias("end"))


def uptime_hours(events: DataFrame, span_end: dt.datetime) -> DataFrame:
    spans = uptime_spans(events, span_end)
    secs = F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end")) / 1e6
    return (spans.groupBy("warehouse_name", F.to_date("start").alias("day"))
            .agg(F.count(F.lit(1)).alias("spans"), (F.sum(secs) / 3600.0).alias("hours")))


def run_warehouse_uptime_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = read_table(spark, tables_dir, "warehouse_events")
    return uptime_hours(events, dt.datetime(2024, 3, 31))


def restart_count(events: DataFrame) -> DataFrame:
    ev = events.distinct()
    resume = (F.col("event_name") == "RESUME_WAREHOUSE") & (F.col("event_state") == "COMPLETED")
    suspend = (F.col("event_name") == "SUSPEND_WAREHOUSE") & (F.col("event_state") == "STARTED")
    return (ev.where(resume | suspend)
            .groupBy("warehouse_name", F.to_date("timestamp").alias("day"))
            .agg(F.count_if(resume).alias("resumes"), F.count_if(suspend).alias("suspends")))


def run_warehouse_restart_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restart_count(read_table(spark, tables_dir, "warehouse_events"))


def io_volume(queries: DataFrame) -> DataFrame:
    """GB (10^9 bytes) scanned, written, returned and spilled per warehouse, day and workload kind."""
    kind = F.when(F.col("query_type").isin(*LOADING_TYPES), "LOADING").otherwise("QUERYING")
    gb = {"gb_scanned": "bytes_scanned", "gb_written": "bytes_written",
          "gb_written_to_result": "bytes_written_to_result",
          "gb_spilled_local": "bytes_spilled_to_local_storage",
          "gb_spilled_remote": "bytes_spilled_to_remote_storage"}
    return (queries.where(F.col("warehouse_name").isNotNull() & (F.col("warehouse_name") != ""))
            .groupBy("warehouse_name", F.to_date("start_time").alias("day"), kind.alias("workload"))
            .agg(F.count(F.lit(1)).alias("queries"),
                 *[F.round(F.sum(c) / 1e9, 2).alias(name) for name, c in gb.items()]))


def run_io_volume_by_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return io_volume(read_table(spark, tables_dir, "query_log"))


def job_cost_reconcile(metering: DataFrame, queries: DataFrame) -> DataFrame:
    """Billed credits per warehouse split into busy credits by query type plus the idle rest."""
    billed = metering.groupBy("warehouse_name").agg(F.sum("credits_used").alias("billed"))
    busy = (queries.where(F.col("warehouse_name").isNotNull())
            .groupBy("warehouse_name", F.col("query_type").alias("category"))
            .agg((F.sum("execution_time") / 1000.0).alias("busy_seconds"),
                 F.sum(busy_credits(queries)).alias("credits")))
    busy = busy.join(billed.select("warehouse_name"), "warehouse_name", "left_semi")
    used = busy.groupBy("warehouse_name").agg(F.sum("credits").alias("used"))
    idle = (billed.join(used, "warehouse_name", "left")
            .select("warehouse_name", F.lit("IDLE").alias("category"), F.lit(None).cast("double").alias("busy_seconds"),
                    (F.col("billed") - F.coalesce("used", F.lit(0.0))).alias("credits")))
    return busy.unionByName(idle)


def run_job_cost_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    metering = read_table(spark, tables_dir, "warehouse_metering", ["warehouse_name", "credits_used"])
    queries = read_table(spark, tables_dir, "query_log",
                         ["warehouse_name", "warehouse_size", "cluster_number", "query_type", "execution_time"])
    return job_cost_reconcile(metering, queries)


def database_rollup(queries: DataFrame) -> DataFrame:
    return (queries.groupBy("database_name", F.to_date("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("queries"),
                 F.count_if(F.col("execution_status") != "SUCCESS").alias("failed"),
                 (F.sum("total_elapsed_time") / 3_600_000.0).alias("elapsed_hours"),
                 F.avg(F.col("total_elapsed_time") / 1000.0).alias("avg_elapsed_seconds"),
                 F.sum("credits_used_cloud_services").alias("cloud_credits")))


def run_usage_rollup_by_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    return database_rollup(read_table(spark, tables_dir, "query_log"))


def top_costly(metering: DataFrame, k: int = 5, price: float = PRICE_PER_CREDIT) -> DataFrame:
    """The k warehouses with most billed credits; the sort is a bounded top-k."""
    tot = metering.groupBy("warehouse_name").agg(F.sum("credits_used").alias("billed_credits"))
    top = tot.orderBy(F.desc("billed_credits"), F.asc("warehouse_name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("billed_credits"), F.asc("warehouse_name")))
    return top.select(rank.cast("int").alias("rank"), "warehouse_name", "billed_credits",
                      F.round(F.col("billed_credits") * price, 2).alias("billed_cost"))


def run_top_costly_warehouses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_costly(read_table(spark, tables_dir, "warehouse_metering", ["warehouse_name", "credits_used"]))


def grouping_rollup(queries: DataFrame) -> DataFrame:
    """Counts and execution time by (database, query type), by database and in total.

    ``grouping_id`` tells a subtotal from a NULL database in the data.
    """
    gid = F.grouping_id("database_name", "query_type")
    out = (queries.rollup("database_name", "query_type")
           .agg(F.count(F.lit(1)).alias("queries"), (F.sum("execution_time") / 1000.0).alias("execution_seconds"),
                gid.alias("gid")))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return out.where(F.col("queries") > 0).select("database_name", "query_type", level.alias("level"),
                                                  "queries", "execution_seconds")


def run_usage_rollup_grouping_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grouping_rollup(read_table(spark, tables_dir, "query_log", ["database_name", "query_type", "execution_time"]))


def latency_quantiles(queries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of elapsed time per query type; rank error at most n / accuracy."""
    q = F.percentile_approx("total_elapsed_time", [0.5, 0.9, 0.99], accuracy)
    return (queries.groupBy("query_type").agg(F.count(F.lit(1)).alias("queries"), q.alias("q"))
            .select("query_type", "queries", F.col("q")[0].cast("bigint").alias("p50_ms"),
                    F.col("q")[1].cast("bigint").alias("p90_ms"), F.col("q")[2].cast("bigint").alias("p99_ms")))


def run_query_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency_quantiles(read_table(spark, tables_dir, "query_log", ["query_type", "total_elapsed_time"]))


SLOT_US = 300_000_000


def wall_clock_us(t: Column) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's zone."""
    seconds = F.unix_date(t.cast("date")) * F.lit(86_400).cast("long") + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def load_by_interval(queries: DataFrame) -> DataFrame:
    """Average number of running and of queued queries per warehouse and five-minute interval.

    A query runs until its end and is queued just before. Each interval gets the part of that time inside it.
    """
    end = wall_clock_us(F.col("end_time"))
    ms = lambda c: F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)) * 1000
    named = queries.where(F.col("warehouse_name") != "").select("warehouse_name", end.alias("end"), ms("execution_time").alias("run"), ms("queued_overload_time").alias("wait"))
    begin = F.col("end") - F.col("run")
    span = lambda kind, a, b: F.struct(F.lit(kind).alias("kind"), a.alias("a"), b.alias("b"))
    spans = named.select("warehouse_name", F.inline(F.array(span("run", begin, F.col("end")), span("wait", begin - F.col("wait"), begin)))).where("a < b")
    slot = F.explode(F.sequence(F.floor(F.col("a") / SLOT_US), F.floor((F.col("b") - 1) / SLOT_US))).alias("slot")
    inside = F.least("b", (F.col("slot") + 1) * SLOT_US) - F.greatest("a", F.col("slot") * SLOT_US)
    total = lambda kind: F.sum(F.when(F.col("kind") == kind, inside).otherwise(0)) / SLOT_US
    at = lambda n: F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, CAST(5 * (slot + {n}) AS INT))")
    return (spans.select("*", slot).groupBy("warehouse_name", "slot").agg(total("run").alias("avg_running"), total("wait").alias("avg_queued_load"))
            .select("warehouse_name", at(0).alias("start_time"), at(1).alias("end_time"), "avg_running", "avg_queued_load"))


def run_warehouse_load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_by_interval(read_table(spark, tables_dir, "query_log", ["warehouse_name", "end_time", "execution_time", "queued_overload_time"]))


LOAD_HISTORY_SQL = """
WITH q AS (
  SELECT warehouse_name AS w, epoch_us(end_time) AS e, 1000 * greatest(coalesce(execution_time, 0), 0) AS r,
         1000 * greatest(coalesce(queued_overload_time, 0), 0) AS d
  FROM query_log WHERE warehouse_name <> '' AND end_time IS NOT NULL),
s AS (SELECT w, 1 AS run, e - r AS a, e AS b FROM q UNION ALL SELECT w, 0, e - r - d, e - r FROM q),
x AS (SELECT *, unnest(range(a // 300000000, (b - 1) // 300000000 + 1)) AS k FROM s WHERE a < b),
p AS (SELECT w, k, run, least(b, (k + 1) * 300000000) - greatest(a, k * 300000000) AS us FROM x)
SELECT w, make_timestamp(k * 300000000), make_timestamp((k + 1) * 300000000),
       SUM(us * run) / 300000000.0, SUM(us * (1 - run)) / 300000000.0
FROM p GROUP BY w, k
"""


# ---------------------------------------------------------------- reference SQL (DuckDB) for checking

RESTART_COUNT_SQL = """
SELECT warehouse_name, CAST(timestamp AS DATE) AS day,
       COUNT(*) FILTER (WHERE event_name = 'RESUME_WAREHOUSE' AND event_state = 'COMPLETED') AS resumes,
       COUNT(*) FILTER (WHERE event_name = 'SUSPEND_WAREHOUSE' AND event_state = 'STARTED') AS suspends
FROM (SELECT DISTINCT * FROM warehouse_events)
WHERE (event_name = 'RESUME_WAREHOUSE' AND event_state = 'COMPLETED')
   OR (event_name = 'SUSPEND_WAREHOUSE' AND event_state = 'STARTED')
GROUP BY 1, 2
"""

IO_VOLUME_SQL = """
SELECT warehouse_name, CAST(start_time AS DATE) AS day,
       CASE WHEN query_type IN ('COPY', 'INSERT', 'MERGE', 'CREATE_TABLE_AS_SELECT') THEN 'LOADING' ELSE 'QUERYING' END AS workload,
       COUNT(*) AS queries,
       ROUND(SUM(bytes_scanned) / 1e9, 2) AS gb_scanned, ROUND(SUM(bytes_written) / 1e9, 2) AS gb_written,
       ROUND(SUM(bytes_written_to_result) / 1e9, 2) AS gb_written_to_result,
       ROUND(SUM(bytes_spilled_to_local_storage) / 1e9, 2) AS gb_spilled_local,
       ROUND(SUM(bytes_spilled_to_remote_storage) / 1e9, 2) AS gb_spilled_remote
FROM query_log WHERE warehouse_name IS NOT NULL AND warehouse_name <> ''
GROUP BY 1, 2, 3
"""

ROLLUP_SQL = """
SELECT database_name, query_type, CAST(GROUPING(database_name) + GROUPING(query_type) AS INTEGER) AS level,
       COUNT(*) AS queries, SUM(execution_time) / 1000.0 AS execution_seconds
FROM query_log GROUP BY ROLLUP (database_name, query_type)
"""

UPTIME_HOURS_SQL = """
WITH ev AS (
  SELECT DISTINCT warehouse_name, timestamp, CASE WHEN event_name = 'RESUME_WAREHOUSE' THEN 1 ELSE 0 END AS is_resume
  FROM (SELECT DISTINCT * FROM warehouse_events)
  WHERE (event_name = 'RESUME_WAREHOUSE' AND event_state = 'COMPLETED') OR event_name = 'SUSPEND_WAREHOUSE'),
numbered AS (
  SELECT *, SUM(is_resume) OVER (PARTITION BY warehouse_name ORDER BY timestamp, is_resume
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span_no
  FROM ev),
spans AS (
  SELECT warehouse_name, span_no, MIN(CASE WHEN is_resume = 1 THEN timestamp END) AS start,
         MAX(CASE WHEN is_resume = 0 THEN timestamp END) AS last_suspend
  FROM numbered WHERE span_no > 0 GROUP BY 1, 2),
ended AS (
  SELECT warehouse_name, start,
         COALESCE(last_suspend, lead(start) OVER (PARTITION BY warehouse_name ORDER BY span_no),
                  TIMESTAMP '2024-03-31 00:00:00') AS "end"
  FROM spans)
SELECT warehouse_name, CAST(start AS DATE) AS day, COUNT(*) AS spans,
       SUM(epoch_us("end") - epoch_us(start)) / 1e6 / 3600.0 AS hours
FROM ended GROUP BY 1, 2
"""
