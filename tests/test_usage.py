import datetime as dt

from helpers import d, rows, ts
from wharf.plans import usage as U

METER = "warehouse_name string, start_time timestamp_ntz, credits_used double"
QUERIES = ("warehouse_name string, warehouse_size string, cluster_number bigint, query_type string, database_name string, "
           "start_time timestamp_ntz, execution_time bigint, total_elapsed_time bigint")


def test_cost_breakdown_keeps_idle_days(spark):
    m = spark.createDataFrame([("W", ts("2024-03-01 01:00:00"), 2.0), ("W", ts("2024-03-01 02:00:00"), 1.0),
                               ("W", ts("2024-03-02 05:00:00"), 4.0)], METER)
    q = spark.createDataFrame([("W", "Medium", 1, "SELECT", "DB", ts("2024-03-01 01:10:00"), 1_800_000, 1),
                               ("W", "X-Small", 2, "COPY", "DB", ts("2024-03-01 03:00:00"), 900_000, 1),
                               ("W", "Small", 1, "SELECT", "DB", ts("2024-03-05 03:00:00"), 3_600_000, 1)], QUERIES)
    out = rows(U.cost_breakdown(m, q))
    assert out == [("W", d("2024-03-01"), 3.0, 2.5, 0.5, 12.0, 10.0, 2.0),
                   ("W", d("2024-03-02"), 4.0, 0.0, 4.0, 16.0, 0.0, 16.0)]
    share = rows(U.idle_share(U.cost_breakdown(m, q)))
    assert share == [("W", 7.0, 4.5, 4.5 / 7.0, 1 - 4.5 / 7.0)]
    assert rows(U.activity_category(U.idle_share(U.cost_breakdown(m, q))), "category") == [("ACTIVE",)]
    rec = rows(U.job_cost_reconcile(m, q), "category", "busy_seconds", "credits")
    assert rec == [("COPY", 900.0, 0.5), ("IDLE", None, 7.0 - 0.5 - 2.0 - 2.0), ("SELECT", 1800.0 + 3600.0, 4.0)]


EVENTS = "warehouse_name string, timestamp timestamp_ntz, event_name string, event_state string"


def test_uptime_pairs_within_warehouse(spark):
    ev = spark.createDataFrame([
        ("A", ts("2024-03-01 23:00:00"), "RESUME_WAREHOUSE", "COMPLETED"),
        ("A", ts("2024-03-02 00:30:00"), "SUSPEND_WAREHOUSE", "STARTED"),
        ("A", ts("2024-03-02 01:00:00"), "SUSPEND_WAREHOUSE", "COMPLETED"),
        ("B", ts("2024-03-01 23:30:00"), "RESUME_WAREHOUSE", "COMPLETED"),
        ("A", ts("2024-03-02 05:00:00"), "RESUME_WAREHOUSE", "STARTED"),
        ("A", ts("2024-03-02 05:00:01"), "RESUME_WAREHOUSE", "COMPLETED"),
        ("A", ts("2024-03-02 05:00:01"), "RESUME_WAREHOUSE", "COMPLETED"),   # repeated event
        ("A", ts("2024-03-02 07:00:01"), "RESUME_WAREHOUSE", "COMPLETED"),   # no suspend in between
        ("A", ts("2024-03-02 08:00:01"), "SUSPEND_WAREHOUSE", "STARTED"),
    ], EVENTS)
    out = rows(U.uptime_hours(ev, dt.datetime(2024, 3, 3)))
    assert out == [("A", d("2024-03-01"), 1, 2.0), ("A", d("2024-03-02"), 2, 3.0), ("B", d("2024-03-01"), 1, 24.5)]
    rc = rows(U.restart_count(ev))
    assert rc == [("A", d("2024-03-01"), 1, 0), ("A", d("2024-03-02"), 2, 2), ("B", d("2024-03-01"), 1, 0)]


def test_rollup_levels_and_top_k(spark):
    q = spark.createDataFrame([(None, None, None, "SELECT", None, ts("2024-03-01 00:00:00"), 1000, 5),
                               (None, None, None, "SHOW", "DB", ts("2024-03-01 00:00:00"), 2000, 5),
                               (None, None, None, "SELECT", "DB", ts("2024-03-01 00:00:00"), 3000, 5)], QUERIES)
    out = rows(U.grouping_rollup(q))
    assert out == [("DB", "SELECT", 0, 1, 3.0), ("DB", "SHOW", 0, 1, 2.0), ("DB", None, 1, 2, 5.0),
                   (None, "SELECT", 0, 1, 1.0), (None, None, 1, 1, 1.0), (None, None, 2, 3, 6.0)]
    m = spark.createDataFrame([(w, ts("2024-03-01 00:00:00"), c) for w, c in
                               [("a", 1.0), ("b", 3.0), ("c", 3.0), ("d", 0.5), ("e", 2.0), ("f", 0.1)]], METER)
    assert rows(U.top_costly(m, 5), "rank", "warehouse_name") == [(1, "b"), (2, "c"), (3, "e"), (4, "a"), (5, "d")]


def test_quantiles_rank_bound(spark):
    q = spark.createDataFrame([(None, None, None, "SELECT", None, ts("2024-03-01 00:00:00"), 0, v) for v in range(1, 1001)],
                              QUERIES)
    r = U.latency_quantiles(q).first()
    assert r["queries"] == 1000
    for got, frac in ((r["p50_ms"], 0.5), (r["p90_ms"], 0.9), (r["p99_ms"], 0.99)):
        assert abs(got - frac * 1000) <= 10
