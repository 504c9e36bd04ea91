import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import rows, srt, ts
from wharf.operators.changes import MergeClause, merge
from wharf.plans import contacts as C

SCHEMA = ("change_id bigint, customer_id bigint, op string, first_name string, last_name string, email string, "
          "phone_number string, full_address string, update_time timestamp_ntz")
ATTRS = C.ATTRS


def random_feed(seed=7, n=300, customers=15):
    """Made-up change feed: ties on time, repeated deliveries, late arrivals, re-inserts, deletes."""
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 1)
    out = []
    for cid in range(1, n + 1):
        cust = rnd.randint(1, customers)
        op = rnd.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
        t = base + dt.timedelta(hours=rnd.randint(0, 24 * 30))
        if rnd.random() < 0.1 and out:
            t = out[-1][8]  # tie on update_time
        if op == "DELETE":
            vals = [None] * 5
        else:
            vals = [rnd.choice("ab") + str(rnd.randint(0, 2)) if rnd.random() < .9 else None for _ in range(5)]
        row = (cid, cust, op, *vals, t)
        out.append(row)
        if rnd.random() < 0.05:
            out.append(row)  # delivered twice
    rnd.shuffle(out)
    return out


def brute_state(feed, point=None):
    seen = {}
    for r in feed:
        seen[r[0]] = r
    by_cust = {}
    for r in sorted(seen.values(), key=lambda r: (r[8], r[0])):
        if point is not None and r[8] > point:
            continue
        if r[2] == "DELETE":
            by_cust.pop(r[1], None)
        else:
            by_cust[r[1]] = r
    return by_cust


@pytest.fixture(scope="module")
def feed(spark):
    data = random_feed()
    return data, C.dedupe_changes(spark.createDataFrame(data, SCHEMA))


def test_upsert_merge_equals_replay(spark, feed):
    data, changes = feed
    state = C.upsert_merge(C.empty_customer_table(spark), changes)
    got = rows(C.visible(state))
    want = srt((c, *r[3:8], r[8], r[0]) for c, r in brute_state(data).items())
    assert got == want
    again = C.visible(C.upsert_merge(state, changes))
    assert rows(again) == got


def test_upsert_merge_in_batches_with_late_changes(spark, feed):
    data, _ = feed
    state = C.empty_customer_table(spark)
    ordered = sorted(set(data), key=lambda r: r[0])
    for i in range(0, len(ordered), 70):
        state = spark.createDataFrame(C.upsert_merge(state, spark.createDataFrame(ordered[i:i + 70], SCHEMA)).collect(),
                                      state.schema)
    want = srt((c, *r[3:8], r[8], r[0]) for c, r in brute_state(data).items())
    assert rows(C.visible(state)) == want


def test_snapshot_as_of_and_diff(spark, feed):
    data, changes = feed
    p1, p2 = dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 20)
    snap = C.snapshot(changes, p1)
    assert rows(snap) == srt((c, *r[3:8], r[8]) for c, r in brute_state(data, p1).items())
    s1, s2 = brute_state(data, p1), brute_state(data, p2)
    want = []
    for c in set(s1) | set(s2):
        if c not in s1:
            want.append((c, "ADDED", *s2[c][3:8]))
        elif c not in s2:
            want.append((c, "REMOVED", None, None, None, None, None))
        elif s1[c][3:8] != s2[c][3:8]:
            want.append((c, "CHANGED", *s2[c][3:8]))
    assert rows(C.snapshot_diff(changes, p1, p2)) == srt(want)


def test_net_changes_pairs(spark):
    # the classic case: insert 1, 2, 3; delete 1; update 2 -> two plain inserts
    feed = [(1, 1, "INSERT", "a", None, None, None, None, ts("2024-03-02 00:00:00")),
            (2, 2, "INSERT", "b", None, None, None, None, ts("2024-03-02 00:00:01")),
            (3, 3, "INSERT", "c", None, None, None, None, ts("2024-03-02 00:00:02")),
            (4, 1, "DELETE", None, None, None, None, None, ts("2024-03-03 00:00:00")),
            (5, 2, "UPDATE", "b2", None, None, None, None, ts("2024-03-04 00:00:00"))]
    ch = spark.createDataFrame(feed, SCHEMA)
    start, end = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 5)
    assert rows(C.net_changes(ch, start, end), "customer_id", "action", "is_update", "first_name") == [
        (2, "INSERT", False, "b2"), (3, "INSERT", False, "c")]
    assert rows(C.append_only_changes(ch, start, end), "change_id", "first_name") == [(1, "a"), (2, "b"), (3, "c")]
    later = spark.createDataFrame(feed + [(6, 3, "UPDATE", "c2", None, None, None, None, ts("2024-03-06 00:00:00"))], SCHEMA)
    net = rows(C.net_changes(later, end, dt.datetime(2024, 3, 7)), "customer_id", "action", "is_update", "first_name")
    assert net == [(3, "DELETE", True, "c"), (3, "INSERT", True, "c2")]


def test_scd2_and_versions(spark):
    feed = [(1, 1, "INSERT", "a", "x", None, None, "1 Main St 11111", ts("2024-03-01 00:00:00")),
            (2, 2, "INSERT", "b", "y", None, None, None, ts("2024-03-01 00:00:00")),
            (3, 1, "UPDATE", "a2", "x", None, None, "2 Oak St 22222", ts("2024-03-02 00:00:00")),
            (4, 3, "INSERT", "c", "z", None, None, None, ts("2024-03-02 00:00:00")),
            (5, 2, "DELETE", None, None, None, None, None, ts("2024-03-03 00:00:00")),
            (6, 1, "UPDATE", "a3", "x", None, None, None, ts("2024-03-04 00:00:00"))]
    ch = spark.createDataFrame(feed, SCHEMA)
    h = C.scd2_history(ch)
    got = rows(h, "customer_id", "change_id", "postal_code", "record_end_time", "history_sk", "is_current")
    assert got == [(1, 1, "11111", ts("2024-03-02 00:00:00"), "1-1709251200000", False),
                   (1, 3, "22222", ts("2024-03-04 00:00:00"), "1-1709337600000", False),
                   (1, 6, None, None, "1-1709510400000", True),
                   (2, 2, None, ts("2024-03-03 00:00:00"), "2-1709251200000", False),
                   (3, 4, None, None, "3-1709337600000", True)]
    v = rows(C.versioned_rows(ch), "customer_id", "change_id", "rec_version", "stream_type")
    assert v == [(1, 1, -2, "INSERT"), (1, 3, -1, "INSERT"), (1, 6, 0, "INSERT"), (2, 2, 9999, "DELETE"), (3, 4, 0, "INSERT")]


def test_restore_law_and_expire_law(spark, feed):
    data, changes = feed
    point = dt.datetime(2024, 3, 15)
    comp = C.restore_changes(changes, point).collect()
    current = {c: r[3:8] for c, r in brute_state(data).items()}
    for r in comp:
        if r["op"] == "DELETE":
            current.pop(r["customer_id"])
        else:
            current[r["customer_id"]] = tuple(r[a] for a in ATTRS)
    assert current == {c: r[3:8] for c, r in brute_state(data, point).items()}
    folded = [tuple(r) for r in C.expire_history(changes, point).collect()]
    replay = [(r[0], r[1], "INSERT" if r[2] == "BASELINE" else r[2], *r[3:9]) for r in folded]
    for later in (point, dt.datetime(2024, 3, 20), dt.datetime(2024, 4, 1)):
        assert {c: r[3:8] for c, r in brute_state(replay, later).items()} == \
               {c: r[3:8] for c, r in brute_state(data, later).items()}


def test_merge_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, "a")], "id bigint, v string")
    source = spark.createDataFrame([(1, "b"), (1, "c")], "id bigint, v string")
    out = merge(target, source, ["id"], [MergeClause("update", None, {"v": F.col("s.v")})], [])
    with pytest.raises(Exception):
        out.collect()


def test_tables_take_batches(spark, scratch):
    """Batches in any order, one of them twice, leave the same tables as all changes at once."""
    data = random_feed(11, 120, 8)
    whole = C.dedupe_changes(spark.createDataFrame(data, SCHEMA))
    jobs = {"customers": C.merge_into_customers, "scd2": lambda c, p: C.merge_into_history(c, p, C.scd2_history),
            "versions": lambda c, p: C.merge_into_history(c, p, C.versioned_rows)}
    for name, job in jobs.items():
        for batch in (data[:70], data[70:], data[:70]):
            got = job(C.dedupe_changes(spark.createDataFrame(batch, SCHEMA)), f"{scratch}/{name}")
        want = {"customers": lambda: C.upsert_merge(C.empty_customer_table(spark), whole), "scd2": lambda: C.scd2_history(whole),
                "versions": lambda: C.versioned_rows(whole)}[name]()
        assert srt(rows(got)) == srt(rows(want)), name


def test_restores_in_a_row(spark, scratch):
    data = random_feed(12, 120, 8)
    changes = C.dedupe_changes(spark.createDataFrame(data, SCHEMA))
    for day in (10, 20):
        C.restore(changes, f"{scratch}/history", dt.datetime(2024, 3, day))
        history = C.VersionedTable(spark, f"{scratch}/history", C.CHANGE_SCHEMA).latest()
        assert history.count() == history.select("change_id").distinct().count()
        now = {r.customer_id: tuple(r[a] for a in ATTRS) for r in C.state_at(changes.unionByName(history)).collect()}
        assert now == {k: tuple(r[3:8]) for k, r in brute_state(data, dt.datetime(2024, 3, day)).items()}
