import datetime as dt
import random

from pyspark.sql import functions as F

from helpers import d, rows, srt, ts
from wharf.plans import audience as A
from wharf.plans import contacts as C
from wharf.sources.workspace import new_area
from wharf.streaming import contacts as sc
from wharf.streaming import feed as sf
from wharf.streaming import incremental
from wharf.streaming.incremental import AudienceProfileJoin, DomainCounts, SegmentCountChain, domain_counts_full

FEED = sf.FEED_SCHEMA


def feed_rows():
    # made-up deliveries: file a twice (second later, different content), a repeated line, files over 3 days
    t = [ts(f"2024-03-0{i} 10:00:00") for i in range(1, 6)]
    fa, fb, fc = "topics/d_20240301-a.csv", "topics/d_20240302-b.csv", "topics/d_20240303-c.csv"
    return [(fa, 1, "h1", 1, "T1", t[0]), (fa, 2, "h2", 1, "T1", t[0]), (fa, 2, "h2", 1, "T1", t[0]),
            (fb, 1, "h1", 2, "T2", t[1]), (fb, 2, None, 2, None, t[1]),
            (fa, 1, "h9", 9, "T9", t[2]), (fa, 3, "h3", 9, "T9", t[2]),
            (fc, 1, "h3", 3, "T3", t[3]), (fc, 2, "h1", 3, "T3", t[4])]


def land(spark, data, path):
    spark.createDataFrame(data, FEED).coalesce(1).write.mode("append").parquet(path)


def test_topic_ingest_restart_equals_one_run(spark):
    data = feed_rows()
    days = sorted({r[5] for r in data})
    one = new_area(spark, "ingest_one")
    for day in days:
        land(spark, [r for r in data if r[5] == day], f"{one}/landing")
    full = rows(sf.ingest_topic_files(spark, f"{one}/landing", one, files_per_batch=None))
    two = new_area(spark, "ingest_two")
    for day in days[:2]:
        land(spark, [r for r in data if r[5] == day], f"{two}/landing")
    sf.ingest_topic_files(spark, f"{two}/landing", two, files_per_batch=1)
    for day in days[2:]:
        land(spark, [r for r in data if r[5] == day], f"{two}/landing")
    parts = rows(sf.ingest_topic_files(spark, f"{two}/landing", two, files_per_batch=1))
    assert parts == full
    assert [(r[0], r[1], r[3]) for r in full] == [
        ("topics/d_20240301-a.csv", 1, "T1"), ("topics/d_20240301-a.csv", 2, "T1"),
        ("topics/d_20240302-b.csv", 1, "T2"), ("topics/d_20240302-b.csv", 2, None),
        ("topics/d_20240303-c.csv", 1, "T3")]


def test_segment_enrich_stream(spark):
    data = feed_rows()
    idmap = spark.createDataFrame([("h1", ["p1"]), ("h2", ["p2", "p3"]), ("h3", ["p3"])], "sha256_lc_hem string, up_ids array<string>")
    root = new_area(spark, "enrich")
    for day in sorted({r[5] for r in data}):
        land(spark, [r for r in data if r[5] == day], f"{root}/landing")
    got = rows(sf.enrich_segment_stream(spark, f"{root}/landing", idmap, root, files_per_batch=1), "file_name", "line_no", "segment", "up_id")
    assert got == [("topics/d_20240301-a.csv", 1, "T1", "p1"), ("topics/d_20240301-a.csv", 2, "T1", "p2"),
                   ("topics/d_20240301-a.csv", 2, "T1", "p3"), ("topics/d_20240301-a.csv", 3, "T9", "p3"),
                   ("topics/d_20240302-b.csv", 1, "T2", "p1"), ("topics/d_20240303-c.csv", 1, "T3", "p3"),
                   ("topics/d_20240303-c.csv", 2, "T3", "p1")]


def test_enriched_rows_are_not_searched_for_repeats(spark):
    """Lines and the persons of a hash are distinct before the join, so joined rows aren't shuffled again."""
    idmap = spark.createDataFrame([("h1", ["p1", "p1"]), ("h1", ["p1"])], "sha256_lc_hem string, up_ids array<string>")
    line = ("topics/d_20240301-a.csv", 1, "h1", 1, "T1", ts("2024-03-01 10:00:00"))  # made-up line, delivered twice
    found, _ = sf.SegmentEnrich(spark, new_area(spark, "enrich_plan"), idmap).enrich(spark.createDataFrame([line, line], FEED), 0)
    assert rows(found, "line_no", "up_id") == [(1, "p1")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")


def change_feed(seed=11, n=240):
    from test_contacts import random_feed
    return random_feed(seed, n, 12)


def land_changes(spark, data, path, cuts):
    ordered = sorted(data, key=lambda r: r[0])
    for a, b in zip(cuts, cuts[1:]):
        spark.createDataFrame([r for r in ordered if a <= r[0] < b], sc.CHANGE_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(path)


def test_stream_merge_equals_batch_merge(spark):
    data = change_feed()
    root = new_area(spark, "merge_stream")
    land_changes(spark, data, f"{root}/landing", [0, 50, 120])
    sc.merge_change_stream(spark, f"{root}/landing", root, files_per_batch=1)
    land_changes(spark, data, f"{root}/landing", [120, 200, 10_000])
    got = rows(sc.merge_change_stream(spark, f"{root}/landing", root, files_per_batch=1))
    batch = C.visible(C.upsert_merge(C.empty_customer_table(spark), spark.createDataFrame(data, sc.CHANGE_SCHEMA)))
    assert got == rows(batch)


def test_consumers_are_independent_and_route_once(spark):
    data = change_feed()
    root = new_area(spark, "consumers")
    land_changes(spark, data, f"{root}/landing", [0, 100])
    cols = ["change_id", "customer_id", "email", "update_time"]
    schema = "change_id bigint, customer_id bigint, email string, update_time timestamp_ntz"
    spark.read.parquet(f"{root}/landing").count()
    sc.consume(spark, f"{root}/landing", f"{root}/u", F.col("op") == "UPDATE", cols, schema, files_per_batch=1)
    land_changes(spark, data, f"{root}/landing", [100, 10_000])
    sc.consume(spark, f"{root}/landing", f"{root}/d", F.col("op") == "DELETE", cols, schema, files_per_batch=1)
    got = rows(sc.consume(spark, f"{root}/landing", f"{root}/u", F.col("op") == "UPDATE", cols, schema, files_per_batch=1))
    uniq = {r[0]: r for r in data}
    assert got == srt((r[0], r[1], r[5], r[8]) for r in uniq.values() if r[2] == "UPDATE")
    routed = rows(sc.route_changes(spark, f"{root}/landing", f"{root}/route", files_per_batch=1), "change_id", "target")
    names = {"INSERT": "new_contacts", "UPDATE": "changed_contacts", "DELETE": "removed_contacts"}
    assert routed == srt((r[0], names[r[2]]) for r in uniq.values())


def test_domain_counts_equal_full_recompute_after_each_batch(spark):
    data = change_feed(5, 200)
    data = [(r[0], r[1], r[2], r[3], r[4], None if r[5] is None else f"{r[5]}@D{r[5][-1]}.example ", r[6], r[7], r[8])
            for r in data]
    root = new_area(spark, "domains")
    job = DomainCounts(spark, root)
    ordered = sorted(set(data), key=lambda r: r[0])
    for i, (a, b) in enumerate([(0, 60), (60, 61), (61, 150), (150, 10_000)]):
        job(spark.createDataFrame([r for r in data if a <= r[0] < b], sc.CHANGE_SCHEMA), i)
        seen = spark.createDataFrame([r for r in ordered if r[0] < b], sc.CHANGE_SCHEMA)
        assert rows(job.table()) == rows(domain_counts_full(seen))


def test_audience_join_incremental_equals_full(spark):
    segs = [(dt.date(2024, 3, 1 + i % 5), f"S{i % 3}", f"p{i % 7}") for i in range(40)]
    people = [(f"p{i}", st, ar, ts(f"2024-02-0{1 + k} 00:00:00")) for k in range(3) for i, (st, ar) in
              enumerate([("CA", "25-34"), ("TX", None), ("NY", "35-44"), ("CA", "18-24"), ("WA", "25-34"), ("OR", "x")])
              if (i + k) % 2 == 0]
    seg_schema, ppl_schema = "feed_date date, segment string, up_id string", "up_id string, personal_state string, age_range string, last_updated timestamp_ntz"
    job = AudienceProfileJoin(spark, new_area(spark, "aj"))
    for v in range(3):
        s = spark.createDataFrame(segs[v * 14:(v + 1) * 14], seg_schema)
        p = spark.createDataFrame([r for r in people if r[3] == ts(f"2024-02-0{1 + v} 00:00:00")], ppl_schema)
        job.refresh(v, s, p)
        seen_s = spark.createDataFrame(segs[:(v + 1) * 14], seg_schema).distinct()
        seen_p = A.latest_profiles(spark.createDataFrame([r for r in people if r[3] <= ts(f"2024-02-0{1 + v} 00:00:00")], ppl_schema))
        full = seen_s.join(seen_p.drop("last_updated"), "up_id").select("feed_date", "segment", "up_id", "personal_state", "age_range")
        assert rows(job.table()) == rows(full)
    removed = spark.createDataFrame(segs[:3], seg_schema)
    job.refresh(3, None, None, removed)
    assert job.table().join(removed, ["feed_date", "segment", "up_id"], "left_semi").count() == 0


def test_chain_refresh_equals_full_and_skips_when_idle(spark):
    data = feed_rows()
    idmap = spark.createDataFrame([("h1", ["p1"]), ("h2", ["p2", "p3"]), ("h3", ["p3"])], "sha256_lc_hem string, up_ids array<string>")
    root = new_area(spark, "chain")
    ingest = sf.TopicIngest(spark, root)
    chain = SegmentCountChain(spark, root)
    days = sorted({r[5] for r in data})
    for i, day in enumerate(days):
        ingest(spark.createDataFrame([r for r in data if r[5] == day], FEED), i)
        chain.refresh(i, ingest.table(), ingest.raw.only(i), idmap)
        assert rows(chain.table()) == rows(A.daily_counts(A.build_segments(ingest.table(), idmap)))
    assert chain.refresh(len(days), ingest.table(), None, idmap) == "none"
    # the third and fifth days hold only later deliveries of ingested files, so nothing changes upstream
    assert chain.refreshes == ["full", "incremental", "none", "incremental", "none", "none"]
    changed_map = spark.createDataFrame([("h1", ["p1", "p7"])], "sha256_lc_hem string, up_ids array<string>")
    assert chain.refresh(len(days) + 1, ingest.table(), None, changed_map) == "full"
    assert rows(chain.table()) == rows(A.daily_counts(A.build_segments(ingest.table(), changed_map)))


def test_chain_compares_new_rows_with_their_own_days_only(spark, monkeypatch):
    idmap = spark.createDataFrame([("h1", ["p1"])], "sha256_lc_hem string, up_ids array<string>")
    root = new_area(spark, "chain_days")
    ingest, chain = sf.TopicIngest(spark, root), SegmentCountChain(spark, root)
    asked = []
    monkeypatch.setattr(incremental, "days_of", lambda batch: asked.append(sorted(r[0] for r in batch.select("feed_date").distinct().collect())) or sf.days_of(batch))
    for i, day in enumerate((1, 2)):
        ingest(spark.createDataFrame([(f"topics/d_2024030{day}-a.csv", 1, "h1", 1, "x", ts(f"2024-03-0{day} 05:00:00"))], FEED), i)
        chain.refresh(i, ingest.table(), ingest.raw.only(i), idmap)
    assert asked == [[d("2024-03-02")]]
    assert rows(chain.table()) == [("x", d("2024-03-01"), 1), ("x", d("2024-03-02"), 1)]


def test_growing_table_reads_base_and_later_increments(spark):
    from wharf.streaming.tables import GrowingTable
    schema = "k string, n int"
    t = GrowingTable(spark, new_area(spark, "growing"), schema)
    assert rows(t.latest()) == []
    t.write_base(spark.createDataFrame([("a", 1)], schema), 0)
    t.append(spark.createDataFrame([("b", 2)], schema), 1)
    t.append(spark.createDataFrame([("x", 9)], schema), 2)
    t.append(spark.createDataFrame([("c", 3)], schema), 2)  # a retried version replaces its first attempt
    assert rows(t.read_before(2)) == [("a", 1), ("b", 2)]
    assert rows(t.latest()) == [("a", 1), ("b", 2), ("c", 3)]
    t.write_base(spark.createDataFrame([("z", 0)], schema), 3)  # a new base hides all earlier rows
    t.append(spark.createDataFrame([("d", 4)], schema), 4)
    assert rows(t.latest()) == [("d", 4), ("z", 0)]
    assert rows(t.read_before(3)) == [("a", 1), ("b", 2), ("c", 3)]


def test_batches_read_only_their_days(spark):
    ingest = sf.TopicIngest(spark, new_area(spark, "days"))
    line = lambda day, n, at: (f"topics/d_2024030{day}-a.csv", n, "h1", 1, "x", ts(at))
    ingest(spark.createDataFrame([line(1, 1, "2024-03-01 05:00:00"), line(2, 1, "2024-03-02 05:00:00")], FEED), 0)
    batch = spark.createDataFrame([line(2, 1, "2024-03-02 05:00:00"), line(2, 2, "2024-03-02 05:00:00")], FEED)
    plan = ingest.raw.before(1).where(sf.days_of(batch))._jdf.queryExecution().executedPlan().toString()
    assert "feed_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    ingest(batch, 1)
    assert sorted((r.file_name[9:17], r.line_no) for r in ingest.table().collect()) == [("20240301", 1), ("20240302", 1), ("20240302", 2)]


def test_replaced_profiles_rewrite_no_joined_rows(spark):
    seg_schema, ppl_schema = "feed_date date, segment string, up_id string", "up_id string, personal_state string, age_range string, last_updated timestamp_ntz"
    segs = spark.createDataFrame([(d("2024-03-01"), "T1", p) for p in ("p1", "p2", "p3")], seg_schema)
    job = AudienceProfileJoin(spark, new_area(spark, "aj_append"))
    job.refresh(0, segs.unionAll(segs), spark.createDataFrame([(p, "CA", "x", ts("2024-02-01 00:00:00")) for p in ("p1", "p2")], ppl_schema))
    # p1 gets a later profile, p2 an older one
    job.refresh(1, None, spark.createDataFrame([("p1", "TX", None, ts("2024-02-02 00:00:00")), ("p2", "NY", "y", ts("2024-01-01 00:00:00"))], ppl_schema))
    assert rows(job.table()) == [(d("2024-03-01"), "T1", "p1", "TX", None), (d("2024-03-01"), "T1", "p2", "CA", "x")]
    assert job.joined.base.versions() == [] and rows(job.joined.increments.only(1), "up_id") == [("p1",)]
    job.refresh(2, removed_people=spark.createDataFrame([("p2",)], "up_id string"))
    assert rows(job.table(), "up_id", "personal_state") == [("p1", "TX")]


def test_lines_of_one_large_file_are_spread(spark):
    t = ts("2024-03-01 05:00:00")
    batch = spark.createDataFrame([("topics/d_20240301-a.csv", i, "h", 1, "x", t) for i in range(200)], FEED)
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        accepted = sf.TopicIngest(spark, new_area(spark, "spread")).accept(batch, 0)
        assert accepted.groupBy(F.spark_partition_id()).count().count() > 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
