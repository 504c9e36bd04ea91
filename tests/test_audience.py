import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import d, rows, ts
from wharf.functions.hashing import packed_text, unpacked_text
from wharf.plans import audience as A
from wharf.sources.storage import child_files, child_folders, partition_values
from wharf.sources.workspace import new_area, shared_root

FEED = "file_name string, line_no bigint, sha256_lc_hem string, topic_id bigint, topic string, loaded_at timestamp_ntz"
IDMAP = "sha256_lc_hem string, up_ids array<string>"


def feed_rows():
    # made-up feed lines: repeats, a re-delivered file, case and space variants, NULLs
    f1, f2 = "topics/d_20240308-p000-00000.csv", "topics/d_20240309-p000-00000.csv"
    t0, t1 = ts("2024-03-08 10:00:00"), ts("2024-03-10 09:00:00")
    return [
        (f1, 1, "h1", 1, "Auto / Shoppers", t0),
        (f1, 1, "h1", 1, "Auto / Shoppers", t0),      # exact duplicate line
        (f1, 1, "h1", 1, "Auto / Shoppers", t1),      # file delivered again later
        (f1, 2, "H1", 1, "Auto / Shoppers", t0),      # upper-case hash: no match
        (f1, 3, "h2", 2, " Auto / Shoppers ", t0),    # padded topic is its own segment
        (f1, 4, "h2", 3, None, t0),                   # NULL topic
        (f1, 5, None, 3, "Pets", t0),                 # NULL hash
        (f2, 1, "h3", 4, "Pets", t0),                 # hash with empty array
        (f2, 2, "h4", 4, "Pets", t0),                 # hash with NULL array
        (f2, 3, "h5", 4, "Pets", t0),                 # hash twice in the map
        (f2, 4, "zz", 4, "Pets", t0),                 # unknown hash
    ]


def idmap_rows():
    return [("h1", ["p1", "p2"]), ("h2", ["p2", None]), ("h3", []), ("h4", None),
            ("h5", ["p3"]), ("h5", ["p4", "p3"]), ("H9", ["p9"])]


def brute_segments(feed, idmap):
    out = set()
    for fn, _, h, _, topic, _ in feed:
        if topic is None or h is None:
            continue
        day = dt.date(int(fn[9:13]), int(fn[13:15]), int(fn[15:17]))
        for mh, ids in idmap:
            if mh == h and ids:
                out.update((day, topic, i) for i in ids if i is not None)
    return sorted(out)


def test_segments_match_brute_force(spark):
    feed = spark.createDataFrame(feed_rows(), FEED)
    idmap = spark.createDataFrame(idmap_rows(), IDMAP)
    got = rows(A.build_segments(feed, idmap))
    assert got == brute_segments(feed_rows(), idmap_rows())
    assert (d("2024-03-08"), " Auto / Shoppers ", "p2") in got


def test_packed_text_is_short_and_reversible(spark):
    texts = ["", "0a1b" * 16, "0A1B" * 16, "abc", "zz", "\x00", "é", " 0a", None]  # made-up hashes, whole and damaged
    t = spark.createDataFrame([(x,) for x in texts], "t string").select("t", packed_text("t").alias("p"))
    got = {r[0]: (r[1], r[2]) for r in t.select("t", unpacked_text("p"), F.octet_length("p")).collect()}
    assert {k: v[0] for k, v in got.items()} == {x: x for x in texts}
    assert got["0a1b" * 16][1] == 33 and t.select("p").distinct().count() == len(texts)


def test_segments_are_written_with_one_shuffle_of_their_rows(spark):
    """Rows linked by two hashes are dropped in the ranges that are written."""
    feed, idmap = spark.createDataFrame(feed_rows(), FEED), spark.createDataFrame([*idmap_rows(), ("h2", ["p1"])], IDMAP)
    path = new_area(spark, "segments_once")
    A.write_segments(A.build_segments(feed, idmap, distinct=False).unionAll(A.build_segments(feed, idmap)), path)
    assert rows(spark.read.parquet(path).select(*A.SEGMENT_COLUMNS)) == rows(A.build_segments(feed, idmap))
    placed = A.build_segments(feed, idmap, distinct=False).repartitionByRange(*A.SEGMENT_COLUMNS)
    shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange ") for df in (placed, placed.distinct())]
    assert shuffles[0] == shuffles[1]


def test_repeated_segment_rows_are_dropped_without_a_hash_table(spark):
    """Nearly all rows differ, so a hash table of them would spill; one sort per range serves to drop repeats and to write."""
    segs = spark.createDataFrame([(d("2024-03-02"), "b", "p1"), (None, "a", "0a"), (d("2024-03-01"), "b", "p2"), (d("2024-03-02"), "b", "p1")],
                                 "feed_date date, segment string, up_id string")
    ranged = A.ranged_segments(segs)
    assert [tuple(r) for r in ranged.collect()] == [(None, "a", "0a"), (d("2024-03-01"), "b", "p2"), (d("2024-03-02"), "b", "p1")]
    plan = ranged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "HashAggregate" not in plan and plan.count(" Sort [") == 1


def test_questions_cost_the_same_whatever_ran_before(spark, scratch):
    spark.createDataFrame(feed_rows(), FEED).write.parquet(f"{scratch}/intent_feed.parquet")
    spark.createDataFrame(idmap_rows(), IDMAP).write.parquet(f"{scratch}/id_map.parquet")
    first, second = (A.segment_table(spark, scratch) for _ in range(2))
    assert rows(first) == rows(second) == brute_segments(feed_rows(), idmap_rows())
    assert not set(first.inputFiles()) & set(second.inputFiles())


def test_daily_counts_and_reach(spark):
    segs = A.build_segments(spark.createDataFrame(feed_rows(), FEED), spark.createDataFrame(idmap_rows(), IDMAP))
    assert rows(A.daily_counts(segs)) == [(" Auto / Shoppers ", d("2024-03-08"), 1),
                                          ("Auto / Shoppers", d("2024-03-08"), 2), ("Pets", d("2024-03-09"), 2)]
    # small counts are exact in the sketch
    assert rows(A.reach_estimate(segs)) == [(" Auto / Shoppers ", 1.0), ("Auto / Shoppers", 2.0), ("Pets", 2.0)]


def test_reach_estimate_error_bound(spark):
    segs = spark.range(0, 20000).select(F.lit("s").alias("segment"), F.col("id").cast("string").alias("up_id"))
    est = A.reach_estimate(segs).first()["approx_people"]
    assert abs(est - 20000) / 20000 < 0.05


PEOPLE = "up_id string, last_updated timestamp_ntz, personal_state string, age_range string"


def test_audience_size_uses_latest_profile_and_lists_empty_segments(spark):
    segs = spark.createDataFrame([
        (d("2024-03-08"), "A", "p1"), (d("2024-03-09"), "A", "p1"), (d("2024-03-09"), "A", "p2"),
        (d("2024-03-15"), "A", "p3"), (d("2024-03-09"), "B", "p4"), (d("2024-03-09"), "A", "p5"),
    ], "feed_date date, segment string, up_id string")
    people = spark.createDataFrame([
        ("p1", ts("2024-01-01 00:00:00"), "NY", "25-34"), ("p1", ts("2024-02-01 00:00:00"), "CA", "25-34"),
        ("p2", ts("2024-02-01 00:00:00"), "TX", "25-34"), ("p2", ts("2024-03-01 00:00:00"), "TX", "35-44"),
        ("p3", ts("2024-01-01 00:00:00"), "CA", "25-34"), ("p4", ts("2024-01-01 00:00:00"), None, "25-34"),
    ], PEOPLE)
    out = A.audience_size(segs, people, ["A", "B", "C"], d("2024-03-08"), d("2024-03-14"), ["CA", "TX"], "25-34")
    assert rows(out) == [("A", 2, 1), ("B", 0, 0), ("C", 0, 0)]


def test_audience_page_positions(spark):
    segs = spark.createDataFrame([(d("2024-03-09"), "A", f"p{i:03d}") for i in range(25)],
                                 "feed_date date, segment string, up_id string")
    people = spark.createDataFrame([(f"p{i:03d}", ts("2024-01-01 00:00:00"), "f", "l", "e", "CA", "25-34")
                                    for i in range(25) if i != 3],
                                   "up_id string, last_updated timestamp_ntz, first_name string, last_name string, "
                                   "personal_emails string, personal_state string, age_range string")
    page = A.audience_page(segs, people, "A", d("2024-03-08"), d("2024-03-14"), page=3, page_size=5)
    got = rows(page, "up_id", "page_position")
    assert got == [("p011", 11), ("p012", 12), ("p013", 13), ("p014", 14), ("p015", 15)]


def test_audience_page_reads_profiles_of_its_people_only(spark):
    """Ids are paged first; a person's latest profile is then sought among the rows of the page, in page order."""
    segs = spark.createDataFrame([(d("2024-03-09"), "A", f"p{i}") for i in (4, 2, 1, 3, 2)], "feed_date date, segment string, up_id string")
    # made-up profiles: two deliveries each, none of p1
    people = spark.createDataFrame([(f"p{i}", ts(f"2024-0{m}-01 00:00:00"), f"f{m}", None, "e", "CA", "25-34") for i in (2, 3, 4, 5) for m in (2, 1)],
                                   "up_id string, last_updated timestamp_ntz, first_name string, last_name string, "
                                   "personal_emails string, personal_state string, age_range string")
    page = A.audience_page(segs, people, "A", d("2024-03-08"), d("2024-03-14"), page=1, page_size=2)
    assert [tuple(r) for r in page.collect()] == [("p2", "f2", None, "e", "CA", "25-34", 1), ("p3", "f2", None, "e", "CA", "25-34", 2)]
    plan = page._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("max_by") < plan.index("Join")


def test_email_match_whole_tokens(spark):
    # made-up addresses
    uploaded = spark.createDataFrame([(" A@X.TEST ",), ("b@x.test",), ("c@x",), (None,)], "email string")
    people = spark.createDataFrame([
        ("p1", ts("2024-01-01 00:00:00"), "a@x.test, other@x.test", "b@x.test"),
        ("p2", ts("2024-01-01 00:00:00"), "xa@x.test", "c@x.test"),
        ("p3", ts("2024-01-01 00:00:00"), "old@x.test", None), ("p3", ts("2024-02-01 00:00:00"), "B@x.test,,", None),
    ], "up_id string, last_updated timestamp_ntz, personal_emails string, additional_personal_emails string")
    assert rows(A.email_matches(uploaded, people)) == [
        ("p1", "a@x.test", "PERSONAL"), ("p1", "b@x.test", "ADDITIONAL"), ("p3", "b@x.test", "PERSONAL")]


DK = "ip_address string, distribution_percentage decimal(10,4), sha256_lc_hem string, hem_count bigint, hem_array string"


def test_array_head_and_list_membership_joins(spark):
    dk = spark.createDataFrame([
        ("ip1", Decimal("0.6"), "h1", 6, "h1, ,h2,h3,h4,h5"),
        ("ip1", Decimal("0.1"), "h2", 7, "h1, ,h2,h3,h4,h5"),
        ("ip2", Decimal("0.9"), "h6", 1, "h66"),
    ], DK)
    people = spark.createDataFrame([("p1", "h1"), ("p4", "h4"), ("p5", "h5"), ("p6", "h6"), ("p9", None)],
                                   "up_id string, sha256_personal_email string")
    assert rows(A.array_head_join(dk, people, 4)) == [("ip1", "p1", 0), ("ip1", "p4", 3)]
    assert rows(A.list_membership_join(dk, people)) == [("ip1", "p1", 7), ("ip1", "p4", 7), ("ip1", "p5", 7)]
    assert rows(A.identity_bridge(dk, people, 0.5)) == [("ip1", "h1", "p1"), ("ip2", "h6", "p6")]


def test_visit_resolution_or_join_has_no_cartesian(spark):
    partner = spark.createDataFrame([("c1", " P1@X.TEST", None), ("c2", None, "hh2"), ("c3", "nobody@x", "zz")],
                                    "partner_uid string, email_address_1 string, sha256 string")
    people = spark.createDataFrame([("p1", "p1@x.test,alt@x.test", "hh1"), ("p2", None, "hh2")],
                                   "up_id string, personal_emails string, sha256_personal_email string")
    visits = spark.createDataFrame([("c1", "u1", "t1", "/a"), ("c1", "u1", "t1", "/a"), ("c2", "u2", "t2", "/b"),
                                    ("c3", "u3", "t3", "/c")],
                                   "cookie_sync_id string, url string, created_at string, path string")
    out = A.resolve_visits(partner, people, visits)
    assert rows(out) == [("p1", "c1", "u1", "t1", "/a"), ("p2", "c2", "u2", "t2", "/b")]
    assert "CartesianProduct" not in out._jdf.queryExecution().executedPlan().toString()


def test_retention_and_backfill(spark, scratch):
    feed = spark.createDataFrame(feed_rows(), FEED)
    idmap = spark.createDataFrame(idmap_rows(), IDMAP)
    from wharf.sources.workspace import new_area
    path = new_area(spark, "seg_test")
    A.write_segments(A.build_segments(feed, idmap), path)
    full = rows(spark.read.parquet(path).select(*A.SEGMENT_COLUMNS))
    repaired = A.backfill_dates(spark, feed, idmap, path, [d("2024-03-09")])
    assert rows(repaired) == [r for r in full if r[0] == d("2024-03-09")]
    assert rows(spark.read.parquet(path).select(*A.SEGMENT_COLUMNS)) == full
    kept = A.purge_expired(spark, path, d("2024-03-16"), 7, path + "_log")
    assert rows(kept) == [r for r in full if r[0] >= d("2024-03-09")]
    again = A.purge_expired(spark, path, d("2024-03-16"), 7, path + "_log")
    assert rows(again) == rows(kept)


def test_repaired_days_are_written_once(spark):
    """Straight into the table, without a copy elsewhere; a day without rows goes, other days keep their files."""
    feed, idmap = spark.createDataFrame(feed_rows(), FEED), spark.createDataFrame(idmap_rows(), IDMAP)
    path = new_area(spark, "seg_repair")
    later = ("topics/d_20240310-p000-00000.csv", 1, "h1", 1, "Pets", ts("2024-03-10 10:00:00"))  # made-up line of a third day
    A.write_segments(A.build_segments(spark.createDataFrame([*feed_rows(), later], FEED), idmap), path)
    kept, areas = child_files(spark, f"{path}/feed_date=2024-03-08"), child_folders(spark, f"{shared_root(spark)}/wharf")
    repaired = A.backfill_dates(spark, feed, idmap, path, [d("2024-03-09"), d("2024-03-10"), d("2024-03-11")])
    assert rows(repaired) == [r for r in brute_segments(feed_rows(), idmap_rows()) if r[0] == d("2024-03-09")]
    assert partition_values(spark, path, "feed_date") == ["2024-03-08", "2024-03-09"]
    assert child_files(spark, f"{path}/feed_date=2024-03-08") == kept
    assert child_folders(spark, f"{shared_root(spark)}/wharf") == areas


def test_person_profile_and_latest(spark):
    segs = spark.createDataFrame([(d("2024-03-09"), "b", "p1"), (d("2024-03-01"), "a", "p1"), (d("2024-03-05"), "b", "p1")],
                                 "feed_date date, segment string, up_id string")
    assert rows(A.topic_profile(segs)) == [("p1", ["a", "b"], 2, d("2024-03-01"), d("2024-03-09"))]


def test_feed_lines_are_shuffled_once(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = A.build_segments(spark.createDataFrame(feed_rows(), FEED), spark.createDataFrame(idmap_rows(), IDMAP), distinct=False)
        # one for the lines, two for the pairs of the identity map
        assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_profile_rows_are_shuffled_before_they_are_gathered(spark):
    """Gathering them in every file first would sort and spill all rows for few repeats."""
    segs = spark.createDataFrame([(d("2024-03-09"), "b", "0a"), (d("2024-03-01"), "a", "0A")], "feed_date date, segment string, up_id string")
    profile = A.topic_profile(segs)
    assert rows(profile) == [("0A", ["a"], 1, d("2024-03-01"), d("2024-03-01")), ("0a", ["b"], 1, d("2024-03-09"), d("2024-03-09"))]
    plan = profile._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.rindex("Aggregate") < plan.index("Exchange") and plan.count("Exchange") == 1
