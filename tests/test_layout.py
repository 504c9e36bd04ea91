import itertools
import random

import pytest
from pyspark.sql import functions as F

from helpers import rows, ts
from wharf.operators.profiling import clustering_report, depth_histogram, fill_rate, key_cardinality
from wharf.operators.sequence import running_totals
from wharf.plans import layout as Y


def test_fill_rate(spark):
    df = spark.createDataFrame([("a", None), ("", "x"), (None, None)], "A string, b string")
    assert rows(fill_rate(df)) == [("a", 2, 3, 0.67), ("b", 1, 3, 0.33)]
    with pytest.raises(Exception):
        fill_rate(spark.createDataFrame([], "a string")).collect()


def test_key_cardinality_rank(spark):
    df = spark.createDataFrame([("x", 1, None), ("y", 1, "p"), ("x", 2, "q")], "a string, b int, c string")
    assert rows(key_cardinality(df, ["a", "b", "c"]), "column_name", "distinct_values", "rank") == [
        ("a", 2, 1), ("b", 2, 2), ("c", 2, 3)]


def brute_clustering(ranges):
    n = len(ranges)
    overl = [sum(1 for j, (l2, h2) in enumerate(ranges) if j != i and l2 <= h and h2 >= l) for i, (l, h) in enumerate(ranges)]
    pts = sorted({v for r in ranges for v in r})
    depth = {v: sum(1 for l, h in ranges if l <= v <= h) for v in pts}
    dep = [max(depth[v] for v in pts if l <= v <= h) for l, h in ranges]
    return n, sum(1 for l, h in ranges if l == h), sum(overl) / n, sum(dep) / n


@pytest.mark.parametrize("seed", [1, 2])
def test_clustering_report_matches_pairwise(spark, seed):
    rnd = random.Random(seed)
    data = []
    for b in range(60):
        lo = rnd.randint(0, 50)
        for k in range(rnd.randint(1, 4)):
            data.append((f"f{b}", k, lo + rnd.randint(0, 15) * (k > 0)))
    df = spark.createDataFrame(data, "file_name string, line_no bigint, topic_id bigint")
    got = clustering_report(df, [F.col("file_name")], "topic_id").first()
    ranges = {}
    for f, _, v in data:
        lo, hi = ranges.get(f, (v, v))
        ranges[f] = (min(lo, v), max(hi, v))
    n, const, ov, dep = brute_clustering(list(ranges.values()))
    assert (got["total_blocks"], got["constant_blocks"]) == (n, const)
    assert got["average_overlaps"] == pytest.approx(ov) and got["average_depth"] == pytest.approx(dep)


def test_depth_histogram(spark):
    data = [(f"f{i}", v, None if i % 4 == 0 else v + i % 3) for i in range(40) for v in (1, 9)]
    df = spark.createDataFrame(data, "file_name string, a bigint, b bigint")
    got = {(r[0], r[1]): r[2] for r in depth_histogram(df, [F.col("file_name")], ["a", "b"]).collect()}
    assert {k: n for k, n in got.items() if n} == {("a", "00064"): 40, ("b", "00000"): 10, ("b", "00032"): 30}
    assert len(got) == 2 * 17 + 2


def test_running_totals_over_ranges(spark):
    df = spark.range(5000).select("id", (F.col("id") % 7).alias("w"))
    got = rows(running_totals(df, ["id"], place=F.lit(1), total=F.col("w")))
    total = 0
    for i, (k, w, place, running) in enumerate(got):
        total += w
        assert (k, place, running) == (i, i + 1, total)


@pytest.mark.parametrize("text", ["bcd", "d,ab", ",", "zz", None])
def test_substring_lookup_equals_a_scan(spark, text):
    data = [("aa1", "abcd,abce"), ("aa2", "x,,y"), ("bb1", None), (None, "bcd"), ("cc1", "abcd"), ("cc1", "abcd")]
    got = Y.substring_lookup(spark.createDataFrame(data, "h string, l string"), "l", "h", text).collect()
    assert sorted(map(str, [(r.h, r.l) for r in got])) == sorted(str(r) for r in data if text and r[1] and text in r[1])
    assert all(r.files_total == 4 and len({str(x.h)[:2] for x in got}) <= r.files_read <= 4 for r in got)


def test_all_overlapping_blocks(spark):
    df = spark.createDataFrame([(f"f{i}", 1, v) for i in range(7) for v in (1, 9)], "file_name string, line_no bigint, topic_id bigint")
    r = clustering_report(df, [F.col("file_name")], "topic_id").first()
    assert (r["average_overlaps"], r["average_depth"]) == (6.0, 7.0)


def test_pruning_sorted_layout_matches_sort(spark):
    rnd = random.Random(3)
    vals = [rnd.randint(990, 1020) for _ in range(5321)]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(vals)], "file_name string, line_no bigint, topic_id bigint")
    got = {r["layout"]: r for r in Y.pruning(df, "topic_id", 1000, 1011).collect()}
    s = sorted(vals)
    blocks = [s[i:i + 1000] for i in range(0, len(s), 1000)]
    want = sum(1 for b in blocks if b[0] <= 1011 and b[-1] >= 1000)
    assert got["sorted"]["total_blocks"] == len(blocks) and got["sorted"]["scanned_blocks"] == want
    assert got["delivered"]["matching_rows"] == sum(1 for v in vals if 1000 <= v <= 1011)
    assert got["delivered"]["total_blocks"] == 6


FEED = "file_name string, line_no bigint, sha256_lc_hem string, topic_id bigint, topic string, loaded_at timestamp_ntz"


def test_redelivery_check(spark):
    t0, t1, t2 = ts("2024-03-01 00:00:00"), ts("2024-03-02 00:00:00"), ts("2024-03-03 00:00:00")
    data = [("a", 1, "h", 1, None, t0), ("a", 2, "h", 1, "x", t0), ("a", 1, "h", 1, None, t1), ("a", 2, "h", 1, "x", t1),
            ("b", 1, "h", 1, "x", t0), ("b", 1, "h", 1, "y", t1), ("b", 2, None, 1, "y", t1),
            ("c", 1, "h", 1, "x", t0), ("b", 1, "h", 1, "x", t2)]
    out = rows(Y.redelivery_check(spark.createDataFrame(data, FEED)))
    assert out == [("a", 2, True, 2, 0), ("b", 3, False, 1, 2)]


def test_redelivery_check_compares_lines_of_repeated_files_only(spark):
    plan = Y.redelivery_check(spark.createDataFrame([], FEED))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    found = [i for i, line in enumerate(plan) if "Aggregate [" in line and "line_no" in line]
    for i in found:  # the files are joined below the aggregate, so before its shuffle
        depth = plan[i].index("Aggregate")
        below = itertools.takewhile(lambda line: len(line) - len(line.lstrip(" :+-")) > depth, plan[i + 1:])
        assert any("Join" in line for line in below)
    assert found


def test_block_sample_keeps_whole_files(spark):
    df = spark.createDataFrame([(f"f{i}", j) for i in range(400) for j in range(3)], "file_name string, line_no bigint")
    s = Y.block_sample(df, "file_name", 0.1, 42)
    counts = {r[0]: r[1] for r in s.groupBy("file_name").count().collect()}
    assert set(counts.values()) <= {3}
    assert abs(len(counts) - 40) <= 4 * (0.09 * 400) ** 0.5
    assert rows(Y.block_sample(df, "file_name", 0.1, 42)) == rows(s)


def test_block_sample_prunes_partitioned_files(spark, scratch):
    df = spark.createDataFrame([(f"f{i}", j) for i in range(60) for j in range(2)], "file_name string, line_no bigint")
    df.write.partitionBy("file_name").parquet(scratch + "/t")
    table = spark.read.parquet(scratch + "/t")
    s = Y.block_sample(table, "file_name", 0.5, 7)
    plan = s._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "xxhash64" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert rows(s.select("file_name", "line_no")) == rows(Y.block_sample(df, "file_name", 0.5, 7))


def test_lookup_index_serves_all_rows(spark):
    df = spark.createDataFrame([("f1", "h1"), ("f1", "h1"), ("f2", "h2"), ("f3", "h1"), ("f3", None)],
                               "file_name string, sha256_lc_hem string")
    idx = Y.build_lookup_index(df, "sha256_lc_hem")
    assert rows(idx) == [("h1", "f1", 2), ("h1", "f3", 1), ("h2", "f2", 1)]
    assert Y.lookup(idx, df, "sha256_lc_hem", "h1").count() == 3


def test_samples_do_not_depend_on_storage(spark):
    data = [(f"f{i % 60}" if i % 60 else None, i // 3) for i in range(6000)] + [("f1", 7)] * 400
    first, again = (Y.sample_tables(spark.createDataFrame(part, "file_name string, line_no long").repartition(n), "file_name", 0.1, 5)
                    for part, n in ((data, 3), (data[::-1], 8)))
    got = rows(first)
    assert got == rows(again)
    by_row, by_file = ([r for r in got if r[0] == m] for m in ("ROW", "BLOCK"))
    assert abs(len(by_row) - 640) < 4 * 24 and {r[3:] for r in by_row} == {(6400, 60)}
    kept = {r[1] for r in by_file}
    assert 0 < len(kept) < 16 and len(by_file) == sum(f in kept for f, _ in data)
    assert {r[3:] for r in by_file} == {(len(by_file), len(kept))}
