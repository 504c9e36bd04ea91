"""Inherited tags and joinable samples, on rows made up for the tests."""

from pyspark.sql import functions as F

from tests.helpers import rows, ts
from wharf.operators.masking import nearest_tags
from wharf.plans import governance, samples


def test_nearest_tag_wins_at_each_level():
    tags = {("d",): "1", ("d", "s"): "2", ("d", "s", "t"): "3", ("d", "s", "t", "c"): "4", ("e", "s"): "5"}
    assert nearest_tags(("d", "s", "t"), ["c", "x"], tags) == {"c": ("4", "COLUMN"), "x": ("3", "TABLE")}
    assert nearest_tags(("d", "s", "u"), ["c"], tags) == {"c": ("2", "SCHEMA")}
    assert nearest_tags(("d", "r", "t"), ["c"], tags) == {"c": ("1", "DATABASE")}
    assert nearest_tags(("f", "s", "t"), ["c"], tags) == {"c": (None, None)}


def test_protected_copy(spark, scratch):
    table = spark.createDataFrame([("a", 5, ts("2024-03-09T00:00:00")), (None, 6, ts("2024-03-10T00:00:00")), ("b", None, ts("2024-03-11T00:00:00")),
                                   ("c", 7, None)], "name string, n int, at timestamp_ntz")
    recent = F.col("at") >= F.lit("2024-03-10").cast("timestamp_ntz")
    report = governance.protect_table(table, ("d", "s", "t"), {("d",): "red", ("d", "s", "t", "n"): "orange"}, recent, f"{scratch}/red")
    assert report == [("t", "name", "red", "DATABASE", 2, 1), ("t", "n", "orange", "COLUMN", 2, 0), ("t", "at", "red", "DATABASE", 2, 2)]
    old = ts("1900-01-01T00:00:00")
    assert rows(spark.read.parquet(f"{scratch}/red")) == [("***MASKED***", None, old), (None, 6, old)]
    report = governance.protect_table(table, ("d", "s", "t"), {("d", "s"): "orange"}, recent, f"{scratch}/orange")
    assert [r[4:] for r in report] == [(4, 3), (4, 0), (4, 0)]


def test_copies_keep_the_same_keys(spark, scratch):
    left = spark.createDataFrame([(k % 400 if k % 7 else None, k) for k in range(4000)] + [(0, 0)] * 500, "k int, v int")
    right = spark.createDataFrame([(k, "x") for k in range(600) for _ in range(k % 3)], "k int, w string")
    a, b = samples.joinable_copies(left, right, "k", 0.25, 1, scratch)
    kept = {r.k for r in a.unionByName(b, allowMissingColumns=True).collect()}
    assert 100 < len(kept) < 200 and None not in kept
    for copy, whole in ((a, left), (b, right)):
        assert rows(copy) == rows(whole.filter(F.col("k").isin(*kept)))
    assert samples.join_size(left, right, "k") == left.join(right, "k").count()
