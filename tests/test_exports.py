"""Exports, cleaning and profiles against expected values, on small rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from helpers import d, rows, ts
from wharf.operators.profiling import approx_cardinality
from wharf.plans import governance as G
from wharf.plans import layout as Y
from wharf.plans import usage as U


def test_clustered_files_hold_separate_ranges(spark, scratch):
    df = spark.range(4000).select((F.col("id") % 5).alias("k"), F.col("id").alias("n"))
    out = Y.cluster_write(df, ["k"], f"{scratch}/t", files=10, ties=["n"])
    assert rows(out) == rows(df)
    ends = sorted((r.lo, r.hi) for r in out.groupBy(F.input_file_name()).agg(F.min(F.struct("k", "n")).alias("lo"), F.max(F.struct("k", "n")).alias("hi")).collect())
    assert len(ends) > 5 and all(a[1] < b[0] for a, b in zip(ends, ends[1:]))


def test_approximate_cardinality(spark):
    df = spark.range(20_000).select((F.col("id") % 9000).alias("a"), F.when(F.col("id") < 3, F.col("id")).alias("b"))
    got = dict(rows(approx_cardinality(df, ["a", "b"])))
    assert got["a"] == pytest.approx(9000, rel=0.02) and got["b"] == pytest.approx(3, abs=0.01)


def test_columns_are_classified(spark):
    df = spark.createDataFrame([(f"a{i}@x.test", "free text", "25-34" if i else None) for i in range(10)], "mail string, note string, age string")
    got = {r.column_name: (r.semantic_category, r.privacy_category, r.probability) for r in G.classify_columns(df).collect()}
    assert got["mail"] == ("EMAIL", "IDENTIFIER", 1.0) and got["age"] == ("AGE_RANGE", "QUASI_IDENTIFIER", 1.0)
    assert got["note"][:2] == (None, None)


def test_usage_per_database_and_day(spark):
    schema = "database_name string, start_time timestamp_ntz, execution_status string, total_elapsed_time bigint, credits_used_cloud_services double"
    log = spark.createDataFrame([("D", ts("2024-03-01 01:00:00"), "SUCCESS", 3_600_000, 0.5), ("D", ts("2024-03-01 23:00:00"), "FAIL", 1_800_000, 0.25),
                                 (None, ts("2024-03-02 00:00:00"), "SUCCESS", 1000, None)], schema)
    assert rows(U.database_rollup(log)) == [("D", d("2024-03-01"), 2, 1, 1.5, 2700.0, 0.75), (None, d("2024-03-02"), 1, 0, 1 / 3600, 1.0, None)]
