"""Profiles, physical layout, lookup indexes and sampling of the topic feed and other tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.dates import file_date
from wharf.functions.hashing import sample_uniform
from wharf.operators.profiling import approx_cardinality, block_ranges, clustering_report, depth_histogram, fill_rate, key_cardinality
from wharf.operators.sequence import running_totals
from wharf.sources.storage import partition_values
from wharf.sources.tables import read_table
from wharf.sources.workspace import new_area, write_and_read

FEED_COLUMNS = ["file_name", "line_no", "sha256_lc_hem", "topic_id", "topic", "loaded_at"]


def feed(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "intent_feed", columns)


def run_column_fill_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_rate(read_table(spark, tables_dir, "people"))


QUERY_LOG_CANDIDATES = ["database_name", "query_type", "user_name", "warehouse_name", "warehouse_size", "execution_status"]


def run_key_cardinality_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_cardinality(read_table(spark, tables_dir, "query_log", QUERY_LOG_CANDIDATES), QUERY_LOG_CANDIDATES)


def run_key_cardinality_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["sha256_lc_hem", "topic", "file_name"]
    return approx_cardinality(feed(spark, tables_dir, cols), cols)


def load_histogram(rows: DataFrame, late_days: int = 2) -> DataFrame:
    """Rows per load day, distinct files, and rows loaded ``late_days`` or more after their file date."""
    day = F.to_date("loaded_at")
    late = F.date_diff(day, file_date("file_name")) >= late_days
    return (rows.groupBy(day.alias("load_day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("file_name").alias("files"),
                 F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows")))


def run_feed_load_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_histogram(feed(spark, tables_dir, ["file_name", "loaded_at"]))


def cluster_write(df: DataFrame, keys: list[str], path: str, files: int | None = None,
                  max_rows_per_file: int = 1_000_000, ties: Sequence[str] = ()) -> DataFrame:
    """Rewrite a table range-partitioned and sorted by ``keys``.

    Rows with equal keys are told apart by the columns ``ties``, which spreads a very common key over several ranges.

    Files then cover disjoint key ranges (touching only at shared boundary
    values) and Parquet keeps min and max statistics per row group, so filters
    on the keys skip files and row groups. Without ``files`` adaptive
    execution sizes the ranges from the data.
    """
    ranged = df.repartitionByRange(files, *keys, *ties) if files else df.repartitionByRange(*keys, *ties)
    (ranged.sortWithinPartitions(*keys)
     .write.mode("overwrite").option("maxRecordsPerFile", max_rows_per_file).parquet(path))
    return df.sparkSession.read.parquet(path)


def run_feed_cluster_rewrite(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    rows = feed(spark, tables_dir, FEED_COLUMNS).withColumn("feed_date", file_date("file_name"))
    return cluster_write(rows, ["feed_date", "topic_id"], out_path or new_area(spark, "feed_clustered"), ties=["file_name", "line_no"])


def delivered_blocks():
    return [F.col("file_name"), F.floor(F.col("line_no") / 1000).alias("block")]


def run_clustering_depth_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustering_report(feed(spark, tables_dir, ["file_name", "line_no", "topic_id"]), delivered_blocks(), "topic_id")


def run_clustering_depth_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks per depth for three candidate keys of the feed, to choose one before a rewrite."""
    keys = ["topic_id", "sha256_lc_hem", "loaded_at"]
    return depth_histogram(feed(spark, tables_dir, ["file_name", "line_no", *keys]), delivered_blocks(), keys)


def key_blocks(key: str, rows_per_block: int = 1000):
    """Blocks of consecutive key values, as a table loaded in key order is stored."""
    return [F.floor((F.col(key) - 1) / rows_per_block).alias("block")]


def run_customer_segment_clustering_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well customer blocks (1,000 keys each, in load order) are clustered on market segment.

    A low-cardinality column spread over every block gives depth close to
    the block count: such a column is a poor clustering key on its own.
    """
    rows = read_table(spark, tables_dir, "customer", ["c_custkey", "c_mktsegment"]).where(
        F.col("c_mktsegment").isNotNull())
    return clustering_report(rows, key_blocks("c_custkey"), "c_mktsegment")


def pruning(rows: DataFrame, key: str, lo: int, hi: int, block_rows: int = 1000) -> DataFrame:
    """Blocks a range filter must scan, for the delivered layout and for rows sorted by the key.

    For the sorted layout, block j holds ranks [j * block_rows, (j + 1) * block_rows);
    it must be scanned when its first rank lies below the count of rows <= hi
    and its last rank reaches the count of rows < lo. That needs only three
    counts, not a global sort.
    """
    inside = F.col(key).between(lo, hi)
    delivered = (block_ranges(rows, delivered_blocks(), key)
                 .agg(F.count(F.lit(1)).alias("total_blocks"),
                      F.count_if((F.col("lo") <= hi) & (F.col("hi") >= lo)).alias("scanned_blocks")))
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(key) < lo).alias("c_lt"),
                      F.count_if(F.col(key) <= hi).alias("c_le"), F.count_if(inside).alias("matching_rows"))
    b = block_rows
    n, c_lt, c_le = F.col("n"), F.col("c_lt"), F.col("c_le")
    total = F.ceil(n / b)
    j_max = F.least(F.ceil(c_le / b) - 1, total - 1)
    j_min = F.floor(c_lt / b)
    scanned = F.when(c_lt >= n, F.lit(0)).otherwise(F.greatest(j_max - j_min + 1, F.lit(0)))
    sorted_row = counts.select(F.lit("sorted").alias("layout"), total.cast("bigint").alias("total_blocks"),
                               scanned.cast("bigint").alias("scanned_blocks"), "matching_rows")
    deliv_row = delivered.withColumn("_one", F.lit(1)).join(
        F.broadcast(counts.select("matching_rows").withColumn("_one", F.lit(1))), "_one").select(
        F.lit("delivered").alias("layout"), "total_blocks", "scanned_blocks", "matching_rows")
    return deliv_row.unionByName(sorted_row)


def run_pruning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pruning(feed(spark, tables_dir, ["file_name", "line_no", "topic_id"]), "topic_id", 1000, 1011)


def build_lookup_index(rows: DataFrame, value: str, unit: str = "file_name") -> DataFrame:
    """Value-to-file index: one row per (value, file) with the number of rows holding it."""
    return rows.where(F.col(value).isNotNull()).groupBy(value, unit).agg(F.count(F.lit(1)).alias("rows"))


def write_lookup_index(index: DataFrame, value: str, path: str) -> DataFrame:
    """Written sorted by value in data-sized ranges, so a point lookup reads one row group of the index."""
    return write_and_read(index.repartitionByRange(value).sortWithinPartitions(value), path)


def lookup(index: DataFrame, table: DataFrame, value: str, wanted: str, unit: str = "file_name") -> DataFrame:
    """Rows of ``table`` holding ``wanted``, reading only the files the index lists.

    The files are joined, not collected; on a table partitioned by file Spark prunes the scan to them as it runs.
    """
    files = index.where(F.col(value) == wanted).select(unit)
    return table.where(F.col(value) == wanted).join(files, unit, "left_semi").select(*table.columns)


def run_hash_lookup_index(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    idx = build_lookup_index(feed(spark, tables_dir, ["sha256_lc_hem", "file_name"]), "sha256_lc_hem")
    return write_lookup_index(idx, "sha256_lc_hem", out_path or new_area(spark, "hash_index"))


def longest_part(text: str, separator: str = ",") -> str:
    return max(text.split(separator), key=len)


def substring_lookup(rows: DataFrame, lists: str, by: str, text: str | None) -> DataFrame:
    """Rows whose comma-separated ``lists`` contain a text anywhere, read through an index of list elements.

    The table is written with one file per first two characters of ``by``, and the index has each distinct
    element with its files. A text lies within one element, or at least its longest part between commas
    does, so the index never misses a file. Without a text there are no rows.
    """
    spark = rows.sparkSession
    path = new_area(spark, "by_prefix")
    table = rows.withColumn("stored_as", F.coalesce(F.concat(F.lit("k"), F.substring(by, 1, 2)), F.lit("none")))
    table = write_and_read(table.repartition("stored_as"), path, ["stored_as"])
    elements = table.select("stored_as", F.explode(F.split(lists, ",")).alias("element")).distinct()
    index = write_lookup_index(elements, "element", new_area(spark, "element_index"))
    files = index.where(F.col("element").contains(longest_part(text or ""))).select("stored_as").distinct()
    files = write_and_read(files, new_area(spark, "found_files"))
    found = table.where(F.col(lists).contains(F.lit(text))).join(files, "stored_as", "left_semi")
    total = len(partition_values(spark, path, "stored_as"))
    return found.select(*rows.columns, F.lit(total).cast("long").alias("files_total"), F.lit(files.count()).cast("long").alias("files_read"))


def run_hem_substring_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address rows whose hash list contains a piece of the table's greatest hash."""
    rows = read_table(spark, tables_dir, "device_keys")
    text = rows.agg(F.substring(F.max("sha256_lc_hem"), 5, 16)).first()[0]
    return substring_lookup(rows, "hem_array", "sha256_lc_hem", text)


HASH_PIECE_SQL = """
WITH s AS (SELECT substr(max(sha256_lc_hem), 5, 16) AS t FROM device_keys)
SELECT d.*, (SELECT COUNT(DISTINCT COALESCE(substr(sha256_lc_hem, 1, 2), '-')) FROM device_keys) AS files_total
FROM device_keys d, s WHERE contains(d.hem_array, s.t)
"""


def pruning_by_type(rows: DataFrame, layouts: dict[str, list[str | Column]], filters: dict[str, int | str], block_rows: int = 100) -> DataFrame:
    """Blocks that an equality filter on each column must read, for each order in which the rows may be stored.

    A block must be read if the value lies between its smallest and greatest.
    """
    out = None
    for layout, order in layouts.items():
        placed = running_totals(rows, order, place=F.lit(1))
        ends = [f(c).alias(f"{c}_{f.__name__}") for c in filters for f in (F.min, F.max)]
        hits = [F.count_if(F.col(c) == v).alias(f"{c}_hits") for c, v in filters.items()]
        blocks = placed.groupBy(F.floor((F.col("place") - 1) / block_rows).alias("block")).agg(*ends, *hits)
        sums = blocks.agg(F.count("*").alias("total_blocks"), *[F.struct(
            F.lit(c).alias("key_column"), F.lit("string" if isinstance(v, str) else "numeric").alias("key_type"),
            F.count_if(F.lit(v).between(F.col(f"{c}_min"), F.col(f"{c}_max"))).alias("scanned_blocks"),
            F.coalesce(F.sum(f"{c}_hits"), F.lit(0)).alias("matching_rows")).alias(c) for c, v in filters.items()])
        part = sums.select("total_blocks", F.inline(F.array(*filters))).select(
            F.lit(layout).alias("layout"), "key_column", "key_type", "total_blocks", "scanned_blocks", "matching_rows")
        out = part if out is None else out.unionByName(part)
    return out


def run_part_pruning_by_key_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_table(spark, tables_dir, "part", ["p_partkey", "p_size", "p_type"])
    last = lambda *names: [F.col(c).asc_nulls_last() for c in names]
    layouts = {"delivered": last("p_partkey", "p_type", "p_size"), "clustered": last("p_type", "p_size", "p_partkey")}
    return pruning_by_type(rows, layouts, {"p_size": 50, "p_type": "LARGE"})


PART_PRUNING_SQL = """
WITH l AS (
  SELECT 'delivered' AS layout, *, (row_number() OVER (ORDER BY p_partkey, p_type, p_size) - 1) // 100 AS b FROM part
  UNION ALL SELECT 'clustered', *, (row_number() OVER (ORDER BY p_type, p_size, p_partkey) - 1) // 100 FROM part),
e AS (
  SELECT layout, b, min(p_size) AS s0, max(p_size) AS s1, min(p_type) AS t0, max(p_type) AS t1,
         COUNT(*) FILTER (WHERE p_size = 50) AS s, COUNT(*) FILTER (WHERE p_type = 'LARGE') AS t
  FROM l GROUP BY layout, b)
SELECT layout, 'p_size', 'numeric', COUNT(*), COUNT(*) FILTER (WHERE 50 BETWEEN s0 AND s1), CAST(SUM(s) AS BIGINT) FROM e GROUP BY layout
UNION ALL
SELECT layout, 'p_type', 'string', COUNT(*), COUNT(*) FILTER (WHERE 'LARGE' BETWEEN t0 AND t1), CAST(SUM(t) AS BIGINT) FROM e GROUP BY layout
"""


def row_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keeps each row of a Parquet table independently, by a seeded hash of its file and its place there.

    However the scan is split, the same seed keeps the same rows.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.pmod(place, F.lit(1_000_000)) < round(fraction * 1_000_000))


def run_people_row_sample(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return row_sample(read_table(spark, tables_dir, "people", ["up_id", "last_updated", "personal_state"]), 0.10, seed)


def block_sample(df: DataFrame, unit: str, fraction: float, seed: int) -> DataFrame:
    """Keep or drop whole files: a seeded hash of the file name decides.

    The test depends on the file name only, so when the table is partitioned
    by it the filter prunes at listing time and dropped files are never read;
    otherwise it is one cheap expression per row with no shuffle.
    """
    return df.where(sample_uniform(seed, F.col(unit)) < fraction)


def run_feed_block_sample(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    rows = feed(spark, tables_dir, ["file_name", "line_no", "topic", "loaded_at"])
    return block_sample(rows, "file_name", 0.10, seed)


def sample_tables(rows: DataFrame, unit: str, fraction: float, seed: int) -> DataFrame:
    """A sample of rows and one of whole files, written as new tables; returns both with the rows and files read for them.

    Rows are chosen by their content and, among copies, their number, so the same rows give the same sample however they are stored.
    """
    spark = rows.sparkSession
    stored = write_and_read(rows.withColumn("stored_as", F.concat(F.lit("f"), F.coalesce(unit, F.lit("")))).repartition("stored_as"),
                            new_area(spark, "by_file"), ["stored_as"])
    copies = stored.groupBy(*rows.columns).agg(F.count("*").alias("n")).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n"))))
    by_row = write_and_read(copies.where(sample_uniform(seed, *map(F.col, rows.columns), F.col("copy")) < fraction).select(*rows.columns),
                            new_area(spark, "row_sample"))
    by_file = write_and_read(block_sample(stored, "stored_as", fraction, seed), new_area(spark, "block_sample"))

    def with_read(sample: DataFrame, method: str, read: DataFrame) -> DataFrame:
        n, files = read.agg(F.count("*"), F.count_distinct("stored_as")).first()
        return sample.select(F.lit(method).alias("method"), *rows.columns, F.lit(n).cast("long").alias("rows_read"), F.lit(files).cast("long").alias("files_read"))

    return with_read(by_row, "ROW", stored).unionByName(with_read(by_file, "BLOCK", by_file))


def run_sample_into_table(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return sample_tables(feed(spark, tables_dir, FEED_COLUMNS), "file_name", 0.10, seed)


def redelivery_check(rows: DataFrame) -> DataFrame:
    """Per file delivered more than once: are all deliveries the same bag of rows as the first?

    Rows are compared on (line_no, hash, topic_id, topic) with NULL distinct
    from any value; the bag difference of each later delivery against the first
    is summed as ``rows_only_later``. Files are counted first, so only lines of
    repeated ones are compared.
    """
    key = ["line_no", "sha256_lc_hem", "topic_id", "topic"]
    deliveries = rows.groupBy("file_name", "loaded_at").agg(F.count(F.lit(1)).alias("rows"))
    per_file = (deliveries.groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("deliveries"), F.min("loaded_at").alias("first_at"),
                     F.min_by("rows", "loaded_at").alias("rows_first"))
                .where(F.col("deliveries") >= 2))
    repeated = rows.join(F.broadcast(per_file.select("file_name", "first_at")), "file_name")
    b = repeated.groupBy("file_name", "first_at", "loaded_at", *key).agg(F.count(F.lit(1)).alias("c"))
    first = b.where(F.col("loaded_at") == F.col("first_at")).select("file_name", *key, F.col("c").alias("c_first"))
    later = b.where(F.col("loaded_at") != F.col("first_at")).select("file_name", "loaded_at", *key, "c")
    cond = [later["file_name"] == first["file_name"]] + [later[k].eqNullSafe(first[k]) for k in key]
    diff = (later.join(first, cond, "left")
            .select(later["file_name"], "loaded_at", "c", F.coalesce("c_first", F.lit(0)).alias("c_first"))
            .groupBy("file_name", "loaded_at")
            .agg(F.sum(F.greatest(F.col("c") - F.col("c_first"), F.lit(0))).alias("only_later"),
                 F.sum("c").alias("rows")))
    per_later = diff.groupBy("file_name").agg(F.sum("only_later").alias("rows_only_later"),
                                              F.max(F.col("only_later") > 0).alias("any_new"),
                                              F.collect_set("rows").alias("later_sizes"))
    out = per_file.join(per_later, "file_name")
    identical = ~F.col("any_new") & (F.size(F.array_remove("later_sizes", F.col("rows_first"))) == 0)
    return out.select("file_name", "deliveries", identical.alias("identical"), "rows_first",
                      F.col("rows_only_later").cast("bigint"))


def run_feed_redelivery_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivery_check(feed(spark, tables_dir, FEED_COLUMNS))


def external_feed(rows: DataFrame, day: dt.date | None = None) -> DataFrame:
    """The feed as an external table: every delivered row with its source file and a date from the path.

    The date alone decides, whatever folder a file lies in; nothing is deduplicated.
    """
    out = rows.withColumn("feed_date", file_date("file_name"))
    if day is not None:
        out = out.where(F.col("feed_date") == F.lit(day))
    return out


def run_feed_external_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = external_feed(feed(spark, tables_dir, ["file_name", "sha256_lc_hem", "topic"]), dt.date(2024, 3, 15))
    return rows.groupBy("topic").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("sha256_lc_hem").alias("distinct_hashes"),
                                     F.count_distinct("file_name").alias("files"))


# ---------------------------------------------------------------- reference SQL (DuckDB) for checking

KEY_CARDINALITY_SQL = """
WITH c AS (
  SELECT 'database_name' AS column_name, COUNT(DISTINCT database_name) AS distinct_values, COUNT(*) AS total_rows FROM query_log
  UNION ALL SELECT 'query_type', COUNT(DISTINCT query_type), COUNT(*) FROM query_log
  UNION ALL SELECT 'user_name', COUNT(DISTINCT user_name), COUNT(*) FROM query_log
  UNION ALL SELECT 'warehouse_name', COUNT(DISTINCT warehouse_name), COUNT(*) FROM query_log
  UNION ALL SELECT 'warehouse_size', COUNT(DISTINCT warehouse_size), COUNT(*) FROM query_log
  UNION ALL SELECT 'execution_status', COUNT(DISTINCT execution_status), COUNT(*) FROM query_log)
SELECT column_name, distinct_values, total_rows, distinct_values / total_rows AS ratio,
       CAST(row_number() OVER (ORDER BY distinct_values / total_rows, column_name) AS INTEGER) AS rank
FROM c
"""

LOAD_HISTOGRAM_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_day, COUNT(*) AS rows, COUNT(DISTINCT file_name) AS files,
       COUNT(*) FILTER (WHERE date_diff('day', CAST(try_strptime(substr(file_name, 10, 8), '%Y%m%d') AS DATE),
                                        CAST(loaded_at AS DATE)) >= 2) AS late_rows
FROM intent_feed GROUP BY 1
"""

EXTERNAL_VIEW_DAY_SQL = """
SELECT topic, COUNT(*) AS rows, COUNT(DISTINCT sha256_lc_hem) AS distinct_hashes, COUNT(DISTINCT file_name) AS files
FROM intent_feed WHERE substr(file_name, 10, 8) = '20240315' GROUP BY topic
"""

HASH_INDEX_SQL = """
SELECT sha256_lc_hem, file_name, COUNT(*) AS rows FROM intent_feed WHERE sha256_lc_hem IS NOT NULL GROUP BY 1, 2
"""

# clustering of customer blocks on market segment, by brute force over block ranges:
# overlaps count the other blocks whose range meets a block's range; depth is the
# most blocks covering one value inside the range
CUSTOMER_SEGMENT_DEPTH_SQL = """
WITH b AS (
    SELECT floor((c_custkey - 1) / 1000) AS blk, min(c_mktsegment) AS lo, max(c_mktsegment) AS hi
    FROM customer WHERE c_mktsegment IS NOT NULL GROUP BY 1),
v AS (SELECT lo AS v FROM b UNION SELECT hi FROM b),
d AS (SELECT v.v, count(*) AS depth FROM v JOIN b ON b.lo <= v.v AND v.v <= b.hi GROUP BY v.v),
per AS (
    SELECT b.blk, b.lo, b.hi,
           (SELECT count(*) FROM b b2 WHERE b2.blk <> b.blk AND b2.lo <= b.hi AND b2.hi >= b.lo) AS met,
           (SELECT max(depth) FROM d WHERE d.v BETWEEN b.lo AND b.hi) AS depth
    FROM b)
SELECT count(*) AS total_blocks, count(*) FILTER (WHERE lo = hi) AS constant_blocks,
       avg(met) AS average_overlaps, avg(depth) AS average_depth
FROM per
"""
