"""Order-line analytics over the TPC-H style tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.plans.layout import build_lookup_index, lookup, write_lookup_index
from wharf.sources.storage import partition_values
from wharf.sources.tables import read_table
from wharf.sources.workspace import new_area, write_and_read
from wharf.streaming.summary import Summary


def pricing_summary(lineitem: DataFrame, cutoff: dt.date) -> DataFrame:
    """Quantities, prices, discounts and counts per return flag and line status for lines shipped by ``cutoff``."""
    disc_price = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    return (lineitem.where(F.to_date("l_shipdate") <= F.lit(cutoff))
            .groupBy("l_returnflag", "l_linestatus")
            .agg(F.sum("l_quantity").alias("sum_qty"), F.sum("l_extendedprice").alias("sum_base_price"),
                 F.sum(disc_price).alias("sum_disc_price"), F.sum(disc_price * (1 + F.col("l_tax"))).alias("sum_charge"),
                 F.avg("l_quantity").alias("avg_qty"), F.avg("l_extendedprice").alias("avg_price"),
                 F.avg("l_discount").alias("avg_disc"), F.count(F.lit(1)).alias("count_order")))


def run_pricing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["l_returnflag", "l_linestatus", "l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_shipdate"]
    return pricing_summary(read_table(spark, tables_dir, "lineitem", cols), dt.date(1998, 12, 1) - dt.timedelta(days=90))


def kept_pricing_summary(lineitem: DataFrame, path: str) -> Summary:
    """The pricing summary as a stored table that changes of the lines keep current."""
    disc_price = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    measures = {"qty": F.col("l_quantity"), "base_price": F.col("l_extendedprice"), "disc_price": disc_price,
                "charge": disc_price * (1 + F.col("l_tax")), "disc": F.col("l_discount")}
    return Summary(lineitem, path, ["l_returnflag", "l_linestatus"], measures, "l_shipdate")


def pricing_columns(summary: DataFrame) -> DataFrame:
    return summary.select("l_returnflag", "l_linestatus", "sum_qty", "sum_base_price", "sum_disc_price", "sum_charge", "avg_qty",
                          F.col("avg_base_price").alias("avg_price"), "avg_disc", F.col("count").alias("count_order"),
                          F.col("first").alias("first_shipdate"), F.col("last").alias("last_shipdate"))


PRICING_SUMMARY_SQL = """
SELECT l_returnflag, l_linestatus,
       SUM(l_quantity) AS sum_qty, SUM(l_extendedprice) AS sum_base_price,
       SUM(l_extendedprice * (1 - l_discount)) AS sum_disc_price,
       SUM(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS sum_charge,
       AVG(l_quantity) AS avg_qty, AVG(l_extendedprice) AS avg_price, AVG(l_discount) AS avg_disc,
       COUNT(*) AS count_order
FROM lineitem
WHERE CAST(l_shipdate AS DATE) <= DATE '1998-09-02'
GROUP BY l_returnflag, l_linestatus
"""


def order_lines(lineitem: DataFrame, order: int) -> DataFrame:
    """Lines of one order, found by a scan of a table with a file per ship month and through an index of its files.

    Each line comes once per access path, with the files that the path reads.
    """
    spark = lineitem.sparkSession
    month = F.coalesce(F.date_format("l_shipdate", "'m'yyyyMM"), F.lit("none"))
    path = new_area(spark, "lineitem_months")
    table = write_and_read(lineitem.withColumn("ship_month", month).repartition("ship_month"), path, ["ship_month"])
    index = write_lookup_index(build_lookup_index(table, "l_orderkey", "ship_month"), "l_orderkey", new_area(spark, "order_index"))
    total = len(partition_values(spark, path, "ship_month"))
    listed = index.where(F.col("l_orderkey") == order).count()

    def found(rows: DataFrame, access_path: str, files: int) -> DataFrame:
        return rows.select(F.lit(access_path).alias("access_path"), *lineitem.columns, F.lit(total).cast("long").alias("files_total"),
                           F.lit(files).cast("long").alias("files_read"))

    return found(table.where(F.col("l_orderkey") == order), "SCAN", total).unionByName(
        found(lookup(index, table, "l_orderkey", order, "ship_month"), "INDEX", listed))


def run_lineitem_point_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_lines(read_table(spark, tables_dir, "lineitem"), 42)


ORDER_LINES_SQL = """
WITH t AS (SELECT *, strftime(l_shipdate, '%Y%m') AS m FROM lineitem),
     n AS (SELECT COUNT(DISTINCT COALESCE(m, '')) AS files, COUNT(DISTINCT CASE WHEN l_orderkey = 42 THEN COALESCE(m, '') END) AS listed FROM t)
SELECT p.access_path, t.* EXCLUDE (m), n.files, CASE p.access_path WHEN 'SCAN' THEN n.files ELSE n.listed END
FROM t, n, (VALUES ('SCAN'), ('INDEX')) p(access_path) WHERE l_orderkey = 42
"""
