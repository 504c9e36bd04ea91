"""Records of large delivered files, numbered by their place in the file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wharf.sources.files import read_lines
from wharf.sources.storage import child_files
from wharf.sources.tables import read_table
from wharf.sources.workspace import new_area

#: JSON lines keep line breaks, white space and NULLs apart; times are written to the microsecond.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_single_file(rows: DataFrame, order: list[str], path: str) -> None:
    """One text file with a JSON record per row, in order.

    Receivers that want one file make its writing one task. Many tasks sort the rows into parts before, so that
    task only strings the parts together and holds none of them.
    """
    record = F.to_json(F.struct(*rows.columns), JSON_OPTIONS).alias("value")
    spark, parts = rows.sparkSession, new_area(rows.sparkSession, "sorted_rows")
    rows.orderBy(*order).write.parquet(parts)
    files = sorted(f for f in child_files(spark, parts) if f.startswith("part-"))
    in_order = reduce(DataFrame.unionAll, [spark.read.schema(rows.schema).parquet(f"{parts}/{f}") for f in files])
    in_order.select(record).coalesce(1).write.text(path)


def numbered_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every record of a file with ``record_no``, its place from 1; the file is read in pieces."""
    lines = read_lines(spark, path)
    return lines.select(F.col("line_no").alias("record_no"), F.from_json("line", schema, JSON_OPTIONS).alias("r")).select("record_no", "r.*")


def run_order_file_record_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders as delivered in a single file by key, each with its place there."""
    orders = read_table(spark, tables_dir, "orders")
    path = new_area(spark, "order_file")
    write_single_file(orders, ["o_orderkey"], path)
    return numbered_records(spark, path, orders.schema)


ORDER_RECORDS_SQL = "SELECT row_number() OVER (ORDER BY o_orderkey) AS record_no, * FROM orders"
