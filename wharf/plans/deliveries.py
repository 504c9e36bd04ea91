"""Periodic deliveries of person profiles, merged into one large profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.plans.audience import latest_profiles
from wharf.sources.parts import PartTable
from wharf.sources.tables import read_table
from wharf.sources.workspace import new_area

REPORT = "month date, inserted bigint, updated bigint, persons bigint, parts_rewritten bigint"


def merge_delivery(table: PartTable, delivery: DataFrame, version: int | None = None) -> tuple[int, int, int, int]:
    """Insert unknown persons and replace known ones, each by their latest row.

    Returns how many persons were inserted and updated, how many the table then holds and how many parts were
    rewritten. A delivery that the table took before under the same version changes nothing.
    """
    version = table.next_version() if version is None else version
    delivered = delivery.select("up_id").distinct().count()
    rewritten = table.merge_keys(delivery, lambda old, new: latest_profiles(old.unionByName(new)), version)
    before, after = (table.read(before=v).count() for v in (version, version + 1))
    return after - before, delivered - (after - before), after, rewritten


def merge_monthly(people: DataFrame, path: str, parts: int = 32) -> DataFrame:
    """Merge the profiles month by month of their last update; one report row for each delivery."""
    table = PartTable(people.sparkSession, path, people.schema, "up_id", parts)
    month = F.trunc("last_updated", "month")
    months = sorted(r[0] for r in people.select(month).distinct().collect())
    report = [(m, *merge_delivery(table, people.filter(month == F.lit(m)))) for m in months]
    return people.sparkSession.createDataFrame(report, REPORT)


def run_people_delivery_merge(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge all deliveries into a profile table, a new one unless a path is given."""
    return merge_monthly(read_table(spark, tables_dir, "people"), table_path or new_area(spark, "profiles"))


DELIVERY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT up_id, date_trunc('month', last_updated) AS month FROM people),
     f AS (SELECT up_id, month, month = min(month) OVER (PARTITION BY up_id) AS first FROM d)
SELECT CAST(month AS DATE) AS month, COUNT(*) FILTER (first) AS inserted, COUNT(*) FILTER (NOT first) AS updated,
       CAST(SUM(COUNT(*) FILTER (first)) OVER (ORDER BY month) AS BIGINT) AS persons
FROM f GROUP BY month
"""
