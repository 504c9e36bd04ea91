"""Groups of ids that links connect, directly or through other ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.sources.workspace import new_area, write_and_read


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(id, smallest) for every id in ``links`` (a, b): the smallest id that a chain of links leads to.

    Every id points to the smallest one it knows of. In each pass it tells its neighbours, then
    follows its own pointer, so long chains take few passes. Each pass is a written table, which lost executors don't
    undo, and aggregation combines what a much linked id hears before it is shuffled.
    """
    spark = links.sparkSession
    area = new_area(spark, "clusters")
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).filter("a <> b").distinct()
    both = write_and_read(both, f"{area}/links")
    known = write_and_read(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("smallest")), f"{area}/0")
    turn = 0
    while True:
        turn += 1
        told = both.join(known.withColumnRenamed("id", "b"), "b").select(F.col("a").alias("id"), "smallest")
        # What an id hears also goes to the one it pointed to, so whole groups move at once.
        passed_on = told.join(known.select("id", F.col("smallest").alias("old")), "id").select(F.col("old").alias("id"), "smallest")
        heard = known.unionByName(told).unionByName(passed_on).groupBy("id").agg(F.min("smallest").alias("smallest"))
        ahead = heard.select(F.col("id").alias("smallest"), F.col("smallest").alias("next"))
        new = write_and_read(heard.join(ahead, "smallest").select("id", F.col("next").alias("smallest")), f"{area}/{turn}")
        if new.join(known, ["id", "smallest"], "left_anti").isEmpty():
            return new
        known = new
