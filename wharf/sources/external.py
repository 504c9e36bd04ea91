"""External tables: staged files queried in place, of which only registered ones are seen.

A stored list names the registered files with a hash of their content, and it alone decides what a read opens. Files
that arrive later stay invisible until a refresh, which also reports those whose content has changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.sources.files import binary_manifest
from wharf.streaming.tables import VersionedTable

FILES = "file_name string, path string, md5 string"


def file_of(path: Column, uri: bool = False) -> Column:
    """Name of a staged file from its path: a folder name escapes it, and a URI escapes the folder name again."""
    name = F.regexp_extract(path, "/file=([^/]*)/[^/]*$", 1)
    for _ in range(1 + uri):
        name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return name


class ExternalTable:
    """Files under ``stage``, each in a folder ``file=<name>`` of its own, read in a Spark format with a schema."""

    def __init__(self, spark: SparkSession, stage: str, list_path: str, fmt: str, schema: str):
        self.spark, self.stage, self.format, self.schema = spark, stage, fmt, schema
        self.files = VersionedTable(spark, list_path, FILES)

    def staged(self) -> DataFrame:
        """Files that now lie on the stage."""
        return binary_manifest(self.spark, self.stage).select(file_of(F.col("path")).alias("file_name"), "path", "md5")

    def refresh(self) -> DataFrame:
        """Register what lies on the stage. Returns each file's status: REGISTERED_NEW, REGISTERED_UPDATE, UNCHANGED or UNREGISTERED."""
        version = self.files.next_version()
        self.files.write(self.staged(), version)
        old = self.files.read_before(version).select("file_name", F.col("md5").alias("old"))
        new = self.files.read_before(version + 1).select("file_name", F.col("md5").alias("new"))
        status = (F.when(F.col("old").isNull(), "REGISTERED_NEW").when(F.col("new").isNull(), "UNREGISTERED")
                  .when(F.col("old") != F.col("new"), "REGISTERED_UPDATE").otherwise("UNCHANGED"))
        return old.join(new, "file_name", "full").select("file_name", status.alias("status"))

    def read(self) -> DataFrame:
        """Rows of the registered files with their file_name; no other file is opened."""
        paths = [r["path"] for r in self.files.latest().select("path").collect()]
        if not paths:
            return self.spark.createDataFrame([], f"{self.schema}, file_name string")
        rows = self.spark.read.schema(self.schema).format(self.format).load(paths)
        return rows.withColumn("file_name", file_of(F.col("_metadata.file_path"), uri=True))
