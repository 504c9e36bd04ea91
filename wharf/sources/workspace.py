"""Shared work area for tables that jobs write.

Written tables live under the folder that the cluster names in
``spark.checkpoint.dir``: it is shared by all executors and survives the loss of
any one of them, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


_CREATED: set[str] = set()


def new_area(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    path = f"{shared_root(spark)}/wharf/{name}-{uuid.uuid4().hex[:12]}"
    _CREATED.add(path)
    return path


def made_here(path: str) -> bool:
    """True when ``path`` lies inside a folder that this process created with :func:`new_area`."""
    p = path.rstrip("/")
    return any(p == a or p.startswith(a + "/") for a in _CREATED)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a result and read it back, which also cuts the lineage behind it."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
