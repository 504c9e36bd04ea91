"""SQL over DataFrames with bound parameters: dashboard filters and dynamic table names."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, views: Mapping[str, DataFrame] | None = None,
            args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run SQL with named parameters (``:name``) over DataFrames registered as temporary views.

    Values are bound, never pasted into the text; a table name chosen at run
    time goes through ``IDENTIFIER(:name)``.
    """
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args or {}))
