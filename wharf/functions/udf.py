"""User-defined functions: SQL functions usable in views, vectorized Python scalars and table functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def register_sql_function(spark: SparkSession, name: str, params: Sequence[tuple[str, str]], returns: str,
                          body: str) -> None:
    """A scalar SQL function (``CREATE TEMPORARY FUNCTION ... RETURN``), inlined into plans like any expression.

    Spark has no overloading, so variants with other argument lists need their own names.
    """
    args = ", ".join(f"{n} {t}" for n, t in params)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} RETURN {body}")


def vectorized(fn: Callable, return_type: str):
    """A scalar function over pandas Series, called on Arrow batches rather than row by row."""
    return F.pandas_udf(fn, return_type)


def table_function(cls, return_type: str):
    """A Python table function (one input row to many output rows), registered as a UDTF."""
    return F.udtf(cls, returnType=return_type)
