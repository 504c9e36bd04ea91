import pandas as pd
from pyspark.sql import functions as F

from helpers import rows
from wharf.functions.hashing import row_fingerprint, sample_uniform
from wharf.functions.text import object_construct
from wharf.functions.udf import table_function, vectorized
from wharf.operators.sql import run_sql


def test_fingerprint_keeps_nulls_apart(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None), (None, "a", "b"), ("a", None, "b")], "x string, y string, z string")
    fps = [r[0] for r in df.select(row_fingerprint("x", "y", "z")).collect()]
    assert len(set(fps)) == 3 and fps[0] == fps[3]


def test_object_construct_and_sql_params(spark):
    df = spark.createDataFrame([(1, None), (2, "b")], "id int, v string")
    assert [r[0] for r in df.orderBy("id").select(object_construct(["id", "v"])).collect()] == ['{"id":1}', '{"id":2,"v":"b"}']
    assert [r[0] for r in df.orderBy("id").select(object_construct(["id", "v"], keep_nulls=True)).collect()][0] == '{"id":1,"v":null}'
    out = run_sql(spark, "SELECT id FROM IDENTIFIER(:t) WHERE id >= :lo", {"tbl_x": df}, {"t": "tbl_x", "lo": 2})
    assert rows(out) == [(2,)]


def test_vectorized_and_table_functions(spark):
    plus = vectorized(lambda s: s + 1, "long")
    assert rows(spark.range(3).select(plus("id"))) == [(1,), (2,), (3,)]

    class Split:
        def eval(self, text: str):
            for i, part in enumerate(text.split(",")):
                yield part, i

    split = table_function(Split, "part string, pos int")
    assert rows(split(F.lit("a,b"))) == [("a", 0), ("b", 1)]


def test_sample_uniform_is_repeatable_and_uniform(spark):
    df = spark.range(4000).select(F.concat(F.lit("file-"), F.col("id").cast("string")).alias("k"))
    a = [r[0] for r in df.select(sample_uniform(42, F.col("k"))).collect()]
    b = [r[0] for r in df.select(sample_uniform(42, F.col("k"))).collect()]
    c = [r[0] for r in df.select(sample_uniform(7, F.col("k"))).collect()]
    assert a == b and a != c
    assert all(0.0 <= x < 1.0 for x in a)
    assert abs(sum(a) / len(a) - 0.5) < 0.02
    assert abs(sum(x < 0.1 for x in a) - 400) <= 4 * (0.09 * 4000) ** 0.5
