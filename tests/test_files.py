import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from helpers import d, rows
from wharf.functions.arrays import position0
from wharf.functions.dates import boundaries_between, epoch_to_timestamp
from wharf.functions.text import clean_numeric, tokens, whole_match
from wharf.functions.udf import register_sql_function
from wharf.operators.mutate import delete_where, insert_rows, update_where
from wharf.sources import files as S


def write(path, name, text, gz=False):
    os.makedirs(path, exist_ok=True)
    full = os.path.join(path, name)
    if gz:
        with gzip.open(full, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(full, "w", encoding="utf-8") as f:
            f.write(text)
    return full


def test_csv_scan_tokens_and_gzip(spark, scratch):
    # made-up staged files
    stage = os.path.join(scratch, "stage")
    write(stage, "a.csv", 'x,1,NULL\n"q, r",2,\\N\n')
    write(stage, "b.csv.gz", "y,3,ok\n", gz=True)
    fmt = S.CsvFormat(null_tokens=("NULL", "\\N"))
    df = S.csv_scan(spark, stage, fmt, 3)
    assert rows(df, "c1", "c2", "c3", "file_name") == [("q, r", "2", None, "a.csv"), ("x", "1", None, "a.csv"),
                                                       ("y", "3", "ok", "b.csv.gz")]


def test_read_lines_numbers_per_file_and_pattern(spark, scratch):
    stage = os.path.join(scratch, "lines")
    write(stage, "e1.csv", "a\nb\nc")  # no final newline
    write(stage, "e2.csv", "d\ne\n")
    write(stage, "other.txt", "z\n")
    got = rows(S.read_lines(spark, stage, pattern=r".*/e\d\.csv"), "file_name", "line_no", "line")
    assert got == [("e1.csv", 1, "a"), ("e1.csv", 2, "b"), ("e1.csv", 3, "c"), ("e2.csv", 1, "d"), ("e2.csv", 2, "e")]


def test_manifest_and_refresh(spark, scratch):
    stage = os.path.join(scratch, "m")
    write(stage, "a.csv", "1\n")
    write(stage, "b.csv", "2\n")
    first = S.binary_manifest(spark, stage)
    old = spark.createDataFrame(first.collect(), first.schema)
    write(stage, "b.csv", "22\n")
    write(stage, "c.csv", "3\n")
    os.remove(os.path.join(stage, "a.csv"))
    new = S.binary_manifest(spark, stage)
    got = {os.path.basename(r["path"]): r["status"] for r in S.external_refresh(old, new).collect()}
    assert got == {"a.csv": "REMOVED", "b.csv": "CHANGED", "c.csv": "ADDED"}


def test_unload_then_load_is_identity(spark, scratch):
    df = spark.createDataFrame([(1, " padded ", d("2024-03-01")), (2, "", None), (3, None, d("2024-03-02")),
                                (4, 'quote " and, comma', d("2024-03-03"))], "id int, s string, day date")
    out = os.path.join(scratch, "csv")
    S.unload_csv(df, out, single_file=True)
    back = spark.read.options(header="true", nullValue="\u0000", ignoreLeadingWhiteSpace="false",
                              ignoreTrailingWhiteSpace="false").schema("id int, s string, day date").csv(out)
    assert rows(back) == rows(df)
    S.unload_json(df, os.path.join(scratch, "json"))
    assert rows(spark.read.schema("id int, s string, day date").json(os.path.join(scratch, "json"))) == rows(df)
    S.unload_parquet(df, os.path.join(scratch, "pq"), ["day"])
    assert rows(S.parquet_scan(spark, os.path.join(scratch, "pq"), ["id", "s", "day"])) == rows(df)


def test_json_and_xml_scans_and_inference(spark, scratch):
    j = os.path.join(scratch, "j")
    write(j, "docs.json", '[{"a": 1, "b": {"c": "x"}}, {"a": 2}]')
    docs = S.json_scan(spark, j, outer_array=True)
    assert rows(docs.selectExpr("variant_get(doc, '$.a', 'int')", "variant_get(doc, '$.b.c', 'string')")) == [(1, "x"), (2, None)]
    x = os.path.join(scratch, "x")
    write(x, "n.xml", "<root><row id='1'><v>a</v></row><row id='2'><v>b</v></row></root>")
    assert rows(S.xml_scan(spark, x, "row"), "_id", "v") == [(1, "a"), (2, "b")]
    c = os.path.join(scratch, "c")
    write(c, "t.csv", "n,when\n1,2024-03-01\n2,2024-03-02\n")
    inferred = {r[0]: r[1] for r in S.infer_schema(spark, c, "csv", {"header": "true"}).collect()}
    assert inferred == {"n": "int", "when": "date"}


def test_path_dates_and_selection(spark):
    df = spark.createDataFrame([("s3/x/dt=20240305/f1.csv",), ("s3/x/dt=2024030/f2.csv",), ("other/f3.csv",)], "p string")
    got = rows(df.select("p", S.path_date(F.col("p"), r"dt=(\d{8})/")))
    assert got == [("other/f3.csv", None), ("s3/x/dt=2024030/f2.csv", None), ("s3/x/dt=20240305/f1.csv", d("2024-03-05"))]
    assert rows(S.select_files(df, pattern=r"s3/.*\.csv", col="p")) == [("s3/x/dt=2024030/f2.csv",), ("s3/x/dt=20240305/f1.csv",)]
    assert S.select_files(df, pattern=r"f1", col="p").count() == 0


def test_scalar_helpers(spark):
    df = spark.createDataFrame([('"$1,234.50"', "a,,b;c", "1710000000000"), ("2.33 %", None, "x")], "n string, t string, e string")
    got = rows(df.select(clean_numeric(F.col("n")), tokens(F.col("t"), ",;"), epoch_to_timestamp("e", 3)))
    assert got == [(2.33, None, None), (1234.5, ["a", "b", "c"], dt.datetime(2024, 3, 9, 16, 0))]
    t = spark.createDataFrame([(dt.datetime(2024, 3, 1, 10, 59), dt.datetime(2024, 3, 1, 11, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert t.select(boundaries_between("hour", "a", "b")).first()[0] == 1
    a = spark.createDataFrame([(["x", "y"],)], "a array<string>")
    assert a.select(position0(F.col("a"), F.lit("y")), position0(F.col("a"), F.lit("z"))).first() == (1, None)
    assert spark.createDataFrame([("abc",)], "s string").select(whole_match(F.col("s"), "b"), whole_match(F.col("s"), "a.c")).first() == (False, True)


def test_insert_update_delete(spark):
    target = spark.createDataFrame([(1, "a", 10)], "id int, name string, fee int")
    new = spark.createDataFrame([(2, "b")], "id int, name string")
    out = insert_rows(target, new, {"fee": F.lit(0)}, not_null=["id"])
    assert rows(out) == [(1, "a", 10), (2, "b", 0)]
    bad = spark.createDataFrame([(None, "c")], "id int, name string")
    import pytest
    with pytest.raises(Exception):
        insert_rows(target, bad, not_null=["id"]).collect()
    upd = update_where(out, {"fee": F.col("fee") + 17, "name": F.upper("name")}, F.col("id") == 1)
    assert rows(upd) == [(1, "A", 27), (2, "b", 0)]
    assert rows(delete_where(upd, F.col("name") == F.lit(None))) == rows(upd)


def test_sql_function(spark):
    register_sql_function(spark, "mask_prefix", [("s", "string"), ("n", "int")], "string", "substring(s, 1, n)")
    assert spark.sql("SELECT mask_prefix('abcdef', 2) AS m").first()["m"] == "ab"
