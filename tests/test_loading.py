import pytest

from helpers import  ts
from wharf.sources.stage import file_manifest

STAGE = "file_name string, line_no bigint, line string, last_modified timestamp_ntz"


def stage_rows():
    # made-up staged employee files; one good, one with bad rows, one copy of the first
    good = ["Ann,Lee,ann@x.test,\"1 Main St, Apt 2\",Springfield,4/13/2017",
            "Bé,Öz,be@x.test,2 Oak St,Fairview,2016-02-29",
            "Cy,,cy@x.test,3 Elm St,,12/01/2020"]
    bad = ["Dee,Ray,dee@x.test,4 Pine St,Riverton,not a date",
           "Eve,Stone,eve@x.test,5 Ash St",
           "Fay,Moss,fay@x.test,6 Fir St,Lakeside,2/30/2019,extra",
           "Gus,Hart,gus@x.test,7 Yew St,Hill,2019-02-30",
           "Hal,Ames,hal@x.test,8 Bay St,Glen,",
           "Ivy,Lane,ivy@x.test,9 Oak St,Glen,1/2/2021"]
    out = []
    for name, lines, t in (("stage/employees/a.csv", good, "2024-03-01 00:00:00"),
                           ("stage/employees/b.csv.gz", bad, "2024-03-02 00:00:00"),
                           ("stage/employees/copy_a.csv", good, "2024-03-03 00:00:00"),
                           ("stage/books/x.json", ['{"a": 1}'], "2024-03-01 00:00:00")):
        out += [(name, i + 1, line, ts(t)) for i, line in enumerate(lines)]
    return out


def test_manifest_hash_is_of_content(spark):
    import hashlib
    st = spark.createDataFrame(stage_rows(), STAGE)
    man = {r["file_name"]: r for r in file_manifest(st).collect()}
    text = "".join(r[2] + "\n" for r in stage_rows() if r[0] == "stage/employees/a.csv")
    assert man["stage/employees/a.csv"]["md5"] == hashlib.md5(text.encode()).hexdigest()
    assert man["stage/employees/a.csv"]["size_bytes"] == len(text.encode())
    assert man["stage/employees/a.csv"]["md5"] == man["stage/employees/copy_a.csv"]["md5"]


def test_manifest_digest_spans_batches_and_shuffled_input(spark):
    import datetime as dt
    import hashlib
    import random
    # made-up files: 3 files of 25 lines with non-ASCII text and an empty line, handed over out of order
    mod = dt.datetime(2024, 1, 1)
    data = [(f"stage/x/f{f}.csv", i, "" if i == 7 else f"r{i},\u00e9t\u00e9,{f}", mod + dt.timedelta(minutes=i))
            for f in range(3) for i in range(1, 26)]
    random.Random(3).shuffle(data)
    st = spark.createDataFrame(data, STAGE).repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        man = {r["file_name"]: r for r in file_manifest(st).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for f in range(3):
        text = "".join(r[2] + "\n" for r in sorted(r for r in data if r[0] == f"stage/x/f{f}.csv"))
        got = man[f"stage/x/f{f}.csv"]
        assert got["md5"] == hashlib.md5(text.encode("utf-8")).hexdigest()
        assert (got["line_count"], got["size_bytes"]) == (25, len(text.encode("utf-8")))
        assert got["last_modified"] == mod + dt.timedelta(minutes=25)
