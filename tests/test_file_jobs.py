"""Numbered records, exports of limited size, match rates and identity clusters on rows made up for the tests."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from wharf.plans import audience, records
from wharf.sources.files import read_lines

#: Made-up values that are hard to write in text files.
ODD = [None, "", " x ", 'say "hi"', "a,b", "two\nlines", "two\r\nlines", "carriage\rreturn", "back\\slash", '\\"', "é日本", "NULL", "\\N"]


def test_line_numbers_across_pieces(spark, scratch):
    for name, n in (("a.txt", 5000), ("b.txt", 3)):
        with open(os.path.join(scratch, name), "w") as f:
            f.writelines(f"{name} {i} {'x' * (i % 50)}\n" for i in range(1, n + 1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = read_lines(spark, scratch)
        assert spark.read.text(scratch).rdd.getNumPartitions() > 5
        got = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 5003 and all(r.line.split()[:2] == [r.file_name, str(r.line_no)] for r in got)


def test_records_keep_their_values_and_place(spark, scratch):
    data = [(i, text, i / 7) for i, text in enumerate(ODD)]
    df = spark.createDataFrame(random.Random(1).sample(data, len(data)), "k long, t string, x double")
    records.write_single_file(df, ["k"], f"{scratch}/one")
    assert len([f for f in os.listdir(f"{scratch}/one") if f.startswith("part")]) == 1
    assert sorted(map(tuple, records.numbered_records(spark, f"{scratch}/one", df.schema).collect())) == [(k + 1, k, t, x) for k, t, x in data]


def test_single_file_is_sorted_in_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(records, "new_area", lambda spark, name: f"{scratch}/{name}")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        records.write_single_file(spark.range(5000).orderBy(F.rand(1)), ["id"], f"{scratch}/one")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([f for f in os.listdir(f"{scratch}/sorted_rows") if f.startswith("part")]) > 1
    file, = [f for f in os.listdir(f"{scratch}/one") if f.startswith("part")]
    assert [json.loads(line)["id"] for line in open(f"{scratch}/one/{file}")] == list(range(5000))


def test_match_rates(spark):
    at = "Thu Mar 21 2024 01:07:24 GMT-0700 (Mountain Standard Time)"
    visits = spark.createDataFrame([("a", "c1", at, "u1"), ("a", "c1", at, "u1"), ("a", "c1", at, "u2"), ("a", "c2", f'"{at}"', "u1"), ("a", None, at, "u1"),
                                    ("a", "c1", "null", "u1"), ("b", None, at, "u1")], "account_id string, cookie_sync_id string, created_at string, url string")
    partner = spark.createDataFrame([("c1", "x@y.z", None), ("c1", None, "h"), ("c3", None, None)], "partner_uid string, email_address_1 string, sha256 string")
    people = spark.createDataFrame([("p1", "X@y.z ,q@r.s", None), ("p2", None, "h"), ("p2", None, "h")], "up_id string, personal_emails string, sha256_personal_email string")
    got = {(r.account_id, str(r.day)): tuple(r)[2:] for r in audience.match_rates(visits, partner, people).collect()}
    assert got == {("a", "2024-03-21"): (4, 2, 2, 1, 0.5), ("a", "None"): (1, 1, 1, 1, 1.0), ("b", "2024-03-21"): (1, 0, 0, 0, None)}


def test_person_clusters_equal_brute_force(spark):
    rng = random.Random(4)
    data = [(f"h{i}", [f"p{i:03}", f"p{i + 1:03}"]) for i in range(60)]  # one long chain
    data += [(f"g{rng.randrange(80)}", [rng.choice([None, f"q{rng.randrange(150)}"]) for _ in range(rng.randrange(4))]) for _ in range(150)]
    data += [(None, ["p001", "z1"]), ("shared", ["p001", "z2", "z3", "z4"]), ("none", None)]
    held = {}
    for h, ids in data:
        held.setdefault(h, set()).update(i for i in ids or [] if i)
    person = {i: i for ids in held.values() for i in ids}
    for _ in person:
        for h, ids in held.items():
            if h is not None and 1 < len(ids) <= 3:
                person.update(dict.fromkeys(ids, min(person[i] for i in ids)))
    sizes = list(person.values())
    got = audience.person_clusters(spark.createDataFrame(data, "sha256_lc_hem string, up_ids array<string>"))
    assert rows(got) == sorted((i, p, sizes.count(p)) for i, p in person.items())
