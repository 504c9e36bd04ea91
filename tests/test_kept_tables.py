"""Tables kept current from changes equal a full recompute; the rows are made up for the tests."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tests.helpers import rows, ts
from wharf.functions.text import csv_fields
from wharf.plans import contacts, deliveries, sales
from wharf.sources.external import ExternalTable
from wharf.sources.parts import PartTable
from wharf.streaming.outer_join import ORDER_SCHEMA, OrdersWithContacts, join_contacts

LINES = ("l_returnflag string, l_linestatus string, l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
         "l_shipdate timestamp_ntz")


def sale(rng):
    return (rng.choice(["A", "R", None]), rng.choice("OF"), float(rng.randrange(50)), rng.choice([None, rng.randrange(10**6) / 100]),
            rng.randrange(10) / 100, rng.randrange(8) / 100, rng.choice([None, ts(f"1998-0{rng.randrange(1, 9)}-01T00:00:00")]))


def test_pricing_summary_follows_changes(spark, scratch):
    rng = random.Random(3)
    frame = lambda data: spark.createDataFrame(data, LINES)
    kept = sales.kept_pricing_summary(frame([]), scratch)
    present = []
    for version in range(4):
        added, removed = [sale(rng) for _ in range(20)], rng.sample(present, len(present) // 2) if version < 3 else list(present)
        added = added if version < 3 else []
        for row in removed:
            present.remove(row)
        present += added
        kept.refresh(frame(added), frame(removed), version)
        kept.refresh(frame(added), frame(removed), version)  # repeated after a failure
        exact = lambda df: rows(df.select(*[F.round(c, 6) if t == "double" else c for c, t in df.dtypes]))
        full = sales.pricing_summary(frame(present).withColumn("l_shipdate", F.lit(ts("1998-01-01T00:00:00"))), dt.date(1999, 1, 1))
        ends = frame(present).groupBy("l_returnflag", "l_linestatus").agg(F.min("l_shipdate").alias("first_shipdate"), F.max("l_shipdate").alias("last_shipdate"))
        got = sales.pricing_columns(kept.table())
        assert exact(got.drop("first_shipdate", "last_shipdate")) == exact(full)
        assert rows(got.select(*ends.columns)) == rows(ends)


def test_outer_join_follows_both_sides(spark, scratch):
    rng = random.Random(4)
    job, orders, changes = OrdersWithContacts(spark, scratch, 4), [], []
    for version in range(4):
        new = [(rng.choice([None, *range(6)]), 10 * version + k, "O", "1-URGENT") for k in range(4)] if version != 1 else None
        some = [(100 * version + k, rng.randrange(8), rng.choice(["INSERT", "DELETE"]), rng.choice([None, f"n{k}"]), None, None, None, None,
                 ts(f"2024-03-{rng.randrange(1, 28):02d}T00:00:00")) for k in range(5)] if version != 2 else None
        frames = [None if data is None else spark.createDataFrame(data, s) for data, s in
                  ((new, ORDER_SCHEMA.replace("customer_id", "o_custkey")), (some, contacts.CHANGE_SCHEMA))]
        job.refresh(version, *frames)
        orders, changes = orders + (new or []), changes + (some or [])
        state = contacts.upsert_merge(contacts.empty_customer_table(spark), spark.createDataFrame(changes, contacts.CHANGE_SCHEMA))
        assert rows(job.table()) == rows(join_contacts(spark.createDataFrame(orders, ORDER_SCHEMA), state))


def test_deliveries_keep_latest_rows(spark, scratch):
    people = spark.createDataFrame([("a", "x", ts("2024-01-05T00:00:00")), ("a", "y", ts("2024-02-05T00:00:00")), ("a", "y", ts("2024-02-05T00:00:00")),
                                    ("b", None, ts("2024-02-07T00:00:00")), ("A", "z", ts("2024-04-01T00:00:00"))], "up_id string, v string, last_updated timestamp_ntz")
    got = rows(deliveries.merge_monthly(people, scratch))
    assert [r[:4] for r in got] == [(dt.date(2024, 1, 1), 1, 0, 1), (dt.date(2024, 2, 1), 1, 1, 2), (dt.date(2024, 4, 1), 1, 0, 3)]
    assert all(1 <= r[4] <= r[1] + r[2] for r in got)
    table = PartTable(spark, scratch, people.schema, "up_id")
    latest = [("A", "z", ts("2024-04-01T00:00:00")), ("a", "y", ts("2024-02-05T00:00:00")), ("b", None, ts("2024-02-07T00:00:00"))]
    assert rows(table.read()) == latest
    assert deliveries.merge_delivery(table, people)[:3] == (0, 3, 3) and rows(table.read()) == latest


def test_external_table_sees_registered_files_only(spark, scratch):
    table = ExternalTable(spark, f"{scratch}/stage", f"{scratch}/list", "json", "v string")

    def put(name, *values):
        folder = f"{scratch}/stage/file={name}"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/data.json", "w") as f:
            f.writelines(f'{{"v": "{v}"}}\n' for v in values)

    put("a%2Fb c%25.csv", "1", "2")
    put("old", "o")
    assert rows(table.read()) == []
    assert rows(table.refresh()) == [("a/b c%.csv", "REGISTERED_NEW"), ("old", "REGISTERED_NEW")]
    put("late", "9")
    assert rows(table.read()) == [("1", "a/b c%.csv"), ("2", "a/b c%.csv"), ("o", "old")]
    put("old", "o", "p")
    assert rows(table.refresh()) == [("a/b c%.csv", "UNCHANGED"), ("late", "REGISTERED_NEW"), ("old", "REGISTERED_UPDATE")]
    assert {s for _, s in rows(table.refresh())} == {"UNCHANGED"}
    assert rows(table.read(), "v") == [("1",), ("2",), ("9",), ("o",), ("p",)]


def test_long_quoted_lines_split_in_linear_time(spark):
    n = 100_000
    line = spark.range(1).select(F.array_join(F.array_repeat(F.lit('"a,b"'), n), ",").alias("line"))
    assert line.select(F.size(csv_fields("line"))).first()[0] == n
    odd = spark.createDataFrame([('"a,b",,c d,"",g',), ("",), ('x,"y"',)], "line string").select(csv_fields("line"))
    assert [r[0] for r in odd.collect()] == [["a,b", None, "c d", None, "g"], [None], ["x", "y"]]
