"""Tables in parts: merges touch only the parts of their keys and can be repeated."""

import glob
import os

from tests.helpers import rows, ts
from wharf.plans import contacts
from wharf.sources.parts import PartTable

SCHEMA = "k bigint, v string"


def replace_keys(old, new):
    return old.join(new, "k", "left_anti").unionByName(new)


def stamps(path):
    return {f: (os.path.getmtime(f), os.path.getsize(f)) for f in glob.glob(f"{path}/data/**/*.parquet", recursive=True)}


def test_merge_leaves_other_parts_alone(spark, scratch):
    table = PartTable(spark, scratch, SCHEMA, "k", 8)
    table.merge(spark.createDataFrame([(k, "old") for k in range(40)] + [(None, "n")], SCHEMA), replace_keys)
    before, files = stamps(scratch), table.files()
    batch = spark.createDataFrame([(3, "new"), (3, "new"), (100, "new")], SCHEMA)
    touched = table.parts_of(batch)
    assert table.merge(batch, replace_keys) == len(touched) <= 2
    assert stamps(scratch).items() >= before.items()
    assert {p: v for p, v in table.files().items() if p not in touched} == {p: v for p, v in files.items() if p not in touched}
    assert rows(table.read()) == rows(spark.createDataFrame(
        [(k, "old") for k in range(40) if k != 3] + [(3, "new")] * 2 + [(100, "new"), (None, "n")], SCHEMA))


def test_repeated_and_failed_merges(spark, scratch):
    table = PartTable(spark, scratch, SCHEMA, "k", 4)
    first = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    table.merge(first, lambda old, new: old.unionByName(new), 5)
    table.merge(first, lambda old, new: old.unionByName(new), 5)
    assert rows(table.read()) == [(1, "a"), (2, "b")]

    def fail(old, new):
        raise RuntimeError("lost")

    try:
        table.merge(first, fail, 6)
    except RuntimeError:
        pass
    assert table.versions() == [5]
    # a part that loses all its rows vanishes; the number of parts stays what the first version had
    PartTable(spark, scratch, SCHEMA, "k", 99).merge(first, lambda old, new: old.limit(0), 6)
    assert PartTable(spark, scratch, SCHEMA, "k", 99).parts == 4 and rows(table.read()) == [] and rows(table.read(before=6)) == [(1, "a"), (2, "b")]


def test_history_batches_in_any_order_equal_one_run(spark, scratch):
    changes = [(i, i % 5, ("INSERT", "UPDATE", "DELETE")[i % 3], f"f{i}", None, None, None, f"road {i}", ts(f"2024-03-{1 + i * 7 % 28:02d}T00:00:00"))
               for i in range(30)]
    whole = spark.createDataFrame(changes, contacts.CHANGE_SCHEMA)
    for derive in (contacts.scd2_history, contacts.versioned_rows):
        path = f"{scratch}/{derive.__name__}"
        for some in (changes[20:], changes[:12], changes[:25]):
            contacts.merge_into_history(spark.createDataFrame(some, contacts.CHANGE_SCHEMA), path, derive)
        assert rows(PartTable(spark, f"{path}/table", derive(whole).schema, "customer_id").read()) == rows(derive(whole))


def test_merge_by_keys_changes_only_rows_of_the_batch(spark, scratch):
    table = PartTable(spark, scratch, SCHEMA, "k", 4)
    table.merge_keys(spark.createDataFrame([(k, "old") for k in range(40)] + [(None, "n")], SCHEMA), replace_keys)
    seen = []

    def change(old, new):
        seen.extend(rows(old))
        return replace_keys(old, new)

    for version in (1, 1):
        assert table.merge_keys(spark.createDataFrame([(3, "new"), (100, "new")], SCHEMA), change, version) <= 2
    assert seen == [(3, "old")]
    assert rows(table.read()) == rows(spark.createDataFrame([(k, "old") for k in range(40) if k != 3] + [(3, "new"), (100, "new"), (None, "n")], SCHEMA))
