"""Each job against its reference SQL, run by DuckDB over the same sf0.01 tables."""

import glob
import os

import duckdb
import pytest

from conftest import data_dir
from wharf.plans import layout as Y


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows_):
    out = [tuple(norm(x) for x in r) for r in rows_]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    for f in glob.glob(os.path.join(data_dir("sf0.01"), "*.parquet")):
        name = os.path.basename(f)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def test_substring_lookup_matches_reference_sql(spark, duck):
    df = Y.run_hem_substring_lookup(spark, data_dir("sf0.01"))
    got = bag(tuple(r) for r in df.drop("files_read").collect())
    assert got and got == bag(duck.execute(Y.HASH_PIECE_SQL).fetchall())
