"""Links within families: groups of documents that lists of shared values bring together.

Near copies of one text share many values, so each of them would meet each other once per value. Instead, every
list names its most connected member, and all lists with the same one form a family, in which a document appears once.
A family is compared in blocks of bounded size. One that needs several is first compared with a few of its members that
go to every block; only documents that these don't connect are then compared with the whole family. A family of
copies thus costs time in proportion to its size, while no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.sources.workspace import new_area, write_and_read

#: Values of all documents in a block, and the family members that go to every block.
BLOCK, HUBS = 1 << 18, 8

#: Takes texts and the positions of those to compare with all; returns links that connect what such links connect.
Connect = Callable[[list[str], list[int]], list[tuple[int, int]]]


def groups(size: int, links: list[tuple[int, int]]) -> np.ndarray:
    """Group number of each of ``size`` members under the links."""
    group = np.arange(size)
    for x, y in links:
        group[group == group[y]] = group[x]
    return group


def families(lists: DataFrame) -> DataFrame:
    """(family, node, n, weight) of lists (value, node, n): each member once, with the number of lists that hold it."""
    lists = lists.join(lists.groupBy("node").agg(F.count("*").alias("weight")), "node")
    centre = lists.groupBy("value").agg(F.max(F.struct("weight", F.col("node").alias("family"))).alias("top"))
    members = lists.join(centre.select("value", "top.family"), "value")
    return members.groupBy("family", "node").agg(F.max("n").alias("n"), F.max("weight").alias("weight"))


def in_blocks(members: DataFrame) -> DataFrame:
    """(family, row, column, node, needed): one block for a small family; several with the same hubs in each for a large one."""
    size = members.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("columns"), F.count("*").alias("members"))
    members = members.join(size.filter("members > 1"), "family")
    part = F.when(F.col("family") == F.col("node"), -1).otherwise(F.pmod(F.xxhash64("node"), F.lit(HUBS - 1)))
    hubs = members.filter("columns > 1").groupBy("family", "columns", part.alias("part")).agg(F.max(F.struct("weight", "node")).alias("top"))
    hubs = hubs.select("family", F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"), "top.node")
    own = members.select("family", F.pmod(F.xxhash64("node"), F.col("columns")).cast("int").alias("column"), "node")
    return own.unionByName(hubs).distinct().select("family", F.lit(0).alias("row"), "column", "node", F.lit(True).alias("needed"))


def against_all(open_members: DataFrame, members: DataFrame) -> DataFrame:
    """Blocks in which every open member meets all members of its family."""
    rows = open_members.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("rows"))
    size = members.join(rows.select("family"), "family", "left_semi").groupBy("family").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("columns")).join(rows, "family")
    row, column = (F.pmod(F.xxhash64("node"), F.col(c)).cast("int") for c in ("rows", "columns"))
    needed = open_members.join(size, "family").select("family", row.alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"), "node", F.lit(True).alias("needed"))
    others = members.join(size, "family").select("family", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), column.alias("column"), "node", F.lit(False).alias("needed"))
    return needed.unionByName(others).groupBy("family", "row", "column", "node").agg(F.max("needed").alias("needed"))


def compare(blocks: DataFrame, texts: DataFrame, connect: Connect) -> DataFrame:
    """(family, a, b) for links found in the blocks, and (family, node, NULL) for members not connected to the family's own node."""

    def links(table: pa.Table) -> pa.Table:
        family, nodes = table["family"][0].as_py(), table["node"].to_pylist()
        found = connect(table["text"].to_pylist(), np.flatnonzero(table["needed"].to_numpy()).tolist())
        a, b = [nodes[x] for x, _ in found], [nodes[y] for _, y in found]
        if family in nodes:
            group = groups(len(nodes), found)
            alone = [nodes[i] for i in np.flatnonzero(group != group[nodes.index(family)])]
            a, b = a + alone, b + [None] * len(alone)
        return pa.table({"family": pa.array([family] * len(a), pa.int64()), "a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return blocks.join(texts, "node").groupBy("family", "row", "column").applyInArrow(links, "family long, a long, b long")


def family_links(lists: DataFrame, texts: Callable[[DataFrame], DataFrame], connect: Connect) -> DataFrame:
    """Links (a, b) that connect all similar documents which share a value.

    ``lists`` holds (value, node, n), a row for each document and value, with ``n`` values in the whole document;
    ``texts`` gives (node, text) for a table of nodes.
    """
    spark = lists.sparkSession
    members = write_and_read(families(lists), new_area(spark, "families"))
    known = write_and_read(texts(members.select("node").distinct()), new_area(spark, "family-texts"))
    found = write_and_read(compare(in_blocks(members), known, connect), new_area(spark, "family-links"))
    large = members.groupBy("family").agg(F.sum("n").alias("size")).filter(F.col("size") > BLOCK)
    unsettled = found.filter("b IS NULL").join(large, "family", "left_semi").select("family", F.col("a").alias("node"))
    unsettled = unsettled.distinct().join(members, ["family", "node"])
    rest = compare(against_all(unsettled, members), known, connect)
    return found.filter("b IS NOT NULL").select("a", "b").unionByName(rest.filter("b IS NOT NULL").select("a", "b"))
