"""Repairs of conversations against trying out all edits; the turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from wharf.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, repeated string, audit string"


def cheapest(turns):
    """Least (cost, record) over all records of edits, found by trying out all of them up to a length."""
    best = None
    for n in range(2 * len(turns) + 3):
        for record in itertools.product("DIKR", repeat=n):
            if sum(e != "I" for e in record) != len(turns):
                continue
            left, roles, cost = iter(turns), "", 0
            for edit in record:
                want = "a" if roles.endswith("u") else "u"
                code = next(left) if edit != "I" else "i"
                if edit in "KR" and code == "-":
                    break
                cost += {"D": 3, "I": 2, "K": 0, "R": 2}[edit] + (edit in "KR" and code.isupper())
                roles += "" if edit == "D" else code.lower() if edit == "K" else want
            else:
                if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, "".join(record)) < best):
                    best = cost, "".join(record)
    return best


def test_lightest_repairs_equal_all_edits():
    rng = random.Random(1)
    for n in (0, 1, 2, 3):
        for turns in rng.sample([*itertools.product("suaxSUA-", repeat=n)], min(25, 8 ** n)):
            (cost, record, _), = conversations.lightest("".join(turns), ((0, 0, ""),), True).values()
            assert (cost, record) == cheapest(turns)


CHATS = {  # made up for the test
    1: [(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Hello!")],
    2: [(None, "user", "Hi?"), (0, "user", "Hi?"), (4, "assistant", "cut off"), (4, "assistant", None), (5, None, "Who?")],
    3: [(0, "assistant", "Yes.")],
    None: [(0, "user", " \n"), (1, "tool", "é 日本.\x0b")],
    4: [(k, random.Random(k).choice(["user", "assistant", "system"]), random.Random(k).choice(["a.", f"{k}", f"{k}!"])) for k in range(60)],
}


def repaired(spark, chats):
    rows = [(i, t, r, x, "r", "a") for i, chat in chats.items() for t, r, x in chat]
    got = conversations.repair(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(7,), (1,)], "conv_id long"))
    return {r["conv_id"]: tuple(r)[1:] for r in got.collect()}


def digest(*turns):
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_counts_and_repairs(spark):
    got = repaired(spark, CHATS)
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi?", "assistant:Hello!"))
    assert got[2] == (3, 1, 1, 1, 3, 10, "KDDKD", digest("user:Hi?", "assistant:cut off"))
    assert got[3] == (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Yes."))
    assert got[None] == (0, 1, 0, 0, 1, 6, "DD", digest())
    assert got[7] == (0, 0, 0, 0, 0, 0, "", digest())


def test_sections_change_nothing(spark, monkeypatch):
    whole = repaired(spark, CHATS)
    monkeypatch.setattr(conversations, "TURNS", 3)
    assert repaired(spark, CHATS) == whole


def test_empty_table(spark):
    assert conversations.repair(spark.createDataFrame([], SCHEMA)).count() == 0
