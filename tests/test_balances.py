"""Daily balances and past states against a replay of the whole log, on changes made up for the tests."""

import datetime as dt
import random

from tests.helpers import rows
from wharf.plans import balances
from wharf.plans.contacts import ATTRS, CHANGE_SCHEMA

START = dt.datetime(2024, 3, 1)


def history(seed, n=400, days=24):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        op = rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
        values = [None] * 5 if op == "DELETE" else [rng.choice(["a", "b", None]), "x", "e", None, "s"]
        day = rng.choice([d for d in range(days) if d % 5 != 3])
        out.append((i, rng.randrange(40), op, *values, START + dt.timedelta(days=day, hours=rng.choice([0, 5, 23]))))
    return out


def replay(changes, end):
    state = {}
    for c in sorted((c for c in changes if c[-1] < end), key=lambda c: (c[-1], c[0])):
        state[c[1]] = c[3:8] if c[2] != "DELETE" else None
    return {k: v for k, v in state.items() if v is not None}


def test_balance_and_past_states_equal_a_replay(spark, scratch):
    changes = history(1)
    df = spark.createDataFrame(changes, CHANGE_SCHEMA)
    want, before = [], {}
    for day in range((max(c[-1] for c in changes) - START).days + 1):
        now = replay(changes, START + dt.timedelta(days=day + 1))
        want.append(((START + dt.timedelta(days=day)).date(), len(now), len(now.keys() - before.keys()), len(before.keys() - now.keys()),
                     sum(now[k] != before[k] for k in now.keys() & before.keys())))
        before = now
    assert rows(balances.daily_balance(df, f"{scratch}/states")) == want
    for day in (0, 6, 7, 17, 40):
        end = START + dt.timedelta(days=day + 1)
        got = balances.state_on(df, f"{scratch}/states", (START + dt.timedelta(days=day)).date())
        assert {r.customer_id: tuple(r[a] for a in ATTRS) for r in got.collect()} == replay(changes, end)


def test_past_state_reads_only_later_changes(spark, scratch):
    changes = history(2)
    df = spark.createDataFrame(changes, CHANGE_SCHEMA)
    balances.store_states(df, f"{scratch}/states")
    # Changes before the stored state may be gone.
    later = df.where(df.update_time >= dt.datetime(2024, 3, 15))
    got = balances.state_on(later, f"{scratch}/states", dt.date(2024, 3, 18))
    assert {r.customer_id for r in got.collect()} == set(replay(changes, dt.datetime(2024, 3, 19)))


def test_no_changes(spark, scratch):
    assert balances.daily_balance(spark.createDataFrame([], CHANGE_SCHEMA), f"{scratch}/states").count() == 0
