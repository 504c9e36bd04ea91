"""The rule for boilerplate lines, counted plainly over small documents made up for the tests."""

import random
from collections import Counter, defaultdict

import numpy as np

from wharf.llm import boilerplate

SCHEMA = "doc_id long, text string, source string"
FOOTER = ["About nobody", "Terms of nothing", "Contact no one", "All rights reserved by nobody."]


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def cleaned(spark, rows):
    return {r.doc_id: r.text for r in boilerplate.without_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}


def expected(rows):
    """Site counts per line, then one vote for each group of equal surroundings of a line's blocks."""
    split = {i: [x for x in (y.strip(" ") for y in (t or "").split("\n")) if x] for i, t, _ in rows}
    sites = defaultdict(set)
    for i, _, source in rows:
        for line in split[i]:
            sites[line].add(source or "")
    wide = {line for line, s in sites.items() if len(s) >= boilerplate.MIN_SITES}
    seen = defaultdict(Counter)
    for i, t, _ in {t: (i, t, s) for i, t, s in rows}.values():
        lines = split[i]
        for at, line in enumerate(lines):
            low = high = at
            while line in wide and low > 0 and lines[low - 1] in wide:
                low -= 1
            while line in wide and high + 1 < len(lines) and lines[high + 1] in wide:
                high += 1
            rest = lines[:low] + lines[high + 1:]
            if line in wide and rest:
                around = boilerplate.surroundings(rest + [""])[-1][:3]
                seen[line][tuple(around.tolist())] += 1
    drop = set()
    for line, texts in seen.items():
        alike = [Counter() for _ in boilerplate.MIX]
        for text, n in texts.items():
            for k, least in enumerate(text):
                alike[k][least] += n
        votes = sum(n / max(alike[k][least] for k, least in enumerate(text)) for text, n in texts.items())
        if votes >= boilerplate.MIN_VOTES - 1e-6:
            drop.add(line)
    return {i: t if t is None else "\n".join(x for x in t.split("\n") if x.strip(" ") not in drop) for i, t, _ in rows}


def test_short_pages_lose_their_footer(spark):
    rng = random.Random(1)
    rows = [(i, "\n".join([words(rng, 15), *FOOTER]), f"s{i % 50}") for i in range(500)]
    assert cleaned(spark, rows) == {i: t.split("\n")[0] for i, t, _ in rows} == expected(rows)


def test_edited_copies_stay_whole(spark):
    rng = random.Random(2)
    lines = [words(rng, 12) for _ in range(12)]
    rows = []
    for i in range(400):
        copy = [line.split() for line in lines]
        for _ in range(4):
            rng.choice(copy)[rng.randrange(12)] = words(rng, 1)
        rows.append((i, "\n".join(" ".join(line) for line in copy), f"s{i % 30}"))
    assert cleaned(spark, rows) == {i: t for i, t, _ in rows} == expected(rows)


def test_mixed_documents_equal_the_plain_rule(spark):
    rng = random.Random(3)
    shared = [words(rng, 4) for _ in range(12)]
    rows = [(i, "\n".join(rng.choice([words(rng, 6), rng.choice(shared), "", "  ", rng.choice(shared)]) for _ in range(rng.randrange(1, 9))),
             rng.choice([None, *(f"s{k}" for k in range(14))])) for i in range(150)]
    rows += [(1000, None, "s1"), (1001, "", None), (1002, rows[0][1], "s2")]
    assert cleaned(spark, rows) == expected(rows)


def test_surroundings_of_a_single_line():
    assert (boilerplate.surroundings(["a b"]) == np.full((1, 6), boilerplate.NOTHING)).all()
