"""The n-gram join against comparing all pairs, on small texts made up for the tests."""

import random

import pytest

from wharf.llm import families, ngram_join

SCHEMA = "doc_id long, text string, n string, value string, node string, family string"


def words(rng, n, letters="abcdefghij"):
    return ["".join(rng.choice(letters) for _ in range(4)) for _ in range(n)]


def family(seed, members, length=60, most=12):
    """Copies of one text, each with up to ``most`` of its words replaced."""
    rng = random.Random(seed)
    text = words(rng, length)
    for _ in range(members):
        copy = list(text)
        for _ in range(rng.randrange(most)):
            copy[rng.randrange(length)] = words(rng, 1)[0]
        yield " ".join(copy)


def expected(rows):
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(rows)))
    for x, a in enumerate(sets):
        for y, b in enumerate(sets[:x]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[x] if g == group[y] else g for g in group]
    ids = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in set(group)}
    return sorted(((i, len(s), ids[g] if s else i) for (i, _), s, g in zip(rows, sets, group)), key=str)


def found(spark, rows):
    docs = spark.createDataFrame([(i, t, "n", "v", "x", "f") for i, t in rows], SCHEMA)
    return sorted((tuple(r) for r in ngram_join.linked_documents(docs).collect()), key=str)


def test_odd_rows(spark):
    base = next(family(1, 1))
    rows = [(5, base), (3, base), (3, base), (9, base.upper()), (1, None), (2, ""), (4, " \t\n"), (6, "one two"), (7, "One  two"), (8, "one two three four"),
            (None, base), (None, "some other text that stands alone"), (10, base + " " + " ".join(words(random.Random(2), 9))), (11, base + " tail")]
    assert found(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert found(spark, []) == []


@pytest.mark.parametrize("block", [300, families.BLOCK])
def test_large_families_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(families, "BLOCK", block)
    texts = [t for seed in range(3) for t in family(seed, 40)] + [" ".join(words(random.Random(9), 30))]
    rows = list(enumerate(texts))
    assert found(spark, rows) == expected(rows)


def test_least_overlap_is_exact():
    for n in range(1, 60):
        for m in range(1, 60):
            least = next((k for k in range(min(n, m) + 1) if 100 * k >= ngram_join.LEAST * (n + m - k)), min(n, m) + 1)
            assert min(ngram_join.least_overlap(n, m), min(n, m) + 1) == least
