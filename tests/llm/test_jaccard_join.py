"""Groups by shared shingles, compared with all pairs of sets."""

import random

import numpy as np
import pytest

from flowscope.llm import jaccard_join


def shingles(text, size=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(rows, percent=85):
    """(id, set size, smallest id reached) by comparing all pairs."""
    sets, label = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and label[i] != label[j] and 100 * len(a & b) >= percent * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    low = {}
    for (doc, _), group in zip(rows, label, strict=True):
        low[group] = min((x for x in (doc, low.get(group)) if x is not None), default=None)
    return sorted(((doc, len(s), low[g]) for (doc, _), s, g in zip(rows, sets, label, strict=True)), key=str)


def found(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n long, row string").repartition(3)
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, **options).collect()), key=str)


@pytest.fixture(scope="module")
def families():
    """Made-up texts in families: each changes a few words of one text, so many pairs lie close to the limit."""
    rng = random.Random(3)
    rows = []
    for _ in range(12):
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([9, 30, 80, 200]))]
        for _ in range(rng.choice([2, 9, 25])):
            words = base[:]
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                words[rng.randrange(len(words))] = f"x{rng.randint(0, 99)}"
            rows.append((rng.getrandbits(40), " ".join(words[rng.randint(0, 2):])))
    return rows


def test_groups_equal_all_pairs(spark, odd_texts, families):
    rows = odd_texts + families
    assert found(spark, rows) == plain_groups(rows)


def test_groups_dealt_into_parts(spark, families, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_TEXTS", 4)
    monkeypatch.setattr(jaccard_join, "BROADCAST_ROWS", 1)
    assert found(spark, families) == plain_groups(families)


def test_repeated_and_null_ids(spark):
    same, other = "one two three four five six", "seven eight nine ten eleven"
    rows = [(5, same), (5, same), (5, other), (None, other), (None, "alone here"), (None, None), (9, same.upper()), (9, " \n")]
    assert found(spark, rows) == plain_groups(rows)


def test_empty_table(spark):
    assert found(spark, []) == []


def test_tree_misses_no_link():
    rng = np.random.default_rng(4)
    for size in (5, 60, 900):
        base = rng.integers(0, 2**63, (6, size), dtype=np.uint64)
        sets = []
        for i in range(150):
            s = base[i % 6].copy()
            s[rng.integers(0, size, rng.integers(0, size // 8 + 1))] = rng.integers(0, 2**63, dtype=np.uint64)
            sets.append(np.unique(s[rng.integers(0, 2):]))
        label = jaccard_join.linked_sets(sets, np.zeros(len(sets), int))
        want = np.arange(len(sets))
        for i in range(len(sets)):
            for j in range(i):
                common = len(np.intersect1d(sets[i], sets[j]))
                if 100 * common >= 85 * (len(sets[i]) + len(sets[j]) - common):
                    want[want == max(want[i], want[j])] = min(want[i], want[j])
        assert (label == want).all()
