"""SimHash groups, compared with all pairs of fingerprints."""

import random

import numpy as np
import xxhash

import corpus_pipeline
from flowscope.llm import simhash
from flowscope.llm.components import connected_components


def plain_fingerprint(text, size=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance=2):
    label = {i: i for i, _ in prints}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i
    for i, a in prints:
        for j, b in prints:
            if (a ^ b).bit_count() <= distance:
                low, high = sorted((root(i), root(j)))
                label[high] = low
    return {i: root(i) for i, _ in prints}


def test_groups_of_texts(spark, odd_texts):
    prints = [(i, plain_fingerprint(t)) for i, t in odd_texts]
    want = groups(prints)
    found = simhash.near_duplicate_groups(spark.createDataFrame(odd_texts, "doc_id long, text string").repartition(3)).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(i, f"{f:016x}", want[i]) for i, f in prints}


def test_close_fingerprints_always_meet():
    rng = random.Random(1)
    pairs = []
    for _ in range(3000):
        a = rng.getrandbits(64)
        b = a
        for _ in range(rng.randint(0, 2)):
            b ^= 1 << rng.randrange(64)
        pairs.append((a, b))
    a, b = (np.array(x, np.uint64).view(np.int64) for x in zip(*pairs, strict=True))
    row, anchor, home = simhash.anchors(a)
    at_home = dict(zip(row[home].tolist(), anchor[home].tolist(), strict=True))
    row, anchor, _ = simhash.anchors(b)
    visited = set(zip(row.tolist(), anchor.tolist(), strict=True))
    assert len(at_home) == len(pairs)
    assert all((i, at_home[i]) in visited for i in range(len(pairs)))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, j) for j in range(101, 140)] + [(300, 200), (250, 300), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 1 for i in range(1, 61)} | {j: 100 for j in range(100, 140)} | {200: 200, 250: 200, 300: 200}
    assert found == want


def test_groups_of_close_fingerprints(spark, monkeypatch):
    """The smallest id may belong to any fingerprint of a group, the smallest one included."""
    prints = [(1, 0b0), (2, 0b11), (3, 0b1111), (9, 1 << 62), (8, 1 << 62 | 1), (7, 1 << 62 | 7), (20, 1 << 40), (21, 1 << 40), (30, (1 << 64) - 1), (29, (1 << 64) - 2)]
    frame = spark.createDataFrame([(i, f - (1 << 64) if f >> 63 else f) for i, f in prints], "id long, fp long")
    monkeypatch.setattr(simhash, "with_fingerprints", lambda *_: frame)
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(frame).collect()}
    assert found == groups(sorted(prints))


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_without_ids_link_like_others(spark):
    text = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(None, text), (None, "only rows without an id hold this text"), (7, text), (9, text), (None, None), (4, "")]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [
        ("4", "4"), ("7", "7"), ("9", "7"), ("None", "4"), ("None", "7"), ("None", "None")]
    assert simhash.near_duplicate_groups(spark.createDataFrame([(None, "a")], "doc_id long, text string")).first().component_id is None


def test_one_row_of_each_group_stays(spark):
    first, second, third = ("a story told only once", "words of another kind altogether", "something else with no id")
    rows = [(5, first), (5, first), (2, second), (2, first), (None, third), (None, third), (None, second), (7, "an id of its own")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string").repartition(3)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [(first, 2), ("an id of its own", 7), (third, None), (second, 2)]
