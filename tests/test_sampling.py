"""First rows by group and global positions, compared with a plain sort."""

import random

from flowscope.operators import sampling


def test_first_rows_of_each_group(spark, monkeypatch):
    rng = random.Random(1)
    # Keys crowd in a few buckets, and some are equal.
    rows = [(i, rng.choice("aaab"), rng.choice([5, 6, 70_000, rng.getrandbits(31)])) for i in range(3000)] + [(9999, "c", 1)]
    quotas = {"a": 1700, "b": 10_000, "d": 4, "c": 0}
    df = spark.createDataFrame(rows, "flow_id long, family string, _key long").repartition(5)
    want = {i for g, n in quotas.items() for _, i in sorted((k, i) for i, f, k in rows if f == g)[:n]}
    for most in (sampling.MAX_GROUPS, 1):
        monkeypatch.setattr(sampling, "MAX_GROUPS", most)
        taken = sampling.take_first(df, ["family"], spark.createDataFrame(list(quotas.items()), "family string, quota long"))
        assert sorted(r.flow_id for r in taken.collect()) == sorted(want)


def test_positions_of_clustered_keys(spark):
    rng = random.Random(2)
    rows = [(rng.choice([7, 8, 10**15 + rng.randint(0, 9)]), i) for i in range(2000)]
    placed = sampling.global_order(spark.createDataFrame(rows, "flow_id long, pos long").repartition(4), "flow_id", "pos").collect()
    assert [(r.flow_id, r.pos) for r in sorted(placed, key=lambda r: r._order)] == sorted(rows)
    assert sorted(r._order for r in placed) == list(range(len(rows)))
