"""Block lists, breached logins and threshold searches on small tables with known results."""

import datetime as dt
import random
from itertools import accumulate

from flowscope.operators import hosts
from flowscope.operators.thresholds import running_counts
from flowscope.plans import defence_jobs

AT = dt.datetime(2026, 3, 2, 12)


def test_running_counts_cross_ranges(spark):
    pick = random.Random(3)
    counts = {("a", float(v)): pick.randrange(5) for v in range(3000)} | {("b", v / 7): 1 for v in range(-5, 6)} | {("b", None): 4}
    df = spark.createDataFrame([(*k, n) for k, n in counts.items()], "g string, v double, n long").repartition(7)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # otherwise so few rows would share one range
    try:
        got = running_counts(df, ["g"], "v", ["n"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    expected = {}
    for g in "ab":
        keys = sorted((k for k in counts if k[0] == g), key=lambda k: (k[1] is not None, k[1] or 0.0))
        sums = list(accumulate(counts[k] for k in keys))
        expected |= {k: (s, sums[-1]) for k, s in zip(keys, sums, strict=True)}
    assert {(r.g, r.v): (r.up_to_n, r.all_n) for r in got} == expected


def test_blocks_stop_at_harmless_neighbours(spark):
    # Made-up addresses: .8 to .11 attack, .12 is harmless, .200 attacks alone, 10.0.0.5 is our own host.
    attackers = ["198.51.100.8", "198.51.100.9", "198.51.100.11", "198.51.100.200", "203.0.113.7", "203.0.113.250", "10.0.0.5", "10.0.0.6"]
    rows = [(i, AT, a) for i, a in enumerate([*attackers, "198.51.100.12", "not an address"])]
    flows = spark.createDataFrame(rows + rows[:3], "flow_id long, ts timestamp, src_addr string")
    scores = [(i, "DoS", 0.9) for i in range(len(attackers))] + [(8, "DoS", 0.54), (9, "DoS", 1.0)]
    got = hosts.blocklist(flows, spark.createDataFrame(scores, "flow_id long, predicted_class string, confidence double")).collect()
    assert {(r.block, r.action, r.attackers) for r in got} == {
        ("198.51.100.8/30", "block", 3), ("198.51.100.200/32", "block", 1), ("203.0.113.0/24", "block", 2),
        ("10.0.0.5/32", "isolate", 1), ("10.0.0.6/32", "isolate", 1)}
    assert all(r.expires - r.last_ts == dt.timedelta(days=1) for r in got)


def test_only_sessions_after_the_first_guess_count(spark):
    def flow(i, minutes, cls, port=22.0, packets=5.0, size=100.0):
        return (i, AT + dt.timedelta(minutes=minutes), "192.0.2.1", "10.0.0.9", port, packets, size), (i, cls)
    made = [flow(1, 0, "BruteForce"), flow(2, 10, "BruteForce"), flow(3, 0, "BENIGN"), flow(4, 5, "BENIGN"), flow(5, 20, "BENIGN", size=float("inf")),
            flow(6, 30, "BENIGN", packets=0.0), flow(7, 30, "BENIGN", port=80.0), flow(8, 10 + 30 * 1440, "BENIGN"), flow(9, 11 + 30 * 1440, "BENIGN"),
            flow(10, 0, "BruteForce", port=None), flow(11, 40, "DoS"), flow(12, 0, "BruteForce", port=21.0)]
    flows = spark.createDataFrame(
        [f for f, _ in made] * 2, "flow_id long, ts timestamp, src_addr string, dst_addr string, destination_port double, "
        "total_backward_packets double, total_length_of_bwd_packets double")
    got = {r.port: r for r in hosts.login_breaches(flows, spark.createDataFrame([s for _, s in made], "flow_id long, predicted_class string")).collect()}
    assert set(got) == {21, 22}
    assert (got[22].guesses, got[22].logins, got[22].first_login, got[22].bytes_back) == (2, 3, AT + dt.timedelta(minutes=5), 200.0)
    assert (got[21].logins, got[21].first_login, got[21].bytes_back) == (0, None, 0.0)


def test_firewall_file_and_suggested_rules_are_written(spark, sf001, tmp_path):
    blocks = defence_jobs.blocklist(spark, sf001, out_dir=str(tmp_path / "b"))
    lines = [r.value for r in spark.read.text(str(tmp_path / "b/firewall")).collect()]
    assert sorted(lines) == sorted(r.block for r in blocks.where("action = 'block'").collect()) and lines
    found = defence_jobs.rule_suggestions(spark, sf001, out_dir=str(tmp_path / "r"))
    rules = spark.read.parquet(str(tmp_path / "r/rules"))
    assert rules.columns == spark.read.parquet(f"{sf001}/user_rules.parquet").columns
    assert rules.count() == found.select("family").distinct().count() and rules.where("severity is null").isEmpty()
