"""Campaigns of attacking sources, against a plain walk over each source's attacks in time order."""

import datetime as dt
import random

from flowscope.catalog import CLASS_CONTEXT, KILL_CHAIN
from flowscope.operators.activity import attacker_campaigns
from flowscope.plans import activity_jobs


def _walk(rows, gap):
    """(source, campaign, first, last, events, targets, stages) by walking the attacks one by one."""
    out, last = [], {}
    for flow_id, ts, src, dst, severity, stage in sorted(rows, key=lambda r: (r[2], r[1], r[0])):
        if src not in last or ts - last[src] > gap:
            number = 1 + sum(c["src"] == src for c in out)
            out.append({"src": src, "n": number, "first": ts, "events": 0, "targets": set(), "stages": [], "bad": 0})
        case = out[-1]
        last[src] = case["last"] = ts
        case["events"] += 1
        case["bad"] += severity in ("Critical", "High")
        case["targets"].add(dst)
        if stage not in case["stages"]:
            case["stages"].append(stage)
    return sorted((c["src"], c["n"], c["first"], c["last"], c["events"], len(c["targets"]), c["bad"], c["stages"]) for c in out)


def test_campaigns_equal_a_walk_in_time_order(spark):
    # Made-up attacks; pauses of exactly an hour, just over it, and none at all occur.
    pick = random.Random(7)
    stages = [c[3] for k, c in CLASS_CONTEXT.items() if k != "BENIGN"]
    rows, at = [], dt.datetime(2026, 3, 9, 23, 30)
    for i in range(400):
        at += dt.timedelta(seconds=pick.choice([0, 1, 600, 3599, 3600, 3601, 9000]))
        rows.append((i, at, pick.choice(["10.0.0.1", "10.0.0.1", "10.0.0.2"]), f"10.1.0.{pick.randrange(4)}",
                     pick.choice(["Critical", "High", "Medium"]), pick.choice(stages)))
    df = spark.createDataFrame(rows, "flow_id bigint, ts timestamp, src_addr string, dst_addr string, severity string, kill_chain_stage string")
    got = attacker_campaigns(df.repartition(5)).collect()
    assert sorted((r.src_addr, r.campaign, r.first_ts, r.last_ts, r.events, r.targets, r.critical_high, r.stages)
                  for r in got) == _walk(rows, dt.timedelta(hours=1))
    for r in got:
        steps = [KILL_CHAIN.index(s) for s in r.stages]
        assert KILL_CHAIN.index(r.furthest_stage) == max(steps) and r.escalated == (max(steps) > steps[0])
    assert attacker_campaigns(df.limit(0)).count() == 0


def test_campaign_events_add_up_to_the_attacks(spark, sf001):
    events = sum(r.events for r in activity_jobs.attacker_campaigns(spark, sf001).collect())
    scores, flows = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ["detector_scores", "flow_log"])
    attacks = scores.filter("run_id = 'run-20260309-forest' AND predicted_class <> 'BENIGN'").join(flows, "flow_id", "left_semi")
    assert events == attacks.select("flow_id").distinct().count() > 0


def test_repairing_a_repaired_history_changes_nothing(spark, tmp_path):
    # Made-up alerts: a rerun logged the first advisory again, and two alerts name no flow.
    at = dt.datetime(2026, 3, 9, 12)
    rows = [(1, at, "r", 5, "R-DoS-001"), (2, at, "r", 5, "R-DoS-001"), (3, at, "r", 5, "R-Rate-001"),
            (4, at, "r", None, "R-DoS-001"), (5, at, "r", None, "R-DoS-001")]
    schema = "id bigint, ts_utc timestamp, run_id string, flow_index bigint, rule_id string"
    (tmp_path / "in").mkdir()
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "in/alert_history.parquet"))
    once = activity_jobs.alert_history_repair(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert {r.id: r.copies for r in once.collect()} == {1: 1, 3: 0, 4: 0, 5: 0}
    assert [(r.id, r.kept_id) for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()] == [(2, 1)]
    (tmp_path / "again").mkdir()
    once.drop("copies").write.parquet(str(tmp_path / "again/alert_history.parquet"))
    twice = activity_jobs.alert_history_repair(spark, str(tmp_path / "again"), str(tmp_path / "out2"))
    assert {r.id: r.copies for r in twice.collect()} == {1: 0, 3: 0, 4: 0, 5: 0}
