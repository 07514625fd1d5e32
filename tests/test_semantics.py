"""Hand-derived cases for the formulas, on small frames built here (odd rows included)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowscope.operators import features, posture, risk, rules, sampling
from flowscope.operators.history import alert_rows, append_alerts

SCORED = "flow_id long, predicted_class string, confidence double, flow_packets_s double, destination_port double"


def test_advisory_order_and_rate_rule(spark):
    df = spark.createDataFrame([(1, "DoS", 0.60, 150000.0, 80.0), (2, "BENIGN", 0.9, None, 443.0),
                                (3, "PortScan", 0.42, float("nan"), 22.0), (4, "DDoS", 0.95, float("inf"), 80.0)], SCORED)
    adv = {r["flow_id"]: r for r in rules.top_advisory(rules.with_advisories(df)).collect()}
    assert adv[1]["rule_ids"] == ["R-Rate-001", "R-DoS-001"]
    assert adv[2]["rule_ids"] == ["R-Benign-001"]
    assert adv[3]["rule_ids"] == ["R-Scan-001", "R-Unsure-001"]  # both Medium: 0.739 before 1 - 0.42
    assert adv[4]["rule_ids"] == ["R-DDoS-001"]  # an infinite rate is missing, so rule 10 stays quiet
    assert adv[1]["max_advisory_confidence"] == pytest.approx(0.9)


def test_certainty_factor_examples(spark):
    df = spark.createDataFrame([(1, "DDoS", 0.93, 150000.0, 80.0), (2, "PortScan", 0.42, 10.0, 22.0)], SCORED)
    cf = {r["flow_id"]: r for r in rules.certainty_factors(df).collect()}
    assert cf[1]["initial_cf"] == pytest.approx(0.86)
    assert cf[1]["running"] == pytest.approx([0.993, 0.9986])
    assert cf[1]["strength"] == "Very strong"
    assert cf[2]["initial_cf"] == pytest.approx(-0.16)
    assert cf[2]["running"] == pytest.approx([0.4643, 0.7589], abs=1e-4)
    assert cf[2]["strength"] == "Strong"


def test_threat_score_example(spark):
    sev = ["Critical"] * 10 + ["High"] * 20 + ["Medium"] * 30 + ["Informational"] * 40
    df = spark.createDataFrame([(s,) for s in sev], "severity string")
    row = posture.threat_score_table(df).first()
    assert (row["score"], row["level"], row["total"]) == (27.0, "DEFCON 4", 100)


def test_uncertainty_example(spark):
    df = spark.createDataFrame([(1, "BENIGN", 0.9, [0.9, 0.1, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]),
                                (2, "BENIGN", 1.0, None)],
                               "flow_id long, predicted_class string, confidence double, probabilities array<double>")
    out = {r["flow_id"]: r for r in risk.flow_uncertainty(df).collect()}
    assert out[1]["entropy"] == pytest.approx(0.469)
    assert out[1]["margin"] == pytest.approx(0.8)
    assert out[1]["review_reason"] == "high entropy"
    assert (out[2]["entropy"], out[2]["margin"], out[2]["review_reason"]) == (0.0, 0.0, "near class tie")


def test_scenario_quotas():
    assert sampling.scenario_quotas(1000, "Mixed") == [
        ("BENIGN", 154), ("DDoS", 154), ("DoS", 154), ("PortScan", 154), ("BruteForce", 154), ("Botnet", 77),
        ("WebAttack", 77), ("Infiltration", 76)]
    assert sampling.scenario_quotas(10, "unknown") == sampling.scenario_quotas(10, "Mixed")


def test_test_quotas_within_one():
    counts = {"a": 7, "b": 13, "c": 1, "d": 15}
    q = features.test_quotas(counts, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 36)
    assert all(abs(q[k] - 0.2 * v) < 1 for k, v in counts.items())


def test_balanced_sample_single_family_pool_cap(spark):
    pop = spark.range(5000).select(F.col("id").alias("flow_id"), F.lit("DoS").alias("family"))
    out = sampling.balanced_sample(pop, 1000, seed=42)
    assert out.count() == 650
    assert out.select("flow_id").distinct().count() == 650


def test_uniform_sample_exact_and_partition_independent(spark):
    pop = spark.range(3000).select(F.col("id").alias("flow_id"))
    a = {r[0] for r in sampling.uniform_sample(pop, 100, 7).collect()}
    b = {r[0] for r in sampling.uniform_sample(pop.repartition(13), 100, 7).collect()}
    assert len(a) == 100 and a == b


def test_alert_append_is_idempotent(spark, tmp_path):
    df = spark.createDataFrame([(1, "DoS", 0.6, 150000.0, 80.0), (2, "BENIGN", 0.9, 1.0, 443.0)], SCORED)
    advised = rules.with_advisories(df).withColumn("flow_bytes_s", F.lit(1.0)).withColumn(
        "active_mean", F.lit(None).cast("double")).withColumn("idle_mean", F.lit(0.0)).withColumn(
        "syn_flag_count", F.lit(0.0)).withColumn("total_fwd_packets", F.lit(1.0))
    import datetime as dt

    alerts = alert_rows(advised, "run-x", dt.datetime(2026, 3, 9, 12, 0))
    path = str(tmp_path / "history")
    first = append_alerts(alerts, path).collect()
    assert sorted((r["flow_index"], r["advisory_pos"], r["rule_id"]) for r in first) == [
        (1, 1, "R-Rate-001"), (1, 2, "R-DoS-001")]
    assert append_alerts(alerts, path).count() == 0
    assert spark.read.parquet(path).count() == 2


@pytest.fixture(scope="module")
def small_model(spark, tmp_path_factory, data_root):
    from flowscope.plans.model_jobs import train_flow_model

    flow_log = spark.read.parquet(f"{data_root}/sf0.001/flow_log.parquet")
    out = str(tmp_path_factory.mktemp("model") / "flow")
    race = train_flow_model(spark, flow_log, out, forest_trees=10, forest_depth=8, boost_rounds=3, logistic_iter=30)
    return out, race.collect()


def test_what_if_empty_override_changes_nothing(spark, small_model, data_root):
    from flowscope.plans.model_jobs import score_flows, what_if

    out, _ = small_model
    sf = f"{data_root}/sf0.001"
    rows = what_if(spark, sf, overrides={}, model_dir=out)
    assert rows.filter(F.col("changed") | (F.col("confidence_before") != F.col("confidence_after"))).count() == 0
    scored = score_flows(spark, sf, model_dir=out).select("flow_id", "predicted_class", "confidence")
    before = rows.select("flow_id", F.col("class_before").alias("predicted_class"), F.col("confidence_before").alias("confidence"))
    assert before.exceptAll(scored).count() == 0 and scored.exceptAll(before).count() == 0


def test_noise_level_zero_agrees(spark, small_model, data_root):
    from flowscope.plans.model_jobs import noise_robustness

    out, _ = small_model
    rows = {r["noise_pct"]: r for r in noise_robustness(spark, f"{data_root}/sf0.001", model_dir=out).collect()}
    assert sorted(rows) == [0, 5, 10, 20, 30, 50]
    assert rows[0]["agreement_pct"] == 100.0


def test_feature_importance_laws(spark, small_model, data_root):
    from flowscope.plans.model_jobs import feature_importance

    out, _ = small_model
    imp = feature_importance(spark, f"{data_root}/sf0.001", model_dir=out).collect()
    all_imp = spark.read.parquet(f"{out}/feature_importance").collect()
    assert abs(sum(r["importance"] for r in all_imp) - 1) < 1e-6
    assert [r["rank"] for r in imp] == list(range(1, len(imp) + 1)) and len(imp) == min(20, len(all_imp))
    assert all(a["importance"] >= b["importance"] for a, b in zip(imp, imp[1:]))


def test_global_order_matches_sort(spark):
    from flowscope.operators.sampling import global_order

    rows = [(k, t) for k in [5, 5, 9, 1 << 40, 3, 3, 3, 7] for t in (2, 1)]
    df = spark.createDataFrame(rows, "k long, t int")
    got = sorted((r["_order"], r["k"], r["t"]) for r in global_order(df, "k", "t").collect())
    assert [(k, t) for _, k, t in got] == sorted(rows)
    assert [o for o, _, _ in got] == list(range(len(rows)))
