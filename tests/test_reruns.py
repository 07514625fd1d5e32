"""Reruns, late data, exports and plans of the run jobs, over copies of small tables."""

import json
import os
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flowscope.catalog import  RULE_ACTIONS
from flowscope.operators.history import append_alerts
from flowscope.plans import history_jobs, run_jobs


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_triage_rerun_adds_only_new_scores(spark, small, tmp_path):
    run = "run-2026-03-09T10:00"
    scores = spark.read.parquet(f"{small}/detector_scores.parquet").where("run_id = 'run-20260309-forest'").withColumn("run_id", F.lit(run))
    tables = tmp_path / "tables"
    for name in ("flow_log", "origin_ranges"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(str(tables / f"{name}.parquet"))
    path = str(tables / "detector_scores.parquet")
    scores.where("flow_id % 3 > 0").write.parquet(path)
    first = run_jobs.batch_triage(spark, str(tables), run, str(tmp_path / "out")).count()
    assert run_jobs.batch_triage(spark, str(tables), run, str(tmp_path / "out")).count() == first
    scores.where("flow_id % 3 = 0").write.mode("append").parquet(path)
    again = run_jobs.batch_triage(spark, str(tables), run, str(tmp_path / "out"))
    assert again.count() == scores.select("flow_id").distinct().count() > first
    assert spark.read.parquet(str(tmp_path / "out/audit_actions")).count() == 1
    alerts = spark.read.parquet(str(tmp_path / "out/alert_history"))
    assert alerts.count() == alerts.select("flow_index", "advisory_pos").distinct().count()


def test_a_history_may_begin_without_alerts(spark, tmp_path):
    alerts = spark.createDataFrame([("r", 1, 0, datetime(2026, 3, 9))], "run_id string, flow_index long, advisory_pos int, ts_utc timestamp")
    path = str(tmp_path / "history")
    assert append_alerts(alerts.where("false"), path).count() == 0
    assert append_alerts(alerts.where("false"), path).count() == 0
    assert [append_alerts(alerts, path).count() for _ in range(2)] == [1, 0]


def test_roll_ups_read_only_what_they_need(spark, small):
    def columns_read(df, table):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return {c for m in re.finditer(r"FileScan parquet.*?" + table + r".*?ReadSchema: struct<(.*?)>", plan) for c in re.findall(r"(\w+):", m[1])}
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    assert columns_read(run_jobs.severity_counts(spark, small), "flow_log") <= {"flow_id", "flow_packets_s"}
    assert "flow_id" in columns_read(run_jobs.severity_counts(spark, small), "flow_log")
    assert not columns_read(run_jobs.kill_chain_funnel(spark, small), "flow_log")
    assert not columns_read(run_jobs.severity_counts(spark, small), "origin_ranges")


def files(folder, ending):
    return [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(ending) and not f.startswith(("_", "."))]


def test_json_records_have_every_column(spark, small, tmp_path):
    out = str(tmp_path / "json")
    history_jobs.export_json(spark, small, out_dir=out)
    keys = {tuple(json.loads(line)) for f in files(f"{out}/alerts", ".json") for line in open(f)}
    assert keys == {tuple(run_jobs.ENRICHED_COLUMNS)}


def test_stix_bundles_are_complete(spark, small, tmp_path):
    out = str(tmp_path / "stix")
    objects = history_jobs.export_stix(spark, small, out_dir=out, bundle_objects=100).count()
    bundles = [json.loads(open(f).read()) for f in files(f"{out}/bundles", ".json")]
    found = [x for b in bundles for x in b["objects"]]
    assert all(b["type"] == "bundle" and len(b["objects"]) <= 100 for b in bundles)
    assert len(found) - len(bundles) == objects - 1
    for x in found:
        if x["type"] == "observed-data":
            parts = {p["id"] for p in x["objects"].values()}
            assert parts and all(p.get(ref, p["id"]) in parts for p in x["objects"].values() for ref in ("src_ref", "dst_ref"))
            assert all("src_ref" in p or "dst_ref" in p for p in x["objects"].values() if p["type"] == "network-traffic")


def test_incident_evidence_names_its_source(spark, small):
    for r in run_jobs.incident_evidence(spark, small, limit=20).collect():
        assert r.action_source == "advisory" and r.actions == RULE_ACTIONS[r.rule_id]
