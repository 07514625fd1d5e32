"""Laws of the sampling, export and rule jobs on the stored tables at sf0.01."""

import glob
import json
import math
import re

import datetime as dt

from pyspark.sql import functions as F

from flowscope.functions.labels import label_family
from flowscope.operators import sampling
from flowscope.plans import history_jobs, model_jobs, run_jobs, sample_jobs


def _labelled(spark, sf):
    flows = spark.read.parquet(f"{sf}/flow_log.parquet").dropDuplicates(["flow_id"]).filter("raw_label is not null")
    return {r["family"]: r["n"] for r in flows.groupBy(label_family("raw_label").alias("family")).agg(
        F.count(F.lit(1)).alias("n")).collect()}


def test_balanced_sample_sizes(spark, sf001):
    counts = _labelled(spark, sf001)
    n, cap = 1000, max(30, 650)
    pooled = {f: min(cap, c) for f, c in counts.items()}
    q = max(1, n // len(pooled))
    out = sample_jobs.balanced_sample(spark, sf001, n=n)
    got = {r["family"]: r["c"] for r in out.groupBy("family").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert sum(got.values()) == min(n, sum(pooled.values()))
    assert out.select("flow_id").distinct().count() == out.count()
    assert all(min(q, pooled[f]) <= got.get(f, 0) <= pooled[f] for f in pooled)
    again = sample_jobs.balanced_sample(spark, sf001, n=n)
    assert out.exceptAll(again).count() == 0


def test_scenario_sample_quotas(spark, sf001):
    counts = _labelled(spark, sf001)
    quotas = dict(sampling.scenario_quotas(1000, "Mixed"))
    pools = {f: min(max(25, q), counts.get(f, 0)) for f, q in quotas.items()}
    out = sample_jobs.scenario_sample(spark, sf001)
    got = {r["family"]: r["c"] for r in out.groupBy("family").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert sum(got.values()) == min(1000, sum(pools.values()))
    assert all(min(quotas[f], pools[f]) <= got.get(f, 0) <= pools[f] for f in quotas)


def test_stratified_split_shares(spark, sf001):
    split = model_jobs.stratified_split(spark, sf001)
    rows = split.groupBy("family").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("side") == "test").alias("t")).collect()
    total = sum(r["n"] for r in rows)
    assert sum(r["t"] for r in rows) == math.ceil(0.2 * total)
    assert all(abs(r["t"] - 0.2 * r["n"]) < 1 for r in rows)
    assert split.select("flow_id").distinct().count() == split.count()


def test_bundle_sample_per_file_bound(spark, sf001):
    out = sample_jobs.bundle_sample(spark, sf001, n=1000)
    files = spark.read.parquet(f"{sf001}/flow_log.parquet").select("source_file").distinct().count()
    m = max(50, -(-1000 // files))
    assert out.count() <= 1000 and out.select("flow_id").distinct().count() == out.count()
    assert out.groupBy("source_file").count().agg(F.max("count")).first()[0] <= m


def test_cef_lines_parse_back(spark, sf001, tmp_path):
    out = history_jobs.export_cef(spark, sf001, out_dir=str(tmp_path))
    lines = [r["value"] for r in spark.read.text(str(tmp_path / "cef")).collect()]
    assert len(lines) == out.count() > 0
    for line in lines[:200]:
        head = re.split(r"(?<!\\)\|", line, maxsplit=7)
        assert head[0] == "CEF:0" and head[6] in {"10", "8", "5", "3", "1"}
        ext = dict(re.findall(r"(\w+)=((?:\\.|[^\\=])*?)(?=\s\w+=|$)", head[7]))
        assert ext["cs1Label"] == "MITRETechnique" and ext["dpt"].isdigit()


def test_stix_bundles_parse_and_refer_to_identity(spark, sf001, tmp_path):
    objs = history_jobs.export_stix(spark, sf001, out_dir=str(tmp_path), bundle_objects=301)
    files = glob.glob(str(tmp_path / "bundles" / "part-*"))
    assert files
    seen = 0
    for path in files:
        with open(path, encoding="utf-8") as fh:
            bundle = json.loads(fh.read())
        assert bundle["type"] == "bundle" and len(bundle["objects"]) <= 301
        identity = bundle["objects"][0]
        assert identity["type"] == "identity"
        assert all(o["created_by_ref"] == identity["id"] for o in bundle["objects"][1:])
        seen += len(bundle["objects"]) - 1
    assert seen == objs.filter(F.col("type") != "identity").count()


def test_syslog_priority(spark, sf001, tmp_path):
    when = dt.datetime(2026, 3, 9, 12, 0, 0, 123000)
    out = history_jobs.export_syslog(spark, sf001, out_dir=str(tmp_path), export_time=when)
    for r in out.limit(100).collect():
        assert r["line"].startswith(f"<{r['pri']}>1 2026-03-09T12:00:00.123Z ")
        assert 106 <= r["pri"] <= 110


def test_rule_trace_shape(spark, sf001):
    trace = run_jobs.rule_trace(spark, sf001)
    top = run_jobs.top_advisory(spark, sf001)
    steps = trace.groupBy("flow_id").agg(F.count(F.lit(1)).alias("steps"))
    bad = steps.join(top, "flow_id").filter(F.col("steps") != 12 + F.col("advisory_count"))
    assert bad.count() == 0


def test_approx_medians_within_rank_bound(spark, sf001):
    exact = {r["feature"]: r for r in model_jobs.feature_medians(spark, sf001).collect()}
    approx = {r["feature"]: r for r in model_jobs.approx_feature_medians(spark, sf001).collect()}
    flows = spark.read.parquet(f"{sf001}/flow_log.parquet").dropDuplicates(["flow_id"]).filter("raw_label is not null")
    for f, a in approx.items():
        assert (a["non_missing"], a["missing"]) == (exact[f]["non_missing"], exact[f]["missing"])
        if a["median"] is None:
            assert exact[f]["median"] is None
            continue
        vals = flows.select(F.col(f)).filter(~F.isnan(f) & (F.abs(F.col(f)) != float("inf")) & F.col(f).isNotNull())
        n = a["non_missing"]
        below = vals.filter(F.col(f) < a["median"]).count()
        at_most = vals.filter(F.col(f) <= a["median"]).count()
        assert at_most > 0 and below <= n / 2 + 0.01 * n and at_most >= n / 2 - 0.01 * n


def test_benign_only_control_needs_include_benign(spark, sf001):
    catalog = spark.read.parquet(f"{sf001}/control_catalog.parquet")
    benign_only = [r["control_id"] for r in catalog.collect() if set(r["classes"]) == {"BENIGN"}]
    assert benign_only
    default = {r["control_id"]: r["status"] for r in run_jobs.control_coverage(spark, sf001).collect()}
    with_benign = {r["control_id"]: r["status"] for r in run_jobs.control_coverage(spark, sf001, include_benign=True).collect()}
    assert all(default[c] == "Not exercised" and with_benign[c] == "Active" for c in benign_only)
    try:
        run_jobs.control_coverage(spark, sf001, framework="no-such-framework")
    except ValueError:
        pass
    else:
        raise AssertionError("an unknown framework must be rejected")
