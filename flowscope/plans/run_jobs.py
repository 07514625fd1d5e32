"""Jobs over one scoring run: read the tables folder, build the run's enriched
flows, and derive advisories, roll-ups, triage views and exports from them.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame. Jobs that must leave a product behind (enriched table, alert
history, case board) write it under ``out_dir`` — by default a fresh folder in
the cluster's shared working area — and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.catalog import DEFAULT_RUN, FEATURES
from flowscope.operators import compliance, history, posture, report, rules, triage
from flowscope.operators.enrich import ENRICHED_COLUMNS, class_context, enrich_flows
from flowscope.operators.flows import run_scores, scored_flows
from flowscope.session import reliable_checkpoint, table, work_dir, write_text
from flowscope.operators.flows import copies_once


def scored(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Scored flows of a run with cleaned flow features."""
    return scored_flows(table(spark, tables_dir, "detector_scores"), table(spark, tables_dir, "flow_log"), run_id)


def advised(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return rules.with_advisories(scored(spark, tables_dir, run_id))


def enriched(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Enriched flows with working columns (advisories, sensor, ts, features)."""
    return enrich_flows(scored(spark, tables_dir, run_id), table(spark, tables_dir, "origin_ranges"))


def unlocated(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Enriched flows without origins, for jobs that don't ask where a flow came from."""
    return enrich_flows(scored(spark, tables_dir, run_id), None)


def classified(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """The run's scores with the ATT&CK and kill-chain context of their class; no flow is read."""
    scores = run_scores(table(spark, tables_dir, "detector_scores"), run_id).select("flow_id", "predicted_class")
    return scores.select("*", *[class_context(F.col("predicted_class"), c).alias(c) for c in ["tactic", "kill_chain_stage"]])


# ---------------------------------------------------------------- main batch job


def batch_triage(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, out_dir: str | None = None,
                 run_time: dt.datetime | None = None, operator_id: str = "batch-service") -> DataFrame:
    """Enrich a run, write the enriched table, log its alerts once, and audit the run.

    The enriched table is partitioned by run_id. A rerun adds the flows that have been scored
    since, and those that an unfinished write left out; it never repeats one. Alerts are
    appended once per (run, flow, position), and one audit action records the run. Returns the
    run's enriched flows read back from the written table.
    """
    out_dir = out_dir or work_dir(spark, "batch-triage")
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    rich = enriched(spark, tables_dir, run_id).select(
        *ENRICHED_COLUMNS, "advisories", "confidence_raw", "sensor", "ts", "flow_packets_s", "flow_bytes_s",
        "destination_port", "syn_flag_count", "total_fwd_packets", "idle_mean", "active_mean", F.lit(run_id).alias("run_id"))
    enriched_path = f"{out_dir}/enriched_flows"

    def of_run() -> DataFrame:
        return spark.read.schema(rich.schema).parquet(enriched_path).filter(F.col("run_id") == F.lit(run_id))
    fresh = rich.join(of_run().select("flow_id"), "flow_id", "left_anti") if history._path_exists(spark, enriched_path) else rich
    fresh.write.mode("append").partitionBy("run_id").parquet(enriched_path)
    written = of_run()
    history.append_alerts(history.alert_rows(written, run_id, run_time), f"{out_dir}/alert_history", run_id)
    history.append_audit_once(spark, f"{out_dir}/audit_actions", operator_id, "BATCH_TRIAGE", run_id,
                              {"run_id": run_id, "enriched_path": enriched_path}, run_time)
    return written.select(*ENRICHED_COLUMNS)


# ---------------------------------------------------------------- rules


def advisories(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return rules.advisories_long(advised(spark, tables_dir, run_id))


def top_advisory(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return rules.top_advisory(advised(spark, tables_dir, run_id))


def rule_trace(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return rules.rule_trace(scored(spark, tables_dir, run_id))


def why_edges(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return rules.why_edges(advised(spark, tables_dir, run_id)).select(
        "flow_id", "node_id", "parent_id", "kind", "depth", "rule_id", "is_leaf", "answer")


def certainty_factors(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return rules.certainty_factors(scored(spark, tables_dir, run_id))


def rule_coverage(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return rules.rule_coverage(advised(spark, tables_dir, run_id))


def user_rule_matches(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return rules.user_rule_matches(table(spark, tables_dir, "user_rules"), scored(spark, tables_dir, run_id))


def threshold_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    flows = table(spark, tables_dir, "flow_log").select("flow_id", "flow_packets_s", "syn_flag_count")
    return copies_once(flows, ["flow_id"]).select(
        "flow_id", rules.threshold_class(F.col("flow_packets_s"), F.col("syn_flag_count")).alias("rule_class"))


# ---------------------------------------------------------------- posture


def batch_summary(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    rich = advised(spark, tables_dir, run_id).withColumn(
        "severity", F.coalesce(F.try_element_at("advisories", F.lit(1))["severity"], F.lit("Informational")))
    return posture.batch_summary(rich)


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posture.class_distribution(table(spark, tables_dir, "detector_scores"))


def severity_counts(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN,
                    include_info: bool = False) -> DataFrame:
    return posture.severity_counts(unlocated(spark, tables_dir, run_id), include_info)


def threat_score(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, total: int | None = None) -> DataFrame:
    return posture.threat_score_table(unlocated(spark, tables_dir, run_id), total)


def sensor_daily_posture(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return posture.sensor_daily_posture(unlocated(spark, tables_dir, run_id))


def technique_inventory(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return posture.technique_inventory(classified(spark, tables_dir, run_id))


def tactic_class_matrix(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return posture.tactic_class_matrix(classified(spark, tables_dir, run_id))


def kill_chain_funnel(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return posture.kill_chain_funnel(classified(spark, tables_dir, run_id))


def origin_rollup(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return posture.origin_rollup(enriched(spark, tables_dir, run_id))


def attack_paths(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return posture.attack_paths(enriched(spark, tables_dir, run_id))


def campaign_timeline(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, bins: int = 8) -> DataFrame:
    return posture.campaign_timeline(unlocated(spark, tables_dir, run_id), bins)


def attack_surface(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, limit: int = 12) -> DataFrame:
    return posture.attack_surface(unlocated(spark, tables_dir, run_id), limit)


def remediation_plan(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return posture.remediation_plan(run_scores(table(spark, tables_dir, "detector_scores"), run_id))


# ---------------------------------------------------------------- triage


def evidence_filter(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, **filters) -> DataFrame:
    return triage.evidence_filter(enriched(spark, tables_dir, run_id), **filters).select(
        "flow_id", "predicted_class", "confidence", "severity", "service", "country")


def _queue(spark: SparkSession, tables_dir: str, run_id: str, limit: int) -> DataFrame:
    return triage.incident_queue(triage.evidence_filter(enriched(spark, tables_dir, run_id)), limit)


def incident_queue(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, limit: int = 100) -> DataFrame:
    return _queue(spark, tables_dir, run_id, limit).select(
        "rank", "incident", "flow_id", "predicted_class", "severity", "confidence", "priority", "status")


def incident_evidence(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, limit: int = 100) -> DataFrame:
    return triage.incident_evidence(_queue(spark, tables_dir, run_id, limit))


def event_feed(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, limit: int = 500) -> DataFrame:
    return triage.event_feed(enriched(spark, tables_dir, run_id), limit)


def case_board(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, out_dir: str | None = None) -> DataFrame:
    """Build the run's case board from its scores as they are now and write it; return it read back, in board order."""
    path = f"{out_dir or work_dir(spark, 'case-board')}/case_board/{uuid.uuid4().hex}"
    triage.case_board(enriched(spark, tables_dir, run_id)).coalesce(1).write.parquet(path)
    return triage.order_case_board(spark.read.parquet(path))


def case_summary(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return triage.case_summary(triage.case_board(enriched(spark, tables_dir, run_id)))


# ---------------------------------------------------------------- compliance


def control_coverage(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, framework: str | None = None,
                     include_benign: bool = False) -> DataFrame:
    return compliance.control_coverage(
        table(spark, tables_dir, "control_catalog"),
        run_scores(table(spark, tables_dir, "detector_scores"), run_id),
        framework, include_benign,
    )


def compliance_posture(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN,
                       include_benign: bool = False) -> DataFrame:
    return compliance.compliance_posture(control_coverage(spark, tables_dir, run_id, None, include_benign))


def command_brief(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """One-row brief of a run, with the quality score of the run's landed rows taken as one file."""
    from flowscope.operators.clean import DATA_COLUMNS, quality_figures, quality_score_columns

    flow_log = table(spark, tables_dir, "flow_log")
    ids = run_scores(table(spark, tables_dir, "detector_scores"), run_id).select("flow_id")
    run_rows = flow_log.join(ids, "flow_id", "left_semi").select(*DATA_COLUMNS)
    quality = quality_figures(run_rows, []).select(*quality_score_columns())
    return posture.command_brief(enriched(spark, tables_dir, run_id), quality)


def incident_report_tables(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    return posture.incident_report_tables(enriched(spark, tables_dir, run_id), table(spark, tables_dir, "audit_actions"))


def incident_report(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, out_dir: str | None = None) -> DataFrame:
    """Write the run's report as ``incident_report.md`` under ``out_dir``; return the lines of its tables."""
    counts = report.report_counts(enriched(spark, tables_dir, run_id))
    tables = reliable_checkpoint(report.report_tables(counts, table(spark, tables_dir, "audit_actions")))
    write_text(spark, f"{out_dir or work_dir(spark, 'incident-report')}/incident_report.md", report.report_document(run_id, counts, tables))
    return tables


# Reference SQL (DuckDB, tables as views) stating what some of these jobs return.

THRESHOLD_CLASSIFIER_SQL = """
WITH f AS (SELECT DISTINCT ON (flow_id) flow_id,
  CASE WHEN flow_packets_s IS NULL OR isnan(flow_packets_s) OR isinf(flow_packets_s) THEN 0 ELSE flow_packets_s END AS p,
  CASE WHEN syn_flag_count IS NULL OR isnan(syn_flag_count) OR isinf(syn_flag_count) THEN 0 ELSE syn_flag_count END AS s
  FROM flow_log)
SELECT flow_id, CASE WHEN p > 100000 THEN 'DDoS' WHEN s > 100 THEN 'PortScan' WHEN p > 10000 THEN 'DoS'
                     ELSE 'BENIGN' END AS rule_class
FROM f
"""

CLASS_DISTRIBUTION_SQL = """
WITH s AS (SELECT DISTINCT ON (run_id, flow_id) run_id, flow_id, predicted_class FROM detector_scores)
SELECT run_id, predicted_class, count(*) AS flows, count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM s GROUP BY run_id, predicted_class
"""

SERVICE_NAME_SQL = """CASE WHEN {p} IS NULL THEN 'Unknown'
  WHEN {p} = 20 THEN 'FTP-Data' WHEN {p} = 21 THEN 'FTP' WHEN {p} = 22 THEN 'SSH' WHEN {p} = 23 THEN 'Telnet'
  WHEN {p} = 25 THEN 'SMTP' WHEN {p} = 53 THEN 'DNS' WHEN {p} = 67 THEN 'DHCP' WHEN {p} = 80 THEN 'HTTP'
  WHEN {p} = 110 THEN 'POP3' WHEN {p} = 135 THEN 'RPC' WHEN {p} = 139 THEN 'NetBIOS' WHEN {p} = 143 THEN 'IMAP'
  WHEN {p} = 161 THEN 'SNMP' WHEN {p} = 389 THEN 'LDAP' WHEN {p} = 443 THEN 'HTTPS' WHEN {p} = 445 THEN 'SMB'
  WHEN {p} = 465 THEN 'SMTPS' WHEN {p} = 514 THEN 'Syslog' WHEN {p} = 587 THEN 'SMTP-Submission'
  WHEN {p} = 636 THEN 'LDAPS' WHEN {p} = 993 THEN 'IMAPS' WHEN {p} = 995 THEN 'POP3S' WHEN {p} = 1433 THEN 'MSSQL'
  WHEN {p} = 1521 THEN 'Oracle' WHEN {p} = 3306 THEN 'MySQL' WHEN {p} = 3389 THEN 'RDP'
  WHEN {p} = 5432 THEN 'PostgreSQL' WHEN {p} = 5900 THEN 'VNC' WHEN {p} = 6379 THEN 'Redis'
  WHEN {p} = 8080 THEN 'HTTP-Alt' WHEN {p} = 8443 THEN 'HTTPS-Alt' WHEN {p} = 9200 THEN 'Elasticsearch'
  WHEN {p} = 27017 THEN 'MongoDB'
  WHEN {p} BETWEEN 1024 AND 49151 THEN 'Registered (' || {p} || ')'
  WHEN {p} BETWEEN 49152 AND 65535 THEN 'Ephemeral (' || {p} || ')'
  ELSE 'Reserved (' || {p} || ')' END"""

# Scored flows of the default run, their ranked advisories and the enriched view, as DuckDB CTEs.
ENRICHED_FLOWS_SQL = """
WITH s AS (SELECT DISTINCT ON (flow_id) flow_id, predicted_class, confidence FROM detector_scores
           WHERE run_id = 'run-20260309-forest'),
f AS (SELECT DISTINCT ON (flow_id) flow_id, sensor, ts, src_addr,
        CASE WHEN isfinite(destination_port) THEN destination_port END AS destination_port,
        CASE WHEN isfinite(flow_packets_s) THEN flow_packets_s END AS p FROM flow_log),
j AS (SELECT s.*, f.sensor, f.ts, f.src_addr, f.destination_port, f.p FROM s LEFT JOIN f USING (flow_id)),
fired AS (
  SELECT flow_id, 1 AS n, 'R-DDoS-001' AS rule_id, 'Critical' AS severity, 4 AS rk, least(1.0, 0.6 + 0.4 * confidence) AS ac FROM j WHERE predicted_class = 'DDoS'
  UNION ALL SELECT flow_id, 2, 'R-DoS-001', 'High', 3, least(1.0, 0.6 + 0.4 * confidence) FROM j WHERE predicted_class = 'DoS'
  UNION ALL SELECT flow_id, 3, 'R-Scan-001', 'Medium', 2, least(1.0, 0.55 + 0.45 * confidence) FROM j WHERE predicted_class = 'PortScan'
  UNION ALL SELECT flow_id, 4, 'R-BF-001', 'High', 3, least(1.0, 0.65 + 0.35 * confidence) FROM j WHERE predicted_class = 'BruteForce'
  UNION ALL SELECT flow_id, 5, 'R-Bot-001', 'Critical', 4, least(1.0, 0.7 + 0.3 * confidence) FROM j WHERE predicted_class = 'Botnet'
  UNION ALL SELECT flow_id, 6, 'R-Web-001', 'High', 3, least(1.0, 0.55 + 0.45 * confidence) FROM j WHERE predicted_class = 'WebAttack'
  UNION ALL SELECT flow_id, 7, 'R-Inf-001', 'Critical', 4, least(1.0, 0.6 + 0.4 * confidence) FROM j WHERE predicted_class = 'Infiltration'
  UNION ALL SELECT flow_id, 8, 'R-Benign-001', 'Informational', 0, confidence FROM j WHERE predicted_class = 'BENIGN'
  UNION ALL SELECT flow_id, 9, 'R-Unsure-001', 'Medium', 2, 1 - confidence FROM j
            WHERE predicted_class <> 'BENIGN' AND confidence > 0 AND confidence < 0.55
  UNION ALL SELECT flow_id, 10, 'R-Rate-001', 'High', 3, 0.9 FROM j WHERE predicted_class <> 'BENIGN' AND p > 100000),
ranked AS (SELECT *, row_number() OVER (PARTITION BY flow_id ORDER BY rk DESC, ac DESC, n) AS position FROM fired),
top AS (SELECT flow_id, rule_id AS top_rule_id, severity AS top_severity FROM ranked WHERE position = 1),
parts AS (SELECT flow_id, regexp_extract(src_addr, '^(\\d{1,3})\\.(\\d{1,3})\\.(\\d{1,3})\\.(\\d{1,3})$', ['a', 'b', 'c', 'd']) AS x FROM j),
addr AS (SELECT flow_id, CASE WHEN x.a <> '' AND x.a::INT <= 255 AND x.b::INT <= 255 AND x.c::INT <= 255 AND x.d::INT <= 255
         THEN x.a::BIGINT * 16777216 + x.b::BIGINT * 65536 + x.c::BIGINT * 256 + x.d::BIGINT END AS addr_num FROM parts),
loc AS (SELECT addr.flow_id, addr.addr_num, o.country, o.iso, o.lat, o.lon, o.asn FROM addr
        LEFT JOIN origin_ranges o ON addr.addr_num BETWEEN o.lo AND o.hi),
enriched AS (
  SELECT j.flow_id, j.predicted_class, floor(j.confidence * 1000 + 0.5) / 1000 AS confidence, j.confidence AS confidence_raw,
    coalesce(top.top_severity, 'Informational') AS severity, top.top_rule_id,
    CASE j.predicted_class WHEN 'PortScan' THEN 'T1046' WHEN 'BruteForce' THEN 'T1110' WHEN 'WebAttack' THEN 'T1190'
      WHEN 'Infiltration' THEN 'T1078' WHEN 'Botnet' THEN 'T1071' WHEN 'DDoS' THEN 'T1498' WHEN 'DoS' THEN 'T1499' ELSE '—' END AS mitre_id,
    CASE j.predicted_class WHEN 'PortScan' THEN 'Discovery' WHEN 'BruteForce' THEN 'Credential Access'
      WHEN 'WebAttack' THEN 'Initial Access' WHEN 'Infiltration' THEN 'Lateral Movement' WHEN 'Botnet' THEN 'Command and Control'
      WHEN 'DDoS' THEN 'Impact' WHEN 'DoS' THEN 'Impact' ELSE '—' END AS tactic,
    CASE j.predicted_class WHEN 'PortScan' THEN 'Reconnaissance' WHEN 'BruteForce' THEN 'Delivery'
      WHEN 'WebAttack' THEN 'Exploitation' WHEN 'Infiltration' THEN 'Installation' WHEN 'Botnet' THEN 'Command & Control'
      WHEN 'DDoS' THEN 'Actions on Objectives' WHEN 'DoS' THEN 'Actions on Objectives' ELSE '—' END AS kill_chain_stage,
    CASE WHEN j.predicted_class = 'BENIGN' THEN 'Internal'
         WHEN loc.addr_num BETWEEN 167772160 AND 184549375 THEN 'Internal' ELSE coalesce(loc.country, 'Unknown') END AS country,
    CASE WHEN j.predicted_class = 'BENIGN' OR loc.addr_num BETWEEN 167772160 AND 184549375 THEN NULL ELSE loc.iso END AS iso,
    CASE WHEN j.predicted_class = 'BENIGN' OR loc.addr_num BETWEEN 167772160 AND 184549375 THEN NULL ELSE loc.lat END AS lat,
    CASE WHEN j.predicted_class = 'BENIGN' OR loc.addr_num BETWEEN 167772160 AND 184549375 THEN NULL ELSE loc.lon END AS lon,
    CASE WHEN j.predicted_class = 'BENIGN' OR loc.addr_num BETWEEN 167772160 AND 184549375 THEN NULL ELSE loc.asn END AS asn,
    coalesce(trunc(j.destination_port)::BIGINT, 0) AS dest_port,
    """ + SERVICE_NAME_SQL.format(p="trunc(j.destination_port)::BIGINT") + """ AS service,
    j.sensor, j.ts
  FROM j LEFT JOIN top USING (flow_id) LEFT JOIN loc USING (flow_id)),
attacks AS (SELECT * FROM enriched WHERE predicted_class <> 'BENIGN')
"""

ADVISORIES_SQL = ENRICHED_FLOWS_SQL + """
SELECT flow_id, position::INT AS position, rule_id, severity, ac AS advisory_confidence FROM ranked
"""

BATCH_TRIAGE_SQL = ENRICHED_FLOWS_SQL + """
SELECT flow_id, predicted_class, confidence, severity, top_rule_id, mitre_id, tactic, kill_chain_stage, country, iso, lat,
       lon, asn, dest_port, service FROM enriched
"""

SEVERITY_COUNTS_SQL = ENRICHED_FLOWS_SQL + """
SELECT severity, count(*) AS flows FROM enriched WHERE severity <> 'Informational' GROUP BY severity
"""

THREAT_SCORE_SQL = ENRICHED_FLOWS_SQL + """
, c AS (SELECT count(*) FILTER (WHERE severity = 'Critical') AS critical, count(*) FILTER (WHERE severity = 'High') AS high,
       count(*) FILTER (WHERE severity = 'Medium') AS medium, count(*) FILTER (WHERE severity = 'Low') AS low,
       count(*) AS total FROM enriched),
r AS (SELECT *, CASE WHEN critical + high + medium + low = 0 THEN 0.0 ELSE
        least(100.0, greatest(0.0, 100.0 * (critical + 0.55 * high + 0.20 * medium + 0.05 * low) / total)) END AS raw FROM c)
SELECT critical, high, medium, low, total, floor(raw * 10 + 0.5) / 10 AS score,
  CASE WHEN raw >= 85 THEN 'DEFCON 1' WHEN raw >= 60 THEN 'DEFCON 2' WHEN raw >= 40 THEN 'DEFCON 3'
       WHEN raw >= 20 THEN 'DEFCON 4' ELSE 'DEFCON 5' END AS level FROM r
"""

SENSOR_DAILY_POSTURE_SQL = ENRICHED_FLOWS_SQL + """
, c AS (SELECT sensor, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS flows,
       count(*) FILTER (WHERE predicted_class <> 'BENIGN') AS attacks,
       count(*) FILTER (WHERE severity = 'Critical') AS critical, count(*) FILTER (WHERE severity = 'High') AS high,
       count(*) FILTER (WHERE severity = 'Medium') AS medium, count(*) FILTER (WHERE severity = 'Low') AS low
       FROM enriched WHERE sensor IS NOT NULL GROUP BY ALL),
r AS (SELECT *, least(100.0, greatest(0.0, 100.0 * (critical + 0.55 * high + 0.20 * medium + 0.05 * low) / flows)) AS raw FROM c)
SELECT sensor, day, flows, attacks, critical, high, medium, low, floor(raw * 10 + 0.5) / 10 AS score,
  CASE WHEN raw >= 85 THEN 'DEFCON 1' WHEN raw >= 60 THEN 'DEFCON 2' WHEN raw >= 40 THEN 'DEFCON 3'
       WHEN raw >= 20 THEN 'DEFCON 4' ELSE 'DEFCON 5' END AS level FROM r
"""

KILL_CHAIN_FUNNEL_SQL = ENRICHED_FLOWS_SQL + """
, c AS (SELECT CASE kill_chain_stage WHEN 'Reconnaissance' THEN 1 WHEN 'Weaponization' THEN 2 WHEN 'Delivery' THEN 3
          WHEN 'Exploitation' THEN 4 WHEN 'Installation' THEN 5 WHEN 'Command & Control' THEN 6
          WHEN 'Actions on Objectives' THEN 7 END AS stage_number, kill_chain_stage AS stage, count(*) AS attacks
        FROM attacks GROUP BY kill_chain_stage),
t AS (SELECT sum(attacks) FILTER (WHERE stage_number <= 3) AS early, sum(attacks) FILTER (WHERE stage_number >= 4) AS late FROM c)
SELECT stage_number::INT AS stage_number, stage, attacks,
  CASE WHEN coalesce(late, 0) > 2 * coalesce(early, 0) THEN 'late' WHEN coalesce(early, 0) > 2 * coalesce(late, 0) THEN 'early'
       ELSE 'mixed' END AS verdict
FROM c, t
"""

ORIGIN_ROLLUP_SQL = ENRICHED_FLOWS_SQL + """
, c AS (SELECT country, count(*) AS attacks, count(DISTINCT (iso, lat, lon)) AS locs, any_value((iso, lat, lon)) AS loc,
        bool_and(iso IS NULL AND lat IS NULL AND lon IS NULL) AS all_null
        FROM attacks GROUP BY country)
SELECT country, CASE WHEN locs = 1 OR all_null THEN loc[1] END AS iso, CASE WHEN locs = 1 OR all_null THEN loc[2] END AS lat,
  CASE WHEN locs = 1 OR all_null THEN loc[3] END AS lon, attacks,
  row_number() OVER (ORDER BY attacks DESC, country)::INT AS rank, row_number() OVER (ORDER BY attacks DESC, country) <= 10 AS top10
FROM c
"""

TECHNIQUE_INVENTORY_SQL = ENRICHED_FLOWS_SQL + """
SELECT row_number() OVER (ORDER BY count(*) DESC, predicted_class)::INT AS rank, mitre_id, tactic, predicted_class,
       count(*) AS hits FROM attacks GROUP BY predicted_class, mitre_id, tactic
"""

EVENT_FEED_SQL = ENRICHED_FLOWS_SQL + """
SELECT row_number() OVER (ORDER BY CASE severity WHEN 'Critical' THEN 4 WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 1 ELSE 0 END DESC,
         confidence DESC, flow_id)::INT AS rank, 'FLOW ' || lpad(flow_id::VARCHAR, greatest(6, length(flow_id::VARCHAR))::INT, '0') AS tag,
       flow_id, severity, predicted_class, confidence
FROM enriched WHERE severity <> 'Informational'
ORDER BY rank LIMIT 500
"""

INCIDENT_QUEUE_SQL = ENRICHED_FLOWS_SQL + """
, e AS (SELECT * FROM attacks WHERE severity IN ('Critical', 'High', 'Medium') AND confidence >= 0)
SELECT row_number() OVER (ORDER BY CASE severity WHEN 'Critical' THEN 4 WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 1 ELSE 0 END DESC,
         confidence DESC, flow_id)::INT AS rank, 'INC-' || lpad(flow_id::VARCHAR, greatest(5, length(flow_id::VARCHAR))::INT, '0') AS incident,
       flow_id, predicted_class, severity, confidence,
       CASE WHEN severity = 'Critical' OR (severity = 'High' AND confidence >= 0.85) THEN 'P1'
            WHEN severity = 'High' OR (severity = 'Medium' AND confidence >= 0.80) THEN 'P2'
            WHEN severity = 'Medium' OR predicted_class <> 'BENIGN' THEN 'P3' ELSE 'P4' END AS priority,
       CASE WHEN severity IN ('Critical', 'High') THEN 'Triage now' WHEN severity = 'Medium' THEN 'Review' ELSE 'Monitor' END AS status
FROM e ORDER BY rank LIMIT 100
"""

CAMPAIGN_TIMELINE_SQL = ENRICHED_FLOWS_SQL + """
, a AS (SELECT flow_id, ts, epoch_us(ts) AS x, severity, kill_chain_stage, predicted_class FROM attacks WHERE ts IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, greatest(1, least(8, count(*))) AS nb FROM a),
binned AS (SELECT a.*, CASE WHEN hi = lo THEN 1 ELSE greatest(1, ceil((x - lo) * nb / (hi - lo)))::INT END AS bin FROM a, b),
st AS (SELECT bin, kill_chain_stage AS v, count(*) AS c, min(x) AS fx, min_by(flow_id, (x, flow_id)) AS ff FROM binned GROUP BY ALL),
cl AS (SELECT bin, predicted_class AS v, count(*) AS c, min(x) AS fx, min_by(flow_id, (x, flow_id)) AS ff FROM binned GROUP BY ALL),
ts_ AS (SELECT bin, arg_max(v, (c, -fx, -ff)) AS top_stage FROM st GROUP BY bin),
tc AS (SELECT bin, arg_max(v, (c, -fx, -ff)) AS top_class FROM cl GROUP BY bin)
SELECT bin, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events, count(*) FILTER (WHERE severity = 'Critical') AS critical,
       count(*) FILTER (WHERE severity = 'High') AS high, any_value(top_stage) AS top_stage, any_value(top_class) AS top_class
FROM binned JOIN ts_ USING (bin) JOIN tc USING (bin) GROUP BY bin
"""

ATTACK_SURFACE_SQL = ENRICHED_FLOWS_SQL + """
, pc AS (SELECT service, dest_port, predicted_class, count(*) AS c,
         count(*) FILTER (WHERE severity IN ('Critical', 'High')) AS ch FROM attacks GROUP BY ALL),
g AS (SELECT service, dest_port, sum(c) AS events, sum(ch) AS critical_high,
      list(predicted_class ORDER BY c DESC, predicted_class)[1:3] AS top_classes FROM pc GROUP BY ALL)
SELECT row_number() OVER (ORDER BY critical_high DESC, events DESC, service, dest_port)::INT AS rank, service, dest_port,
       events::BIGINT AS events, critical_high::BIGINT AS critical_high, top_classes
FROM g ORDER BY rank LIMIT 12
"""

CASE_BOARD_SQL = ENRICHED_FLOWS_SQL + """
, g AS (SELECT predicted_class, service, mitre_id, count(*) AS events, count(*) FILTER (WHERE severity = 'Critical') AS critical,
        count(*) FILTER (WHERE severity = 'High') AS high, count(*) FILTER (WHERE severity = 'Medium') AS medium,
        floor(quantile_cont(confidence, 0.5) * 1000 + 0.5) / 1000 AS median_confidence,
        min(ts) AS first_ts, max(ts) AS last_ts, min(flow_id) AS min_id FROM attacks GROUP BY ALL),
cc AS (SELECT predicted_class, service, mitre_id, country, count(*) AS c FROM attacks GROUP BY ALL),
tcn AS (SELECT predicted_class, service, mitre_id, list(country ORDER BY c DESC, country)[1:3] AS top_countries FROM cc GROUP BY ALL),
sc AS (SELECT predicted_class, service, mitre_id, kill_chain_stage, count(*) AS c FROM attacks GROUP BY ALL),
tst AS (SELECT predicted_class, service, mitre_id, list(kill_chain_stage ORDER BY c DESC, kill_chain_stage)[1:2] AS top_stages FROM sc GROUP BY ALL),
p AS (SELECT g.*, CASE WHEN critical > 0 OR (high > 0 AND events >= 50) THEN 'P1'
                      WHEN high > 0 OR (medium > 0 AND median_confidence >= 0.85) THEN 'P2'
                      WHEN medium > 0 OR events >= 25 THEN 'P3' ELSE 'P4' END AS priority FROM g)
SELECT 'CASE-' || lpad((row_number() OVER (ORDER BY first_ts NULLS LAST, min_id))::VARCHAR, 3, '0') || '-' || upper(substr(predicted_class, 1, 3)) AS case_id,
  priority, CASE priority WHEN 'P1' THEN 'Containment' WHEN 'P2' THEN 'Investigation' WHEN 'P3' THEN 'Watchlist' ELSE 'Monitor' END AS status,
  predicted_class, service, mitre_id, events, critical, high, median_confidence, first_ts, last_ts, top_countries, top_stages,
  CASE predicted_class WHEN 'PortScan' THEN 'vulnerability management' WHEN 'BruteForce' THEN 'identity'
    WHEN 'WebAttack' THEN 'application security' WHEN 'Infiltration' THEN 'data-loss response' WHEN 'Botnet' THEN 'incident response'
    WHEN 'DDoS' THEN 'network edge' WHEN 'DoS' THEN 'network platform' END AS owner
FROM p JOIN tcn USING (predicted_class, service, mitre_id) JOIN tst USING (predicted_class, service, mitre_id)
"""

TOP_ADVISORY_SQL = ENRICHED_FLOWS_SQL + """
, agg AS (SELECT flow_id, list(rule_id ORDER BY position) AS rule_ids, max(ac) AS max_advisory_confidence,
          count(*)::INT AS advisory_count FROM ranked GROUP BY flow_id)
SELECT j.flow_id, top.top_rule_id, coalesce(top.top_severity, 'Informational') AS top_severity,
  coalesce(agg.advisory_count, 0) AS advisory_count, coalesce(agg.rule_ids, []::VARCHAR[]) AS rule_ids,
  agg.max_advisory_confidence
FROM j LEFT JOIN top USING (flow_id) LEFT JOIN agg USING (flow_id)
"""

RULE_COVERAGE_SQL = ENRICHED_FLOWS_SQL + """
, r(rule_number, rule_id, class, severity) AS (VALUES (1, 'R-DDoS-001', 'DDoS', 'Critical'), (2, 'R-DoS-001', 'DoS', 'High'),
   (3, 'R-Scan-001', 'PortScan', 'Medium'), (4, 'R-BF-001', 'BruteForce', 'High'), (5, 'R-Bot-001', 'Botnet', 'Critical'),
   (6, 'R-Web-001', 'WebAttack', 'High'), (7, 'R-Inf-001', 'Infiltration', 'Critical'),
   (8, 'R-Benign-001', 'BENIGN', 'Informational'), (9, 'R-Unsure-001', NULL, 'Medium'), (10, 'R-Rate-001', NULL, 'High')),
h AS (SELECT rule_id, count(*) AS hits, min(flow_id) AS first_flow_id, arg_min(position, flow_id)::INT AS first_position
      FROM ranked GROUP BY rule_id)
SELECT r.rule_number::INT AS rule_number, r.rule_id, r.class, r.severity, coalesce(h.hits, 0) AS hits, h.first_flow_id,
       h.first_position FROM r LEFT JOIN h USING (rule_id)
"""

BATCH_SUMMARY_SQL = ENRICHED_FLOWS_SQL + """
SELECT count(*) AS flows, count(*) FILTER (WHERE predicted_class <> 'BENIGN') AS attacks,
  coalesce(count(*) FILTER (WHERE predicted_class <> 'BENIGN') / nullif(count(*), 0), 0) AS attack_ratio,
  CASE max(CASE severity WHEN 'Critical' THEN 4 WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 1 ELSE 0 END)
    WHEN 4 THEN 'Critical' WHEN 3 THEN 'High' WHEN 2 THEN 'Medium' WHEN 1 THEN 'Low' ELSE 'Informational' END AS max_severity,
  (SELECT count(*) FROM ranked) AS advisories_fired
FROM enriched
"""

TACTIC_CLASS_MATRIX_SQL = ENRICHED_FLOWS_SQL + """
SELECT tactic, count(*) FILTER (WHERE predicted_class = 'Botnet') AS Botnet,
  count(*) FILTER (WHERE predicted_class = 'BruteForce') AS BruteForce, count(*) FILTER (WHERE predicted_class = 'DDoS') AS DDoS,
  count(*) FILTER (WHERE predicted_class = 'DoS') AS DoS, count(*) FILTER (WHERE predicted_class = 'Infiltration') AS Infiltration,
  count(*) FILTER (WHERE predicted_class = 'PortScan') AS PortScan, count(*) FILTER (WHERE predicted_class = 'WebAttack') AS WebAttack,
  count(*) AS total
FROM attacks GROUP BY tactic
"""

EVIDENCE_FILTER_SQL = ENRICHED_FLOWS_SQL + """
SELECT flow_id, predicted_class, confidence, severity, service, country FROM attacks
WHERE severity IN ('Critical', 'High', 'Medium') AND confidence >= 0
"""

REMEDIATION_PLAN_SQL = ENRICHED_FLOWS_SQL + """
, c AS (SELECT DISTINCT predicted_class FROM s WHERE predicted_class <> 'BENIGN'),
p AS (SELECT predicted_class, CASE predicted_class WHEN 'PortScan' THEN 'P3' WHEN 'BruteForce' THEN 'P2' WHEN 'WebAttack' THEN 'P2'
        ELSE 'P1' END AS priority,
      CASE predicted_class WHEN 'PortScan' THEN 'vulnerability management' WHEN 'BruteForce' THEN 'identity'
        WHEN 'WebAttack' THEN 'application security' WHEN 'Infiltration' THEN 'data-loss response'
        WHEN 'Botnet' THEN 'incident response' WHEN 'DDoS' THEN 'network edge' WHEN 'DoS' THEN 'network platform' END AS owner FROM c)
SELECT row_number() OVER (ORDER BY priority, predicted_class)::INT AS position, predicted_class, priority, owner FROM p
"""

CONTROL_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT predicted_class AS cls FROM detector_scores
           WHERE run_id = 'run-20260309-forest' AND predicted_class <> 'BENIGN'),
e AS (SELECT control_id, framework, unnest(list_distinct(classes)) AS cls FROM control_catalog),
g AS (SELECT control_id, framework, count(*) AS app, count(d.cls) AS det,
        list_sort(list(d.cls) FILTER (WHERE d.cls IS NOT NULL)) AS evidence FROM e LEFT JOIN d USING (cls) GROUP BY ALL)
SELECT c.control_id, c.framework, coalesce(app, 0)::INT AS applicable_classes, coalesce(det, 0)::INT AS detected_classes,
  floor(100.0 * coalesce(det, 0) / greatest(coalesce(app, 0), 1) * 10 + 0.5) / 10 AS coverage_pct,
  CASE WHEN coalesce(det, 0) > 0 THEN 'Active' ELSE 'Not exercised' END AS status, coalesce(evidence, []::VARCHAR[]) AS evidence
FROM control_catalog c LEFT JOIN g USING (control_id, framework)
"""

COMPLIANCE_POSTURE_SQL = """
WITH cov AS (""" + CONTROL_COVERAGE_SQL.strip() + """)
SELECT framework, floor(avg(coverage_pct) * 10 + 0.5) / 10 AS avg_coverage,
  count(*) FILTER (WHERE status = 'Active')::INT AS active_controls, count(*)::INT AS total_controls,
  CASE WHEN avg(coverage_pct) >= 75 THEN 'Strong' WHEN avg(coverage_pct) >= 50 THEN 'Moderate'
       WHEN avg(coverage_pct) >= 25 THEN 'Limited' ELSE 'Insufficient' END AS rating
FROM cov GROUP BY framework
"""

ATTACK_PATHS_SQL = ENRICHED_FLOWS_SQL + """
, t AS (SELECT country, service, predicted_class, count(*) AS n FROM attacks GROUP BY ALL),
tc AS (SELECT country FROM t GROUP BY country ORDER BY sum(n) DESC, country LIMIT 8),
tsv AS (SELECT service FROM t GROUP BY service ORDER BY sum(n) DESC, service LIMIT 8)
SELECT 'country_service' AS kind, country AS source, service AS target, sum(n)::BIGINT AS flows FROM t
WHERE country IN (SELECT country FROM tc) AND service IN (SELECT service FROM tsv) GROUP BY country, service
UNION ALL
SELECT 'service_class', service, predicted_class, sum(n)::BIGINT FROM t WHERE service IN (SELECT service FROM tsv)
GROUP BY service, predicted_class
"""

_USER_FIELDS_SQL = ", ".join(FEATURES)

USER_RULE_MATCHES_SQL = """
WITH s AS (SELECT DISTINCT ON (flow_id) flow_id, confidence FROM detector_scores WHERE run_id = 'run-20260309-forest'),
f AS (SELECT DISTINCT ON (flow_id) * FROM flow_log),
j AS (SELECT s.flow_id, s.confidence, """ + ", ".join(f"f.{c}" for c in FEATURES) + """ FROM s LEFT JOIN f USING (flow_id)),
l AS (SELECT field, CASE WHEN isfinite(x) THEN x END AS x FROM (SELECT """ + _USER_FIELDS_SQL + """, confidence FROM j)
      UNPIVOT INCLUDE NULLS (x FOR field IN (""" + _USER_FIELDS_SQL + """, confidence))),
ok AS (SELECT * FROM user_rules WHERE feature IN (""" + ", ".join(f"'{c}'" for c in [*FEATURES, "confidence"]) + """)
       AND op IN ('>', '>=', '<', '<=', '==', '!=')),
m AS (SELECT ok.id, count(*) FILTER (WHERE CASE WHEN l.x IS NULL OR ok.value IS NULL THEN ok.op = '!='
        ELSE CASE ok.op WHEN '>' THEN l.x > ok.value WHEN '>=' THEN l.x >= ok.value WHEN '<' THEN l.x < ok.value
        WHEN '<=' THEN l.x <= ok.value WHEN '==' THEN l.x = ok.value ELSE l.x <> ok.value END END) AS matches
      FROM ok JOIN l ON l.field = ok.feature GROUP BY ok.id),
t AS (SELECT count(*) AS total FROM s)
SELECT r.id, r.feature, r.op, coalesce(m.matches, 0) AS matches, t.total,
  CASE WHEN t.total > 0 THEN coalesce(m.matches, 0) / t.total ELSE 0.0 END AS rate
FROM user_rules r CROSS JOIN t LEFT JOIN m USING (id)
"""

COMMAND_BRIEF_SQL = ENRICHED_FLOWS_SQL + """
, tot AS (SELECT count(*) AS total_flows, count(*) FILTER (WHERE predicted_class <> 'BENIGN') AS attack_count,
    coalesce(count(*) FILTER (WHERE predicted_class <> 'BENIGN') / nullif(count(*), 0), 0) AS attack_ratio,
    count(*) FILTER (WHERE severity = 'Critical') AS critical, count(*) FILTER (WHERE severity = 'High') AS high,
    count(*) FILTER (WHERE severity = 'Medium') AS medium, count(*) FILTER (WHERE confidence < 0.65) AS low_confidence,
    floor(quantile_cont(confidence, 0.5) * 1000 + 0.5) / 1000 AS median_confidence,
    (count(DISTINCT mitre_id) FILTER (WHERE predicted_class <> 'BENIGN'))::INT AS technique_count FROM enriched),
ca AS (SELECT predicted_class AS v, count(*) AS c FROM attacks GROUP BY 1 ORDER BY c DESC, v LIMIT 1),
sv AS (SELECT service AS v FROM attacks GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
co AS (SELECT country AS v FROM attacks GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT CASE WHEN critical > 0 THEN 'CONTAINMENT REQUIRED' WHEN high > 0 THEN 'INVESTIGATE NOW'
            WHEN medium > 0 THEN 'ELEVATED WATCH' ELSE 'NORMAL MONITORING' END AS status,
  total_flows, attack_count, attack_ratio, critical, high, medium, low_confidence, median_confidence,
  coalesce((SELECT v FROM ca), 'None') AS top_attack, coalesce((SELECT c FROM ca), 0) AS top_attack_count,
  coalesce((SELECT v FROM sv), 'Unknown') AS top_service, coalesce((SELECT v FROM co), 'Unknown') AS top_country,
  technique_count
FROM tot
"""

RULE_TRACE_SQL = ENRICHED_FLOWS_SQL + """
, rules(n, rule_id, severity) AS (VALUES (1, 'R-DDoS-001', 'Critical'), (2, 'R-DoS-001', 'High'), (3, 'R-Scan-001', 'Medium'),
   (4, 'R-BF-001', 'High'), (5, 'R-Bot-001', 'Critical'), (6, 'R-Web-001', 'High'), (7, 'R-Inf-001', 'Critical'),
   (8, 'R-Benign-001', 'Informational'), (9, 'R-Unsure-001', 'Medium'), (10, 'R-Rate-001', 'High')),
grid AS (SELECT j.flow_id, rules.n, rules.rule_id, rules.severity, fired.flow_id IS NOT NULL AS hit
         FROM j CROSS JOIN rules LEFT JOIN fired ON fired.flow_id = j.flow_id AND fired.n = rules.n),
steps AS (
  SELECT flow_id, 0 AS k, 0 AS cycle, 'LOAD_WM' AS action, NULL AS rule_id, false AS matched, NULL AS severity FROM j
  UNION ALL SELECT flow_id, n * 2, 1, 'MATCH', rule_id, hit, CASE WHEN hit THEN severity END FROM grid
  UNION ALL SELECT flow_id, n * 2 + 1, 1, 'FIRE', rule_id, true, severity FROM grid WHERE hit
  UNION ALL SELECT flow_id, 100, 2, 'HALT', NULL, false, NULL FROM j)
SELECT flow_id, row_number() OVER (PARTITION BY flow_id ORDER BY k)::INT AS step, cycle::INT AS cycle, action, rule_id,
       matched, severity FROM steps
"""

WHY_EDGES_SQL = ENRICHED_FLOWS_SQL + """
SELECT flow_id, 1 AS node_id, NULL::INT AS parent_id, 'root' AS kind, 0 AS depth, NULL AS rule_id, false AS is_leaf,
       predicted_class AS answer FROM j
UNION ALL SELECT flow_id, 2, 1, 'model', 1, NULL, true, predicted_class FROM j
UNION ALL SELECT flow_id, (2 * position + 1)::INT, 1, 'rule', 1, rule_id, false, severity FROM ranked
UNION ALL SELECT flow_id, (2 * position + 2)::INT, (2 * position + 1)::INT, 'condition', 2, rule_id, true, severity FROM ranked
"""

CERTAINTY_FACTORS_SQL = ENRICHED_FLOWS_SQL + """
, ev AS (SELECT flow_id, list(CASE severity WHEN 'Critical' THEN 0.95 WHEN 'High' THEN 0.80 WHEN 'Medium' THEN 0.55
           WHEN 'Low' THEN 0.30 ELSE 0.10 END ORDER BY n) AS bs FROM fired GROUP BY flow_id),
st AS (SELECT j.flow_id, 2 * (floor(j.confidence * 1000 + 0.5) / 1000) - 1 AS a0, coalesce(ev.bs, []::DOUBLE[]) AS bs
       FROM j LEFT JOIN ev USING (flow_id)),
folded AS (SELECT flow_id, a0, list_reduce(list_prepend([a0], list_transform(bs, lambda b: [b])),
    lambda acc, b: list_append(acc, CASE
      WHEN acc[-1] >= 0 AND b[1] >= 0 THEN acc[-1] + b[1] * (1 - acc[-1])
      WHEN acc[-1] <= 0 AND b[1] <= 0 THEN acc[-1] + b[1] * (1 + acc[-1])
      WHEN 1 - least(abs(acc[-1]), abs(b[1])) < 1e-9 THEN CASE WHEN acc[-1] + b[1] >= 0 THEN 1.0 ELSE -1.0 END
      ELSE (acc[-1] + b[1]) / (1 - least(abs(acc[-1]), abs(b[1]))) END)) AS path FROM st)
SELECT flow_id, a0 AS initial_cf, path[2:] AS running, path[-1] AS final_cf,
  CASE WHEN abs(path[-1]) >= 0.9 THEN 'Very strong' WHEN abs(path[-1]) >= 0.7 THEN 'Strong'
       WHEN abs(path[-1]) >= 0.5 THEN 'Moderate' WHEN abs(path[-1]) >= 0.2 THEN 'Weak' ELSE 'Negligible' END AS strength
FROM folded
"""

CASE_SUMMARY_SQL = CASE_BOARD_SQL.replace("SELECT 'CASE-' ||", ", board AS (SELECT 'CASE-' ||", 1).rstrip() + """)
, own AS (SELECT owner FROM board GROUP BY owner ORDER BY count(*) DESC, owner LIMIT 1)
SELECT count(*) AS cases, count(*) FILTER (WHERE priority = 'P1') AS p1, count(*) FILTER (WHERE priority = 'P2') AS p2,
  CASE WHEN count(*) = 0 THEN '—' ELSE (SELECT owner FROM own) END AS top_owner,
  CASE WHEN count(*) = 0 THEN 'NO CASES' WHEN count(*) FILTER (WHERE priority = 'P1') > 0 THEN 'CONTAINMENT'
       WHEN count(*) FILTER (WHERE priority = 'P2') > 0 THEN 'INVESTIGATE' ELSE 'MONITOR' END AS status
FROM board
"""
